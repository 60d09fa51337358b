"""Word counts of plain text lines, separately for each interval, until stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from wordflow.functions.text import raw_tokens
from wordflow.session import child_names
from wordflow.sinks.text import format_counts, read_counts
from wordflow.streaming.runner import state_partitions


def start_interval_counts(
    lines: DataFrame, out_dir: str, interval: str = "1 minute", partitions: int | None = None
) -> StreamingQuery:
    """Start counting the raw tokens of newly landed lines once per ``interval``.

    ``lines`` is a stream with a column ``value``, such as
    :func:`wordflow.streaming.sources.text_stream` gives. Each interval with new
    files writes its own counts as ``cnt : word`` lines to
    ``<out_dir>/counts/interval=<n>``; a retried interval replaces its folder.
    Returns the running query: call its ``stop`` to end it. Starting again on
    the same ``out_dir`` goes on with the lines not yet counted.
    """

    def count(batch: DataFrame, n: int) -> None:
        words = batch.select(F.explode(raw_tokens("value")).alias("word")).groupBy("word")
        written = format_counts(words.agg(F.count(F.lit(1)).alias("cnt")), "arrow")
        written.write.mode("overwrite").option("lineSep", "\n").text(f"{out_dir}/counts/interval={n}")

    writer = lines.writeStream.foreachBatch(count).trigger(processingTime=interval)
    with state_partitions(lines.sparkSession, partitions):
        return writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()


def interval_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts of all intervals written so far, added up: ``word, cnt``."""
    if not child_names(spark, f"{out_dir}/counts"):
        return spark.createDataFrame([], "word string, cnt bigint")
    return read_counts(spark, f"{out_dir}/counts", "arrow").groupBy("word").agg(F.sum("cnt").alias("cnt"))
