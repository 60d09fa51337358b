"""Person JSON lines loaded as they land."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wordflow.sources.json_lines import bad_lines, parse_person_lines, person_records
from wordflow.streaming.runner import run_available
from wordflow.streaming.sources import NO_AGE_LIMIT
from wordflow.streaming.tables import read_epochs, write_epoch

LINE_SCHEMA = "record_id bigint, file_name string, line string"
RECORD_SCHEMA = "record_id bigint, file_name string, name string, age bigint, salary bigint, problems array<string>"


def json_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 8) -> DataFrame:
    """Stream JSON text lines (``record_id``, ``file_name``, ``line``) from Parquet files landing in a folder."""
    reader = spark.readStream.schema(LINE_SCHEMA).options(**NO_AGE_LIMIT)
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def load_person_stream(lines: DataFrame, out_dir: str) -> DataFrame:
    """Append arriving person records to ``<out_dir>/records``, and bad lines to ``<out_dir>/quarantine``.

    The streaming twin of :func:`wordflow.sources.json_lines.load_person_json`: both tables end equal to
    its own, however the lines are cut into batches. Each micro-batch has a folder in each table, which a
    retry replaces, and a restart goes on with the first batch not committed. Returns the records.
    """

    def sink(df: DataFrame, epoch_id: int) -> None:
        parsed = parse_person_lines(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch(person_records(parsed), f"{out_dir}/records", epoch_id)
            write_epoch(bad_lines(parsed), f"{out_dir}/quarantine", epoch_id)
        finally:
            parsed.unpersist()

    run_available(lines.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return read_epochs(lines.sparkSession, f"{out_dir}/records", RECORD_SCHEMA)
