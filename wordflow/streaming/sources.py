"""Stream sources: received lines landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

# Declared schema of a received line: the feeder's message id and name, the
# send and receive times, the receive batch and the decoded line (null when
# the line could not be decoded).
LINE_FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("source", StringType()),
        StructField("sent_ts", TimestampNTZType()),
        StructField("received_ts", TimestampNTZType()),
        StructField("batch_id", LongType()),
        StructField("value", StringType()),
    ]
)


# Spark skips files older than this, against the newest one it has seen. Files can land late
# with old dates, so none is too old; Spark then remembers the name of every file.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}


def line_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType = LINE_FEED_SCHEMA,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Stream the Parquet files landing under ``landing_dir``, oldest first.

    The schema is declared, never inferred. Each receive batch lands as one
    file, so with ``files_per_trigger=1`` every micro-batch is one receive
    batch and batches are taken in landing order. The source is replayable:
    on restart, files already committed in the checkpoint are skipped.
    """
    return (
        spark.readStream.schema(schema)
        .options(**NO_AGE_LIMIT)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def text_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_trigger: int = 1,
    line_sep: str | None = "\n",
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the lines of text files landing under ``landing_dir``, oldest file first.

    One row ``value`` per line, cut at ``line_sep`` only, as the batch reader
    :func:`wordflow.sources.files.read_lines` does, so a CRLF file keeps its
    ``\\r`` for the word rules to drop; with ``None``, lines end at ``\\r\\n``,
    ``\\r`` or ``\\n``. Each micro-batch takes at most
    ``files_per_trigger`` new files or, when ``bytes_per_trigger`` is given,
    new files up to about that many bytes (always at least one file), which
    bounds a micro-batch when files of very different sizes land at once. A
    file is read whole in one micro-batch. The source is replayable: on
    restart, files already committed in the checkpoint are skipped.
    """
    reader = spark.readStream.options(**NO_AGE_LIMIT)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(landing_dir)
