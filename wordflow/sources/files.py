"""File sources: text lines and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row ``value`` per line of the text files under ``path``.

    Lines are cut at ``line_sep`` only, so a CRLF file keeps its ``\\r`` at the
    end of each line (the word rules drop it) and a lone ``\\r`` inside a line
    stays part of it. Files are split across tasks by
    ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.option("lineSep", line_sep).text(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as stored; filters and column selections reach the scan."""
    return spark.read.parquet(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON Lines files as rows ``record_id, file_name, line`` for strict parsing.

    Nothing is parsed here: :mod:`wordflow.sources.json_lines` decides which
    lines are records. ``record_id`` is unique within the read and the same for
    the same files and split settings; it is assigned inside each split, so no
    file is ever gathered into one task to number its lines.
    """
    from pyspark.sql import functions as F

    return spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("record_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )
