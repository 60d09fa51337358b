"""File-to-file jobs over folders of text files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wordflow.operators.wordcount import word_counts
from wordflow.sinks.text import format_counts, write_lines
from wordflow.sources.files import read_lines


def write_word_counts(spark: SparkSession, input_path: str, output_prefix: str, run_ms: int | None = None) -> str:
    """Count cleaned words of all text files under ``input_path``.

    Writes one line ``word,cnt`` per distinct word (the empty word as ``,N``)
    into the new folder ``<output_prefix><run time in ms>`` and returns it; the
    job fails if that folder exists.
    """
    counts = word_counts(read_lines(spark, input_path))
    return write_lines(format_counts(counts, "csv"), output_prefix, run_ms)
