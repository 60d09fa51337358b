"""Text sinks: counts rendered as text lines, written into new folders."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Line layouts of a (word, cnt) pair: "word,3", "3 : word" and "(word,3)".
LAYOUTS = {
    "csv": lambda w, c: F.concat(w, F.lit(","), c.cast("string")),
    "arrow": lambda w, c: F.concat(c.cast("string"), F.lit(" : "), w),
    "tuple": lambda w, c: F.concat(F.lit("("), w, F.lit(","), c.cast("string"), F.lit(")")),
}

# Text before, between and after the two parts of a line, and whether the count comes first. Words may hold
# all of these, so lines are cut at the end where the count stands.
PARTS = {"csv": ("", ",", "", False), "arrow": ("", " : ", "", True), "tuple": ("(", ",", ")", False)}


def format_counts(df: DataFrame, layout: str = "csv", word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Render counts as one text column ``value`` in the given layout.

    Plain concatenation, not CSV: the empty word is written ``,3``.
    """
    return df.select(LAYOUTS[layout](F.col(word), F.col(cnt)).alias("value"))


def parse_counts(value: Column, layout: str = "csv") -> tuple[Column, Column]:
    """``(word, cnt)`` columns parsed from lines in ``layout``."""
    before, between, after, count_first = PARTS[layout]
    value = F.col(value) if isinstance(value, str) else value
    cnt = F.substring_index(value, between, 1 if count_first else -1)
    rest = F.char_length(value) - F.char_length(cnt) - len(before + between)
    word = F.substr(value, F.char_length(cnt) + len(between) + 1 if count_first else F.lit(len(before) + 1), rest)
    if after:
        cnt = F.rtrim(cnt, F.lit(after))
    return word.alias("word"), cnt.cast("bigint").alias("cnt")


def write_lines(df: DataFrame, prefix: str, run_ms: int | None = None) -> str:
    """Write one-column text rows into the new folder ``<prefix><run_ms>``.

    ``run_ms`` defaults to the current time in epoch milliseconds. The write
    fails if the folder exists. Returns the folder.
    """
    stamp = int(time.time() * 1000) if run_ms is None else int(run_ms)
    path = f"{prefix}{stamp}"
    df.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def read_counts(spark: SparkSession, path: str, layout: str = "csv") -> DataFrame:
    """Read counts written by :func:`write_lines` back as ``word, cnt``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*parse_counts(F.col("value"), layout))
