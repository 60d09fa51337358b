"""A stored index of landed text: for every word the lines it stands in, and its places there.

The index is partitioned by a hash of the word and sorted by word inside, so looking up a
word reads one partition, and of that only the row groups whose range holds the word. The
rows of a very frequent word are spread over as many files as their number needs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wordflow.functions.text import NOT_ASCII_LETTER
from wordflow.operators.wordcount import non_empty_words

BUCKETS = 64


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def word_positions(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per non-empty cleaned word and line: ``word, line_id, path, line_no, positions``.

    ``positions`` are the word's numbers among the non-empty words of the line, from 1, ascending.
    They are gathered where the line is read: its words are sorted, so that equal ones stand together.
    """
    line = ["line_id", "path", "line_no"]
    numbered = F.transform(non_empty_words(value), lambda word, i: F.struct(word.alias("word"), (i + 1).alias("at")))
    words = lines.select(*line, F.sort_array(numbered).alias("words")).where(F.size("words") > 0)

    def opens(i: Column) -> Column:
        return (i == 1) | (F.get("words", i - 1)["word"] != F.get("words", i - 2)["word"])

    def gathered(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("words") + 1)
        places = F.transform(F.slice("words", start, end - start), lambda word: word["at"])
        return F.struct(F.get("words", start - 1)["word"].alias("word"), places.alias("positions"))

    starts = words.withColumn("starts", F.filter(F.sequence(F.lit(1), F.size("words")), opens))
    found = starts.select(*line, F.explode(F.transform("starts", gathered)).alias("found"))
    return found.select("found.word", *line, "found.positions")


class WordIndex:
    """The index stored in a folder, with ``buckets`` partitions."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    def write(self, lines: DataFrame, value: str = "value") -> None:
        """Index all ``lines`` (``line_id``, ``path``, ``line_no`` and their text); the folder must be new."""
        rows = word_positions(lines, value).withColumn("bucket", _bucket(F.col("word"), self.buckets))
        order = ["bucket", "word", "line_id"]
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(self.folder)

    def read(self) -> DataFrame:
        """All rows of the index."""
        return self.spark.read.parquet(self.folder).select("word", "line_id", "path", "line_no", "positions")

    def lines_with(self, word: str) -> DataFrame:
        """The lines that hold a cleaned word, with its places."""
        stored = self.spark.read.parquet(self.folder)
        return stored.where((F.col("bucket") == _bucket(F.lit(word), self.buckets)) & (F.col("word") == word)).select(
            "line_id", "path", "line_no", "positions"
        )

    def lines_with_phrase(self, phrase: str) -> DataFrame:
        """The lines that hold the words of ``phrase`` one after the other, with the places where it starts.

        The phrase is cleaned like a line. One without words stands nowhere.
        """
        words = [re.sub(NOT_ASCII_LETTER, "", word).lower() for word in phrase.split(" ")]
        words = [word for word in words if word]
        found = self.lines_with(words[0] if words else "")
        for i, word in enumerate(words[1:], 1):
            after = self.lines_with(word).select("line_id", F.expr(f"transform(positions, at -> at - {i})").alias("starts"))
            found = found.join(after, "line_id").withColumn("positions", F.array_intersect("positions", "starts"))
            found = found.drop("starts").where(F.size("positions") > 0)
        return found
