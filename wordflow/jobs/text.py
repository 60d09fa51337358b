"""Word-count reports over the ``text_lines`` table of landed text files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wordflow.operators import graph, profiling, similarity, spelling, vectors, wordcount
from wordflow.operators.incremental import IncrementalWordCount
from wordflow.operators.word_index import WordIndex
from wordflow.session import fresh_dir, read_table

LINES = "text_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word count over all landed lines: ``word, cnt``."""
    return wordcount.word_counts(_lines(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.word_counts_per_file(_lines(spark, tables_dir))


def word_count_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.word_count_by_landing_day(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return wordcount.top_words(_lines(spark, tables_dir), k)


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return wordcount.top_words_per_file(_lines(spark, tables_dir), k)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.document_frequency(_lines(spark, tables_dir))


def tfidf_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.tfidf_per_file(_lines(spark, tables_dir))


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.distinct_word_count(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.approx_distinct_words(_lines(spark, tables_dir))


def word_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spelling.spelling_suggestions(_lines(spark, tables_dir))


def heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.002) -> DataFrame:
    return wordcount.heavy_hitter_words(_lines(spark, tables_dir), share)


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.word_length_histogram(_lines(spark, tables_dir))


def cleaning_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.cleaning_loss_report(_lines(spark, tables_dir))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.bigram_counts(_lines(spark, tables_dir))


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.vocabulary_growth(_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.duplicate_lines(_lines(spark, tables_dir))


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.file_line_stats(_lines(spark, tables_dir))


def line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount.line_length_quantiles(_lines(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.cached_row_count(_lines(spark, tables_dir))


def rows_per_partition(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    lines = _lines(spark, tables_dir)
    placed = profiling.place_by_id(lines, "line_id", partitions)
    return profiling.rows_per_partition(placed, partitions)


def word_cooccurrence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.cooccurrence_rank(_lines(spark, tables_dir))


def near_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_lines(_lines(spark, tables_dir))


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors.word_vectors(_lines(spark, tables_dir))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word count over ``documents.text``, each document split into its lines."""
    docs = read_table(spark, tables_dir, "documents")
    return wordcount.word_counts(wordcount.text_lines(docs))


def quantity_by_return_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items per return flag and their summed quantity: ``l_returnflag, rows, total``."""
    items = read_table(spark, tables_dir, "lineitem")
    return wordcount.sum_by_key(items, "l_returnflag", "l_quantity")


FIRST_CUTOFF = "2026-03-03 00:00:00"


def incremental_word_count_upsert(spark: SparkSession, tables_dir: str, first_cutoff: str = FIRST_CUTOFF) -> DataFrame:
    """Build the stored counts from files landed before ``first_cutoff``, then fold in the rest.

    A third run finds no newer files and leaves the table as it is.
    """
    store = IncrementalWordCount(fresh_dir(spark, "word-count-store"))
    lines = _lines(spark, tables_dir)
    store.run(lines, until=dt.datetime.fromisoformat(first_cutoff))
    store.run(lines)
    return store.run(lines)


def word_position_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store an index of all lines and return its rows: ``word, line_id, path, line_no, positions``."""
    index = WordIndex(spark, fresh_dir(spark, "word-index"))
    index.write(_lines(spark, tables_dir))
    return index.read()
