"""Stored word counts folded forward with newly landed files."""

import datetime as dt
import os

from tests.conftest import assert_same, duck_views
from wordflow.operators.incremental import IncrementalWordCount
from wordflow.operators.wordcount_sql import WORD_COUNT_SQL


def test_runs_equal_one_count_over_all_lines(spark, small_tables, scratch):
    path = os.path.join(small_tables, "text_lines.parquet")
    lines = spark.read.parquet(path)
    store = IncrementalWordCount(os.path.join(scratch, "store"))
    first = store.run(lines, until=dt.datetime(2026, 3, 3))
    earlier = WORD_COUNT_SQL.replace("FROM text_lines", "FROM text_lines WHERE landed_ts < TIMESTAMP '2026-03-03'")
    assert_same(first, duck_views({"text_lines": path}), earlier)
    second = store.run(lines)
    assert_same(second, duck_views({"text_lines": path}), WORD_COUNT_SQL)
    cutoff = store.cutoff(spark)
    third = store.run(lines)
    assert store.cutoff(spark) == cutoff
    assert sorted(third.collect()) == sorted(second.collect())


def test_new_file_adds_to_known_words_and_inserts_new_ones(spark, scratch):
    schema = "path string, landed_ts timestamp_ntz, value string"
    day1 = spark.createDataFrame([("/a", dt.datetime(2026, 3, 2), "a b")], schema)
    both = day1.unionByName(spark.createDataFrame([("/b", dt.datetime(2026, 3, 4), "b c")], schema))
    store = IncrementalWordCount(os.path.join(scratch, "store"))
    assert sorted(store.run(day1).collect()) == [("a", 1), ("b", 1)]
    assert sorted(store.run(both).collect()) == [("a", 1), ("b", 2), ("c", 1)]
