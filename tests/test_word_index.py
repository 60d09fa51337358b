import os
from collections import Counter

from tests.conftest import assert_same, duck_views
from wordflow.operators.word_index import WordIndex, word_positions
from wordflow.operators.wordcount import bigram_counts
from wordflow.operators.wordcount_sql import WORD_POSITION_INDEX_SQL

LINES = [(1, "a", 1, "The cat, the CAT 12 the\r"), (2, "a", 2, "the cat"), (3, "b", 1, ""), (4, "b", 2, "  cat  the dog cat "), (5, "b", 3, "the cat")]


def built(spark):
    return spark.createDataFrame(LINES, "line_id long, path string, line_no int, value string")


def test_positions_match_reference_sql(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        path = os.path.join(folder, "text_lines.parquet")
        assert_same(word_positions(spark.read.parquet(path)), duck_views({"text_lines": path}), WORD_POSITION_INDEX_SQL)


def test_stored_index_finds_words_and_phrases(spark, scratch):
    index = WordIndex(spark, f"{scratch}/index", buckets=8)
    index.write(built(spark))
    assert {(r.line_id, tuple(r.positions)) for r in index.lines_with("cat").collect()} == {(1, (2, 4)), (2, (2,)), (4, (1, 4)), (5, (2,))}
    assert {(r.line_id, tuple(r.positions)) for r in index.lines_with_phrase("The  cat,").collect()} == {(1, (1, 3)), (2, (1,)), (5, (1,))}
    assert [r.line_id for r in index.lines_with_phrase("the dog 7 cat").collect()] == [4]
    assert index.lines_with_phrase("12").collect() == index.lines_with("bird").collect() == []
    pairs = Counter()
    for first, second in [("the", "cat"), ("cat", "the"), ("dog", "cat")]:
        pairs[first, second] = sum(len(r.positions) for r in index.lines_with_phrase(f"{first} {second}").collect())
    known = {(r["first"], r["second"]): r.cnt for r in bigram_counts(built(spark)).collect()}
    assert all(known[pair] == n for pair, n in pairs.items())


def test_one_word_reads_one_partition(spark, scratch):
    index = WordIndex(spark, f"{scratch}/index", buckets=8)
    index.write(built(spark))
    plan = index.lines_with("cat")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,cat)" in plan


def test_no_lines(spark, scratch):
    index = WordIndex(spark, f"{scratch}/index")
    index.write(built(spark).where("line_id = 3"))
    assert word_positions(built(spark).where("line_id = 3")).collect() == []


def test_positions_are_gathered_without_a_shuffle(spark):
    assert "Exchange" not in word_positions(built(spark))._jdf.queryExecution().executedPlan().toString()
