"""Physical plans: pruned and filtered scans, no Python in batch word counts."""

import os

from wordflow.operators.people import filter_above
from wordflow.operators.wordcount import top_words_per_file, word_counts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_one_column_and_runs_no_python(spark, small_tables):
    lines = spark.read.parquet(os.path.join(small_tables, "text_lines.parquet"))
    p = plan(word_counts(lines))
    assert "ReadSchema: struct<value:string>" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_filter_reaches_the_parquet_scan(spark, small_tables):
    people = spark.read.parquet(os.path.join(small_tables, "people.parquet"))
    p = plan(filter_above(people, "salary", 3500))
    assert "PushedFilters: [IsNotNull(salary), GreaterThan(salary,3500)]" in p


def test_top_words_per_file_limits_before_the_shuffle(spark, small_tables):
    lines = spark.read.parquet(os.path.join(small_tables, "text_lines.parquet"))
    p = top_words_per_file(lines)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in p and "Partial" in p
