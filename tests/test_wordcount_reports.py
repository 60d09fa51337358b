"""Word-count reports against their reference SQL, on built rows and on the small tables."""

import datetime as dt
import os

import pandas as pd
import pytest

from tests.conftest import assert_same, duck_views, rows_of
from wordflow.operators import wordcount as W
from wordflow.operators import wordcount_sql as S

REPORTS = [
    ("word_counts", S.WORD_COUNT_SQL),
    ("per_file", S.WORD_COUNT_PER_FILE_SQL),
    ("by_day", S.WORD_COUNT_BY_LANDING_DAY_SQL),
    ("top_words", S.TOP_WORDS_SQL),
    ("top_words_per_file", S.TOP_WORDS_PER_FILE_SQL),
    ("document_frequency", S.DOCUMENT_FREQUENCY_SQL),
    ("tfidf_per_file", S.TFIDF_PER_FILE_SQL),
    ("distinct_word_count", S.DISTINCT_WORD_COUNT_SQL),
    ("heavy_hitter_words", S.HEAVY_HITTER_WORDS_SQL),
    ("word_length_histogram", S.WORD_LENGTH_HISTOGRAM_SQL),
    ("cleaning_loss_report", S.CLEANING_LOSS_REPORT_SQL),
    ("bigram_counts", S.BIGRAM_COUNTS_SQL),
    ("vocabulary_growth", S.VOCABULARY_GROWTH_SQL),
    ("duplicate_lines", S.DUPLICATE_LINES_SQL),
    ("file_line_stats", S.FILE_LINE_STATS_SQL),
]


def run(name, lines):
    return {
        "word_counts": lambda: W.word_counts(lines),
        "per_file": lambda: W.word_counts(lines, by=["path"]),
        "by_day": lambda: W.word_count_by_landing_day(lines),
        "top_words": lambda: W.top_words(lines, 100),
        "top_words_per_file": lambda: W.top_words_per_file(lines, 10),
        "document_frequency": lambda: W.document_frequency(lines),
        "tfidf_per_file": lambda: W.tfidf_per_file(lines),
        "distinct_word_count": lambda: W.distinct_word_count(lines),
        "heavy_hitter_words": lambda: W.heavy_hitter_words(lines, 0.002),
        "word_length_histogram": lambda: W.word_length_histogram(lines),
        "cleaning_loss_report": lambda: W.cleaning_loss_report(lines),
        "bigram_counts": lambda: W.bigram_counts(lines),
        "vocabulary_growth": lambda: W.vocabulary_growth(lines),
        "duplicate_lines": lambda: W.duplicate_lines(lines),
        "file_line_stats": lambda: W.file_line_stats(lines),
    }[name]()


def built_lines() -> pd.DataFrame:
    """Landed lines made up for the test: CRLF ends, blanks, repeats, ties, two days."""
    day1 = dt.datetime(2026, 3, 2, 8, 0)
    day2 = dt.datetime(2026, 3, 3, 23, 59, 59)
    rows = [
        ("/in/a.txt", day1, "The cat, the CAT!\r"),
        ("/in/a.txt", day1, "\r"),
        ("/in/a.txt", day1, "   "),
        ("/in/a.txt", day1, " lead  double  "),
        ("/in/a.txt", day1, "tab\tinside x-ray 42"),
        ("/in/b.txt", day2, "The cat, the CAT!"),
        ("/in/b.txt", day2, "café naïve Kelvin"),
        ("/in/b.txt", day2, ""),
        ("/in/b.txt", day2, "the the the dog"),
        ("/in/c.txt", day2, "zz yy zz yy"),
        ("/in/c.txt", day2, "   "),
    ]
    return pd.DataFrame(
        [
            {"line_id": i + 1, "path": p, "line_no": i + 1, "landed_ts": ts, "value": v}
            for i, (p, ts, v) in enumerate(rows)
        ]
    )


@pytest.fixture(scope="module")
def built(spark):
    pdf = built_lines()
    schema = "line_id bigint, path string, line_no int, landed_ts timestamp_ntz, value string"
    return spark.createDataFrame(pdf, schema), duck_views({"text_lines": pdf})


@pytest.fixture(scope="module")
def small(spark, small_tables):
    path = os.path.join(small_tables, "text_lines.parquet")
    return spark.read.parquet(path), duck_views({"text_lines": path})


@pytest.mark.parametrize("name,sql", REPORTS)
def test_report_on_built_lines(built, name, sql):
    lines, con = built
    assert_same(run(name, lines), con, sql)


@pytest.mark.parametrize("name,sql", REPORTS)
def test_report_on_small_tables(small, name, sql):
    lines, con = small
    assert_same(run(name, lines), con, sql)


def test_counts_add_up_to_tokens(small):
    lines, _ = small
    totals = W.distinct_word_count(lines).first()
    assert W.word_counts(lines).groupBy().sum("cnt").first()[0] == totals["tokens"]


def test_partitioning_does_not_change_counts(small):
    lines, _ = small
    a = sorted(W.word_counts(lines).collect())
    b = sorted(W.word_counts(lines.repartition(7)).collect())
    assert a == b


def test_approx_distinct_words_is_close(small):
    lines, _ = small
    exact = W.distinct_word_count(lines).first()["words"]
    est = W.approx_distinct_words(lines).first()["words_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    assert W.approx_distinct_words(lines).first()["words_estimate"] == est


def test_line_length_quantiles_within_rank_error(small):
    from pyspark.sql import functions as F
    from wordflow.functions.text import strip_cr

    lines, _ = small
    lengths = sorted(r[0] for r in lines.select(F.char_length(strip_cr("value"))).collect())
    n = len(lengths)
    for row in W.line_length_quantiles(lines).collect():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == row.chars]
        assert ranks, row
        lo, hi = (row.q - 0.001) * n, (row.q + 0.001) * n
        assert any(lo - 1 <= r <= hi + 1 for r in ranks), row


def test_document_word_count_totals(spark, small_tables):
    from wordflow.jobs.text import document_word_count

    counts = document_word_count(spark, small_tables)
    got = {r.word: r.cnt for r in counts.collect()}
    assert len(got) == 19435
    assert sum(got.values()) == 79047
    assert got[""] == 1246 and got["the"] == 3237
    con = duck_views({"documents": os.path.join(small_tables, "documents.parquet")})
    assert_same(counts, con, S.DOCUMENT_WORD_COUNT_SQL)


def test_sum_by_key_on_line_items(spark, small_tables):
    from wordflow.jobs.text import quantity_by_return_flag

    con = duck_views({"lineitem": os.path.join(small_tables, "lineitem.parquet")})
    assert_same(quantity_by_return_flag(spark, small_tables), con, S.QUANTITY_BY_RETURN_FLAG_SQL)


def test_words_are_counted_per_file_in_one_step(spark, capsys):
    rows = [("f", "A a1  b\r"), ("f", "a"), ("g", "   "), ("g", ""), ("g", "B"), ("g", None)]
    lines = spark.createDataFrame(rows, "path string, value string")
    counts = W.word_counts_per_file(lines)
    counts.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert rows_of(counts.collect()) == rows_of([("f", "a", 3), ("f", "", 1), ("f", "b", 1), ("g", "", 1), ("g", "b", 1)])
