"""Spelling suggestions, by hand and against all pairs of words."""

from tests.conftest import assert_same, duck_views, rows_of
from wordflow.operators.spelling import SPELLING_SUGGESTIONS_SQL, spelling_suggestions
from wordflow.operators.wordcount import word_counts
from wordflow.session import read_table


def test_suggests_each_kind_of_edit(spark):
    # Made-up misspellings: a swap, a missing, an extra and a wrong letter, then two edits and a word too frequent.
    lines = ["house " * 20 + "hosue huse houuse mouse huose hoseu", "a " * 10 + "b", "cat " * 9 + "cut", None, ""]
    found = spelling_suggestions(spark.createDataFrame([(x,) for x in lines], "value string"))
    wrong = ["hosue", "huse", "houuse", "mouse", "huose"]
    assert rows_of(found.collect()) == rows_of([(w, 1, "house", 20) for w in wrong] + [("b", 1, "a", 10)])


def test_equals_the_comparison_of_all_pairs(spark, small_tables):
    lines = read_table(spark, small_tables, "text_lines")
    con = duck_views({"word_totals": word_counts(lines).toPandas()})
    assert_same(spelling_suggestions(lines), con, SPELLING_SUGGESTIONS_SQL)
