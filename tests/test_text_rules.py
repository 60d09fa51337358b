"""Tokenizing and cleaning rules on small lines, including odd ones."""

import random

from pyspark.sql import functions as F

from wordflow.functions.text import clean_word, line_tokens, line_words, raw_tokens
from wordflow.operators.wordcount import word_counts
from wordflow.sinks.text import format_counts

# Lines with the odd cases the rules must handle (made up for the test).
ODD_LINES = [
    ("Hello, hello WORLD!", ["Hello,", "hello", "WORLD!"], ["hello", "hello", "world"]),
    ("", [""], [""]),
    ("   ", [], []),
    (" a  b  ", ["", "a", "", "b"], ["", "a", "", "b"]),
    ("a\tb a-b", ["a\tb", "a-b"], ["ab", "ab"]),
    ("123 --", ["123", "--"], ["", ""]),
    ("Don't café", ["Don't", "café"], ["dont", "caf"]),
    ("\u212a", ["\u212a"], [""]),  # the Kelvin sign, whose lower case is ASCII k
]


def java_split(line: str) -> list[str]:
    """``String.split(" ")`` of the JDK: trailing empty pieces dropped."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_tokens_and_words_of_odd_lines(spark):
    df = spark.createDataFrame([(x[0],) for x in ODD_LINES], "value string")
    got = df.select("value", raw_tokens("value").alias("t"), line_words("value").alias("w")).collect()
    by_line = {r.value: (r.t, r.w) for r in got}
    for line, tokens, words in ODD_LINES:
        assert by_line[line] == (tokens, words)


def test_word_count_of_odd_lines_as_text(spark):
    df = spark.createDataFrame([(x[0],) for x in ODD_LINES], "value string")
    lines = [r.value for r in format_counts(word_counts(df)).collect()]
    assert sorted(lines) == [",6", "a,1", "ab,2", "b,1", "caf,1", "dont,1", "hello,2", "world,1"]


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("x",)], "value string")
    assert word_counts(df).collect() == [("x", 1)]


def test_one_trailing_cr_is_dropped(spark):
    df = spark.createDataFrame([("a b\r",), ("c\r\r",), ("\r",), ("d\re",)], "value string")
    got = [r.t for r in df.select(line_tokens("value").alias("t")).collect()]
    assert got == [["a", "b"], ["c\r"], [""], ["d\re"]]


def test_split_matches_the_jdk_on_random_lines(spark):
    rng = random.Random(7)
    alphabet = [" ", "a", "B", "\t", "-", "é"]
    lines = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(3000)})
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.value: r.t for r in df.select("value", raw_tokens("value").alias("t")).collect()}
    for line in lines:
        assert got[line] == java_split(line), repr(line)


def test_clean_word_keeps_ascii_letters_lowercased(spark):
    df = spark.createDataFrame([("ÀbC-d9KZ",)], "t string")
    assert df.select(clean_word(F.col("t"))).first()[0] == "bcdz"


def test_tokenize_gives_one_row_per_token(spark):
    from wordflow.operators.wordcount import tokenize

    df = spark.createDataFrame([(1, " a  b  "), (2, None), (3, "")], "id int, value string")
    got = [(r.id, r.token) for r in tokenize(df, keep=["id"]).collect()]
    assert got == [(1, ""), (1, "a"), (1, ""), (1, "b"), (3, "")]
