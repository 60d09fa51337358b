"""Rare words that are probably misspellings of a much more frequent word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wordflow.operators.wordcount import word_counts

# Brute force over all pairs of words; expects a view ``word_totals`` (word, cnt).
SPELLING_SUGGESTIONS_SQL = """
SELECT a.word, a.cnt, first(b.word ORDER BY b.cnt DESC, b.word) AS suggestion, max(b.cnt) AS suggestion_cnt
FROM word_totals a JOIN word_totals b
  ON b.cnt >= 10 * a.cnt AND abs(length(a.word) - length(b.word)) <= 1 AND damerau_levenshtein(a.word, b.word) = 1
WHERE a.word <> '' AND b.word <> ''
GROUP BY a.word, a.cnt
"""


def _patterns(word: Column) -> Column:
    """Patterns that two different words share exactly if they are one edit apart.

    ``?`` stands for one letter, replaced or inserted; ``!`` marks two neighbours
    written in alphabetical order. At most 27 words share a pattern.
    """
    size = F.length(word)

    def before(i: Column) -> Column:
        return word.substr(F.lit(1), i)

    def after(i: Column) -> Column:
        return word.substr(i + 1, size)

    def swapped(i: Column) -> Column:
        one, two = word.substr(i + 1, F.lit(1)), word.substr(i + 2, F.lit(1))
        return F.concat(before(i), F.lit("!"), F.least(one, two), F.greatest(one, two), after(i + 2))

    replaced = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.concat(before(i), F.lit("?"), after(i + 1)))
    inserted = F.transform(F.sequence(F.lit(0), size), lambda i: F.concat(before(i), F.lit("?"), after(i)))
    neighbours = F.when(size > 1, F.transform(F.sequence(F.lit(0), size - 2), swapped)).otherwise(F.array().cast("array<string>"))
    return F.concat(replaced, inserted, neighbours)


def spelling_suggestions(lines: DataFrame, factor: int = 10) -> DataFrame:
    """For each cleaned word, the most frequent word one edit away with ``factor`` times its count.

    An edit inserts, deletes or replaces one letter or swaps two neighbours; ties go
    to the first word in code point order. Words without such a neighbour are left
    out. Returns ``word, cnt, suggestion, suggestion_cnt``. Works on distinct words;
    the patterns of a word take the square of its length.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more")
    words = word_counts(lines).where("word <> ''")
    rank = F.struct((-F.col("cnt")).alias("order"), F.col("word").alias("suggestion"))
    shared = words.select("word", "cnt", F.explode(_patterns(F.col("word"))).alias("pattern")).groupBy("pattern").agg(
        F.min(rank).alias("best"), F.collect_list(F.struct("word", "cnt")).alias("words")
    )
    # A word's own count never reaches a multiple of itself, so the best word of a pattern is another one.
    found = shared.where(F.size("words") > 1).select("best", F.inline("words")).where(-F.col("best.order") >= factor * F.col("cnt"))
    return found.groupBy("word", "cnt").agg(F.min("best").alias("best")).select(
        "word", "cnt", "best.suggestion", (-F.col("best.order")).alias("suggestion_cnt")
    )
