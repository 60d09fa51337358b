"""Word counts over lines of landed text, and reports built on them.

Input is a DataFrame of stored lines with a string column (``value`` by
default); per-file and per-day reports also use ``path`` and ``landed_ts``.
Words follow :mod:`wordflow.functions.text`.

Counting plan (but for counts per file, see :func:`word_counts_per_file`): raw tokens are counted first, then the distinct raw tokens are
cleaned and their counts summed per cleaned word. Both steps are hash
aggregations with a map-side partial stage, so a very frequent word (or one
file holding a large share of all lines) is folded on the map side before the
shuffle and no task receives more than one row per distinct key and map task.
The cleaning regex runs once per distinct raw token instead of once per
occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from wordflow.functions.text import (
    char_length,
    clean_word,
    line_tokens,
    line_words,
    lines_of,
    raw_tokens,
    strip_cr,
)
from wordflow.session import materialize


def _keys(by: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in by]


def tokenize(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row ``token`` per raw token of each line (null lines give none), with ``keep`` columns."""
    return lines.select(*keep, F.explode(line_tokens(value)).alias("token"))


def raw_token_counts(lines: DataFrame, by: Sequence[str | Column] = (), value: str = "value") -> DataFrame:
    """Occurrences of each raw token (per group of ``by``): ``*by, token, cnt``."""
    keys = _keys(by)
    # The line without its CR is projected once, so the split below reads it
    # instead of re-evaluating the regex in each branch of the token rule.
    stripped = lines.select(*keys, strip_cr(value).alias("_text"))
    exploded = stripped.select(*stripped.columns[:-1], F.explode(raw_tokens("_text")).alias("token"))
    names = exploded.columns[:-1]
    return exploded.groupBy(*names, "token").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts(lines: DataFrame, by: Sequence[str | Column] = (), value: str = "value") -> DataFrame:
    """Cleaned word counts (per group of ``by``): ``*by, word, cnt``.

    ``cnt`` sums to the number of raw tokens; case, file grouping, row order and
    partitioning do not change the result.
    """
    raw = raw_token_counts(lines, by, value)
    names = raw.columns[:-2]
    return raw.groupBy(*names, clean_word("token").alias("word")).agg(
        F.sum("cnt").cast("bigint").alias("cnt")
    )


def word_counts_per_file(lines: DataFrame, value: str = "value") -> DataFrame:
    """Cleaned word counts of every file: ``path, word, cnt``.

    Lines are cleaned whole and words counted in one step. Within a file few raw tokens repeat, so
    counting those first would only hold a second, larger table in each task's memory.
    """
    words = lines.select("path", F.explode(line_words(value)).alias("word"))
    return words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))


def _ranked(counts: DataFrame, k: int, partition: Sequence[str] = ()) -> DataFrame:
    """Top ``k`` rows by ``cnt`` descending, then ``word`` ascending, with ``rank``.

    Within groups this is a ``row_number`` filter, which Spark executes as a
    partial per-task group limit before the shuffle and a final one after it, so
    a group with a huge vocabulary still moves at most ``k`` rows per map task.
    """
    order = [F.desc("cnt"), F.asc("word")]
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_words(lines: DataFrame, k: int = 100, value: str = "value") -> DataFrame:
    """The ``k`` most frequent cleaned words: ``rank, word, cnt``."""
    return _ranked(word_counts(lines, value=value), k).select(
        F.col("rank").cast("int"), "word", "cnt"
    )


def top_words_per_file(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """The ``k`` most frequent cleaned words of every file: ``path, rank, word, cnt``."""
    counts = word_counts_per_file(lines, value)
    return _ranked(counts, k, ["path"]).select(
        "path", F.col("rank").cast("int"), "word", "cnt"
    )


def document_frequency(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per cleaned word, the files it occurs in and its occurrences: ``word, files, cnt``."""
    per_file = word_counts_per_file(lines, value)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def tfidf_per_file(lines: DataFrame, value: str = "value") -> DataFrame:
    """TF-IDF of every cleaned word in every file: ``path, word, tf, idf, tfidf``.

    tf is the word's share of the file's words; idf is ``ln(N / files with the
    word)``. File totals and document frequencies are aggregations joined back
    on their keys, so no task holds a whole file or a whole word's postings.
    """
    per_file = materialize(word_counts_per_file(lines, value), "tfidf-counts")
    file_totals = per_file.groupBy("path").agg(F.sum("cnt").alias("file_words"))
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    # Every file has at least one piece unless all its lines are blank, so the
    # files are counted from the lines, not from the word counts.
    n_files = lines.select("path").distinct().count()
    scored = (
        per_file.join(file_totals, "path")
        .join(doc_freq, "word")
        .select(
            "path",
            "word",
            (F.col("cnt") / F.col("file_words")).alias("tf"),
            F.log(F.lit(float(n_files)) / F.col("files")).alias("idf"),
        )
    )
    return scored.withColumn("tfidf", F.col("tf") * F.col("idf"))


def distinct_word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: ``words`` (distinct cleaned words) and ``tokens`` (all pieces)."""
    return word_counts(lines, value=value).agg(
        F.count(F.lit(1)).alias("words"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("tokens"),
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01, value: str = "value") -> DataFrame:
    """HyperLogLog++ estimate of the distinct cleaned words: ``words_estimate``.

    With ``rsd=0.01`` the estimate is within 2% in about 95% of inputs. Each task
    keeps one fixed-size sketch, so nothing per word is shuffled. The same input
    gives the same estimate.
    """
    words = lines.select(F.explode(line_words(value)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("words_estimate"))


def heavy_hitter_words(lines: DataFrame, share: float = 0.002, value: str = "value") -> DataFrame:
    """Cleaned words making up at least ``share`` of all occurrences: ``word, est_cnt``.

    The counts are exact (``est_cnt`` equals the true count), which is the
    tightest answer the report allows.
    """
    counts = materialize(word_counts(lines, value=value), "word-counts")
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    return counts.where(F.col("cnt") >= F.lit(share * total)).select(
        "word", F.col("cnt").alias("est_cnt")
    )


def word_length_histogram(lines: DataFrame, value: str = "value") -> DataFrame:
    """Cleaned words by length: ``length, words, cnt``."""
    return (
        word_counts(lines, value=value)
        .groupBy(F.length("word").cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("words"), F.sum("cnt").cast("bigint").alias("cnt"))
    )


def cleaning_loss_report(lines: DataFrame, value: str = "value") -> DataFrame:
    """Raw tokens that lose characters in cleaning: ``token, cleaned, cnt``."""
    raw = raw_token_counts(lines, value=value)
    return raw.where(F.col("token").rlike("[^a-zA-Z]")).select(
        "token", clean_word("token").alias("cleaned"), "cnt"
    )


def adjacent_pairs(words: Column) -> Column:
    """Consecutive pairs ``struct(first, second)`` of an array of words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, n),
        F.slice(words, 2, n),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )


def non_empty_words(value: Column | str) -> Column:
    """Cleaned words of a line with the empty words removed, order kept."""
    return F.filter(line_words(value), lambda w: w != "")


def bigram_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adjacent non-empty cleaned word pairs within lines: ``first, second, cnt``."""
    pairs = lines.select(F.explode(adjacent_pairs(non_empty_words(value))).alias("p"))
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def landing_day(ts: str = "landed_ts") -> Column:
    """Calendar date of a landing time."""
    return F.to_date(F.col(ts))


def word_count_by_landing_day(lines: DataFrame, value: str = "value") -> DataFrame:
    """Cleaned word counts per landing day: ``day, word, cnt``."""
    return word_counts(lines, by=[landing_day().alias("day")], value=value)


def vocabulary_growth(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per landing day: distinct words, words first seen that day, vocabulary so far.

    The running vocabulary is a window over the per-day rows only (one row per
    day), never over words.
    """
    day_words = materialize(
        word_counts(lines, by=[landing_day().alias("day")], value=value).select("day", "word"),
        "day-words",
    )
    first_seen = day_words.groupBy("word").agg(F.min("day").alias("day"))
    new_per_day = first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    words_per_day = day_words.groupBy("day").agg(F.count(F.lit(1)).alias("words"))
    days = lines.select(landing_day().alias("day")).distinct()
    per_day = (
        days.join(words_per_day, "day", "left")
        .join(new_per_day, "day", "left")
        .select(
            "day",
            F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
            F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words"),
        )
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("vocabulary", F.sum("new_words").over(running).cast("bigint"))


def duplicate_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Line texts on two or more rows: ``text, occurrences, files, first_line_id``.

    Counted per (text, path) first, then per text, so a text repeated in a huge
    number of rows or files is reduced map-side at both steps.
    """
    per_file = lines.groupBy(strip_cr(value).alias("text"), "path").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id")
    )
    return (
        per_file.groupBy("text")
        .agg(
            F.sum("n").cast("bigint").alias("occurrences"),
            F.count(F.lit(1)).alias("files"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .where(F.col("occurrences") >= 2)
    )


def file_line_stats(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per file: lines, empty, blank and CRLF lines, tokens, characters, longest line."""
    text = strip_cr(value)
    chars = char_length(text)
    return (
        lines
        .select("path", "landed_ts", F.col(value).alias("_v"), text.alias("_t"), chars.alias("_c"))
        .groupBy("path")
        .agg(
            F.min("landed_ts").alias("landed_ts"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("_t") == "", 1)).alias("empty_lines"),
            F.count(F.when((F.col("_t") != "") & (F.rtrim("_t") == ""), 1)).alias("blank_lines"),
            F.count(F.when(F.col("_v").endswith("\r"), 1)).alias("crlf_lines"),
            F.sum(F.size(line_tokens("_v"))).cast("bigint").alias("tokens"),
            F.sum("_c").cast("bigint").alias("chars"),
            F.max("_c").cast("int").alias("max_line_chars"),
        )
    )


def line_length_quantiles(
    lines: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10000,
    value: str = "value",
) -> DataFrame:
    """Approximate quantiles of line length in code points: ``q, chars``.

    ``percentile_approx`` keeps a bounded sketch per task; with accuracy 10000
    the rank error is at most n/10000.
    """
    qs = [float(q) for q in quantiles]
    est = lines.agg(
        F.percentile_approx(char_length(strip_cr(value)), qs, accuracy).alias("v")
    )
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("chars"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.chars").cast("int").alias("chars"))


def text_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row ``value`` per line of multi-line texts; null texts give none."""
    return docs.select(F.explode(lines_of(text)).alias("value"))


def sum_by_key(df: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Pair each row's key with its weight (1 by default) and add per key: ``key, rows, total``."""
    w = F.col(weight) if weight else F.lit(1)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.sum(w).alias("total"))
