"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names inside a sentence and units after a
number become typed placeholders, other words are lower-cased. Runs of eight template
tokens are hashed and joined with those of the benchmark. Where runs match, the values
behind the placeholders are compared: a re-parameterised question replaces a name by the
same other name throughout, text that merely looks alike doesn't. Equal numbers may stand
for different quantities, so each may be replaced by another one.

A shared figure of speech is no leak: the runs that match must make up a share of the item.
Questions too short for such a run, or with too few plain words in each, must be there as a
whole; numbers and units may differ if the question has enough other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wordflow.session import materialize

WINDOW = 8
#: Least number of plain words in a run that is searched for.
PLAIN_WORDS = 4
#: Share of an item's runs that a document must hold in one place.
LEAST_SHARE = 0.3
#: Least number of tokens of an item that is searched for as a whole, and of its words for other numbers to count.
LEAST_TOKENS, LEAST_WORDS = 4, 3
#: Benchmark runs are broadcast up to this number (16 bytes each), and joined by a shuffle beyond.
BROADCAST_RUNS = 1_000_000
UNITS = (
    "mm", "cm", "m", "km", "inches", "feet", "yards", "miles", "mg", "g", "kg", "tons", "ounces", "pounds", "ml", "l", "litres",
    "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent",
)

_NUMBER, _UNIT, _NAME = "\u0001", "\u0002", "\u0003"
_MARKS = f"{_NUMBER}{_UNIT}{_NAME}"


def template_tokens(text: Column) -> Column:
    """Tokens of a text; the value behind a placeholder follows its type's mark."""
    marked = F.regexp_replace(F.translate(text, _MARKS, "   "), r"[0-9]+(?:[.,:/][0-9]+)*", f" {_NUMBER}$0 ")
    marked = F.regexp_replace(marked, rf"({_NUMBER}[^ ]+ +)({'|'.join(UNITS)})\b", f"$1{_UNIT}$2")
    # A capital inside a sentence: after a letter or comma and one space.
    marked = F.regexp_replace(marked, r"(?<=[\p{L},] )\p{Lu}\p{Ll}+", f"{_NAME}$0")
    return F.array_remove(F.split(marked, rf"[^\p{{L}}\p{{M}}0-9.,:/{_MARKS}]+|[.,:/]+(?![0-9])"), "")


def _shape(token: Column) -> Column:
    mark = F.substring(token, 1, 1)
    return F.when(mark <= _NAME, mark).otherwise(F.lower(token))


def _bound(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _runs(tokens: Column, make, width: int = WINDOW) -> Column:
    """``make(first position, tokens)`` for every run of ``width`` tokens."""

    def every(t: Column) -> Column:
        starts = F.when(F.size(t) >= width, F.sequence(F.lit(1), F.size(t) - (width - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: make(i, t))

    return _bound(tokens, every)


def _run_hashes(text: Column) -> Column:
    return _runs(F.transform(template_tokens(text), _shape), lambda i, t: F.xxhash64(F.slice(t, i, F.lit(WINDOW))))


def _slotted_runs(text: Column) -> Column:
    """The runs of a text with enough plain words: hash, position and the values of the placeholders."""

    def run(i: Column, t: Column) -> Column:
        own = F.slice(t, i, F.lit(WINDOW))
        slots = F.filter(own, lambda token: F.substring(token, 1, 1) <= _NAME)
        return F.struct(i.alias("at"), F.xxhash64(F.transform(own, _shape)).alias("hash"), slots.alias("values"))

    return F.filter(_runs(template_tokens(text), run), lambda r: F.size(r["values"]) <= WINDOW - PLAIN_WORDS)


def _word_runs(text: Column, width: int, any_number: bool) -> Column:
    """Position and hash of every run of ``width`` tokens, without upper case, and without the numbers and units if any will do."""

    def written(token: Column) -> Column:
        mark = F.substring(token, 1, 1)
        plain = F.lower(F.translate(token, _MARKS, ""))
        return F.when(mark <= _UNIT, mark).otherwise(plain) if any_number else plain

    def run(i: Column, t: Column) -> Column:
        return F.struct(i.alias("at"), F.xxhash64(F.slice(t, i, F.lit(width)), F.lit(any_number)).alias("hash"))

    return _runs(F.transform(template_tokens(text), written), run, width)


def _sendable(runs: DataFrame) -> DataFrame:
    return F.broadcast(runs) if runs.count() <= BROADCAST_RUNS else runs


def _whole_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Places that hold all of an item: all of its runs, which are as long as the item if it is short."""
    tokens = template_tokens(F.col("text"))
    words = F.size(F.filter(tokens, lambda t: ~F.substring(t, 1, 1).isin(_NUMBER, _UNIT)))
    items = items.select("item_id", "text", F.size(tokens).alias("size"), words.alias("words"))
    items = items.where((F.col("words") > 0) & (F.col("size") >= LEAST_TOKENS))
    kind = {"width": F.least("size", F.lit(WINDOW)), "any_number": F.col("words") >= LEAST_WORDS}
    items = materialize(items.withColumns(kind), "whole-items")
    kinds = items.select(*kind).distinct().collect()
    if not kinds:
        return None
    own = [F.when((F.col("width") == width) & (F.col("any_number") == loose), _word_runs(F.col("text"), width, loose)) for width, loose in kinds]
    runs = items.select("item_id", F.xxhash64("text").alias("item"), F.coalesce(*own).alias("runs"))
    runs = runs.select("item_id", "item", F.size("runs").alias("needed"), F.explode("runs").alias("run"))
    runs = runs.select("item_id", "item", "needed", F.col("run.at").alias("item_at"), F.col("run.hash").alias("hash"))
    # One reading of the texts for all lengths.
    every = F.flatten(F.array(*(_word_runs(F.col("text"), width, loose) for width, loose in kinds)))
    met = texts.select("doc_id", F.explode(every).alias("run")).select("doc_id", "run.*").join(_sendable(runs), "hash")
    place = F.col("at") - F.col("item_at")
    held = met.groupBy("doc_id", "item_id", "item", "needed", place.alias("place")).agg(F.countDistinct("at").alias("runs")).where("runs = needed")
    # Whether the numbers are the item's own too, is judged on the few texts found.
    spoken = held.join(texts, "doc_id").join(items.select("item_id", F.col("text").alias("asked"), F.xxhash64("text").alias("item")), ["item_id", "item"])

    def plain(text: str) -> Column:
        return F.concat(F.lit(" "), F.lower(F.translate(F.array_join(template_tokens(F.col(text)), " "), _MARKS, "")), F.lit(" "))

    return spoken.select("doc_id", "item_id", "runs", F.contains(plain("text"), plain("asked")).alias("verbatim"))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items, as they are or re-parameterised.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. They are compared by runs of eight template tokens, four of them plain words at
    least. A document holds an item if one place has at least 30% of the item's runs, each
    with the item's own values or with names that are replaced consistently throughout the
    place. An item without such a run is held by documents that contain all of it; if it
    has three words or more, its numbers and units may differ. Returns ``doc_id``,
    ``item_id``, ``runs`` (number shared in the best place) and ``verbatim`` (whether
    all values are the item's own). Null and empty texts, items of nothing but
    numbers and units, and items of fewer than four tokens match nothing.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    items = materialize(items.withColumn("runs", _slotted_runs(F.col("text"))), "benchmark-runs")
    runs = items.select("item_id", F.size("runs").alias("total"), F.explode("runs").alias("run")).select("item_id", "total", "run.*")
    wanted = _sendable(runs.select("hash").distinct())
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    suspects = materialize(
        texts.select("doc_id", F.explode(_run_hashes(F.col("text"))).alias("hash")).join(wanted, "hash", "left_semi").select("doc_id").distinct(),
        "suspect-documents",
    )
    found = texts.join(suspects, "doc_id", "left_semi").select("doc_id", F.explode(_slotted_runs(F.col("text"))).alias("run"))
    found = found.select("doc_id", "run.at", "run.hash", F.col("run.values").alias("own"))
    met = found.join(runs.select("hash", "item_id", "total", F.col("at").alias("item_at"), "values"), "hash").withColumn(
        "place", F.col("at") - F.col("item_at")
    )
    slots = F.explode_outer(F.arrays_zip(F.col("values").alias("theirs"), F.col("own").alias("ours")))
    place = ["doc_id", "item_id", "place"]
    # No larger than the item: in one place, each of its runs is met once.
    same_value = Window.partitionBy(*place, "slot.theirs")
    steady = ~F.col("slot.theirs").startswith(_NAME) | (F.min("slot.ours").over(same_value) == F.max("slot.ours").over(same_value))
    judged = (
        met.select(*place, "total", "at", slots.alias("slot"))
        .select(*place, "total", "at", steady.alias("steady"), (F.col("slot.theirs") == F.col("slot.ours")).alias("same"))
        .groupBy(*place, "total", "at")
        .agg(F.coalesce(F.min("steady"), F.lit(True)).alias("steady"), F.coalesce(F.min("same"), F.lit(True)).alias("verbatim"))
    )
    held = (
        judged.groupBy(*place)
        .agg(F.count_if(F.col("steady") | F.col("verbatim")).alias("runs"), F.min("verbatim").alias("verbatim"), F.max("total").alias("total"))
        .where((F.col("runs") > 0) & (F.col("runs") >= LEAST_SHARE * F.col("total")))
        .select("doc_id", "item_id", "runs", "verbatim")
    )
    whole = _whole_items(texts, items.where(F.size("runs") == 0).select("item_id", "text"))
    held = held if whole is None else held.union(whole)
    return held.groupBy("doc_id", "item_id").agg(F.max("runs").alias("runs"), F.max("verbatim").alias("verbatim"))
