"""Mixing document sources to target weights by weighted sampling without replacement.

Each source gets a share of all words by its weight, at most three times its own size.
A target beyond the source's size is met by complete epochs first; only the rest is
selected. Documents are selected in the order of Efraimidis-Spirakis keys, exponential
numbers divided by the document's quality weight, until their sizes add up to the rest.
The keys come from a hash of the document's id, so reruns agree.

Sizes are summed up within slices of the key range and then over the slices, so a
source that holds most documents is sorted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wordflow.session import materialize

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
#: Documents in a slice of a source, on average.
SLICE = 5000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn. What a source
    cannot hold is shared out among the others by weight: the sources that fill up are
    those with the least room for their weight, found in that order in one pass.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    room = F.col("source_size") * F.lit(float(MOST_EPOCHS))
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)).withColumn("room", room)
    order = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    total = F.sum("source_size").over(every)
    filled_before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("full", F.col("room") * weight_left <= F.col("weight") * (total - filled_before))
    rest = total - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("room")).otherwise(F.least("room", F.col("weight") * rest / open_weight))
    return rows.withColumn("target", target).drop("weight", "room", "full")


def mix_sources(documents: DataFrame, ratings: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How many words of each document the mix takes.

    Reads ``doc_id``, ``source`` and ``text``. ``ratings`` has a positive ``rating`` by
    ``doc_id`` for some of them (1 for the others): a document rated 2 tends to be taken
    before one rated 1. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (both of its source), ``taken`` (words taken, repeats counted) and ``copies``.
    The document at the end of a selection is taken if that brings the source nearer to
    its target. Documents without words are never taken. Rows without ``doc_id`` or
    ``source`` take part like others.
    """
    # Texts are reduced to their sizes before anything is shuffled.
    sizes = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    rated = sizes.join(ratings.groupBy("doc_id").agg(F.max("rating").alias("rating")), "doc_id", "left")
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) + 0.5) / float(1 << 53)
    key = -F.log(chance) / F.coalesce("rating", F.lit(1.0))
    docs = materialize(rated.select("doc_id", "source", "size", key.alias("key")), "document-keys")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = materialize(source_targets(sources, weights).withColumnRenamed("source", "of"), "source-targets")
    placed = docs.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "slice", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("documents") / SLICE))
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = materialize(
        placed.groupBy("source", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select(
            F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("earlier")
        ),
        "key-slices",
    )
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    before = F.col("earlier") + F.coalesce("before", F.lit(0))
    return (
        placed.drop("of")
        .withColumn("before", F.sum("size").over(within))
        .join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("epochs", epochs)
        .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + (before + F.col("size") / 2 <= rest).cast("long")).otherwise(0))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )
