"""Classes of similar items, from lists of items that may be similar.

A similarity join finds candidates through an inverted index: items posted under the
same key may be linked. Comparing every two items of a key takes the square of its
length, so keys are settled in two steps:

1. Every item of a key is compared with one leader. The links found merge items into
   classes, which settles the keys of near copies, however long they are.
2. Keys that still hold several classes join their items into clusters. In each
   cluster, the items outside its largest class are compared with all of its items,
   in blocks of bounded size, by an exact set-at-a-time join inside the block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from wordflow.operators.components import connected_components
from wordflow.session import materialize, session_conf

BLOCK = 2000

#: Lets Spark drop rows without a partner before they are shuffled, by a Bloom filter over the keys of the smaller
#: side. The filter has a fixed largest size; if there are more keys than fit it, it only drops fewer rows.
#: Spark makes it from a side with a condition only, so such sides repeat a condition that holds for all of their rows.
BLOOM_JOINS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


def linked_classes(
    postings: DataFrame,
    likely: Callable[[DataFrame], DataFrame],
    contents: Callable[[DataFrame], DataFrame],
    linked: Callable[[Column, Column], Column],
    across: Callable[[pd.Series, pd.Series], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Classes of items connected by links; items without a link may be left out.

    ``postings`` has ``key``, ``id`` (64-bit integers) and ``leads``; two items are
    candidates if they share a key under which one of them leads. ``likely`` drops
    pairs (``a`` < ``b``) that a cheap test rules out, ``contents`` gives ``id`` and
    ``content`` of given ids, ``linked`` says whether two contents are linked, and
    ``across`` returns the positions of all linked pairs between two lists of
    contents. Returns ``id`` and ``component``, the smallest id of the class.
    """
    # Written once for both passes over it; the second then drops keys without a leader before its shuffle.
    postings = materialize(postings.select("key", "id", "leads"), "postings")
    # Written before the join, so that both sides are shuffled for it alone and a hot key can be split.
    leaders = materialize(
        postings.groupBy("key")
        .agg(F.min(F.when(F.col("leads"), F.col("id"))).alias("leader"), F.min("id").alias("low"), F.max("id").alias("high"))
        .where("low < high AND leader IS NOT NULL"),
        "leaders",
    )
    with session_conf(postings.sparkSession, BLOOM_JOINS):
        shared = leaders.where("low < high").select("key", "leader")
        met = materialize(postings.join(shared, "key").where("id <> leader").select("key", "id", "leader"), "led-postings")
    pairs = met.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    pairs = materialize(likely(pairs).select("a", "b"), "likely-pairs")
    # Written first, so that Spark knows whether the ids are few enough to be sent to the texts.
    ids = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "content-ids")
    found = materialize(contents(ids), "contents")
    for end in ("a", "b"):
        pairs = pairs.join(found.select(F.col("id").alias(end), F.col("content").alias(f"content_{end}")), end)
    links = materialize(pairs.where(linked(F.col("content_a"), F.col("content_b"))).select("a", "b"), "links")
    classes = materialize(connected_components(links), "classes")

    # The leader has met all items of its key; the others are still open if they are in several classes.
    placed = met.join(classes, "id", "left").select("key", "id", "leader", F.coalesce("component", "id").alias("class"))
    unsettled = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    ties = materialize(placed.join(unsettled.select("key"), "key").select("id", "leader", "class").distinct(), "open-items")
    if ties.isEmpty():
        return classes
    clusters = connected_components(ties.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    items = materialize(
        clusters.select("id", F.col("component").alias("cluster"))
        .join(classes, "id", "left")
        .select("id", "cluster", F.coalesce("component", "id").alias("class")),
        "clusters",
    )
    more = _links_in_clusters(items, contents, across)
    both = materialize(classes.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more), "all-links")
    return connected_components(both)


def _links_in_clusters(
    items: DataFrame, contents: Callable, across: Callable[[pd.Series, pd.Series], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Links between items of different classes in one cluster, one per item and class met."""
    sizes = items.groupBy("cluster", "class").agg(F.count(F.lit(1)).alias("n"))
    sizes = materialize(
        sizes.groupBy("cluster").agg(F.sum("n").alias("n"), F.max(F.struct("n", "class")).alias("core")), "cluster-sizes"
    )
    bins = 1 + sizes.agg(F.sum("n")).first()[0] // BLOCK
    # A link holds wherever it is found, so small clusters share a block.
    place = F.when(F.col("n") > BLOCK, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins)) - bins)
    placed = items.join(sizes, "cluster").select(
        "id",
        "class",
        place.alias("place"),
        (F.col("class") != F.col("core.class")).alias("asks"),
        F.ceil(F.col("n") / BLOCK).alias("blocks"),
        F.ceil((F.col("n") - F.col("core.n")) / BLOCK).alias("asking"),
    )
    placed = materialize(placed.where("asking > 0"), "open-clusters")
    placed = materialize(placed.join(contents(placed.select("id")), "id"), "cluster-contents")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return rows.select("place", block.alias(own), every.alias(other), "id", "class", "content")

    def join(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        i, j = across(left["content"], right["content"]) if len(left) and len(right) else ([], [])
        out = pd.DataFrame({"a": left["id"].to_numpy()[i], "b": right["id"].to_numpy()[j], "of": right["class"].to_numpy()[j]})
        return out[left["class"].to_numpy()[i] != out["of"]].drop_duplicates(["a", "of"])[["a", "b"]]

    keys = ["place", "asking", "blocks"]
    asking = dealt(placed.where("asks"), "asking", "blocks").groupBy(*keys)
    return asking.cogroup(dealt(placed, "blocks", "asking").groupBy(*keys)).applyInPandas(join, "a long, b long")
