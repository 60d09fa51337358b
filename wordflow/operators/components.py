"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wordflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (``a``, ``b``) with the smallest vertex it is connected to.

    Each pass moves every vertex to the lowest neighbour of its lowest neighbour,
    renames the edges accordingly and drops those that have become loops, so the
    graph shrinks until no edge is left. "Lowest" follows the ids in the first pass,
    which settles stars at once, and a hash that changes with the pass from then on:
    a chain shrinks by a constant factor whatever the order of its ids, so the number
    of passes grows with the logarithm of the longest chain.

    Vertices are 64-bit integers; edges with a null end are ignored. Returns ``id``
    and ``component``; vertices that only have loops are their own component.
    """
    live = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    labels = None
    turn = 0
    while labels is None or not live.isEmpty():
        order = F.col("b") if turn == 0 else F.xxhash64("b", F.lit(turn))
        ends = live.select("a", "b").union(live.select("b", "a")).union(live.select("a", "a")).union(live.select("b", "b"))
        step = materialize(ends.groupBy("a").agg(F.min_by("b", order).alias("b")), "component-steps")
        moves = step.join(step.select(F.col("a").alias("b"), F.col("b").alias("root")), "b").select("a", "root")
        if labels is None:
            labels = moves.select(F.col("a").alias("id"), F.col("root").alias("label"))
        else:
            labels = labels.join(moves, F.col("label") == F.col("a"), "left").select(
                "id", F.coalesce("root", "label").alias("label")
            )
        live = materialize(
            live.join(moves, "a")
            .select(F.col("root").alias("x"), F.col("b").alias("a"))
            .join(moves, "a")
            .select(F.least("x", "root").alias("a"), F.greatest("x", "root").alias("b"))
            .where("a <> b")
            .distinct(),
            "component-edges",
        )
        turn += 1
    labels = materialize(labels, "component-labels")
    lowest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(lowest, "label").select("id", "component")
