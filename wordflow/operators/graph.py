"""Word co-occurrence graph and a PageRank-style ranking of its words.

Nodes are cleaned words that stand next to a different word in some line;
an undirected edge ``a - b`` weighs how often ``a`` and ``b`` are adjacent in
either order. Ranks start at ``1/N`` and each update gives
``r'(v) = (1-d)/N + d * sum_u r(u) * w(u,v) / W(u)`` with ``W(u)`` the total
weight at ``u``.

Plan: the normalized edge list is built once, hash-partitioned by source word,
sorted by it and stored as a reliable checkpoint. Each update joins it with the current
ranks (co-partitioned, so the edges are neither shuffled nor sorted again) and sums the
contributions per target word with a map-side partial aggregation. Ranks are
checkpointed every few updates to keep the lineage short; nothing is
collected to the driver except the node count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wordflow.operators.wordcount import adjacent_pairs, non_empty_words
from wordflow.session import materialize, shared_dir


def cooccurrence_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """Undirected adjacency weights as directed rows ``src, dst, w`` (both ways).

    Each pair is counted once, in one order of its words, and stored before it is turned round.
    """
    pairs = (
        lines
        .select(F.explode(adjacent_pairs(non_empty_words(value))).alias("p"))
        .select(F.col("p.first").alias("a"), F.col("p.second").alias("b"))
        .where(F.col("a") != F.col("b"))
    )
    either = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("w"))
    counted = materialize(either, "adjacent-words")
    return counted.toDF("src", "dst", "w").unionByName(counted.toDF("dst", "src", "w"))


def cooccurrence_rank(
    lines: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    checkpoint_every: int = 5,
    value: str = "value",
) -> DataFrame:
    """Rank of every node of the co-occurrence graph after ``iterations`` updates."""
    spark = lines.sparkSession
    shared_dir(spark)
    edges = cooccurrence_edges(lines, value)
    weight = edges.groupBy("src").agg(F.sum("w").alias("total"))
    parts = spark.sparkContext.defaultParallelism
    shares = (
        edges.join(weight, "src")
        .select("src", "dst", (F.col("w") / F.col("total")).alias("share"))
        .repartition(parts, "src")
        .sortWithinPartitions("src")
        .checkpoint()
    )
    # Nodes come from the stored edge list, so the text is not read again.
    nodes = shares.select(F.col("src").alias("word")).distinct()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "word string, rank double")
    base = (1.0 - damping) / n
    ranks = nodes.select("word", F.lit(1.0 / n).alias("rank"))
    for i in range(1, iterations + 1):
        contrib = (
            shares.join(ranks.withColumnRenamed("word", "src"), "src")
            .groupBy(F.col("dst").alias("word"))
            .agg(F.sum(F.col("share") * F.col("rank")).alias("s"))
        )
        ranks = contrib.select("word", (F.lit(base) + F.lit(damping) * F.col("s")).alias("rank"))
        if i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint()
    return ranks
