"""Dataset profiling: row counts, rows per partition, totals gathered during an action."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, functions as F


def cached_row_count(df: DataFrame) -> DataFrame:
    """Count rows of a table cached for a second pass; one row ``rows``.

    The table is cached before the first count, counted again from the cache
    (the two counts must agree) and released afterwards.
    """
    cached = df.cache()
    try:
        first = cached.count()
        second = cached.count()
    finally:
        cached.unpersist()
    if first != second:
        raise RuntimeError(f"cached count changed between passes: {first} != {second}")
    return df.sparkSession.createDataFrame([(first,)], "rows bigint")


def place_by_id(df: DataFrame, id_col: str, partitions: int) -> DataFrame:
    """Place each row into partition ``id mod partitions``."""
    return df.repartitionById(partitions, F.pmod(F.col(id_col), F.lit(partitions)).cast("int"))


def rows_per_partition(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows held by every partition of ``df``, empty ones reported as 0.

    Counting happens in each partition before anything moves; the per-partition
    counts (one row per non-empty partition) are then joined onto the full range
    of partition numbers.
    """
    n = partitions if partitions is not None else df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    ids = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition"))
    return ids.join(counts, "partition", "left").select(
        "partition", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def _noop_action(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


def observed_total(
    df: DataFrame,
    col: str | Column,
    action: Callable[[DataFrame], None] = _noop_action,
) -> DataFrame:
    """Total ``col`` as a side result of another action over the same rows.

    The sum and the row count are Spark observed metrics: each task adds its
    share and the driver receives the merged values when ``action`` finishes,
    so the total is the true one, not a per-task copy. One row ``total, rows``.
    """
    c = F.col(col) if isinstance(col, str) else col
    obs = Observation("column_total")
    observed = df.observe(
        obs, F.sum(c).cast("bigint").alias("total"), F.count(F.lit(1)).alias("rows")
    )
    action(observed)
    metrics = obs.get
    return df.sparkSession.createDataFrame(
        [(metrics.get("total"), metrics.get("rows"))], "total bigint, rows bigint"
    )
