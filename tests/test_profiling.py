"""Row counts, rows per partition and totals gathered during another action."""

from wordflow.operators.profiling import cached_row_count, observed_total, place_by_id, rows_per_partition


def test_cached_row_count_releases_the_cache(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5]], "value int")
    assert cached_row_count(df).collect() == [(5,)]
    assert not df.is_cached


def test_rows_per_partition_reports_empty_partitions(spark):
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    got = rows_per_partition(place_by_id(df, "id", 4), 4).orderBy("partition").collect()
    assert [tuple(r) for r in got] == [(0, 0), (1, 1), (2, 1), (3, 0)]


def test_rows_per_partition_of_spread_ids(spark):
    df = spark.range(0, 103).withColumnRenamed("id", "line_id")
    got = {r.partition: r.rows for r in rows_per_partition(place_by_id(df, "line_id", 8), 8).collect()}
    assert got == {p: len([i for i in range(103) if i % 8 == p]) for p in range(8)}


def test_observed_total_is_the_true_sum(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5]], "value int").repartition(2)
    assert [tuple(r) for r in observed_total(df, "value").collect()] == [(15, 5)]


def test_observed_total_of_nulls_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "value int")
    assert [tuple(r) for r in observed_total(df, "value").collect()] == [(None, 2)]
