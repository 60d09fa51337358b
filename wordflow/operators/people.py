"""Filters, joins and summaries over person records and user profiles.

``people`` rows are ``person_id, name, age, salary``; a record loaded twice is
two identical rows. ``users`` rows are ``user_id, name, team, scores,
profile``. Joins are plain equi-joins: Catalyst picks the strategy, and with
adaptive execution a side is broadcast only once its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; a key that holds a large share of the
rows is split by the adaptive skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType


def dedup_by_key(df: DataFrame, key: str = "person_id") -> DataFrame:
    """One row per ``key``; for rows that are copies of each other any copy."""
    return df.dropDuplicates([key])


def filter_above(df: DataFrame, col: str, threshold: float | int = 3500) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``threshold``; nulls drop out."""
    return df.where(F.col(col) > F.lit(threshold))


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """View ``df`` under a declared type: only its fields, each cast to its type."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


PERSON_TYPE = "name string, salary float"


def first_rows(df: DataFrame, n: int = 100, order_by: Sequence[str] = ("person_id",)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a repeatable preview.

    Planned as a per-task top-n followed by a merge of at most ``n`` rows per
    task; the table is never sorted as a whole.
    """
    return df.orderBy(*order_by).limit(n)


def top_earners(people: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best-paid people: ``rank, person_id, name, salary``."""
    order = [F.desc("salary"), F.asc("person_id")]
    top = (
        dedup_by_key(people)
        .where(F.col("salary").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "person_id",
        "name",
        "salary",
    )


def age_band(age: Column) -> Column:
    """``10 * floor(age / 10)`` for ages 0 to 120, else null."""
    return F.when(age.between(0, 120), (F.floor(age / 10) * 10).cast("int"))


def salary_by_age_band(people: DataFrame) -> DataFrame:
    """Per ten-year age band: people, salaries present, average, min and max salary."""
    return (
        dedup_by_key(people)
        .groupBy(age_band(F.col("age")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count("salary").alias("with_salary"),
            F.avg("salary").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
    )


def salary_quantiles(
    people: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate salary quantiles over distinct people: ``q, salary``.

    Each returned salary is one of the values; its rank is within n/accuracy of
    the requested one.
    """
    qs = [float(q) for q in quantiles]
    est = (
        dedup_by_key(people)
        .where(F.col("salary").isNotNull())
        .agg(F.percentile_approx("salary", qs, accuracy).alias("v"))
    )
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("salary"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.salary").cast("bigint").alias("salary"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column, rows, nulls, distinct_values`` (non-null, exact)."""
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)],
        *[F.countDistinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)],
    )
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("_rows").alias("rows"),
                    (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                    F.col(f"_d{i}").alias("distinct_values"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("p")
    return stats.select(per_col).select(
        "p.column",
        F.col("p.rows").cast("bigint").alias("rows"),
        F.col("p.nulls").cast("bigint").alias("nulls"),
        F.col("p.distinct_values").cast("bigint").alias("distinct_values"),
    )


def left_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, prefix: str = "right_"
) -> DataFrame:
    """Left outer equi-join keeping both key columns.

    Right columns whose names clash with left ones get ``prefix``, so the result
    can be stored. Null keys never match; a left row with k matches gives k rows,
    one without gives one row with null right columns.
    """
    taken = set(left.columns)
    renamed = right.select(
        *[F.col(c).alias(prefix + c if c in taken else c) for c in right.columns]
    )
    rkey = prefix + right_key if right_key in taken else right_key
    return left.join(renamed, left[left_key] == renamed[rkey], "left")


def people_users_left_join(people: DataFrame, users: DataFrame) -> DataFrame:
    """Every people row with the users of exactly equal name."""
    return left_join(people, users, "name", "name").select(
        "person_id", "name", "age", "salary", "right_name", "user_id", "team", "scores", "profile"
    )


def name_key(name: Column) -> Column:
    """Match key of a name: trimmed, inner runs of spaces made one, lower-cased.

    Empty keys become null, so they never match.
    """
    key = F.lower(F.regexp_replace(F.trim(name), " +", " "))
    return F.when(key != "", key)


def people_users_join_normalized(people: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct people matched to users by normalized name; unmatched kept."""
    p = dedup_by_key(people).select("person_id", "name", name_key(F.col("name")).alias("_k"))
    u = users.select(
        "user_id", F.col("name").alias("user_name"), "team", name_key(F.col("name")).alias("_uk")
    )
    return p.join(u, p["_k"] == u["_uk"], "left").select(
        "person_id", "name", "user_id", "user_name", "team"
    )


def people_without_users(people: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct people whose name equals no user name exactly (null names included)."""
    p = dedup_by_key(people)
    u = users.select(F.col("name").alias("_un")).where(F.col("_un").isNotNull())
    return p.join(u, p["name"] == u["_un"], "left_anti")


def team_score_stats(users: DataFrame) -> DataFrame:
    """Per team as stored: users, score elements, their average, min and max.

    Each user's list is reduced in place (count, sum, min, max of its non-null
    elements) before grouping, so no list is exploded and no team's scores are
    gathered in one place.
    """
    present = F.filter(F.col("scores"), lambda x: x.isNotNull())
    per_user = users.select(
        "team",
        F.when(present.isNotNull(), F.size(present)).otherwise(0).alias("_n"),
        F.aggregate(present, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("_s"),
        F.array_min(present).alias("_min"),
        F.array_max(present).alias("_max"),
    )
    return per_user.groupBy("team").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_n").cast("bigint").alias("scores"),
        F.try_divide(F.sum("_s"), F.sum("_n")).alias("avg_score"),
        F.min("_min").cast("int").alias("min_score"),
        F.max("_max").cast("int").alias("max_score"),
    )


def user_scores_flat(users: DataFrame) -> DataFrame:
    """One row per element of each user's score list: ``user_id, pos, score``."""
    return users.select("user_id", F.posexplode("scores").alias("p", "score")).select(
        "user_id", (F.col("p") + 1).cast("int").alias("pos"), F.col("score").cast("int")
    )
