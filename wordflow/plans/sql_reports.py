"""Reports written in Spark SQL over named views.

The text of each query is a constant here; :func:`run_sql` registers the given
DataFrames as temporary views of the session for as long as it takes and runs the text through Spark
SQL, so Catalyst plans it exactly like the DataFrame reports.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from wordflow.operators.people import filter_above
from wordflow.sources.json_lines import bad_lines, describe_schema, discover_json_schema, parse_person_lines

TEAM_SALARY_REPORT = """
SELECT u.team,
       count(*) AS pairs,
       avg(p.salary) AS avg_salary,
       max(p.salary) AS max_salary
FROM people p
JOIN users u ON u.name = p.name
GROUP BY u.team
"""

PEOPLE_USERS_LEFT_JOIN = """
SELECT p.record_id, p.age, p.name, p.salary,
       u.name AS right_name, u.user_id, u.team, u.scores, u.profile
FROM people p
LEFT OUTER JOIN users u ON u.name = p.name
"""


def run_sql(
    spark: SparkSession,
    text: str,
    views: Mapping[str, DataFrame],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` under their names and run ``text`` as Spark SQL.

    The names are bound when the text is analyzed. After that, the session's own views of
    these names are as before.
    """
    temporary = {view.name.lower() for view in spark.catalog.listTables() if view.isTemporary}
    own = {name: spark.table(name) for name in views if name.lower() in temporary}
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(text, args=dict(args) if args else None)
    finally:
        for name in views:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def team_salary_report(spark: SparkSession, people: DataFrame, users: DataFrame) -> DataFrame:
    """Per users team: matched (people row, user) pairs and their salaries."""
    return run_sql(spark, TEAM_SALARY_REPORT, {"people": people, "users": users})


@dataclass
class PeopleJsonReport:
    """Outputs of :func:`people_json_sql_report`."""

    joined: DataFrame
    high_earners: DataFrame
    bad_lines: DataFrame
    bad_count: int
    schemas: dict[str, DataFrame]
    joined_path: str


def people_json_sql_report(
    spark: SparkSession,
    lines: DataFrame,
    users: DataFrame,
    out_dir: str,
    threshold: int = 3500,
) -> PeopleJsonReport:
    """Parse person JSON lines, report high earners and left-join records to users.

    Steps: report the discovered schema of both inputs; parse lines under the
    declared type ``age bigint, name string, salary bigint``; set aside the
    lines that are not one JSON object (with ``record_id`` and ``line``) and
    count them; deliver records with salary above ``threshold``; register
    ``people`` and ``users`` as views and run the left join as SQL; write the
    joined rows to ``<out_dir>/joined``.
    """
    schemas = {"people_json": discover_json_schema(lines), "users": describe_schema(users)}
    parsed = parse_person_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        people = parsed.where(F.col("p.is_record")).select(
            "record_id",
            F.col("p.age").alias("age"),
            F.col("p.name").alias("name"),
            F.col("p.salary").alias("salary"),
        )
        bad = bad_lines(parsed, keys=("record_id",))
        bad_path = f"{out_dir}/bad_lines"
        bad.write.parquet(bad_path)
        high_path = f"{out_dir}/high_earners"
        filter_above(people, "salary", threshold).write.parquet(high_path)
        joined_path = f"{out_dir}/joined"
        run_sql(spark, PEOPLE_USERS_LEFT_JOIN, {"people": people, "users": users}).write.parquet(
            joined_path
        )
    finally:
        parsed.unpersist()
    bad_df = spark.read.parquet(bad_path)
    return PeopleJsonReport(
        joined=spark.read.parquet(joined_path),
        high_earners=spark.read.parquet(high_path),
        bad_lines=bad_df,
        bad_count=bad_df.count(),
        schemas=schemas,
        joined_path=joined_path,
    )
