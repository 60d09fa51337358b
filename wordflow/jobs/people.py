"""Reports over the ``people``, ``users`` and ``people_json`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordflow.operators import people as ops
from wordflow.operators.profiling import observed_total
from wordflow.plans import sql_reports
from wordflow.session import fresh_dir, read_table
from wordflow.sources import json_lines
from wordflow.sources.typed_json import load_typed_json


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def _json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people_json")


def people_salary_filter(spark: SparkSession, tables_dir: str, threshold: int = 3500) -> DataFrame:
    return ops.filter_above(_people(spark, tables_dir), "salary", threshold)


def people_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedup_by_key(_people(spark, tables_dir), "person_id")


def conform_person_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.conform(_people(spark, tables_dir), ops.PERSON_TYPE)


def first_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return ops.first_rows(_people(spark, tables_dir), n)


def top_earners(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return ops.top_earners(_people(spark, tables_dir), k)


def salary_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.salary_by_age_band(_people(spark, tables_dir))


def salary_approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.salary_quantiles(_people(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.column_profile(_people(spark, tables_dir))


def column_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observed_total(_people(spark, tables_dir), "salary")


def people_users_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.people_users_left_join(_people(spark, tables_dir), _users(spark, tables_dir))


def people_users_join_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.people_users_join_normalized(_people(spark, tables_dir), _users(spark, tables_dir))


def people_without_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.people_without_users(_people(spark, tables_dir), _users(spark, tables_dir))


def team_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.team_score_stats(_users(spark, tables_dir))


def user_scores_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_scores_flat(_users(spark, tables_dir))


def parquet_scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _users(spark, tables_dir)


def sql_team_salary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_reports.team_salary_report(spark, _people(spark, tables_dir), _users(spark, tables_dir))


def people_json_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed person records; quarantined lines are written beside them."""
    out = fresh_dir(spark, "people_json_load")
    return json_lines.load_person_json(_json_lines(spark, tables_dir), out).records


def people_json_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = json_lines.parse_person_lines(_json_lines(spark, tables_dir))
    return json_lines.field_profile(parsed)


def json_schema_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_lines.discover_json_schema(_json_lines(spark, tables_dir))


def people_json_sql_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined rows; high earners, bad lines and schemas are side outputs."""
    out = fresh_dir(spark, "people_json_sql_report")
    report = sql_reports.people_json_sql_report(
        spark, _json_lines(spark, tables_dir), _users(spark, tables_dir), out
    )
    return report.joined


#: Declared type of incoming person records, nested fields included.
DETAILED_PERSON = "name string, age bigint, salary double, address struct<city: string, zip: string>, tags array<string>"


def json_lines_typed_load(spark: SparkSession, tables_dir: str, schema: str = DETAILED_PERSON) -> DataFrame:
    """Records under any declared schema; quarantined lines are written beside them."""
    return load_typed_json(_json_lines(spark, tables_dir), schema, fresh_dir(spark, "typed-json")).records
