"""People and users reports against their reference SQL, and the demo records."""

import os

import pytest

from tests.conftest import assert_same, duck_views, rows_of
from wordflow.operators import people as P
from wordflow.operators import people_sql as S
from wordflow.operators.profiling import observed_total
from wordflow.plans import sql_reports

REPORTS = [
    ("filter", S.PEOPLE_SALARY_FILTER_SQL),
    ("dedup", S.PEOPLE_DEDUP_SQL),
    ("conform", S.CONFORM_PERSON_SCHEMA_SQL),
    ("first_rows", S.FIRST_ROWS_SQL),
    ("top_earners", S.TOP_EARNERS_SQL),
    ("age_band", S.SALARY_BY_AGE_BAND_SQL),
    ("profile", S.COLUMN_PROFILE_SQL),
    ("total", S.COLUMN_TOTAL_SQL),
    ("left_join", S.PEOPLE_USERS_LEFT_JOIN_SQL),
    ("normalized_join", S.PEOPLE_USERS_JOIN_NORMALIZED_SQL),
    ("without_users", S.PEOPLE_WITHOUT_USERS_SQL),
    ("team_scores", S.TEAM_SCORE_STATS_SQL),
    ("scores_flat", S.USER_SCORES_FLAT_SQL),
    ("scan_users", S.PARQUET_SCAN_USERS_SQL),
    ("sql_report", S.SQL_TEAM_SALARY_REPORT_SQL),
]


def run(spark, name, people, users):
    return {
        "filter": lambda: P.filter_above(people, "salary", 3500),
        "dedup": lambda: P.dedup_by_key(people),
        "conform": lambda: P.conform(people, P.PERSON_TYPE),
        "first_rows": lambda: P.first_rows(people, 100),
        "top_earners": lambda: P.top_earners(people, 100),
        "age_band": lambda: P.salary_by_age_band(people),
        "profile": lambda: P.column_profile(people),
        "total": lambda: observed_total(people, "salary"),
        "left_join": lambda: P.people_users_left_join(people, users),
        "normalized_join": lambda: P.people_users_join_normalized(people, users),
        "without_users": lambda: P.people_without_users(people, users),
        "team_scores": lambda: P.team_score_stats(users),
        "scores_flat": lambda: P.user_scores_flat(users),
        "scan_users": lambda: users,
        "sql_report": lambda: sql_reports.team_salary_report(spark, people, users),
    }[name]()


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, small_tables, odd_tables):
    folder = small_tables if request.param == "small" else odd_tables
    paths = {t: os.path.join(folder, f"{t}.parquet") for t in ("people", "users")}
    return (
        spark.read.parquet(paths["people"]),
        spark.read.parquet(paths["users"]),
        duck_views(paths),
    )


@pytest.mark.parametrize("name,sql", REPORTS)
def test_report_matches_sql(spark, tables, name, sql):
    people, users, con = tables
    assert_same(run(spark, name, people, users), con, sql)


def test_salary_quantiles_are_values_within_rank_error(spark, tables):
    people, _, _ = tables
    values = sorted(
        r.salary for r in P.dedup_by_key(people).where("salary IS NOT NULL").select("salary").collect()
    )
    n = len(values)
    for row in P.salary_quantiles(people).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row.salary]
        assert ranks
        assert any((row.q - 0.01) * n - 1 <= r <= (row.q + 0.01) * n + 1 for r in ranks)


@pytest.fixture(scope="module")
def demo(spark):
    # Three made-up person records and four made-up users: a duplicate key,
    # an unmatched key, a null key and a nested column.
    people = spark.createDataFrame(
        [(None, "Priya", None), (41, "Tomas", 5200), (27, "Lena", 3500)],
        "age bigint, name string, salary bigint",
    )
    users = spark.createDataFrame(
        [("Tomas", "red", [1, 2]), ("Tomas", "blue", []), ("lena", "green", [3]), (None, "grey", None)],
        "name string, team string, scores array<int>",
    )
    return people, users


def test_filter_keeps_only_strictly_above(demo):
    people, _ = demo
    assert [r.name for r in P.filter_above(people, "salary", 3500).collect()] == ["Tomas"]


def test_left_join_keeps_both_names_and_nested_columns(demo):
    people, users = demo
    got = P.left_join(people, users, "name", "name")
    assert got.columns == ["age", "name", "salary", "right_name", "team", "scores"]
    assert rows_of(got.collect()) == rows_of(
        [
            (None, "Priya", None, None, None, None),
            (41, "Tomas", 5200, "Tomas", "red", [1, 2]),
            (41, "Tomas", 5200, "Tomas", "blue", []),
            (27, "Lena", 3500, None, None, None),
        ]
    )


def test_conform_keeps_nulls_as_float(demo):
    people, _ = demo
    got = P.conform(people, "name string, salary float")
    assert got.schema.simpleString() == "struct<name:string,salary:float>"
    assert sorted(r.salary for r in got.collect() if r.salary is not None) == [3500.0, 5200.0]


def test_sql_reports_leave_the_views_of_the_session_alone(spark, demo):
    people, users = demo
    spark.range(3).createOrReplaceTempView("people")
    report = sql_reports.run_sql(spark, "SELECT count(*) AS n FROM people JOIN users USING (name)", {"people": people, "users": users})
    assert report.first().n == 2
    assert spark.table("people").count() == 3
    assert not spark.catalog.tableExists("users")
    spark.catalog.dropTempView("people")
