import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_views(tables: dict) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``name -> parquet path or pandas frame``."""
    con = duckdb.connect()
    for name, src in tables.items():
        if isinstance(src, str):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{src}'")
        else:
            con.register(name, src)
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list:
    """Rows as sortable, comparable tuples (floats rounded, nested values flattened)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql):
    """The DataFrame holds the same columns and rows (in any order) as the SQL."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    assert rows_of(df.collect()) == rows_of(rel.fetchall())
