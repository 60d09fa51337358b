"""Session helpers: table paths and shared work folders."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Files moved at the same time; each move waits for the file system.
MOVES_AT_ONCE = 16


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs put their lineage cuts, stream checkpoints and written tables under it,
    so every executor and a restarted driver can reach them.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/wordflow/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move_files(spark: SparkSession, paths: Iterable[str], folder: str) -> None:
    """Move files into a folder, made if missing. Files that were moved already are passed over; none is replaced."""
    fs, target = _fs(spark, folder)
    # Looked up once: each lookup asks the JVM about every part of the name.
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(target)

    def move(path: str) -> None:
        source, moved = as_path(path), as_path(f"{folder}/{path.rsplit('/', 1)[-1]}")
        if fs.exists(source) and (fs.exists(moved) or not fs.rename(source, moved)):
            raise FileExistsError(f"{path} can't be moved to {folder}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(move, paths))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


#: For each open :func:`conclude` of this thread of work, the tables written in it so far.
_written: list[list[str]] = []


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan: the
    input is scanned and tokenized once, the lineage is cut, and a lost
    executor costs a re-read of the table instead of a recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    if _written:
        _written[-1].append(path)
    return df.sparkSession.read.parquet(path)


def conclude(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of ``make`` and delete the tables that were materialized on the way to it."""
    _written.append([])
    try:
        result = materialize(make(), name)
    finally:
        *steps, last = _written.pop() or [None]
    for path in steps:
        remove_written(spark, path)
    # Shuffle files go when the driver's JVM finds that nothing refers to their jobs any more.
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    if _written and last:
        _written[-1].append(last)
    return result


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Run a block under other session settings, then put the old ones back."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
