"""Idempotent outputs for ``foreachBatch`` sinks.

A micro-batch can run again after a failure. Every output written here is
keyed by the micro-batch id, so a retried batch replaces what its earlier
attempt wrote instead of adding to it.

* :func:`write_epoch` appends a batch's rows as the folder ``epoch=<id>``; the
  table is the union of its epoch folders.
* :class:`VersionedTable` keeps a small table as one full version per batch
  (``v=<id>``); a batch builds its version from the latest committed version
  before it, so it can be rerun any number of times. Readers see only versions
  whose write committed (Spark's ``_SUCCESS`` marker).
* :class:`KeyedTable` keeps a large keyed table as per-batch change sets read
  as the newest row per key, so a batch writes only what it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from wordflow.session import child_names, path_exists, remove_written


def write_epoch(df: DataFrame, table: str, epoch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as ``<table>/epoch=<epoch_id>``, replacing a retry's."""
    df.write.mode("overwrite").format(fmt).save(f"{table}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All rows written by :func:`write_epoch` (without the epoch column)."""
    if not child_names(spark, table):
        return spark.createDataFrame([], schema)
    cols = [f.name for f in (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields]
    return spark.read.parquet(table).select(*cols)


class VersionedTable:
    """A table stored as one committed full version per micro-batch.

    With ``keep`` set, each write removes versions that this object wrote
    earlier in the same run beyond the newest ``keep`` of them, so a long
    stream publishing full snapshots holds a bounded number of them. Versions
    written by earlier runs are left as they are.
    """

    def __init__(self, path: str, schema: StructType | str, keep: int | None = None):
        if keep is not None and keep < 2:
            raise ValueError("keep must be at least 2: a retried batch reads the version before it")
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keep = keep
        self._written: list[int] = []

    def _listed(self, spark: SparkSession) -> list[int]:
        return sorted(int(n[2:]) for n in child_names(spark, self.path) if n.startswith("v="))

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v in self._listed(spark) if self._committed(spark, v)]

    def _committed(self, spark: SparkSession, version: int) -> bool:
        return path_exists(spark, f"{self.path}/v={version}/_SUCCESS")

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Newest committed version (below ``before`` if given)."""
        for v in reversed(self._listed(spark)):
            if (before is None or v < before) and self._committed(spark, v):
                return v
        return None

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The given version, or the latest committed one; empty if none."""
        v = self.latest(spark) if version is None else version
        if v is None or v < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def previous(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        """The latest committed version written by a batch before ``epoch_id``."""
        v = self.latest(spark, before=epoch_id)
        return self.read(spark, v) if v is not None else spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, epoch_id: int) -> None:
        """Commit ``df`` as the version of batch ``epoch_id`` (replacing a retry's)."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/v={epoch_id}"
        )
        if epoch_id not in self._written:
            self._written.append(epoch_id)
        if self.keep is not None:
            newest = sorted(self._written)
            for v in newest[: -self.keep]:
                remove_written(df.sparkSession, f"{self.path}/v={v}")
                self._written.remove(v)


class KeyedTable:
    """A keyed table written as per-batch change sets and read as the newest row per key.

    Each micro-batch appends only the rows it changed (``changes/epoch=<id>``,
    replaced on retry), so a batch costs the size of its changes, not of the
    table. Reading takes, per key, the row of the latest batch. Every
    ``compact_every`` batches the current table is also committed as a base
    (``base/v=<id>``) and later reads start from it, which bounds the work of a
    read.
    """

    def __init__(self, path: str, schema: StructType | str, keys: list[str], compact_every: int = 50):
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.compact_every = compact_every
        self.base = VersionedTable(f"{path}/base", self.schema)

    @property
    def _columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def write_changes(self, df: DataFrame, epoch_id: int) -> None:
        """Record the rows batch ``epoch_id`` changed; compact on every ``compact_every``-th batch."""
        write_epoch(df.select(*self._columns), f"{self.path}/changes", epoch_id)
        if epoch_id > 0 and epoch_id % self.compact_every == 0:
            # Built from bases before this batch, so a retry never reads its own base.
            self.base.write(self.read(df.sparkSession, upto=epoch_id, base_before=epoch_id), epoch_id)

    def read(self, spark: SparkSession, upto: int | None = None, base_before: int | None = None) -> DataFrame:
        """The table as of batch ``upto`` (default: the latest batch)."""
        from pyspark.sql import functions as F

        limit = base_before if base_before is not None else (None if upto is None else upto + 1)
        base_v = self.base.latest(spark, before=limit)
        parts = []
        if base_v is not None:
            parts.append(self.base.read(spark, base_v).withColumn("_epoch", F.lit(base_v).cast("bigint")))
        if child_names(spark, f"{self.path}/changes"):
            changes = spark.read.schema(
                StructType(self.schema.fields + [StructField("epoch", LongType())])
            ).parquet(f"{self.path}/changes")
            if base_v is not None:
                changes = changes.where(F.col("epoch") > base_v)
            if upto is not None:
                changes = changes.where(F.col("epoch") <= upto)
            parts.append(changes.withColumnRenamed("epoch", "_epoch"))
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        values = [c for c in self._columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("_epoch")).alias("_row")
        )
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*self._columns)
