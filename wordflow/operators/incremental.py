"""A stored word-count table folded forward with newly landed files.

The table lives under one folder as committed versions: ``counts/v=<n>`` holds
the full table after run ``n`` and ``cutoffs/v=<n>`` the landing time up to
which files are included. A run reads only lines landed at or after the last
recorded cutoff (the filter reaches the scan), counts them, merges the counts
into the stored table (known words add, new words are inserted) and commits the
new table before it records the new cutoff. A run interrupted between the two
writes is simply repeated: it starts again from the last recorded cutoff and
overwrites its own half-written version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from wordflow.operators.wordcount import word_counts
from wordflow.streaming.tables import VersionedTable

ONE_MICROSECOND = dt.timedelta(microseconds=1)


class IncrementalWordCount:
    """Cleaned word counts kept in a stored table keyed by word."""

    def __init__(self, folder: str):
        self.counts = VersionedTable(f"{folder}/counts", "word string, cnt bigint")
        self.cutoffs = VersionedTable(f"{folder}/cutoffs", "cutoff timestamp_ntz")

    def _last(self, spark: SparkSession) -> tuple[int | None, dt.datetime | None]:
        v = self.cutoffs.latest(spark)
        if v is None:
            return None, None
        return v, self.cutoffs.read(spark, v).first()["cutoff"]

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored table as of the last recorded cutoff."""
        v, _ = self._last(spark)
        return self.counts.read(spark, v) if v is not None else self.counts.read(spark, -1)

    def cutoff(self, spark: SparkSession) -> dt.datetime | None:
        return self._last(spark)[1]

    def run(self, lines: DataFrame, until: dt.datetime | None = None, ts: str = "landed_ts") -> DataFrame:
        """Fold lines landed since the last cutoff (and before ``until``, if given).

        Without ``until`` the new cutoff is just after the latest landing time
        read; with no new lines nothing is written.
        """
        spark = lines.sparkSession
        version, since = self._last(spark)
        new = lines
        if since is not None:
            new = new.where(F.col(ts) >= F.lit(since))
        if until is not None:
            new = new.where(F.col(ts) < F.lit(until))
        new = new.persist()
        try:
            latest = new.agg(F.max(ts)).first()[0]
            if latest is None:
                return self.table(spark)
            cutoff = until if until is not None else latest + ONE_MICROSECOND
            added = word_counts(new).withColumnRenamed("cnt", "added")
            old = self.counts.read(spark, version) if version is not None else self.counts.read(spark, -1)
            merged = old.join(added, "word", "full_outer").select(
                "word",
                (F.coalesce("cnt", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("bigint").alias("cnt"),
            )
            nxt = 0 if version is None else version + 1
            self.counts.write(merged, nxt)
            self.cutoffs.write(spark.createDataFrame([(cutoff,)], "cutoff timestamp_ntz"), nxt)
        finally:
            new.unpersist()
        return self.table(spark)
