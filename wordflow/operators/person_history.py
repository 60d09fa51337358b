"""How each person's age and salary changed over all records received.

A *version* of a person begins with their first record and with every record whose age
or salary differs from that of the record before it. Records arrive in deliveries, in
order of ``record_id``. The history is stored in two tables: the versions that have ended,
which never change again, and the current version of each person. A delivery is compared
with the current versions only; earlier deliveries are not read again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wordflow.session import child_names, fresh_dir, remove_written
from wordflow.sources.json_lines import parse_person_lines, person_records
from wordflow.streaming.tables import KeyedTable, VersionedTable, write_epoch

VERSION_SCHEMA = (
    "name string, version int, age bigint, salary bigint, first_record_id bigint, next_record_id bigint, records bigint"
)
#: Records of a name are numbered in ranges of this many record ids, so that a frequent name is spread over tasks.
RANGE = 100_000


def new_versions(records: DataFrame, current: DataFrame, span: int = RANGE) -> DataFrame:
    """The versions that ``records`` begin or go on with, given the ``current`` one of each name.

    Both are compared range by range: what a range must know of those before it is the last
    values and the number of versions begun, one row per name and range.
    """
    rows = records.select("name", "record_id", F.struct("age", "salary").alias("state"), F.floor(F.col("record_id") / span).alias("range"))
    within = Window.partitionBy("name", "range").orderBy("record_id")
    # Null for the first record of a range, which is compared below.
    before = F.lag("state").over(within)
    rows = rows.select("*", before.isNull().alias("leads"), (before.isNotNull() & ~before.eqNullSafe(F.col("state"))).cast("int").alias("changed"))

    ranges = rows.groupBy("name", "range").agg(
        F.min_by("state", "record_id").alias("first"), F.max_by("state", "record_id").alias("last"), F.sum("changed").alias("changes")
    )
    stored = current.select("name", F.struct("age", "salary").alias("stored"), "version")
    over_ranges = Window.partitionBy("name").orderBy("range")
    ranges = ranges.join(stored, "name", "left")
    last = F.coalesce(F.lag("last").over(over_ranges), "stored")
    ranges = ranges.withColumn("begins", (last.isNull() | ~last.eqNullSafe(F.col("first"))).cast("int"))
    begun = F.sum(F.col("begins") + F.col("changes")).over(over_ranges) - F.col("changes") + F.coalesce("version", F.lit(0))
    ranges = ranges.select("name", "range", "begins", begun.alias("begun"))

    numbered = rows.join(ranges, ["name", "range"]).select(
        "name",
        "record_id",
        "state",
        (F.col("begun") + F.sum("changed").over(within)).cast("int").alias("version"),
        F.when(F.col("leads"), F.col("begins")).otherwise(F.col("changed")).alias("starts"),
    )
    own = numbered.select(
        "name", "version", "state.age", "state.salary", F.col("record_id").alias("first_record_id"), F.lit(None).cast("bigint").alias("next_record_id"), F.lit(1).cast("bigint").alias("records")
    )
    # A record that starts a version also ends the one before it.
    ends = numbered.where((F.col("starts") == 1) & (F.col("version") > 1)).select(
        "name", (F.col("version") - 1).alias("version"), F.col("record_id").alias("next_record_id"), F.lit(0).cast("bigint").alias("records")
    )
    parts = own.unionByName(ends, allowMissingColumns=True)
    known = current.join(records.select("name").distinct(), "name", "left_semi")
    return (
        parts.unionByName(known)
        .groupBy("name", "version")
        .agg(
            F.max("age").alias("age"),
            F.max("salary").alias("salary"),
            F.min("first_record_id").alias("first_record_id"),
            F.max("next_record_id").alias("next_record_id"),
            F.sum("records").alias("records"),
        )
    )


class PersonHistory:
    """A stored history of person records, folded forward with each delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.ended = f"{folder}/ended"
        self.current = KeyedTable(f"{folder}/current", VERSION_SCHEMA, ["name"])
        self.folded = VersionedTable(f"{folder}/folded", "record_id bigint")

    def fold(self, lines: DataFrame) -> None:
        """Add a delivery of JSON lines (``record_id``, ``file_name``, ``line``).

        Lines up to the last ``record_id`` folded in are passed over, so a delivery that comes twice
        changes nothing. A fold that was interrupted is done again as a whole. Lines that are not one
        JSON object, and records without a name, are left out.
        """
        done = self.folded.latest(self.spark)
        if done is not None:
            lines = lines.where(F.col("record_id") > self.folded.read(self.spark, done).first()["record_id"])
        last = lines.agg(F.max("record_id")).first()[0]
        if last is None:
            return
        number = 0 if done is None else done + 1
        parsed = fresh_dir(self.spark, "person-records")
        person_records(parse_person_lines(lines)).where("name IS NOT NULL").drop("problems").write.parquet(parsed)
        current = self.current.read(self.spark, upto=number - 1)
        versions = new_versions(self.spark.read.parquet(parsed), current).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch(versions.where("next_record_id IS NOT NULL"), self.ended, number)
            self.current.write_changes(versions.where("next_record_id IS NULL"), number)
        finally:
            versions.unpersist()
            remove_written(self.spark, parsed)
        self.folded.write(self.spark.createDataFrame([(last,)], "record_id bigint"), number)

    def versions(self) -> DataFrame:
        """Every version of every person, as of the last delivery folded in."""
        done = self.folded.latest(self.spark)
        if done is None:
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        current = self.current.read(self.spark, upto=done)
        if not child_names(self.spark, self.ended):
            return current
        ended = self.spark.read.schema(f"{VERSION_SCHEMA}, epoch bigint").parquet(self.ended).where(F.col("epoch") <= done)
        return ended.drop("epoch").unionByName(current)
