"""JSON Lines sources: typed person records, quarantine, kind profile, schema discovery.

Input is a DataFrame with one JSON text line per row (``record_id``,
``file_name``, ``line``). Each line is parsed once by an Arrow-batched UDF
(:mod:`wordflow.functions.json_values`); all grouping and writing is Spark.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from wordflow.functions.json_values import PERSON_FIELDS, json_value_paths, person_fields

KINDS = ("missing", "null", "string", "integer", "fraction", "other")

# Declared type of a person record read from JSON.
PERSON_SCHEMA = "age bigint, name string, salary bigint"


def parse_person_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add struct column ``p`` with the parsed person fields and their kinds."""
    return lines.withColumn("p", person_fields(F.col(line)))


def _problems() -> F.Column:
    flags = [
        F.when(
            ~F.col(f"p.{f}_kind").isin("missing", "null") & F.col(f"p.{f}").isNull(), F.lit(f)
        )
        for f in PERSON_FIELDS
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def person_records(parsed: DataFrame, keys: tuple[str, ...] = ("record_id", "file_name")) -> DataFrame:
    """Records under the declared type, with the fields of another JSON type listed.

    Columns: ``*keys, name, age, salary, problems``; a field that is missing,
    null or of another type is null, and only the last case is a problem.
    """
    return parsed.where(F.col("p.is_record")).select(
        *keys,
        F.col("p.name").alias("name"),
        F.col("p.age").alias("age"),
        F.col("p.salary").alias("salary"),
        _problems().alias("problems"),
    )


def bad_lines(parsed: DataFrame, keys: tuple[str, ...] = ("record_id", "file_name"), line: str = "line") -> DataFrame:
    """Lines that are not one JSON object, with their keys."""
    return parsed.where(~F.col("p.is_record")).select(*keys, line)


def field_profile(parsed: DataFrame) -> DataFrame:
    """How often each kind of value occurs per person field, plus bad lines.

    One pass of conditional counts; every (field, kind) pair is reported, zero
    included, and one row ``('', 'bad')`` counts the lines that are not records.
    """
    cells = [(f, k) for f in PERSON_FIELDS for k in KINDS]
    counts = parsed.agg(
        *[
            F.count(F.when(F.col("p.is_record") & (F.col(f"p.{f}_kind") == k), 1)).alias(f"{f}__{k}")
            for f, k in cells
        ],
        F.count(F.when(~F.col("p.is_record"), 1)).alias("bad"),
    )
    rows = [
        F.struct(F.lit(f).alias("field"), F.lit(k).alias("kind"), F.col(f"{f}__{k}").alias("records"))
        for f, k in cells
    ] + [F.struct(F.lit("").alias("field"), F.lit("bad").alias("kind"), F.col("bad").alias("records"))]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.field", "r.kind", F.col("r.records").cast("bigint").alias("records")
    )


def _type_of(path: tuple[str, ...], kinds: dict, children: dict) -> str:
    found = kinds.get(path, set()) - {"null"}
    if found == {"bigint"}:
        return "bigint"
    if found and found <= {"bigint", "number"}:
        return "double"
    if found == {"boolean"}:
        return "boolean"
    if found == {"object"}:
        fields = sorted(children.get(path, ()))
        inner = ",".join(f"{k}:{_type_of(path + ('.' + k,), kinds, children)}" for k in fields)
        return f"struct<{inner}>"
    if found == {"array"}:
        return f"array<{_type_of(path + ('[]',), kinds, children)}>"
    return "string"


def _field_types(entries: pd.DataFrame) -> pd.DataFrame:
    """Types of the top-level fields whose distinct (kind, path) pairs are given."""
    kinds: dict = defaultdict(set)
    children: dict = defaultdict(set)
    for entry in entries["e"]:
        kind, *steps = json.loads(entry)
        path = tuple(steps)
        kinds[path].add(kind)
        if steps[-1].startswith("."):
            children[path[:-1]].add(steps[-1][1:])
    names = sorted(children[()])
    return pd.DataFrame({"name": names, "type": [_type_of(("." + name,), kinds, children) for name in names]}, dtype="object")


def discover_json_schema(lines: DataFrame, line: str = "line") -> DataFrame:
    """Schema of the JSON object lines: ``position, name, type, nullable``.

    Each task lists the distinct (kind, path) pairs of its lines. The distinct pairs of each
    top-level field, no more than its type has parts, are then merged into that type, so
    an object used as a map with very many keys never reaches the driver. Types are bigint for
    64-bit integers, double when some number is not one, boolean, struct and array by the
    same rules inside, and string for strings or mixed kinds. Top-level fields are ordered by name.
    """
    entries = lines.select(F.explode(json_value_paths(F.col(line))).alias("e")).distinct()
    field = F.get(F.from_json("e", "array<string>"), F.lit(1))
    types = entries.groupBy(field.alias("field")).applyInPandas(_field_types, "name string, type string")
    position = F.row_number().over(Window.orderBy("name")).cast("int").alias("position")
    return types.select(position, "name", "type", F.lit(True).alias("nullable"))


def describe_schema(df: DataFrame) -> DataFrame:
    """The columns of a DataFrame as rows ``position, name, type, nullable``."""
    schema: StructType = df.schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, type string, nullable boolean")


@dataclass
class PersonLoad:
    """Outputs of one load of person JSON lines."""

    records: DataFrame
    quarantine: DataFrame
    records_path: str
    quarantine_path: str


def load_person_json(lines: DataFrame, out_dir: str) -> PersonLoad:
    """Parse person JSON lines and write records and quarantined lines as tables.

    Lines are parsed once; the parsed rows are kept (memory, then disk) for the
    two writes. Records go to ``<out_dir>/records`` and lines that are not one
    JSON object to ``<out_dir>/quarantine`` with ``record_id, file_name, line``.
    Both writes fail if their folder exists.
    """
    parsed = parse_person_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    records_path = f"{out_dir}/records"
    quarantine_path = f"{out_dir}/quarantine"
    try:
        person_records(parsed).write.parquet(records_path)
        bad_lines(parsed).write.parquet(quarantine_path)
    finally:
        parsed.unpersist()
    spark = lines.sparkSession
    return PersonLoad(
        spark.read.parquet(records_path),
        spark.read.parquet(quarantine_path),
        records_path,
        quarantine_path,
    )
