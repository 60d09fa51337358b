"""JSON Lines read under a declared schema, nested fields included.

Unlike Spark's JSON reader this loader says which values don't have their declared type:
each becomes null where it stands, its neighbours stay, and its path is listed. Lines that
aren't one JSON object are set aside.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wordflow.functions.json_values import parse_object, valid_text

#: Takes a JSON value, its path and the list of problems; returns the typed value or null.
Reader = Callable[[object, str, list[str]], object]

_INTEGER_BITS = {IntegerType: 32, LongType: 64}


def value_reader(kind: DataType) -> Reader:
    """A function that reads JSON values of a declared type.

    ``bigint`` and ``int`` take numbers without fraction or exponent within their range,
    ``double`` any finite number, ``string``, ``boolean``, ``struct`` and ``array`` only
    JSON strings, booleans, objects and arrays.
    """
    if isinstance(kind, StructType):
        fields = [(field.name, value_reader(field.dataType)) for field in kind.fields]

        def convert(value: object, path: str, problems: list[str]) -> object:
            prefix = f"{path}." if path else ""
            return {name: read(value.get(name), prefix + name, problems) for name, read in fields}

        return _only(lambda value: isinstance(value, dict), convert)
    if isinstance(kind, ArrayType):
        element = value_reader(kind.elementType)
        return _only(
            lambda value: isinstance(value, list),
            lambda value, path, problems: [element(v, f"{path}.{i}", problems) for i, v in enumerate(value)],
        )
    if type(kind) in _INTEGER_BITS:
        limit = 1 << (_INTEGER_BITS[type(kind)] - 1)
        return _only(lambda value: type(value) is int and -limit <= value < limit, lambda value, *_: value)
    if isinstance(kind, DoubleType):
        return _only(_finite, lambda value, *_: float(value))
    if isinstance(kind, BooleanType):
        return _only(lambda value: isinstance(value, bool), lambda value, *_: value)
    if isinstance(kind, StringType):
        return _only(lambda value: isinstance(value, str), lambda value, *_: valid_text(value))
    raise ValueError(f"JSON values can't be read as {kind.simpleString()}")


def _only(fits: Callable[[object], bool], convert: Reader) -> Reader:
    def read(value: object, path: str, problems: list[str]) -> object:
        if value is None:
            return None
        if fits(value):
            return convert(value, path, problems)
        problems.append(path)
        return None

    return read


def _finite(value: object) -> bool:
    try:
        return type(value) in (int, float) and math.isfinite(float(value))
    except OverflowError:
        return False


def parse_typed_lines(lines: DataFrame, schema: StructType | str, line: str = "line") -> DataFrame:
    """Add ``record``, null for a line that isn't one JSON object, and ``problems``, the paths of wrongly typed values.

    Paths join field names and positions (from 0) by dots, in the order of the schema, then
    of the array.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    out = StructType([*lines.schema.fields, StructField("record", schema), StructField("problems", ArrayType(StringType()))])
    arrow = to_arrow_schema(out)
    read = value_reader(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, problems = [], []
            for text in batch.column(batch.schema.get_field_index(line)).to_pylist():
                found: list[str] = []
                records.append(read(parse_object(text), "", found))
                problems.append(found)
            columns = [column.cast(field.type) for column, field in zip(batch.columns, arrow)]
            typed = [pa.array(values, field.type) for values, field in zip((records, problems), list(arrow)[-2:])]
            yield pa.RecordBatch.from_arrays([*columns, *typed], names=arrow.names)

    return lines.mapInArrow(parse, out)


@dataclass
class TypedLoad:
    """Tables written by one load."""

    records: DataFrame
    quarantine: DataFrame


def load_typed_json(lines: DataFrame, schema: StructType | str, out_dir: str) -> TypedLoad:
    """Write the records of JSON ``lines`` (``record_id``, ``file_name``, ``line``) as a typed table.

    ``<out_dir>/records`` holds one row per record: ``record_id``, ``file_name``, the fields
    of ``schema`` and ``problems``. Other lines go to ``<out_dir>/quarantine`` as they are.
    Field names match exactly, undeclared fields are ignored, and of a repeated field the
    last counts. Lines are parsed once for both. Both writes fail if their folder exists.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if clash := {"record_id", "file_name", "problems"} & set(schema.names):
        raise ValueError(f"the table has columns of its own named {sorted(clash)}")
    parsed = parse_typed_lines(lines.select("record_id", "file_name", "line"), schema).persist(StorageLevel.MEMORY_AND_DISK)
    paths = f"{out_dir}/records", f"{out_dir}/quarantine"
    fields = [F.col("record").getField(name).alias(name) for name in schema.names]
    try:
        parsed.where("record IS NOT NULL").select("record_id", "file_name", *fields, "problems").write.parquet(paths[0])
        parsed.where("record IS NULL").select("record_id", "file_name", "line").write.parquet(paths[1])
    finally:
        parsed.unpersist()
    return TypedLoad(*map(lines.sparkSession.read.parquet, paths))
