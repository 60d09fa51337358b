import json
import random

import pytest
from wordflow.sources.typed_json import load_typed_json, parse_typed_lines

SCHEMA = "name string, age bigint, salary double, address struct<city: string, zip: string>, tags array<string>"
LINES = [
    ' {"name": "Ana", "age": 5, "salary": 3, "address": {"city": "Ulm", "zip": 89073}, "tags": ["a", 1, null, "b"]} ',
    '{"age": 5.0, "salary": 1e999, "address": {}, "tags": [], "NAME": "x"}',
    '{"age": 9223372036854775808, "age": 9223372036854775807, "salary": true, "address": [], "tags": "a"}',
    '{"name": null, "salary": 1%s, "address": null, "tags": [[]]}' % ("0" * 400),
    '{"name": "\\ud800", "age": "4", "salary": -2.5e3}',
    "[1]", "", None, "{'name': 1}", '{"name": "x",}', '{"a": NaN}', '{"name": "Ana"} x',
]
EXPECTED = {
    0: ("Ana", 5, 3.0, ("Ulm", None), ["a", None, None, "b"], ["address.zip", "tags.1"]),
    1: (None, None, None, (None, None), [], ["age", "salary"]),
    2: (None, 9223372036854775807, None, None, None, ["salary", "address", "tags"]),
    3: (None, None, None, None, [None], ["salary", "tags.0"]),
    4: ("�", None, -2500.0, None, None, ["age"]),
}


def test_records_keep_neighbours_of_wrong_values_and_other_lines_are_set_aside(spark, scratch):
    rows = [(i, "f", line) for i, line in enumerate(LINES)]
    loaded = load_typed_json(spark.createDataFrame(rows, "record_id long, file_name string, line string"), SCHEMA, scratch + "/out")
    assert loaded.records.columns == ["record_id", "file_name", "name", "age", "salary", "address", "tags", "problems"]
    found = {r.record_id: (r.name, r.age, r.salary, r.address and tuple(r.address), r.tags, r.problems) for r in loaded.records.collect()}
    assert found == EXPECTED
    assert sorted((r.record_id, r.line) for r in loaded.quarantine.collect()) == [(i, line) for i, _, line in rows[5:]]


def test_other_nested_schema(spark):
    line = '{"items": [{"n": 1, "ok": true}, {"n": 2147483648, "ok": 1}, 7], "at": {"x": {"y": "z"}}}'
    schema = "at struct<x: struct<y: array<double>>>, items array<struct<ok: boolean, n: int>>"
    row = parse_typed_lines(spark.createDataFrame([(line,)], "line string"), schema).first()
    assert row.record.asDict(recursive=True) == {"at": {"x": {"y": None}}, "items": [{"ok": True, "n": 1}, {"ok": None, "n": None}, None]}
    assert row.problems == ["at.x.y", "items.1.ok", "items.1.n", "items.2"]


def test_unreadable_types_and_clashing_names_are_refused(spark, scratch):
    lines = spark.createDataFrame([], "record_id long, file_name string, line string")
    with pytest.raises(ValueError, match="date"):
        parse_typed_lines(lines, "day date")
    with pytest.raises(ValueError, match="record_id"):
        load_typed_json(lines, "record_id long", scratch + "/out")
