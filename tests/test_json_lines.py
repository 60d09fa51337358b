"""Strict JSON line parsing: records, kinds, problems, quarantine and schema discovery."""

import json
import os

from tests.conftest import rows_of
from wordflow.sources import json_lines as J
from wordflow.streaming.json_records import json_line_stream, load_person_stream

# JSON lines made up for the test, covering the dirt the loader must handle.
LINES = [
    '{"name": "Ann", "age": 30, "salary": 4000}',
    '  {"salary":3500.0,"name":"Bob"}  ',
    '{"name": "\\u00c9mile", "age": "41", "salary": 99999999999999999999}',
    '{"name": null, "age": null, "tags": ["a", "b"], "address": {"city": "X", "zip": "1"}}',
    '{"name": 7, "age": 1e3, "salary": true, "address": {"city": "Y"}}',
    "{'name': 'single quotes'}",
    '{"name": "trailing comma",}',
    "name=Eve",
    "",
    "   ",
    '{"name": "Ann"} {"name": "two objects"}',
    '[{"name": "an array"}]',
    '{"name": "cut',
    "null",
]


def lines_df(spark):
    return spark.createDataFrame(
        [(i + 1, "f.json", line) for i, line in enumerate(LINES)], "record_id bigint, file_name string, line string"
    )


def test_records_problems_and_quarantine(spark, scratch):
    load = J.load_person_json(lines_df(spark), scratch)
    recs = {r.record_id: r for r in load.records.collect()}
    assert sorted(recs) == [1, 2, 3, 4, 5]
    assert recs[1].problems == []
    assert recs[2].problems == ["salary"] and recs[2].salary is None
    assert recs[3].problems == ["age", "salary"] and recs[3].name == "Émile"
    assert recs[4].problems == [] and recs[4].name is None
    assert recs[5].problems == ["name", "age", "salary"]
    bad = sorted(r.record_id for r in load.quarantine.collect())
    assert bad == list(range(6, len(LINES) + 1))
    assert load.quarantine.columns == ["record_id", "file_name", "line"]


def test_field_profile_counts_every_kind(spark):
    prof = {(r.field, r.kind): r.records for r in J.field_profile(J.parse_person_lines(lines_df(spark))).collect()}
    assert len(prof) == 19
    assert prof[("", "bad")] == 9
    assert prof[("name", "string")] == 3 and prof[("name", "null")] == 1 and prof[("name", "integer")] == 1
    assert prof[("age", "missing")] == 1 and prof[("age", "fraction")] == 1
    assert prof[("salary", "integer")] == 2 and prof[("salary", "missing")] == 1


def test_schema_discovery_merges_kinds(spark):
    got = [tuple(r) for r in J.discover_json_schema(lines_df(spark)).collect()]
    assert got == [
        (1, "address", "struct<city:string,zip:string>", True),
        (2, "age", "string", True),
        (3, "name", "string", True),
        (4, "salary", "string", True),
        (5, "tags", "array<string>", True),
    ]


def test_schema_discovery_number_rules(spark):
    # Made-up lines: integers only, integers and fractions, booleans, nested arrays.
    lines = ['{"a": 1, "b": 1, "c": true, "d": [[1]]}', '{"a": 2, "b": 2.5, "c": false, "d": [[2, 3]]}',
             '{"a": null, "b": 1e400, "e": {}}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.name: r.type for r in J.discover_json_schema(df).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "boolean", "d": "array<array<bigint>>", "e": "struct<>"}


def test_an_object_used_as_a_map_has_one_field_per_key(spark):
    df = spark.range(3000).selectExpr("concat('{\"m\": {\"k', id, '\": ', id, '}, \"x', id % 2, '\": null}') AS line")
    got = J.discover_json_schema(df).collect()
    assert [(r.position, r.name) for r in got] == [(1, "m"), (2, "x0"), (3, "x1")]
    assert got[0].type.count(":bigint") == 3000 and got[1].type == "string"


def brute_force_profile(lines):
    counts = {}
    bad = 0
    for line in lines:
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            bad += 1
            continue
        for f in ("name", "age", "salary"):
            if f not in obj:
                k = "missing"
            elif obj[f] is None:
                k = "null"
            elif isinstance(obj[f], bool) or isinstance(obj[f], (dict, list)):
                k = "other"
            elif isinstance(obj[f], str):
                k = "string"
            elif isinstance(obj[f], int):
                k = "integer"
            else:
                k = "fraction"
            counts[(f, k)] = counts.get((f, k), 0) + 1
    return counts, bad


def test_profile_of_small_table_matches_brute_force(spark, small_tables):
    df = spark.read.parquet(os.path.join(small_tables, "people_json.parquet"))
    counts, bad = brute_force_profile([r.line for r in df.collect()])
    prof = J.field_profile(J.parse_person_lines(df)).collect()
    got = {(r.field, r.kind): r.records for r in prof if r.records}
    assert got == {**counts, ("", "bad"): bad} if bad else counts


def test_sql_report_outputs(spark, small_tables, scratch):
    from wordflow.plans.sql_reports import people_json_sql_report

    lines = spark.read.parquet(os.path.join(small_tables, "people_json.parquet"))
    users = spark.read.parquet(os.path.join(small_tables, "users.parquet"))
    rep = people_json_sql_report(spark, lines, users, scratch)
    recs = J.person_records(J.parse_person_lines(lines))
    assert rep.joined.select("record_id").distinct().count() == recs.count()
    assert rep.bad_count == J.bad_lines(J.parse_person_lines(lines)).count()
    assert all(r.salary > 3500 for r in rep.high_earners.collect())
    assert rows_of(rep.schemas["users"].collect())[0][1] == "user_id"


def test_json_lines_files_feed_the_loader(spark, scratch):
    from wordflow.sources.files import read_json_lines

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write("\n".join(LINES[:3] + ["not json"]) + "\n")
    lines = read_json_lines(spark, folder)
    assert lines.columns == ["record_id", "file_name", "line"]
    load = J.load_person_json(lines, os.path.join(scratch, "out"))
    assert load.records.count() == 3 and load.quarantine.count() == 1
    assert {r.file_name.split(":", 1)[1].lstrip("/") for r in load.records.collect()} == {os.path.join(folder, "a.json").lstrip("/")}


def test_arriving_lines_load_like_a_batch_across_a_restart(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    lines = lines_df(spark)
    for part in ("record_id < 4", "record_id >= 4"):
        lines.where(part).write.mode("append").parquet(landing)
        records = load_person_stream(json_line_stream(spark, landing, files_per_trigger=1), out)
    batch = J.load_person_json(lines, os.path.join(scratch, "batch"))
    assert records.columns == batch.records.columns
    assert rows_of(records.collect()) == rows_of(batch.records.collect())
    bad = spark.read.parquet(f"{out}/quarantine").drop("epoch")
    assert rows_of(bad.collect()) == rows_of(batch.quarantine.collect())
