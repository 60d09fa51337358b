"""Stored history of person records against a plain walk over them."""

import json
import random

import pytest

from tests.conftest import rows_of
from wordflow.operators.person_history import VERSION_SCHEMA, PersonHistory, new_versions

LINE = "record_id long, file_name string, line string"


def made_up_people(n):
    rng = random.Random(5)
    names = ["Ida", "Ida", "Ida", "ida", "", "Olaf ", None]
    return [(i, rng.choice(names), rng.choice([None, 30, 31]), rng.choice([None, 1000])) for i in range(1, n)]


def walked(people):
    history = {}
    for record_id, name, age, salary in people:
        if name is None:
            continue
        own = history.setdefault(name, [])
        if own and own[-1][2:4] == [age, salary]:
            own[-1][6] += 1
            continue
        if own:
            own[-1][5] = record_id
        own.append([name, len(own) + 1, age, salary, record_id, None, 1])
    return [version for own in history.values() for version in own]


@pytest.mark.parametrize("cuts", [[], [1, 60, 61, 140]])
def test_history_equals_a_walk_however_it_is_delivered(spark, scratch, cuts):
    people = made_up_people(200)
    # Corrupted on purpose: the last line is no JSON object.
    lines = [(i, "f", json.dumps({"name": name, "age": age, "salary": salary})) for i, name, age, salary in people] + [(200, "f", "{")]
    history = PersonHistory(spark, scratch)
    assert history.versions().collect() == []
    for start, end in zip([0, *cuts], [*cuts, len(lines)]):
        delivery = spark.createDataFrame(lines[start:end], LINE)
        history.fold(delivery)
        history.fold(delivery)
    assert rows_of(history.versions().collect()) == rows_of(walked(people))


def test_frequent_names_are_numbered_range_by_range(spark):
    people = made_up_people(150)
    records = spark.createDataFrame(people, "record_id long, name string, age long, salary long").where("name IS NOT NULL")
    got = new_versions(records, spark.createDataFrame([], VERSION_SCHEMA), span=7)
    assert rows_of(got.collect()) == rows_of(walked(people))
