"""Near copies of documents and lines, against comparing every pair. All texts are made up."""

import random
import re
from itertools import combinations

import pytest

from wordflow.llm import linking
from wordflow.llm.line_duplicates import line_duplicates, within_edits
from wordflow.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def groups(items, linked):
    """The smallest connected item of each item."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(items), 2):
        if linked(a, b):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in items}


def word_sets(texts):
    out = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        out[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return out


def similar(sets):
    def linked(a, b):
        common = len(sets[a] & sets[b])
        return bool(common) and 100 * common >= 75 * len(sets[a] | sets[b])

    return linked


@pytest.mark.parametrize("block", [2000, 40])
def test_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(linking, "BLOCK", block)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = rng.choices(vocabulary, k=60)
    texts = {}
    for base in range(12):
        original = rng.choices(vocabulary, k=120)
        for _ in range(12):
            words = list(original)
            for _ in range(rng.randrange(7)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(words + (shared if base % 3 == 0 else []))
    odd = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A b\tc d e", "x " * 500, "x " * 9000, "é à " * 20, "É à " * 20]
    texts.update(enumerate(odd, len(texts)))
    docs = [(i, t, "extra", 1) for i, t in texts.items()]
    random.Random(0).shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string, component_id string, key int").repartition(5)
    sets = word_sets(texts)
    expected = groups(sets, similar(sets))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert got == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    assert line_duplicates(empty).collect() == []


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_distance_matches_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 8))) for _ in range(2))
        for most in (1, 2, 3):
            assert within_edits(a, b, most) == (distance(a, b) <= most), (a, b, most)


@pytest.mark.parametrize("edits", [{20: 1}, {20: 2}, {20: 1, 22: 2, 24: 3}])
def test_lines_match_all_pairs(spark, edits):
    rng = random.Random(5)
    lines = ["", "", "short", "shore", "short"]
    for _ in range(20):
        original = "".join(rng.choices("abcdé", k=rng.randint(20, 24)))
        for _ in range(6):
            line = list(original)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(line))
                line[at : at + 1] = rng.choice([[], ["a"], ["b", "é"]])
            lines.append("".join(line))
    docs = [(i, "\n".join(lines[i * 5 : i * 5 + 5])) for i in range(len(lines) // 5)]
    got = {r.doc_id * 5 + r.line_no: r for r in line_duplicates(spark.createDataFrame([*docs, (99, None)], "doc_id long, text string"), edits).collect()}

    def linked(a, b):
        x, y = lines[a], lines[b]
        shorter = min(len(x), len(y))
        return x == y or distance(x, y) <= max((most for least, most in edits.items() if shorter >= least), default=0)

    expected = groups(range(len(lines)), linked)
    assert {i for i, r in got.items() if r.kept} == set(expected.values())
    assert len({(r.class_id, expected[i]) for i, r in got.items()}) == len(set(expected.values()))
