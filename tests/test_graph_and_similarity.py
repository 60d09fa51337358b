"""Co-occurrence rank against a brute-force power iteration; near duplicates; vectors."""

import datetime as dt
from collections import defaultdict

import pytest
from wordflow.operators.graph import cooccurrence_rank
from wordflow.operators.vectors import word_vectors

# Lines made up for the test; "the the" repeats add no edge and "--" is an empty word.
LINES = ["The cat sat on the mat", "the the dog -- sat", "a cat, a dog", "solo", "mat on mat"]


def brute_force_rank(lines, iterations=20, d=0.85):
    import re

    w = defaultdict(float)
    for line in lines:
        words = [x for x in (re.sub("[^a-zA-Z]", "", t).lower() for t in line.split(" ")) if x]
        for a, b in zip(words, words[1:]):
            if a != b:
                w[(a, b)] += 1
                w[(b, a)] += 1
    nodes = sorted({a for a, _ in w})
    total = {u: sum(v for (a, _), v in w.items() if a == u) for u in nodes}
    n = len(nodes)
    r = {u: 1.0 / n for u in nodes}
    for _ in range(iterations):
        r = {v: (1 - d) / n + d * sum(r[u] * w[(u, v)] / total[u] for u in nodes if (u, v) in w) for v in nodes}
    return r


def test_rank_matches_power_iteration(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "value string")
    got = {r.word: r.rank for r in cooccurrence_rank(df).collect()}
    want = brute_force_rank(LINES)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_word_vectors_cover_the_vocabulary(spark):
    df = spark.createDataFrame([(x,) for x in LINES * 3], "value string")
    got = word_vectors(df, vector_size=8).collect()
    assert {r.word for r in got} == {"the", "cat", "sat", "on", "mat", "dog", "a", "solo"}
    assert all(len(r.vector) == 8 for r in got)
