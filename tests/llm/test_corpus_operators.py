"""Licences, benchmark leaks, mixing, neighbours, archives and the pipeline. All texts are made up."""

import gzip
import os

import numpy as np
from pyspark.sql import functions as F
from wordflow.llm.decontamination import benchmark_leaks
from wordflow.llm.mixing import mix_sources
from wordflow.llm.nearest import nearest_neighbours
from wordflow.llm.warc import payload_digest, read_archive, write_archive

TEXTS = "doc_id long, text string"


def test_leaks_with_other_values_must_replace_them_consistently(spark):
    item = "If Tom has 12 kg of apples, then Tom gives 3 to Anna. How many does he keep?"
    rows = [
        (1, "Intro. " + item),
        (2, "Intro. If Bob has 7 kg of apples, then Bob gives 5 to Eve. How many does he keep? " * 2),
        (3, "If Bob has 7 kg of apples, then Max gives 5 to Eve. Who knows."),
        (4, "Tom has apples, and Anna has 12 kg of pears to give to him today."),
        (5, None),
        (6, ""),
        (7, "1 2 3 4 5 6 7 8 9 10 " * 5000),
    ]
    benchmark = spark.createDataFrame([(9, item), (8, "too short"), (7, None), (6, "1 2 3 4 5 6 7 8 9")], "item_id long, text string")
    got = benchmark_leaks(spark.createDataFrame(rows, TEXTS), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in got) == [(1, 9, True), (2, 9, False)]


def test_leaks_with_one_of_two_equal_values_changed(spark):
    benchmark = [
        (1, "A shop sells 2 pens for 2 dollars each day"),
        (2, "On the way home Tom met a very old friend of the family, and later that evening Tom wrote a long letter about it"),
    ]
    rows = [(1, benchmark[0][1].replace("2 dollars", "3 dollars")), (2, benchmark[1][1].replace("home Tom", "home Bob"))]
    got = benchmark_leaks(spark.createDataFrame(rows, TEXTS), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in got) == [(1, 1, False), (2, 2, False)]


def test_leaks_of_short_items_and_of_items_full_of_numbers(spark):
    benchmark = [(1, "What is the capital of France?"), (2, "Add 1, 2, 3, 4, 5, 6, 7, 8 and 9"), (3, "1 2 3"), (4, "")]
    rows = [
        (1, "Quiz. what is the capital of France? Paris."),
        (2, "What is the capital of Spain?"),
        (3, "Now add 1, 2, 3, 4, 5, 6, 7, 8 and 9."),
        (4, "Now add 1, 2, 3, 4, 5, 6, 7, 8 and 10."),
    ]
    got = benchmark_leaks(spark.createDataFrame(rows, TEXTS), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in got) == [(1, 1, True), (3, 2, True)]


def test_mix_reaches_targets(spark):
    sizes = {"a": [3] * 400, "b": [3] * 4000, None: [3] * 100 + [0], "c": [0]}
    rows = [(s, "w " * n) for s, own in sizes.items() for n in own]
    docs = spark.createDataFrame([(i, s, t if t else None) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string")
    ratings = spark.createDataFrame([(0, 5.0), (0, 5.0), (1, None)], "doc_id long, rating double")
    got = mix_sources(docs, ratings).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(rows)
    # a and null fill up at three times their size; b takes the rest, c has nothing.
    targets = {"a": 3600.0, "b": 9000.0, None: 900.0, "c": 0.0}
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert {r.target for r in own} == {target}
        assert abs(sum(r.taken for r in own) - target) <= 3
        assert all(r.taken <= 3 * r.size for r in own)
    again = mix_sources(docs.repartition(7), ratings).select("doc_id", "taken").collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}


def test_neighbours_against_all_cosines(spark, monkeypatch):
    monkeypatch.setattr("wordflow.llm.nearest.BLOCK", 400)
    vectors = np.random.default_rng(1).normal(size=(1000, 24))
    vectors[7] = vectors[20] * 2
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0])]
    rows = [*enumerate(vectors.tolist()), *odd]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(got) == set(range(0, 1000, 20)) and got[20][0][0] == 7
    found = 0
    for query, near in got.items():
        cosines = unit @ unit[query]
        assert len(near) == 5 and np.allclose([cosines[i] for i, _ in near], [s for _, s in near])
        cosines[query] = -2
        found += len({i for i, _ in near} & set(np.argsort(-cosines)[:5]))
    assert found >= 0.9 * 5 * len(got)
    few = nearest_neighbours(frame.where("vec_id IN (0, 1, 2)"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]


def test_archive_round_trip_in_small_ranges(spark, scratch):
    noise = np.random.default_rng(0).bytes(300_000).hex()
    pages = {1: "same", 2: "same", 3: None, 4: "", 5: "é" * 10, 6: noise, 7: "same", 8: "x" * (17 << 20)}
    frame = spark.createDataFrame([(i, f"http://a.example/{i} é", h) for i, h in pages.items()], "page_id long, url string, html string")
    path = os.path.join(scratch, "archive")
    write_archive(frame.coalesce(2), path)
    got = {int(r.record_id.rpartition(":")[2]): r for r in read_archive(spark, path, split_bytes=1000).collect()}
    assert got.keys() == pages.keys()
    for i, html in pages.items():
        payload = (html or "").encode()
        last = max(k for k, h in pages.items() if (h or "") == (html or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), payload_digest(payload))
        assert got[i].refers_to == (None if last == i else f"urn:page:{last}")
        assert got[i].payload == (bytearray(payload) if last == i else None)
    stored = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")]
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in stored) == len(pages)


def test_short_items_and_figures_of_speech(spark):
    items = [
        (1, "The"),
        (2, "What is 12 times 7?"),
        (3, "How many of the boxes that came by train and by ship were there in total at the end of the day?"),
        (4, "Name the capital of France"),
        (5, "12 + 30 = 42"),
    ]
    texts = [
        (1, "The house is old, and the garden is wild. The end."),
        (2, "Question: what is 31 times 5? It is 155."),
        (3, "Question: what is 12 times 7? It is 84."),
        (4, "We were tired in total at the end of the day, and went home."),
        (5, "They asked to name the capital of Spain."),
        (6, "They asked to name the capital of France."),
        (7, "12 + 30 = 42"),
    ]
    found = benchmark_leaks(spark.createDataFrame(texts, TEXTS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found.collect()) == [(2, 2, False), (3, 2, True), (6, 4, True)]


def test_archive_ranges_are_read_by_many_tasks(spark, scratch):
    pages = [(i, f"https://made.up/{i}", f"<p>page {i}</p>" * 50) for i in range(300)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/archive")
    found = read_archive(spark, scratch + "/archive", split_bytes=1000)
    assert found.count() == 300
    assert found.select(F.spark_partition_id()).distinct().count() > 10
