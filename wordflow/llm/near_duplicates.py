"""Near-duplicate documents: a MinHash inverted join confirmed on full shingle sets.

A document's set holds its distinct runs of five words. Two documents are linked if
the intersection of their sets is at least 75% of the union. Each set is sketched by
32 coordinates, the smallest value of its members under 32 hash functions, and posted
under every coordinate-value pair. Linked sets agree in 24 coordinates on average and
in fewer than 12 about once in a million; so pairs with 12 agreements are candidates.

* Prefix: two documents with 12 agreements share one of the 21 rarest pairs of each,
  whatever the other 11 are. Only those 21 are merged, and pairs held by one document
  drop out, so a passage that many documents share is skipped.
* Skip: agreements outside the prefix are counted on the two signatures directly,
  without reading the long lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wordflow.llm.linking import linked_classes
from wordflow.llm.textarrays import mix, parts, text_bytes, word_hashes, words
from wordflow.session import materialize

SHINGLE = 5
COORDINATES = 32
AGREEMENTS = 12
PERCENT = 75

_SALTS = mix(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64))
_ODD = mix(np.arange(2001, 2001 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(batch: pa.RecordBatch, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its word runs; a shorter text is one run."""
    data, offsets = text_bytes(batch.column(batch.schema.get_field_index("text")))
    found = words(data, offsets)
    hashes = word_hashes(data, found)
    runs = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    runs = mix(runs)
    for start, end in zip(found.first[:-1], found.first[1:]):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        elif end > start:
            whole = np.uint64(end - start)
            for h in hashes[start:end]:
                whole = (whole ^ h) * np.uint64(0xBF58476D1CE4E5B9) + (h >> np.uint64(7))
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, dtype=np.uint64)


def signature(members: np.ndarray) -> np.ndarray:
    """The 32 coordinate-value pairs of a set, each as one 64-bit key."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(members), 4096):
        block = members[start : start + 4096, None]
        np.minimum(lowest, ((block ^ _SALTS) * _ODD).min(axis=0), out=lowest)
    return mix(lowest ^ _SALTS)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([np.zeros(0, dtype=np.uint64), *rows]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for part in parts(batches):
            sets = list(shingle_sets(part))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    _lists([signature(s) if len(s) else s for s in sets]),
                ],
                names=["doc_id", "n_shingles", "set_hash", "signature"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(list(shingle_sets(part)))], names=["id", "content"])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with the group of near copies it belongs to.

    Reads ``doc_id`` (64-bit, unique) and ``text`` only. Returns ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest ``doc_id`` reachable
    over links, itself included) and ``kept`` (whether that is the document itself,
    so one document of each group stays). Documents whose text is null or has no
    words have an empty set and are linked with nothing. Rows without ``doc_id`` are
    left out. Equal sets are recognised by a 64-bit sum and their size.
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = materialize(
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_hash long, signature array<long>"), "sketches"
    )
    # Exact copies share one set and are compared once.
    sets = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set_hash", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.any_value("signature").alias("signature")),
        "distinct-sets",
    )
    classes = linked_classes(
        prefix_postings(sets),
        likely=lambda pairs: _agreeing(pairs, sets),
        contents=lambda ids: texts.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").mapInArrow(
            _sets, "id long, content array<long>"
        ),
        linked=_linked,
        across=linked_across,
    )
    groups = materialize(
        sets.join(classes, "id", "left").select(
            "set_hash", "n_shingles", F.coalesce("component", "id").alias("component_id")
        ),
        "set-groups",
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(groups, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def prefix_postings(sets: DataFrame) -> DataFrame:
    """Each set under those of its 21 rarest coordinate-value pairs that another set has too."""
    postings = sets.select("id", F.explode("signature").alias("key"))
    shared = materialize(postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    # The pairs missing here are held by one set only: they are its rarest and stand first in its prefix.
    ranked = postings.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    return ranked.where(F.size("keys") >= AGREEMENTS).select(
        F.explode(F.slice("keys", F.lit(1), F.size("keys") - (AGREEMENTS - 1))).alias("at"), "id"
    ).select("at.key", "id", F.lit(True).alias("leads"))


def _agreeing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose sizes allow a link and whose signatures agree often enough."""
    for end in ("a", "b"):
        own = sets.select(F.col("id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("signature").alias(f"s_{end}"))
        pairs = pairs.join(own, end)
    agreements = F.size(F.filter(F.zip_with("s_a", "s_b", lambda x, y: x == y), lambda same: same))
    return pairs.where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")).where(agreements >= AGREEMENTS)


def _linked(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= PERCENT * (F.size(a) + F.size(b) - common)


def linked_across(left: pd.Series, right: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs between two lists of sets, counted through an inverted list of the right ones."""
    sizes = np.array([len(s) for s in right])
    values = np.concatenate(right.to_numpy())
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(right)), sizes)[order]
    rows, columns = [], []
    for i, members in enumerate(left):
        starts, ends = np.searchsorted(values, members, "left"), np.searchsorted(values, members, "right")
        spans = [owners[s:e] for s, e in zip(starts[starts < ends], ends[starts < ends])]
        if spans:
            common = np.bincount(np.concatenate(spans), minlength=len(right))
            met = np.flatnonzero(100 * common >= PERCENT * (len(members) + sizes - common))
            rows.append(np.full(len(met), i))
            columns.append(met)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])
