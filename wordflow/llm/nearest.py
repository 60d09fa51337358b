"""Nearest neighbours by cosine, through multi-index hashing of learned binary codes.

Vectors are projected on their main axes and rotated so that the signs of the result
lose as little as possible; the signs are a code of up to 64 bits. Codes are split into
substrings of 16 bits, each with a table from its value to the vectors that have it. If
two codes differ in at most r of m substrings' bits, some substring differs in at most
r / m: probing every value that close to the query's finds all codes within r. Their
original vectors are then compared exactly.

The radius is learned with the codes: it covers the neighbours of nearly all vectors in
the training sample. Vectors have closer neighbours among all rows than in a sample, so
more of them are found there.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from wordflow.session import materialize

SUBSTRING = 16
#: Most vectors used to learn codes and radius; the driver holds them.
TRAINING_ROWS = 10_000
COVERED = 98.0
TURNS = 30
BLOCK = 20_000
QUERY_BLOCK = 2_000


@dataclass
class Codes:
    """A learned binary code: centre, projection with rotation, and search radius."""

    centre: np.ndarray
    axes: np.ndarray
    radius: int = 0

    @property
    def bits(self) -> int:
        return self.axes.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as 64-bit integers; the length of a vector doesn't matter."""
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        signs = (unit - self.centre) @ self.axes > 0
        return (signs.astype(np.uint64) << np.arange(self.bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines with a query, each summed in the same order, so equal vectors get equal values."""
    scaled, own = vectors / np.abs(vectors).max(axis=1, keepdims=True), query / np.abs(query).max()
    return (scaled * own).sum(axis=1) / (np.sqrt((scaled * scaled).sum(axis=1)) * np.sqrt((own * own).sum()))


def learn_codes(sample: np.ndarray, neighbours: int) -> Codes:
    """Fit centre, axes and rotation to a sample, and the radius that covers its neighbours."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    _, axes = np.linalg.eigh((unit - centre).T @ (unit - centre))
    axes = axes[:, ::-1][:, :64]
    flat = (unit - centre) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    codes = Codes(centre, axes @ rotation)
    own = codes.encode(sample)
    distances = []
    for i in range(min(500, len(sample))):
        near = np.argsort(-(unit @ unit[i]))[1 : neighbours + 1]
        distances.extend(np.bitwise_count(own[near] ^ own[i]))
    codes.radius = int(np.ceil(np.percentile(distances, COVERED))) if distances else codes.bits
    return codes


class SubstringTables:
    """For each substring of the codes, the rows that have each of its values."""

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self.codes, self.bits = codes, bits
        self.tables = []
        for start in range(0, bits, SUBSTRING):
            width = min(SUBSTRING, bits - start)
            values = self.part(codes, start, width)
            order = np.argsort(values, kind="stable")
            self.tables.append((start, width, order, np.searchsorted(values[order], np.arange((1 << width) + 1))))
        self.flips: dict[tuple[int, int], np.ndarray] = {}

    @staticmethod
    def part(codes: np.ndarray, start: int, width: int) -> np.ndarray:
        return (codes >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        met = np.zeros(len(self.codes), dtype=bool)
        for start, width, order, bounds in self.tables:
            key = width, min(width, radius // len(self.tables))
            if key not in self.flips:
                self.flips[key] = np.array([sum(1 << b for b in c) for n in range(key[1] + 1) for c in combinations(range(width), n)])
            probes = self.flips[key] ^ int(self.part(code, start, width))
            first, sizes = bounds[probes], bounds[probes + 1] - bounds[probes]
            first, sizes = first[sizes > 0], sizes[sizes > 0]
            met[order[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows found for each query; the radius grows where it holds fewer."""
    vectors, ids = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy()
    tables = SubstringTables(codes.encode(vectors), codes.bits)
    asked = np.stack(queries["vector"]).astype(np.float64)
    found = []
    for own, query, code in zip(queries["vec_id"], asked, codes.encode(asked)):
        for radius in [*range(codes.radius, codes.bits, 8), codes.bits]:
            near = tables.within(code, radius)
            near = near[ids[near] != own]
            if len(near) >= k:
                break
        scores = cosines(vectors[near], query)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(found)


def nearest_neighbours(embeddings: DataFrame, asks: Column, k: int = 5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``asks`` holds, by cosine.

    Reads ``vec_id`` (unique) and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the exact cosine; ties go to the smaller ``vec_id``. A
    query isn't its own neighbour. Vectors that are null, zero, hold null or non-finite
    values, or have another length than most, take no part.

    Queries and rows are dealt into blocks and every block of queries searches every
    block of rows, so a task's memory doesn't grow with the tables.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.where(F.col("vec_id").isNotNull() & sound).select("vec_id", F.col("embedding").alias("vector"), asks.alias("asks"))
    rows = materialize(rows, "vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asking"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    if usual is None:
        return rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score")
    rows = rows.where(F.size("vector") == usual.n)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(training_rows).select("vector").toPandas()
    codes = learn_codes(np.stack(sample["vector"]).astype(np.float64), k)
    blocks, asking = -(-usual.rows // BLOCK), max(1, -(-usual.asking // QUERY_BLOCK))

    def dealt(part: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return part.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), every.alias(other))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if len(queries) and len(block):
            return search_block(queries, block, codes, k)
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    keys = ["asking", "block"]
    found = (
        dealt(rows.where("asks"), "asking", asking, "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(rows, "block", blocks, "asking", asking).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
