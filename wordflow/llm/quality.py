"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and each bin has a value in the feature's
lookup table; a few pairs of features have a two-way table. A text's score is the sum
of the values of its bins. Training boosts the tables in cycles: each step fits a
shallow tree to what the model still gets wrong, on one feature or one pair, and adds a
small part of it to that table. The tables can be read and plotted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wordflow.llm.textarrays import mix, parts, text_bytes, word_hashes, words

FEATURES = (
    "words",
    "word_length",
    "upper",
    "digits",
    "marks",
    "symbols",
    "beyond_ascii",
    "line_length",
    "repeats",
    "distinct",
    "capitals",
)
MARKS = b".,;:!?'\"()-"
BINS = 32
PAIR_BINS = 8
PAIRS = 4
CYCLES = 150
STEP = 0.2
#: Most labelled rows used for training; the driver holds their features, some 100 bytes a row.
TRAINING_ROWS = 50_000


def _of(codes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(codes)] = True
    return out


_UPPER, _DIGITS, _MARKS = _of(range(65, 91)), _of(range(48, 58)), _of(MARKS)
_LETTERS = _UPPER | _of(range(97, 123))
_BEYOND = _of(range(128, 256))
_SYMBOLS = _of(range(33, 127)) & ~_LETTERS & ~_DIGITS & ~_MARKS


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` per text; an empty text has zeros."""
    found = words(data, offsets)
    hashes = word_hashes(data, found)
    n_words = np.diff(found.first)
    size = np.maximum(np.diff(offsets), 1)

    def count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    row = np.repeat(np.arange(len(n_words)), n_words)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    distinct = np.bincount(_distinct_rows(row, hashes), minlength=len(n_words))
    per_word = np.maximum(n_words, 1)
    solid = count(_LETTERS[data] | _BEYOND[data], offsets)
    return np.stack(
        [
            np.log1p(n_words),
            solid / per_word,
            count(_UPPER[data], offsets) / np.maximum(solid, 1),
            count(_DIGITS[data], offsets) / size,
            count(_MARKS[data], offsets) / per_word,
            count(_SYMBOLS[data], offsets) / per_word,
            count(_BEYOND[data], offsets) / size,
            np.log1p(size / (1 + count(data == 10, offsets))),
            count(again, found.first) / per_word,
            distinct / np.sqrt(per_word),
            count(_UPPER[data[found.starts]], found.first) / per_word,
        ],
        axis=1,
    )


def _distinct_rows(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The row of every distinct (row, word)."""
    order = np.argsort(hashes ^ mix(row.astype(np.uint64)), kind="stable")
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new]


@dataclass
class QualityModel:
    """Bin edges per feature, one table per feature, and two-way tables by pair of features."""

    edges: list[np.ndarray]
    start: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T)], axis=1)

    def margins(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return total

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(self.bins(features))))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree with one cut."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_w = gradient.sum() - g, weight.sum() - w
    gains = g * _leaf(g, w) + rest_g * _leaf(rest_g, rest_w)
    k = int(gains.argmax())
    return gains[k], np.where(np.arange(len(gradient)) <= k, _leaf(g[k], w[k]), _leaf(rest_g[k], rest_w[k]))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts the first feature once and each side once more."""
    best = (-1.0, np.zeros_like(gradient))
    for k in range(1, len(gradient)):
        low, high = (_best_cut(gradient[s].sum(axis=0), weight[s].sum(axis=0)) for s in (slice(None, k), slice(k, None)))
        if low[0] + high[0] > best[0]:
            best = (low[0] + high[0], np.where(np.arange(len(gradient))[:, None] < k, low[1], high[1]))
    return best


def fit_quality_model(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the tables on feature rows and their 0/1 labels; without both labels the score is constant."""
    model = QualityModel([np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.start = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return model
    bins = model.bins(features)
    margin = np.full(len(labels), model.start)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-margin))
        return labels - chance, chance * (1 - chance)

    for _ in range(CYCLES):
        for i in range(len(FEATURES)):
            gradient, weight = errors()
            _, tree = _best_cut(np.bincount(bins[:, i], gradient, BINS), np.bincount(bins[:, i], weight, BINS))
            model.tables[i] += STEP * tree
            margin += STEP * tree[bins[:, i]]

    coarse = bins * PAIR_BINS // BINS

    def pair_sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cells = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return tuple(np.bincount(cells, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in errors())

    gains = {pair: _pair_tree(*pair_sums(*pair))[0] for pair in combinations(range(len(FEATURES)), 2)}
    for pair in sorted(gains, key=gains.get)[-PAIRS:]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(CYCLES // 3):
        for (i, j), table in model.pairs.items():
            _, tree = _pair_tree(*pair_sums(i, j))
            table += STEP * tree
            margin += STEP * tree[coarse[:, i], coarse[:, j]]
    return model


def train_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from the texts of ``documents``, matched by ``doc_id``.

    At most ``rows`` labelled documents are used, those with the smallest hash of
    their id, so reruns choose the same ones; that also bounds what is broadcast.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in parts(batches):
                columns = text_features(*text_bytes(part.column(1))).T
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], names=["quality", *FEATURES])

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    table = sample.mapInArrow(features, "quality int, " + ", ".join(f"{x} double" for x in FEATURES)).toPandas()
    return fit_quality_model(table[list(FEATURES)].to_numpy(dtype=float), table["quality"].to_numpy(dtype=float))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better texts) of every document.

    Only ``text`` decides; a null text is scored as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in parts(batches):
                scores = model.scores(text_features(*text_bytes(part.column(1))))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
