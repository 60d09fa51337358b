"""Language-model scores from a probabilistic suffix tree.

The tree predicts a text byte by byte, written as its lower-cased words with a space
after each and an end mark. What comes next depends on the longest remembered context,
a suffix of what came before. A context of up to five bytes is remembered if

* it makes up at least a given share of the corpus, which bounds the tree's size
  whatever the corpus holds, and
* its next-byte distribution diverges from that of the context one byte shorter by
  more than chance explains (the contexts between it and the root stay with it).

Distributions are smoothed with those of the shorter context, down to the uniform one,
so every spelling has a probability. A known token's probability mixes the tree's
probability of its spelling in its place with the token's share of the corpus. An unseen
word has the probability that a word is new, estimated by the share of tokens seen once,
times that of its spelling. The base score, by smoothed token frequencies alone, takes all
unseen words for one token instead, so it can be higher on texts with many of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wordflow.llm.textarrays import LOWER, Words, parts, text_bytes, word_hashes, words
from wordflow.session import materialize

DEPTH = 5
END = 10
#: Least share of all positions that a remembered context makes up: at most 1 / share contexts per length.
CONTEXT_SHARE = 5e-5
#: Least divergence, in nats summed over a context's occurrences, and per next byte seen.
DIVERGENCE = 4.0
#: Weight of the shorter context's distribution, in occurrences.
SMOOTHING = 4.0
#: Weight of the tree against the shares of known tokens.
TREE_WEIGHT = 0.5
#: Words of at least this share of all tokens are sent to every task: at most 1 / share words.
WORD_SHARE = 2e-7
#: Stands for the end token among the word hashes.
END_TOKEN = np.uint64(0x5EED)
UNIFORM = np.full(256, 1 / 256)


def symbols(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as the tree reads them, each after ``DEPTH`` end marks.

    Returns the bytes, the offsets of the texts, and where each token starts: the words
    of a text in order, then its end mark.
    """
    n_words = np.diff(found.first)
    lengths = found.ends - found.starts
    before = np.concatenate([[0], np.cumsum(lengths + 1)])
    offsets = before[found.first] + (DEPTH + 1) * np.arange(len(found.first))
    row = np.repeat(np.arange(len(n_words)), n_words)
    at = before[:-1] + (DEPTH + 1) * row + DEPTH
    out = np.full(offsets[-1], 32, dtype=np.uint8)
    within = np.arange(lengths.sum()) - np.repeat(np.concatenate([[0], np.cumsum(lengths)])[:-1], lengths)
    out[np.repeat(at, lengths) + within] = LOWER[data[np.repeat(found.starts, lengths) + within]]
    out[(offsets[:-1, None] + np.arange(DEPTH)).ravel()] = END
    out[offsets[1:] - 1] = END
    return out, offsets, np.insert(at, found.first[1:], offsets[1:] - 1)


def _scored(offsets: np.ndarray) -> np.ndarray:
    """Positions of the symbols to predict: all but the marks that stand before a text."""
    flags = np.ones(offsets[-1], dtype=bool)
    flags[(offsets[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return np.flatnonzero(flags)


class _Tally:
    """Counts of 64-bit values, merged as they come."""

    def __init__(self) -> None:
        self.values, self.counts, self.waiting = [], [], 0

    def add(self, values: np.ndarray, counts: np.ndarray | None = None) -> None:
        values, counts = np.unique(values, return_counts=True) if counts is None else (values, counts)
        self.values.append(values)
        self.counts.append(counts)
        self.waiting += len(values)
        if self.waiting > 4_000_000:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        values, counts = np.concatenate(self.values), np.concatenate(self.counts)
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(np.diff(values[order], prepend=values[order][:1] - 1 if len(order) else []) != 0)
        values, counts = values[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts
        self.values, self.counts, self.waiting = [values], [counts], 0
        return values, counts


def corpus_counts(texts: DataFrame) -> DataFrame:
    """Occurrences (``n``) of every word hash (``kind`` 0) and every run of ``DEPTH`` + 1 bytes (``kind`` 1)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = _Tally(), _Tally()
        with np.errstate(over="ignore"):
            for part in parts(batches):
                data, offsets = text_bytes(part.column(0))
                found = words(data, offsets)
                tallies[0].add(word_hashes(data, found).view(np.int64))
                tallies[0].add(np.array([END_TOKEN]).view(np.int64), np.array([part.num_rows]))
                stream, bounds, _ = symbols(data, found)
                runs = np.zeros(len(stream), dtype=np.int64)
                for back in range(DEPTH + 1):
                    runs[back:] |= stream[: len(stream) - back].astype(np.int64) << (8 * back)
                tallies[1].add(runs[_scored(bounds)])
        for kind, tally in enumerate(tallies):
            values, counts = tally.merge() if tally.values else ((), ())
            for start in range(0, len(values), 100_000):
                cut = slice(start, start + 100_000)
                rows = {"kind": np.full(len(values[cut]), kind, dtype=np.int32), "code": values[cut], "n": counts[cut]}
                yield pa.RecordBatch.from_pydict(rows)

    return texts.select("text").mapInArrow(count, "kind int, code long, n long").groupBy("kind", "code").agg(F.sum("n").alias("n"))


@dataclass
class SuffixTree:
    """States of the tree: where each preceding byte leads, and log10 probabilities of the next byte."""

    longer: np.ndarray
    chances: np.ndarray

    def running_sums(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log10 probabilities of the symbols, summed up to each position of the stream."""
        at = _scored(offsets)
        state = np.zeros(len(at), dtype=np.int32)
        live = np.arange(len(at))
        for back in range(1, DEPTH + 1):
            step = self.longer[state[live], stream[at[live] - back]]
            live, step = live[step > 0], step[step > 0]
            state[live] = step
        sums = np.zeros(len(stream) + 1)
        sums[at + 1] = self.chances[state, stream[at]]
        return np.cumsum(sums)


def build_suffix_tree(counts: DataFrame) -> SuffixTree:
    """Grow the tree from the counts of byte runs, one context length at a time.

    Counting, and the choice of contexts frequent enough, run in Spark; the driver
    receives the frequent contexts only.
    """
    runs = counts.where("kind = 1").select("code", "n")
    total = runs.agg(F.sum("n")).first()[0] or 0
    tested: dict[tuple[int, int], tuple[np.ndarray, bool]] = {}
    levels = []
    for depth in range(DEPTH + 1):
        context = F.col("code").bitwiseAND((1 << 8 * (depth + 1)) - 256)
        level = runs.groupBy(context.alias("context"), F.col("code").bitwiseAND(255).alias("next")).agg(F.sum("n").alias("n"))
        frequent = level.groupBy("context").agg(F.sum("n").alias("all")).where(F.col("all") >= CONTEXT_SHARE * total)
        levels.append(level.join(frequent, "context").select(F.lit(depth).alias("depth"), "context", "next", "n"))
    rows = levels[0]
    for level in levels[1:]:
        rows = rows.union(level)
    table = rows.toPandas().sort_values(["depth", "context", "next"])
    for key, own in table.groupby(["depth", "context"], sort=True):
        depth, context = map(int, key)
        parent = tested[(depth - 1, _suffix(context, depth - 1))][0] if depth else UNIFORM
        n = np.zeros(256)
        n[own["next"].to_numpy()] = own["n"].to_numpy()
        smooth = (n + SMOOTHING * parent) / (n.sum() + SMOOTHING)
        seen = n > 0
        gain = float((n[seen] * np.log(smooth[seen] / parent[seen])).sum())
        tested[(depth, context)] = smooth, gain > DIVERGENCE * seen.sum()
    return _tree(tested)


def _suffix(context: int, depth: int) -> int:
    """The last ``depth`` bytes of a context; its bytes stand above the lowest one, the latest first."""
    return context & ((1 << 8 * (depth + 1)) - 256)


def _tree(tested: dict[tuple[int, int], tuple[np.ndarray, bool]]) -> SuffixTree:
    """Keep the contexts that passed, with the shorter ones that lead to them."""
    kept = {(0, 0)} | {(d, _suffix(context, d)) for (depth, context), (_, passed) in tested.items() if passed for d in range(depth + 1)}
    order = {key: i for i, key in enumerate(sorted(kept))}
    longer, chances = np.zeros((len(order), 256), dtype=np.int32), np.zeros((len(order), 256), dtype=np.float32)
    for (depth, context), i in order.items():
        chances[i] = np.log10(tested.get((depth, context), (UNIFORM, True))[0])
        if depth:
            longer[order[(depth - 1, _suffix(context, depth - 1))], (context >> 8 * depth) & 255] = i
    return SuffixTree(longer, chances)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``documents`` by a model of all texts of ``training``.

    Null texts count as empty. Returns ``doc_id``, ``n_tokens`` (words, and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed token frequencies) and ``score`` (with the suffix tree).
    """
    counts = materialize(corpus_counts(training), "corpus-counts")
    tree = build_suffix_tree(counts)
    tokens = counts.where("kind = 0").select("code", "n")
    total, distinct, once = tokens.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count(F.when(F.col("n") == 1, 1))
    ).first()
    common = tokens.where(F.col("n") >= max(1, WORD_SHARE * total)).toPandas().sort_values("code")
    codes = np.append(common["code"].to_numpy(dtype=np.int64), np.iinfo(np.int64).max)
    seen = np.append(common["n"].to_numpy(dtype=np.float64), 0.0)
    scale = total + 0.5 * (distinct + 1)
    new = (once + 1) / (total + 2)
    share, by_tree = (1 - new) * (1 - TREE_WEIGHT) / max(total, 1), (1 - new) * TREE_WEIGHT

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in parts(batches):
                data, offsets = text_bytes(part.column(1))
                found = words(data, offsets)
                tokens = np.insert(word_hashes(data, found), found.first[1:], END_TOKEN).view(np.int64)
                bounds = found.first + np.arange(len(found.first))
                stream, ends, starts = symbols(data, found)
                sums = tree.running_sums(stream, ends)
                stops = np.append(starts[1:], len(stream))
                spelled = sums[stops] - sums[starts]
                at = np.searchsorted(codes, tokens)
                known = codes[at] == tokens
                n = seen[at]
                totals = [known, np.where(known, np.log10((n + 0.5) / scale), 0), np.where(known, np.log10(share * n + by_tree * 10**spelled), 0)]
                known_rows, base, scores = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in totals)
                cuts = pa.array(np.concatenate([[0], np.cumsum(~known)])[bounds], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(bounds)),
                        pa.array(known_rows.astype(np.int64)),
                        pa.array(base),
                        pa.array(scores),
                        pa.ListArray.from_arrays(cuts, pa.array(tokens[~known])),
                        pa.ListArray.from_arrays(cuts, pa.array(spelled[~known].astype(np.float32))),
                    ],
                    names=["doc_id", "n_tokens", "known", "base", "score", "rare", "spelled"],
                )

    schema = "doc_id long, n_tokens long, known long, base double, score double, rare array<long>, spelled array<float>"
    scored = documents.select("doc_id", "text").mapInArrow(score, schema)
    # Numbered before it is written, so each row keeps its number and repeated ids stay apart.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # The words too rare to be sent to every task; by that, no such word is frequent in this join.
    n = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("at"))
        .select("row", F.col("at.rare").alias("code"), F.col("at.spelled").cast("double").alias("spelled"))
        .join(tokens, "code", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10((n + 0.5) / scale)).alias("more_base"),
            F.sum(
                F.when(n > 0, F.log10(share * n + by_tree * F.pow(F.lit(10.0), "spelled"))).otherwise(math.log10(new + by_tree) + F.col("spelled"))
            ).alias("more_score"),
        )
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
