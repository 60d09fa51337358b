"""Lines that are equal but for a few characters, by a segment-partition edit join.

If a line can be turned into another by at most k edits, then of any k + 1 segments of
the one, at least one stands unchanged in the other, moved by k places at most. Lines
are indexed under their own segments, with length and segment number, and look up the
segments that shorter or equally long lines may have, at the few places where a match
can still lead to k edits in all. How many edits are allowed grows with the shorter line. Candidates are verified by a banded edit distance
that handles the whole band of a row at once, as bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from wordflow.llm.linking import BLOOM_JOINS, linked_classes
from wordflow.llm.textarrays import mix, parts, prefix_hashes, span_hashes, text_bytes
from wordflow.session import materialize, session_conf

#: Edits allowed from a number of characters on. Shorter lines than these are linked with exact
#: copies only; one edit can make another word of them.
EDITS = {20: 1, 60: 2}


def allowed_edits(length: np.ndarray, edits: dict[int, int]) -> np.ndarray:
    """How many edits a line of each length may have."""
    steps = sorted(edits)
    return np.array([0, *(edits[step] for step in steps)])[np.searchsorted(steps, length, side="right")]


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn ``a`` into ``b``.

    ``reached[e]`` has a bit for every offset of the band: whether what is read of ``a``
    can become the prefix of ``b`` that is longer by this offset with ``e`` edits.
    """
    if abs(len(a) - len(b)) > most:
        return False
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    band = (1 << (2 * most + 1)) - 1
    reached = [(((1 << (e + 1)) - 1) << most) & band for e in range(most + 1)]
    for i, char in enumerate(a):
        same = inside = 0
        for offset in range(-most, most + 1):
            if 0 <= i + offset < len(b) and b[i + offset] == char:
                same |= 1 << (offset + most)
            if 0 <= i + 1 + offset <= len(b):
                inside |= 1 << (offset + most)
        step = [reached[0] & same]
        for e in range(1, most + 1):
            step.append(((reached[e] & same) | reached[e - 1] | reached[e - 1] >> 1 | step[e - 1] << 1) & band & inside)
        reached = step
        if not reached[most]:
            return False
    return bool(reached[most] >> (len(b) - len(a) + most) & 1)


def _line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash sums over the characters, then each line's start, end and row."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    breaks = np.flatnonzero(codes == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    per_row = np.diff(np.searchsorted(breaks, bounds)) + 1
    return prefix_hashes(mix(codes.astype(np.uint64) + np.uint64(1))), starts, ends, np.repeat(np.arange(len(per_row)), per_row)


def segment_keys(
    sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: dict[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Index and look-up keys of lines: the lines' positions, their keys, and whether they are indexed under them."""
    length = ends - starts
    for most in sorted({*edits.values()} - {0}):
        for shorter in range(most + 1):
            other = length - shorter
            allowed = allowed_edits(other, edits) == most
            size, longer = other // (most + 1), most + 1 - other % (most + 1)
            for i in range(most + 1):
                at = i * size + np.maximum(0, i - longer)
                until = at + size + (i >= longer)
                for shift in range(max(-i, shorter - (most - i)), min(i, shorter + most - i) + 1):
                    fits = np.flatnonzero(allowed & (at + shift >= 0) & (until + shift <= length))
                    own = span_hashes(sums, (starts + at + shift)[fits], (starts + until + shift)[fits])
                    salt = mix((other[fits] * (most + 1) + i).astype(np.uint64))
                    yield fits, mix(own ^ salt).view(np.int64), shorter == shift == 0


def line_duplicates(documents: DataFrame, edits: dict[int, int] = EDITS) -> DataFrame:
    """One row per line of every text, with its class of equal and nearly equal lines.

    Lines are separated by ``\\n``. Two lines are linked if they are equal, or if no more edits lie
    between them than ``edits`` allows for the shorter one: it says how many are allowed from
    which number of characters on. Classes are connected by links. Returns ``doc_id``, ``line_no`` (from 0), ``n_chars``,
    ``class_id``, ``copies`` (lines in the class) and ``kept`` (whether this is the
    first of them by ``doc_id`` and ``line_no``). Null texts have no lines, an empty text
    has one. Lines are told apart by a 64-bit hash. Rows without ``doc_id`` are left out.
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in parts(batches):
                sums, starts, ends, row = _line_spans(*text_bytes(part.column(1)))
                first = np.searchsorted(row, row)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(row)),
                        pa.array((np.arange(len(row)) - first).astype(np.int32)),
                        pa.array((ends - starts).astype(np.int32)),
                        pa.array(span_hashes(sums, starts, ends).view(np.int64)),
                    ],
                    names=["doc_id", "line_no", "n_chars", "line_id"],
                )

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in parts(batches):
                sums, starts, ends, _ = _line_spans(*text_bytes(part.column(0)))
                ids, once = np.unique(span_hashes(sums, starts, ends).view(np.int64), return_index=True)
                for lines, keys, leads in segment_keys(sums, starts[once], ends[once], edits):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(ids[lines]), pa.array(np.full(len(keys), leads))], names=["key", "id", "leads"]
                    )

    found = materialize(texts.mapInArrow(lines, "doc_id long, line_no int, n_chars int, line_id long"), "lines")

    def contents(ids: DataFrame) -> DataFrame:
        places = found.join(ids.withColumnRenamed("id", "line_id"), "line_id", "left_semi").groupBy("line_id")
        wanted = places.agg(F.min(F.struct("doc_id", "line_no")).alias("at")).groupBy("at.doc_id").agg(
            F.collect_list(F.struct("line_id", "at.line_no")).alias("wanted")
        )
        # Written first, so that Spark knows its size and can filter the texts by it before it shuffles them.
        wanted = materialize(wanted, "wanted-lines").where(F.size("wanted") > 0)
        # Exploded, so that a text is split into lines once.
        split = texts.join(wanted, "doc_id").select("wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
        each = F.transform("wanted", lambda w: F.struct(w["line_id"].alias("id"), F.get("lines", w["line_no"]).alias("content")))
        with session_conf(texts.sparkSession, BLOOM_JOINS):
            return materialize(split.select(F.explode(each).alias("line")).select("line.*").dropDuplicates(["id"]), "line-contents")

    @pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_linked(a.to_numpy(), b.to_numpy(), edits), dtype=bool)

    def across(left: pd.Series, right: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        met = _posted(left, edits).merge(_posted(right, edits), on="key", suffixes=("", "_right"))
        met = met[met["leads"] | met["leads_right"]][["line", "line_right"]].drop_duplicates()
        a, b = left.to_numpy(), right.to_numpy()
        met = met[_linked(a[met["line"]], b[met["line_right"]], edits)]
        return met["line"].to_numpy(), met["line_right"].to_numpy()

    posted = texts.select("text").mapInArrow(postings, "key long, id long, leads boolean")
    classes = linked_classes(posted, likely=lambda pairs: pairs, contents=contents, linked=linked, across=across)
    placed = found.join(classes.withColumnRenamed("id", "line_id"), "line_id", "left").select(
        "doc_id", "line_no", "n_chars", F.coalesce("component", "line_id").alias("class_id")
    )
    placed = materialize(placed, "line-classes")
    firsts = placed.groupBy("class_id").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "line_no")).alias("first"))
    repeated = materialize(firsts.where("copies > 1"), "repeated-lines")
    return placed.join(repeated, "class_id", "left").select(
        "doc_id",
        "line_no",
        "n_chars",
        "class_id",
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce((F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.line_no") == F.col("line_no")), F.lit(True)).alias("kept"),
    )


def _linked(a: np.ndarray, b: np.ndarray, edits: dict[int, int]) -> np.ndarray:
    """Whether each line of ``a`` is linked with the one of ``b`` beside it."""
    most = allowed_edits(np.array([min(len(x), len(y)) for x, y in zip(a, b)], dtype=np.int64), edits)
    return np.array([x == y or within_edits(x, y, int(k)) for x, y, k in zip(a, b, most)], dtype=bool)


def _posted(lines: pd.Series, edits: dict[int, int]) -> pd.DataFrame:
    """Keys of a list of lines, as (key, line, leads)."""
    with np.errstate(over="ignore"):
        ends = np.cumsum(lines.str.len().to_numpy())
        codes = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        sums = prefix_hashes(mix(codes + np.uint64(1)))
        made = segment_keys(sums, np.concatenate([[0], ends[:-1]]), ends, edits)
        return pd.concat([pd.DataFrame({"key": k, "line": i, "leads": leads}) for i, k, leads in made])
