"""Phrases whose words belong together, per language, by best-first growth with bounds.

A phrase scores high if its parts seldom occur without each other, at the worst place to cut
it. All that begins with some words occurs at most as often as these words, so their counts
bound the score of every phrase that can grow from them. Growth therefore starts at the pairs
with the best bounds. It ends once enough phrases score at least as high as whatever has not
been grown could; until then the frontier is widened.

Counting passes run over all texts but count only what the frontier asks for. What it asks for
is sent to the tasks as a bitmap of fixed size: it can let a few other phrases through, which
are then counted in vain, and never misses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wordflow.llm.textarrays import BYTE_CODES, LOWER, Words, mix, parts, prefix_hashes, span_hashes, text_bytes, words
from wordflow.session import materialize

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: A phrase is left out if a longer one has at least this percentage of its occurrences.
COVERED = 80
SCALE = 1_000_000
#: Pairs per language that the frontier holds at first, as a multiple of the phrases wanted, and by how much it widens.
FRONTIER, WIDEN = 4, 8
#: log2 of the bits that say which phrases a pass counts.
BITS = 25
#: Distinct phrases that a task counts before it passes them on.
HELD = 500_000
#: Bytes of text that are cut into words at a time: few enough for the arrays to stay in the processor's cache.
PART = 1 << 18
UNKNOWN = "und"

W = [f"w{i + 1}" for i in range(LONGEST)]

#: Lower-cased bytes; everything that ends a piece of text becomes a line feed.
_PIECES = LOWER.copy()
_PIECES[[*b".,;:!?", *range(10, 14)]] = 10
#: Keeps the first 0 to 8 bytes of a little-endian integer.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: Words of more bytes than this are hashed byte by byte.
_LONG_WORD = 32


def _turned(hashes: np.ndarray, by: int) -> np.ndarray:
    return (hashes << np.uint64(by)) | (hashes >> np.uint64(64 - by)) if by else hashes


def _key_column(names: list[str]) -> Column:
    """The key of a phrase from the hashes of its words, as :meth:`Pieces.keys` makes it."""
    key = F.col(names[0])
    for i, name in enumerate(names[1:], 1):
        key = key.bitwiseXOR(F.shiftleft(name, i).bitwiseOR(F.shiftrightunsigned(name, 64 - i)))
    return key


def _hashes(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit hash of every word, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    size = found.ends - found.starts

    def bytes_at(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
        return eight_from[starts] & _FIRST_BYTES[np.minimum(left, 8)]

    hashes = mix(mix(bytes_at(found.starts, size)) + size.astype(np.uint64))
    for done in range(8, _LONG_WORD, 8):
        more = np.flatnonzero(size > done)
        hashes[more] = mix(hashes[more] + mix(bytes_at(found.starts[more] + done, size[more] - done)))
    long = np.flatnonzero(size > _LONG_WORD)
    if len(long):
        ends = np.cumsum(size[long])
        starts = ends - size[long]
        their_bytes = data[np.arange(ends[-1]) + np.repeat(found.starts[long] - starts, size[long])]
        hashes[long] = span_hashes(prefix_hashes(BYTE_CODES[their_bytes]), starts, ends)
    return hashes


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where in it each run of a key starts.

    Places are sorted along with the first bits of the keys, which is much faster than sorting places by
    key. Where two keys begin alike, one of them can have more than one run.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    together = keys[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), dtype=bool), together[1:] != together[:-1]]))


class Pieces:
    """The words of a text column, and which of them follow one another within a piece."""

    def __init__(self, column: pa.Array) -> None:
        data, offsets = text_bytes(column)
        self.data = np.frombuffer(data.tobytes().translate(_PIECES.tobytes()), dtype=np.uint8)
        self.found: Words = words(self.data, offsets)
        self.hashes = _hashes(self.data, self.found)
        self.row = np.repeat(np.arange(len(column)), np.diff(self.found.first))
        # One more than there are words, so that whatever ends before the first word or after the last one has a place.
        follows = np.ones(len(self.hashes) + 1, dtype=bool)
        follows[np.searchsorted(self.found.starts, np.flatnonzero(self.data == 10))] = False
        follows[self.found.first] = False
        self.follows = follows[1:-1]

    def starts(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start."""
        whole = np.ones(max(0, len(self.hashes) - size + 1), dtype=bool)
        for i in range(size - 1):
            whole &= self.follows[i : i + len(whole)]
        return np.flatnonzero(whole)

    def keys(self, starts: np.ndarray, size: int) -> np.ndarray:
        key = np.zeros(len(starts), dtype=np.uint64)
        for i in range(size):
            key ^= _turned(self.hashes[starts + i], i)
        return key


class Bitmap:
    """A set of phrases of one size, as bits under their keys."""

    def __init__(self, phrases: DataFrame, names: list[str]) -> None:
        self.size, self.bits = len(names), np.zeros(1 << (BITS - 3), dtype=np.uint8)
        bit = F.pmod(_key_column(names), F.lit(1 << BITS)) + 1
        chunks = phrases.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        for at, bits in chunks.collect():
            chunk = np.frombuffer(bits, dtype=np.uint8)
            self.bits[(at - 1) * len(chunk) : at * len(chunk)] = chunk

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bit = keys & np.uint64((1 << BITS) - 1)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def count_phrases(texts: DataFrame, size: int, every: Bitmap | None = None, some: Bitmap | None = None) -> DataFrame:
    """How often (``n``) phrases of ``size`` words occur per ``lang``, as the hashes of their words.

    Counted are those whose shorter phrases are all in ``every`` and not all outside ``some``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, int] = {}
        held: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            nonlocal held
            rows = np.concatenate(held, axis=1) if held else np.zeros((size + 3, 0), dtype=np.uint64)
            order, runs = _runs(rows[0])
            merged = rows[:, order[runs]]
            merged[-1] = np.add.reduceat(rows[-1][order], runs) if len(runs) else 0
            held = [merged]
            if merged.shape[1] > HELD or done:
                held = []
                names = pa.array(list(langs), pa.string())
                for start in range(0, merged.shape[1], 100_000):
                    cut = merged[:, start : start + 100_000].view(np.int64)
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(cut[1])), *map(pa.array, cut[2:])], names=["lang", *W[:size], "n"])

        done = False
        with np.errstate(over="ignore"):
            for part in parts(batches, size=PART):
                own = Pieces(part.column(1))
                starts = own.starts(size)
                for bitmap, all_of_them in ((every, True), (some, False)):
                    if bitmap:
                        inside = [bitmap.holds(own.keys(starts + i, bitmap.size)) for i in range(size - bitmap.size + 1)]
                        starts = starts[np.logical_and.reduce(inside) if all_of_them else np.logical_or.reduce(inside)]
                code = np.array([langs.setdefault(lang, len(langs)) for lang in part.column(0).to_pylist()], dtype=np.uint64)[own.row[starts]]
                keys = mix(own.keys(starts, size) ^ mix(code))
                order, runs = _runs(keys)
                first, n = order[runs], np.diff(runs, append=len(keys))
                held.append(np.stack([keys[first], code[first], *(own.hashes[starts[first] + i] for i in range(size)), n.astype(np.uint64)]))
                if sum(h.shape[1] for h in held) > 2 * HELD:
                    yield from counted()
            done = True
            yield from counted()

    schema = ", ".join(["lang string", *(f"{w} long" for w in W[:size]), "n long"])
    # Tasks have added up what they can. Trying again before the shuffle would cost more than it saves.
    counted_parts = texts.mapInArrow(count, schema).repartition(*W[:size])
    return counted_parts.groupBy("lang", *W[:size]).agg(F.sum("n").alias("n"))


def _spellings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``word`` behind each of the ``wanted`` hashes (``w1``)."""
    bitmap = Bitmap(wanted, W[:1])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        with np.errstate(over="ignore"):
            for part in parts(batches, size=PART):
                own = Pieces(part.column(1))
                order, runs = _runs(own.hashes)
                first = order[runs]
                hashes = own.hashes[first]
                inside = bitmap.holds(hashes)
                new = [(h, i) for h, i in zip(hashes[inside].view(np.int64).tolist(), first[inside]) if h not in seen]
                seen.update(h for h, _ in new)
                spelled = [own.data[own.found.starts[i] : own.found.ends[i]].tobytes().decode() for _, i in new]
                yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in new], pa.int64()), pa.array(spelled, pa.string())], names=["w1", "word"])

    found = texts.mapInArrow(spell, "w1 long, word string").join(wanted, "w1", "left_semi")
    return found.groupBy("w1").agg(F.min("word").alias("word"))


def _with_counts(phrases: DataFrame, size: int, start: int, end: int, counts: dict[int, DataFrame]) -> DataFrame:
    """Add how often the words ``start`` to ``end`` of each phrase occur together."""
    own = [F.col(W[i]).alias(W[start + i]) for i in range(end - start)]
    part = counts[end - start].select("lang", *own, F.col("n").alias(f"n_{start}_{end}"))
    return phrases.join(part, ["lang", *W[start:end]], "left")


def _share(a: Column, other: Column) -> Column:
    """``floor(2 * SCALE * a / other)`` in exact arithmetic."""
    return F.call_function("div", a.cast("decimal(20,0)") * (2 * SCALE), other.cast("decimal(20,0)"))


def _scored(phrases: DataFrame, size: int, counts: dict[int, DataFrame]) -> DataFrame:
    """Cut each phrase where it scores lowest."""
    for k in range(1, size):
        phrases = _with_counts(_with_counts(phrases, size, 0, k, counts), size, k, size, counts)
    cuts = []
    for k in range(1, size):
        left, right = F.col(f"n_0_{k}"), F.col(f"n_{k}_{size}")
        cuts.append(F.struct(_share(F.col("n"), left + right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return phrases.withColumn("cut", F.array_min(F.array(*cuts)))


def _bounded(phrases: DataFrame, counts: dict[int, DataFrame], size: int) -> DataFrame:
    """Add the highest score of anything that begins with the phrase: it occurs no more often than the phrase, nor does what follows the first word."""
    return _with_counts(phrases, size, 0, 1, counts).withColumn("bound", _share(F.col("n"), F.col("n_0_1") + F.col("n"))).drop("n_0_1")


def _covered(phrases: DataFrame, size: int, longer: DataFrame) -> DataFrame:
    """Leave out phrases that mostly occur inside one a word longer; still longer ones occur no more often than that."""
    inside = [longer.select("lang", *(F.col(W[i + shift]).alias(W[i]) for i in range(size)), F.col("n").alias("more")) for shift in (0, 1)]
    most = inside[0].union(inside[1]).groupBy("lang", *W[:size]).agg(F.max("more").alias("more"))
    return phrases.join(most, ["lang", *W[:size]], "left").where(F.coalesce(100 * F.col("more") < COVERED * F.col("n"), F.lit(True)))


def _grown(texts: DataFrame, counts: dict[int, DataFrame], frequent_pairs: Bitmap, lowest: DataFrame, least_count: int) -> DataFrame:
    """All phrases that score at least ``lowest`` in their language and that no longer one covers."""
    counts = dict(counts)
    found = []
    for size in range(2, LONGEST + 1):
        bounded = _bounded(counts[size], counts, size).join(lowest, "lang").where("bound >= lowest") if size < LONGEST else None
        opened = counts[size] if bounded is None else materialize(bounded.drop("bound"), "frontier")
        if size == LONGEST:
            # The last ones are counted for both ends of shorter phrases; those with a closed beginning can't score enough.
            opened = opened.join(found[-1][1].select("lang", *W[: size - 1]), ["lang", *W[: size - 1]], "left_semi").join(lowest, "lang")
            ends = _with_counts(opened, size, 1, size, counts).where(f"n_1_{size} IS NULL").select(*W[1:size]).distinct()
            ends = materialize(ends, "uncounted-ends")
            if not ends.isEmpty():
                more = count_phrases(texts, size - 1, some=Bitmap(ends, W[1:size]))
                known = counts[size - 1]
                more = more.join(known, ["lang", *W[: size - 1]], "left_anti").select(known.columns)
                counts[size - 1] = materialize(known.union(more), "counted-phrases")
        found.append((size, opened))
        if size < LONGEST:
            longer = count_phrases(texts, size + 1, frequent_pairs, Bitmap(opened, W[:size]))
            counts[size + 1] = materialize(longer.where(F.col("n") >= least_count), "counted-phrases")
    kept = None
    for size, opened in found:
        scored = _scored(opened, size, counts).where("cut.score >= lowest")
        scored = _covered(scored, size, counts[size + 1]) if size < LONGEST else scored
        missing = (F.lit(None).cast("long").alias(w) for w in W[size:])
        scored = scored.select("lang", *W[:size], *missing, F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
        kept = scored if kept is None else kept.union(scored)
    return materialize(kept, "scored-phrases")


def collocations(documents: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT, frontier: int = FRONTIER) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    Reads ``text`` and ``lang`` (null: ``und``). ``A`` to ``Z`` are lower-cased; phrases lie
    within pieces of text between ``.,;:!?`` and line ends, and words between spaces and
    tabs. Counted per language, overlapping occurrences included, a phrase with ``a``
    occurrences (``least_count`` or more) scores ``floor(2000000 * a / (l + r))`` for the cut
    with the lowest such value; ``l`` and ``r`` are the occurrences of the parts before and
    after it. Phrases that lie inside a longer one with at least 80% of their occurrences
    are left out. Returns ``lang``, ``rank`` (by score, then ``a``, both descending, then
    phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    Null and empty texts have no words; a language without any frequent phrase has no
    rows. Words are told apart by a 64-bit hash.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text IS NOT NULL")
    words_ = materialize(count_phrases(texts, 1), "word-counts")
    totals = words_.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = {1: materialize(words_.where(F.col("n") >= least_count), "frequent-words")}
    pairs = count_phrases(texts, 2, every=Bitmap(counts[1], W[:1]))
    counts[2] = materialize(pairs.where(F.col("n") >= least_count), "frequent-pairs")
    frequent_pairs = Bitmap(counts[2], W[:2])
    bounds = materialize(_bounded(counts[2], counts, 2).select("lang", "bound"), "pair-bounds")
    sizes = materialize(bounds.groupBy("lang").agg(F.count(F.lit(1)).alias("pairs")), "pairs-per-language")

    width = frontier * top
    best = Window.partitionBy("lang").orderBy(F.desc("bound"))
    while True:
        first = bounds.withColumn("place", F.row_number().over(best)).where(F.col("place") <= width)
        lowest = first.groupBy("lang").agg(F.min("bound").alias("lowest")).join(sizes, "lang")
        lowest = materialize(lowest.select("lang", F.when(F.col("pairs") > width, F.col("lowest")).otherwise(0).alias("lowest")), "lowest-bounds")
        kept = _grown(texts, counts, frequent_pairs, lowest, least_count)
        settled = lowest.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang", "left")
        if settled.where((F.col("lowest") > 0) & (F.coalesce("kept", F.lit(0)) < top)).isEmpty():
            break
        width *= WIDEN

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # With all that tie for the last place; the words decide among them.
    kept = materialize(kept.withColumn("place", F.rank().over(order)).where(F.col("place") <= top), "best-phrases")
    hashes = kept.select(F.explode(F.array_compact(F.array(*W))).alias("w1")).distinct()
    spelled = materialize(_spellings(texts, materialize(hashes, "wanted-words")), "spelled-words")
    for w in W:
        kept = kept.join(spelled.select(F.col("w1").alias(w), F.col("word").alias(f"{w}_word")), w, "left")
    kept = kept.withColumn("phrase", F.concat_ws(" ", *(f"{w}_word" for w in W)))
    ranked = kept.withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
