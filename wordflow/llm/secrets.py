"""Secrets in texts: credentials in known formats, and strings that nothing around them explains.

Known formats are found by patterns. Other credentials betray themselves by being new: they
stand near words like "key" or "auth", and a compressor that already knows the surrounding
text and the identifiers of the whole corpus still needs nearly a byte for each of their
characters. Names, paths and numbers made of known parts need far less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from wordflow.llm.textarrays import parts

#: Known formats in their order: pattern, the group whose length counts, and its least length.
FORMATS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # The same as taking every run and dropping the short ones, but faster.
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: One of these, in lower case, stands in every text with an assigned secret.
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"key")
NOVEL = "novel"
SENSITIVE = re.compile(r"pass(?:word|wd|phrase|code)|pwd|secret|token|key|auth|bearer|credential|private|signature|session", re.IGNORECASE | re.ASCII)
SENSITIVE_HINTS = (b"pass", b"pwd", b"secret", b"token", b"key", b"auth", b"bearer", b"credential", b"private", b"signature", b"session")
#: How far before a string a sensitive word may stand, and how much text around it the compressor knows, in characters.
NEAR, AROUND = 48, 2048
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Compressed bytes that each character of an unexplained string adds at least.
NOVELTY = 0.9
#: Size of the dictionary of identifiers in bytes; the format has no use for much larger ones with short texts.
DICTIONARY_BYTES = 64 << 10

_SPANS = "array<struct<kind: string, start: int, end: int, novelty: double>>"


def identifier_dictionary(documents: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """The names and words that take up most of the corpus, the commonest last, where they are cheapest to refer to.

    Words of 4 to 32 ASCII letters and underscores are counted over all texts. Digits are
    left out, so copies of a secret don't make it a known word.
    """
    words = documents.select(F.explode(F.split("text", "[^A-Za-z_]+")).alias("word")).where("length(word) BETWEEN 4 AND 32")
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # At most size words can make up such a share, so no more are sorted, however many tasks count them.
    share = (documents.agg(F.sum(F.length("text"))).first()[0] or 0) / size
    counted = counted.withColumn("weight", F.col("n") * F.length("word")).where(F.col("weight") >= share)
    top = counted.orderBy(F.desc("weight"), "word").limit(size // 5).select("word").collect()
    return " ".join(row.word for row in reversed(top)).encode()[-size:]


class NoveltyMeter:
    """Measures what a string adds to the compressed size of the text around it."""

    def __init__(self, dictionary: bytes) -> None:
        # The fast strategy with a target length stores new characters as they are: the size then counts what is new,
        # not which letters it is made of.
        how = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=15, min_match=4, target_length=1, strategy=zstandard.STRATEGY_FAST, write_content_size=False
        )
        known = None
        if len(dictionary) >= 8:
            known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=how)
        self.compressor = zstandard.ZstdCompressor(compression_params=how, dict_data=known)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Added bytes per character; further copies of the string around it don't count as known."""
        own = text[start:end]
        around = f"{text[max(0, start - AROUND) : start]} {text[end : end + AROUND]}".replace(own, "").encode()
        return (len(self.compressor.compress(around + b" " + own.encode())) - len(self.compressor.compress(around))) / len(own)


def find_secrets(text: str, meter: NoveltyMeter) -> list[tuple[str, int, int, float | None]]:
    """Kind, start, end and novelty of every secret in a text, by start, then in the order of the kinds."""
    lowered = text.encode(errors="surrogatepass").lower()
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMATS.items()):
        if kind == "assign" and not any(hint in lowered for hint in ASSIGN_HINTS):
            continue
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), order, match.end(), kind, None))
    if any(hint in lowered for hint in SENSITIVE_HINTS):
        taken = sorted((start, end) for start, _, end, _, _ in found)
        at = reached = 0
        for match in CANDIDATE.finditer(text):
            start, end = match.span()
            while at < len(taken) and taken[at][0] < end:
                reached = max(reached, taken[at][1])
                at += 1
            mixed = re.search("[0-9]", match[0]) and re.search("[A-Za-z]", match[0])
            if reached > start or not mixed or not SENSITIVE.search(text, max(0, start - NEAR), start):
                continue
            novelty = meter.novelty(text, start, end)
            if novelty >= NOVELTY:
                found.append((start, len(FORMATS), end, NOVEL, novelty))
    return [(kind, start, end, novelty) for start, _, end, kind, novelty in sorted(found, key=lambda f: f[:3])]


def secrets(documents: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with the ``secrets`` found in its whole text.

    Each has ``kind``, ``start`` and ``end`` in characters (end exclusive), and ``novelty``
    for the kind ``novel``: strings of 16 characters or more, with letters and digits, near a sensitive word that add
    at least 0.9 compressed bytes a character. The other kinds are ``assign`` (a value given to a
    password, secret, token or API key), ``access`` (access key ids) and ``hex`` (24 hex
    digits or more). Spans of different formats may overlap; novel ones stand apart. Null and empty
    texts have none. Repeated rows are each reported.
    """
    dictionary = identifier_dictionary(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(dictionary)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())])
        for part in parts(batches):
            found = [
                [dict(zip(("kind", "start", "end", "novelty"), one)) for one in find_secrets(text or "", meter)]
                for text in part.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(kind))], names=["doc_id", "secrets"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, secrets {_SPANS}")
