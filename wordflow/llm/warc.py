"""Web archives: writing pages as WARC records and reading archives in parallel.

An archive is a series of gzip members, one record each. Spark's text writer stores them,
so archives go to any file system Spark writes to, and a retried task leaves no half file.
The reader splits a file anywhere: a task looks for the first gzip member in its byte
range that decodes to a record header, reads on from there member by member, and stops at
the first record that starts in the next range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from wordflow.session import materialize

MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
SPLIT_BYTES = 32 << 20
#: Tasks that read an archive; with more ranges than that, each reads several.
MOST_TASKS = 2000
BUFFER = 1 << 20
RECORD = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
    "payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member; a revisit keeps the HTTP headers of its payload and drops the body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def write_archive(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest
    ``page_id`` is stored and the others refer to it. Null html is an empty payload.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    keyed = rows.withColumn("hash", F.sha1("payload"))
    repeated = materialize(
        keyed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("hash")
        .agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
        .where("first < last")
        .select("hash", "last"),
        "repeated-payloads",
    )
    revisits = F.when((F.octet_length("payload") >= least_bytes) & (F.col("last") != F.col("page_id")), F.col("last"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                # The writer ends each row with a zero byte. So does a gzip member of under 16 MiB, whose last
                # byte is left to the writer; after a longer one, an empty member ends the row.
                made = (record(*values, date) for values in zip(*(c.to_pylist() for c in batch.slice(start, 200).columns)))
                yield pa.RecordBatch.from_pydict({"member": [(m if m[-1] == 0 else m + EMPTY_MEMBER)[:-1] for m in made]})

    stored = keyed.join(repeated, "hash", "left").select("page_id", "url", "payload", revisits.alias("refers_to"))
    stored.mapInArrow(members, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


class _Range:
    """Records that start in a byte range of an open file."""

    def __init__(self, file, start: int, end: int) -> None:
        self.file, self.at, self.end = file, start, end

    def _find(self) -> bool:
        """Move to the next member that starts in the range and holds a record."""
        while self.at < self.end:
            self.file.seek(self.at)
            window = self.file.read(BUFFER)
            found = window.find(MAGIC)
            if found < 0:
                if len(window) < BUFFER:
                    return False
                self.at += len(window) - len(MAGIC) + 1
                continue
            self.at += found
            if self.at >= self.end:
                return False
            self.file.seek(self.at)
            try:
                if zlib.decompressobj(31).decompress(self.file.read(4096), 5) == b"WARC/":
                    return True
            except zlib.error:
                pass
            self.at += 1
        return False

    def __iter__(self) -> Iterator[bytes]:
        while self._find():
            while self.at < self.end:
                self.file.seek(self.at)
                member, out, size = zlib.decompressobj(31), [], 0
                try:
                    while not member.eof and (data := self.file.read(BUFFER if size else 1 << 16)):
                        out.append(member.decompress(data))
                        size += len(data)
                except zlib.error:
                    break
                if not member.eof:
                    break
                self.at += size - len(member.unused_data)
                if content := b"".join(out):
                    yield content
            else:
                return
            self.at += 1  # damaged here: look for the next record


def parse_record(content: bytes) -> tuple:
    """The fields of :data:`RECORD`; a revisit's payload is null, its size that of the page it refers to."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([\w-]+): *(.*?)\r?$", head.decode(), re.M))
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"(?mi)^content-length: *(\d+)", http)
    kind = fields["WARC-Type"]
    return (
        fields.get("WARC-Record-ID", "").strip("<>"),
        kind,
        fields.get("WARC-Target-URI"),
        fields.get("WARC-Payload-Digest", "").rpartition(":")[2],
        fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        int(size[1]) if size and kind == "revisit" else len(payload),
        None if kind == "revisit" else payload,
    )


def read_archive(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives under ``path``, with the columns of :data:`RECORD`.

    Tasks open the files themselves, so ``path`` must be in a store that pyarrow reads:
    a shared folder, HDFS, S3 or GCS. Damaged stretches are skipped up to the next record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    names = [field.split()[0] for field in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", name))
                with store.open_input_file(inner) as file:
                    rows, size = [], 0
                    for content in _Range(file, start, min(start + split_bytes, file.size())):
                        rows.append(parse_record(content))
                        size += len(content)
                        if size > 4 << 20:
                            yield _batch(rows, names)
                            rows, size = [], 0
                    yield _batch(rows, names)

    # Ranges are tiny rows, which Spark would put into one task if it chose the number of tasks by their size.
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return ranges.select("path", "start").repartition(tasks).mapInArrow(read, RECORD)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)
