"""Web archives in WARC format, written and read as a stream of bounded chunks.

An oversized payload is archived as a chain of segment records.  Reading an
archive yields one row per segment with the digest of the payload so far, so
neither side ever holds more than a segment besides the page itself.  Spark's
own text source does the input and output, so archives may lie in any store.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.llm.tables import new_path, read_table, staged

#: Payload bytes that a record holds at most.
SEGMENT_BYTES = 1 << 20
#: Smallest payload that may be archived as a revisit of an equal one.
MIN_REVISIT_BYTES = 0
_EPOCH = "1970-01-01T00:00:00Z"
_LINE = b"\r\n"
_STATUS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without its last line end, which the text sink adds."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + _LINE


def records(page: int, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    head, name = _STATUS % len(payload), lambda key: f"<urn:page:{key}>"
    fields = {"WARC-Record-ID": name(page), "WARC-Date": _EPOCH, "WARC-Target-URI": "".join((url or "").split()) or None,
              "WARC-Payload-Digest": f"sha1:{_digest(hashlib.sha1(payload))}"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": name(refers_to),
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, head)
        return
    view, many = memoryview(payload), len(payload) > segment_bytes
    yield _record({"WARC-Type": "response", **fields, "Content-Type": "application/http;msgtype=response",
                   "WARC-Segment-Number": 1 if many else None}, head + view[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(payload), segment_bytes), 2):
        last = start + segment_bytes >= len(payload)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{number}>", "WARC-Date": _EPOCH,
                       "WARC-Segment-Origin-ID": name(page), "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(head) + len(payload) if last else None}, view[start:start + segment_bytes])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", page: str = "html",
                   segment_bytes: int = SEGMENT_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page to gzipped archives in the folder ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` the one with the smallest
    key is the response and the others revisit it.  A null page has an empty payload.
    """
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(page), F.lit("")), "UTF-8").alias("payload"))
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    copies = (rows.filter(long_enough).groupBy(F.sha1("payload").alias("digest"))
              .agg(F.min("page").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    found = rows.withColumn("digest", F.when(long_enough, F.sha1("payload"))).join(staged(copies, "equal-payloads"), "digest", "left")

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row in range(batch.num_rows):
                number, address, payload, refers_to = (batch.column(i)[row].as_py() for i in range(4))
                for record in records(number, address, payload, refers_to, segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size >= segment_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    refers_to = F.when(F.col("original") != F.col("page"), F.col("original"))
    lines = found.select("page", "url", "payload", refers_to.alias("refers_to")).mapInArrow(archived, "record binary")
    lines.select(F.col("record").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


class _Reader:
    """Reads records from an archive's lines, one line at a time."""

    def __init__(self):
        self.fields, self.left, self.sha1, self.chunk, self.total = None, None, None, 0, 0

    def feed(self, line: bytes) -> tuple | None:
        """Take a line without its end; return a chunk when its record is complete."""
        if self.fields is None:
            if line.startswith(b"WARC/"):
                self.fields, self.block = {}, []
            return None
        if self.left is None:
            if line:
                name, _, value = line.decode().partition(":")
                self.fields[name.lower()] = value.strip()
                return None
            self.left = int(self.fields["content-length"])
            return self._complete() if not self.left else None
        data = (line + _LINE)[:self.left]
        self.block.append(data)
        self.left -= len(data)
        return None if self.left else self._complete()

    def _complete(self) -> tuple:
        fields, block = self.fields, b"".join(self.block)
        self.fields = self.left = None
        kind = fields["warc-type"]
        if kind != "continuation":
            head, _, block = block.partition(_LINE * 2)
            self.expected = int(head.lower().partition(b"content-length:")[2].split()[0])
            self.origin, self.kind, self.sha1, self.chunk, self.total = fields, kind, hashlib.sha1(), 0, 0
        self.sha1.update(block)
        self.chunk, self.total = self.chunk + 1, self.total + len(block)
        page = int(self.origin["warc-record-id"].strip("<>").rpartition(":")[2])
        if kind == "revisit":
            return (page, 1, block, self.expected, self.origin["warc-payload-digest"].removeprefix("sha1:"), True, kind,
                    int(self.origin["warc-refers-to"].strip("<>").rpartition(":")[2]))
        return page, self.chunk, block, self.total, _digest(self.sha1), self.total == self.expected, self.kind, None


CHUNKS = ("page long, chunk long, payload binary, payload_bytes long, payload_digest string, complete boolean, "
          "record_type string, refers_to long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of all records in the archives of a folder.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up
    to and with this chunk; ``complete`` marks a payload's last one.  A revisit has
    one chunk without payload that states its original's length and digest.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, schema = _Reader(), pa.schema([
            ("page", pa.int64()), ("chunk", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("complete", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            rows, held = [], 0
            for line in batch.column(0).to_pylist():
                if chunk := reader.feed(line):
                    rows.append(chunk)
                    held += len(chunk[2])
                if rows and held >= SEGMENT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    lines = spark.read.option("lineSep", "\r\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parsed, CHUNKS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each page's record."""
    path = new_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return (read_archives(spark, path).filter("complete")
            .select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))
