"""WARC archives of web pages in which every payload is stored once.

Pages with equal payloads share a digest.  The page with the smallest id keeps the
payload as a ``response`` record; the others become ``revisit`` records, which carry
headers only and refer to it.  Only digests and ids are shuffled to find out which is
which.  Reading the archives back, revisits are joined with their responses by digest,
so they know their payload's size again.

Spark's text writer writes the archives (through its commit protocol, so a lost
executor leaves no half file), and ``binaryFile`` with a parser that goes by
``Content-Length`` reads them: payloads may hold anything, record headers included.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.llm.storage import stored

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload as 32 upper-case base-32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _headers(*lines: tuple[str, Column]) -> Column:
    """Header lines; one whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in lines])


def _record_id(page_id: Column, digest: Column) -> Column:
    """A record's id follows from its page and payload, so a repeated task writes the same one."""
    name = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_bytes: int = 0, records_per_file: int = 10_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id
    is a response and the others revisit it; rows that repeat its id are responses too,
    as are pages without an id if no page of that payload has one.  A null payload is
    empty.  ``date`` is the time of capture that the headers state."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    headers = stored(pages.select("page_id", "digest", F.octet_length("payload").alias("bytes")), "warc-headers")
    first = stored(headers.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"), "warc-originals")
    revisits = headers.join(first.select("digest", "original"), "digest").where(~F.col("page_id").eqNullSafe(F.col("original")))
    revisits = revisits.select(F.col("page_id").alias("of_page"), F.col("digest").alias("of_digest"), "original").distinct()
    # Payloads go by page and digest, so no payload's copies meet in one task.
    joined = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("digest") == F.col("of_digest")), "left")
    again = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _headers(
            ("WARC-Type", F.when(again, "revisit").otherwise("response")),
            ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
            ("WARC-Date", F.lit(date)),
            ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", F.when(again, _record_id(F.col("original"), F.col("digest")))),
            ("Page-ID", F.col("page_id")),
            ("Refers-To-Page-ID", F.col("original")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", F.octet_length(block)),
        ),
        F.lit("\r\n"),
        block,
    )
    writer = joined.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each record of a WARC file."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


RECORD = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped WARC files in ``path``; revisits have no payload."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda x: None if x is None else int(x)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                archive = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())))
                for headers, block in parse_records(archive):
                    kind = headers["warc-type"]
                    payload = None if kind == "revisit" else block.partition(b"\r\n\r\n")[2]
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    rows.append((number(headers.get("page-id")), headers.get("warc-target-uri"), kind, digest, number(headers.get("refers-to-page-id")), payload))
                    size += len(block)
                    if size > 8 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary())
    columns = list(zip(*rows)) if rows else [()] * len(types)
    names = ("page_id", "url", "record_type", "payload_digest", "refers_to", "payload")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(names))


def resolved(records: DataFrame) -> DataFrame:
    """Each record with the size of its full payload, which a revisit takes from the response it refers to.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    known = stored(records.select("page_id", "payload_digest", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes")), "warc-records")
    responses = known.where("record_type = 'response'").select("payload_digest", "payload_bytes").distinct()
    revisits = known.where("record_type = 'revisit'").drop("payload_bytes").join(responses, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return known.where("record_type <> 'revisit'").select(columns).union(revisits.select(columns))
