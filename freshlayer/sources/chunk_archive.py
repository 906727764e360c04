"""An archive that stores what delivered files have in common only once.

Weekly files repeat most of the week before.  Each file is cut into chunks where its
bytes say so: after every place where a hash of the last ``WINDOW`` bytes has twelve
leading zero bits, which makes chunks of about 4 KiB.  A line put in or taken out moves
the bytes behind it, but not the places of the cuts among them, so only the chunks
around the change are new.  A chunk is stored when its SHA-256 digest is first seen.

The archive is one folder with three Parquet tables, each with a part for each addition:

* ``chunks``: digest and bytes of every chunk, once;
* ``pieces``: which chunk lies where in which file;
* ``files``: path, length and digest of each file, and how many bytes it brought anew.
  It is written last, so an addition that failed leaves no file behind.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.session import ship_package
from freshlayer.sources.layers import FileSystem

WINDOW = 64
LEAST, MOST = 256, 56 << 10  # bytes in a chunk; the last one of a file may be shorter
SLICE = 4 << 20  # bytes hashed at a time
_FACTOR = 0x9E3779B97F4A7C15

CHUNKS = "digest binary, data binary, addition string"
PIECES = "path string, modification_time timestamp, begin long, size long, digest binary, addition string"
FILES = "path string, length long, sha256 string, new_bytes long, addition string"


def _byte_values() -> np.ndarray:
    """A well mixed 64-bit number for each of the 256 bytes."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR)
    for shift in (30, 27, 31):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return x


def _marks(data: np.ndarray) -> np.ndarray:
    """The places right after each window whose hash asks for a cut."""
    hashes, size, factor = _byte_values()[data], 1, _FACTOR
    while size < WINDOW:  # hashes of ``size`` bytes make those of twice as many
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = size * 2, factor * factor % (1 << 64)
    return np.flatnonzero(hashes >> np.uint64(52) == 0) + WINDOW


def cut_places(content: bytes) -> list[int]:
    """The ends of the chunks of ``content``, in order."""
    data, ends, last = np.frombuffer(content, np.uint8), [], 0
    marks = [_marks(data[at : at + SLICE + WINDOW - 1]) + at for at in range(0, len(data) - WINDOW + 1, SLICE)]
    for mark in [int(m) for part in marks for m in part] + [len(data)]:
        while mark - last > MOST:
            last += MOST
            ends.append(last)
        if mark - last >= LEAST or (mark == len(data) and mark > last):
            ends.append(mark)
            last = mark
    return ends


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            content = batch.column("content")[row].as_py()
            ends = cut_places(content)
            begins = [0, *ends[:-1]] if ends else []
            view, one = memoryview(content), pa.array([row] * len(ends), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "path": batch.column("path").take(one),
                "modification_time": batch.column("modification_time").take(one),
                "begin": pa.array(begins, pa.int64()),
                "size": pa.array([b - a for a, b in zip(begins, ends)], pa.int64()),
                "digest": pa.array([hashlib.sha256(view[a:b]).digest() for a, b in zip(begins, ends)], pa.binary()),
            })


def _chosen_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, chosen in zip(batch.column("content"), batch.column("chosen")):
            content, chosen = content.as_py(), chosen.as_py()
            for at in range(0, len(chosen), 1000):
                part = chosen[at : at + 1000]
                yield pa.RecordBatch.from_pydict({
                    "digest": pa.array([c["digest"] for c in part], pa.binary()),
                    "data": pa.array([content[c["begin"] : c["begin"] + c["size"]] for c in part], pa.binary()),
                })


def _joined_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            parts = sorted(batch.column("parts")[row].as_py() or [], key=lambda p: p["begin"])
            content, path = b"".join([p["data"] for p in parts]), batch.column("path")[row].as_py()
            if hashlib.sha256(content).hexdigest() != batch.column("sha256")[row].as_py():
                raise ValueError(f"the archive no longer holds the bytes of {path}")
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([path], pa.string()),
                "length": pa.array([len(content)], pa.int64()),
                "content": pa.array([content], pa.binary()),
            })


class ChunkArchive:
    """An archive in ``folder``, which all executors must reach; one addition at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        ship_package(spark)

    def _table(self, name: str, schema: str) -> DataFrame:
        if not FileSystem(self.spark).exists(f"{self.folder}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def add(self, files: DataFrame) -> None:
        """Archive ``files`` (``path, modification_time, content``), older ones first.

        Content that several of them share counts as brought by the first.  A path may
        occur once in an addition; one that the archive holds already gets a new version.
        Null content is taken for empty.
        """
        files = files.select("path", "modification_time", F.coalesce("content", F.lit(b"")).alias("content"))
        if not files.groupBy("path").count().where("count > 1").isEmpty():
            raise ValueError("a path occurs more than once in one addition")
        last = self.files().agg(F.max("addition")).first()[0]
        addition = f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex[:8]}"
        part = f"addition={addition}"

        files.mapInArrow(_pieces, PIECES.replace(", addition string", "")).write.parquet(f"{self.folder}/pieces/{part}")
        pieces = self._table("pieces", PIECES).where(F.col("addition") == addition)
        first = pieces.groupBy("digest").agg(F.min(F.struct("modification_time", "path", "begin", "size")).alias("first"))
        new = first.join(self._table("chunks", CHUNKS).select("digest"), "digest", "left_anti")
        chosen = new.groupBy("first.path").agg(
            F.collect_list(F.struct("digest", "first.begin", "first.size")).alias("chosen")
        )
        # Digests choose the chunks, so the files' bytes move once and stored ones not at all.
        files.select("path", "content").join(chosen, "path").mapInArrow(
            _chosen_chunks, "digest binary, data binary"
        ).write.parquet(f"{self.folder}/chunks/{part}")

        stored = self._table("chunks", CHUNKS).where(F.col("addition") == addition).select("digest")
        brought = first.join(stored, "digest").groupBy("first.path").agg(F.sum("first.size").alias("new_bytes"))
        digests = files.select("path", F.octet_length("content").cast("long").alias("length"), F.sha2("content", 256).alias("sha256"))
        digests.join(brought, "path", "left").select(
            "path", "length", "sha256", F.coalesce("new_bytes", F.lit(0)).cast("long").alias("new_bytes")
        ).write.parquet(f"{self.folder}/files/{part}")

    def files(self) -> DataFrame:
        """``path, length, sha256, new_bytes, addition`` of every version of every file."""
        return self._table("files", FILES)

    def restore(self) -> DataFrame:
        """``path, length, content``: the newest version of every file, from the archive alone.

        The job fails if a file's bytes no longer have the digest that they came with."""
        newest = self.files().groupBy("path").agg(F.max(F.struct("addition", "sha256")).alias("newest"))
        files = newest.select("path", "newest.*")
        parts = (
            self._table("pieces", PIECES).join(files.select("path", "addition"), ["path", "addition"])
            .select("path", "begin", "digest").join(self._table("chunks", CHUNKS).select("digest", "data"), "digest")
            .groupBy("path").agg(F.collect_list(F.struct("begin", "data")).alias("parts"))
        )
        return files.join(parts, "path", "left").select("path", "sha256", "parts").mapInArrow(
            _joined_chunks, "path string, length long, content binary"
        )
