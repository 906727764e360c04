"""An index of the lines of a corpus that finds lines repeated across documents.

Documents can be added and taken out again at any time:

* **References**, exact: one row for each document and line key added (+1) or taken
  out (-1), in one folder for each change.  Their sums say which documents hold a key.
* **Filters**, small: for each shard of the keys, cuckoo filters of those keys that
  enough documents hold now.  A change moves only the keys that reach the number or
  fall below it, and a cuckoo filter can forget a key, so taking a document out
  undoes what adding it did.

To clean documents, lines are first looked up in the filters: in the task that reads
them while all filters together are small, else where the filters of their shard are.
Few lines are repeated, so only few go on to the exact table, which settles the filters'
false alarms and knows the document that keeps the line.

A line's key is the line without white space around it (ASCII) and with A-Z in lower
case.  Keys are compared by their 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.llm.shards import screened
from freshlayer.llm.storage import fresh_name, stored, with_counts, without
from freshlayer.session import fresh_dir

WHITE_SPACE = b" \t\n\v\f\r"
KEY = ["high", "low"]
SHARD_KEYS = 1 << 20  # keys that the filters of a shard hold on average, at most


def line_key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """The two halves of a line's key, as signed integers; none if the key is too short."""
    key = line.strip(WHITE_SPACE)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    digest = xxhash.xxh3_128_digest(key.lower())
    return int.from_bytes(digest[:8], signed=True), int.from_bytes(digest[8:], signed=True)


class CuckooFilter:
    """A set of 64-bit hashes that may answer yes wrongly, never no; it can forget.

    Four 16-bit fingerprints share a bucket, and each hash has two buckets, either of
    which follows from the other and the fingerprint.  When both are full, one moves."""

    KICKS = 500

    def __init__(self, buckets: np.ndarray):
        self.buckets, self.mask = buckets, len(buckets) - 1

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(2, int(keys / 3).bit_length()), 4), np.uint16))

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, 4).copy())

    def dump(self) -> bytes:
        return self.buckets.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = hashes.astype(np.int64).view(np.uint64)
        mark = (h >> np.uint64(48)).astype(np.int64) % 65535 + 1
        first = h.astype(np.int64) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, a, b = self._places(hashes)
        mark = mark.astype(np.uint16)[:, None]
        return (self.buckets[a] == mark).any(1) | (self.buckets[b] == mark).any(1)

    def add(self, key: int) -> bool:
        """False if there is no room; the filter is then as it was before."""
        mark, a, b = (int(x[0]) for x in self._places(np.array([key])))
        moved, at = [], a if (self.buckets[a] == 0).any() else b
        for kick in range(self.KICKS):
            free = np.flatnonzero(self.buckets[at] == 0)
            slot = int(free[0]) if len(free) else kick % 4
            out = int(self.buckets[at, slot])
            self.buckets[at, slot] = mark
            moved.append((at, slot, out))
            if not out:
                return True
            mark, at = out, int(self._other(at, out))
        for at, slot, out in reversed(moved):
            self.buckets[at, slot] = out
        return False

    def remove(self, key: int) -> bool:
        mark, a, b = (int(x[0]) for x in self._places(np.array([key])))
        for at in (a, b):
            found = np.flatnonzero(self.buckets[at] == mark)
            if len(found):
                self.buckets[at, found[0]] = 0
                return True
        return False


def changed_filters(filters: list[bytes], added: np.ndarray, removed: np.ndarray) -> list[bytes]:
    """A shard's filters after some keys came and others went; a full shard gets another filter."""
    held = [CuckooFilter.load(f) for f in filters]
    for key in removed.tolist():
        any(f.remove(key) for f in held if f.contains(np.array([key]))[0])
    for i, key in enumerate(added.tolist()):
        if not any(f.add(key) for f in reversed(held)):
            held.append(CuckooFilter.sized(max(16, len(added) - i)))
            if not held[-1].add(key):
                raise RuntimeError("a new filter has no room")
    return [f.dump() for f in held]


class LineIndex:
    """Lines held by at least ``min_docs`` documents, among lines of ``min_chars`` or more.

    The keys are spread over ``shards`` at first, and over more as they grow in number.
    Filters of up to ``most_filter_bytes`` in all are sent to every task; beyond that,
    lines are sent to the filters of their shard, with the same result.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 5, min_chars: int = 40, shards: int = 64, most_filter_bytes: int = 64 << 20):
        self.spark, self.min_docs, self.min_chars = spark, min_docs, min_chars
        self.shards, self.most_filter_bytes = shards, most_filter_bytes
        self.folder = fresh_dir(spark, "line-index")
        self.changes: list[str] = []
        self.filters: DataFrame | None = None
        self.repeated: DataFrame | None = None

    def insert(self, docs: DataFrame) -> None:
        """Add documents (``doc_id``, ``text``) that the index does not hold."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take out documents, given as they were added."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, by: int) -> None:
        path = f"{self.folder}/change-{len(self.changes)}"
        lines = self._lines(docs.select("doc_id", "text").where("doc_id is not null"))
        lines.select("*", F.lit(by).alias("change")).write.parquet(path)
        self.changes.append(path)
        references = self.spark.read.parquet(*self.changes)
        holders = references.groupBy(*KEY, "doc_id").agg(F.sum("change").alias("held")).where("held > 0")
        counts = holders.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        before, self.repeated = self.repeated, stored(counts.where(F.col("n_docs") >= self.min_docs), "repeated-lines")
        self._update_filters(before)

    def _update_filters(self, before: DataFrame | None) -> None:
        """Add the keys that have become repeated to the filters and remove those that no longer are."""
        after = self.repeated.select(*KEY)
        keys = after.count()
        if keys > self.shards * SHARD_KEYS:  # more shards, whose filters start anew
            self.shards, self.filters, before = 2 << int(keys // SHARD_KEYS).bit_length(), None, None
        moves = after.withColumn("change", F.lit(1))
        if before is not None:
            moves = moves.union(before.select(*KEY, F.lit(-1))).groupBy(*KEY).agg(F.sum("change").alias("change")).where("change <> 0")
        moves = moves.select(F.pmod("high", F.lit(self.shards)).cast("int").alias("shard"), "low", "change")
        old = self.filters if self.filters is not None else self.spark.createDataFrame([], "shard int, filter binary")
        if before is not None:
            # Which of several filters holds a key is not certain, so none can forget it safely: such shards start anew.
            several = old.groupBy("shard").count().where("count > 1")
            anew = [r.shard for r in moves.where("change < 0").join(several, "shard").select("shard").distinct().collect()]
            if anew:
                kept = after.select(F.pmod("high", F.lit(self.shards)).cast("int").alias("shard"), "low", F.lit(1).alias("change"))
                moves = moves.where(~F.col("shard").isin(anew)).union(kept.where(F.col("shard").isin(anew)))
                old = old.where(~F.col("shard").isin(anew))

        def change(key, moved: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            keys, by = moved["low"].to_numpy(np.int64), moved["change"].to_numpy()
            filters = changed_filters(list(held["filter"]), keys[by > 0], keys[by < 0])
            return pd.DataFrame({"shard": int(key[0]), "filter": filters}, columns=["shard", "filter"])

        self.filters = stored(
            moves.groupBy("shard").cogroup(old.groupBy("shard")).applyInPandas(change, "shard int, filter binary"), "line-filters"
        )

    def _small_filters(self) -> dict[int, list[bytes]] | None:
        """The filters by shard, unless they are too large to send to every task."""
        if (self.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0) > self.most_filter_bytes:
            return None
        held: dict[int, list[bytes]] = {}
        for shard, data in self.filters.collect():
            held.setdefault(shard, []).append(bytes(data))
        return held

    def _maybe_repeated(self, docs: DataFrame) -> DataFrame:
        """The lines of ``docs`` that the filters may hold, as ``_lines`` gives them."""
        small = self._small_filters()
        if small is not None:
            return self._lines(docs, small)

        def test(filters: list[CuckooFilter], lines: pa.RecordBatch) -> np.ndarray:
            low = lines.column("low").to_numpy()
            return np.any([f.contains(low) for f in filters], axis=0)

        lines = self._lines(docs).withColumn("shard", F.pmod("high", F.lit(self.shards)).cast("int"))
        return screened(lines, self.filters, self.shards, CuckooFilter.load, test)

    def _lines(self, docs: DataFrame, filters: dict[int, list[bytes]] | None = None) -> DataFrame:
        """``high, low, doc_id``: each document's distinct keys; with filters, those they may hold."""
        sent = self.spark.sparkContext.broadcast(filters) if filters is not None else None
        min_chars, shards = self.min_chars, self.shards

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = {s: [CuckooFilter.load(f) for f in fs] for s, fs in sent.value.items()} if sent else None
            for batch in batches:
                high, low, rows = [], [], []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    found = {line_key(x, min_chars) for x in (text or "").encode().split(b"\n") if len(x) >= min_chars} - {None}
                    high += [k[0] for k in found]
                    low += [k[1] for k in found]
                    rows += [i] * len(found)
                high, low, rows = np.array(high, np.int64), np.array(low, np.int64), np.array(rows, np.int64)
                if held is not None:
                    shard, maybe = high % shards, np.zeros(len(high), bool)
                    for s, fs in held.items():
                        own = np.flatnonzero(shard == s)
                        for f in fs if len(own) else ():
                            maybe[own] |= f.contains(low[own])
                    high, low, rows = high[maybe], low[maybe], rows[maybe]
                yield pa.RecordBatch.from_pydict({"high": high, "low": low, "doc_id": batch.column(0).take(pa.array(rows))})

        return docs.mapInArrow(keys, "high long, low long, doc_id long")

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without repeated lines, except in the document with the largest id among those indexed.

        Returns all columns and ``n_lines`` (before) and ``n_dropped``, which replace
        columns of those names.  A null or empty text has one, empty line; a null text
        stays null.  Documents without an id are not indexed and stay as they are.
        Rows that share an id are one document.
        """
        docs = without(docs, "n_lines", "n_dropped")
        name = fresh_name(docs, "dropped")
        lines = self._maybe_repeated(docs.select("doc_id", "text").where("doc_id is not null"))
        dropped = (
            lines.join(self.repeated, KEY).where("doc_id < keeper").distinct().groupBy("doc_id")
            .agg(F.collect_list(F.struct(*KEY)).alias(name))
        )
        joined = docs.join(dropped, "doc_id", "left").select(*[docs[f"`{c}`"] for c in docs.columns], name)
        min_chars = self.min_chars

        names = docs.columns

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, before, gone = batch.column("text").to_pylist(), [], []
                for i, keys in enumerate(batch.column(name).to_pylist()):
                    before.append((texts[i] or "").count("\n") + 1)
                    gone.append(0)
                    if keys:
                        drop = {(k["high"], k["low"]) for k in keys}
                        lines = texts[i].encode().split(b"\n")
                        kept = [x for x in lines if len(x) < min_chars or line_key(x, min_chars) not in drop]
                        gone[-1], texts[i] = len(lines) - len(kept), b"\n".join(kept).decode()
                columns = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
                yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(gone, pa.int64())})

        return joined.mapInArrow(rewrite, with_counts(docs.schema, "n_lines", "n_dropped"))


def remove_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Index all of ``docs`` and clean them (see ``LineIndex.clean``)."""
    index = LineIndex(docs.sparkSession, min_docs, min_chars)
    index.insert(docs)
    return index.clean(docs)
