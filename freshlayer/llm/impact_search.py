"""Exact search for the largest inner products with an impact-ordered index.

Vectors are whole numbers.  The index keeps, for each shard of vectors, postings
(vector, dimension, value) in segments of falling impact: values of up to 2^n, then of
up to 2^(n-1), and so on.  A search adds up one segment at a time for many queries
together.  What the later segments can still add to a score is bounded by the norms of
the query and of the values not seen yet.  The search of a shard stops only when these
bounds prove that few vectors can be among the best; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.llm.blocks import vector_rows
from freshlayer.llm.storage import stored

SHARD = "ids binary, width int, impacts binary, starts binary, vectors binary, places binary, values binary"


def whole_vectors(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows ``floor(scale * x)`` of the sound vectors of a batch; shorter ones end in zeros."""
    flat, at, sound = vector_rows(batch.column(1))
    ids = batch.column(0)
    own = np.flatnonzero(sound & ids.is_valid().to_numpy(zero_copy_only=False))
    sizes = np.diff(at)[own]
    rows = np.zeros((len(own), int(sizes.max(initial=1))))
    inside = np.arange(rows.shape[1]) < sizes[:, None]
    rows[inside] = np.floor(scale * flat[(at[own, None] + np.arange(rows.shape[1]))[inside]])
    return ids.take(pa.array(own)).to_numpy().astype(np.int64), rows


def build_index(vectors: DataFrame, scale: int = 1024, shard_size: int = 4096) -> DataFrame:
    """A row for each shard of at most ``shard_size`` vectors (``vec_id``, ``embedding``)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), shard_size):
                ids, rows = whole_vectors(whole.slice(at, shard_size), scale)
                vector, place = np.nonzero(rows)
                values = rows[vector, place]
                impact = np.frexp(np.abs(values))[1]
                order = np.argsort(-impact, kind="stable")
                levels, starts = np.unique(-impact[order], return_index=True)
                columns = (ids, -levels, np.append(starts, len(order)), vector[order].astype(np.int32), place[order].astype(np.int32), values[order])
                data = [pa.array([c.tobytes()], pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays([data[0], pa.array([rows.shape[1]], pa.int32()), *data[1:]], [f.split()[0] for f in SHARD.split(", ")])

    return vectors.select("vec_id", "embedding").mapInArrow(build, SHARD)


def search_shard(shard: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries, vector ids and scores of each query's ``k`` best vectors of the shard, its own id left out."""
    ids, starts = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["starts"], np.int64)
    vector, place = np.frombuffer(shard["vectors"], np.int32), np.frombuffer(shard["places"], np.int32)
    values = np.frombuffer(shard["values"])
    wide = max(shard["width"], queries.shape[1])
    queries = np.pad(queries, ((0, 0), (0, wide - queries.shape[1])))
    seen, sums = np.zeros((len(ids), wide)), np.zeros((len(queries), len(ids)))
    left = np.bincount(vector, values**2, len(ids))
    norms = np.linalg.norm(queries, axis=1)[:, None]
    other = query_ids[:, None] != ids
    possible = other
    for a, b in zip(starts, starts[1:]):
        segment = np.zeros_like(seen)
        segment[vector[a:b], place[a:b]] = values[a:b]
        sums += queries @ segment.T
        seen += segment
        left = np.maximum(left - np.bincount(vector[a:b], values[a:b] ** 2, len(ids)), 0)
        if left.sum() > 0.2 * (seen**2).sum():
            continue  # too much is open for any proof
        rest = norms * np.sqrt(left) * (1 + 1e-9) + 1e-6 * (left > 0)
        if len(ids) > k:
            least = np.partition(np.where(other, sums - rest, -np.inf), len(ids) - k, axis=1)[:, len(ids) - k, None]
            possible = other & (sums + rest >= least)
        if possible.sum() <= 4 * k * len(queries):
            break
    full = np.zeros_like(seen)
    full[vector, place] = values
    q, v = np.nonzero(possible)
    scores = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 65536]], full[v[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.empty(0)])
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], ids[v[best]], scores[best].astype(np.int64)


def search(index: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, block_size: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` indexed vectors with the largest
    inner product with each query (all if there are fewer), ties to the smaller id.

    ``queries`` has ``vec_id`` and ``embedding``.  Components are ``floor(scale * x)``;
    scores are exact below 2^53.  A query's own id is no match of it.  Vectors without an
    id, and those that are null, empty or hold null or non-finite components, take no
    part.  A query that occurs twice is answered once; different queries that share an id
    are each answered, under that id.  Indexed rows that repeat an id each count.  Queries meet the shards in blocks of about ``block_size``.
    """
    queries = queries.select("vec_id", "embedding").where("vec_id is not null").distinct()
    queries = stored(queries.withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = max(1, -(-queries.count() // block_size))
    gathered = queries.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("query", "embedding", "vec_id")).alias("queries")
    )
    pairs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(gathered, "block")
    names = [f.split()[0] for f in SHARD.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                held = batch.column("queries").slice(row, 1).flatten()
                numbers, rows = whole_vectors(pa.RecordBatch.from_arrays([held.field(0), held.field(1)], ["query", "embedding"]), scale)
                known = dict(zip(held.field(0).to_pylist(), held.field(2).to_pylist()))
                ids = np.array([known[n] for n in numbers.tolist()], np.int64)
                shard = {n: batch.column(n)[row].as_py() for n in names}
                place, found, scores = search_shard(shard, ids, rows, k)
                columns = (numbers[place], ids[place], found, scores)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "query_id", "vec_id", "score"])

    best = pairs.select(*names, "queries").mapInArrow(find, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
