"""Hard negatives: of another label than an anchor, yet nearly as similar as its positives.

Anchors are the nodes of a spanning tree of short edges.  If a vector's score with a parent
is known, its score with a child differs by at most the length of the edge times the
vector's norm.  So down the tree each vector keeps an interval that holds its score, and
only vectors whose interval reaches into a window of interest are scored; their interval
shrinks to a point again.  The windows narrow as better vectors are found.

The search runs twice over all vectors: for each anchor's best vectors of its own label,
the positives, and then, below each positive, for the best ones of other labels.  Vectors
are whole numbers, so scores are exact below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.llm.blocks import vector_rows
from freshlayer.llm.storage import stored

BLOCK = "block long, width int, ids binary, labels binary, vectors binary"
TREE = BLOCK + ", parents binary, edges binary"
FOUND = "block long, anchor int, window int, vec_id long, score long"


def spanning_tree(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shortest spanning tree of ``rows``: their order with each parent before its
    children, each row's parent as a place in that order (-1 for the first), and its distance.

    Of a node's children the one with most below it comes last.  Walking down the order,
    nodes that still have children to come are then never more than the logarithm of all.
    """
    n, norms = len(rows), (rows**2).sum(axis=1)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    open_, reached, at = np.ones(n, bool), [], 0
    for _ in range(n):
        open_[at] = False
        reached.append(at)
        apart = norms + norms[at] - 2 * (rows @ rows[at])
        closer = open_ & (apart < near)
        near[closer], parent[closer] = apart[closer], at
        at = int(np.argmin(np.where(open_, near, np.inf)))
    below = np.ones(n, int)
    children: list[list[int]] = [[] for _ in range(n)]
    for i in reversed(reached[1:]):
        below[parent[i]] += below[i]
        children[parent[i]].append(i)
    order, stack = [], [0] if n else []
    while stack:
        order.append(i := stack.pop())
        stack += sorted(children[i], key=lambda c: -below[c])  # the last one pushed comes first
    order = np.array(order, int)
    place = np.empty(n, int)
    place[order] = np.arange(n)
    parents = np.where(parent[order] < 0, -1, place[parent[order]])
    edges = np.where(parents < 0, 0.0, np.linalg.norm(rows[order] - rows[order[parents]], axis=1))
    return order, parents, edges


def _matrix(column: pa.Array, scale: float) -> np.ndarray:
    """Rows ``floor(scale * x)``; shorter ones end in zeros."""
    flat, at, _ = vector_rows(column)
    sizes = np.diff(at)
    rows = np.zeros((len(sizes), int(sizes.max(initial=1))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(scale * flat)
    return rows


def _blocks(vectors: DataFrame, scale: float, size: int, tree: bool = False) -> DataFrame:
    """``vectors`` in blocks of at most ``size`` rows; with ``tree``, in the order of their tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, made = [], TaskContext.get().partitionId() << 32
        for batch in [*batches, None] if tree else batches:  # anchors are few: a task takes a block of them
            held += [batch] if batch is not None else []
            if tree and batch is not None or not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            held = []
            for at in range(0, len(table), size):
                part = table.slice(at, size)
                rows, extra = _matrix(part["embedding"].combine_chunks(), scale), []
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                if tree:
                    order, parents, edges = spanning_tree(rows)
                    ids, labels, rows, extra = ids[order], labels[order], rows[order], [parents, edges]
                data = [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (ids, labels, rows, *extra)]
                head = [pa.array([made], pa.int64()), pa.array([rows.shape[1]], pa.int32())]
                yield pa.RecordBatch.from_arrays(head + data, [f.split()[0] for f in (TREE if tree else BLOCK).split(", ")])
                made += 1

    return vectors.mapInArrow(cut, TREE if tree else BLOCK)


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, row["width"])


class Best:
    """The ``k`` best vectors found so far in each window of each anchor of a block.

    ``low`` and ``high`` (anchors by windows) are the scores that a window takes, both
    included; a window with ``low`` over ``high`` takes none."""

    def __init__(self, anchors: dict, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.ids, self.labels, self.rows = _read(anchors)
        self.parents, self.edges = np.frombuffer(anchors["parents"], np.int64), np.frombuffer(anchors["edges"])
        self.low, self.high, self.k, self.same_label = low, high, k, same_label
        self.scores = np.full((*low.shape, k), -np.inf)
        self.found = np.full((*low.shape, k), np.iinfo(np.int64).max)
        self.last_use = np.arange(len(self.ids))
        np.maximum.at(self.last_use, self.parents[self.parents >= 0], np.flatnonzero(self.parents >= 0))

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> int:
        """Take in the vectors that belong among the best; returns how many scores it took."""
        wide = max(rows.shape[1], self.rows.shape[1])
        rows, anchors = (np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in (rows, self.rows))
        norms = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # a score and how far a vector's may lie from it, over its norm
        scored = 0
        for i, parent in enumerate(self.parents):
            if parent < 0:
                middle, slack = np.zeros(len(ids)), np.full(len(ids), np.linalg.norm(anchors[i]) * (1 + 1e-9))
            else:
                middle, slack = known[parent]
                middle, slack = middle.copy(), slack + self.edges[i] * (1 + 1e-9)
                if self.last_use[parent] == i:
                    del known[parent]
            windows = np.flatnonzero(self.low[i] <= self.high[i])
            if len(windows):
                least = np.maximum(self.low[i, windows], self.scores[i, windows, -1]).min()
                most = self.high[i, windows].max()
                reach = slack * norms
                open_ = (middle + reach >= least) & (middle - reach <= most)
                open_ &= ((labels == self.labels[i]) == self.same_label) & (ids != self.ids[i])
                own = np.flatnonzero(open_)
                if len(own):
                    exact = slack[own] == 0
                    new = own[~exact]
                    middle[new] = rows[new] @ anchors[i]
                    slack[new] = 0
                    scored += len(new)
                    self._keep(i, windows, ids[own], middle[own])
            if self.last_use[i] > i:
                known[i] = middle, slack
        return scored

    def _keep(self, i: int, windows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for w in windows:
            fits = (scores <= self.high[i, w]) & (scores >= max(self.low[i, w], self.scores[i, w, -1]))
            if fits.any():
                all_ids, all_scores = np.append(self.found[i, w], ids[fits]), np.append(self.scores[i, w], scores[fits])
                best = np.lexsort((all_ids, -all_scores))[: self.k]
                self.found[i, w], self.scores[i, w] = all_ids[best], all_scores[best]

    def result(self, block: int) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(np.isfinite(self.scores))
        columns = (np.full(len(anchor), block), anchor.astype(np.int32), window.astype(np.int32),
                   self.found[anchor, window, place], self.scores[anchor, window, place].astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in FOUND.split(", ")])


def _search(shards: DataFrame, anchors: DataFrame, k: int, low_pct: int | None = None, high_pct: int | None = None) -> DataFrame:
    """The best ``k`` for each window: one of the own label, or one below each of ``positives``."""
    spark = shards.sparkSession
    blocks = [r.block for r in anchors.select("block").collect()]  # one number for each few thousand anchors
    # Blocks of anchors by groups of shards: a task goes through a group and returns its best alone.
    groups = max(1, 2 * spark.sparkContext.defaultParallelism // max(1, len(blocks)))
    group = F.pmod(F.xxhash64("block"), F.lit(groups))
    met = shards.select(group.alias("group"), *[F.col(c.split()[0]).alias(f"v_{c.split()[0]}") for c in BLOCK.split(", ")[1:]])
    met = met.withColumn("block", F.explode(F.array(*[F.lit(b) for b in blocks]).cast("array<long>")))
    dealt = anchors.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    pairs = met.join(dealt, ["block", "group"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Best] = {}
        for batch in batches:
            for i in range(len(batch)):
                block = batch.column("block")[i].as_py()
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names if n.startswith("v_")}
                if block not in best:
                    if len(best) == FEW:
                        yield best[old := next(iter(best))].result(old)
                        del best[old]
                    held = {n: batch.column(n)[i].as_py() for n in batch.schema.names if not n.startswith("v_")}
                    best[block] = Best(held, *_windows(held, low_pct, high_pct), k, low_pct is None)
                best[block].add(*_read({n[2:]: v for n, v in row.items()}))
        for block, state in best.items():
            yield state.result(block)

    found = pairs.drop("group").mapInArrow(find, FOUND)
    rank = F.row_number().over(Window.partitionBy("block", "anchor", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


# A task holds what it found for so many blocks of anchors at a time.
FEW = 4


def _windows(anchors: dict, low_pct: int | None, high_pct: int | None) -> tuple[np.ndarray, np.ndarray]:
    n = len(anchors["ids"]) // 8
    if low_pct is None:
        return np.full((n, 1), -np.inf), np.full((n, 1), np.inf)
    positives = anchors["positives"] or []
    most = max((p["window"] for p in positives), default=0) + 1
    low, high = np.full((n, most), np.inf), np.full((n, most), -np.inf)
    for p in positives:
        low[p["anchor"], p["window"]] = -(-low_pct * p["score"] // 100)
        high[p["anchor"], p["window"]] = high_pct * p["score"] // 100
    return low, high


def mine(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low_pct: int = 30, high_pct: int = 90,
    scale: float = 256, block_size: int = 4096,
) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label`` (a whole
    number); ``anchors`` tells which of its rows are anchors.  Components are
    ``floor(scale * x)``, and a score is an inner product with the anchor; higher scores
    come first, ties by the smaller id.  Positives are the first ``positives`` rows of the
    anchor's label, negatives the first ``negatives`` rows of other labels that score from
    ``low_pct`` to ``high_pct`` percent of the positive (none if its score is negative).
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id or label take no part, nor do vectors that are null, empty or hold
    null or non-finite components.  Shorter vectors end in zeros.  A row with the anchor's
    own id is no candidate of it.  Rows that repeat an id otherwise count each, also as
    anchors.  Anchors without positives or negatives give no rows.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(value) > 0)
    chosen = F.coalesce(anchors, F.lit(False)).alias("chosen")
    own = vectors.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    own = stored(own.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), value.alias("embedding"), chosen), "vectors")
    shards = stored(_blocks(own.drop("chosen"), scale, block_size), "vector-blocks")
    few = own.where("chosen").drop("chosen")
    few = few.repartition(max(1, -(-few.count() // block_size)))
    trees = stored(_blocks(few, scale, block_size, tree=True), "anchor-trees")

    first = stored(_search(shards, trees, positives).withColumn("window", F.col("rank") - 1), "positives")
    gathered = first.groupBy("block").agg(F.collect_list(F.struct("anchor", "window", "score")).alias("positives"))
    below = _search(shards, trees.join(gathered, "block"), negatives, low_pct, high_pct)
    names = trees.select("block", "ids").mapInArrow(_names, "block long, anchor int, anchor_id long")
    key = ["block", "anchor", "window"]
    of = first.select(*key, F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return below.join(of, key).join(names, ["block", "anchor"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor's id by its place in its block."""
    for batch in batches:
        for block, ids in zip(batch.column("block").to_pylist(), batch.column("ids").to_pylist()):
            ids = np.frombuffer(ids, np.int64)
            columns = [np.full(len(ids), block), np.arange(len(ids), dtype=np.int32), ids]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "anchor", "anchor_id"])
