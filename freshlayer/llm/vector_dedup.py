"""Near-duplicate embeddings by exact cosine, with most products cut short.

Vectors are rotated so that the directions in which the corpus varies most come first
(principal components; a rotation changes no cosine).  Sorted by the first of them they
are cut into tiles.  Unit vectors of a high cosine lie close in every direction, so
tiles far apart are never compared.  Two tiles are compared over a few leading
dimensions at a time: the norms of what is left bound the rest of each product, and a
pair that can no longer reach the threshold is dropped.  The pairs that remain are
confirmed on the vectors as given.

Equal vectors are one node with a weight, and a pair of tiles reports sums and a
spanning forest instead of its pairs, so a large group of copies costs no more output
than other vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlayer.llm.blocks import vector_rows
from freshlayer.llm.components import components
from freshlayer.llm.storage import stored

STEPS = (8, 16, 32)
ROUNDING = 1e-9


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """An orthonormal basis of all unit vectors of ``size`` components, widest spread first.

    Tasks send sums of products, ``size`` squared numbers whatever the corpus holds."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _unit(vector_rows(batch.column(0))[0].reshape(-1, size))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(size * size), pa.int32()), "value": total.ravel()})

    sums = vectors.where(F.size("vector") == size).select("vector").mapInArrow(products, "cell int, value double")
    total = np.zeros(size * size)
    for cell, value in sums.groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)  # squares stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``a`` and of ``b`` (unit vectors) whose cosine reaches ``threshold``."""
    turned_a, turned_b = a @ axes, b @ axes
    left_a, left_b = (np.sqrt(np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1]) for x in (turned_a, turned_b))
    steps = [s for s in STEPS if s < a.shape[1]]
    found = []
    for at in range(0, len(a), 512):
        rows, before = slice(at, at + 512), 0
        sums, i, j = np.zeros((len(a[rows]), len(b))), None, None
        for step in steps:
            if i is None:
                sums += turned_a[rows, before:step] @ turned_b[:, before:step].T
                alive = sums + left_a[rows, step, None] * left_b[:, step] >= threshold - ROUNDING
                if alive.mean() < 0.05:  # few are left: go on with them alone
                    i, j = np.nonzero(alive)
                    sums, i = sums[i, j], i + at
            else:
                sums += np.einsum("ij,ij->i", turned_a[i, before:step], turned_b[j, before:step])
                alive = sums + left_a[i, step] * left_b[j, step] >= threshold - ROUNDING
                sums, i, j = sums[alive], i[alive], j[alive]
            before = step
        if i is None:
            i, j = np.nonzero(a[rows] @ b.T >= threshold - ROUNDING)
            i = i + at
        for k in range(0, len(i), 1 << 17):
            p, q = i[k : k + (1 << 17)], j[k : k + (1 << 17)]
            sure = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
            found.append((p[sure], q[sure]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links ``a``, ``b`` connect it with."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


TILE = "label long, width int, tile long, low double, high double, ids array<long>, weights array<long>, vectors binary"


def _tiles(distinct: DataFrame, axes: np.ndarray, tile_size: int) -> DataFrame:
    """The distinct vectors of each label in tiles, in order of their first axis."""
    first, width = axes[:, 0].copy(), len(axes)
    row = "label long, width int, lead double, id long, weight long, vector binary"

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, at, _ = vector_rows(batch.column("vector"))
            sizes = np.diff(at)
            leads, packed = np.zeros(len(batch)), []
            own = np.flatnonzero(sizes == width)
            if len(own):
                leads[own] = _unit(flat[(at[own, None] + np.arange(width))]) @ first
            packed = [flat[a:b].tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"), "width": pa.array(sizes, pa.int32()), "lead": leads,
                "id": batch.column("id"), "weight": batch.column("weight"), "vector": pa.array(packed, pa.binary()),
            })

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for r in batch.to_pylist():
                if held and (len(held) == tile_size or (r["label"], r["width"]) != (held[0]["label"], held[0]["width"])):
                    yield tile(held)
                    held = []
                held.append(r)
        if held:
            yield tile(held)

    def tile(held: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "label": pa.array([held[0]["label"]], pa.int64()), "width": pa.array([held[0]["width"]], pa.int32()),
            "tile": pa.array([held[0]["id"]], pa.int64()), "low": [held[0]["lead"]], "high": [held[-1]["lead"]],
            "ids": pa.array([[r["id"] for r in held]], pa.list_(pa.int64())), "weights": pa.array([[r["weight"] for r in held]], pa.list_(pa.int64())),
            "vectors": pa.array([b"".join([r["vector"] for r in held])], pa.binary()),
        })

    order = ["label", "width", "lead", "id"]
    return distinct.mapInArrow(lead, row).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, TILE)


def _links(tiles: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """``id, links, root``: what each vector is linked with in each pair of tiles."""
    near = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + ROUNDING
    ends = ["label", "width"]
    outline = tiles.select(*ends, "tile", "low", "high")
    other = outline.select(*ends, F.col("tile").alias("tile_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    pairs = outline.join(other, ends).where("tile <= tile_b").where((F.col("low") <= F.col("high_b") + near) & (F.col("low_b") <= F.col("high") + near))
    whole = tiles.select("tile", *ends, F.struct("ids", "weights", "vectors").alias("a"))
    right = whole.select(F.col("tile").alias("tile_b"), *ends, F.col("a").alias("b"))
    pairs = pairs.select(*ends, "tile", "tile_b").join(whole, [*ends, "tile"]).join(right, [*ends, "tile_b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                width, same = batch.column("width")[row].as_py(), batch.column("tile")[row] == batch.column("tile_b")[row]
                a, b = (batch.column(c)[row].as_py() for c in "ab")
                left, right = (_unit(np.frombuffer(x["vectors"]).reshape(-1, width)) for x in (a, b))
                i, j = similar_pairs(left, right, axes if len(axes) == width else np.eye(width), threshold)
                if same:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + len(left)
                ids = np.array(a["ids"] + ([] if same else b["ids"]))
                weights = np.array(a["weights"] + ([] if same else b["weights"]))
                links = np.bincount(i, weights[j], len(ids)) + np.bincount(j, weights[i], len(ids))
                own = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({"id": ids[own], "links": links[own].astype(np.int64), "root": ids[forest(i, j, len(ids))[own]]})

    return pairs.select("width", "tile", "tile_b", "a", "b").mapInArrow(compare, "id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_size: int = 2048) -> DataFrame:
    """Groups of vectors of equal label linked by a cosine of ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label`` (a whole
    number).  Returns a row for each of its rows: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id reachable, its own included) and
    ``kept`` (whether it is that one).  Vectors that are null, empty, zero or hold null or
    non-finite components, and those without a label, link with nothing; neither do
    vectors of different length.  Rows without an id link with nothing and have no
    component.  Rows that share an id and a vector count as copies of each other; vectors
    that only share an id are linked if they are alike, as any others.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(value, lambda x: x != 0)
    sound = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    keyed = vectors.select(
        "vec_id", F.col("label").cast("long").alias("label"), value.alias("vector"), sound.alias("sound"),
        F.xxhash64("label", "embedding").alias("high"), F.xxhash64(F.lit(1), "label", "embedding").alias("low"),
    )
    key = ["high", "low"]
    distinct = stored(
        keyed.where("sound").groupBy(*key).agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector")
        ).withColumn("id", F.monotonically_increasing_id()),  # rows of one id may have several vectors
        "distinct-vectors",
    )
    width = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    axes = principal_axes(distinct, width["width"]) if width else np.eye(1)
    links = stored(_links(stored(_tiles(distinct, axes, tile_size), "tiles"), axes, threshold), "vector-links")
    groups = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.select(*key, "id", "vec_id", "weight").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    known = known.join(groups, known.id == groups.node, "left").select(
        *key, "vec_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("group")
    )
    least = known.groupBy("group").agg(F.min("vec_id").alias("component"))
    known = known.join(least, "group").select(*key, "n_links", "component")
    found = keyed.select("vec_id", "sound", *[F.when(F.col("sound"), F.col(k)).alias(k) for k in key]).join(known, key, "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
