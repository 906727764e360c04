"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

1. A document's distinct word shingles are hashed once.  The top bits of a hash choose
   one of ``BINS`` bins, and a bin keeps its smallest hash: one permutation instead of
   one for each bin.  An empty bin borrows from a full one that a fixed random sequence
   of the bin reaches first (optimal densification), so bins agree as often as the
   sets' Jaccard similarity says, for short documents too.
2. Documents with equal sets are one node.  Of the others, those that agree on all
   ``BAND`` bins of a band share a bucket.
3. A bucket first links each member with its centre only, so a bucket of n gives n - 1
   candidates.  A second round compares members that are still apart with centres
   that differ from band to band.
4. Members of a bucket that are in different groups even then, such as texts on one
   template, are compared through the rarest shingle that they share (see
   ``_across_groups``), which misses no similar pair and skips most others.
5. Candidates are confirmed by the exact intersection of their sets, and linked
   documents are joined into groups.

Two sets of similarity 0.8 share none of the 42 buckets with a chance of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlayer.llm.components import components
from freshlayer.llm.storage import sliced, stored
from freshlayer.llm.words import FOLDED, mix, runs, word_hashes

BINS, BAND = 256, 6
PROBES = 4096
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_PROBE = (mix(np.arange(PROBES * BINS, dtype=np.uint64) + np.uint64(1)) % np.uint64(BINS)).astype(np.int64).reshape(PROBES, BINS)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted: hashes of ``words`` consecutive words with
    A-Z in lower case; a shorter text is one shingle, one without words has none."""
    hashes, first = word_hashes(texts, FOLDED)
    grams = runs(hashes, words)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            own = np.sort(grams[a : b - words + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield mix(runs(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else hashes[:0]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BINS`` values for each set, none of which may be empty."""
    out, full = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    for i, own in enumerate(sets):
        bins = (own >> _SHIFT).astype(np.int64)
        least = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        out[i, bins[least]] = own[least]
        full[i, bins[least]] = True
    row, empty = np.nonzero(~full)
    for probes in _PROBE:
        if not len(row):
            return out
        source = probes[empty]
        found = full[row, source]
        out[row[found], empty[found]] = out[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    for i, e in zip(row.tolist(), empty.tolist()):
        out[i, e] = out[i, full[i].argmax()]
    return out


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    bands = BINS // BAND
    parts = signature[:, : bands * BAND].reshape(-1, bands, BAND)
    out = np.zeros(parts.shape[:2], np.uint64)
    for k in range(BAND):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out


SKETCH = "doc_id long, n_shingles long, high long, low long, bands array<long>"


def sketches(docs: DataFrame, words: int, threshold_pct: int) -> DataFrame:
    """Of each document: the size and a 128-bit hash of its shingle set, and its bands.

    Sets so small that only equal ones can reach the threshold have no bands."""
    least = 0
    while 100 * least < threshold_pct * (least + 1):
        least += 1

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = list(shingle_sets(batch.column(1), words))
            digests = np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64) for s in sets])
            wide = [i for i, s in enumerate(sets) if len(s) >= least]
            bands: list = [None] * len(sets)
            for i, b in zip(wide, band_hashes(signatures([sets[i] for i in wide])).view(np.int64)):
                bands[i] = b
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "high": digests[:, 0].copy(), "low": digests[:, 1].copy(), "bands": pa.array(bands, pa.list_(pa.int64())),
            })

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH)


def _with_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "shingles": pa.array(found, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return (
        pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
        .where(100 * F.col("shared") >= threshold_pct * union).select("a", "b")
    )


def _across_groups(sets: DataFrame, placed: DataFrame, threshold_pct: int) -> DataFrame:
    """Pairs ``a, b`` of documents in different groups, among them all similar ones.

    ``placed`` has each document's group (``doc_id``, ``component``).  Each set lists the
    shingles that other groups hold too, the commonest first.  Of the shingles that two
    sets share, the rarest has all others before it in both lists, so its rank is at least
    their number in both.  Sets of sizes m and n are similar if they share t (m + n) /
    (1 + t) shingles, hence only shingles of such a rank need to meet: what a whole family
    of texts has in common ranks too high unless its members are similar.
    """
    t = threshold_pct
    held = sets.join(placed, "doc_id").select(
        "doc_id", "component", F.xxhash64("shingles").alias("own"), F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle")
    )
    common = held.groupBy("shingle").agg(
        F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low <> high").select("shingle", "times")
    ranked = held.join(common, "shingle").groupBy("doc_id", "component", "own", "n").agg(
        F.sort_array(F.collect_list(F.struct("times", "shingle")), asc=False).alias("list")
    ).select("doc_id", "component", "n", F.posexplode("list").alias("place", "at"))
    # A set reaches others of up to so many shingles.
    reach = F.expr(f"({100 + t} * (place + 1) - {t} * n) div {t}")
    ranked = stored(
        ranked.select("doc_id", "component", "n", F.col("at.shingle").alias("shingle"), reach.alias("reach")).where(f"100 * reach >= {t} * n"),
        "shared-shingles",
    )
    # The smaller set of a pair reaches its own size; it meets groups first, then their members.
    smaller = ranked.where("reach >= n").select(F.col("doc_id").alias("a"), F.col("component").alias("of_a"), F.col("n").alias("n_a"), F.col("reach").alias("reach_a"), "shingle")
    larger = ranked.select(F.col("doc_id").alias("b"), F.col("component").alias("of_b"), F.col("n").alias("n_b"), F.col("reach").alias("reach_b"), "shingle")
    others = larger.groupBy("shingle", "of_b").agg(F.max("reach_b").alias("farthest"), F.max("n_b").alias("largest"))
    met = smaller.join(others, "shingle").where("of_a <> of_b and farthest >= n_a and largest >= n_a").drop("farthest", "largest")
    return met.join(larger, ["shingle", "of_b"]).where("n_a <= n_b and reach_a >= n_b and reach_b >= n_a").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``threshold_pct`` percent or more.

    Returns ``doc_id, n_shingles, component_id, kept``, one row for each row of
    ``docs`` (``doc_id``, ``text``): the size of its shingle set, the smallest id
    reachable over links (its own included), and whether it is that document.  Words
    are runs of anything but ASCII white space, A-Z counting as a-z; a text of fewer
    than ``words`` words is one shingle; one without words (or null) links with
    nothing.  Rows that share an id are one document, compared by each of its texts.
    Rows without an id stay apart: their ``component_id`` is null and they are kept.
    """
    known = stored(sketches(docs, words, threshold_pct), "sketches")
    nodes = known.where("doc_id is not null and n_shingles > 0")
    equal = stored(nodes.groupBy("high", "low").agg(F.min("doc_id").alias("first")), "equal-sets")
    copies = nodes.join(equal, ["high", "low"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    # The members of buckets with two or more different sets.
    banded = nodes.where("bands is not null").join(
        equal.select("high", "low", F.col("first").alias("doc_id")), ["high", "low", "doc_id"], "left_semi"
    ).dropDuplicates(["high", "low", "doc_id"])
    members = banded.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("band", "bucket").agg(
        F.min(F.struct("doc_id", "n_shingles")).alias("centre"),
        F.min(F.struct(F.xxhash64("doc_id", "band").alias("order"), "doc_id", "n_shingles")).alias("other"),
        F.count("*").alias("n"),
    ).where("n > 1")
    shared = stored(shared.select("band", "bucket", "centre", F.struct("other.doc_id", "other.n_shingles").alias("other"), "n"), "buckets")
    members = stored(members.join(shared, ["band", "bucket"]).select("doc_id", "n_shingles", "centre", "other"), "bucket-members")

    def candidates(centre: str) -> DataFrame:
        sizes = 100 * F.least("n_shingles", f"{centre}.n_shingles") >= threshold_pct * F.greatest("n_shingles", f"{centre}.n_shingles")
        return members.where(sizes & (F.col("doc_id") != F.col(f"{centre}.doc_id"))).select(
            F.col("doc_id").alias("a"), F.col(f"{centre}.doc_id").alias("b")
        ).distinct()

    sets = stored(_with_sets(docs, members.select("doc_id").distinct(), words), "shingle-sets")
    tested = stored(candidates("centre"), "candidates")
    links = stored(copies.union(_confirmed(tested, sets, threshold_pct)), "similar")
    groups = components(links)

    # Candidates with the other centres, where they are not in one group yet.
    a, b = groups.select(F.col("node").alias("a"), F.col("component").alias("of_a")), groups.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    rest = candidates("other").join(a, "a", "left").join(b, "b", "left").where(
        F.coalesce("of_a", "a") != F.coalesce("of_b", "b")
    ).select("a", "b").join(tested, ["a", "b"], "left_anti")
    more = stored(_confirmed(rest, sets, threshold_pct), "similar-too")
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    # Members of buckets that still hold more than one group besides the centre, which has met them all.
    near = members.select("doc_id", F.col("centre.doc_id").alias("centre")).where("doc_id <> centre").distinct().join(groups, F.col("doc_id") == F.col("node"), "left")
    near = stored(near.select("doc_id", "centre", F.coalesce("component", "doc_id").alias("component")), "bucket-groups")
    apart = near.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("centre")
    placed = stored(near.join(apart, "centre", "left_semi").select("doc_id", "component").distinct(), "apart")
    if not placed.isEmpty():
        last = stored(_confirmed(_across_groups(sets, placed, threshold_pct), sets, threshold_pct), "similar-across-groups")
        if not last.isEmpty():
            groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(last))
    component = F.coalesce("component", "doc_id")
    return known.join(groups, known.doc_id == groups.node, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, threshold_pct: int = 80) -> DataFrame:
    """One document of each group of near duplicates (see ``near_duplicates``), all columns."""
    gone = near_duplicates(docs, words, threshold_pct).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
