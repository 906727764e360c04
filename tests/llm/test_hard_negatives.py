"""Hard negatives against a search of all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from freshlayer.llm.hard_negatives import mine, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, positives, negatives):
    own = [(i, v, lab) for i, v, lab in rows if i is not None and lab is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    wide = max(len(v) for _, v, _ in own)
    whole = [np.pad(np.floor(256 * np.array(v)), (0, wide - len(v))).astype(int) for _, v, _ in own]
    found = []
    for (i, _, lab), a in zip(own, whole):
        if i % 10:
            continue
        ranked = sorted((-int(a @ b), j, other) for (j, _, other), b in zip(own, whole) if j != i)
        for score, j, _ in [r for r in ranked if r[2] == lab][:positives]:
            fits = [r for r in ranked if r[2] != lab and 30 * -score <= 100 * -r[0] <= 90 * -score][:negatives]
            found += [(i, j, k + 1, r[1], -score, -r[0]) for k, r in enumerate(fits)]
    return sorted(found)


def test_equals_a_search_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 8))
    rows = [(i, np.float32(centres[i % 6] + s * rng.standard_normal(8)).tolist(), i % 4) for i, s in enumerate(rng.random(300))]
    rows += [(1000 + i, rows[10][1], i % 2) for i in range(30)]  # ties
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None, *[1.0] * 7], [float("inf")] * 8, [1.0, 2.0], [-1.0] * 8]
    rows += [(2000 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [rows[20], rows[21]]  # rows that occur twice, one of them an anchor
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    found = mine(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, block_size=16)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 3, 4)


def test_tables_without_results(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, "x"), (1, [1.0], 2, "x")], SCHEMA)
    assert mine(alone, F.lit(True)).count() == 0  # no positives
    assert mine(alone, F.lit(None).cast("boolean")).count() == 0  # no anchors


def test_tree_reaches_each_row_from_an_earlier_one():
    rows = np.random.default_rng(1).integers(-9, 9, (200, 3)).astype(float)
    order, parents, edges = spanning_tree(rows)
    assert sorted(order) == list(range(200)) and parents[0] == -1 and (parents[1:] < np.arange(1, 200)).all()
    assert np.allclose(edges[1:], np.linalg.norm(rows[order[1:]] - rows[order[parents[1:]]], axis=1))
