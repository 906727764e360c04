"""Whitening against a direct eigendecomposition, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from freshlayer.llm.whitening import add_rank_one, fit, secular_roots, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, n string"


def whole(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    return table.select("vec_id", "n", whole_numbers("embedding").alias("x"))


@pytest.mark.parametrize("width, rank", [(1, 1), (7, 7), (12, 3)])
def test_updates_keep_the_spectrum(width, rank):
    rng = np.random.default_rng(width)
    rows = np.round(rng.standard_normal((80, rank)) * 5) @ rng.integers(-3, 4, (rank, width))
    rows = np.vstack([rows, rows[:20], np.zeros((2, width)), 3 * np.eye(width)[:rank]])
    roots, vectors = np.zeros(width), np.eye(width)
    for row in rows:
        roots, vectors = add_rank_one(roots, vectors, row)
    assert np.allclose(vectors.T @ vectors, np.eye(width), atol=1e-12)
    assert np.allclose(vectors * roots @ vectors.T, rows.T @ rows, atol=1e-9 * roots[-1])


def test_roots_beside_poles():
    """Tiny weights and gaps put roots next to the pole below or above them."""
    rng = np.random.default_rng(8)
    with np.errstate(divide="raise", invalid="raise"):
        for _ in range(300):
            poles = np.sort(rng.random(12)) + np.arange(12) * 10.0 ** rng.integers(-6, 3)
            weights = 10.0 ** rng.integers(-20, 3, 12)
            roots, apart = secular_roots(poles, weights)
            assert (np.triu(apart) <= 0).all() and (np.tril(apart, -1) >= 0).all() and (apart != 0).all()
            direct = np.linalg.eigvalsh(np.diag(poles) + np.sqrt(np.outer(weights, weights)))
            assert np.allclose(roots, direct, rtol=1e-12, atol=1e-12 * roots[-1])


def test_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    given = rng.standard_normal((300, 6)) * [1, 2, 3, 4, 5, 6]
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(given)] + [(500 + i, np.float32(given[0]).tolist()) for i in range(50)]
    odd = [None, [], [float("nan")] * 6, [None, *[1.0] * 5], [float("inf")] * 6, [3e38] * 6, [1.0, 2.0]]
    table = whole(spark, rows + [(900 + i, v) for i, v in enumerate(odd)])
    learnt = fit(table, components=4)
    x = np.array([np.floor(64 * np.array(v)) + 1_000_000 for _, v in rows]).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    roots, axes = np.linalg.eigh(centred.T @ centred / n)
    assert learnt.n == n == 300 and learnt.error < 1e-9
    assert np.allclose(learnt.roots, roots[:1:-1]) and np.isclose(learnt.total, roots.sum())
    found = {r.vec_id: r for r in learnt.apply(table).collect()}
    assert set(found) == {i for i, _ in rows} and found[0].n == "x"
    expected = ((n * x - sums) / n) @ axes[:, :1:-1] / np.sqrt(roots[:1:-1])
    white = np.array([found[i].whitened for i, _ in rows])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert all(found[i].deviation == ((n * a - sums) ** 2).sum() for (i, _), a in zip(rows, x))


def test_few_vectors(spark):
    assert fit(whole(spark, [])) is None and fit(whole(spark, [(1, None)])) is None
    same = fit(whole(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert same.n == 1 and len(same.roots) == 0  # no variance, so no axis
    line = fit(whole(spark, [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [4.0, 8.0])]))
    assert len(line.roots) == 1 and line.error < 1e-9
