"""Mixtures of sources against a plain queue, on documents made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freshlayer.llm.source_mixing import mix, queue, shares

SCHEMA = "doc_id long, text string, source string, target string"


def targets(sizes: dict, weights=(5, 2, 1), share=1.5):
    """Raise all sources together, each at its weight, until the words are given out."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        rest = budget - sum(2 * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and weight[s] * level > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over


@pytest.fixture(scope="module")
def docs():
    rows = [(i, " ".join(["w"] * (i * 7 % 50)), ["b", "a", "c\U0001f600", None, "B"][i * i % 5]) for i in range(400)]
    return rows + [(400, " ".join(["long"] * 3000), "a"), (401, None, "b"), (402, "", None), (403, None, "no words"), (None, "x y", "b"), rows[5], rows[5]]


def test_sources_come_near_their_targets(spark, docs):
    table = spark.createDataFrame([(*r, "x") for r in docs], SCHEMA)
    pieces = queue(table)
    rows = shares(pieces).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.size) for r in rows) == sorted((i is None, i, len((t or "").split())) for i, t, _ in docs)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    sizes: dict = {}
    for _, text, source in docs:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = targets(sizes)
    taken = {r.source: r for r in pieces.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()}
    for source, target in expected.items():
        assert taken[source].target == pytest.approx(target)
        assert abs(taken[source].taken - target) <= 2 + target / 500
    again = shares(queue(table.repartition(7))).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_the_mixture_keeps_its_shares_all_along(spark, docs):
    table = spark.createDataFrame([(*r, "x") for r in docs], SCHEMA)
    rows = mix(table).collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert all(a.position + a.taken == b.position for a, b in zip(rows, rows[1:]))  # no gap, no overlap
    half, total = rows[-1].position // 2, sum(r.taken for r in rows)
    for source in ("a", "b"):
        before = sum(r.taken for r in rows if r.source == source and r.position < half)
        assert before == pytest.approx(next(r.target for r in rows if r.source == source) * half / total, rel=0.02)


def test_tables_without_words(spark):
    assert shares(queue(spark.createDataFrame([], SCHEMA))).count() == 0
    empty = spark.createDataFrame([(1, None, "a", "x"), (2, " ", None, "x")], SCHEMA)
    assert [(r.size, r.target, r.taken) for r in shares(queue(empty)).collect()] == [(0, 0.0, 0)] * 2
