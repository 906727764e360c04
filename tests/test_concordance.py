"""Samples compared pairwise, on genotypes made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from freshlayer.operators import concordance
from freshlayer.operators.concordance import sample_concordance
from freshlayer.spec import RAW_COLUMNS


def calls(spark, items):
    """Raw rows of (id, sample, format, value), all of one load."""
    schema = ", ".join(f"{c} {'timestamp' if c == 'fecha_copia' else 'string'}" for c in RAW_COLUMNS)
    named = ({"id": i, "muestra": m, "format": f, "valor": v, "fecha_copia": dt.datetime(2024, 1, 1)} for i, m, f, v in items)
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in named], schema)


def test_only_two_known_alleles_count(spark):
    found = sample_concordance(calls(spark, [
        ("1", "x", "GT", "0/1"), ("1", "y", "DP:GT", "9:2|0"), ("2", "x", "GT", "0/0"), ("2", "y", "GT", "1/2"),
        ("3", "x", "GT", "./1"), ("3", "y", "GT", "0/1"), ("4", "x", "GT", "1"), ("4", "y", "GT", "1/1/1"),
        ("5", "x", None, "0/0"), ("5", "y", "GT", None), ("6", None, "GT", "0/0"), ("7", "z", "GT", "0/0"),
    ])).collect()
    assert [tuple(r) for r in found] == [("x", "y", 2, 1, 1, 0.5)]


def test_many_small_blocks_agree_with_brute_force(spark):
    rng = random.Random(5)
    doses = {(f"v{v}", f"s{s}"): rng.randrange(3) for v in range(30) for s in range(12) if rng.random() < 0.6}
    raw = calls(spark, [(i, m, "GT", ("0/0", "0/1", "1/1")[d]) for (i, m), d in doses.items()])
    expected = {}
    for a, b in itertools.combinations(sorted({m for _, m in doses}), 2):
        apart = [abs(doses[i, a] - doses[i, b]) for i in {i for i, _ in doses} if (i, a) in doses and (i, b) in doses]
        if apart:
            expected[a, b] = (len(apart), apart.count(0), apart.count(2), pytest.approx(1 - sum(apart) / 2 / len(apart)))
    found = sample_concordance(raw, block=4, chunk=8).collect()
    assert len(found) == len(expected)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected


def test_no_rows(spark):
    assert sample_concordance(calls(spark, [])).collect() == []


def test_rare_variants_are_not_copied_for_each_block(spark, monkeypatch):
    """A variant that a tenth of the samples have, and many that three of them have: only
    the former is compared block by block."""
    rare = [(f"v{i // 3}", f"s{i}", i % 3) for i in range(600)]
    raw = calls(spark, [(v, s, "GT", ("0/0", "0/1", "1/1")[d]) for v, s, d in rare + [("common", f"s{i}", 1) for i in range(0, 600, 10)]])
    copied, multiplied = [], concordance._multiplied
    monkeypatch.setattr(concordance, "_multiplied", lambda doses, *sizes: copied.append(doses) or multiplied(doses, *sizes))
    found = {(r[0], r[1]): tuple(r)[2:] for r in sample_concordance(raw, block=30, chunk=8).collect()}
    assert {r.id for r in copied[0].select("id").distinct().collect()} == {"common"}
    assert len(found) == 200 * 3 + 60 * 59 // 2
    assert found["s0", "s1"] == (1, 0, 0, 0.5) and found["s0", "s2"] == (1, 0, 1, 0.0)
    assert found["s0", "s10"] == (1, 1, 0, 1.0)
