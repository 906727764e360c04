"""Agreement of labs, worked out by hand on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from freshlayer.operators.reports import lab_agreement

SCHEMA = "id string, muestra string, origen string, resultado string, fecha_copia timestamp"


def rows(spark, *items):
    return spark.createDataFrame(
        [(i, "S1", lab, result, day and dt.datetime(2024, 1, day)) for i, lab, result, day in items], SCHEMA)


def test_agreement_and_kappa(spark):
    found = lab_agreement(rows(
        spark,
        ("1", "a", "POS", 1), ("1", " B ", "pos", 1), ("1", "b", "POS", 1),
        ("2", "a", "POS", 1), ("2", "b", "NEG", 1),
        ("3", "a", "NEG", 1), ("3", "b", "POS", 1), ("3", "b", "NEG", 2),  # the newer row counts
        ("4", "a", "NEG", 1), ("4", "b", "NEG", 1),
        ("5", "a", "NEG", 3), ("5", "a", "POS", 3), ("5", "b", "NEG", 1),  # no judgement at a
        ("6", "a", "POS", None), ("6", "b", "POS", 1), ("7", "a", None, 1), ("7", "b", "POS", 1), ("8", "a", " ", 1),
    )).collect()
    # Of four cases three agree; a: 2 POS, 2 NEG; b: 1 POS, 3 NEG, so chance is 2 * 1 + 2 * 3.
    assert [tuple(r) for r in found] == [("A", "B", 4, 3, 0.75, pytest.approx((4 * 3 - 8) / (16 - 8)))]


def test_kappa_is_null_where_both_labs_know_one_result_only(spark):
    found = lab_agreement(rows(spark, ("1", "a", "POS", 1), ("1", "b", "POS", 1), ("1", "c", "NEG", 1))).collect()
    assert {(r.lab_a, r.lab_b): (r.agreed, r.kappa) for r in found} == {
        ("A", "B"): (1, None), ("A", "C"): (0, 0.0), ("B", "C"): (0, 0.0)}
