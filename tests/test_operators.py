"""Operator semantics on small frames the tests build, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshlayer.functions.numbers import bad_value, typed_value
from freshlayer.operators.dedup import latest_per_key, superseded
from freshlayer.operators.typing import BadNumberError, strict_type_cast
from freshlayer.operators.upsert import DUPLICATE_SOURCE_KEY, keyed_upsert, upsert_effects
from freshlayer.spec import INT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, TableSpec


@pytest.mark.parametrize("text, value", [
    (" 12 ", 12), ("+5", 5), ("-7", -7), ("007", 7), ("\t3", 3), (None, None),
    ("9223372036854775807", 9223372036854775807),
])
def test_integer_text_accepted(spark, text, value):
    row = spark.createDataFrame([(text,)], "v string").select(
        typed_value("v", "bigint").alias("x"), bad_value("v", "bigint").alias("bad")).first()
    assert (row["x"], row["bad"]) == (value, False)


@pytest.mark.parametrize("text", ["abc", "1.0", "1e3", "0x1F", ".", "5,0", "", "9223372036854775808", "1 2"])
def test_integer_text_rejected(spark, text):
    row = spark.createDataFrame([(text,)], "v string").select(bad_value("v", "bigint").alias("bad")).first()
    assert row["bad"] is True


@pytest.mark.parametrize("text, value", [
    ("60", 60.0), ("50.25", 50.25), ("9.131e+01", 91.31), (" 5. ", 5.0), (".5", 0.5), ("-1E-2", -0.01),
])
def test_decimal_text_accepted(spark, text, value):
    row = spark.createDataFrame([(text,)], "v string").select(typed_value("v", "double").alias("x")).first()
    assert row["x"] == pytest.approx(value)


@pytest.mark.parametrize("text", [".", "abc", "NaN", "Infinity", "1.5d", "2f", "5,0", "0x1F", "e5"])
def test_decimal_text_rejected(spark, text):
    row = spark.createDataFrame([(text,)], "v string").select(bad_value("v", "double").alias("bad")).first()
    assert row["bad"] is True


def raw_rows(spark, rows):
    """Made-up history rows: (id, muestra, resultado, pos, qual, fecha_copia day, valor)."""
    full = []
    for id_, muestra, resultado, pos, qual, day, valor in rows:
        t = None if day is None else dt.datetime(2024, 1, day, 5)
        values = {"chrom": "chr1", "pos": pos, "id": id_, "ref": "A", "alt": "G", "qual": qual,
                  "filter": "PASS", "info": "i", "format": "GT", "muestra": muestra, "valor": valor,
                  "origen": "lab", "fecha_copia": t, "resultado": resultado}
        full.append(tuple(values[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)


ODD = [
    ("rs1", "S1", "POS", "10", "1", 1, "a"),
    ("rs1", "S1", "POS", "11", "2", 2, "b"),
    ("rs1", "S1", "POS", "9", None, 2, "c"),
    ("rs1", "S1", "POS", "9", None, 2, "c"),
    ("RS1", "S1", "POS", "1", "1", 1, "d"),
    (None, "S1", "POS", "5", "1", 1, "e"),
    (None, "S1", "POS", "6", "1", None, "f"),
    (" ", "S1", "POS", "5", "1", 3, "g"),
    ("rs2", None, None, None, None, None, None),
]


def test_latest_per_key_picks_newest_then_tie_break(spark):
    raw = strict_type_cast(raw_rows(spark, ODD))
    got = {(r["id"], r["muestra"], r["resultado"]): (r["pos"], r["valor"])
           for r in latest_per_key(raw).collect()}
    assert got == {
        ("rs1", "S1", "POS"): (11, "b"),
        ("RS1", "S1", "POS"): (1, "d"),
        (None, "S1", "POS"): (5, "e"),
        (" ", "S1", "POS"): (5, "g"),
        ("rs2", None, None): (None, None),
    }


def test_superseded_keeps_extra_copies_of_the_winner(spark):
    rows = ODD + [("rs1", "S1", "POS", "11", "2", 2, "b")]
    gone = superseded(raw_rows(spark, rows).select(*RAW_COLUMNS))
    assert gone.count() == len(rows) - 5
    assert gone.where((F.col("id") == "rs1") & (F.col("valor") == "b")).count() == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", None]),
                          st.integers(0, 3), st.sampled_from(["1", "2", None]),
                          st.sampled_from([1, 2, None])), min_size=1, max_size=25),
       st.integers(1, 4))
def test_latest_per_key_ignores_order_and_partitioning_and_is_idempotent(spark, rows, parts):
    spec_rows = [(i, m, "POS", str(p), q, d, "v") for i, m, p, q, d in rows]
    shuffled = list(spec_rows)
    random.Random(len(rows)).shuffle(shuffled)
    a = latest_per_key(strict_type_cast(raw_rows(spark, spec_rows)))
    b = latest_per_key(strict_type_cast(raw_rows(spark, shuffled)).repartition(parts))
    once = sorted(map(tuple, a.collect()), key=str)
    assert once == sorted(map(tuple, b.collect()), key=str)
    assert sorted(map(tuple, latest_per_key(a).collect()), key=str) == once
    keys = {(r[0], r[1]) for r in spec_rows}
    assert len(once) == len(keys)


def test_strict_cast_fails_on_any_bad_number(spark):
    rows = ODD + [("rs9", "S9", "POS", "1.0", "1", 1, "z")]
    with pytest.raises(BadNumberError) as err:
        strict_type_cast(raw_rows(spark, rows))
    assert err.value.column == "pos"


def state_rows(spark, rows):
    """Made-up current-state rows: (id, muestra, resultado, qual, ingestion_id)."""
    full = []
    for id_, muestra, resultado, qual, run in rows:
        v = {"chrom": "c", "pos": 1, "id": id_, "ref": "A", "alt": "G", "qual": qual, "filter": "P",
             "info": "i", "format": "GT", "muestra": muestra, "valor": "v", "origen": "o",
             "fecha_copia": dt.datetime(2024, 1, 1), "resultado": resultado, "ingestion_id": run,
             "source_file": "f"}
        full.append(tuple(v[f.name] for f in INT_SCHEMA.fields))
    return spark.createDataFrame(full, INT_SCHEMA)


def test_upsert_insert_update_keep_and_null_overwrite(spark):
    target = state_rows(spark, [("a", "1", "P", 1.0, "old"), ("b", "1", "P", 2.0, "old"),
                                (None, "1", "P", 3.0, "old")])
    source = state_rows(spark, [("a", "1", "P", None, "new"), ("c", "1", "P", 4.0, "new"),
                                (None, "1", "P", 5.0, "new")])
    got = sorted(((r["id"], r["qual"], r["ingestion_id"]) for r in keyed_upsert(target, source).collect()),
                 key=str)
    assert got == sorted([("a", None, "new"), ("b", 2.0, "old"), ("c", 4.0, "new"),
                          (None, 3.0, "old"), (None, 5.0, "new")], key=str)
    eff = upsert_effects(target, source).first()
    assert (eff["updated"], eff["inserted"], eff["kept"], eff["changed"]) == (1, 2, 2, 1)


def test_upsert_rejects_duplicate_source_keys(spark):
    target = state_rows(spark, [("a", "1", "P", 1.0, "old")])
    source = state_rows(spark, [("a", "1", "P", 1.0, "n"), ("a", "1", "P", 2.0, "n")])
    with pytest.raises(Exception, match=DUPLICATE_SOURCE_KEY):
        keyed_upsert(target, source).collect()
    nulls = state_rows(spark, [(None, "1", "P", 1.0, "n"), (None, "1", "P", 2.0, "n")])
    assert keyed_upsert(target, nulls).count() == 3


def test_key_spec_drives_a_second_schema(spark):
    """The same operators serve another table: lineitem-like rows keyed by order."""
    spec = TableSpec(columns=("k", "v", "t"), key=("k",), version="t")
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], "k int, v string, t int")
    assert sorted(map(tuple, latest_per_key(df, spec).collect())) == [(1, "b", 2), (2, "c", 1)]


def brute_upsert(target, source):
    """Plain-Python merge: replace matched keys (all parts non-NULL), insert, keep."""
    def key(r):
        return (r[0], r[1], r[2])
    src_keys = {key(r) for r in source if None not in key(r)}
    kept = [r for r in target if None in key(r) or key(r) not in src_keys]
    return sorted(source + kept, key=str)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["1", None]),
                       st.sampled_from([1.0, 2.0, None])), max_size=12),
    st.lists(st.tuples(st.sampled_from(["a", "c", None]), st.sampled_from(["1", None]),
                       st.sampled_from([3.0, None])), max_size=8, unique_by=lambda r: (r[0], r[1])),
)
def test_upsert_matches_a_brute_force_merge(spark, target_rows, source_rows):
    target = [(i, m, "P", q, "old") for i, m, q in target_rows]
    source = [(i, m, "P", q, "new") for i, m, q in source_rows]
    got = keyed_upsert(state_rows(spark, target), state_rows(spark, source), check_unique=False)
    cols = ["id", "muestra", "resultado", "qual", "ingestion_id"]
    assert sorted((tuple(r) for r in got.select(*cols).collect()), key=str) == brute_upsert(target, source)


def test_dedup_with_a_hot_key_matches_brute_force(spark):
    """A third of the (made-up) rows share one key; the winner is still the exact max."""
    rnd = random.Random(11)
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        key = ("hot", "S", "POS") if hot else (f"k{rnd.randrange(500)}", "S", rnd.choice(["POS", None]))
        rows.append((*key, str(rnd.randrange(50)), rnd.choice(["1", "2.5", None]), rnd.randrange(1, 28), "v"))
    df = strict_type_cast(raw_rows(spark, rows)).repartition(7)
    got = {(r["id"], r["muestra"], r["resultado"]): (r["fecha_copia"], r["pos"], r["qual"])
           for r in latest_per_key(df).collect()}

    def rank(r):
        day, pos, qual = r[5], int(r[3]), None if r[4] is None else float(r[4])
        return (day, pos, qual is not None, qual or 0.0)

    best = {}
    for r in rows:
        k = r[:3]
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    want = {k: (dt.datetime(2024, 1, r[5], 5), int(r[3]), None if r[4] is None else float(r[4]))
            for k, r in best.items()}
    assert got == want


def test_conflicting_results_by_hand(spark):
    """Rows made up for the test: case and outer spaces make no conflict; a tie gives two newest results."""
    from freshlayer.operators.reports import conflicting_results

    rows = [("rs1", "S1", "POS", "2024-01-01"), (" RS1", "s1", "neg ", "2024-02-01"), ("rs1", "S1", "pos", "2024-02-01"),
            ("rs2", "S1", "POS", "2024-01-01"), ("rs2", "S1", " pos", "2024-03-01"), ("rs3", "S1", "NEG", None),
            ("rs3", "S1", "POS", None), ("rs4", "S1", "POS", None), ("rs4", "S1", " ", None), (None, "S1", "NEG", None)]
    raw = spark.createDataFrame(rows, "id string, muestra string, resultado string, t string").selectExpr("id", "muestra", "resultado", "timestamp(t) AS fecha_copia")
    found = {r.id: (r.results, r.latest and str(r.latest.date()), r.newest_results) for r in conflicting_results(raw).collect()}
    assert found == {"RS1": (["NEG", "POS"], "2024-02-01", ["NEG", "POS"]), "RS3": (["NEG", "POS"], None, [])}
