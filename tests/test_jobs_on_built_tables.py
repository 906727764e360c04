"""Named jobs run on a small folder of tables the test writes, accepted deliveries included."""

from __future__ import annotations

import datetime as dt

import pytest

from freshlayer.plans import loads, staging
from freshlayer.spec import LOG_SCHEMA, STAGED_SCHEMA
from freshlayer.streaming import jobs as streams
from test_operators import raw_rows, state_rows
from test_replay import staged


@pytest.fixture()
def folder(spark, scratch):
    """Made-up tables: a short history, a current state, an empty run log and two
    staged deliveries, the first of which passes every gate."""
    out = f"{scratch}/tables"
    raw_rows(spark, [
        ("rs1", "S1", "POS", "5", "1", 1, "a"),
        ("rs2", "S1", "POS", "6", "2", 2, "b"),
        (None, "S1", "POS", "7", "3", 2, "c"),
    ]).write.parquet(f"{out}/raw_history.parquet")
    state_rows(spark, [("rs1", "S1", "POS", 1.0, "r0"), ("zz", "S9", "NEG", 2.0, "r0")]).write.parquet(
        f"{out}/current_state.parquet")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{out}/run_log.parquet")
    spark.createDataFrame([
        staged("drop/2024/03/04/a.csv", 1, id="rs1", pos="50"),
        staged("drop/2024/03/04/a.csv", 2, id="rs7"),
        staged("drop/2024/03/11/b.csv", 1, id="NA"),
    ], STAGED_SCHEMA).write.parquet(f"{out}/staged_rows.parquet")
    return out


def test_replay_of_an_accepted_delivery_keeps_keys_and_values(spark, folder):
    got = {(r["id"], r["muestra"], r["resultado"]): (r["in_first"], r["in_second"], r["changed"])
           for r in loads.replay_idempotence(spark, folder).collect()}
    assert got == {
        ("rs1", "S1", "POS"): (True, True, False),
        ("rs2", "S1", "POS"): (True, True, False),
        ("rs7", "S1", "POS"): (True, True, False),
        (None, "S1", "POS"): (True, True, False),
        ("zz", "S9", "NEG"): (True, True, False),
    }


def test_load_raw_returns_the_appended_rows(spark, folder):
    rows = loads.load_raw(spark, folder).collect()
    assert sorted((r["line_no"], r["id"], r["pos"]) for r in rows) == [(1, "rs1", "50"), (2, "rs7", "1")]
    assert {r["fecha_copia"] for r in rows} == {dt.datetime(2024, 3, 4, 5)}


def test_weekly_replay_counts_on_built_tables(spark, folder):
    got = {r["delivery"]: tuple(r)[1:] for r in loads.weekly_replay(spark, folder).collect()}
    # After a: keys rs1, rs2, (NULL,S1,POS), zz, rs7 -> 5 final rows; RAW 3 + 2 = 5 rows.
    assert got == {"drop/2024/03/04/a.csv": ("SUCCESS", 2, 5, 0),
                   "drop/2024/03/11/b.csv": ("ERROR", 0, 0, 0)}


def test_streamed_latest_rows_on_built_tables(spark, folder):
    got = {r["id"]: (r["pos"], r["fecha_copia"]) for r in streams.stream_latest_per_key(spark, folder).collect()}
    assert got == {"rs1": (50, dt.datetime(2024, 3, 4, 5)), "rs7": (1, dt.datetime(2024, 3, 4, 5))}
    gate = {r["delivery"]: r["reason"] for r in streams.stream_delivery_gate(spark, folder).collect()}
    assert gate == {"drop/2024/03/04/a.csv": None, "drop/2024/03/11/b.csv": "key"}


def test_delivery_counts_on_built_tables(spark, folder):
    got = {r["delivery"]: tuple(r)[1:] for r in staging.delivery_row_counts(spark, folder).collect()}
    assert got["drop/2024/03/04/a.csv"] == (2, 2, 0, 0)
