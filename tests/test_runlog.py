"""Run-log reports on a small log built by hand (made-up runs), slot edges included."""

from __future__ import annotations

import datetime as dt

from freshlayer.operators import runlog
from freshlayer.spec import LOG_SCHEMA

UTC = dt.timezone.utc


def log_rows(spark, rows):
    """Made-up audit rows: (fecha_proceso, ingestion_id, status, ruta)."""
    full = [(t, rid, 1, 2, 3, ruta, "f.csv", status, None if status == "SUCCESS" else "boom")
            for t, rid, status, ruta in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def monday(y, m, d, h=5, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=UTC)


ROWS = [
    (monday(2024, 1, 1, 4, 59), "early", "SUCCESS", "x/raw/a.csv"),   # before the first slot
    (monday(2024, 1, 8), "on-slot", "SUCCESS", "x/raw/b.csv"),        # exactly at a slot
    (monday(2024, 1, 15, 4, 59), "late", "ERROR", "x/N/A"),           # last minute of that week
    (monday(2024, 1, 22, 5, 0), "next", "ERROR", "x/raw/c.csv"),
    (monday(2024, 1, 22, 5, 0), "next", "ERROR", "x/raw/c.csv"),      # logged twice
    (monday(2024, 2, 5, 9), "last", "SUCCESS", "x/raw/d.csv"),
]


def brute_missed(rows):
    times = [r[0] for r in rows]
    lo, hi = min(times), max(times)
    slot = dt.datetime(lo.year, lo.month, lo.day, 5, tzinfo=UTC) - dt.timedelta(days=lo.weekday())
    if slot < lo:
        slot += dt.timedelta(days=7)
    distinct = set(rows)
    out = []
    while slot <= hi:
        week = [r for r in distinct if slot <= r[0] < slot + dt.timedelta(days=7)]
        if not any(r[2] == "SUCCESS" for r in week):
            out.append((slot.replace(tzinfo=None), len(week)))
        slot += dt.timedelta(days=7)
    return out


def test_missed_weekly_runs_matches_brute_force(spark):
    got = sorted((r["slot"], r["attempts"]) for r in runlog.missed_weekly_runs(log_rows(spark, ROWS)).collect())
    assert got == brute_missed(ROWS)
    # The run at 04:59 precedes the first slot, so that slot's week is empty.
    assert got == [(dt.datetime(2024, 1, 1, 5), 0), (dt.datetime(2024, 1, 15, 5), 0),
                   (dt.datetime(2024, 1, 22, 5), 1), (dt.datetime(2024, 1, 29, 5), 0)]


def test_failed_runs_once_each_with_archive_flag(spark):
    got = sorted((r["ingestion_id"], r["archived"]) for r in runlog.failed_runs(log_rows(spark, ROWS)).collect())
    assert got == [("late", False), ("next", True)]


def test_status_summary_per_iso_week(spark):
    got = {r["week"]: (r["runs"], r["successes"], r["errors"], r["rows_loaded"], r["last_final"])
           for r in runlog.run_status_summary(log_rows(spark, ROWS)).collect()}
    # ISO weeks start on Monday 00:00, so Monday 04:59 already belongs to the new week.
    assert got == {
        dt.date(2024, 1, 1): (1, 1, 0, 1, 2),
        dt.date(2024, 1, 8): (1, 1, 0, 1, 2),
        dt.date(2024, 1, 15): (1, 0, 1, 0, None),
        dt.date(2024, 1, 22): (1, 0, 1, 0, None),
        dt.date(2024, 2, 5): (1, 1, 0, 1, 2),
    }
