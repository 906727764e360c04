"""Counters of loads against exact counts, on keys made up for the test."""

from __future__ import annotations

import datetime as dt

from freshlayer.operators.counters import LoadCounters

MONDAY = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
SCHEMA = "id string, muestra string, resultado string, fecha_copia timestamp"


def test_periods_follow_from_the_summaries(spark, scratch):
    loads = {week: [(f"k{i % 9000}", None if i % 3 else "", "POS") for i in range(week * 700, week * 700 + 3000)] for week in range(60) if week % 4}
    counters = LoadCounters(spark, f"{scratch}/counters")
    weeks = sorted(loads, reverse=True)  # the order of arrival does not matter
    for part in (weeks[:20], weeks[20:], weeks[20:]):  # the last one is added twice
        rows = [(*k, MONDAY + dt.timedelta(weeks=w)) for w in part for k in loads[w]] + [("lost", "S", "POS", None)]
        counters.add(spark.createDataFrame(rows, SCHEMA), str(part[0]))
    found = counters.by_week().orderBy("week").collect()
    assert [r.week for r in found] == [MONDAY.date() + dt.timedelta(weeks=w) for w in range(1, 60)]
    for week, r in enumerate(found, 1):
        keys = lambda first: len({k for w in range(max(first, 0), week + 1) for k in loads.get(w, [])})
        assert (r.loads, r.rows) == (week in loads, len(loads.get(week, [])))
        assert r.total_rows == sum(len(loads.get(w, [])) for w in range(week + 1))
        for estimate, exact in ((r["keys"], keys(week)), (r.year_keys, keys(week - 51)), (r.total_keys, keys(0))):
            assert abs(estimate - exact) <= max(2, 0.03 * exact)


def test_null_parts_are_values_of_their_own(spark, scratch):
    rows = [(a, b, "x", MONDAY) for a in ("v", None, "") for b in ("v", None, "")] * 2
    counters = LoadCounters(spark, f"{scratch}/counters")
    assert counters.by_week().count() == 0
    counters.add(spark.createDataFrame(rows, SCHEMA), "one")
    assert [tuple(r)[1:] for r in counters.by_week().collect()] == [(1, 18, 18, 9, 9, 9)]
