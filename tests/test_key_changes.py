"""The feed of changed keys against deliveries applied one by one, in any order of arrival."""

from __future__ import annotations

import datetime as dt

from freshlayer.sources import tables
from freshlayer.spec import RAW_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA, TYPED_RAW_SCHEMA
from freshlayer.streaming.key_changes import KeyChanges
from freshlayer.streaming.staged import StagedStream

BASE = dict(chrom="chr1", pos="10", id="a", ref="A", alt="G", qual="1", filter="PASS", info="i", format="GT", muestra="S", valor="0/1", origen="lab", resultado="POS")


def line(day: int, no: int, **values):
    """One made-up staged line of the delivery of a day in January 2025."""
    row = {**BASE, "fecha_copia": None, "delivery": f"drop/2025/01/{day:02}/x.csv", "line_no": no, **values}
    return tuple(row[c] for c in STAGED_COLUMNS)


def former(**values):
    row = {**BASE, "pos": 10, "qual": 1.0, "fecha_copia": dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc), **values}
    return tuple(row[c] for c in RAW_COLUMNS)


def arrive(spark, folder, out, rows):
    spark.createDataFrame(rows, STAGED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/staged_rows.parquet")
    feed = KeyChanges(spark, out)
    feed.start_from(spark.createDataFrame([former(), former(id="z", fecha_copia=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)), former(id=None)], TYPED_RAW_SCHEMA))
    feed.drain(tables.stream_table(spark, folder, "staged_rows"))
    return feed


def told(feed):
    return sorted((int(r.delivery[13:15]), r.change, r.id, r.pos) for r in feed.changes().collect())


def test_changes_follow_the_order_of_names(spark, scratch):
    folder, out = f"{scratch}/tables", f"{scratch}/feed"
    feed = arrive(spark, folder, out, [
        line(20, 1), line(20, 2, id="b"), line(20, 3, id="b", pos="30"), line(20, 4, id="z", pos="5"),
        line(21, 1, id="b", pos="30"), line(21, 2, id="c"),
    ])
    first = [(20, "inserted", "b", 30), (21, "inserted", "c", 10)]  # sent again: a; the standing z is newer
    assert told(feed) == first
    assert told(arrive(spark, folder, out, [line(22, 1, id="NA"), line(23, 1, id="b", qual="x")])) == first
    assert {(r.delivery[13:15], r.reason) for r in StagedStream(spark, f"{out}/gate").verdict_table().collect() if not r.accepted} == {("22", "key"), ("23", "number")}

    # A late delivery takes its place: what came after it is told anew.
    late = told(arrive(spark, folder, out, [line(10, 1, pos="7"), line(10, 2, id="c"), line(10, 3, id="b", pos="4")]))
    assert late == [(10, "inserted", "b", 4), (10, "inserted", "c", 10), (10, "updated", "a", 7), (20, "updated", "a", 10), (20, "updated", "b", 30)]

    # The rest of a delivery turns up and has a bad key, so all of it is taken back.
    rest = told(arrive(spark, folder, out, [line(20, 9, id="")]))
    assert rest == [(10, "inserted", "b", 4), (10, "inserted", "c", 10), (10, "updated", "a", 7), (21, "updated", "b", 30)]


def test_a_batch_tells_its_own_keys_only_and_once(spark, scratch):
    folder, out = f"{scratch}/tables", f"{scratch}/feed"
    arrive(spark, folder, out, [line(6, i, id=f"k{i}") for i in range(20)])
    second = [line(7, 1, id="k3", pos="11"), line(7, 2, id="new")]
    feed = arrive(spark, folder, out, second)
    written = spark.read.parquet(f"{out}/changes")
    last = written.agg({"batch": "max"}).first()[0]
    assert {r.id for r in written.where(written.batch == last).collect()} == {"k3", "new"}
    before = told(feed)
    feed.gate(spark.createDataFrame(second, STAGED_SCHEMA), 1)  # the same batch delivered again
    assert told(arrive(spark, folder, out, [line(1, 1)])) == before and len(before) == 22
