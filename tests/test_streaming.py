"""Streams drain to the same result as batch runs and survive restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import BATCH_1_CSV, BATCH_2_CSV, delivery, row
from freshlayer.plans.pipeline import Pipeline
from freshlayer.sources import tables
from freshlayer.sources.layers import LayerStore
from freshlayer.spec import LANDED_SCHEMA, STAGED_COLUMNS, STAGED_SCHEMA
from freshlayer.streaming.ingest import LandingIngest
from freshlayer.streaming.staged import StagedStream, rows_per_day, run_available


def staged_row(delivery_name, line, id="rs1", muestra="S1", resultado="POS", pos="10", qual="1"):
    """One made-up staged line."""
    values = {
        "delivery": delivery_name, "line_no": line, "chrom": "chr1", "pos": pos, "id": id,
        "ref": "A", "alt": "G", "qual": qual, "filter": "PASS", "info": "DP=1", "format": "GT",
        "muestra": muestra, "valor": "0/1", "origen": "lab", "resultado": resultado,
        "fecha_copia": None,
    }
    return tuple(values[c] for c in STAGED_COLUMNS)


D1 = "drop/2024/01/01/d1.csv"
D2 = "drop/2024/01/08/d2.csv"
D3 = "drop/2024/01/15/d3.csv"
PART_1 = [staged_row(D1, 1), staged_row(D1, 2, id="rs2"), staged_row(D1, 3, id="rs2"),
          staged_row(D2, 1, id="NA")]
PART_2 = [staged_row(D3, 1, qual="abc"), staged_row(D3, 2, id="rs3", pos="7")]


def add_part(spark, table_dir, rows):
    spark.createDataFrame(rows, STAGED_SCHEMA).coalesce(1).write.mode("append").parquet(table_dir)


@pytest.fixture()
def staged_folder(spark, scratch):
    folder = f"{scratch}/tables"
    add_part(spark, f"{folder}/staged_rows.parquet", PART_1)
    return folder


def drain(spark, folder, out, handler_name):
    proc = StagedStream(spark, out)
    run_available(tables.stream_table(spark, folder, "staged_rows"), getattr(proc, handler_name),
                  f"{out}/checkpoint")
    return proc


def test_raw_append_is_exactly_once_across_restarts(spark, scratch, staged_folder):
    out = f"{scratch}/out"
    proc = drain(spark, staged_folder, out, "append_raw")
    first = sorted((r["delivery"], r["line_no"]) for r in proc.raw().collect())
    assert first == [(D1, 1), (D1, 2), (D1, 3)]
    drain(spark, staged_folder, out, "append_raw")
    assert proc.raw().count() == 3
    add_part(spark, f"{staged_folder}/staged_rows.parquet", PART_2)
    drain(spark, staged_folder, out, "append_raw")
    rows = {(r["delivery"], r["line_no"]): r["fecha_copia"] for r in proc.raw().collect()}
    assert len(rows) == 5
    assert rows[(D1, 1)] == dt.datetime(2024, 1, 1, 5, 0, 0)
    assert rows[(D3, 1)] == dt.datetime(2024, 1, 15, 5, 0, 0)


def test_redelivered_batch_adds_nothing(spark, scratch):
    proc = StagedStream(spark, f"{scratch}/out")
    batch = spark.createDataFrame(PART_1, STAGED_SCHEMA)
    proc.append_raw(batch, 0)
    proc.append_raw(batch, 0)
    assert proc.raw().count() == 3


def test_gate_verdicts_and_days(spark, scratch, staged_folder):
    add_part(spark, f"{staged_folder}/staged_rows.parquet", PART_2)
    out = f"{scratch}/out"
    proc = drain(spark, staged_folder, out, "gate")
    verdicts = {r["delivery"]: (r["rows"], r["accepted"], r["reason"]) for r in proc.verdict_table().collect()}
    assert verdicts == {D1: (3, True, None), D2: (1, False, "key"), D3: (2, False, "number")}
    drain(spark, staged_folder, out, "gate")
    assert proc.verdict_table().count() == 3
    days = [tuple(r) for r in rows_per_day(proc.accepted()).collect()]
    assert days == [(dt.date(2024, 1, 1), 3, 1, 2)]


def test_latest_per_key_state_matches_batch(spark, scratch, staged_folder):
    out = f"{scratch}/out"
    proc = drain(spark, staged_folder, out, "latest")
    add_part(spark, f"{staged_folder}/staged_rows.parquet",
             [staged_row("drop/2024/01/20/d4.csv", 1, pos="99")])
    drain(spark, staged_folder, out, "latest")
    state = {(r["id"], r["pos"]) for r in proc.state().collect()}
    assert state == {("rs1", 99), ("rs2", 10)}


def test_a_delivery_in_two_parts_is_judged_as_one(spark, scratch, staged_folder):
    """Its second part has no key: the rows of the first must go too."""
    table, out = f"{staged_folder}/staged_rows.parquet", f"{scratch}/out"
    handlers = ("append_raw", "gate", "latest")
    first = [drain(spark, staged_folder, f"{out}-{h}", h) for h in handlers]
    assert (first[0].raw().count(), first[2].state().count()) == (3, 2)
    add_part(spark, table, [staged_row(D1, 4, id="NA"), staged_row("drop/2024/01/20/d4.csv", 1, pos="99")])
    raw, gate, latest = [drain(spark, staged_folder, f"{out}-{h}", h) for h in handlers]
    assert [r["delivery"] for r in raw.raw().collect()] == ["drop/2024/01/20/d4.csv"]
    assert {r["delivery"]: (r["rows"], r["reason"]) for r in gate.verdict_table().collect()} == {
        D1: (4, "key"), D2: (1, "key"), "drop/2024/01/20/d4.csv": (1, None)}
    assert gate.accepted().count() == 1
    assert [(r["pos"], r["fecha_copia"]) for r in latest.state().collect()] == [
        (99, dt.datetime(2024, 1, 20, 5, 0, 2))]


def landed_part(spark, table_dir, files, when):
    rows = [(p, when + dt.timedelta(minutes=i), len(c.encode()), bytearray(c.encode()))
            for i, (p, c) in enumerate(files.items())]
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(table_dir)


def test_incremental_ingest_equals_sequential_runs_and_restarts(spark, scratch):
    folder = f"{scratch}/tables"
    table = f"{folder}/landed_files.parquet"
    t0 = dt.datetime(2024, 1, 15, 5, tzinfo=dt.timezone.utc)
    landed_part(spark, table, {"landing/2024/01/15/b1.csv": BATCH_1_CSV,
                               "landing/2024/01/15/bad.csv": delivery(row(id=""))}, t0)
    ingest = LandingIngest(LayerStore(spark, f"{scratch}/ingest"), f"{scratch}/ingest/checkpoint")
    ingest.drain(tables.stream_table(spark, folder, "landed_files"))
    landed_part(spark, table, {"landing/2024/01/22/b2.csv": BATCH_2_CSV}, t0 + dt.timedelta(days=7))
    ingest.drain(tables.stream_table(spark, folder, "landed_files"))
    ingest.drain(tables.stream_table(spark, folder, "landed_files"))
    got = sorted(tuple(r) for r in ingest.final().drop("ingestion_id", "source_file").collect())

    store = LayerStore(spark, f"{scratch}/sequential")
    pipe = Pipeline(store)
    all_files = spark.read.schema(LANDED_SCHEMA).parquet(table).orderBy("modification_time", "path")
    for r in all_files.select("path", F.date_format("modification_time", "yyyy-MM-dd HH:mm:ss").alias("t")).collect():
        pipe.run_delivery(all_files.where(F.col("path") == r["path"]), r["path"], r["t"])
    want = sorted(tuple(r) for r in store.final().drop("ingestion_id", "source_file").collect())
    assert got == want
    assert ingest.store.raw().count() == 6
    assert ingest.store.logs().count() == 3
    assert ingest.store.archive().count() == 3


def test_ingest_after_a_crash_mid_batch_adds_no_rows(spark, scratch):
    folder = f"{scratch}/tables"
    table = f"{folder}/landed_files.parquet"
    t0 = dt.datetime(2024, 1, 15, 5, tzinfo=dt.timezone.utc)
    landed_part(spark, table, {"landing/2024/01/15/b1.csv": BATCH_1_CSV,
                               "landing/2024/01/22/b2.csv": BATCH_2_CSV}, t0)
    store = LayerStore(spark, f"{scratch}/ingest")
    files = spark.read.schema(LANDED_SCHEMA).parquet(table)
    # The first file's run went through but the batch never committed.
    Pipeline(store).run_delivery(files.where("path = 'landing/2024/01/15/b1.csv'"),
                                 "landing/2024/01/15/b1.csv", "2024-01-15 05:00:00")
    ingest = LandingIngest(store, f"{scratch}/ingest/checkpoint")
    ingest.drain(tables.stream_table(spark, folder, "landed_files"))
    assert store.raw().count() == 6
    assert store.logs().count() == 2


def test_ingest_streams_a_landing_folder(spark, scratch):
    root = f"{scratch}/drop"
    folder = f"{root}/landing/2024/01/15"
    os.makedirs(folder)
    with open(f"{folder}/b1.csv", "w") as f:
        f.write(BATCH_1_CSV)
    ingest = LandingIngest(LayerStore(spark, f"{scratch}/ingest"), f"{scratch}/ingest/checkpoint")
    ingest.drain(tables.landed_from_folder(spark, root, stream=True))
    with open(f"{folder}/b2.csv", "w") as f:
        f.write(BATCH_2_CSV)
    ingest.drain(tables.landed_from_folder(spark, root, stream=True))
    assert ingest.store.raw().count() == 6
    assert {r["ingestion_id"] for r in ingest.store.logs().collect()} == {
        "landing/2024/01/15/b1.csv", "landing/2024/01/15/b2.csv"}
    assert ingest.final().count() == 5
