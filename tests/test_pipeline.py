"""End-to-end runs: a backfill and two deliveries, then the failure and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import BATCH_1_CSV, BATCH_2_CSV, HEADER, delivery, landed, row
from freshlayer.operators import reports
from freshlayer.plans.pipeline import Pipeline
from freshlayer.sources.layers import LayerStore

RUN1 = "2024-01-15 05:00:00"
RUN2 = "2024-01-22 05:00:00"


def run_file(spark, pipe, name, content, run_id, run_time):
    file = landed(spark, {f"landing/2024/01/15/{name}": content})
    return pipe.run_delivery(file, run_id, run_time)


def final_rows(store):
    cols = ["id", "muestra", "resultado", "pos", "qual", "info", "fecha_copia", "ingestion_id"]
    return sorted(tuple(r) for r in store.final().select(*cols).collect())


@pytest.mark.parametrize("bad", ["pos=abc", "pos=1.0", "qual=."])
def test_bad_number_blocks_this_and_later_runs(spark, scratch, bad):
    store = LayerStore(spark, scratch)
    pipe = Pipeline(store)
    assert run_file(spark, pipe, "batch_1.csv", BATCH_1_CSV, "run-1", RUN1).status == "OK"
    col, value = bad.split("=")
    text = delivery(row(pos=value) if col == "pos" else row(qual=value))
    r = run_file(spark, pipe, "bad.csv", text, "run-2", RUN2)
    assert (r.status, r.raw_rows, r.final_rows, r.row_removed) == ("ERROR", 1, 0, 0)
    assert store.raw().count() == 5
    assert store.current().count() == 3
    later = run_file(spark, pipe, "batch_2.csv", BATCH_2_CSV, "run-3", "2024-01-29 05:00:00")
    assert later.status == "ERROR"
    log = {r["ingestion_id"]: (r["status"], r["filas_raw"], r["total_filas_tabla_unificado"])
           for r in store.logs().collect()}
    assert log["run-2"] == ("ERROR", 1, 0)


@pytest.mark.parametrize("key", ["", "NA", "null"])
def test_missing_key_rejects_the_batch_but_archives_it(spark, scratch, key):
    store = LayerStore(spark, scratch)
    pipe = Pipeline(store)
    r = run_file(spark, pipe, "nokey.csv", delivery(row(), row(id=key)), "run-1", RUN1)
    assert r.status == "ERROR" and "key" in r.error
    assert store.raw().count() == 0
    assert store.archive().count() == 1
    assert [x["status"] for x in store.logs().collect()] == ["ERROR"]


def test_blank_key_and_case_are_kept_as_given(spark, scratch):
    store = LayerStore(spark, scratch)
    pipe = Pipeline(store)
    r = run_file(spark, pipe, "keys.csv", delivery(row(id=" "), row(id="rs1"), row(id="RS1")),
                 "run-1", RUN1)
    assert r.status == "OK" and r.final_rows == 3
    assert {x["id"] for x in store.final().collect()} == {" ", "rs1", "RS1"}


def test_missing_columns_are_rejected(spark, scratch):
    store = LayerStore(spark, scratch)
    pipe = Pipeline(store)
    header = "chrom,pos,id,ref,filter,info,format,muestra,valor,origen,resultado\n"
    record = "chr9,900,rs9,A,PASS,DP=1,GT,S9,0/1,lab_t,POS\n"
    r = run_file(spark, pipe, "cols.csv", header + record, "run-1", RUN1)
    assert r.status == "ERROR" and "columns" in r.error


def test_extra_column_is_rejected(spark, scratch):
    store = LayerStore(spark, scratch)
    pipe = Pipeline(store)
    header = "chrom,pos,id,ref,alt,qual,filter,info,format,muestra,valor,origen,resultado,foo\n"
    r = run_file(spark, pipe, "foo.csv", header + row() + ",x\n", "run-1", RUN1)
    assert r.status == "ERROR" and "columns" in r.error


def test_supplied_load_time_is_overwritten(spark, scratch):
    store = LayerStore(spark, scratch)
    pipe = Pipeline(store)
    header = HEADER.strip() + ",fecha_copia\n"
    r = run_file(spark, pipe, "fc.csv", header + row() + ",1999-01-01 00:00:00\n", "run-1", RUN1)
    assert r.status == "OK"
    assert [x["fecha_copia"] for x in store.raw().collect()] == [dt.datetime(2024, 1, 15, 5)]


@pytest.mark.parametrize("content", ["", HEADER])
def test_no_rows_is_rejected(spark, scratch, content):
    store = LayerStore(spark, scratch)
    pipe = Pipeline(store)
    r = run_file(spark, pipe, "empty.csv", content, "run-1", RUN1)
    assert (r.status, r.raw_rows, r.final_rows, r.row_removed) == ("ERROR", 0, 0, 0)
    assert "empty" in r.error


def test_failed_log_write_does_not_fail_the_run(spark, scratch):
    store = LayerStore(spark, scratch)
    with open(store.path("logs"), "w") as blocker:
        blocker.write("not a folder")
    r = run_file(spark, Pipeline(store), "batch_1.csv", BATCH_1_CSV, "run-1", RUN1)
    assert r.status == "OK"


def test_concatenated_key_collides(spark):
    rows = [("1", "23", "x"), ("12", "3", "x"), (None, "3", "x")]
    df = spark.createDataFrame(rows, "id string, muestra string, resultado string")
    got = reports.key_collision_check(df).first()
    assert (got["total_records"], got["unique_keys"], got["unique_keys_exact"], got["collisions"]) == (3, 1, 3, 2)


def test_a_repeated_run_replaces_its_own_rows(spark, scratch):
    """Running the same run id twice (as after a crash) leaves one copy of its rows."""
    store = LayerStore(spark, scratch)
    pipe = Pipeline(store)
    first = run_file(spark, pipe, "batch_1.csv", BATCH_1_CSV, "run-1", RUN1)
    again = run_file(spark, pipe, "batch_1.csv", BATCH_1_CSV, "run-1", RUN1)
    assert store.raw().count() == 4
    assert store.logs().count() == 1
    assert (first.final_rows, again.final_rows) == (3, 3)
