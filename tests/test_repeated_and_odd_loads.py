"""Loads that repeat, change or fail, and files that are hard to read; all rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freshlayer.plans.pipeline import Pipeline
from freshlayer.sources.csv_files import parse_file
from freshlayer.sources.layers import LayerStore
from freshlayer.streaming.ingest import LandingIngest

COLUMNS = "chrom,pos,id,ref,alt,qual,filter,info,format,muestra,valor,origen"


def landed(spark, path: str, body: str):
    rows = [(path, body.encode())]
    return spark.createDataFrame(rows, "path string, content binary").select(
        "path", F.lit("2025-01-06 05:00:00").cast("timestamp").alias("modification_time"), F.octet_length("content").cast("long").alias("length"), "content"
    )


def delivery(spark, path: str, key: str, pos: str = "5"):
    return landed(spark, path, f"{COLUMNS},resultado\n7,{pos},{key},A,C,60,PASS,i,f,S1,v,lab,POS\n")


def history(spark, key: str, day: str):
    return landed(spark, "history/a.csv", f"{COLUMNS},fecha_copia,resultado\n7,5,{key},A,C,60,PASS,i,f,S1,v,lab,{day} 00:00:00,POS\n")


def keys(df) -> set[str]:
    return {r.id for r in df.select("id").collect()}


def test_reused_run_id_reaches_final_and_the_number_check(spark, scratch):
    store = LayerStore(spark, scratch)
    pipeline = Pipeline(store)
    for run, key in (("r1", "rs1"), ("r2", "rs2"), ("r1", "rs3")):
        assert pipeline.run_delivery(delivery(spark, f"landing/{key}.csv", key), run, "2025-01-06 05:00:00").status == "OK"
    assert keys(store.final()) >= {"rs2", "rs3"}
    assert pipeline.run_delivery(delivery(spark, "landing/c.csv", "rs4", pos="x"), "r2", "2025-01-06 05:00:00").status == "ERROR"


def test_a_failed_write_is_tried_again_and_a_long_path_is_kept(spark, scratch, monkeypatch):
    ingest, path = LandingIngest(LayerStore(spark, scratch), f"{scratch}/checkpoint"), "landing/" + "x" * 300 + ".csv"
    batch = delivery(spark, path, "rs1")

    def broken(*args):
        raise OSError("no space")

    with monkeypatch.context() as patch:
        patch.setattr(ingest.store, "replace", broken)
        with pytest.raises(OSError):
            ingest.handle(batch, 0)
    assert ingest.store.logs().count() == 0
    for _ in range(2):
        ingest.handle(batch, 0)
    assert ingest.store.raw().count() == ingest.store.archive().count() == 1
    assert [(r.ingestion_id, r.status) for r in ingest.store.logs().collect()] == [(path, "SUCCESS")]


def test_files_that_are_hard_to_read():
    read = lambda content: list(parse_file("p", content, ["a", "b"]))
    long = b"z" * 200_000
    assert [r["bound"] for r in read(b"a,b\r\n1\r2,3\r\n" + long + b",4")[1:]] == [["1\r2", "3"], [long.decode(), "4"]]
    unclosed = read(b'a,b\n"1,2\n' + long)
    assert (unclosed[0]["data_rows"], unclosed[0]["short_records"]) == (1, 1)
    blank = read(b"\n\xff,b\n1,2\n")[0]
    assert (blank["header"], blank["valid_utf8"]) == (None, False)
    assert read(b"a,b\n\xff,2\n")[0]["header"] == ["a", "b"]
