"""Many files merged in one go leave the layers as successive runs do."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import delivery, row
from freshlayer.plans.pipeline import Pipeline
from freshlayer.plans.run_batches import run_in_order
from freshlayer.sources.layers import LayerStore
from freshlayer.spec import INT_SCHEMA, LANDED_SCHEMA, RAW_SCHEMA
from freshlayer.streaming.ingest import LandingIngest

T0 = dt.datetime(2024, 1, 15, 5, tzinfo=dt.timezone.utc)


def raw_row(**values):
    base = dict(zip(RAW_SCHEMA.names, ["chr1", "5", "old", "A", "G", "1", "PASS", "i", "GT", "S1", "0/1", "lab", T0 - dt.timedelta(days=9), "POS"]))
    return tuple({**base, **values}[c] for c in RAW_SCHEMA.names)


def layers(spark, root):
    """A history and a state with NULL keys, and keys that only one of them has."""
    raw = spark.createDataFrame([raw_row(), raw_row(id=None), raw_row(id=None, pos="6"), raw_row(muestra=None, fecha_copia=None)], RAW_SCHEMA)
    state = [(*raw_row(id=i, pos=7), "earlier", "earlier.csv") for i in ("old", "only here", None)]
    int_base = spark.createDataFrame([tuple(float(v) if n == "qual" else v for n, v in zip(INT_SCHEMA.names, r)) for r in state], INT_SCHEMA)
    return LayerStore(spark, root, raw_base=raw, int_base=int_base)


def landed(spark, contents):
    """Files made up for the test, two of them landed at the same instant."""
    times = [T0 + dt.timedelta(days=max(i - 1, 0)) for i in range(len(contents))]
    rows = [(f"landing/{i}.csv", t, len(c), bytearray(c.encode())) for i, (t, c) in enumerate(zip(times, contents))]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


GOOD = [
    delivery(row(id="a"), row(id="b"), row(id="b", pos="9")),
    delivery(row(id="old", qual="7"), row(id="a", pos="3")),
    delivery(row(id="")),
    "",
    delivery(row(id="c"), row(id="only here")),
]
BAD = [delivery(row(id="d", pos="1.5")), delivery(row(id="e")), delivery(row(id=""))]


def result(store):
    logs = sorted(((*r[:-1], (r.error or "")[:8]) for r in store.logs().collect()), key=str)
    return logs, *(sorted(map(str, t.collect())) for t in (store.raw(), store.current(), store.final()))


@pytest.mark.parametrize("batches", [[GOOD], [GOOD + BAD], [GOOD, BAD + GOOD[:1]]])
def test_equals_successive_runs(spark, scratch, batches):
    together, apart = layers(spark, f"{scratch}/together"), layers(spark, f"{scratch}/apart")
    files = landed(spark, [c for b in batches for c in b]).withColumn("n", F.regexp_extract("path", r"\d+", 0).cast("int"))
    pipeline, at = Pipeline(apart), 0
    for i, batch in enumerate(batches):
        run_in_order(together, files.where(F.col("n").between(at, at + len(batch) - 1)).drop("n"), f"batch {i}")
        at += len(batch)
    for r in files.select("path", F.date_format("modification_time", "yyyy-MM-dd HH:mm:ss").alias("t")).orderBy("modification_time", "path").collect():
        pipeline.run_delivery(files.drop("n").where(F.col("path") == r.path), r.path, r.t)
    assert result(together) == result(apart)


def test_copies_of_a_row_take_no_room_for_each_run(spark, scratch):
    """The state shows a copy of each incomplete key for every run, but stores them once."""
    stored, shown = [], []
    for n in (2, 6):
        store = layers(spark, f"{scratch}/{n}")
        run_in_order(store, landed(spark, [delivery(row(id="a"))] * n), "batch")
        incomplete = F.col("id").isNull() | F.col("muestra").isNull()
        files = spark.read.option("recursiveFileLookup", True)
        tables = [t for t in ("int", "copies") if store.fs.exists(store.path(t))]
        parts = [files.schema("id string, muestra string, chrom string").parquet(store.path(t)) for t in tables]
        stored.append(sum(p.where(incomplete & F.col("chrom").isNotNull()).count() for p in parts))
        shown.append(store.current().where(incomplete).count())
    assert stored == [5, 5]  # two rows of the history, each with its copies, and one of the state
    assert shown == [5, 13]


def test_a_history_with_a_bad_number_takes_no_run(spark, scratch):
    store = LayerStore(spark, scratch, raw_base=spark.createDataFrame([raw_row(pos="x")], RAW_SCHEMA))
    run_in_order(store, landed(spark, GOOD[:3]), "batch")
    assert [(r.status, r.filas_raw, (r.error or "")[:10]) for r in store.logs().orderBy("archivo").collect()] == [
        ("ERROR", 3, "number che"), ("ERROR", 2, "number che"), ("ERROR", 0, "gate key: ")]
    assert store.current().count() == 0 and store.raw().count() == 6


@pytest.mark.parametrize("step", ["append_log", "replace", "replace_dedup"])
def test_a_failed_write_is_made_up_for(spark, scratch, step):
    """The batch fails before or after the write itself, and is delivered again."""
    files = landed(spark, GOOD)
    store, whole = layers(spark, f"{scratch}/one"), layers(spark, f"{scratch}/two")
    ingest, write = LandingIngest(store, f"{scratch}/checkpoint"), getattr(store, step)
    for late in (False, True):
        def broken(*args):
            if late:
                write(*args)
            raise OSError("no space left")

        setattr(store, step, broken)
        if not (late and step == "append_log"):  # a log that was written is complete
            with pytest.raises(OSError):
                ingest.handle(files, 0)
    setattr(store, step, write)
    ingest.handle(files, 0)
    ingest.handle(files, 0)
    LandingIngest(whole, f"{scratch}/other").handle(files, 0)
    assert result(store) == result(whole)
    assert store.logs().count() == len(GOOD)
