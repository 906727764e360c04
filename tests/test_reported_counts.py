"""Loads tell in the log how many rows they brought; jobs over odd histories."""

from __future__ import annotations

import datetime as dt
import glob
import logging
from freshlayer.plans import history, repairs
from freshlayer.session import shared_dir
from freshlayer.spec import RAW_SCHEMA

ROW = dict(chrom="chr1", pos="5", id="a", ref="A", alt="G", qual="1", filter="PASS", info="i", format="GT", muestra="S", valor="0/1", origen="lab", resultado="POS")


def write_history(spark, folder, *rows):
    """A raw history made up for the test: ``(changes to ROW, load time)``."""
    full = [tuple({**ROW, **change, "fecha_copia": time}[c] for c in RAW_SCHEMA.names) for change, time in rows]
    spark.createDataFrame(full, RAW_SCHEMA).write.parquet(f"{folder}/raw_history.parquet")


def test_a_later_bad_number_leaves_an_earlier_state_alone(spark, scratch):
    early, late = dt.datetime(2020, 6, 2, tzinfo=dt.timezone.utc), dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    write_history(spark, scratch, ({}, early), ({"pos": "many"}, late), ({"id": "b"}, None))
    assert [(r.id, r.pos) for r in history.state_as_of(spark, scratch).collect()] == [("a", 5)]


def test_without_any_load_a_rollback_takes_nothing(spark, scratch):
    write_history(spark, scratch, ({}, None), ({"id": "b"}, None))
    before = {p for p in _rollbacks(spark)}
    assert repairs.load_rollback(spark, scratch).count() == 0
    (made,) = set(_rollbacks(spark)) - before
    assert spark.read.parquet(f"{made}/raw").count() == 2


def _rollbacks(spark):
    return glob.glob(f"{shared_dir(spark)}/freshlayer/rollback-*")
