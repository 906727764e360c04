"""Named streaming jobs: each drains its stream (``availableNow``) and returns its result.

Every job keeps its checkpoint and output under a fresh folder of the cluster's
shared folder; the processors in :mod:`freshlayer.streaming.staged` and
:mod:`freshlayer.streaming.ingest` take explicit folders, so a stopped stream
restarts from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.plans.history import latest_typed
from freshlayer.session import ensure_utc, fresh_dir
from freshlayer.sources import tables
from freshlayer.sources.layers import LayerStore
from freshlayer.streaming.ingest import LandingIngest
from freshlayer.streaming.key_changes import KeyChanges
from freshlayer.streaming.staged import StagedStream, rows_per_day, run_available


def _staged_stream(spark: SparkSession, folder: str, purpose: str):
    spark = ensure_utc(spark)
    out = fresh_dir(spark, purpose)
    return StagedStream(spark, out), tables.stream_table(spark, folder, "staged_rows"), out


def stream_raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended to RAW by streaming the staged deliveries through the load gate."""
    proc, stream, out = _staged_stream(spark, folder, "stream-raw")
    run_available(stream, proc.append_raw, f"{out}/checkpoint")
    return proc.raw()


def stream_delivery_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per streamed delivery; rejected rows go to a quarantine table."""
    proc, stream, out = _staged_stream(spark, folder, "stream-gate")
    run_available(stream, proc.gate, f"{out}/checkpoint")
    return proc.verdict_table()


def stream_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted streamed rows per delivery day, with deliveries and distinct keys."""
    proc, stream, out = _staged_stream(spark, folder, "stream-days")
    run_available(stream, proc.gate, f"{out}/checkpoint")
    return rows_per_day(proc.accepted())


def stream_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row per key over the accepted streamed deliveries."""
    proc, stream, out = _staged_stream(spark, folder, "stream-latest")
    run_available(stream, proc.latest, f"{out}/checkpoint")
    return proc.state()


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """FINAL after streaming every landed delivery through the full pipeline once."""
    spark = ensure_utc(spark)
    ingest = LandingIngest.on_tables(spark, folder, fresh_dir(spark, "ingest"))
    ingest.drain(tables.stream_table(spark, folder, "landed_files"))
    return ingest.final()


def stream_ingest_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows of streaming every inbox delivery through the full pipeline once.

    ``error`` names the gate that rejected the file, or is ``number`` where the history
    held a bad number."""
    spark = ensure_utc(spark)
    root = fresh_dir(spark, "ingest-log")
    LandingIngest.on_tables(spark, folder, root).drain(tables.stream_table(spark, folder, "inbox_files"))
    gate = F.regexp_extract("error", r"^gate (\w+)", 1)
    error = F.when(gate == "", "number").otherwise(gate)
    return LayerStore(spark, root).logs().withColumn("error", F.when(F.col("error").isNotNull(), error))


def stream_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each weekly delivery inserted or updated, starting from the history's newest rows."""
    spark = ensure_utc(spark)
    feed = KeyChanges(spark, fresh_dir(spark, "key-changes"))
    feed.start_from(latest_typed(tables.raw_history(spark, folder)))
    feed.drain(tables.stream_table(spark, folder, "weekly_rows"))
    return feed.changes()
