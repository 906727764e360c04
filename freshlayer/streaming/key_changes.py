"""A feed of the keys that each delivery added or changed, with their new row.

Two streams work one after the other.  The first gates deliveries and writes an event for
each delivery and key: the row that the delivery ends up with for it.  The second keeps, in
Spark's state store, which deliveries had each key, with a digest of their rows.  A
micro-batch touches and returns only the keys it brings; the state of all others stays
where it is, and rows themselves are never part of it.

Deliveries count in the order of their names, whichever arrives first: a late one is put in
its place, and the changes of its keys are told anew.  The newest telling of a key holds.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlayer.functions.text import delivery_day
from freshlayer.operators.dedup import latest_per_key
from freshlayer.operators.quality import LOAD_HOUR
from freshlayer.operators.typing import with_typed_columns
from freshlayer.sources.layers import FileSystem
from freshlayer.spec import KEY, RAW_COLUMNS, TYPED_RAW_SCHEMA, VARIANT_CALLS
from freshlayer.streaming.staged import StagedStream, read_batches, run_available, write_batch

_ROW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_RAW_SCHEMA.fields)
EVENT = f"delivery string, stands boolean, digest string, {_ROW}"
_KEY = ", ".join(f"{k} string" for k in KEY)
CHANGES = f"{_KEY}, changes array<struct<delivery: string, change: string, source: bigint>>"
_PER_DELIVERY = replace(VARIANT_CALLS, key=("delivery", *KEY))
# The state before the first delivery counts as one whose name comes before all others.
FORMER = ""


class KeyChanges:
    """The feed under folder ``out``, with everything it needs to go on after a stop."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")
        self.staged = StagedStream(spark, f"{self.out}/gate")

    def start_from(self, state: DataFrame) -> None:
        """Take ``state`` (typed rows, one for each key) as what stands before the first delivery."""
        if not FileSystem(self.spark).exists(f"{self.out}/events/batch=-1/_SUCCESS"):
            events = _events(state.withColumns({"delivery": F.lit(FORMER), "stands": F.lit(True)}))
            events.write.mode("overwrite").parquet(f"{self.out}/events/batch=-1")

    def gate(self, batch: DataFrame, batch_id: int) -> None:
        """Judge each delivery as a whole and write its row for each of its keys.

        Rejected deliveries go to quarantine with the reason.  Where a delivery that had been
        accepted in part is rejected now, its events take those rows back."""
        self.staged.gate(batch, batch_id)
        whole = self.staged.arrived(batch_id).join(batch.select("delivery").distinct(), "delivery", "left_semi")
        verdicts = self.staged.verdicts(whole, numbers=True).select("delivery", F.col("accepted").alias("stands"))
        time = F.timestamp_seconds(F.unix_seconds(F.to_timestamp(delivery_day("delivery"))) + LOAD_HOUR * 3600)
        rows = with_typed_columns(whole.withColumn("fecha_copia", time)).join(verdicts, "delivery")
        write_batch(_events(latest_per_key(rows, _PER_DELIVERY)), f"{self.out}/events", batch_id)

    def follow(self, known: DataFrame, batch_id: int) -> None:
        """Tell what each delivery did to the keys whose deliveries in ``known`` have grown."""
        entry = known.select(*KEY, F.explode("deliveries").alias("e")).select(*KEY, "e.*")
        newest = Window.partitionBy(*KEY, "delivery").orderBy(F.desc("batch"))
        entry = entry.withColumn("n", F.row_number().over(newest)).where("n = 1")
        before = Window.partitionBy(*KEY).orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
        standing = F.max(F.when(F.col("stands"), F.struct("fecha_copia", "delivery", "digest"))).over(before)
        entry = entry.withColumn("standing", standing)
        replaces = F.coalesce(F.col("standing.fecha_copia") <= F.col("fecha_copia"), F.col("standing.fecha_copia").isNull())
        change = F.when(F.col("standing").isNull(), "inserted").when(F.col("standing.digest") != F.col("digest"), "updated")
        told = F.when(F.col("stands") & replaces & (F.col("delivery") != FORMER) & change.isNotNull(), F.struct("delivery", change.alias("change"), F.col("batch").alias("source")))
        write_batch(entry.groupBy(*KEY).agg(F.collect_list(told).alias("changes")), f"{self.out}/changes", batch_id)

    def drain(self, stream: DataFrame) -> None:
        """Take in every delivery that ``stream`` has now, then stop."""
        run_available(stream, self.gate, f"{self.out}/gate-checkpoint")
        events = self.spark.readStream.schema(f"{EVENT}, batch bigint").parquet(f"{self.out}/events")
        entry = F.struct("delivery", "batch", "stands", "fecha_copia", "digest")
        known = events.groupBy(*KEY).agg(F.collect_set(entry).alias("deliveries"))
        run_available(known, self.follow, f"{self.out}/feed-checkpoint", mode="update")

    def changes(self) -> DataFrame:
        """``delivery, change`` and the new row for each key that a delivery inserted or updated."""
        told = read_batches(self.spark, f"{self.out}/changes", CHANGES)
        last = F.max_by("changes", "batch").alias("changes")
        told = told.groupBy(*KEY).agg(last).select(*[F.col(k).alias(f"_{k}") for k in KEY], F.explode("changes").alias("c"))
        events = read_batches(self.spark, f"{self.out}/events", EVENT).where(F.col("delivery") != FORMER)
        same = [events.batch == F.col("c.source"), events.delivery == F.col("c.delivery"), *[events[k].eqNullSafe(F.col(f"_{k}")) for k in KEY]]
        return events.join(told, same).select(events.delivery, "c.change", *[events[c] for c in RAW_COLUMNS])


def _events(rows: DataFrame) -> DataFrame:
    """``rows`` with a digest of all that a change of their key can consist in."""
    values = F.to_json(F.struct(*[c for c in RAW_COLUMNS if c != "fecha_copia"]))  # leaves out NULLs, names the rest
    return rows.select("delivery", "stands", F.sha2(values, 256).alias("digest"), *RAW_COLUMNS)
