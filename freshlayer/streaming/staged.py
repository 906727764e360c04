"""Structured Streaming over staged deliveries and landed files.

Every stream here is a file stream (each new Parquet file of a table is picked up
once) driven with ``foreachBatch``: the work per micro-batch is ordinary batch
Spark -- gates are aggregates per delivery, dedup is a window -- which a streaming
plan cannot express directly (``row_number`` and aggregate-then-join are refused
on a stream).  Keys never expire, so no watermark applies; the state is a table.

Exactly-once: each micro-batch writes only its own ``batch=<id>`` partition with
dynamic partition overwrite (or its own snapshot version), and the query's
checkpoint records which batches committed.  A batch redelivered after a crash
rewrites the same partition, so a restart never adds a row twice.

A delivery may arrive in parts.  Each part makes the whole delivery so far be judged
again, and readers take of each delivery the results of the last batch that held it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlayer.functions.text import delivery_day
from freshlayer.operators import quality
from freshlayer.operators.dedup import latest_per_key
from freshlayer.operators.typing import with_typed_columns
from freshlayer.sources.layers import FileSystem
from freshlayer.spec import KEY, RAW_COLUMNS, RAW_SCHEMA, STAGED_SCHEMA, TYPED_RAW_SCHEMA, VARIANT_CALLS

LOAD_HOUR = quality.LOAD_HOUR
_NAME = T.StructType([T.StructField("delivery", T.StringType())])
_VERDICT = T.StructType(_NAME.fields + [
    T.StructField("rows", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


def kept_batches(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch handler so the batch is read from the source once, however
    many actions the handler runs on it."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def run_available(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append"
) -> None:
    """Process everything the stream has now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(kept_batches(handler))
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch=<batch_id>`` of ``path``, replacing only it."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batches of ``path`` (an empty frame before the first one)."""
    if not FileSystem(spark).exists(path):
        return spark.createDataFrame([], schema + ", batch bigint")
    return spark.read.schema(schema + ", batch bigint").parquet(path)


# The streamed state orders a key's rows by delivery: names begin with the date, so they
# sort as load times do, also where a delivery still to come shifts those.
_BY_DELIVERY = replace(
    VARIANT_CALLS, columns=tuple("delivery" if c == "fecha_copia" else c for c in RAW_COLUMNS), version="delivery"
)


class StagedStream:
    """Gates, stamps and routes staged deliveries arriving as a stream.

    Outputs under ``out``: ``arrived`` rows and ``deliveries`` (names, per batch),
    ``verdicts``, ``accepted`` and ``quarantine`` rows, ``raw`` (rows appended,
    load-gated), and ``state/version-<batch>`` (newest row per key so far).
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    # --------------------------------------------------------------- pieces
    def arrived(self, batch_id: int) -> DataFrame:
        return self._read("arrived", STAGED_SCHEMA).where(F.col("batch") <= batch_id).drop("batch")

    def whole_deliveries(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, bool]:
        """All rows so far of the deliveries in ``batch``, missing values nulled, and
        whether an earlier batch held a part of one of them."""
        normalized = quality.normalize_tokens(batch).select(*STAGED_SCHEMA.names)
        here = normalized.select("delivery").distinct()
        write_batch(here, self.path("deliveries"), batch_id)
        write_batch(normalized, self.path("arrived"), batch_id)
        earlier = self._read("deliveries", _NAME).where(F.col("batch") < batch_id)
        if earlier.join(here, "delivery", "left_semi").isEmpty():
            return normalized, False
        return self.arrived(batch_id).join(here, "delivery", "left_semi"), True

    def verdicts(self, normalized: DataFrame, numbers: bool) -> DataFrame:
        """Per delivery: rows, verdict and reason; ``numbers=False`` applies only the
        load gate (rows present, no NULL key part), as a RAW load does."""
        v = quality.delivery_verdicts(normalized)
        if not numbers:
            v = v.withColumn("reason", F.when(F.col("reason") == "key", F.col("reason")))
            v = v.withColumn("accepted", F.col("reason").isNull())
        return v

    def accepted_rows(self, normalized: DataFrame, numbers: bool) -> DataFrame:
        ok = self.verdicts(normalized, numbers).where("accepted").select("delivery")
        return normalized.join(ok, "delivery", "left_semi")

    # -------------------------------------------------------------- handlers
    def append_raw(self, batch: DataFrame, batch_id: int) -> None:
        """Append every load-gated delivery's rows with delivery and line, stamped with
        05:00 UTC on the delivery's date."""
        rows = self.accepted_rows(self.whole_deliveries(batch, batch_id)[0], numbers=False)
        start = F.unix_seconds(F.to_timestamp(delivery_day("delivery"))) + LOAD_HOUR * 3600
        stamped = rows.withColumn("fecha_copia", F.timestamp_seconds(start))
        write_batch(stamped.select("delivery", "line_no", *RAW_COLUMNS), self.path("raw"), batch_id)

    def gate(self, batch: DataFrame, batch_id: int) -> None:
        """Verdict per delivery (key, then number); route rows to accepted or quarantine."""
        normalized = self.whole_deliveries(batch, batch_id)[0]
        verdicts = self.verdicts(normalized, numbers=True)
        write_batch(verdicts, self.path("verdicts"), batch_id)
        routed = normalized.join(verdicts.select("delivery", "accepted", "reason"), "delivery")
        write_batch(routed.where("accepted").drop("accepted", "reason"), self.path("accepted"), batch_id)
        write_batch(routed.where(~F.col("accepted")).drop("accepted"), self.path("quarantine"), batch_id)

    def latest(self, batch: DataFrame, batch_id: int) -> None:
        """Fold the batch's accepted rows into the newest-row-per-key state.

        Where a delivery goes on that an earlier batch began, its verdict may turn, so
        the state is built from all rows again."""
        normalized, goes_on = self.whole_deliveries(batch, batch_id)
        rows = self.accepted_rows(self.arrived(batch_id) if goes_on else normalized, numbers=True)
        typed = with_typed_columns(rows.select(*_BY_DELIVERY.columns))
        previous = None if goes_on else self._state(before=batch_id)
        state = latest_per_key(typed if previous is None else previous.unionByName(typed), _BY_DELIVERY)
        state.write.mode("overwrite").parquet(self.path(f"state/version-{batch_id:012d}"))

    # ---------------------------------------------------------------- reads
    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        return read_batches(self.spark, self.path(name), columns)

    def _results(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` with, of each delivery, the rows of the last batch that held it."""
        last = self._read("deliveries", _NAME).groupBy("delivery").agg(F.max("batch").alias("batch"))
        return self._read(name, schema).join(last, ["delivery", "batch"], "left_semi").select(*schema.names)

    def _state(self, before: int | None = None) -> DataFrame | None:
        """The newest committed state version (older than ``before`` when given)."""
        fs = FileSystem(self.spark)
        names = [n for n in fs.children(self.path("state")) if n.startswith("version-")
                 and fs.exists(f"{self.path('state')}/{n}/_SUCCESS")]
        if before is not None:
            names = [n for n in names if int(n.split("-")[1]) < before]
        return self.spark.read.parquet(f"{self.path('state')}/{names[-1]}") if names else None

    def state(self) -> DataFrame:
        """The newest row per key over all accepted deliveries, at their load times."""
        state = self._state()
        if state is None:
            return self.spark.createDataFrame([], TYPED_RAW_SCHEMA)
        times = quality.delivery_load_times(self._read("deliveries", _NAME))
        return state.join(times, "delivery").select(*RAW_COLUMNS)

    def raw(self) -> DataFrame:
        return self._results("raw", T.StructType(STAGED_SCHEMA.fields[:2] + RAW_SCHEMA.fields))

    def verdict_table(self) -> DataFrame:
        return self._results("verdicts", _VERDICT)

    def accepted(self) -> DataFrame:
        return self._results("accepted", STAGED_SCHEMA)


def rows_per_day(accepted: DataFrame) -> DataFrame:
    """Per delivery day of accepted rows: rows, deliveries and exact distinct keys."""
    return accepted.withColumn("day", delivery_day("delivery")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("delivery").alias("deliveries"),
        F.count_distinct(F.struct(*[F.col(k) for k in KEY])).alias("distinct_keys"),
    )
