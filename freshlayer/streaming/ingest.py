"""Incremental pickup of landed delivery files, each run once through the pipeline.

The stream lists landed files (``path, modification_time, length, content``, as
Spark's ``binaryFile`` source gives them).  The files of a micro-batch are pipeline runs
in order of modification time, then path; a file's path is its run id and its modification
time its run time.  They are merged together (see :mod:`freshlayer.plans.run_batches`).

Restarts: the query's checkpoint skips committed batches.  A batch notes its files before it
begins.  If it fails at any point, the failed log write included, Spark delivers it again,
and it runs as a whole from the state it did not write itself, replacing its own rows -- so
no row is added twice and no file goes unlogged.  Files that another batch has logged are
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.operators.dedup import latest_per_key
from freshlayer.plans.run_batches import run_in_order
from freshlayer.session import ensure_utc
from freshlayer.sources import tables
from freshlayer.sources.layers import LayerStore, run_name, run_tag
from freshlayer.spec import INT_COLUMNS, VARIANT_CALLS
from freshlayer.streaming.staged import run_available

LANDING_PREFIX = "landing/"


class LandingIngest:
    """Streams landed files into a :class:`LayerStore`.

    The stream may be a table of landed files or
    :func:`freshlayer.sources.tables.landed_from_folder` with ``stream=True``; only
    paths under ``prefix`` are deliveries (``None`` takes every file).
    """

    def __init__(self, store: LayerStore, checkpoint: str, prefix: str | None = LANDING_PREFIX):
        ensure_utc(store.spark)
        self.store = store
        self.checkpoint = checkpoint
        self.prefix = prefix

    @classmethod
    def on_tables(cls, spark: SparkSession, folder: str, root: str) -> "LandingIngest":
        """An ingest whose initial RAW, INT and LOGS are the tables of ``folder``."""
        store = LayerStore(
            spark, root,
            raw_base=tables.raw_history(spark, folder),
            int_base=tables.current_state(spark, folder),
            log_base=tables.run_log(spark, folder),
        )
        return cls(store, f"{root}/checkpoint")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        files = batch if self.prefix is None else batch.where(F.col("path").startswith(self.prefix))
        name, todo = self._todo(files, batch_id)
        if not todo.isEmpty():
            run_in_order(self.store, files.join(todo, "path", "left_semi"), name)

    def _todo(self, files: DataFrame, batch_id: int) -> tuple[str, DataFrame]:
        """The batch's name and the paths it has to run, noted at its first attempt."""
        store, spark = self.store, self.store.spark
        held = files.agg(F.count("*"), F.sum(F.xxhash64("path").cast("decimal(38,0)"))).first()
        name = f"batch {batch_id} of {held[0]} files {held[1]}"
        done = spark.createDataFrame([(r,) for r in store.logged_runs()], "run string")
        note = store.path("batches") + f"/{run_tag(name)}"
        if not store.fs.exists(f"{note}/_SUCCESS"):
            new = files.select("path", run_name(F.col("path")).alias("run")).join(done, "run", "left_anti")
            new.select("path").write.mode("overwrite").parquet(note)
        todo = spark.read.schema("path string").parquet(note)
        unlogged = todo.join(done, run_name(todo.path) == done.run, "left_anti")
        return name, todo if not unlogged.isEmpty() else unlogged  # the log is written last and at once

    def drain(self, stream: DataFrame) -> None:
        """Process every file the stream has now, then stop."""
        run_available(stream, self.handle, self.checkpoint)

    def final(self) -> DataFrame:
        """FINAL of the last INT: the state the last successful run left."""
        return latest_per_key(self.store.contenders().select(*INT_COLUMNS), VARIANT_CALLS)
