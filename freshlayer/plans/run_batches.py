"""Many deliveries as successive pipeline runs, merged into the layers in one go.

Runs one after another would each merge all keys and write both snapshots again.  What
they leave behind can be told without that:

* A bad number in RAW fails its own run and every later one, so the runs that succeed are
  those before the first bad number.
* The newest row of each key after the last of them is the newest over all rows so far, and
  carries the last one's lineage, as every run restamps all keys of the history.
* Keys with a NULL part match nothing, so each successful run adds a copy of them.  These
  copies are the product of rows and runs; the store keeps them as one row and its runs.
* FINAL then has a row for each key of the former state and of RAW so far.  So a run's
  counters follow from the first run that brought each key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.functions.keys import any_null
from freshlayer.operators.dedup import latest_per_key
from freshlayer.operators.quality import has_number_failure
from freshlayer.operators.typing import number_failures, with_typed_columns
from freshlayer.operators.upsert import keyed_upsert
from freshlayer.plans.folder_loads import admit, gate_message, log_runs
from freshlayer.sources.layers import Copies, LayerStore, run_name, run_of_load
from freshlayer.spec import INT_COLUMNS, VARIANT_CALLS

NUMBER_MESSAGE = "number check failed: the history holds a bad number"
KEY = list(VARIANT_CALLS.key)


@dataclass
class _Before:
    """RAW and the state as they were before the batch."""

    newest: DataFrame | None  # newest row of each key of the runs in `covered`
    covered: set[str]
    waiting: set[str]  # other loads that are in RAW but in no merge yet
    state: DataFrame
    copies: Copies | None  # further copies of rows of the state


def _before(store: LayerStore, batch: str, own: set[str]) -> _Before:
    newest, covered = store.dedup_index(before_run=batch) or (None, set())
    loads = store.raw_runs()
    if not covered <= loads:  # a covered run was loaded again: fold the history anew
        newest, covered = None, set()
    waiting = {n for n in loads - covered if run_of_load(n) not in own}
    return _Before(newest, covered, waiting, *store.state(before_run=batch))


def run_in_order(store: LayerStore, files: DataFrame, batch: str) -> None:
    """Run landed ``files`` as pipeline runs, in order of modification time, then path.

    A file's path is its run id and its modification time its run time.  The layers and the
    run log end up as after that many runs of :class:`~freshlayer.plans.pipeline.Pipeline`,
    but the current state and FINAL are written once.  ``batch`` names the attempt: run again
    after a failure, the same batch starts from the state that it did not write itself and
    replaces what it had appended.  Every write that fails is raised, the log's included.
    """
    report, loaded = admit(store, files, F.col("modification_time"))
    place = F.row_number().over(Window.orderBy("run_time", "path")) - 1  # a row for each file of the batch
    bad = loaded.where(has_number_failure()).select("path").distinct().withColumn("bad", F.lit(True))
    runs = report.join(bad, "path", "left").withColumn("place", place)
    placed = runs.select("place", "path", "rows_loaded", (F.col("failure").isNull()).alias("accepted"), F.coalesce("bad", F.lit(False)).alias("bad")).orderBy("place").collect()

    accepted = [r for r in placed if r.accepted]
    before = _before(store, batch, {run_name(r.path) for r in accepted})
    first_bad = next((r.place for r in accepted if r.bad), len(placed))
    if before.waiting and any(number_failures(store.raw_of_runs(before.waiting)).values()):
        first_bad = -1
    good = [r for r in accepted if r.place < first_bad]
    if good:
        _merge(store, before, [r.path for r in good], batch)

    counters = {}
    if good:
        totals = accumulate(_new_keys(store, before, loaded, good))
        rows = store.raw().count() - sum(r.rows_loaded for r in accepted)
        for run, total in zip(good, totals):
            rows += run.rows_loaded
            counters[run.place] = (run.place, total, rows - total)
    counted = store.spark.createDataFrame(list(counters.values()), "place int, final_rows bigint, removed bigint")
    error = F.when(F.col("failure").isNotNull(), gate_message(F.col("failure"))).when(F.col("final_rows").isNull(), NUMBER_MESSAGE)
    log_runs(store, runs.join(counted, "place", "left").withColumn("error", error).fillna(0, ["final_rows", "removed"]))


def _merge(store: LayerStore, before: _Before, good: list[str], batch: str) -> None:
    """Merge the loads of the successful runs, publish the current state and FINAL."""
    names = {run_name(p) for p in good}
    new = before.waiting | {n for n in store.raw_runs() - before.covered if run_of_load(n) in names}
    rows = with_typed_columns(store.raw_of_runs(new))
    rows = rows if before.newest is None else before.newest.unionByName(rows)
    newest = store.replace_dedup(latest_per_key(rows), before.covered | new, batch)

    source = newest.withColumns({"ingestion_id": F.lit(good[-1]), "source_file": F.lit(good[-1])})
    merged = keyed_upsert(before.state, source, VARIANT_CALLS, check_unique=False)
    copies = before.copies
    if len(good) > 1:
        runs = store.spark.createDataFrame([(batch, r) for r in good[:-1]], "batch string, run string")
        copies = Copies(newest.where(any_null(KEY)).withColumn("batch", F.lit(batch)), runs).plus(copies)
    store.replace("int", merged, batch, copies)
    store.replace("final", latest_per_key(store.contenders().select(*INT_COLUMNS), VARIANT_CALLS), batch)


def _new_keys(store: LayerStore, before: _Before, loaded: DataFrame, good: list) -> list[int]:
    """How many keys each successful run is the first to bring, the former ones with the first."""
    order = store.spark.createDataFrame([(r.path, i) for i, r in enumerate(good)], "path string, i int")
    known = before.state.select(*KEY).unionByName(store.raw_of_runs(before.waiting).select(*KEY))
    if before.newest is not None:
        known = known.unionByName(before.newest.select(*KEY))
    first = known.withColumn("i", F.lit(0)).unionByName(loaded.join(order, "path").select(*KEY, "i")).groupBy(*KEY).agg(F.min("i").alias("i"))
    counts = {r.i: r["count"] for r in first.groupBy("i").count().collect()}
    return [counts.get(i, 0) for i in range(len(good))]
