"""The load pipeline: archive, gate, append to RAW, merge INT, publish FINAL, log the run.

:class:`Pipeline` drives one :class:`~freshlayer.sources.layers.LayerStore`.  The
merge is defined over the whole history -- a backfilled row reaches INT on the
next run, and a bad number anywhere in RAW blocks every run until it is fixed --
but it does not rescan the history: the store keeps the newest typed row per key
together with the RAW runs it covers, and each run folds in only what is new.

Run id and run time are arguments, so a run is reproducible, and a repeated run
replaces its own RAW, LOGS and archive partitions instead of adding to them.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freshlayer.operators import quality
from freshlayer.operators.dedup import latest_per_key
from freshlayer.operators.typing import BadNumberError, assert_numbers, with_typed_columns
from freshlayer.operators.upsert import keyed_upsert
from freshlayer.session import ensure_utc
from freshlayer.sources import archive as archiving
from freshlayer.sources.csv_files import parse_landed
from freshlayer.sources.layers import LayerStore
from freshlayer.spec import INT_COLUMNS, LOG_COLUMNS, SOURCE_COLUMNS, STATUS_ERROR, STATUS_SUCCESS, VARIANT_CALLS

_log = logging.getLogger(__name__)

BIND_NAMES = list(SOURCE_COLUMNS) + ["fecha_copia"]
# Location prefix written before the archive key in the run log's ``ruta_gcs``.
DEFAULT_ARCHIVE_PREFIX = "archive://"

# Error text of a rejected delivery, per gate.
GATE_MESSAGES = {
    "utf8": "gate utf8: file is not valid UTF-8",
    "dialect": "gate dialect: repeated header name or wrong field count",
    "columns": "gate columns: missing or unexpected columns",
    "empty": "gate empty: no data rows",
    "key": "gate key: key column has empty or null values",
}

RESULT_SCHEMA = (
    "status string, ingestion_id string, raw_rows bigint, final_rows bigint, "
    "row_removed bigint, error string"
)


class GateError(ValueError):
    """A delivery rejected by a gate; ``gate`` names it."""

    def __init__(self, gate: str, detail: str | None = None):
        self.gate = gate
        super().__init__(detail or GATE_MESSAGES.get(gate, f"gate {gate}"))


def utc_text(t) -> str:
    """A run time as UTC text that Spark casts to a timestamp (naive input is UTC)."""
    if isinstance(t, datetime):
        if t.tzinfo is not None:
            t = t.astimezone(timezone.utc).replace(tzinfo=None)
        return t.isoformat(sep=" ")
    return str(t)


def at(t):
    """A run time as a Spark timestamp literal."""
    return F.lit(utc_text(t)).cast("timestamp")


def archive_key_of(run_time, run_id: str) -> str:
    """``raw/YYYY/MM/DD/<run id>.csv`` for the run time's UTC date."""
    day = utc_text(run_time)[:10].replace("-", "/")
    return f"raw/{day}/{run_id}.csv"


@dataclass
class RunResult:
    """What one run reports back: ``status`` is ``OK`` or ``ERROR``."""

    status: str
    ingestion_id: str
    raw_rows: int = 0
    final_rows: int = 0
    row_removed: int = 0
    error: str | None = None
    duration_seconds: float = 0.0

    def as_row(self) -> tuple:
        return (self.status, self.ingestion_id, self.raw_rows, self.final_rows,
                self.row_removed, self.error)


def results_frame(spark: SparkSession, results: list[RunResult], timed: bool = False) -> DataFrame:
    """Run results as rows; ``timed`` adds each run's wall-clock ``duration_seconds``."""
    if timed:
        rows = [r.as_row() + (r.duration_seconds,) for r in results]
        return spark.createDataFrame(rows, RESULT_SCHEMA + ", duration_seconds double")
    return spark.createDataFrame([r.as_row() for r in results], RESULT_SCHEMA)


def log_row(spark: SparkSession, run_id: str, run_time, raw_rows: int, final_rows: int,
            removed: int, input_file: str, archive_prefix: str, archive_key: str | None,
            status: str, error: str | None) -> DataFrame:
    """The one-row audit record of a run, typed as the run log.

    ``fecha_proceso`` is the run time cut to whole seconds; ``ruta_gcs`` is the
    archive prefix plus key, NULL when the run failed before archiving.
    """
    route = None if archive_key is None else archive_prefix + archive_key
    values = {
        "fecha_proceso": F.date_trunc("second", at(run_time)),
        "ingestion_id": F.lit(run_id),
        "filas_raw": F.lit(raw_rows).cast("bigint"),
        "total_filas_tabla_unificado": F.lit(final_rows).cast("bigint"),
        "filas_duplicadas_removidas": F.lit(removed).cast("bigint"),
        "ruta_gcs": F.lit(route).cast("string"),
        "archivo": F.lit(input_file).cast("string"),
        "status": F.lit(status),
        "error": F.lit(error).cast("string"),
    }
    return spark.range(1).select(*[values[c].alias(c) for c in LOG_COLUMNS])


class Pipeline:
    """Runs deliveries against the layers of one store."""

    def __init__(self, store: LayerStore, archive_prefix: str = DEFAULT_ARCHIVE_PREFIX):
        self.store = store
        self.spark = ensure_utc(store.spark)
        self.archive_prefix = archive_prefix

    # ------------------------------------------------------------- RAW load
    def gate_staged(self, batch: DataFrame) -> tuple[DataFrame, int]:
        """Null the tokens, then reject an empty batch or one with a NULL key part.

        One aggregate computes the row count and every key column's NULL count;
        the gates are then checked in order: rows, ``id``, ``muestra``, ``resultado``.
        """
        normalized = quality.normalize_tokens(batch)
        row = normalized.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(k).isNull()).alias(k) for k in VARIANT_CALLS.key],
        ).first()
        if row["rows"] == 0:
            raise GateError("empty")
        for k in VARIANT_CALLS.key:
            if row[k]:
                raise GateError("key", f"gate key: key column {k} has empty or null values")
        return normalized, int(row["rows"])

    def load_raw(self, batch: DataFrame, run_id: str, run_time) -> int:
        """Gate a staged batch and append it to RAW stamped with ``run_time``."""
        normalized, rows = self.gate_staged(batch)
        self.store.append_raw(quality.as_raw_rows(normalized, at(run_time)), run_id)
        _log.info("%s: %d rows appended to RAW", run_id, rows)
        return rows

    # ------------------------------------------------------------ INT merge
    def fold_history(self, run_id: str) -> DataFrame:
        """The newest typed row per key of all RAW, maintained incrementally.

        The store keeps the deduplicated history together with the RAW runs it
        covers.  A run folds in only the RAW runs not covered yet (its own batch, a
        backfill landed since, or a batch whose merge failed), because the newest
        row of ``A + B`` is the newest row of ``newest(A) + B`` under a total order.
        Each run therefore reads the keys plus the new rows, not the whole history.
        The number check covers exactly those new rows: the covered ones passed it
        when they were folded, and a failed check folds nothing, so a bad number
        keeps failing every later run.  If a covered run has been loaded again since,
        the history is folded anew.
        """
        previous = self.store.dedup_index(before_run=run_id)
        rows, covered = previous if previous is not None else (None, set())
        runs = self.store.raw_runs()
        if not covered <= runs:  # a covered run was loaded anew: its old rows must go
            rows, covered = None, set()
        new_runs = runs - covered
        delta = self.store.raw_of_runs(new_runs)
        assert_numbers(delta)
        typed = with_typed_columns(delta)
        candidates = typed if rows is None else rows.unionByName(typed)
        return self.store.replace_dedup(latest_per_key(candidates), covered | new_runs, run_id)

    def build_intermediate(self, run_id: str, source_file: str) -> None:
        """Merge the newest typed row per key of all RAW into INT, restamping lineage.

        Fails with :class:`~freshlayer.operators.typing.BadNumberError` before
        writing anything if any RAW row not yet merged holds a bad number.  A
        repeated run starts from the INT it did not write.  The new INT is
        ``store.current()``.
        """
        source = self.fold_history(run_id).withColumns(
            {"ingestion_id": F.lit(run_id), "source_file": F.lit(source_file)}
        )
        state, copies = self.store.state(before_run=run_id)
        merged = keyed_upsert(state, source, VARIANT_CALLS, check_unique=False)
        self.store.replace("int", merged, run_id, copies)

    # ---------------------------------------------------------- FINAL build
    def build_final(self, run_id: str) -> tuple[int, int]:
        """Publish FINAL from INT; return its row count and RAW rows minus it.

        The FINAL count is observed while the snapshot is written, so it costs no
        second pass; the RAW count is answered from Parquet metadata.
        """
        final = latest_per_key(self.store.contenders().select(*INT_COLUMNS), VARIANT_CALLS)
        seen = Observation("final_rows")
        self.store.replace("final", final.observe(seen, F.count(F.lit(1)).alias("rows")), run_id)
        final_rows = int(seen.get["rows"])
        raw_rows = self.store.raw().count()
        _log.info("%s: FINAL has %d rows, RAW %d more", run_id, final_rows, raw_rows - final_rows)
        return final_rows, raw_rows - final_rows

    # ------------------------------------------------------------- run log
    def log_run(self, run_id: str, run_time, raw_rows: int, final_rows: int, removed: int,
                input_file: str, archive_key: str | None, status: str, error: str | None) -> bool:
        """Append the run's audit row; a failed write is swallowed (returns False)."""
        try:
            row = log_row(self.spark, run_id, run_time, raw_rows, final_rows, removed,
                          input_file, self.archive_prefix, archive_key, status, error)
            self.store.append_log(row, run_id)
            return True
        except Exception:
            return False

    # ------------------------------------------------------------ one file
    def run_delivery(self, file: DataFrame, run_id: str, run_time) -> RunResult:
        """Run one landed delivery file (``file`` holds its one row) end to end.

        The bytes are archived before any content gate, so a rejected file is
        still kept; a rejected file appends nothing.  A gate or a bad number ends the
        run with an ``ERROR`` result and log row carrying the counters reached so far;
        earlier steps are not undone.  Any other failure is raised and not logged, so
        the delivery can be run again.  The file is parsed once and the parse is kept
        for the gate and the append.
        """
        start = time.time()
        t = at(run_time)
        paths = [r["path"] for r in file.select("path").limit(2).collect()]
        if len(paths) != 1:
            raise ValueError(f"run_delivery takes exactly one file, got {len(paths)} or more")
        path = paths[0]
        raw_rows = 0
        key = archive_key_of(run_time, run_id)
        parsed = parse_landed(file, BIND_NAMES).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.store.append_archive(archiving.archive_rows(file, t, F.lit(run_id)), run_id)
            report = quality.gate_report(parsed).first()
            if report["failure"] is not None:
                raise GateError(report["failure"])
            raw_rows = int(report["data_rows"])
            self.store.append_raw(quality.as_raw_rows(quality.scan_records(parsed), t), run_id)
            self.build_intermediate(run_id, path)
            final_rows, removed = self.build_final(run_id)
        except (GateError, BadNumberError) as err:
            self.log_run(run_id, run_time, raw_rows, 0, 0, path, key, STATUS_ERROR, str(err))
            return RunResult("ERROR", run_id, raw_rows, 0, 0, str(err), round(time.time() - start, 2))
        finally:
            parsed.unpersist()
        self.log_run(run_id, run_time, raw_rows, final_rows, removed, path, key, STATUS_SUCCESS, None)
        return RunResult("OK", run_id, raw_rows, final_rows, removed, None, round(time.time() - start, 2))

    def run_staged(self, batch: DataFrame, run_id: str, run_time, source_file: str) -> RunResult:
        """Run one staged delivery (rows already read): load, merge, publish, log."""
        start = time.time()
        raw_rows = 0
        try:
            raw_rows = self.load_raw(batch, run_id, run_time)
            self.build_intermediate(run_id, source_file)
            final_rows, removed = self.build_final(run_id)
        except (GateError, BadNumberError) as err:
            self.log_run(run_id, run_time, raw_rows, 0, 0, source_file, None, STATUS_ERROR, str(err))
            return RunResult("ERROR", run_id, raw_rows, 0, 0, str(err), round(time.time() - start, 2))
        self.log_run(run_id, run_time, raw_rows, final_rows, removed, source_file, None,
                     STATUS_SUCCESS, None)
        return RunResult("OK", run_id, raw_rows, final_rows, removed, None, round(time.time() - start, 2))
