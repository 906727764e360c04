"""Load many landed files at once: archive, gate, append and log every one of them.

Every file is a run of its own, named by its path, but all files go through each step
together: ten thousand small files cost the same few Spark jobs as one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlayer.operators import quality
from freshlayer.plans.pipeline import BIND_NAMES, DEFAULT_ARCHIVE_PREFIX, GATE_MESSAGES, at
from freshlayer.sources.archive import archive_key, archive_rows
from freshlayer.sources.csv_files import PARSED_SCHEMA, parse_landed
from freshlayer.sources.layers import LayerStore
from freshlayer.sources.tables import landed_from_folder
from freshlayer.spec import LOG_COLUMNS, STATUS_ERROR, STATUS_SUCCESS

REPORT = "path string, run_time timestamp, length bigint, failure string, rows_loaded bigint"


def admit(store: LayerStore, files: DataFrame, run_time: Column) -> tuple[DataFrame, DataFrame]:
    """Archive ``files``, gate them and append the accepted ones to RAW, loaded at ``run_time``.

    Returns a report with a row for each file (``path``, ``run_time``, ``length``, the first
    failing gate as ``failure``, and ``rows_loaded``) and the rows appended, with their path.
    The bytes are archived before any gate, so a rejected file is kept as well.  Admitting a
    file again replaces its archived copy and its rows.
    """
    store.append_archive(archive_rows(files, run_time, F.col("path")), F.col("path"))
    scratch = store.path("landing_staging") + f"/{uuid.uuid4().hex}"
    parse_landed(files, BIND_NAMES).write.parquet(f"{scratch}/parsed")  # each file is parsed once
    parsed = store.spark.read.schema(PARSED_SCHEMA).parquet(f"{scratch}/parsed")

    facts = files.select("path", run_time.alias("run_time"), F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("length"))
    rows = F.when(F.col("passed"), F.col("data_rows")).otherwise(0).alias("rows_loaded")
    quality.gate_report(parsed).join(facts, "path").select("path", "run_time", "length", "failure", rows).write.parquet(f"{scratch}/report")
    report = store.spark.read.schema(REPORT).parquet(f"{scratch}/report")

    accepted = report.where("failure is null").select("path", "run_time")
    loaded = quality.as_raw_rows(quality.scan_records(parsed).join(accepted, "path"), F.col("run_time"), "path")
    store.append_raw(loaded, F.col("path"))
    return report, loaded


def gate_message(failure: Column) -> Column:
    """The error text that the run log has for a failing gate."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in GATE_MESSAGES.items() for x in pair]), failure)


def log_runs(store: LayerStore, report: DataFrame, archive_prefix: str = DEFAULT_ARCHIVE_PREFIX) -> None:
    """Append an audit row for each row of ``report``, which has ``final_rows``, ``removed``
    and ``error`` too.  Unlike the log of a single run, a failed write is raised."""
    log = report.select(
        F.date_trunc("second", "run_time").alias("fecha_proceso"),
        F.col("path").alias("ingestion_id"),
        F.col("rows_loaded").alias("filas_raw"),
        F.col("final_rows").cast("bigint").alias("total_filas_tabla_unificado"),
        F.col("removed").cast("bigint").alias("filas_duplicadas_removidas"),
        F.concat(F.lit(archive_prefix), archive_key(F.col("run_time"), F.col("path"))).alias("ruta_gcs"),
        F.col("path").alias("archivo"),
        F.when(F.col("error").isNull(), STATUS_SUCCESS).otherwise(STATUS_ERROR).alias("status"),
        "error",
    )
    store.append_log(log.select(*LOG_COLUMNS), F.col("ingestion_id"))


def load_files(store: LayerStore, files: DataFrame, run_time) -> DataFrame:
    """Run every landed file up to RAW; returns ``path, length, failure, rows_loaded``.

    Each file gets a row in the run log, also if it was rejected or had no byte.  The merge
    into the current state is left to the next pipeline run, which folds in whatever RAW
    holds by then; until it has run, the log counts no final rows.
    """
    report, _ = admit(store, files, at(run_time))
    log_runs(store, report.withColumns({"final_rows": F.lit(0), "removed": F.lit(0), "error": gate_message(F.col("failure"))}))
    return report.select("path", "length", "failure", "rows_loaded")


def load_folder(store: LayerStore, folder: str, run_time) -> DataFrame:
    """``load_files`` for every file in ``folder`` and the folders below it."""
    return load_files(store, landed_from_folder(store.spark, folder), run_time)
