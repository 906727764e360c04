"""Reports over the run log (one audit row per run).

The log can hold a row twice (a retried insert); reports that count runs take
distinct rows, while ``recent_runs`` shows the log as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.spec import LOG_COLUMNS, MISSING_ARCHIVE_SUFFIX, STATUS_ERROR, STATUS_SUCCESS

# Scheduled runs: every Monday at this UTC hour.
SCHEDULE_HOUR = 5


def recent_runs(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows, newest first, without the two path columns."""
    rest = [c for c in LOG_COLUMNS if c not in ("fecha_proceso", "ingestion_id")]
    order = [F.col("fecha_proceso").desc_nulls_last(), F.col("ingestion_id").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in rest]
    shown = [c for c in LOG_COLUMNS if c not in ("ruta_gcs", "archivo")]
    return log.orderBy(*order).limit(n).select(*shown)


def run_status_summary(log: DataFrame) -> DataFrame:
    """Per ISO week (its Monday): runs, successes, errors, rows loaded, last final size."""
    ok = F.col("status") == STATUS_SUCCESS
    latest_ok = F.max(F.when(ok, F.struct("fecha_proceso", "total_filas_tabla_unificado")))
    return (
        log.distinct()
        .withColumn("week", F.date_trunc("week", "fecha_proceso").cast("date"))
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(ok).alias("successes"),
            F.count_if(F.col("status") == STATUS_ERROR).alias("errors"),
            F.coalesce(F.sum(F.when(ok, F.col("filas_raw"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
            latest_ok["total_filas_tabla_unificado"].alias("last_final"),
        )
    )


def failed_runs(log: DataFrame) -> DataFrame:
    """Distinct ERROR rows with their message, counters and whether they were archived."""
    return (
        log.where(F.col("status") == STATUS_ERROR)
        .distinct()
        .select(
            "fecha_proceso", "ingestion_id", "filas_raw", "error",
            (~F.coalesce(F.col("ruta_gcs").endswith(MISSING_ARCHIVE_SUFFIX), F.lit(True)))
            .alias("archived"),
        )
    )


def _slot_of(ts) -> F.Column:
    """Start of the scheduled week holding ``ts``: the latest Monday 05:00 UTC at or before it."""
    shifted = F.col(ts) - F.expr(f"INTERVAL {SCHEDULE_HOUR} HOURS")
    return F.date_trunc("week", shifted) + F.expr(f"INTERVAL {SCHEDULE_HOUR} HOURS")


def missed_weekly_runs(log: DataFrame) -> DataFrame:
    """Monday 05:00 UTC slots with no successful run in the week that follows.

    Each log row is assigned to the slot whose week holds it, so the check is one
    aggregate per slot and one equi-join against the list of slots; the slot list
    has one row per week of the logged period.
    """
    rows = log.distinct().withColumn("slot", _slot_of("fecha_proceso"))
    per_slot = rows.groupBy("slot").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == STATUS_SUCCESS).alias("successes"),
    )
    bounds = log.agg(F.min("fecha_proceso").alias("lo"), F.max("fecha_proceso").alias("hi"))
    lo_slot = _slot_of("lo")
    first = F.when(lo_slot < F.col("lo"), lo_slot + F.expr("INTERVAL 7 DAYS")).otherwise(lo_slot)
    last = _slot_of("hi")
    slots = bounds.where(F.col("lo").isNotNull() & (first <= last)).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("slot")
    )
    return (
        slots.join(per_slot, "slot", "left")
        .where(F.coalesce(F.col("successes"), F.lit(0)) == 0)
        .select("slot", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))
    )


def _numbered(log: DataFrame, counted) -> DataFrame:
    """Distinct runs (``error`` aside) with ``before``: how many runs earlier in the log
    meet ``counted``, and ``errors``: the error texts of a run's copies.

    Runs are counted within each day, and days are added up on one row per day, so no
    task holds the whole log.
    """
    facts = [c for c in LOG_COLUMNS if c != "error"]
    runs = log.groupBy(*facts).agg(F.collect_set("error").alias("errors")).withColumn("day", F.to_date("fecha_proceso"))
    hit = counted.cast("bigint")
    so_far = Window.partitionBy("day").orderBy(*facts).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("day").agg(F.sum(hit).alias("in_day")).select(
        F.col("day").alias("of_day"), F.coalesce(F.sum("in_day").over(earlier), F.lit(0)).alias("days_before")
    )
    return (
        runs.withColumn("in_day", F.coalesce(F.sum(hit).over(so_far), F.lit(0)))
        .join(days, F.col("day").eqNullSafe(F.col("of_day")))
        .withColumn("before", F.col("days_before") + F.col("in_day"))
        .drop("day", "of_day", "in_day", "days_before")
    )


def run_incidents(log: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs: its span, errors and the run that ended it.

    Failed runs with the same number of other runs before them form one series, and
    the next other run is the one with that very number.
    """
    runs = _numbered(log, F.col("status") != STATUS_ERROR)
    failed = F.col("status") == STATUS_ERROR
    series = runs.groupBy("before").agg(
        F.min(F.when(failed, F.col("fecha_proceso"))).alias("started"),
        F.max(F.when(failed, F.col("fecha_proceso"))).alias("last_failed"),
        F.count_if(failed).alias("failures"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(failed, F.col("errors")))))).alias("errors"),
        F.max(F.when(F.col("status") == STATUS_SUCCESS, F.col("fecha_proceso"))).alias("recovered_at"),
    )
    return series.where("failures > 0").drop("before")


def unlogged_growth(log: DataFrame) -> DataFrame:
    """Per successful run: the history's size after it, the rows logged since the last
    successful run, and the growth that no run logged (negative if rows vanished)."""
    ok = F.col("status") == STATUS_SUCCESS
    steps = _numbered(log, ok).groupBy("before").agg(
        F.sum("filas_raw").alias("logged"),
        F.max(F.when(ok, F.struct(
            "fecha_proceso", "ingestion_id",
            (F.col("total_filas_tabla_unificado") + F.col("filas_duplicadas_removidas")).alias("raw_total"),
        ))).alias("run"),
    ).where("run is not null").select("before", "run.*", "logged")
    last = steps.select((F.col("before") + 1).alias("before"), F.col("raw_total").alias("last_total"))
    return steps.join(last, "before", "left").select(
        "fecha_proceso", "ingestion_id", "raw_total",
        F.when(F.col("last_total").isNotNull(), F.col("logged")).alias("logged"),
        (F.col("raw_total") - F.col("last_total") - F.col("logged")).alias("unlogged"),
    )


def delivering_runs(rows: DataFrame, log: DataFrame, version: str = "fecha_copia", minutes: int = 60) -> DataFrame:
    """``rows`` with the run that delivered each: ``candidates, ingestion_id, archivo, logged_at``.

    A run stamps its rows first and is logged when it ends, at most ``minutes`` later.  So a
    log row fits a load if it follows its time, cut to whole seconds, within that span and
    counts rows; the earliest wins, and ``candidates`` tells how many runs fit.  A row of no
    logged load has 0 candidates and NULL for the run.

    Loads are looked up, not rows, and they meet only the runs of their own and the next
    hours.  A load second and an hour's runs are few, however many rows a load has.
    """
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    load = F.date_trunc("second", version)
    hours = F.sequence(hour(F.col("load")), hour(F.col("load") + F.make_interval(mins=F.lit(minutes))))
    loads = rows.select(load.alias("load")).where("load is not null").distinct().withColumn("hour", F.explode(hours))
    runs = log.where("filas_raw > 0").select("fecha_proceso", "ingestion_id", "archivo").distinct()
    near = loads.join(runs.withColumn("hour", hour(F.col("fecha_proceso"))), "hour")
    fits = F.col("fecha_proceso").between(F.col("load"), F.col("load") + F.make_interval(mins=F.lit(minutes)))
    found = near.where(fits).groupBy("load").agg(
        F.count_distinct("ingestion_id").alias("candidates"),
        F.min(F.struct("fecha_proceso", "ingestion_id", "archivo")).alias("run"),
    )
    known = [c for c in rows.columns if c not in ("ingestion_id", "archivo")]
    return rows.select(*known).join(found, load == found.load, "left").select(
        *known, F.coalesce("candidates", F.lit(0)).alias("candidates"), "run.ingestion_id", "run.archivo",
        F.col("run.fecha_proceso").alias("logged_at"),
    )
