"""Named jobs over the run log, each with SQL stating its expected result (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshlayer.operators import runlog
from freshlayer.plans.history import LATEST_PER_KEY_SQL, latest_typed
from freshlayer.session import ensure_utc
from freshlayer.sources import tables
from freshlayer.spec import KEY, VERSION

RECENT_RUNS_SQL = """
SELECT fecha_proceso, ingestion_id, filas_raw, total_filas_tabla_unificado,
       filas_duplicadas_removidas, status, error
FROM run_log
ORDER BY fecha_proceso DESC NULLS LAST, ingestion_id ASC NULLS LAST, filas_raw ASC NULLS LAST,
         total_filas_tabla_unificado ASC NULLS LAST, filas_duplicadas_removidas ASC NULLS LAST,
         ruta_gcs ASC NULLS LAST, archivo ASC NULLS LAST, status ASC NULLS LAST, error ASC NULLS LAST
LIMIT 10
"""

RUN_STATUS_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log),
w AS (SELECT *, CAST(date_trunc('week', timezone('UTC', fecha_proceso)) AS DATE) AS week FROM d)
SELECT week, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       CAST(coalesce(sum(filas_raw) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS rows_loaded,
       arg_max(total_filas_tabla_unificado, (fecha_proceso, total_filas_tabla_unificado))
         FILTER (WHERE status = 'SUCCESS') AS last_final
FROM w GROUP BY week
"""

FAILED_RUNS_SQL = """
SELECT fecha_proceso, ingestion_id, filas_raw, error,
       NOT coalesce(ends_with(ruta_gcs, '/N/A'), TRUE) AS archived
FROM (SELECT DISTINCT * FROM run_log WHERE status = 'ERROR')
"""

MISSED_WEEKLY_RUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log),
b AS (SELECT min(timezone('UTC', fecha_proceso)) AS lo, max(timezone('UTC', fecha_proceso)) AS hi FROM d),
s AS (
  SELECT unnest(generate_series(
           CASE WHEN date_trunc('week', lo - INTERVAL 5 HOUR) + INTERVAL 5 HOUR < lo
                THEN date_trunc('week', lo - INTERVAL 5 HOUR) + INTERVAL 5 HOUR + INTERVAL 7 DAY
                ELSE date_trunc('week', lo - INTERVAL 5 HOUR) + INTERVAL 5 HOUR END,
           date_trunc('week', hi - INTERVAL 5 HOUR) + INTERVAL 5 HOUR,
           INTERVAL 7 DAY)) AS slot
  FROM b
)
SELECT timezone('UTC', s.slot) AS slot, count(d.fecha_proceso) AS attempts
FROM s LEFT JOIN d
  ON timezone('UTC', d.fecha_proceso) >= s.slot AND timezone('UTC', d.fecha_proceso) < s.slot + INTERVAL 7 DAY
GROUP BY s.slot
HAVING count(*) FILTER (WHERE d.status = 'SUCCESS') = 0
"""

_RUN_FACTS_SQL = ("fecha_proceso, ingestion_id, filas_raw, total_filas_tabla_unificado, "
                  "filas_duplicadas_removidas, ruta_gcs, archivo, status")
# Distinct runs in log order, numbered, with the successful runs before each.
_ORDERED_RUNS_SQL = f"""
SELECT *, count(*) FILTER (WHERE status = 'SUCCESS')
            OVER (ORDER BY {_RUN_FACTS_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
FROM (SELECT {_RUN_FACTS_SQL}, list(error) FILTER (error IS NOT NULL) AS texts FROM run_log GROUP BY ALL)
"""

RUN_INCIDENTS_SQL = f"""
WITH r AS ({_ORDERED_RUNS_SQL})
SELECT min(fecha_proceso) AS started, max(fecha_proceso) AS last_failed, count(*) AS failures,
       coalesce(list_sort(list_distinct(flatten(list(coalesce(texts, []))))), []) AS errors,
       (SELECT min(fecha_proceso) FROM r s WHERE s.status = 'SUCCESS' AND s.before = r.before) AS recovered_at
FROM r WHERE status = 'ERROR' GROUP BY before
"""

UNLOGGED_GROWTH_SQL = f"""
WITH r AS ({_ORDERED_RUNS_SQL}),
logged AS (SELECT before, sum(filas_raw) AS logged FROM r GROUP BY before),
s AS (SELECT *, total_filas_tabla_unificado + filas_duplicadas_removidas AS raw_total FROM r WHERE status = 'SUCCESS'),
d AS (SELECT s.*, lag(raw_total) OVER (ORDER BY s.before) AS last_total FROM s)
SELECT fecha_proceso, ingestion_id, raw_total,
       CAST(CASE WHEN last_total IS NOT NULL THEN logged END AS BIGINT) AS logged,
       CAST(raw_total - last_total - logged AS BIGINT) AS unlogged
FROM d JOIN logged USING (before)
"""


DELIVERING_RUN_SQL = f"""
WITH f AS (SELECT id, muestra, resultado, fecha_copia, date_trunc('second', fecha_copia) AS load FROM ({LATEST_PER_KEY_SQL})),
m AS (
  SELECT l.load, count(DISTINCT r.ingestion_id) AS candidates,
         min({{'at': r.fecha_proceso, 'id': r.ingestion_id, 'file': r.archivo}}) AS run
  FROM (SELECT DISTINCT load FROM f) l
  JOIN run_log r ON r.filas_raw > 0 AND r.fecha_proceso BETWEEN l.load AND l.load + INTERVAL 60 MINUTE
  GROUP BY l.load
)
SELECT f.id, muestra, resultado, fecha_copia, coalesce(candidates, 0) AS candidates,
       m.run.id AS ingestion_id, m.run.file AS archivo, m.run.at AS logged_at
FROM f LEFT JOIN m USING (load)
"""


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.run_log(ensure_utc(spark), folder)


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent runs, without the path columns."""
    return runlog.recent_runs(_log(spark, folder), 10)


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO week: runs by outcome, rows loaded, and the final size after the last success."""
    return runlog.run_status_summary(_log(spark, folder))


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs with their error and the counters they reached."""
    return runlog.failed_runs(_log(spark, folder))


def missed_weekly_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled Monday 05:00 UTC slots not followed by a successful run within the week."""
    return runlog.missed_weekly_runs(_log(spark, folder))


def run_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Each unbroken series of failed runs, its errors and when runs recovered."""
    return runlog.run_incidents(_log(spark, folder))


def unlogged_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that came to the history or left it between runs without being logged."""
    return runlog.unlogged_growth(_log(spark, folder))


def delivering_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each key of the final table with the run that delivered its row, as the log tells it.

    The table's own lineage columns name the last run that merged it instead."""
    log = _log(spark, folder)
    final = latest_typed(tables.raw_history(spark, folder)).select(*KEY, VERSION)
    return runlog.delivering_runs(final, log)
