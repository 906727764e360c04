"""Named jobs that load, merge and publish layers on top of one table folder.

Each job builds a :class:`~freshlayer.sources.layers.LayerStore` in a fresh folder
under the cluster's shared folder, with the folder's ``raw_history``,
``current_state`` and ``run_log`` as the existing layers, runs pipeline steps
against it and returns what it wrote, read back.  Run ids and run times are fixed
constants (or derived from the data), so every job is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlayer.operators import quality
from freshlayer.operators.dedup import latest_per_key
from freshlayer.plans.history import FINAL_FROM_STATE_SQL, INT_COLUMNS_SQL, LATEST_PER_KEY_SQL
from freshlayer.plans.history import latest_typed
from freshlayer.plans.staging import BAD_POS_SQL, BAD_QUAL_SQL, LOAD_TIMES_SQL, NORMALIZED_SQL
from freshlayer.plans.pipeline import GateError, Pipeline, at, log_row, results_frame
from freshlayer.session import ensure_utc, fresh_dir
from freshlayer.sources import tables
from freshlayer.sources.layers import LayerStore, scan_layer
from freshlayer.spec import (
    INT_COLUMNS,
    INT_SCHEMA,
    LOG_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    STATUS_ERROR,
    VARIANT_CALLS,
)

# Fixed parameters of the sample runs.
MERGE_RUN_ID = "build_intermediate"
MERGE_SOURCE_FILE = "raw_history"
FINAL_RUN_ID = "build_final"
DELIVERY_RUN_ID = "run_delivery"
DELIVERY_RUN_TIME = "2025-01-06 05:00:00"
LOG_RUN = {
    "run_id": "run_log_append",
    "run_time": "2025-01-06 05:00:07.654321",
    "raw_rows": 120,
    "final_rows": 4949,
    "removed": 80183,
    "input_file": "landing/2025/01/06/delivery.csv",
    "archive_prefix": "archive://",
    "archive_key": "raw/2025/01/06/run_log_append.csv",
    "status": "SUCCESS",
    "error": None,
}
REPLAY_GAP_DAYS = 7


def _store(spark: SparkSession, folder: str, purpose: str) -> LayerStore:
    spark = ensure_utc(spark)
    return LayerStore(
        spark,
        fresh_dir(spark, purpose),
        raw_base=tables.raw_history(spark, folder),
        int_base=tables.current_state(spark, folder),
        log_base=tables.run_log(spark, folder),
    )


def first_delivery(staged: DataFrame) -> str | None:
    """Name of the first staged delivery in name order (one value to the driver)."""
    row = staged.agg(F.min("delivery").alias("d")).first()
    return row["d"]


def load_time_text(staged: DataFrame, delivery: str) -> str:
    """A delivery's scheduled load time as UTC text, formatted by Spark in the UTC
    session zone (so no Python-side time-zone conversion is involved)."""
    times = quality.delivery_load_times(staged).where(F.col("delivery") == delivery)
    return times.select(F.date_format("fecha_copia", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()["t"]


def times_after_all_loads(store: LayerStore, scheduled: str) -> tuple[str, str]:
    """Two run times, ``REPLAY_GAP_DAYS`` apart, later than any load so far and no
    earlier than ``scheduled``, as UTC text."""
    loads = store.raw().select("fecha_copia").unionByName(store.current().select("fecha_copia"))
    first = F.greatest(F.max("fecha_copia") + F.make_interval(days=F.lit(1)), at(scheduled))
    second = first + F.make_interval(days=F.lit(REPLAY_GAP_DAYS))
    row = loads.select(*[F.date_format(t, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(n) for n, t in (("a", first), ("b", second))]).first()
    return row["a"], row["b"]


# ---------------------------------------------------------------- RAW loads
def load_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the first staged delivery and append it to RAW at its scheduled load time.

    Returns the rows appended (with their staged line number), or no rows when the
    delivery is rejected.
    """
    store = _store(spark, folder, "load-raw")
    staged = tables.staged_rows(store.spark, folder)
    d = first_delivery(staged)
    batch = staged.where(F.col("delivery") == d)
    t = load_time_text(staged, d)
    pipe = Pipeline(store)
    try:
        pipe.load_raw(batch, d, t)
    except GateError:
        return store.spark.createDataFrame([], RAW_SCHEMA).withColumn("line_no", F.lit(None).cast("bigint"))
    normalized = quality.normalize_tokens(batch)
    return normalized.withColumn("fecha_copia", at(t)).select(*RAW_COLUMNS, "line_no")


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """RAW after appending the first staged delivery as delivered (no gate, no nulling)."""
    store = _store(spark, folder, "raw-append")
    staged = tables.staged_rows(store.spark, folder)
    d = first_delivery(staged)
    batch = staged.where(F.col("delivery") == d).withColumn("fecha_copia", at(load_time_text(staged, d)))
    store.append_raw(batch.select(*RAW_COLUMNS), d)
    return store.raw()


# --------------------------------------------------------- INT and FINAL
def build_intermediate(spark: SparkSession, folder: str) -> DataFrame:
    """INT after merging the newest typed row per key of the whole history."""
    store = _store(spark, folder, "build-intermediate")
    Pipeline(store).build_intermediate(MERGE_RUN_ID, MERGE_SOURCE_FILE)
    return store.current()


def build_final(spark: SparkSession, folder: str) -> DataFrame:
    """FINAL published from the current state: one newest row per key."""
    store = _store(spark, folder, "build-final")
    Pipeline(store).build_final(FINAL_RUN_ID)
    return store.final()


def layer_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current state as a day-partitioned layer and scan it back with ``day``."""
    spark = ensure_utc(spark)
    path = fresh_dir(spark, "layer") + "/int"
    scan_layer(spark, path, INT_SCHEMA, seed=tables.current_state(spark, folder))
    return scan_layer(spark, path, INT_SCHEMA)


def snapshot_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Publish FINAL, then replace it with the deduplicated history; read it back."""
    store = _store(spark, folder, "snapshot-replace")
    first = latest_per_key(store.current().select(*INT_COLUMNS), VARIANT_CALLS)
    store.replace("final", first, "first")
    second = latest_typed(store.raw()).withColumns(
        {"ingestion_id": F.lit(None).cast("string"), "source_file": F.lit(None).cast("string")}
    )
    store.replace("final", second, "second")
    return store.final()


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """The run log after appending one audit row."""
    store = _store(spark, folder, "run-log")
    row = log_row(store.spark, LOG_RUN["run_id"], LOG_RUN["run_time"], LOG_RUN["raw_rows"],
                  LOG_RUN["final_rows"], LOG_RUN["removed"], LOG_RUN["input_file"],
                  LOG_RUN["archive_prefix"], LOG_RUN["archive_key"], LOG_RUN["status"],
                  LOG_RUN["error"])
    store.append_log(row, LOG_RUN["run_id"])
    return store.logs()


def _first_delivery_run(spark: SparkSession, folder: str, purpose: str):
    store = _store(spark, folder, purpose)
    landed = tables.landed_files(store.spark, folder).where(F.col("path").startswith("landing/"))
    path = landed.agg(F.min("path").alias("p")).first()["p"]
    result = Pipeline(store).run_delivery(landed.where(F.col("path") == path), DELIVERY_RUN_ID,
                                          DELIVERY_RUN_TIME)
    return store, result


def run_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first landed delivery (path order) end to end; one result row."""
    store, result = _first_delivery_run(spark, folder, "run-delivery")
    return results_frame(store.spark, [result])


def run_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """The same end-to-end run, reporting its wall-clock duration as well."""
    store, result = _first_delivery_run(spark, folder, "run-pipeline")
    return results_frame(store.spark, [result], timed=True)


def replay_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first staged delivery twice, a week apart and after every other load, and
    compare the two FINALs."""
    store = _store(spark, folder, "replay")
    staged = tables.staged_rows(store.spark, folder)
    d = first_delivery(staged)
    batch = staged.where(F.col("delivery") == d)
    t1, t2 = times_after_all_loads(store, load_time_text(staged, d))
    pipe = Pipeline(store)
    for run_id, t in ((f"{d}#1", t1), (f"{d}#2", t2)):
        try:
            pipe.load_raw(batch, run_id, t)
        except GateError:
            pass
        pipe.build_intermediate(run_id, d)
        pipe.build_final(run_id)
        if run_id.endswith("#1"):
            first = store.final()
    return compare_finals(first, store.final())


def compare_finals(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per key of either table: where it occurs, and whether any column other than
    the load time and lineage changed (NULL equal to NULL)."""
    compared = [c for c in INT_COLUMNS if c not in VARIANT_CALLS.key
                and c not in ("fecha_copia", "ingestion_id", "source_file")]
    a = first.select(*VARIANT_CALLS.key, *[F.col(c).alias(f"a_{c}") for c in compared],
                     F.lit(True).alias("in_first")).alias("a")
    b = second.select(*VARIANT_CALLS.key, *[F.col(c).alias(f"b_{c}") for c in compared],
                      F.lit(True).alias("in_second")).alias("b")
    joined = a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in VARIANT_CALLS.key],
                    "full_outer")
    diff = None
    for c in compared:
        d = ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        diff = d if diff is None else diff | d
    both = F.col("in_first").isNotNull() & F.col("in_second").isNotNull()
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in VARIANT_CALLS.key],
        F.coalesce(F.col("in_first"), F.lit(False)).alias("in_first"),
        F.coalesce(F.col("in_second"), F.lit(False)).alias("in_second"),
        (both & diff).alias("changed"),
    )


# ------------------------------------------------------------- weekly replay
def weekly_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Audit counters of replaying every staged delivery, in name order, as runs.

    Computed in one pass instead of one merge per run, from two facts about the
    pipeline: after a successful run, FINAL holds exactly the distinct keys (NULL
    parts as values) of the initial INT and of all RAW so far, and a bad number in
    RAW fails that run and every later one.  So each key only needs the first run
    that brings it, and each run only its own verdict, row count and a running sum.
    """
    spark = ensure_utc(spark)
    raw = tables.raw_history(spark, folder)
    state = tables.current_state(spark, folder)
    staged = quality.normalize_tokens(tables.staged_rows(spark, folder))
    return replay_counters(raw, state, staged)


def replay_counters(raw: DataFrame, state: DataFrame, staged: DataFrame) -> DataFrame:
    """``delivery, status, filas_raw, total_filas, removed`` per staged delivery."""
    key = list(VARIANT_CALLS.key)
    bad_key = F.col("id").isNull() | F.col("muestra").isNull() | F.col("resultado").isNull()
    runs = staged.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_key).alias("bad_keys"),
        F.count_if(quality.has_number_failure()).alias("bad_numbers"),
    )
    order = Window.orderBy("delivery")
    runs = runs.withColumns({
        "i": F.row_number().over(order) - 1,
        "accepted": (F.col("rows") > 0) & (F.col("bad_keys") == 0),
    })
    runs = runs.withColumn("poisons", F.col("accepted") & (F.col("bad_numbers") > 0))
    base_bad = raw.select(F.count_if(quality.has_number_failure()) > 0).scalar()
    accepted_keys = staged.join(
        runs.where("accepted").select("delivery", "i"), "delivery"
    ).select(*key, "i")
    base_keys = raw.select(*key).unionByName(state.select(*key)).withColumn("i", F.lit(-1))
    first_seen = base_keys.unionByName(accepted_keys).groupBy(*key).agg(F.min("i").alias("i"))
    new_keys = first_seen.groupBy("i").agg(F.count(F.lit(1)).alias("new_keys"))
    base_total = new_keys.where(F.col("i") == -1).select("new_keys")
    base_rows = raw.select(F.count(F.lit(1))).scalar()
    upto = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        runs.join(new_keys, "i", "left")
        .withColumns({
            "keys_so_far": F.coalesce(base_total.scalar(), F.lit(0))
            + F.sum(F.coalesce(F.col("new_keys"), F.lit(0))).over(upto),
            "raw_so_far": base_rows + F.sum(F.when(F.col("accepted"), F.col("rows")).otherwise(0)).over(upto),
            "poisoned": base_bad | F.max(F.col("poisons")).over(upto),
        })
    )
    ok = F.col("accepted") & ~F.col("poisoned")
    return counted.select(
        "delivery",
        F.when(ok, "SUCCESS").otherwise("ERROR").alias("status"),
        F.when(F.col("accepted"), F.col("rows")).otherwise(0).cast("bigint").alias("filas_raw"),
        F.when(ok, F.col("keys_so_far")).otherwise(0).cast("bigint").alias("total_filas"),
        F.when(ok, F.col("raw_so_far") - F.col("keys_so_far")).otherwise(0).cast("bigint").alias("removed"),
    )


def replay_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows logged by replaying every weekly delivery, in name order, as runs.

    ``error`` is ``key`` for a delivery that the load gate rejects and ``number`` for a
    run whose history holds a bad number."""
    store = _store(spark, folder, "replay-log")
    weekly = tables.weekly_rows(store.spark, folder)
    counters = replay_counters(store.raw_base, store.int_base, quality.normalize_tokens(weekly))
    error = F.when(F.col("filas_raw") == 0, "key").otherwise("number")
    rows = counters.join(quality.delivery_load_times(weekly), "delivery").select(
        F.col("fecha_copia").alias("fecha_proceso"),
        F.col("delivery").alias("ingestion_id"),
        "filas_raw",
        F.col("total_filas").alias("total_filas_tabla_unificado"),
        F.col("removed").alias("filas_duplicadas_removidas"),
        F.lit(None).cast("string").alias("ruta_gcs"),
        F.col("delivery").alias("archivo"),
        "status",
        F.when(F.col("status") == STATUS_ERROR, error).alias("error"),
    )
    store.append_log(rows, F.col("ingestion_id"))
    return LayerStore(store.spark, store.root).logs()


# ------------------------------------------------------------------- SQL
BUILD_FINAL_SQL = FINAL_FROM_STATE_SQL

_RAW_TEXT_COLUMNS = ", ".join(c if c != "fecha_copia" else "t.fecha_copia" for c in RAW_COLUMNS)

LOAD_RAW_SQL = f"""
WITH n AS (SELECT * FROM ({NORMALIZED_SQL}) WHERE delivery = (SELECT min(delivery) FROM staged_rows)),
ok AS (SELECT count(*) > 0 AND count(*) FILTER (WHERE id IS NULL OR muestra IS NULL OR resultado IS NULL) = 0 AS pass
       FROM n)
SELECT {_RAW_TEXT_COLUMNS}, n.line_no
FROM n JOIN ({LOAD_TIMES_SQL}) t USING (delivery)
WHERE (SELECT pass FROM ok)
"""

RAW_APPEND_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)} FROM raw_history
UNION ALL
SELECT {_RAW_TEXT_COLUMNS}
FROM staged_rows s JOIN ({LOAD_TIMES_SQL}) t USING (delivery)
WHERE s.delivery = (SELECT min(delivery) FROM staged_rows)
"""

BUILD_INTERMEDIATE_SQL = f"""
WITH s AS (
  SELECT *, '{MERGE_RUN_ID}' AS ingestion_id, '{MERGE_SOURCE_FILE}' AS source_file
  FROM ({LATEST_PER_KEY_SQL})
)
SELECT {INT_COLUMNS_SQL} FROM s
UNION ALL
SELECT {INT_COLUMNS_SQL} FROM current_state t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id = t.id AND s.muestra = t.muestra AND s.resultado = t.resultado)
"""

SNAPSHOT_REPLACE_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}, CAST(NULL AS VARCHAR) AS ingestion_id, CAST(NULL AS VARCHAR) AS source_file
FROM ({LATEST_PER_KEY_SQL})
"""

LAYER_TABLE_SCAN_SQL = f"""
SELECT {INT_COLUMNS_SQL}, CAST(timezone('UTC', fecha_copia) AS DATE) AS day FROM current_state
"""

RUN_LOG_APPEND_SQL = f"""
SELECT {", ".join(LOG_COLUMNS)} FROM run_log
UNION ALL
SELECT TIMESTAMPTZ '2025-01-06 05:00:07+00', '{LOG_RUN["run_id"]}', {LOG_RUN["raw_rows"]},
       {LOG_RUN["final_rows"]}, {LOG_RUN["removed"]},
       '{LOG_RUN["archive_prefix"]}{LOG_RUN["archive_key"]}', '{LOG_RUN["input_file"]}',
       '{LOG_RUN["status"]}', NULL
"""

WEEKLY_REPLAY_SQL = f"""
WITH n AS ({NORMALIZED_SQL}),
runs AS (
  SELECT delivery, count(*) AS rows,
         count(*) FILTER (WHERE id IS NULL OR muestra IS NULL OR resultado IS NULL) AS bad_keys,
         count(*) FILTER (WHERE {BAD_POS_SQL} OR {BAD_QUAL_SQL}) AS bad_numbers
  FROM n GROUP BY delivery
),
r AS (SELECT *, row_number() OVER (ORDER BY delivery) - 1 AS i, rows > 0 AND bad_keys = 0 AS accepted FROM runs),
keys AS (
  SELECT id, muestra, resultado, -1 AS i FROM raw_history
  UNION ALL SELECT id, muestra, resultado, -1 FROM current_state
  UNION ALL SELECT n.id, n.muestra, n.resultado, r.i FROM n JOIN r USING (delivery) WHERE r.accepted
),
first_seen AS (SELECT id, muestra, resultado, min(i) AS i FROM keys GROUP BY id, muestra, resultado),
new_keys AS (SELECT i, count(*) AS k FROM first_seen GROUP BY i),
c AS (
  SELECT r.*,
         coalesce((SELECT k FROM new_keys WHERE i = -1), 0)
           + sum(coalesce(nk.k, 0)) OVER (ORDER BY r.i ROWS UNBOUNDED PRECEDING) AS keys_so_far,
         (SELECT count(*) FROM raw_history)
           + sum(CASE WHEN r.accepted THEN r.rows ELSE 0 END) OVER (ORDER BY r.i ROWS UNBOUNDED PRECEDING) AS raw_so_far,
         (SELECT count(*) FILTER (WHERE {BAD_POS_SQL} OR {BAD_QUAL_SQL}) > 0 FROM raw_history)
           OR bool_or(r.accepted AND r.bad_numbers > 0) OVER (ORDER BY r.i ROWS UNBOUNDED PRECEDING) AS poisoned
  FROM r LEFT JOIN new_keys nk ON nk.i = r.i
)
SELECT delivery,
       CASE WHEN accepted AND NOT poisoned THEN 'SUCCESS' ELSE 'ERROR' END AS status,
       CAST(CASE WHEN accepted THEN rows ELSE 0 END AS BIGINT) AS filas_raw,
       CAST(CASE WHEN accepted AND NOT poisoned THEN keys_so_far ELSE 0 END AS BIGINT) AS total_filas,
       CAST(CASE WHEN accepted AND NOT poisoned THEN raw_so_far - keys_so_far ELSE 0 END AS BIGINT) AS removed
FROM c
"""

REPLAY_RUN_LOG_SQL = f"""
SELECT t.fecha_copia AS fecha_proceso, r.delivery AS ingestion_id, r.filas_raw,
       r.total_filas AS total_filas_tabla_unificado, r.removed AS filas_duplicadas_removidas,
       CAST(NULL AS VARCHAR) AS ruta_gcs, r.delivery AS archivo, r.status,
       CASE WHEN r.status = 'ERROR' THEN CASE WHEN r.filas_raw = 0 THEN 'key' ELSE 'number' END END AS error
FROM ({WEEKLY_REPLAY_SQL}) r JOIN ({LOAD_TIMES_SQL}) t USING (delivery)
""".replace("staged_rows", "weekly_rows")
