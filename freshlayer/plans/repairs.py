"""Named jobs that repair the layers: undo a load, publish in spite of bad numbers,
rebuild everything from the delivered files.

Each writes its tables under a fresh folder of the cluster's shared folder and leaves
the tables it read alone.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.functions.numbers import bad_value
from freshlayer.operators import quality, reports
from freshlayer.operators.dedup import latest_per_key
from freshlayer.operators.typing import with_typed_columns
from freshlayer.plans.history import LATEST_PER_KEY_SQL, NEWEST_FIRST_SQL, RAW_COLUMNS_SQL, TYPED_RAW_SQL, latest_typed
from freshlayer.plans.landing import BIND_NAMES, HISTORY_PREFIX, deliveries
from freshlayer.plans.staging import BAD_POS_SQL, BAD_QUAL_SQL, LOAD_TIMES_SQL, NORMALIZED_SQL
from freshlayer.session import ensure_utc, fresh_dir
from freshlayer.sources import archive as archiving
from freshlayer.sources import backfill, tables
from freshlayer.sources.csv_files import parse_landed
from freshlayer.sources.layers import LayerStore, scan_layer
from freshlayer.spec import RAW_COLUMNS, RAW_SCHEMA, TYPED_COLUMNS, TYPED_RAW_SCHEMA, VARIANT_CALLS

LOAD_ROLLBACK_SQL = f"""
WITH l AS (SELECT fecha_copia AS load FROM raw_history WHERE fecha_copia IS NOT NULL
           GROUP BY fecha_copia ORDER BY count(*) DESC, fecha_copia DESC LIMIT 1),
held AS (SELECT DISTINCT id, muestra, resultado FROM raw_history, l WHERE fecha_copia = load),
f AS ({LATEST_PER_KEY_SQL.replace("FROM raw_history", "FROM (SELECT r.* FROM raw_history r, l WHERE fecha_copia IS DISTINCT FROM load)")})
SELECT h.id, h.muestra, h.resultado,
       CASE WHEN f.found IS NULL THEN 'removed' WHEN f.fecha_copia > load THEN 'unaffected' ELSE 'restored' END AS effect,
       f.fecha_copia AS stands_from, f.pos, f.qual, f.valor, f.origen
FROM l, held h LEFT JOIN (SELECT *, TRUE AS found FROM f) f
  ON h.id IS NOT DISTINCT FROM f.id AND h.muestra IS NOT DISTINCT FROM f.muestra
 AND h.resultado IS NOT DISTINCT FROM f.resultado
"""


def load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Undo the largest load: write RAW without it, republish FINAL, and report what
    stands now for each key that the load held."""
    spark = ensure_utc(spark)
    raw = tables.raw_history(spark, folder)
    out = fresh_dir(spark, "rollback")
    load = reports.largest_load(raw)
    kept = scan_layer(spark, f"{out}/raw", RAW_SCHEMA, seed=raw.where(F.coalesce(F.col("fecha_copia") != load, F.lit(True))))
    final = scan_layer(spark, f"{out}/final", TYPED_RAW_SCHEMA, seed=latest_typed(kept))
    return reports.rollback_effects(raw.where(F.col("fecha_copia") == load), load, final)


_WEEKLY_SQL = f"""
SELECT {", ".join(c if c != "fecha_copia" else "t.fecha_copia" for c in RAW_COLUMNS)}
FROM ({NORMALIZED_SQL}) n JOIN ({LOAD_TIMES_SQL}) t USING (delivery)
WHERE delivery NOT IN (SELECT delivery FROM ({NORMALIZED_SQL})
                       WHERE id IS NULL OR muestra IS NULL OR resultado IS NULL)
""".replace("staged_rows", "weekly_rows")
_BAD_TEXT_SQL = f"CASE WHEN {BAD_POS_SQL} THEN pos END AS bad_pos, CASE WHEN {BAD_QUAL_SQL} THEN qual END AS bad_qual"
TOLERANT_BUILD_SQL = f"""
WITH typed AS ({TYPED_RAW_SQL.replace("resultado", "resultado, " + _BAD_TEXT_SQL).replace(
    "FROM raw_history", f"FROM (SELECT {RAW_COLUMNS_SQL} FROM raw_history UNION ALL {_WEEKLY_SQL})")})
SELECT {RAW_COLUMNS_SQL}, bad_pos, bad_qual FROM (
  SELECT *, row_number() OVER (PARTITION BY id, muestra, resultado
         ORDER BY {NEWEST_FIRST_SQL}, bad_pos DESC NULLS LAST, bad_qual DESC NULLS LAST) AS rn
  FROM typed
) WHERE rn = 1
"""

# FINAL's key, order and columns when bad numbers stay beside the typed ones.
TOLERANT = replace(VARIANT_CALLS, lineage=tuple(f"bad_{c}" for c in TYPED_COLUMNS))


def with_bad_numbers(raw: DataFrame) -> DataFrame:
    """Typed rows; ``bad_pos`` and ``bad_qual`` hold text that is no number."""
    kept = raw.withColumns({f"bad_{c}": F.when(bad_value(c, t), F.col(c)) for c, t in TYPED_COLUMNS.items()})
    return with_typed_columns(kept)


def accepted_rows(staged: DataFrame) -> DataFrame:
    """RAW rows of the staged deliveries whose keys are complete, at their load times."""
    normalized = quality.normalize_tokens(staged)
    accepted = quality.key_completeness(normalized).where("passed").select("delivery")
    return quality.stamp_load_times(normalized).join(accepted, "delivery", "left_semi").select(*RAW_COLUMNS)


def tolerant_build(spark: SparkSession, folder: str) -> DataFrame:
    """FINAL over the history and the weekly deliveries, bad numbers as NULL beside their text.

    All rows with a bad number, superseded ones too, are written apart."""
    spark = ensure_utc(spark)
    out = fresh_dir(spark, "tolerant")
    raw = tables.raw_history(spark, folder).select(*RAW_COLUMNS)
    typed = with_bad_numbers(raw.unionByName(accepted_rows(tables.weekly_rows(spark, folder))))
    typed.where(F.coalesce(*[F.col(c) for c in TOLERANT.lineage]).isNotNull()).write.parquet(f"{out}/bad-numbers")
    final = latest_per_key(typed, TOLERANT)
    return scan_layer(spark, f"{out}/final", final.schema, seed=final).drop("day")


def archive_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """FINAL rebuilt from archived deliveries and history files alone.

    A delivery counts with the time it landed, a history row with its own time.  Files
    that a gate rejects, that do not load as history or that hold a bad number are left
    out whole and reported under ``left-out`` with the reason."""
    spark = ensure_utc(spark)
    store = LayerStore(spark, fresh_dir(spark, "rebuild"))
    files = tables.inbox_files(spark, folder)
    store.append_archive(archiving.archive_rows(files, F.col("modification_time"), F.sha2("path", 256)), "rebuild")
    archived = store.archive().join(files.select("path", "modification_time"), "path").select(
        "path", "modification_time", "length", "content")

    parsed = store.path("parsed")
    parse_landed(deliveries(archived), BIND_NAMES).write.parquet(parsed)
    landed = spark.read.parquet(parsed)
    gates = quality.gate_report(landed).select("path", "failure")
    times = archived.select("path", F.col("modification_time").alias("fecha_copia"))
    delivered = quality.scan_records(landed).join(times, "path").select("path", *RAW_COLUMNS)

    staged = backfill.staged(store, archived.where(F.col("path").startswith(HISTORY_PREFIX)))
    gates = gates.unionByName(backfill.verdicts(staged).select("path", "failure"))
    records = delivered.unionByName(staged.where("kind = 'record'").select("path", *RAW_COLUMNS))
    bad = records.where(quality.has_number_failure()).select("path").distinct().withColumn("bad_number", F.lit(True))
    verdicts = gates.join(bad, "path", "left").select(
        "path", F.coalesce("failure", F.when(F.col("bad_number"), "number")).alias("failure"))
    verdicts.write.parquet(store.path("verdicts"))
    verdicts = spark.read.schema("path string, failure string").parquet(store.path("verdicts"))
    verdicts.where("failure is not null").write.parquet(store.path("left-out"))

    whole = records.join(verdicts.where("failure is null"), "path", "left_semi")
    store.append_raw(whole.select(*RAW_COLUMNS), "rebuild")
    return scan_layer(spark, store.path("rebuilt-final"), TYPED_RAW_SCHEMA, seed=latest_typed(store.raw())).drop("day")
