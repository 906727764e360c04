"""Named jobs over the history (RAW) and the current state (INT) of one table folder.

Each job takes a ``SparkSession`` and the folder holding the layer tables
(``raw_history.parquet``, ``current_state.parquet``, ...) and returns a DataFrame.
Where the result can be stated in SQL, the SQL sits beside the job as a constant
(DuckDB dialect, tables as views under their names); the test suite runs both and
compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.operators import concordance, reports
from freshlayer.operators.dedup import latest_per_key as _latest
from freshlayer.operators.dedup import superseded
from freshlayer.operators.typing import strict_type_cast as _strict
from freshlayer.operators.upsert import keyed_upsert as _upsert
from freshlayer.operators.upsert import upsert_effects
from freshlayer.session import ensure_utc
from freshlayer.sources import tables
from freshlayer.spec import INT_COLUMNS, RAW_COLUMNS, VARIANT_CALLS

# Run id and source file stamped by the jobs that merge without a real delivery.
LINEAGE_RUN_ID = "lineage-stamp"
LINEAGE_SOURCE_FILE = "raw_history"
UPSERT_RUN_ID = "upsert"
UPSERT_SOURCE_FILE = "raw_history"
# Instant at which ``state_as_of`` reconstructs the table.
AS_OF_INSTANT = "2023-01-01 00:00:00"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_history(ensure_utc(spark), folder)


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return tables.current_state(ensure_utc(spark), folder)


def final_of(state: DataFrame) -> DataFrame:
    """FINAL as built from a current state: the newest row per key, lineage last."""
    return _latest(state.select(*INT_COLUMNS), VARIANT_CALLS)


def latest_typed(raw: DataFrame) -> DataFrame:
    """Newest row per key of the whole history, with typed numbers (checked first)."""
    return _latest(_strict(raw.select(*RAW_COLUMNS)))


def stamped(df: DataFrame, run_id: str, source_file: str) -> DataFrame:
    return df.withColumns({"ingestion_id": F.lit(run_id), "source_file": F.lit(source_file)})


# --------------------------------------------------------------------- SQL
# History rows with pos and qual typed by the number check (NULL when not a number).
TYPED_RAW_SQL = r"""
SELECT chrom,
       CASE WHEN regexp_full_match(pos, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(pos, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pos,
       id, ref, alt,
       CASE WHEN regexp_full_match(qual, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(qual, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS qual,
       filter, info, format, muestra, valor, origen, fecha_copia, resultado
FROM raw_history
"""

# Sort order of the deduplication: newest load first, then every other column descending.
NEWEST_FIRST_SQL = (
    "fecha_copia DESC NULLS LAST, chrom DESC NULLS LAST, pos DESC NULLS LAST, id DESC NULLS LAST, "
    "ref DESC NULLS LAST, alt DESC NULLS LAST, qual DESC NULLS LAST, filter DESC NULLS LAST, "
    "info DESC NULLS LAST, format DESC NULLS LAST, muestra DESC NULLS LAST, "
    "valor DESC NULLS LAST, origen DESC NULLS LAST, resultado DESC NULLS LAST"
)

RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)
INT_COLUMNS_SQL = ", ".join(INT_COLUMNS)

LATEST_PER_KEY_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id, muestra, resultado ORDER BY {NEWEST_FIRST_SQL}) AS rn
  FROM ({TYPED_RAW_SQL})
) WHERE rn = 1
"""

def final_sql(state: str) -> str:
    """FINAL over the current-state relation ``state``: newest row per key, lineage last."""
    return f"""
SELECT {INT_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id, muestra, resultado
         ORDER BY {NEWEST_FIRST_SQL}, ingestion_id DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM {state}
) WHERE rn = 1
"""


FINAL_FROM_STATE_SQL = final_sql("current_state")

STRICT_TYPE_CAST_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM ({TYPED_RAW_SQL})"

LINEAGE_STAMP_SQL = (
    f"SELECT {RAW_COLUMNS_SQL}, '{LINEAGE_RUN_ID}' AS ingestion_id, "
    f"'{LINEAGE_SOURCE_FILE}' AS source_file FROM ({TYPED_RAW_SQL})"
)

LAYER_PROJECTION_SQL = f"SELECT {INT_COLUMNS_SQL} FROM current_state"

LAYER_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM raw_history) AS raw_rows,
       (SELECT count(*) FROM current_state) AS int_rows,
       (SELECT count(*) FROM ({FINAL_FROM_STATE_SQL})) AS final_rows
"""

DUPLICATES_REMOVED_SQL = """
SELECT count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT id, muestra, resultado FROM raw_history)) AS final_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, muestra, resultado FROM raw_history)) AS removed
FROM raw_history
"""

TABLE_SUMMARY_SQL = f"""
SELECT count(*) AS total_records,
       count(DISTINCT id || muestra || resultado) AS unique_keys,
       max(fecha_copia) AS latest_update
FROM ({FINAL_FROM_STATE_SQL})
"""

KEY_COLLISION_CHECK_SQL = f"""
SELECT count(*) AS total_records,
       count(DISTINCT id || muestra || resultado) AS unique_keys,
       (SELECT count(*) FROM (SELECT DISTINCT id, muestra, resultado FROM ({FINAL_FROM_STATE_SQL}))) AS unique_keys_exact,
       (SELECT count(*) FROM (SELECT DISTINCT id, muestra, resultado FROM ({FINAL_FROM_STATE_SQL})))
         - count(DISTINCT id || muestra || resultado) AS collisions
FROM ({FINAL_FROM_STATE_SQL})
"""

DUPLICATE_KEYS_SQL = """
SELECT id, muestra, resultado, count(*) AS cant
FROM current_state GROUP BY id, muestra, resultado HAVING count(*) > 1
"""

NULL_KEY_ROWS_SQL = """
SELECT id, muestra, resultado, count(*) AS copies, count(DISTINCT ingestion_id) AS runs
FROM current_state
WHERE id IS NULL OR muestra IS NULL OR resultado IS NULL
GROUP BY id, muestra, resultado
"""

HOT_KEYS_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, id ASC NULLS LAST, muestra ASC NULLS LAST,
                                        resultado ASC NULLS LAST) AS INTEGER) AS rank,
       id, muestra, resultado, rows, rows / (SELECT count(*) FROM raw_history) AS share
FROM (SELECT id, muestra, resultado, count(*) AS rows FROM raw_history GROUP BY id, muestra, resultado)
ORDER BY rank LIMIT 20
"""

KEY_VERSION_COUNTS_SQL = """
SELECT id, muestra, resultado, count(*) AS rows, count(DISTINCT fecha_copia) AS loads,
       min(fecha_copia) AS first_load, max(fecha_copia) AS last_load
FROM raw_history GROUP BY id, muestra, resultado
"""

VERSION_TIES_SQL = f"""
WITH per_load AS (
  SELECT id, muestra, resultado, fecha_copia, count(*) AS tied_rows
  FROM raw_history GROUP BY id, muestra, resultado, fecha_copia
), distinct_rows AS (
  SELECT id, muestra, resultado, fecha_copia, count(*) AS distinct_rows
  FROM (SELECT DISTINCT {RAW_COLUMNS_SQL} FROM raw_history)
  GROUP BY id, muestra, resultado, fecha_copia
), newest AS (
  SELECT p.id, p.muestra, p.resultado, p.fecha_copia, p.tied_rows, d.distinct_rows,
         row_number() OVER (PARTITION BY p.id, p.muestra, p.resultado ORDER BY p.fecha_copia DESC NULLS LAST) AS rn
  FROM per_load p JOIN distinct_rows d
    ON p.id IS NOT DISTINCT FROM d.id AND p.muestra IS NOT DISTINCT FROM d.muestra
   AND p.resultado IS NOT DISTINCT FROM d.resultado AND p.fecha_copia IS NOT DISTINCT FROM d.fecha_copia
)
SELECT id, muestra, resultado, fecha_copia AS at, tied_rows, distinct_rows
FROM newest WHERE rn = 1 AND distinct_rows >= 2
"""

KEY_VERSION_HISTORY_SQL = f"""
WITH typed AS (
  SELECT * FROM ({TYPED_RAW_SQL})
  WHERE id IS NOT NULL AND muestra IS NOT NULL AND resultado IS NOT NULL AND fecha_copia IS NOT NULL
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY id, muestra, resultado, fecha_copia ORDER BY {NEWEST_FIRST_SQL}) AS rn,
         count(*) OVER (PARTITION BY id, muestra, resultado, fecha_copia) AS rows_in_load
  FROM typed
)
SELECT id, muestra, resultado, fecha_copia AS valid_from,
       lead(fecha_copia) OVER (PARTITION BY id, muestra, resultado ORDER BY fecha_copia) AS valid_to,
       lead(fecha_copia) OVER (PARTITION BY id, muestra, resultado ORDER BY fecha_copia) IS NULL AS is_current,
       rows_in_load, pos, qual, valor, origen
FROM versions WHERE rn = 1
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {RAW_COLUMNS_SQL}, count(*) AS copies FROM raw_history
GROUP BY {RAW_COLUMNS_SQL} HAVING count(*) > 1
"""

FINAL_KEY_COVERAGE_SQL = f"""
WITH r AS (SELECT DISTINCT id, muestra, resultado FROM raw_history),
f AS (SELECT DISTINCT id, muestra, resultado FROM ({LATEST_PER_KEY_SQL}))
SELECT coalesce(r.id, f.id) AS id, coalesce(r.muestra, f.muestra) AS muestra,
       coalesce(r.resultado, f.resultado) AS resultado,
       CASE WHEN f.k IS NULL THEN 'raw_only' ELSE 'final_only' END AS side
FROM (SELECT *, 1 AS k FROM r) r FULL OUTER JOIN (SELECT *, 1 AS k FROM f) f
  ON r.id IS NOT DISTINCT FROM f.id AND r.muestra IS NOT DISTINCT FROM f.muestra
 AND r.resultado IS NOT DISTINCT FROM f.resultado
WHERE r.k IS NULL OR f.k IS NULL
"""

DAY_PARTITION_COUNTS_SQL = f"""
SELECT 'raw' AS layer, CAST(timezone('UTC', fecha_copia) AS DATE) AS day, count(*) AS rows FROM raw_history GROUP BY 2
UNION ALL
SELECT 'int', CAST(timezone('UTC', fecha_copia) AS DATE), count(*) FROM current_state GROUP BY 2
UNION ALL
SELECT 'final', CAST(timezone('UTC', fecha_copia) AS DATE), count(*) FROM ({FINAL_FROM_STATE_SQL}) GROUP BY 2
"""

# History rows as delivered, with the typed numbers beside them for ordering.
_TEXT_AND_TYPED_SQL = r"""
SELECT *,
       CASE WHEN regexp_full_match(pos, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(pos, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pos_value,
       CASE WHEN regexp_full_match(qual, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(qual, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS qual_value
FROM raw_history
"""

SUPERSEDED_ROWS_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id, muestra, resultado
         ORDER BY fecha_copia DESC NULLS LAST, chrom DESC NULLS LAST, pos_value DESC NULLS LAST,
                  id DESC NULLS LAST, ref DESC NULLS LAST, alt DESC NULLS LAST, qual_value DESC NULLS LAST,
                  filter DESC NULLS LAST, info DESC NULLS LAST, format DESC NULLS LAST,
                  muestra DESC NULLS LAST, valor DESC NULLS LAST, origen DESC NULLS LAST,
                  resultado DESC NULLS LAST, pos DESC NULLS LAST, qual DESC NULLS LAST) AS rn
  FROM ({_TEXT_AND_TYPED_SQL})
) WHERE rn > 1
"""

STATE_AS_OF_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id, muestra, resultado ORDER BY {NEWEST_FIRST_SQL}) AS rn
  FROM ({TYPED_RAW_SQL})
  WHERE fecha_copia IS NOT NULL AND fecha_copia <= TIMESTAMPTZ '{AS_OF_INSTANT}+00'
) WHERE rn = 1
"""

# Source of the sample merge: the newest typed history row per key, stamped.
_UPSERT_SOURCE_SQL = (
    f"SELECT {RAW_COLUMNS_SQL}, '{UPSERT_RUN_ID}' AS ingestion_id, "
    f"'{UPSERT_SOURCE_FILE}' AS source_file FROM ({LATEST_PER_KEY_SQL})"
)

KEYED_UPSERT_SQL = f"""
SELECT {INT_COLUMNS_SQL} FROM ({_UPSERT_SOURCE_SQL})
UNION ALL
SELECT {INT_COLUMNS_SQL} FROM current_state t
WHERE NOT EXISTS (SELECT 1 FROM ({_UPSERT_SOURCE_SQL}) s
                  WHERE s.id = t.id AND s.muestra = t.muestra AND s.resultado = t.resultado)
"""

SNAPSHOT_DIFF_RUN_ID = "snapshot-diff"

_NON_KEY = VARIANT_CALLS.non_key_columns

_DIFF_SOURCE_SQL = (
    f"SELECT {RAW_COLUMNS_SQL}, '{SNAPSHOT_DIFF_RUN_ID}' AS ingestion_id, "
    f"'raw_history' AS source_file FROM ({LATEST_PER_KEY_SQL})"
)
_DIFF_NEW_STATE_SQL = f"""
SELECT {INT_COLUMNS_SQL} FROM ({_DIFF_SOURCE_SQL})
UNION ALL
SELECT {INT_COLUMNS_SQL} FROM current_state t
WHERE NOT EXISTS (SELECT 1 FROM ({_DIFF_SOURCE_SQL}) s
                  WHERE s.id = t.id AND s.muestra = t.muestra AND s.resultado = t.resultado)
"""
_CHANGED_SQL = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _NON_KEY)

SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({FINAL_FROM_STATE_SQL}),
n AS ({final_sql("(" + _DIFF_NEW_STATE_SQL + ")")})
SELECT coalesce(o.id, n.id) AS id, coalesce(o.muestra, n.muestra) AS muestra,
       coalesce(o.resultado, n.resultado) AS resultado,
       CASE WHEN o.o_seen IS NULL THEN 'inserted'
            WHEN n.n_seen IS NULL THEN 'deleted'
            WHEN {_CHANGED_SQL} THEN 'updated' ELSE 'unchanged' END AS change,
       CAST(timezone('UTC', o.fecha_copia) AS DATE) AS old_day,
       CAST(timezone('UTC', n.fecha_copia) AS DATE) AS new_day
FROM (SELECT *, TRUE AS o_seen FROM o) o
FULL OUTER JOIN (SELECT *, TRUE AS n_seen FROM n) n
  ON o.id IS NOT DISTINCT FROM n.id AND o.muestra IS NOT DISTINCT FROM n.muestra
 AND o.resultado IS NOT DISTINCT FROM n.resultado
"""
_ANY_DIFF_SQL = " OR ".join(f"t.{c} IS DISTINCT FROM s.{c}" for c in _NON_KEY)

UPSERT_EFFECT_COUNTS_SQL = f"""
WITH s AS ({_UPSERT_SOURCE_SQL}),
m AS (SELECT s.id, s.muestra, s.resultado, ({_ANY_DIFF_SQL}) AS diff FROM current_state t JOIN s
      ON s.id = t.id AND s.muestra = t.muestra AND s.resultado = t.resultado)
SELECT (SELECT count(DISTINCT (id, muestra, resultado)) FROM m) AS updated,
       (SELECT count(*) FROM s) - (SELECT count(DISTINCT (id, muestra, resultado)) FROM m) AS inserted,
       (SELECT count(*) FROM current_state) - (SELECT count(*) FROM m) AS kept,
       (SELECT count(DISTINCT (id, muestra, resultado)) FROM m WHERE diff) AS changed
"""

ORIGIN_SUMMARY_SQL = f"""
SELECT origen, count(*) AS rows, count(DISTINCT muestra) AS samples,
       count(*) FILTER (WHERE resultado = 'POS') AS positives, max(fecha_copia) AS latest
FROM ({FINAL_FROM_STATE_SQL}) GROUP BY origen
"""

SAMPLE_RESULT_SUMMARY_SQL = f"""
SELECT muestra, resultado, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM ({FINAL_FROM_STATE_SQL}) GROUP BY muestra, resultado
"""

CHROM_SUMMARY_SQL = f"""
SELECT chrom, count(*) AS rows, min(pos) AS min_pos, max(pos) AS max_pos, avg(qual) AS mean_qual
FROM ({FINAL_FROM_STATE_SQL}) GROUP BY chrom
"""

_PROFILE_PARTS = []
for _c in RAW_COLUMNS:
    _v = (f"strftime(timezone('UTC', {_c}), '%Y-%m-%d %H:%M:%S.%f')" if _c == "fecha_copia" else _c)
    _PROFILE_PARTS.append(
        f"SELECT '{_c}' AS column, count(*) - count({_c}) AS nulls, count(DISTINCT {_v}) AS distinct_values, "
        f"CAST(min(length({_v})) AS INTEGER) AS min_len, CAST(max(length({_v})) AS INTEGER) AS max_len "
        f"FROM raw_history"
    )
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PARTS)


KEY_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(id)) AS id_norm, lower(trim(muestra)) AS muestra_norm,
       lower(trim(resultado)) AS resultado_norm, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT id, muestra, resultado, count(*) AS n FROM raw_history GROUP BY id, muestra, resultado)
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

ORIGIN_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(origen)) AS origen_norm, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT origen, count(*) AS n FROM raw_history GROUP BY origen)
GROUP BY 1 HAVING count(*) > 1
"""


# -------------------------------------------------------------------- jobs
def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest history row per business key, numbers typed (the deduplicated table)."""
    return latest_typed(_raw(spark, folder))


def strict_type_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history with ``pos`` and ``qual`` typed; fails on any bad number."""
    return _strict(_raw(spark, folder).select(*RAW_COLUMNS))


def lineage_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Typed history rows stamped with a run id and source file, ready to merge."""
    typed = _strict(_raw(spark, folder).select(*RAW_COLUMNS))
    return stamped(typed, LINEAGE_RUN_ID, LINEAGE_SOURCE_FILE)


def layer_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The current state with exactly the INT columns, in their fixed order."""
    return _state(spark, folder).select(*INT_COLUMNS)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of RAW, INT and the FINAL built from INT."""
    state = _state(spark, folder)
    return reports.layer_row_counts(_raw(spark, folder), state, final_of(state))


def duplicates_removed(spark: SparkSession, folder: str) -> DataFrame:
    """History rows, rows kept by deduplication, and the cumulative difference."""
    return reports.duplicates_removed(_raw(spark, folder))


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Documented summary of FINAL: records, concatenated-key count, latest load."""
    return reports.table_summary(final_of(_state(spark, folder)))


def key_collision_check(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenated-key distinct count against the exact key count on FINAL."""
    return reports.key_collision_check(final_of(_state(spark, folder)))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the current state that occur more than once."""
    return reports.duplicate_keys(_state(spark, folder))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state key groups with a NULL part and the copies they piled up."""
    return reports.null_key_rows(_state(spark, folder))


def hot_keys_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 keys with the most history rows and their share of all rows."""
    return reports.hot_keys_top(_raw(spark, folder), 20)


def key_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: history rows, distinct loads, first and last load."""
    return reports.key_version_counts(_raw(spark, folder))


def version_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose newest load holds several different rows."""
    return reports.version_ties(_raw(spark, folder))


def key_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of every key's versions."""
    return reports.key_version_history(_raw(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History rows repeated exactly in every column."""
    return reports.exact_duplicate_rows(_raw(spark, folder))


def final_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Keys found in only one of the history and its deduplicated table."""
    raw = _raw(spark, folder)
    return reports.final_key_coverage(raw, latest_typed(raw))


def day_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per UTC load day in RAW, INT and FINAL."""
    state = _state(spark, folder)
    return reports.day_partition_counts(
        {"raw": _raw(spark, folder), "int": state, "final": final_of(state)}
    )


def superseded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History rows that deduplication removes (all but one winner per key)."""
    raw = _raw(spark, folder).select(*RAW_COLUMNS)
    return superseded(raw, VARIANT_CALLS, text=True)


def state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated table as it stood at a past instant."""
    loaded = F.col("fecha_copia")
    seen = _raw(spark, folder).where(loaded.isNotNull() & (loaded <= F.lit(AS_OF_INSTANT).cast("timestamp")))
    return reports.state_as_of(_strict(seen.select(*RAW_COLUMNS)), AS_OF_INSTANT)  # bad numbers of later loads do not matter


def upsert_source(raw: DataFrame) -> DataFrame:
    return stamped(latest_typed(raw), UPSERT_RUN_ID, UPSERT_SOURCE_FILE)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge of the newest history rows into the current state."""
    src = upsert_source(_raw(spark, folder))
    return _upsert(_state(spark, folder), src, VARIANT_CALLS, check_unique=True)


def upsert_effect_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How that merge splits into updated, inserted, kept and changed rows."""
    return upsert_effects(_state(spark, folder), upsert_source(_raw(spark, folder)))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, how FINAL changes when the history is merged into the current state."""
    raw = _raw(spark, folder)
    state = _state(spark, folder)
    src = stamped(latest_typed(raw), SNAPSHOT_DIFF_RUN_ID, "raw_history")
    new_state = _upsert(state, src, VARIANT_CALLS, check_unique=False)
    return reports.snapshot_diff(final_of(state), final_of(new_state))


def origin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per lab origin of FINAL: rows, samples, positives and latest load."""
    return reports.origin_summary(final_of(_state(spark, folder)))


def sample_result_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and result value of FINAL: rows and distinct ids."""
    return reports.sample_result_summary(final_of(_state(spark, folder)))


def chrom_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per chromosome label of FINAL: rows, position range and mean quality."""
    return reports.chrom_summary(final_of(_state(spark, folder)))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values and text lengths of every history column."""
    return reports.column_profile(_raw(spark, folder))


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """History keys written several ways (case, surrounding spaces): the same key to a
    reader, different keys to deduplication."""
    return reports.spelling_variants(_raw(spark, folder), VARIANT_CALLS.key)


def origin_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lab origins written several ways (case, surrounding spaces), with their rows."""
    return reports.spelling_variants(_raw(spark, folder), ["origen"])


CONFLICTING_RESULTS_SQL = """
WITH clean AS (
  SELECT upper(trim(id, ' ')) AS id, upper(trim(muestra, ' ')) AS muestra, upper(trim(resultado, ' ')) AS resultado, fecha_copia
  FROM raw_history
), rows_ AS (
  SELECT *, max(fecha_copia) OVER (PARTITION BY id, muestra) AS latest
  FROM clean WHERE id <> '' AND muestra <> '' AND resultado <> ''
)
SELECT id, muestra, list_sort(list(DISTINCT resultado)) AS results, any_value(latest) AS latest,
  coalesce(list_sort(list(DISTINCT resultado) FILTER (fecha_copia = latest)), []) AS newest_results
FROM rows_ GROUP BY id, muestra HAVING count(DISTINCT resultado) > 1
"""


def conflicting_results(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose history holds contradictory results for the same variant."""
    return reports.conflicting_results(_raw(spark, folder))


LAB_AGREEMENT_SQL = """
WITH clean AS (
  SELECT upper(trim(id, ' ')) AS id, upper(trim(muestra, ' ')) AS muestra, upper(trim(origen, ' ')) AS lab,
         upper(trim(resultado, ' ')) AS result, fecha_copia
  FROM raw_history WHERE fecha_copia IS NOT NULL
), newest AS (
  SELECT * FROM clean WHERE id <> '' AND muestra <> '' AND lab <> '' AND result <> ''
  QUALIFY fecha_copia = max(fecha_copia) OVER (PARTITION BY id, muestra, lab)
), judged AS (
  SELECT id, muestra, lab, min(result) AS result FROM newest GROUP BY ALL HAVING min(result) = max(result)
), cases AS (
  SELECT a.lab AS lab_a, b.lab AS lab_b, a.result AS ra, b.result AS rb
  FROM judged a JOIN judged b ON a.id = b.id AND a.muestra = b.muestra AND a.lab < b.lab
), at_a AS (SELECT lab_a, lab_b, ra AS v, count(*) AS n FROM cases GROUP BY ALL),
at_b AS (SELECT lab_a, lab_b, rb AS v, count(*) AS n FROM cases GROUP BY ALL),
chance AS (SELECT lab_a, lab_b, sum(at_a.n * at_b.n) AS s FROM at_a JOIN at_b USING (lab_a, lab_b, v) GROUP BY ALL),
totals AS (SELECT lab_a, lab_b, count(*) AS n, count(*) FILTER (ra = rb) AS agreed FROM cases GROUP BY ALL)
SELECT lab_a, lab_b, n AS compared, agreed, agreed / n AS agreement,
       (n * agreed - coalesce(s, 0)) / nullif(n * n - coalesce(s, 0), 0) AS kappa
FROM totals LEFT JOIN chance USING (lab_a, lab_b)
"""


def lab_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How well each two labs agree on the samples and variants that both report."""
    return reports.lab_agreement(_raw(spark, folder))


LOAD_CONTRIBUTION_SQL = f"""
WITH typed AS (SELECT * FROM ({TYPED_RAW_SQL}) WHERE fecha_copia IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, muestra, resultado, fecha_copia ORDER BY {NEWEST_FIRST_SQL}) AS rn,
         count(*) OVER (PARTITION BY id, muestra, resultado, fecha_copia) AS n
  FROM typed
), v AS (
  SELECT id, muestra, resultado, fecha_copia, n,
         struct_pack(chrom, pos, ref, alt, qual, filter, info, format, valor, origen) AS version
  FROM ranked WHERE rn = 1
), s AS (
  SELECT *, lag(fecha_copia) OVER w IS NULL AS is_new, lead(fecha_copia) OVER w IS NULL AS stands,
         version IS NOT DISTINCT FROM lag(version) OVER w AS same
  FROM v WINDOW w AS (PARTITION BY id, muestra, resultado ORDER BY fecha_copia)
)
SELECT fecha_copia, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys, count(*) FILTER (is_new) AS new_keys,
       count(*) FILTER (NOT is_new AND NOT same) AS changed_keys,
       count(*) FILTER (NOT is_new AND same) AS resent_keys, count(*) FILTER (stands) AS standing_keys
FROM s GROUP BY fecha_copia
"""

VARIANT_FREQUENCY_SQL = f"""
WITH newest AS (
  SELECT id, string_split(format, ':') AS names, string_split(valor, ':') AS vals FROM (
    SELECT *, row_number() OVER (PARTITION BY id, muestra ORDER BY {NEWEST_FIRST_SQL}) AS rn
    FROM ({TYPED_RAW_SQL}) WHERE id IS NOT NULL AND muestra IS NOT NULL
  ) WHERE rn = 1
), alleles AS (
  SELECT id, list_filter(string_split(replace(vals[list_position(names, 'GT')], '|', '/'), '/'),
                         lambda a: regexp_full_match(a, '[0-9]+')) AS known
  FROM newest
), n AS (
  SELECT id, coalesce(len(known), 0) AS known,
         coalesce(len(list_filter(known, lambda a: NOT regexp_full_match(a, '0+'))), 0) AS alt FROM alleles
)
SELECT id, count(*) FILTER (known > 0) AS samples, count(*) FILTER (alt > 0) AS carriers,
       CAST(sum(known) AS BIGINT) AS alleles, CAST(sum(alt) AS BIGINT) AS alt_alleles,
       CASE WHEN sum(known) > 0 THEN sum(alt) / sum(known) END AS frequency
FROM n GROUP BY id
"""


SAMPLE_CONCORDANCE_SQL = f"""
WITH newest AS (
  SELECT id, muestra, string_split(format, ':') AS names, string_split(valor, ':') AS vals FROM (
    SELECT *, row_number() OVER (PARTITION BY id, muestra ORDER BY {NEWEST_FIRST_SQL}) AS rn
    FROM ({TYPED_RAW_SQL}) WHERE id IS NOT NULL AND muestra IS NOT NULL
  ) WHERE rn = 1
), genotypes AS (
  SELECT id, muestra, vals[list_position(names, 'GT')] AS gt FROM newest
), doses AS (
  SELECT id, muestra, len(list_filter(string_split(replace(gt, '|', '/'), '/'),
                                      lambda a: NOT regexp_full_match(a, '0+'))) AS dose
  FROM genotypes WHERE regexp_full_match(gt, '[0-9]+[/|][0-9]+')
)
SELECT a.muestra AS muestra_a, b.muestra AS muestra_b, count(*) AS shared,
       count(*) FILTER (a.dose = b.dose) AS same, count(*) FILTER (abs(a.dose - b.dose) = 2) AS opposite,
       1 - sum(abs(a.dose - b.dose)) / (2 * count(*)) AS similarity
FROM doses a JOIN doses b ON a.id = b.id AND a.muestra < b.muestra GROUP BY ALL
"""


def sample_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """How far the genotypes of each two samples agree over the variants that they share."""
    return concordance.sample_concordance(_raw(spark, folder))


def load_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """What each load brought: new, changed and resent keys, and keys for which it still stands."""
    return reports.load_contribution(_strict(_raw(spark, folder).select(*RAW_COLUMNS)))


def variant_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Alternate allele frequency and carriers of each variant over all samples."""
    return reports.variant_frequency(_raw(spark, folder))
