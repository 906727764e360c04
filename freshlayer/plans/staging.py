"""Named jobs over staged delivery rows (deliveries as read, before any gate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.operators import quality
from freshlayer.session import ensure_utc, fresh_dir
from freshlayer.sources import tables
from freshlayer.spec import NULL_TOKENS, SOURCE_COLUMNS, STAGED_COLUMNS

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


# Staged rows with the reader's missing-value tokens turned into NULL.
NORMALIZED_SQL = (
    "SELECT delivery, line_no, "
    + ", ".join(f"{_nulled(c)} AS {c}" for c in SOURCE_COLUMNS)
    + ", fecha_copia FROM staged_rows"
)

NULL_TOKEN_NORMALIZE_SQL = NORMALIZED_SQL

# Load time of each delivery: 05:00 UTC on the date in its name plus its rank in seconds.
LOAD_TIMES_SQL = r"""
SELECT delivery,
       timezone('UTC', strptime(regexp_extract(delivery, '(\d{4}/\d{2}/\d{2})', 1), '%Y/%m/%d')
         + INTERVAL 5 HOUR + to_seconds(CAST(row_number() OVER (ORDER BY delivery) - 1 AS BIGINT))) AS fecha_copia
FROM (SELECT DISTINCT delivery FROM staged_rows)
"""

LOAD_TIMESTAMP_STAMP_SQL = f"""
SELECT s.delivery, s.line_no, t.fecha_copia
FROM staged_rows s JOIN ({LOAD_TIMES_SQL}) t USING (delivery)
"""

KEY_COMPLETENESS_GATE_SQL = f"""
SELECT delivery,
       count(*) FILTER (WHERE id IS NULL OR id = '') AS bad_id,
       count(*) FILTER (WHERE muestra IS NULL OR muestra = '') AS bad_muestra,
       count(*) FILTER (WHERE resultado IS NULL OR resultado = '') AS bad_resultado,
       count(*) FILTER (WHERE id IS NULL OR id = '' OR muestra IS NULL OR muestra = ''
                        OR resultado IS NULL OR resultado = '') = 0 AS passed,
       CASE WHEN count(*) FILTER (WHERE id IS NULL OR id = '') > 0 THEN 'id'
            WHEN count(*) FILTER (WHERE muestra IS NULL OR muestra = '') > 0 THEN 'muestra'
            WHEN count(*) FILTER (WHERE resultado IS NULL OR resultado = '') > 0 THEN 'resultado'
       END AS failed_on
FROM ({NORMALIZED_SQL}) GROUP BY delivery
"""

# Number-check failures of a row's pos and qual text.
BAD_POS_SQL = (
    r"(pos IS NOT NULL AND (NOT regexp_full_match(pos, '\s*[+-]?[0-9]+\s*') "
    r"OR TRY_CAST(regexp_replace(pos, '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL))"
)
BAD_QUAL_SQL = (
    r"(qual IS NOT NULL AND (NOT regexp_full_match(qual, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') "
    r"OR TRY_CAST(regexp_replace(qual, '^\s+|\s+$', '', 'g') AS DOUBLE) IS NULL))"
)

CAST_FAILURE_ROWS_SQL = f"""
SELECT delivery, line_no, 'pos' AS column, pos AS value FROM ({NORMALIZED_SQL}) WHERE {BAD_POS_SQL}
UNION ALL
SELECT delivery, line_no, 'qual' AS column, qual AS value FROM ({NORMALIZED_SQL}) WHERE {BAD_QUAL_SQL}
"""

_SRC = ", ".join(SOURCE_COLUMNS)
DELIVERY_ROW_COUNTS_SQL = f"""
SELECT delivery, count(*) AS rows,
       count(DISTINCT (id, muestra, resultado)) AS distinct_keys,
       count(*) - count(DISTINCT ({_SRC})) AS repeated_lines,
       (SELECT count(*) FROM (SELECT 1 FROM ({NORMALIZED_SQL}) i WHERE i.delivery = n.delivery
                              GROUP BY id, muestra, resultado HAVING count(*) >= 2)) AS tied_keys
FROM ({NORMALIZED_SQL}) n GROUP BY delivery
"""


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return tables.staged_rows(ensure_utc(spark), folder)


def null_token_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with the reader's missing-value tokens turned into NULL."""
    return quality.normalize_tokens(_staged(spark, folder)).select(*STAGED_COLUMNS)


def load_timestamp_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The load time of every staged row: one instant per delivery."""
    staged = _staged(spark, folder)
    return quality.stamp_load_times(staged).select("delivery", "line_no", "fecha_copia")


def key_completeness_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: NULL or empty key parts after token normalization, and the verdict."""
    return quality.key_completeness(quality.normalize_tokens(_staged(spark, folder)))


def cast_failure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: staged rows whose pos or qual text is not a number, per column.

    Those rows and the others are written apart under a fresh folder, whole; the bad
    values are named from the quarantine as written.
    """
    spark = ensure_utc(spark)
    normalized = quality.normalize_tokens(_staged(spark, folder))
    out = fresh_dir(spark, "cast-quarantine")
    failed = F.coalesce(quality.has_number_failure(), F.lit(False))
    routed = normalized.withColumn("quarantined", failed)
    routed.write.partitionBy("quarantined").parquet(out)
    return quality.number_failures(spark.read.schema(routed.schema).parquet(out).where("quarantined"))


def delivery_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: rows, distinct keys, repeated lines and keys tied on load time."""
    return quality.delivery_row_counts(quality.normalize_tokens(_staged(spark, folder)))
