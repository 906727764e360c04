"""Named jobs over landed delivery files (path, modification time, length, bytes).

Paths under ``landing/`` are source deliveries (13 columns bound by header name);
paths under ``history/`` are backfill files (14 columns bound by position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.operators import quality
from freshlayer.session import ensure_utc, fresh_dir
from freshlayer.sources import archive as archiving
from freshlayer.sources import backfill
from freshlayer.sources import tables
from freshlayer.sources.csv_files import parse_landed
from freshlayer.sources.layers import LayerStore
from freshlayer.spec import SOURCE_COLUMNS

LANDING_PREFIX = "landing/"
HISTORY_PREFIX = "history/"
# Run time of the archiving jobs (a scheduled Monday 05:00 UTC slot).
ARCHIVE_RUN_TIME = "2025-01-06 05:00:00"

BIND_NAMES = list(SOURCE_COLUMNS) + ["fecha_copia"]


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_files(ensure_utc(spark), folder)


def deliveries(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("path").startswith(LANDING_PREFIX))


def parsed_deliveries(landed: DataFrame) -> DataFrame:
    return parse_landed(deliveries(landed), BIND_NAMES)


def utf8_validity_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: whether its bytes (after a BOM) are UTF-8, and the first bad byte."""
    return quality.utf8_report(parse_landed(_landed(spark, folder), BIND_NAMES))


def lowercase_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header names of every delivery as written and as bound after lower-casing."""
    return quality.header_names(parsed_deliveries(_landed(spark, folder)))


def required_columns_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: expected columns missing from its header and unexpected ones."""
    return quality.required_columns(parsed_deliveries(_landed(spark, folder)))


def non_empty_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: data records after the header, and whether there is any."""
    return quality.non_empty(parsed_deliveries(_landed(spark, folder)))


def csv_dialect_check(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records in every landed file: wrong widths, repeated names, blank lines."""
    return quality.dialect_problems(parse_landed(_landed(spark, folder), BIND_NAMES))


def delivery_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: accepted or not, and the first gate that rejects it."""
    return quality.gate_report(parsed_deliveries(_landed(spark, folder)))


def csv_string_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable delivery parsed into string rows bound by lower-cased header name."""
    return quality.scan_records(parsed_deliveries(_landed(spark, folder)), clean_only=True)


def source_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every delivery's bytes under ``raw/YYYY/MM/DD/<run id>.csv``; read it back."""
    spark = ensure_utc(spark)
    store = LayerStore(spark, fresh_dir(spark, "archive"))
    files = archiving.archive_rows(deliveries(_landed(spark, folder)), ARCHIVE_RUN_TIME)
    store.append_archive(files, "archive")
    return store.archive().select("path", "archive_key", "day", "length", "content")


def archive_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every delivery, read the archive back and compare it with the landed bytes."""
    spark = ensure_utc(spark)
    landed = deliveries(_landed(spark, folder))
    store = LayerStore(spark, fresh_dir(spark, "archive-check"))
    store.append_archive(archiving.archive_rows(landed, ARCHIVE_RUN_TIME), "archive")
    return archiving.compare_archive(landed, store.archive())


def backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history backfill files into RAW by position, without gates.

    The rows are appended to a RAW layer under a fresh folder (on top of the
    existing history) and returned with their file path and record number.
    """
    spark = ensure_utc(spark)
    landed = _landed(spark, folder).where(F.col("path").startswith(HISTORY_PREFIX))
    store = LayerStore(spark, fresh_dir(spark, "backfill"), raw_base=tables.raw_history(spark, folder))
    loaded = backfill.load(store, landed)
    return loaded


def backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history files of the inbox into RAW; per file, the rows loaded or why none were."""
    spark = ensure_utc(spark)
    files = tables.inbox_files(spark, folder).where(F.col("path").startswith(HISTORY_PREFIX))
    store = LayerStore(spark, fresh_dir(spark, "backfill-report"))
    return backfill.load_and_report(store, files)
