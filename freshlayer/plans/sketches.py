"""Named approximate jobs over the history: distinct keys, quantiles, heavy hitters.

Each states its error: the distinct-key counts use HyperLogLog++ at a relative
standard deviation of half the stated bound (so the bound holds at about 95%), the
quantiles a rank error of a tenth of the stated one, and the heavy hitters a
Misra-Gries summary with 1000 counters per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.functions.text import load_day
from freshlayer.operators import sketches
from freshlayer.operators.counters import LoadCounters
from freshlayer.operators.typing import strict_type_cast
from freshlayer.session import ensure_utc, fresh_dir, shared_dir
from freshlayer.sources import tables
from freshlayer.spec import KEY, RAW_COLUMNS

# Relative standard deviations: 2% and 5% bounds at about two standard errors.
UNIQUE_KEYS_RSD = 0.01
KEYS_PER_DAY_RSD = 0.02
QUANTILE_ACCURACY = 1000
HOT_SHARE = 0.01
HOT_ERROR = 0.001


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_history(ensure_utc(spark), folder)


def approx_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct business keys of the history, and its exact row count."""
    return sketches.approx_distinct_keys(_raw(spark, folder), KEY, UNIQUE_KEYS_RSD)


def approx_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC load day: exact rows and estimated distinct keys."""
    raw = _raw(spark, folder).where(F.col("fecha_copia").isNotNull())
    return sketches.approx_distinct_keys_by(
        raw.withColumn("day", load_day("fecha_copia")), "day", KEY, KEYS_PER_DAY_RSD
    )


def approx_qual_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per result value: quality-score count and approximate p50, p90 and p99."""
    typed = strict_type_cast(_raw(spark, folder).select(*RAW_COLUMNS))
    return sketches.approx_quantiles(typed, "resultado", "qual", (0.5, 0.9, 0.99), QUANTILE_ACCURACY)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every key holding at least 1% of history rows, counts within 0.1% of all rows."""
    spark = ensure_utc(spark)
    shared_dir(spark)
    return sketches.heavy_hitters(_raw(spark, folder), KEY, HOT_SHARE, HOT_ERROR)


def history_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: loads, rows and distinct keys, of the week, the year that ends with it and all time.

    A summary is written for each load; the report reads these alone."""
    counters = LoadCounters(ensure_utc(spark), fresh_dir(spark, "counters"))
    counters.add(_raw(spark, folder), "history")
    return counters.by_week()
