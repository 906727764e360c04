"""Counters kept for each load, from which rows and distinct keys of any period follow.

A load's summary is its exact row count and a HyperLogLog sketch of its keys (16 KB at
most).  Sketches of several loads unite to that of all their keys, so a period is answered
from its summaries, and a new load adds a summary without a look at earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlayer.sources.layers import FileSystem, run_name
from freshlayer.spec import KEY, VERSION

# 2^14 registers: a standard error of 0.8 %, also after uniting sketches.
SKETCH_BITS = 14
SUMMARY = "load timestamp, rows bigint, keys binary"


def load_summaries(rows: DataFrame, key=KEY, version: str = VERSION) -> DataFrame:
    """``load, rows, keys`` for each load of ``rows``; rows without a load time are left out.

    NULL parts of a key equal each other and nothing else."""
    whole_key = F.to_json(F.struct(*key))  # leaves out NULL parts, names the others
    return rows.where(F.col(version).isNotNull()).groupBy(F.col(version).alias("load")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(whole_key, F.lit(SKETCH_BITS)).alias("keys")
    )


def weekly_counters(summaries: DataFrame, weeks_in_year: int = 52) -> DataFrame:
    """Loads, rows and distinct keys of each week from the first load's to the last one's.

    ``loads``, ``rows`` and ``total_rows`` (up to the week's end) are exact; ``keys``,
    ``year_keys`` (the ``weeks_in_year`` weeks that end with it) and ``total_keys`` are
    estimates.  Weeks begin on Monday, 00:00 UTC; those without a load are among them.
    Summaries of the same load add up.
    """
    weeks = summaries.groupBy(F.to_date(F.date_trunc("week", "load")).alias("week")).agg(
        F.count_distinct("load").alias("loads"), F.sum("rows").alias("rows"), F.hll_union_agg("keys").alias("keys")
    )
    all_weeks = weeks.agg(F.min("week").alias("a"), F.max("week").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.make_dt_interval(days=F.lit(7)))).alias("week")
    )
    upto = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each week
    year = Window.orderBy("week").rowsBetween(1 - weeks_in_year, Window.currentRow)
    count = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
    none = F.lit(0).cast("bigint")
    return all_weeks.join(weeks, "week", "left").select(
        "week", F.coalesce("loads", none).alias("loads"), F.coalesce("rows", none).alias("rows"),
        F.sum(F.coalesce("rows", none)).over(upto).alias("total_rows"),
        count(F.col("keys")).alias("keys"),
        count(F.hll_union_agg("keys").over(year)).alias("year_keys"),
        count(F.hll_union_agg("keys").over(upto)).alias("total_keys"),
    )


class LoadCounters:
    """Summaries of loads, kept as a table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, rows: DataFrame, name: str) -> None:
        """Summarise the loads in ``rows``.  Added again under the same ``name`` they replace
        what that name had added before."""
        summaries = load_summaries(rows).withColumn("batch", F.lit(run_name(name)))
        (
            summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path)
        )

    def summaries(self) -> DataFrame:
        if not FileSystem(self.spark).exists(self.path):
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY + ", batch string").parquet(self.path).drop("batch")

    def by_week(self) -> DataFrame:
        return weekly_counters(self.summaries())
