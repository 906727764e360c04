"""Approximate key statistics in one pass with bounded memory per task.

* Distinct keys: Spark's HyperLogLog++ (``approx_count_distinct``) over the key
  struct, whose registers merge map-side, so a shuffle moves one sketch per task.
* Quantiles: Spark's Greenwald-Khanna summary (``percentile_approx``).
* Heavy hitters: a Misra-Gries summary per partition with ``capacity`` counters,
  built batch by batch inside the task; summaries are mergeable, so summing them per
  key gives counts that undercount the truth by at most ``rows / (capacity + 1)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_keys(df: DataFrame, key, rsd: float) -> DataFrame:
    """One row: estimated distinct keys (a key with NULL parts counts) and exact rows."""
    return df.agg(
        F.approx_count_distinct(F.struct(*[F.col(k) for k in key]), rsd).alias("estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_keys_by(df: DataFrame, group, key, rsd: float) -> DataFrame:
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*[F.col(k) for k in key]), rsd).alias("keys"),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, probs, accuracy: int) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate quantiles ``p50``...

    A returned quantile's rank is within ``n / accuracy`` of the target rank.
    """
    names = [f"p{int(round(p * 100))}" for p in probs]
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("__q"))
        .select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    )


def _reduce(counters: dict, capacity: int) -> dict:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, drop the rest."""
    if len(counters) <= capacity:
        return counters
    cut = sorted(counters.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counters.items() if v > cut}


def misra_gries(df: DataFrame, key, capacity: int) -> DataFrame:
    """Per-partition heavy-hitter summaries: ``key..., count, is_total``.

    Each task keeps at most ``capacity`` counters; one extra row per task carries
    its exact row count (``is_total``), so the total comes from the same pass.
    """
    key = list(key)
    schema = T.StructType(
        [T.StructField(k, df.schema[k].dataType, True) for k in key]
        + [T.StructField("count", T.LongType(), False), T.StructField("is_total", T.BooleanType(), False)]
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            if not len(pdf):
                continue
            sizes = pdf.groupby(key, dropna=False, sort=False).size()
            for k, c in sizes.items():
                k = k if isinstance(k, tuple) else (k,)
                k = tuple(None if (isinstance(x, float) and x != x) else x for x in k)
                counters[k] = counters.get(k, 0) + int(c)
            counters = _reduce(counters, capacity)
        rows = [list(k) + [c, False] for k, c in counters.items()]
        rows.append([None] * len(key) + [total, True])
        out = pd.DataFrame(rows, columns=key + ["count", "is_total"])
        yield out.astype({k: object for k in key})

    return df.select(*key).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, key, share: float, error: float) -> DataFrame:
    """Every key with at least ``share`` of all rows (and none below ``share - error``),
    with a count within ``error`` of all rows of the truth.

    The per-task summaries are checkpointed (they hold at most ``capacity`` rows per
    task), so the total and the per-key sums come from one pass over the input.
    """
    key = list(key)
    capacity = int(1 / error)
    summaries = misra_gries(df, key, capacity).checkpoint(eager=True)
    total = summaries.where("is_total").select(F.sum("count")).scalar()
    est = summaries.where(~F.col("is_total")).groupBy(*key).agg(F.sum("count").cast("bigint").alias("est_rows"))
    return est.where(F.col("est_rows") >= F.lit(share - error) * total)
