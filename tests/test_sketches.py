"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from freshlayer.operators import sketches
from freshlayer.plans import sketches as jobs
from freshlayer.spec import KEY


def skewed(spark, n=60000, seed=7):
    """Made-up keys: one key holds a third of all rows, a few hold ~1-2%, the rest are rare."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u = rnd.random()
        if u < 1 / 3:
            k = ("hot", "S", "POS")
        elif u < 0.36:
            k = ("warm1", "S", "POS")
        elif u < 0.3705:
            k = ("edge", None, "POS")
        elif u < 0.3785:
            k = ("cold", "S", "NEG")
        else:
            k = (f"id{rnd.randrange(20000)}", f"S{rnd.randrange(3)}", rnd.choice(["POS", "NEG", None]))
        rows.append(k)
    return spark.createDataFrame(rows, "id string, muestra string, resultado string").repartition(6)


def test_heavy_hitters_find_every_key_over_one_percent(spark):
    df = skewed(spark)
    n = df.count()
    exact = {tuple(r[:3]): r["c"] for r in df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {tuple(r[:3]): r["est_rows"] for r in sketches.heavy_hitters(df, KEY, 0.01, 0.001).collect()}
    must = {k for k, c in exact.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_distinct_keys_within_two_percent(spark):
    df = skewed(spark)
    exact = df.select(*KEY).distinct().count()
    est = sketches.approx_distinct_keys(df, KEY, jobs.UNIQUE_KEYS_RSD).first()["estimate"]
    assert abs(est - exact) <= 0.02 * exact


def test_quantile_ranks_within_one_percent(spark):
    rnd = random.Random(3)
    rows = [("POS" if i % 3 else None, rnd.expovariate(0.02)) for i in range(20000)]
    df = spark.createDataFrame(rows, "resultado string, qual double")
    got = sketches.approx_quantiles(df, "resultado", "qual", (0.5, 0.9, 0.99), jobs.QUANTILE_ACCURACY)
    for r in got.collect():
        values = sorted(q for g, q in rows if g == r["resultado"])
        n = len(values)
        assert r["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = sum(v <= r[col] for v in values)
            assert abs(rank - p * n) <= 0.01 * n


def test_jobs_on_the_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{folder}/raw_history.parquet")
    exact = raw.select(*KEY).distinct().count()
    est = jobs.approx_unique_keys(spark, folder).first()
    assert abs(est["estimate"] - exact) <= 0.02 * exact and est["rows"] == raw.count()
    hot = jobs.approx_hot_keys(spark, folder).collect()
    assert ("rs7100042", "CTRL-0001", "POS") in {tuple(r[:3]) for r in hot}
    per_day = jobs.approx_keys_per_day(spark, folder).collect()
    assert sum(r["rows"] for r in per_day) == raw.where("fecha_copia IS NOT NULL").count()
