"""Genotypes of all samples compared pairwise, to find swapped, repeated and related ones.

A variant that few of the samples have joins them: a row for each pair is then about what
the result itself holds.  For a variant that many have, that would be far too many rows.
There the samples are split into blocks and the variants into chunks; a task compares two
blocks over one chunk by matrix products, and only its counts for each pair of samples
travel on.  A genotype is copied once for each block, not for each sample, and a task's
share stays the same size however many samples or variants there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlayer.operators.reports import genotypes
from freshlayer.session import fresh_dir

# A matrix product costs about as much as a row for each pair where one sample in so many has the variant.
COMMON = 32
COUNTS = "muestra_a string, muestra_b string, shared bigint, same bigint, opposite bigint"


def sample_concordance(raw: DataFrame, block: int = 256, chunk: int = 1024) -> DataFrame:
    """Per two samples that share a variant: how many they share, at how many their
    doses are equal or opposite, and a similarity from 0 (all opposite) to 1 (all equal).

    The dose is the number of alternate alleles of a genotype of exactly two known ones.
    ``block`` samples and ``chunk`` variants are about what one side of a task holds.
    The doses, one small row for each genotype, are written once and read by each step.
    """
    whole = (F.size("alleles") == 2) & F.forall("alleles", lambda a: a.rlike("^[0-9]+$"))
    doses = genotypes(raw).where(whole).select(
        "id", "muestra", F.size(F.filter("alleles", lambda a: ~a.rlike("^0+$"))).alias("dose")
    )
    path = fresh_dir(raw.sparkSession, "doses")
    doses.write.parquet(path)
    doses = raw.sparkSession.read.schema(doses.schema).parquet(path)
    samples = doses.agg(F.approx_count_distinct("muestra")).scalar()
    common = doses.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * COMMON > samples).select("id")
    counts = _joined(doses.join(common, "id", "left_anti")).unionByName(
        _multiplied(doses.join(common, "id", "left_semi"), block, chunk)
    )
    totals = counts.groupBy("muestra_a", "muestra_b").agg(*[F.sum(c).alias(c) for c in ("shared", "same", "opposite")])
    apart = F.col("shared") - F.col("same") + F.col("opposite")  # doses differ by 1, opposite ones by 2
    return totals.withColumn("similarity", 1 - apart / (2 * F.col("shared")))


def _joined(doses: DataFrame) -> DataFrame:
    """The counts of each two samples, from a row for each variant that they share."""
    a, b = (doses.select("id", F.col("muestra").alias(f"muestra_{s}"), F.col("dose").alias(f"dose_{s}")) for s in "ab")
    apart = F.abs(F.col("dose_a") - F.col("dose_b"))
    return a.join(b, "id").where("muestra_a < muestra_b").groupBy("muestra_a", "muestra_b").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(apart == 0).alias("same"), F.count_if(apart == 2).alias("opposite")
    )


def _multiplied(doses: DataFrame, block: int, chunk: int) -> DataFrame:
    """The counts of each two samples over each chunk of variants, from matrix products."""
    def parts(name, size):
        return doses.agg(F.ceil((F.approx_count_distinct(name) + 1) / size).cast("int").alias("n")).scalar()

    placed = doses.withColumns({
        "blocks": parts("muestra", block),
        "chunk": F.pmod(F.xxhash64("id"), parts("id", chunk)),
    }).withColumn("block", F.pmod(F.xxhash64("muestra"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "muestra", "dose", "block", "chunk",
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
    )

    def compare(key, rows):
        first, second, _ = key
        names, sample = np.unique(rows["muestra"].to_numpy(dtype=object), return_inverse=True)
        variant = pd.factorize(rows["id"])[0]
        # One 0/1 matrix of samples by variants for each dose; products of them are counts.
        has = np.zeros((3, len(names), variant.max() + 1), dtype=np.float32)
        has[rows["dose"].to_numpy(), sample, variant] = 1
        block_of = np.zeros(len(names), dtype=np.int64)
        block_of[sample] = rows["block"].to_numpy()
        left, right = np.flatnonzero(block_of == first), np.flatnonzero(block_of == second)
        a, b = has[:, left], has[:, right].transpose(0, 2, 1)
        shared = a.sum(axis=0) @ b.sum(axis=0)
        same = (a @ b).sum(axis=0)
        opposite = a[0] @ b[2] + a[2] @ b[0]
        wanted = shared > 0
        if first == second:
            wanted &= left[:, None] < right
        i, j = np.nonzero(wanted)
        return pd.DataFrame({
            "muestra_a": names[np.minimum(left[i], right[j])], "muestra_b": names[np.maximum(left[i], right[j])],
            **{name: found[i, j].astype(np.int64) for name, found in
               (("shared", shared), ("same", same), ("opposite", opposite))},
        })

    return met.groupBy("first", "second", "chunk").applyInPandas(compare, COUNTS)
