"""Byte-for-byte archive of delivered files, partitioned by the run's UTC day.

Each file's run id is its name without directories and without ``.csv``; its
archive key is ``raw/YYYY/MM/DD/<run id>.csv`` for the run time's UTC date.  The
bytes are never decoded, so invalid UTF-8 survives, and zero-byte files are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def file_run_id(path: Column) -> Column:
    """``landing/2022/02/08/delivery_01.csv`` -> ``delivery_01``."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.csv$", "")


def archive_key(run_time: Column, run_id: Column) -> Column:
    return F.concat(F.lit("raw/"), F.date_format(run_time, "yyyy/MM/dd"), F.lit("/"), run_id, F.lit(".csv"))


def archive_rows(files: DataFrame, run_time, run_id: Column | None = None) -> DataFrame:
    """``path, archive_key, day, length, content`` for each file at ``run_time``."""
    t = F.lit(run_time).cast("timestamp") if not isinstance(run_time, Column) else run_time
    rid = run_id if run_id is not None else file_run_id(F.col("path"))
    return files.select(
        "path",
        archive_key(t, rid).alias("archive_key"),
        F.to_date(t).alias("day"),
        F.octet_length("content").cast("bigint").alias("length"),
        "content",
    )


def compare_archive(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Per landed path: archived at all, same length, same bytes.

    Both sides are reduced to ``path, length, sha-256`` before the join, so only
    fixed-size digests cross the shuffle, not file contents.
    """
    left = landed.select(
        "path",
        F.col("length").alias("l_length"),
        F.sha2("content", 256).alias("l_digest"),
        F.octet_length("content").alias("l_bytes"),
    )
    right = archived.select(
        "path",
        F.col("length").alias("a_length"),
        F.sha2("content", 256).alias("a_digest"),
        F.octet_length("content").alias("a_bytes"),
        F.lit(True).alias("archived"),
    )
    joined = left.join(right, "path", "left")
    return joined.select(
        "path",
        F.coalesce(F.col("archived"), F.lit(False)).alias("archived"),
        F.coalesce(F.col("a_length") == F.col("l_length"), F.lit(False)).alias("same_length"),
        F.coalesce(
            (F.col("a_digest") == F.col("l_digest")) & (F.col("a_bytes") == F.col("l_bytes")),
            F.lit(False),
        ).alias("same_bytes"),
    )
