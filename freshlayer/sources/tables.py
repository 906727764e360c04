"""Readers for the layer tables stored as Parquet under one folder.

Each table is read with its fixed schema -- never inferred -- so a reader sees the
declared types even for an empty or freshly created table, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.spec import (
    INT_SCHEMA,
    LANDED_SCHEMA,
    LOG_SCHEMA,
    RAW_SCHEMA,
    STAGED_SCHEMA,
)

# Table name -> fixed schema, for the tables one folder of layer data holds.
TABLE_SCHEMAS = {
    "raw_history": RAW_SCHEMA,
    "current_state": INT_SCHEMA,
    "run_log": LOG_SCHEMA,
    "staged_rows": STAGED_SCHEMA,
    "landed_files": LANDED_SCHEMA,
    "weekly_rows": STAGED_SCHEMA,
    "inbox_files": LANDED_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def raw_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_history")


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "current_state")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_rows")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def weekly_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weekly_rows")


def inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbox_files")


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream: each new file of the table is
    picked up once, in order, and remembered in the query's checkpoint.

    A table stored as a folder of part files streams that folder; a table stored
    as a single file streams its parent folder filtered to that file name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def listed_files(files: DataFrame) -> DataFrame:
    """``listed``: the encoded path of every file that ``files`` reads, as in Spark's file
    metadata.  Files without a byte are among them, though no reader returns a row for them.

    The paths pass through the driver, whose file index holds them already."""
    paths = files.sparkSession.createDataFrame([(p,) for p in files.inputFiles()], "listed string")
    return paths.select(F.regexp_replace("listed", "^([a-z0-9]+):///", "$1:/").alias("listed"))


def relative_path(path: Column, folder: str, encoded: bool = True) -> Column:
    """A file's path below ``folder``, from the path that Spark gives for it."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))) if encoded else path
    below = re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", folder).rstrip("/")  # without scheme and host, which have several spellings
    return F.regexp_replace(plain, rf"^[a-z0-9]+:(//[^/]*)?\Q{below}\E/", "")


def landed_from_folder(
    spark: SparkSession, root: str, stream: bool = False, files_per_trigger: int = 1000
) -> DataFrame:
    """Delivered files under ``root`` (recursively) in the landed-files layout.

    Paths are made relative to ``root`` (``landing/...``, ``history/...``) so the delivery
    rules that look at the path prefix apply.  Spark's ``binaryFile`` reader leaves out files
    without a byte; they are added from its listing, so that an empty delivery is seen.

    ``stream=True`` returns a file stream that picks up each new file once, at most
    ``files_per_trigger`` per micro-batch (so a batch's file list stays bounded).  A stream
    does not see empty files.
    """
    reader = spark.readStream if stream else spark.read
    files = reader.format("binaryFile").option("recursiveFileLookup", "true")
    if stream:
        files = files.schema("path string, modificationTime timestamp, length bigint, content binary")
        files = files.option("maxFilesPerTrigger", files_per_trigger)
    files = files.load(root)
    landed = files.select(
        relative_path(F.col("path"), root, encoded=False).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
    return landed if stream else landed.unionByName(_empty_files(spark, files, root))


def _empty_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """The files that ``files`` lists but has no row for, in the landed-files layout."""
    path = F.url_decode(F.replace("listed", F.lit("+"), F.lit("%2B")))
    unread = listed_files(files).select(path.alias("path")).join(files.select("path"), "path", "left_anti")
    jvm, rows = spark._jvm, []
    for row in unread.collect():  # the empty files alone
        at = jvm.org.apache.hadoop.fs.Path(row.path)
        status = at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at)
        if status.getLen() == 0:
            rows.append((row.path, status.getModificationTime()))
    found = spark.createDataFrame(rows, "path string, modified bigint")
    return found.select(
        relative_path(F.col("path"), root, encoded=False).alias("path"),
        F.timestamp_millis("modified").alias("modification_time"),
        F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").alias("content"),
    )
