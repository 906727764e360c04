"""Folder-backed layer tables on plain Parquet: appends, snapshots and day partitions.

Layout under one root folder (any Hadoop file system the cluster shares)::

    raw/day=YYYY-MM-DD/run=<run id>/part-*.parquet       append-only history
    logs/day=YYYY-MM-DD/run=<run id>/part-*.parquet      one audit row per run
    archive/day=YYYY-MM-DD/run=<run id>/part-*.parquet   delivered bytes
    int/version-<seq>-<run tag>/day=YYYY-MM-DD/...       current-state snapshots
    copies/version-<seq>-<run tag>/{rows,runs}/          rows that INT holds several times
    final/version-<seq>-<run tag>/day=YYYY-MM-DD/...     published snapshots
    dedup/version-<seq>-<run tag>/{rows,runs}/           newest typed row per key of
                                                         RAW, and the RAW runs it covers

Appends write only their own ``(day, run)`` partitions with dynamic partition
overwrite, so a run that is repeated after a crash replaces its own rows instead of
adding them twice, and never touches another run's rows.

INT and FINAL are replaced wholesale: each replacement is written to a new version
folder, and readers take the newest version whose ``_SUCCESS`` marker exists.  A
reader therefore sees either the old or the new snapshot, never a mix, and a key
whose load day changed leaves no stale row behind in its old day.  Old versions
are left in place for the operator to expire.  One writer per root is assumed.

A row with an incomplete key matches nothing, so each run adds a copy of it to INT.  The
copies that the runs of one batch add differ in their lineage alone: such a row is kept
once, beside the names of those runs, and :meth:`LayerStore.current` shows every copy.

A store can sit on top of existing tables (``raw_base``, ``int_base``,
``log_base``): their rows are part of the layer, and new rows go under the root.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlayer.functions.text import load_day
from freshlayer.spec import (
    INT_COLUMNS,
    INT_SCHEMA,
    LOG_COLUMNS,
    LOG_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    TYPED_RAW_SCHEMA,
    VARIANT_CALLS,
)

# Name under which the base history (rows that predate the store) is folded.
BASE_RUN = "__base__"

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("archive_key", T.StringType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])


def _with_fields(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


_DAY = T.StructField("day", T.DateType(), True)
_RUN = T.StructField("run", T.StringType(), True)
_BATCH = T.StructField("batch", T.StringType(), True)
COPIED_SCHEMA = T.StructType([f for f in INT_SCHEMA if f.name not in VARIANT_CALLS.lineage] + [_BATCH])


def by_day(df: DataFrame) -> DataFrame:
    """Group rows of one load day into the same write tasks before a day-partitioned
    write, so each day becomes a few files instead of one per task; adaptive
    execution splits a day that is too large and merges small ones."""
    return df.hint("rebalance", "day")


def run_tag(run_id: str) -> str:
    """Short, path-safe tag naming a run in snapshot folder names."""
    return hashlib.sha1(run_id.encode("utf-8")).hexdigest()[:16]


# Longer run ids are cut and hashed in folder names, which file systems limit; tables keep them whole.
LONGEST_RUN_NAME = 80
# A repeated run's rows go to a folder of their own, named after the run and the repetition.
_REPEATED = re.compile(r"(.*)~load-(\d+)", re.DOTALL)


def run_name(run_id: str | Column) -> str | Column:
    """The name under which a run's folders are kept: its id, unless that is too long."""
    if isinstance(run_id, Column):
        short = F.concat(F.substring(run_id, 1, 30), F.lit("-"), F.substring(F.sha2(run_id, 256), 1, 40))
        return F.when(F.octet_length(run_id) <= LONGEST_RUN_NAME, run_id).otherwise(short)
    if len(run_id.encode()) <= LONGEST_RUN_NAME:
        return run_id
    return f"{run_id[:30]}-{hashlib.sha256(run_id.encode()).hexdigest()[:40]}"


def run_of_load(name: str) -> str:
    """The name of the run that a load belongs to, whether it is its first load or a repeated one."""
    found = _REPEATED.fullmatch(name)
    return found[1] if found else name


def newest_loads(names: set[str]) -> tuple[set[str], int]:
    """Of each run's loads the newest, and the highest load number so far (the first is 1)."""
    loads: dict[str, tuple[int, str]] = {}
    for name in names:
        found = _REPEATED.fullmatch(name)
        run, number = (found[1], int(found[2])) if found else (name, 1)
        loads[run] = max(loads.get(run, (0, "")), (number, name))
    return {name for _, name in loads.values()}, max((n for n, _ in loads.values()), default=0)


class FileSystem:
    """The few Hadoop file-system calls the store needs (listing and markers)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        path = self._path(p)
        return bool(path.getFileSystem(self._conf).exists(path))

    def partition_values(self, p: str, depth: int, name: str) -> set[str]:
        """Values of partition column ``name`` found ``depth`` folder levels below
        ``p`` (a listing of folder names; no data file is opened)."""
        path = self._path(p + "/*" * (depth - 1) + f"/{name}=*")
        fs = path.getFileSystem(self._conf)
        found = fs.globStatus(path) or []
        unescape = self._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        return {unescape(st.getPath().getName().split("=", 1)[1]) for st in found if st.isDirectory()}

    def children(self, p: str) -> list[str]:
        path = self._path(p)
        fs = path.getFileSystem(self._conf)
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


@dataclass
class Copies:
    """Rows that several runs of a batch added to INT, each as a copy with its own lineage."""

    rows: DataFrame  # INT columns without lineage, and `batch`
    runs: DataFrame  # `batch, run`: the runs that added a copy of each of the batch's rows

    def of(self, runs: DataFrame) -> DataFrame:
        """The copies that ``runs`` added."""
        stamped = self.rows.join(F.broadcast(runs), "batch")
        return stamped.withColumns({"ingestion_id": F.col("run"), "source_file": F.col("run")}).select(*INT_COLUMNS)

    def every(self) -> DataFrame:
        return self.of(self.runs)

    def newest(self) -> DataFrame:
        """Of each row the copy that FINAL prefers: the one with the greatest lineage."""
        return self.of(self.runs.groupBy("batch").agg(F.max("run").alias("run")))

    def plus(self, other: Copies | None) -> Copies:
        return self if other is None else Copies(self.rows.unionByName(other.rows), self.runs.unionByName(other.runs))


class LayerStore:
    """RAW, INT, FINAL, LOGS and the archive as folders under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_base: DataFrame | None = None,
        int_base: DataFrame | None = None,
        log_base: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self.raw_base = raw_base
        self.int_base = int_base
        self.log_base = log_base
        # Committed versions never change, so one file listing per version suffices.
        self._opened: dict[str, DataFrame] = {}

    # ----------------------------------------------------------------- paths
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # --------------------------------------------------------------- appends
    def _append(self, table: str, df: DataFrame, run_id, day_col) -> None:
        run = run_name(run_id if isinstance(run_id, Column) else F.lit(run_id))
        (
            df.withColumns({"day": day_col, "run": run})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "run")
            .parquet(self.path(table))
        )

    def _read_appended(self, table: str, schema: T.StructType) -> DataFrame | None:
        if not self.fs.exists(self.path(table)):
            return None
        full = _with_fields(schema, _DAY, _RUN)
        return self.spark.read.schema(full).parquet(self.path(table))

    def append_raw(self, batch: DataFrame, run_id) -> None:
        """Append a batch of RAW rows as run ``run_id`` (a name, or a column naming
        each row's run), partitioned by load day.

        A run that is loaded again keeps its earlier rows on disk but no longer shows
        them: the new load counts instead, whatever days its rows have, and the merge
        notices that a run it had covered has changed.
        """
        run = run_name(run_id if isinstance(run_id, Column) else F.lit(run_id))
        rows = batch.select(*RAW_COLUMNS, run.alias("run"))
        held = self.fs.partition_values(self.path("raw"), 2, "run")
        if held:
            known = self.spark.createDataFrame(sorted({(run_of_load(n), True) for n in held}), "run string, held boolean")
            again = F.concat("run", F.lit(f"~load-{newest_loads(held)[1] + 1}"))
            rows = rows.join(known, "run", "left").withColumn("run", F.when(F.col("held"), again).otherwise(F.col("run")))
        self._append("raw", rows.select(*RAW_COLUMNS, "run"), F.col("run"), load_day("fecha_copia"))

    def _raw_loads(self) -> DataFrame | None:
        """Appended RAW rows with their ``run``, without loads that a later one replaced."""
        appended = self._read_appended("raw", RAW_SCHEMA)
        held = self.fs.partition_values(self.path("raw"), 2, "run")
        replaced = sorted(held - newest_loads(held)[0])
        return appended.where(~F.col("run").isin(replaced)) if replaced else appended

    def raw(self) -> DataFrame:
        """All of RAW: the base table plus every appended run."""
        parts = [self.raw_base.select(*RAW_COLUMNS)] if self.raw_base is not None else []
        appended = self._raw_loads()
        if appended is not None:
            parts.append(appended.select(*RAW_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_log(self, rows: DataFrame, run_id) -> None:
        """Log runs: ``run_id`` is a name or a column naming each row's run."""
        self._append("logs", rows.select(*LOG_COLUMNS), run_id, F.to_date("fecha_proceso"))

    def logs(self) -> DataFrame:
        parts = [self.log_base.select(*LOG_COLUMNS)] if self.log_base is not None else []
        appended = self._read_appended("logs", LOG_SCHEMA)
        if appended is not None:
            parts.append(appended.select(*LOG_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def logged_runs(self) -> set[str]:
        """Run ids that already have an audit row under this root.

        Read from the ``run=`` folder names, so no log row is scanned; the set grows
        with the number of runs, not with data.
        """
        return self.fs.partition_values(self.path("logs"), 2, "run")

    def append_archive(self, files: DataFrame, run_id: str | Column) -> None:
        """Keep delivered bytes: rows of ``path, archive_key, day, length, content``.

        ``run_id`` is a name or a column naming each file's run."""
        self._append(
            "archive",
            files.select("path", "archive_key", "length", "content", "day"),
            run_id,
            F.col("day"),
        )

    def archive(self) -> DataFrame:
        appended = self._read_appended("archive", ARCHIVE_SCHEMA)
        if appended is None:
            schema = _with_fields(ARCHIVE_SCHEMA, _DAY, _RUN)
            return self.spark.createDataFrame([], schema)
        return appended

    # ------------------------------------------------------------- snapshots
    def _versions(self, table: str) -> list[str]:
        base = self.path(table)
        names = [n for n in self.fs.children(base) if n.startswith("version-")]
        return [n for n in names if self.fs.exists(f"{base}/{n}/_SUCCESS")]

    def _version_path(self, table: str, exclude_run: str | None = None) -> str | None:
        names = self._versions(table)
        if exclude_run is not None:
            tag = run_tag(exclude_run)
            names = [n for n in names if not n.endswith(f"-{tag}")]
        return f"{self.path(table)}/{names[-1]}" if names else None

    def replace(self, table: str, df: DataFrame, run_id: str, copies: Copies | None = None) -> str:
        """Publish ``df`` as the new version of snapshot ``table``, partitioned by load day.

        ``copies`` (of INT only) belong to the same version and are written first."""
        names = self.fs.children(self.path(table)) + self.fs.children(self.path("copies"))
        seqs = [int(n.split("-")[1]) for n in names if n.startswith("version-")]
        seq = (max(seqs) + 1) if seqs else 1
        version = f"version-{seq:08d}-{run_tag(run_id)}"
        target = f"{self.path(table)}/{version}"
        if copies is not None:
            copies.rows.write.parquet(f"{self.path('copies')}/{version}/rows")
            copies.runs.coalesce(1).write.parquet(f"{self.path('copies')}/{version}/runs")
        by_day(df.select(*INT_COLUMNS).withColumn("day", load_day("fecha_copia"))).write.partitionBy(
            "day"
        ).parquet(target)
        return target

    def snapshot(self, table: str, before_run: str | None = None) -> DataFrame | None:
        """Newest committed version of ``table``; with ``before_run``, the newest one
        that run did not write (the state a repeated run must start from)."""
        p = self._version_path(table, exclude_run=before_run)
        if p is None:
            return None
        if p not in self._opened:
            self._opened[p] = self.spark.read.schema(_with_fields(INT_SCHEMA, _DAY)).parquet(p).select(*INT_COLUMNS)
        return self._opened[p]

    def state(self, before_run: str | None = None) -> tuple[DataFrame, Copies | None]:
        """INT as it is stored: its rows and, apart from them, further copies of some."""
        snap = self.snapshot("int", before_run)
        if snap is not None:
            version = self._version_path("int", before_run).rsplit("/", 1)[1]
            held = f"{self.path('copies')}/{version}"
            if not self.fs.exists(held):
                return snap, None
            rows = self.spark.read.schema(COPIED_SCHEMA).parquet(f"{held}/rows")
            return snap, Copies(rows, self.spark.read.schema("batch string, run string").parquet(f"{held}/runs"))
        if self.int_base is not None:
            return self.int_base.select(*INT_COLUMNS), None
        return self.spark.createDataFrame([], INT_SCHEMA), None

    def current(self, before_run: str | None = None) -> DataFrame:
        """INT: its newest snapshot, else the base table, else an empty table."""
        rows, copies = self.state(before_run)
        return rows if copies is None else rows.unionByName(copies.every())

    def contenders(self) -> DataFrame:
        """The rows of INT that may be the newest of their key: of equal copies only one."""
        rows, copies = self.state()
        return rows if copies is None else rows.unionByName(copies.newest())

    def final(self) -> DataFrame | None:
        return self.snapshot("final")

    # ------------------------------------------------------ dedup index
    def raw_runs(self) -> set[str]:
        """Loads that make up RAW (``BASE_RUN`` for the base table), from folder names."""
        runs = newest_loads(self.fs.partition_values(self.path("raw"), 2, "run"))[0]
        if self.raw_base is not None:
            runs.add(BASE_RUN)
        return runs

    def raw_of_runs(self, runs: set[str]) -> DataFrame:
        """RAW rows of the given runs only (partition pruning on ``run``)."""
        parts = []
        if BASE_RUN in runs and self.raw_base is not None:
            parts.append(self.raw_base.select(*RAW_COLUMNS))
        others = sorted(r for r in runs if r != BASE_RUN)
        appended = self._read_appended("raw", RAW_SCHEMA) if others else None
        if appended is not None:
            parts.append(appended.where(F.col("run").isin(others)).select(*RAW_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def dedup_index(self, before_run: str | None = None) -> tuple[DataFrame, set[str]] | None:
        """The newest deduplicated history and the RAW runs folded into it; with
        ``before_run``, the newest one that run did not write."""
        base = self.path("dedup")
        names = [n for n in self.fs.children(base) if n.startswith("version-")
                 and self.fs.exists(f"{base}/{n}/rows/_SUCCESS")]
        if before_run is not None:
            names = [n for n in names if not n.endswith(f"-{run_tag(before_run)}")]
        if not names:
            return None
        target = f"{base}/{names[-1]}"
        runs = {r["run"] for r in self.spark.read.schema("run string").parquet(f"{target}/runs").collect()}
        return self.spark.read.schema(TYPED_RAW_SCHEMA).parquet(f"{target}/rows"), runs

    def replace_dedup(self, rows: DataFrame, runs: set[str], run_id: str) -> DataFrame:
        """Write a new dedup version (it counts once ``rows/_SUCCESS`` exists) and
        return its rows as written."""
        names = self.fs.children(self.path("dedup"))
        seqs = [int(n.split("-")[1]) for n in names if n.startswith("version-")]
        seq = (max(seqs) + 1) if seqs else 1
        target = f"{self.path('dedup')}/version-{seq:08d}-{run_tag(run_id)}"
        self.spark.createDataFrame([(r,) for r in sorted(runs)], "run string").coalesce(1).write.parquet(
            f"{target}/runs"
        )
        rows.select(*RAW_COLUMNS).write.parquet(f"{target}/rows")
        return self.spark.read.schema(TYPED_RAW_SCHEMA).parquet(f"{target}/rows")


def scan_layer(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    seed: DataFrame | None = None,
    version: str = "fecha_copia",
) -> DataFrame:
    """Scan a day-partitioned layer table with its fixed schema plus ``day``.

    An absent table is first created -- empty, or holding ``seed`` -- so a scan
    never fails for lack of a table and never infers a schema.  ``day`` is the
    partition column, so a filter on it prunes whole folders.
    """
    fs = FileSystem(spark)
    if not fs.exists(path):
        rows = seed if seed is not None else spark.createDataFrame([], schema)
        by_day(rows.select(*schema.names).withColumn("day", load_day(version))).write.partitionBy(
            "day"
        ).parquet(path)
    return spark.read.schema(_with_fields(schema, _DAY)).parquet(path)
