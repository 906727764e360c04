"""Session settings the jobs rely on, and where they keep the tables they write.

Jobs never create their own ``SparkSession``; they take the caller's and only pin
the settings that change results (the UTC session zone).  Tables a job writes live
under the shared folder the cluster names in ``spark.checkpoint.dir``; only a local
session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: load days and run times are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_SENT_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application.

    Functions that run inside tasks are looked up there by name, so the Python workers
    must be able to import them, wherever Spark was started.  Nothing is sent if the
    package itself came from an archive: then ``--py-files`` has brought it already.
    """
    context, package = spark.sparkContext, os.path.dirname(os.path.abspath(__file__))
    if context.applicationId in _SENT_TO or not os.path.isdir(package):
        return
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="freshlayer-")), "freshlayer.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(package):
            for name in sorted(n for n in names if n.endswith(".py")):
                path = os.path.join(folder, name)
                out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _SENT_TO.add(context.applicationId)


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set up for a local session when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="freshlayer-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one job's written tables."""
    return f"{shared_dir(spark)}/freshlayer/{purpose}-{uuid.uuid4().hex[:12]}"
