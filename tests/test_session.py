"""Session helpers: the UTC zone and the shared folder for written tables."""

from __future__ import annotations

from freshlayer.session import ensure_utc, fresh_dir, shared_dir


def test_utc_is_pinned(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_written_tables_go_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/freshlayer/job-")
