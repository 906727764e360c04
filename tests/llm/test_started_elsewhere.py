"""Spark may be started in any folder: the executors still find the operators' functions."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
import corpus_pipeline
from freshlayer.llm import jobs

spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
made = {n: f for n, f in vars(jobs).items() if getattr(f, "__module__", "") == jobs.__name__ and not n.startswith("_")}
for name, job in {**made, "pipeline": corpus_pipeline.run}.items():
    print(name, job(spark, sys.argv[2]).count())
"""


def test_all_jobs_run_from_another_folder(data_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, root, f"{data_dir}/sf0.001"], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]
    rows = dict(line.rsplit(" ", 1) for line in run.stdout.splitlines() if line)
    assert len(rows) == 13 and all(int(n) > 0 for n in rows.values()), rows
