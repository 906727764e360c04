"""Physical plans keep the shape the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freshlayer.plans import history, landing, loads, runs
from freshlayer.sources.layers import LayerStore
from freshlayer.spec import RAW_COLUMNS, RAW_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    text = plan(history.latest_per_key(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text
    before_exchange = text.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_exchange


def test_history_reports_stay_in_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (history.latest_per_key, history.keyed_upsert, history.column_profile,
                history.version_ties, runs.missed_weekly_runs):
        text = plan(job(spark, folder))
        assert "EvalPython" not in text and "MapInPandas" not in text


def test_key_report_reads_only_key_columns(spark, data_dir):
    text = plan(history.hot_keys_top(spark, f"{data_dir}/sf0.001"))
    schema = text.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in text else text
    assert "info" not in schema and "valor" not in schema


def test_as_of_filter_reaches_the_scan(spark, data_dir):
    df = history.state_as_of(spark, f"{data_dir}/sf0.001")
    assert "PushedFilters: [IsNotNull(fecha_copia), LessThanOrEqual(fecha_copia" in plan(df)


def test_day_filter_prunes_layer_partitions(spark, data_dir):
    layer = loads.layer_table_scan(spark, f"{data_dir}/sf0.001")
    picked = layer.where(F.col("day") == F.lit(dt.date(2024, 12, 30)))
    assert "PartitionFilters: [isnotnull(day" in plan(picked)
    expected = layer.where(F.to_date("fecha_copia") == F.lit(dt.date(2024, 12, 30))).count()
    assert picked.count() == expected


def test_merge_reads_the_history_once(spark, data_dir):
    text = plan(history.keyed_upsert(spark, f"{data_dir}/sf0.001"))
    assert text.count("raw_history.parquet") == 1
    assert text.count("current_state.parquet") == 1
    assert "Join" not in text


def test_fold_reads_only_new_runs(spark, scratch):
    store = LayerStore(spark, scratch)
    row = tuple(dt.datetime(2024, 1, 1) if c == "fecha_copia" else "x" for c in RAW_COLUMNS)
    for run in ("r1", "r2"):
        store.append_raw(spark.createDataFrame([row], RAW_SCHEMA), run)
    assert store.raw_runs() == {"r1", "r2"}
    delta = store.raw_of_runs({"r2"})
    assert "PartitionFilters: [isnotnull(run" in plan(delta) and "r2" in plan(delta)
    assert delta.count() == 1


def test_csv_scan_needs_no_shuffle(spark, data_dir):
    assert "Exchange" not in plan(landing.csv_string_scan(spark, f"{data_dir}/sf0.01"))
