"""Every job that has expected-result SQL returns exactly what the SQL returns.

The SQL runs on DuckDB over the same Parquet tables; results are compared as
multisets of rows with the same column names, on the clean and the odd data.
"""

from __future__ import annotations

import pytest

from freshlayer.plans import history, loads, repairs, runs, staging
from helpers import duck, rows_of, sql_rows

CASES = {
    "load_contribution": (history.load_contribution, history.LOAD_CONTRIBUTION_SQL),
    "variant_frequency": (history.variant_frequency, history.VARIANT_FREQUENCY_SQL),
    "run_incidents": (runs.run_incidents, runs.RUN_INCIDENTS_SQL),
    "unlogged_growth": (runs.unlogged_growth, runs.UNLOGGED_GROWTH_SQL),
    "load_rollback": (repairs.load_rollback, repairs.LOAD_ROLLBACK_SQL),
    "tolerant_build": (repairs.tolerant_build, repairs.TOLERANT_BUILD_SQL),
    "replay_run_log": (loads.replay_run_log, loads.REPLAY_RUN_LOG_SQL),
    "conflicting_results": (history.conflicting_results, history.CONFLICTING_RESULTS_SQL),
    "sample_concordance": (history.sample_concordance, history.SAMPLE_CONCORDANCE_SQL),
    "lab_agreement": (history.lab_agreement, history.LAB_AGREEMENT_SQL),
    "latest_per_key": (history.latest_per_key, history.LATEST_PER_KEY_SQL),
    "strict_type_cast": (history.strict_type_cast, history.STRICT_TYPE_CAST_SQL),
    "lineage_stamp": (history.lineage_stamp, history.LINEAGE_STAMP_SQL),
    "layer_projection": (history.layer_projection, history.LAYER_PROJECTION_SQL),
    "layer_row_counts": (history.layer_row_counts, history.LAYER_ROW_COUNTS_SQL),
    "duplicates_removed": (history.duplicates_removed, history.DUPLICATES_REMOVED_SQL),
    "table_summary": (history.table_summary, history.TABLE_SUMMARY_SQL),
    "key_collision_check": (history.key_collision_check, history.KEY_COLLISION_CHECK_SQL),
    "duplicate_keys": (history.duplicate_keys, history.DUPLICATE_KEYS_SQL),
    "null_key_rows": (history.null_key_rows, history.NULL_KEY_ROWS_SQL),
    "hot_keys_top": (history.hot_keys_top, history.HOT_KEYS_TOP_SQL),
    "key_version_counts": (history.key_version_counts, history.KEY_VERSION_COUNTS_SQL),
    "version_ties": (history.version_ties, history.VERSION_TIES_SQL),
    "key_version_history": (history.key_version_history, history.KEY_VERSION_HISTORY_SQL),
    "exact_duplicate_rows": (history.exact_duplicate_rows, history.EXACT_DUPLICATE_ROWS_SQL),
    "final_key_coverage": (history.final_key_coverage, history.FINAL_KEY_COVERAGE_SQL),
    "day_partition_counts": (history.day_partition_counts, history.DAY_PARTITION_COUNTS_SQL),
    "superseded_rows": (history.superseded_rows, history.SUPERSEDED_ROWS_SQL),
    "state_as_of": (history.state_as_of, history.STATE_AS_OF_SQL),
    "keyed_upsert": (history.keyed_upsert, history.KEYED_UPSERT_SQL),
    "upsert_effect_counts": (history.upsert_effect_counts, history.UPSERT_EFFECT_COUNTS_SQL),
    "snapshot_diff": (history.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    "origin_summary": (history.origin_summary, history.ORIGIN_SUMMARY_SQL),
    "sample_result_summary": (history.sample_result_summary, history.SAMPLE_RESULT_SUMMARY_SQL),
    "chrom_summary": (history.chrom_summary, history.CHROM_SUMMARY_SQL),
    "column_profile": (history.column_profile, history.COLUMN_PROFILE_SQL),
    "key_spelling_variants": (history.key_spelling_variants, history.KEY_SPELLING_VARIANTS_SQL),
    "origin_spelling_variants": (history.origin_spelling_variants, history.ORIGIN_SPELLING_VARIANTS_SQL),
    "delivering_run": (runs.delivering_run, runs.DELIVERING_RUN_SQL),
    "recent_runs": (runs.recent_runs, runs.RECENT_RUNS_SQL),
    "run_status_summary": (runs.run_status_summary, runs.RUN_STATUS_SUMMARY_SQL),
    "failed_runs": (runs.failed_runs, runs.FAILED_RUNS_SQL),
    "missed_weekly_runs": (runs.missed_weekly_runs, runs.MISSED_WEEKLY_RUNS_SQL),
    "null_token_normalize": (staging.null_token_normalize, staging.NULL_TOKEN_NORMALIZE_SQL),
    "load_timestamp_stamp": (staging.load_timestamp_stamp, staging.LOAD_TIMESTAMP_STAMP_SQL),
    "key_completeness_gate": (staging.key_completeness_gate, staging.KEY_COMPLETENESS_GATE_SQL),
    "cast_failure_rows": (staging.cast_failure_rows, staging.CAST_FAILURE_ROWS_SQL),
    "delivery_row_counts": (staging.delivery_row_counts, staging.DELIVERY_ROW_COUNTS_SQL),
    "load_raw": (loads.load_raw, loads.LOAD_RAW_SQL),
    "raw_append": (loads.raw_append, loads.RAW_APPEND_SQL),
    "build_intermediate": (loads.build_intermediate, loads.BUILD_INTERMEDIATE_SQL),
    "build_final": (loads.build_final, loads.BUILD_FINAL_SQL),
    "layer_table_scan": (loads.layer_table_scan, loads.LAYER_TABLE_SCAN_SQL),
    "snapshot_replace": (loads.snapshot_replace, loads.SNAPSHOT_REPLACE_SQL),
    "run_log_append": (loads.run_log_append, loads.RUN_LOG_APPEND_SQL),
    "weekly_replay": (loads.weekly_replay, loads.WEEKLY_REPLAY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, folder, con, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    assert rows_of(df) == expected
