"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from lakeaudit.plans import lake_jobs, lake_jobs_sql
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CHECKED = [
    "table_inventory", "column_catalog", "catalog_read_failures", "schema_diff", "type_drift_summary",
    "detect_join_keys", "inventory_diff", "inventory_diff_by_dataset", "environment_comparison",
    "inventory_diff_export", "job_log_dedup", "job_log_run_summary", "job_log_latest_status",
    "job_log_flapping_columns", "job_log_late_rows", "applied_description_check",
    "env_audit_run_summary", "env_audit_latest_snapshot", "env_audit_transitions",
    "env_audit_time_to_promotion", "env_audit_stale_preprod", "record_diff", "records_only_in_a",
    "records_only_in_b", "records_mismatched", "record_diff_summary", "sample_record_diff",
    "record_diff_composite_key", "record_diff_common_columns",
    "lineitem_self_comparison", "table_comparison_report", "customer_table_comparison", "row_counts",
    "key_uniqueness_profile", "mismatch_by_column", "partition_reconciliation",
    "customer_amount_reconciliation", "referential_orphans", "duplicate_rows_report",
    "dictionary_entries", "resolve_dictionary", "plan_description_sync", "description_sync",
    "description_sync_restart", "sync_summary", "sync_totals", "description_sync_convergence",
    "description_catalog_merge", "undocumented_columns", "description_coverage",
    "dictionary_conflicts", "dictionary_orphans", "dictionary_quarantine",
    "inconsistent_descriptions", "description_drift_between_envs",
    "job_log_stream_run_summary", "job_log_stream_hourly", "env_audit_stream_latest",
    "record_diff_incremental", "column_type_conflicts", "table_drift_scorecard", "sync_run_gaps",
    "description_history", "deployment_validation", "renamed_table_pairs", "renamed_columns",
    "key_candidate_profile_lake", "preprod_orders_refresh", "rekeyed_records", "sync_while_absent",
    "description_rollback", "dictionary_consolidation",
]


@pytest.mark.parametrize("lake", ["lake_small", "lake_odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, request, lake, name):
    root = request.getfixturevalue(lake)
    sql = getattr(lake_jobs_sql, name.upper())
    actual = rows_of_spark(getattr(lake_jobs, name)(spark, root))
    expected = rows_of_duck(duck(root), sql)
    assert_same_rows(actual, expected)
