"""Test jobs that write tables, with a mocked cluster master and only shared storage configured."""

from __future__ import annotations

import pytest

from grainkeeper.jobs import discover_jobs, get_reference_sql
from grainkeeper.session import shared_folder
from tests.support import assert_matches_sql, assert_rows

JOBS = discover_jobs()

STORING_JOBS = [
    "approx_join_size",
    "backfill_audit_history",
    "approx_rolling_fanout",
    "build_account_cases",
    "build_and_test_marts",
    "build_users_no_duplicates",
    "build_account_case_comments",
    "clean_case_mart",
    "guarded_lookup_join",
    "build_account_cases_with_fix",
    "incremental_user_upsert",
    "incremental_case_rollup",
    "incremental_mart_refresh",
    "load_base_models",
    "publish_if_no_fanout",
    "quarantine_duplicate_cases",
    "repair_broken_links",
    "sample_whole_keys",
    "stage_row_counts",
    "stream_case_comment_join",
    "store_model_with_audit",
    "stream_drop_replays",
    "stream_case_rollup",
    "stream_join_growth",
]


@pytest.mark.parametrize("name", STORING_JOBS)
def test_job_runs_without_warehouse_config(spark, untidy, monkeypatch, name):
    assert shared_folder(spark)
    with monkeypatch.context() as patch:
        patch.setattr(spark.sparkContext, "master", "yarn")
        result = JOBS[name](spark, str(untidy))
    if sql := get_reference_sql(name):
        assert_matches_sql(result, sql, untidy)
    else:
        assert_rows(result, JOBS[name](spark, str(untidy)).collect())
