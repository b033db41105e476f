"""Tests that jobs produce exact results after a crash at any write or with out-of-order input."""

from __future__ import annotations

import datetime
import itertools
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from grainkeeper.jobs import discover_jobs, get_reference_sql
from grainkeeper.jobs.desk import SupportDeskDataset
from grainkeeper.jobs.streams import CASE_COMMENT_BOUND
from grainkeeper.sources import tables
from grainkeeper.sources.extracts import SchemaMismatch
from grainkeeper.streaming.joins import read_join_within
from grainkeeper.streaming.monitors import monitor_key_fanout
from grainkeeper.streaming.runner import STATE_SETTINGS, Sink
from tests.support import assert_matches_sql, assert_rows, rows_read, write_extract
from tests.untidy_desk import generate_dirty_tables

JOBS = discover_jobs()

# The extracts that each streaming job reads as streams.
STREAMED_EXTRACTS = {
    "stream_key_fanout_monitor": ["crm_case_comments"],
    "stream_heavy_groups": ["crm_case_comments"],
    "stream_duplicate_alerts": ["crm_cases"],
    "stream_drop_replays": ["crm_case_comments"],
    "stream_latest_user": ["crm_users"],
    "stream_case_rollup": ["crm_case_comments"],
    "stream_join_growth": ["crm_cases"],
    "stream_case_comment_join": ["crm_cases", "crm_case_comments"],
}


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def stops(monkeypatch):
    """Crash on every commit, alternating before and after it, and return the list of crashes."""
    create_marker = tables.create_marker
    crash_points = itertools.cycle(["before", "after"])
    crashes = []

    def crash_on_commit(spark, path):
        crashes.append(next(crash_points))
        if crashes[-1] == "after":
            create_marker(spark, path)
        raise Stopped

    monkeypatch.setattr(tables, "create_marker", crash_on_commit)
    return crashes


def run_until_done(spark, job_name, data_dir):
    for _ in range(20):
        try:
            return JOBS[job_name](spark, str(data_dir))
        except Stopped:
            continue
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
    pytest.fail(f"{job_name} makes no progress")


def write_extracts_incrementally(data_dir, streamed_extracts, count):
    """Write the streamed extracts in ``count`` random batches, yielding after each.

    All other extracts are written in full with the first batch.
    """
    rng = random.Random(11)
    batched_rows = {
        name: [
            (rng.randrange(count) if name in streamed_extracts else 0, row)
            for row in rows
        ]
        for name, rows in generate_dirty_tables().items()
    }
    for batch_id in range(count):
        for name, rows in batched_rows.items():
            if batch := [row for row_batch_id, row in rows if row_batch_id == batch_id]:
                write_extract(
                    data_dir / f"{name}.parquet" / f"{batch_id}.parquet", name, batch
                )
        yield batch_id


@pytest.mark.parametrize(
    "name",
    ["incremental_user_upsert", "incremental_case_rollup", "backfill_audit_history"],
)
def test_load_recovers_from_crash_at_every_commit(
    spark, warehouse, untidy, stops, name
):
    assert_matches_sql(
        run_until_done(spark, name, untidy), get_reference_sql(name), untidy
    )
    assert len(stops) >= 6


@pytest.mark.parametrize("commits", [12, 17])
def test_mart_matches_changelog_after_resumed_refresh(
    spark, warehouse, untidy, monkeypatch, commits
):
    create_marker = tables.create_marker
    counter = itertools.count()

    def crash_on_nth_commit(spark, path):
        if next(counter) == commits:
            raise Stopped
        create_marker(spark, path)

    monkeypatch.setattr(tables, "create_marker", crash_on_nth_commit)
    run_until_done(spark, "incremental_mart_refresh", untidy)
    changes_df = JOBS["incremental_mart_refresh"](spark, str(untidy))
    assert_matches_sql(
        changes_df, get_reference_sql("incremental_mart_refresh"), untidy
    )
    totals = changes_df.groupBy(changes_df.columns[1:-1]).sum("row_change").collect()
    assert_rows(spark.table("current_comment_mart"), [row for row in totals if row[-1]])


@pytest.mark.parametrize(
    "name",
    ["build_and_test_marts", "quarantine_duplicate_cases", "publish_if_no_fanout"],
)
def test_rebuild_recovers_from_crash(
    spark, warehouse, sample, stops, monkeypatch, name
):
    for _ in range(2):
        with pytest.raises(Stopped):
            JOBS[name](spark, str(sample))
    monkeypatch.undo()
    assert_matches_sql(JOBS[name](spark, str(sample)), get_reference_sql(name), sample)


def test_stream_fails_on_late_file_with_missing_column(spark, warehouse, tmp_path):
    data_dir = tmp_path / "extracts"
    list(write_extracts_incrementally(data_dir, ["crm_cases"], count=2))
    rows_before = JOBS["stream_duplicate_alerts"](spark, str(data_dir)).collect()
    # Deliberately omit a required column from the late-arriving file.
    cases_dir = data_dir / "crm_cases.parquet"
    pq.write_table(
        pq.read_table(cases_dir / "1.parquet").drop_columns("case_id"),
        cases_dir / "2.parquet",
    )
    with pytest.raises(SchemaMismatch, match="case_id should be string but is missing"):
        JOBS["stream_duplicate_alerts"](spark, str(data_dir))
    assert_rows(
        warehouse.table("duplicate_case_alerts", keys=["case_id"]).read(), rows_before
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_duplicate_alerts", "duplicate_case_alerts"),
        ("stream_case_rollup", "live_case_rollup"),
        ("stream_join_growth", "case_account_growth"),
        ("stream_case_comment_join", "live_case_comments"),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, warehouse, tmp_path, name, table
):
    """A batch reads about as many rows after twenty batches as after one, even with a late row."""
    data_dir = tmp_path / "extracts"
    start = datetime.datetime(2020, 1, 1)
    next(write_extracts_incrementally(data_dir, [], count=1))

    def run_batches(batch_ids):
        for batch_id in batch_ids:
            times = [start + datetime.timedelta(days=35 * batch_id)] * 300 + [start]
            rows = {
                "crm_cases": [
                    (f"{batch_id}-{i // 2}", "A1", *[None] * 5, t)
                    for i, t in enumerate(times)
                ],
                "crm_case_comments": [
                    ("M", f"{batch_id}-{i}", "", None, t) for i, t in enumerate(times)
                ],
            }
            for source in STREAMED_EXTRACTS[name]:
                write_extract(
                    data_dir / f"{source}.parquet" / f"{batch_id}.parquet",
                    source,
                    rows[source],
                )
        with rows_read(spark) as get_rows_read:
            result_df = JOBS[name](spark, str(data_dir))
        return get_rows_read(), result_df

    _, (early_reads, _), _, (late_reads, result_df) = map(
        run_batches, ([1], [2], range(3, 23), [23])
    )
    assert late_reads < early_reads + 150
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    assert spark.table(table).count() == result_df.count()


def test_joined_rows_are_readable_directly_from_warehouse(spark, warehouse, untidy):
    daily_growth = JOBS["stream_join_growth"](spark, str(untidy)).collect()
    joined_df = warehouse.table("case_account_growth_rows").read()
    assert joined_df.count() == sum(day.rows_out for day in daily_growth)
    JOBS["stream_case_comment_join"](spark, str(untidy))
    mart_df = read_join_within(warehouse, "live_case_comments", CASE_COMMENT_BOUND)
    assert_matches_sql(mart_df, get_reference_sql("stream_case_comment_join"), untidy)


def test_daily_sketches_merge_across_batches(spark, untidy, tmp_path, request):
    single_batch_rows = JOBS["approx_rolling_fanout"](spark, str(untidy)).collect()
    warehouse = request.getfixturevalue("warehouse")
    data_dir = tmp_path / "extracts"
    for _ in write_extracts_incrementally(data_dir, ["crm_case_comments"], count=3):
        result_df = JOBS["approx_rolling_fanout"](spark, str(data_dir))
    assert_rows(result_df, single_batch_rows)
    assert warehouse.table("daily_case_sketches").batches() == {0, 1, 2}


def test_monitor_can_run_continuously(spark, warehouse, tmp_path):
    data_dir = tmp_path / "extracts"
    batches = write_extracts_incrementally(data_dir, ["crm_case_comments"], count=3)
    next(batches)
    comments_df = SupportDeskDataset(spark, data_dir).stream(
        "crm_case_comments", max_bytes_per_batch=1
    )
    sink = Sink(warehouse, "days", every="100 milliseconds")
    monitor = monitor_key_fanout(comments_df, ["comment_id"], "synced_at", sink)
    try:
        assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
        list(batches)
        monitor.query.processAllAvailable()
        assert warehouse.table("days").batches() == {0, 1, 2}
        assert_matches_sql(
            monitor.read(), get_reference_sql("stream_key_fanout_monitor"), data_dir
        )
    finally:
        monitor.query.stop()
