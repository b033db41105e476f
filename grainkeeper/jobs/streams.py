"""Streaming checks and repairs. Each job processes new files and returns its output table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.jobs.desk import (
    ACCOUNT_DETAIL_COLUMNS,
    COMMENT_ROLLUP_ALIASES,
    SYNCED_AT,
    USER_ORDER_COLUMNS,
    SupportDeskDataset,
)
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.streaming import joins, monitors, repairs
from grainkeeper.streaming.runner import Sink

CASE_COMMENT_BOUND = joins.TimeBound(
    ["case_id"], "case_synced_at", "comment_synced_at", datetime.timedelta(hours=168)
)


def _create_sink(spark: SparkSession, name: str) -> Sink:
    return Sink(Warehouse.of(spark), name)


def stream_key_fanout_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each day's incoming comments for duplicate ids, to detect replays as they happen."""
    comments = SupportDeskDataset(spark, data_dir).stream("crm_case_comments")
    sink = _create_sink(spark, "daily_comment_fanout")
    return monitors.monitor_key_fanout(
        comments, ["comment_id"], SYNCED_AT, sink
    ).result()


def stream_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each day's top five cases by incoming comments, with their share of the daily total."""
    comments = SupportDeskDataset(spark, data_dir).stream("crm_case_comments")
    sink = _create_sink(spark, "daily_heavy_cases")
    top_cases = monitors.monitor_heavy_groups(comments, ["case_id"], SYNCED_AT, sink)
    return top_cases.result().drop("total_rows")


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per case id on its first duplicate, and update the alert as more arrive."""
    cases = SupportDeskDataset(spark, data_dir).stream("crm_cases")
    sink = _create_sink(spark, "duplicate_case_alerts")
    return monitors.alert_on_duplicates(cases, ["case_id"], SYNCED_AT, sink).result()


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each comment exactly once, deduplicating redeliveries to prevent join fanout."""
    comments = SupportDeskDataset(spark, data_dir).stream("crm_case_comments")
    dedup_keys = ["comment_id", "case_id", "comment_body", "created_date"]
    return repairs.append_deduplicated(
        comments, dedup_keys, _create_sink(spark, "first_deliveries")
    ).result()


def stream_latest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record per customer from a stream with late and duplicate records."""
    users = SupportDeskDataset(spark, data_dir).stream("crm_users")
    records = users.select("customer_id", "user_id", "name", "email", "created_at")
    sink = _create_sink(spark, "live_users")
    return repairs.track_latest(
        records, ["customer_id"], USER_ORDER_COLUMNS, sink
    ).result()


def stream_case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each case's comment count and latest comment date as comments arrive."""
    dataset = SupportDeskDataset(spark, data_dir)
    comments = dataset.stream("crm_case_comments")
    sink = _create_sink(spark, "live_case_rollup")
    rollup = repairs.track_rollup(
        dataset.cases, comments, ["case_id"], "comment_id", "created_date", sink
    )
    return rollup.result().withColumnsRenamed(COMMENT_ROLLUP_ALIASES)


def stream_join_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the case stream to static accounts and count the join's daily input and output rows."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.stream("crm_cases")
    sink = _create_sink(spark, "case_account_growth")
    accounts = dataset.accounts.select("account_id", *ACCOUNT_DETAIL_COLUMNS)
    return joins.join_and_count(
        cases, accounts, ["account_id"], SYNCED_AT, sink
    ).result()


def stream_case_comment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the case and comment streams, matching comments synced within a week of their case."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.stream("crm_cases").selectExpr(
        "case_id", "status", "synced_at AS case_synced_at"
    )
    comments = dataset.stream("crm_case_comments").selectExpr(
        "case_id", "comment_id", "synced_at AS comment_synced_at"
    )
    sink = _create_sink(spark, "live_case_comments")
    return joins.join_within(cases, comments, CASE_COMMENT_BOUND, sink).result()
