"""Load and publish jobs that guard against duplicate keys."""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.jobs.desk import (
    ACCOUNT_DETAIL_COLUMNS,
    CASE_DETAIL_COLUMNS,
    COMMENT_ROLLUP_ALIASES,
    LOAD_START_DATES,
    RECORD_ID_COLUMNS,
    SYNCED_AT,
    USER_ORDER_COLUMNS,
    SupportDeskDataset,
)
from grainkeeper.operators.links import find_merge_conflicts
from grainkeeper.plans.chain import JoinChain
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.workflows.incremental import (
    RollupSpec,
    backfill_audits,
    merge_rollup,
    split_into_loads,
    upsert_latest,
)
from grainkeeper.workflows.publishing import load_with_quarantine, publish_passing
from grainkeeper.workflows.refresh import Feed, refresh_mart
from grainkeeper.workflows.suites import ModelSpec

AUDIT_YEAR = 2025


def publish_if_no_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three tables and publish those with at most 1.05 rows per key as ``published_<name>``.

    A trial run (no warehouse configured) publishes as ``trial_<run>_<name>`` instead.
    """
    dataset = SupportDeskDataset(spark, data_dir)
    account_details = dataset.accounts.select("account_id", *ACCOUNT_DETAIL_COLUMNS)
    contact_accounts = JoinChain.of(dataset.contacts).left_join(
        account_details, "account_id"
    )
    specs = [
        ModelSpec("accounts", dataset.accounts, keys="account_id"),
        ModelSpec("contact_accounts", contact_accounts, keys="contact_id"),
        ModelSpec("account_cases", dataset.account_cases(), keys="case_id"),
    ]
    warehouse = Warehouse.of(spark)
    prefix = f"trial_{warehouse.trial}_" if warehouse.trial else "published_"
    return publish_passing(warehouse, specs, prefix=prefix)


def quarantine_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per case into ``cases_clean``, and the rest into ``cases_quarantine``."""
    cases = SupportDeskDataset(spark, data_dir).cases
    return load_with_quarantine(
        Warehouse.of(spark), "cases", cases, ["case_id"], [SYNCED_AT]
    )


def merge_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the case ids that would be duplicated by appending the last load to the earlier ones."""
    loads = split_into_loads(
        SupportDeskDataset(spark, data_dir).cases, SYNCED_AT, LOAD_START_DATES[-1:]
    )
    return find_merge_conflicts(batch=loads[2], target=loads[1], keys="case_id")


def incremental_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three user loads into ``current_users``, keeping the latest record per customer."""
    users = SupportDeskDataset(spark, data_dir).users
    loads = {
        load_number: load.select(
            "customer_id", "user_id", "name", "email", "created_at"
        )
        for load_number, load in split_into_loads(
            users, SYNCED_AT, LOAD_START_DATES
        ).items()
    }
    return upsert_latest(
        Warehouse.of(spark), "current_users", loads, ["customer_id"], USER_ORDER_COLUMNS
    )


def incremental_case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three loads of cases and comments into ``case_rollup``, matching a full rebuild."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = split_into_loads(dataset.cases, SYNCED_AT, LOAD_START_DATES)
    comments = split_into_loads(dataset.comments, SYNCED_AT, LOAD_START_DATES)
    loads = {
        load_number: (cases[load_number], comments[load_number])
        for load_number in cases
    }
    spec = RollupSpec(["case_id"], ["status"], SYNCED_AT, "comment_id", "created_date")
    rollup = merge_rollup(Warehouse.of(spark), "case_rollup", loads, spec)
    return rollup.withColumnsRenamed(COMMENT_ROLLUP_ALIASES)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three incremental loads to ``current_comment_mart`` and return the change log."""
    dataset = SupportDeskDataset(spark, data_dir)
    accounts, cases, comments = (
        split_into_loads(table, SYNCED_AT, LOAD_START_DATES)
        for table in (
            dataset.accounts,
            dataset.cases.withColumnRenamed("created_date", "case_created_date"),
            dataset.comments.withColumnRenamed("created_date", "comment_created_date"),
        )
    )
    case_columns = ["account_id", "case_id", *CASE_DETAIL_COLUMNS, "case_created_date"]
    comment_columns = ["case_id", "comment_id", "comment_body", "comment_created_date"]
    feeds = [
        Feed(
            "accounts",
            accounts,
            ["account_id", *ACCOUNT_DETAIL_COLUMNS],
            [],
            ("account_id", SYNCED_AT),
        ),
        Feed("cases", cases, case_columns, ["account_id"], ("case_id", SYNCED_AT)),
        Feed("comments", comments, comment_columns, ["case_id"]),
    ]
    return refresh_mart(Warehouse.of(spark), "current_comment_mart", feeds)


def backfill_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``audit_history`` with month-end uniqueness audits for each source."""
    dataset = SupportDeskDataset(spark, data_dir)
    specs = [
        ModelSpec(name, dataset[name], keys=id_column)
        for name, id_column in RECORD_ID_COLUMNS.items()
    ]
    month_ends = [
        datetime.date(AUDIT_YEAR, month, calendar.monthrange(AUDIT_YEAR, month)[1])
        for month in range(1, 13)
    ]
    return backfill_audits(
        Warehouse.of(spark), "audit_history", specs, SYNCED_AT, month_ends
    )
