"""Low-cost approximations for tables that are too large to audit exactly on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.jobs.desk import (
    BASE_MODELS,
    RECORD_ID_COLUMNS,
    SYNCED_AT,
    SupportDeskDataset,
)
from grainkeeper.operators import sketches
from grainkeeper.operators.counts import key_counts_by_table
from grainkeeper.operators.rollups import count_children
from grainkeeper.plans.frames import prepend_labels, union_all
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.streaming.monitors import collect_daily_sketches
from grainkeeper.streaming.runner import Sink
from grainkeeper.workflows.publishing import store_all
from grainkeeper.workflows.suites import ModelSpec, screen_and_check

SCREENED_KEYS = RECORD_ID_COLUMNS | {
    "crm_case_comments": ["case_id", "comment_id"],
    "crm_users": "customer_id",
}
ROLLING_DAYS = 28
SAMPLE_FRACTION = 0.1
JOINABLE_COLUMNS = ("account_id", "contact_id", "case_id", "comment_id", "email")


def _resolve_table_column(
    dataset: SupportDeskDataset, qualified_name: str
) -> tuple[DataFrame, str]:
    table, column = qualified_name.split(".")
    return dataset[table], column


def approx_key_fanout_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each source for fanout in one scan; only borderline results need an exact check."""
    dataset = SupportDeskDataset(spark, data_dir)
    return union_all(
        prepend_labels(sketches.screen_key_fanout(dataset[name], key), table_name=name)
        for name, key in SCREENED_KEYS.items()
    )


def screen_and_check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source for fanout, using exact key counts only if screening is inconclusive."""
    dataset = SupportDeskDataset(spark, data_dir)
    return screen_and_check(
        [
            ModelSpec(name, dataset[name], keys=key)
            for name, key in SCREENED_KEYS.items()
        ]
    )


def approx_rolling_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate comments per case over a rolling four weeks from stored ``daily_case_sketches``.

    Runs incrementally: only files added since the last run are read and sketched.
    """
    comments = SupportDeskDataset(spark, data_dir).stream("crm_case_comments")
    sink = Sink(Warehouse.of(spark), "daily_case_sketches")
    daily_sketches = collect_daily_sketches(
        comments, ["case_id"], SYNCED_AT, sink
    ).result()
    return sketches.rolling_fanout(daily_sketches, ROLLING_DAYS)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that make up at least 1% of a join column and would cause join skew."""
    dataset = SupportDeskDataset(spark, data_dir)
    columns = [
        "crm_case_comments.case_id",
        "crm_cases.account_id",
        "crm_contacts.account_id",
        "crm_users.email",
    ]
    return union_all(
        prepend_labels(
            sketches.frequent_values(*_resolve_table_column(dataset, name)),
            column_name=name,
        )
        for name in columns
    )


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row counts of four planned joins from key sketches in ``join_sketches``."""
    dataset = SupportDeskDataset(spark, data_dir)
    joins = {
        "accounts_cases": ("crm_accounts.account_id", "crm_cases.account_id"),
        "contacts_cases": ("crm_contacts.account_id", "crm_cases.account_id"),
        "users_contacts": ("crm_users.email", "crm_contacts.email"),
        "comments_comments": ("crm_case_comments.case_id", "crm_case_comments.case_id"),
    }
    key_sketches = union_all(
        prepend_labels(
            sketches.join_sketch(*_resolve_table_column(dataset, name)),
            column_name=name,
        )
        for name in sorted({name for join_keys in joins.values() for name in join_keys})
    )
    stored_sketches = Warehouse.of(spark).store("join_sketches", key_sketches)
    return sketches.estimate_join_sizes(stored_sketches, joins)


def approx_child_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 comment counts per case, grouped by priority."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.current("crm_cases", "priority")
    comment_counts = count_children(cases, ["case_id"], {"comments": dataset.comments})
    quantiles = sketches.size_quantiles(
        comment_counts, ["priority"], "comments", [50, 90, 99]
    )
    return quantiles.toDF(
        "priority", "case_count", "p50_comments", "p90_comments", "p99_comments"
    )


def approx_join_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely join keys among the source id and email columns, and estimate their fanout."""
    dataset = SupportDeskDataset(spark, data_dir)
    candidates = {
        name: (
            dataset[name],
            [column for column in dataset[name].columns if column in JOINABLE_COLUMNS],
        )
        for name in BASE_MODELS
    }
    return sketches.discover_join_keys(candidates)


def sample_whole_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of case ids, with all their rows and comments, for test joins.

    Writes ``sampled_cases`` and ``sampled_comments``, and returns their row counts per case.
    """
    dataset = SupportDeskDataset(spark, data_dir)
    is_sampled = sketches.in_key_sample("case_id", SAMPLE_FRACTION)
    cases, comments = store_all(
        Warehouse.of(spark),
        {
            "sampled_cases": dataset.cases.filter(is_sampled),
            "sampled_comments": dataset.comments.filter(is_sampled),
        },
    ).values()
    key_counts = key_counts_by_table(
        {"case_rows": (cases, "case_id"), "comment_rows": (comments, "case_id")}
    )
    return key_counts.selectExpr("*", "case_rows * comment_rows AS joined_rows")
