"""Reports that measure fanout and identify the keys causing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.jobs.desk import SupportDeskDataset
from grainkeeper.operators import diagnostics
from grainkeeper.plans.chain import JoinChain
from grainkeeper.sources.extracts import Extracts
from grainkeeper.workflows.suites import (
    ModelSpec,
    analyze_ids,
    analyze_models,
    growth_suite,
    growth_suite_details,
    growth_suite_worklist,
)


def _build_model_specs(
    dataset: SupportDeskDataset, *extra_specs: ModelSpec
) -> list[ModelSpec]:
    return [
        ModelSpec(
            "account_cases", dataset.account_cases(), dataset.accounts, ["account_id"]
        ),
        ModelSpec(
            "account_case_comments",
            dataset.account_case_comments(),
            dataset.cases,
            ["case_id"],
        ),
        *extra_specs,
    ]


def analyze_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fanout on ``case_id`` in all three marts, and log the top duplicate keys, if any."""
    dataset = SupportDeskDataset(spark, data_dir)
    marts = {
        "account_cases": dataset.account_cases(),
        "account_case_comments": dataset.account_case_comments(),
        "account_cases_with_fix": dataset.distinct_account_cases(),
    }
    return analyze_models(
        [ModelSpec(name, mart, keys=["case_id"]) for name, mart in marts.items()]
    )


def fanout_detection_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model for row count growth relative to its base table, if it has one."""
    dataset = SupportDeskDataset(spark, data_dir)
    customers = dataset.users.select("customer_id").distinct()
    dedup_spec = ModelSpec("no_duplicates", customers, dataset.users, ["customer_id"])
    return growth_suite(
        _build_model_specs(dataset, dedup_spec, ModelSpec("crm_users", dataset.users))
    )


def fanout_suite_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate key and its share of rows, for models that fail the growth check."""
    dataset = SupportDeskDataset(spark, data_dir)
    users_spec = ModelSpec("crm_users", dataset.users, dataset.users, ["customer_id"])
    return growth_suite_details(_build_model_specs(dataset, users_spec))


def fanout_repair_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each failing model's duplicate keys and flag the minimum set to fix for it to pass."""
    return growth_suite_worklist(
        _build_model_specs(SupportDeskDataset(spark, data_dir))
    )


def id_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``customer_id`` is unique among users, and log the top duplicates if it is not."""
    return analyze_ids(
        "crm_users", SupportDeskDataset(spark, data_dir).users, "customer_id"
    )


def top_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customer ids with the most user rows."""
    return diagnostics.top_duplicate_ids(
        SupportDeskDataset(spark, data_dir).users, "customer_id"
    )


def composite_key_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the comment mart's fanout on (account, case), including partially null keys."""
    model = SupportDeskDataset(spark, data_dir).account_case_comments()
    return diagnostics.key_fanout(model, ["account_id", "case_id"])


def top_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five (account, case) keys with the most rows in the comment mart."""
    model = SupportDeskDataset(spark, data_dir).account_case_comments()
    return diagnostics.top_duplicate_keys(model, ["account_id", "case_id"])


def heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (case, day) groups with multiple comments and their share of rows, largest first."""
    comments = SupportDeskDataset(spark, data_dir).comments
    return diagnostics.heavy_groups(comments, ["case_id", "created_date"])


def fanout_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the comment mart's surplus rows are distributed across small and large cases."""
    model = SupportDeskDataset(spark, data_dir).account_case_comments()
    return diagnostics.surplus_concentration(model, ["account_id", "case_id"])


def case_comment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of comments per case, including cases with no comments."""
    dataset = SupportDeskDataset(spark, data_dir)
    histogram = diagnostics.child_distribution(
        dataset.cases,
        dataset.comments,
        "case_id",
        ["case_id", "subject", "status"],
        "comment_id",
    )
    return histogram.toDF("comment_count", "case_count", "percent_of_total")


def fanout_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the account-case mart's fanout separately for each industry and segment."""
    model = SupportDeskDataset(spark, data_dir).account_cases()
    return diagnostics.fanout_by_slice(
        model, ["industry", "segment"], ["account_id", "case_id"]
    )


def order_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether joining customers, orders and line items preserves one row per order."""
    sales = Extracts(spark, data_dir)
    model = (
        JoinChain.of(sales["customer"])
        .left_join(sales["orders"], {"c_custkey": "o_custkey"})
        .left_join(sales["lineitem"], {"o_orderkey": "l_orderkey"})
    )
    return diagnostics.key_fanout(model, ["o_orderkey"])
