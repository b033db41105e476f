"""Jobs that resolve hierarchies and many-to-many relationships into safe join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.functions.text import trimmed_lower
from grainkeeper.jobs.desk import SupportDeskDataset
from grainkeeper.operators.clusters import assign_clusters, build_shared_value_edges
from grainkeeper.operators.hierarchy import find_hierarchy_roots, rollup_hierarchy
from grainkeeper.operators.rollups import count_children


def account_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's root and depth, and detect cycles in the hierarchy."""
    accounts = SupportDeskDataset(spark, data_dir).current(
        "crm_accounts", "parent_account_id"
    )
    roots = find_hierarchy_roots(accounts, "account_id", "parent_account_id")
    return roots.withColumnRenamed("root", "root_account_id")


def account_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accounts, cases and revenue through the hierarchy, counting each descendant once."""
    dataset = SupportDeskDataset(spark, data_dir)
    accounts = dataset.current("crm_accounts", "parent_account_id", "annual_revenue")
    cases = dataset.current("crm_cases", "account_id")
    account_metrics = count_children(
        accounts, ["account_id"], {"family_cases": cases}
    ).selectExpr(
        "account_id",
        "parent_account_id",
        "1L AS family_accounts",
        "family_cases",
        "CAST(annual_revenue AS DECIMAL(38, 2)) AS family_revenue",
    )
    return rollup_hierarchy(
        account_metrics, "account_id", "parent_account_id", account_metrics.columns[2:]
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked directly or transitively by shared email addresses."""
    users = SupportDeskDataset(spark, data_dir).users
    emails = users.select("customer_id", trimmed_lower("email").alias("email")).filter(
        "email != ''"
    )
    return assign_clusters(
        users, "customer_id", build_shared_value_edges(emails, "customer_id", ["email"])
    )
