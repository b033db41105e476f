"""Jobs that profile join size, cardinality and skew before the joins are run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.jobs.desk import SYNCED_AT, SupportDeskDataset
from grainkeeper.operators import links
from grainkeeper.operators.causes import chain_attribution
from grainkeeper.operators.links import Link, report_per_join
from grainkeeper.operators.proximity import time_bound_sizes
from grainkeeper.plans.chain import JoinChain

TOP_EXPLOSION_KEYS = 20
# 1 hour, 1 day, 1 week and 30 days.
TIME_BOUND_HOURS = (1, 24, 168, 720)


def join_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact row counts of five planned joins, including one too large to run."""
    dataset = SupportDeskDataset(spark, data_dir)
    joins = {
        "accounts_cases": Link(dataset.accounts, dataset.cases, "account_id"),
        "cases_comments": Link(dataset.cases, dataset.comments, "case_id"),
        "contacts_cases": Link(dataset.contacts, dataset.cases, "account_id"),
        "users_contacts": Link(dataset.users, dataset.contacts, "email"),
        "comments_comments": Link(dataset.comments, dataset.comments, "case_id"),
    }
    return report_per_join(links.forecast_join_size, joins)


def time_bound_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report joined and unmatched row counts for each time bound of a join on the case id."""
    dataset = SupportDeskDataset(spark, data_dir)
    joins = {
        "cases_comments": Link(dataset.cases, dataset.comments, "case_id"),
        "comments_comments": Link(dataset.comments, dataset.comments, "case_id"),
    }
    return report_per_join(
        lambda link: time_bound_sizes(link, SYNCED_AT, TIME_BOUND_HOURS), joins
    )


def join_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each join as one-to-one, one-to-many, many-to-one or many-to-many from its data."""
    dataset = SupportDeskDataset(spark, data_dir)
    joins = {
        "accounts_cases": Link(dataset.accounts, dataset.cases, "account_id"),
        "cases_contacts": Link(dataset.cases, dataset.contacts, "contact_id"),
        "cases_comments": Link(dataset.cases, dataset.comments, "case_id"),
        "orders_customer": Link(
            dataset["orders"], dataset["customer"], {"o_custkey": "c_custkey"}
        ),
        "orders_lineitem": Link(
            dataset["orders"], dataset["lineitem"], {"o_orderkey": "l_orderkey"}
        ),
    }
    return report_per_join(links.join_cardinality, joins)


def join_chain_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute row growth to each join of cases, contacts, comments and plans to accounts."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.cases.select("account_id", "contact_id", "case_id")
    chain = (
        JoinChain.of(dataset.accounts, "crm_accounts")
        .left_join(cases, "account_id", "crm_cases")
        .left_join(dataset.contacts.select("contact_id"), "contact_id", "crm_contacts")
        .left_join(dataset.comments.select("case_id"), "case_id", "crm_case_comments")
        .left_join(dataset.plans, "account_id", "account_plans")
    )
    return chain_attribution(chain)


def join_explosion_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 emails (e.g. placeholders) causing row explosion in the user-contact join."""
    dataset = SupportDeskDataset(spark, data_dir)
    top_keys = links.find_explosion_keys(
        Link(dataset.users, dataset.contacts, "email"), TOP_EXPLOSION_KEYS
    )
    return top_keys.withColumnsRenamed(
        {"left_rows": "user_rows", "right_rows": "contact_rows"}
    )


def sibling_join_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts where joining both contacts and cases produces a Cartesian product."""
    dataset = SupportDeskDataset(spark, data_dir)
    children = {"contact_rows": dataset.contacts, "case_rows": dataset.cases}
    return links.find_sibling_explosions(
        ("account_rows", dataset.accounts), children, "account_id"
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys with no matching parent, which a join from the parent table would drop."""
    dataset = SupportDeskDataset(spark, data_dir)
    joins = {
        "contacts_accounts": Link(dataset.accounts, dataset.contacts, "account_id"),
        "cases_accounts": Link(dataset.accounts, dataset.cases, "account_id"),
        "cases_contacts": Link(dataset.contacts, dataset.cases, "contact_id"),
        "comments_cases": Link(dataset.cases, dataset.comments, "case_id"),
    }
    return report_per_join(links.orphans, joins)


def join_key_cleanup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments that would gain a match or become ambiguous with normalized case ids."""
    dataset = SupportDeskDataset(spark, data_dir)
    return links.key_cleanup_effect(Link(dataset.cases, dataset.comments, "case_id"))


def child_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize child row counts per parent for each join to identify skew."""
    dataset = SupportDeskDataset(spark, data_dir)
    joins = {
        "accounts_contacts": Link(dataset.accounts, dataset.contacts, "account_id"),
        "accounts_cases": Link(dataset.accounts, dataset.cases, "account_id"),
        "contacts_cases": Link(dataset.contacts, dataset.cases, "contact_id"),
        "cases_comments": Link(dataset.cases, dataset.comments, "case_id"),
    }
    return report_per_join(links.children_per_parent, joins)
