"""Models that preserve their grain even when their sources contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainkeeper.functions.dates import parse_iso_date
from grainkeeper.jobs.desk import (
    ACCOUNT_DETAIL_COLUMNS,
    CASE_DETAIL_COLUMNS,
    COMMENT_ROLLUP_ALIASES,
    RECORD_ID_COLUMNS,
    SYNCED_AT,
    USER_ORDER_COLUMNS,
    SupportDeskDataset,
)
from grainkeeper.operators import periods, rollups
from grainkeeper.operators.dedup import merge_fields
from grainkeeper.operators.totals import allocate_amounts, totals_by_child
from grainkeeper.plans.skew import skew_aware_lookup
from grainkeeper.sources.extracts import Extracts
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.workflows.publishing import lookup_with_quarantine, store_unique
from grainkeeper.workflows.relinking import ChildTable, repair_links

CONTACT_STRUCT_FIELDS = ["contact_id", "contact_name", "email"]
CONTACTS_PER_PAGE = 500


def clean_case_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``clean_cases``: one row per case, with its account details and comment count."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.current("crm_cases", "account_id", *CASE_DETAIL_COLUMNS)
    accounts = dataset.current("crm_accounts", "account_name", "segment")
    comments = dataset.comments.withColumn("written_on", parse_iso_date("created_date"))
    case_rollup = rollups.rollup_distinct_children(
        cases, comments, "case_id", "comment_id", "written_on"
    )
    mart = skew_aware_lookup(
        case_rollup, accounts, ["account_id"], rows_like=dataset.cases
    ).select(
        "case_id", *accounts.columns, *CASE_DETAIL_COLUMNS, *COMMENT_ROLLUP_ALIASES
    )
    return store_unique(
        Warehouse.of(spark),
        "clean_cases",
        mart.withColumnsRenamed(COMMENT_ROLLUP_ALIASES),
        "case_id",
    )


def account_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's contacts, cases, comments and plans without join fanout."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.current("crm_cases", "account_id")
    comments = dataset.comments.select("case_id", "comment_id").dropna().distinct()
    cases = rollups.count_children(cases, ["case_id"], {"comment_count": comments})
    children = [
        dataset.current("crm_contacts", "account_id").selectExpr(
            "account_id", "1 AS contact_count"
        ),
        cases.selectExpr("account_id", "1 AS case_count", "comment_count"),
        dataset.plans.selectExpr("account_id", "1 AS plan_count"),
    ]
    accounts = dataset.current("crm_accounts", "account_name")
    return rollups.sum_children(accounts, ["account_id"], children)


def latest_comment_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each case to its latest comment, breaking ties deterministically."""
    dataset = SupportDeskDataset(spark, data_dir)
    return rollups.attach_latest_child(
        dataset.cases,
        dataset.comments.withColumn("comment_date", parse_iso_date("created_date")),
        "case_id",
        by=["comment_date", SYNCED_AT, "comment_id", "comment_body"],
        columns=["comment_id", "comment_body", "comment_date"],
    )


def nest_account_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account, with its current contacts in an array sorted by id."""
    dataset = SupportDeskDataset(spark, data_dir)
    contacts = dataset.current("crm_contacts", "account_id", "contact_name", "email")
    nested = rollups.nest_children(
        dataset.accounts, contacts, "account_id", CONTACT_STRUCT_FIELDS
    )
    return nested.toDF("account_id", "contact_count", "contacts")


def nest_account_contact_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each account's current contacts in pages of about 500, to support very large accounts."""
    dataset = SupportDeskDataset(spark, data_dir)
    contacts = dataset.current("crm_contacts", "account_id", "contact_name", "email")
    pages = rollups.nest_children_in_pages(
        dataset.accounts,
        contacts,
        "account_id",
        CONTACT_STRUCT_FIELDS,
        CONTACTS_PER_PAGE,
    )
    return pages.toDF("account_id", "page_number", "contact_count", "contacts")


def guarded_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich case rows with account details, preserving the row count.

    The result is written to ``case_accounts``. Rows whose account has conflicting versions get
    null details and are also written to ``case_accounts_quarantine``.
    """
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.cases.select("case_id", SYNCED_AT, "account_id")
    return lookup_with_quarantine(
        Warehouse.of(spark),
        "case_accounts",
        cases,
        dataset.accounts,
        "account_id",
        ACCOUNT_DETAIL_COLUMNS,
    )


def plan_at_case_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each case to a single plan effective on its creation date, even if plans overlap."""
    dataset = SupportDeskDataset(spark, data_dir)
    case_columns = [
        "case_id",
        "account_id",
        parse_iso_date("created_date").alias("case_date"),
    ]
    joined = periods.join_effective_period(
        dataset.current("crm_cases", "account_id", "created_date").select(
            *case_columns
        ),
        dataset.plans,
        "account_id",
        "case_date",
        ["plan_id", "plan_name"],
        rows_like=dataset.cases.select(*case_columns),
    )
    return joined.withColumnRenamed("matching_periods", "matching_plans")


def plan_coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each account's plans into non-overlapping periods, so a date matches at most one."""
    plans = SupportDeskDataset(spark, data_dir).plans
    return periods.flatten_periods(plans, "account_id", ["plan_id", "plan_name"])


def account_at_case_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each case row to the account details as of its sync time, without fanout."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.cases.select("case_id", SYNCED_AT, "account_id")
    joined = periods.join_as_of(
        cases, dataset.accounts, ["account_id"], SYNCED_AT, ACCOUNT_DETAIL_COLUMNS
    )
    return joined.withColumnRenamed("read_at", "account_synced_at")


def account_version_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert account versions into validity periods, for point-in-time joins without fanout."""
    accounts = SupportDeskDataset(spark, data_dir).accounts
    return periods.build_version_periods(
        accounts, ["account_id"], ACCOUNT_DETAIL_COLUMNS, SYNCED_AT
    )


def merge_user_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's records, keeping the latest non-blank value of each field."""
    return merge_fields(
        SupportDeskDataset(spark, data_dir).users.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        USER_ORDER_COLUMNS,
        ["name", "email"],
        record_count=F.count("user_id"),
        first_created_at=F.min("created_at"),
    )


def fanout_safe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account revenue by case priority and status, counting an account once per group."""
    dataset = SupportDeskDataset(spark, data_dir)
    accounts = dataset.current("crm_accounts", "annual_revenue")
    cases = dataset.current("crm_cases", "account_id", "priority", "status")
    group_by = ["priority", "status"]
    return totals_by_child(
        accounts, cases, ["account_id"], "annual_revenue", group_by
    ).selectExpr(
        "total_level",
        *group_by,
        "child_count AS case_count",
        "parent_count AS account_count",
        "CAST(parent_amount AS DECIMAL(38, 2)) AS account_revenue",
    )


def allocate_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's total evenly across its line items to avoid double counting."""
    sales = Extracts(spark, data_dir)
    allocated = allocate_amounts(
        sales["orders"].select("o_orderkey", "o_totalprice"),
        sales["lineitem"].select("l_orderkey", "l_linenumber", "l_partkey"),
        {"o_orderkey": "l_orderkey"},
        {"allocated_price": "o_totalprice"},
    )
    return allocated.drop("o_totalprice", "l_orderkey")


def repair_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write child tables to ``repaired_<name>``, fixing foreign keys that match exactly one parent.

    Returns every broken link. Unrepairable links are also written to ``broken_links_quarantine``.
    """
    dataset = SupportDeskDataset(spark, data_dir)
    account_ref = (dataset.accounts, "account_id")
    contact_ref = (dataset.contacts, "contact_id")
    foreign_keys_by_table = {
        "crm_contacts": {"contacts_accounts": account_ref},
        "crm_cases": {"cases_accounts": account_ref, "cases_contacts": contact_ref},
        "crm_case_comments": {"comments_cases": (dataset.cases, "case_id")},
    }
    children = {
        f"repaired_{name}": ChildTable(
            dataset[name],
            foreign_keys,
            [F.col(RECORD_ID_COLUMNS[name]).alias("child_id"), SYNCED_AT],
        )
        for name, foreign_keys in foreign_keys_by_table.items()
    }
    return repair_links(Warehouse.of(spark), "broken_links", children)
