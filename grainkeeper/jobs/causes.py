"""Jobs that analyze the root causes, history and impact of fanout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.functions.dates import parse_iso_date
from grainkeeper.jobs.desk import RECORD_ID_COLUMNS, SYNCED_AT, SupportDeskDataset
from grainkeeper.operators import causes, history, links
from grainkeeper.operators.dedup import find_content_duplicates
from grainkeeper.operators.grain import find_minimal_keys
from grainkeeper.operators.links import Link, report_per_join
from grainkeeper.operators.periods import find_overlapping_periods
from grainkeeper.operators.totals import amount_inflation
from grainkeeper.operators.variation import varying_columns
from grainkeeper.plans.frames import prepend_labels, materialize, union_all
from grainkeeper.sources.extracts import Extracts
from grainkeeper.workflows.advice import RepairGoal, Source, recommend_repairs

# Deduplication state TTLs: no retention, 1 hour, 1 day, 1 week, 4 weeks and 13 weeks.
DEDUP_TTL_HOURS = (0, 1, 24, 168, 672, 2184)

LINE_KEY_CANDIDATES = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_returnflag",
    "l_linestatus",
    "l_shipdate",
)


def per_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the account-case mart with cases per id, so dropped rows can't mask duplicates."""
    dataset = SupportDeskDataset(spark, data_dir)
    return links.per_key_growth(dataset.account_cases(), dataset.cases, "case_id")


def growth_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each joined mart's row growth into dropped, duplicated and null-padded rows."""
    dataset = SupportDeskDataset(spark, data_dir)
    marts = {
        "account_cases": Link(dataset.accounts, dataset.cases, "account_id"),
        "account_case_comments": Link(
            dataset.account_cases(), dataset.comments, "case_id"
        ),
    }
    return report_per_join(links.growth_breakdown, marts, label="model_name")


def duplicate_cause_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which columns of the comment mart vary within a case id, and by how much."""
    model = SupportDeskDataset(spark, data_dir).account_case_comments()
    non_key_columns = [column for column in model.columns if column != "case_id"]
    return varying_columns(model, ["case_id"], non_key_columns)


def duplicate_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source's duplicate rows as exact copies, unchanged re-syncs or new versions."""
    dataset = SupportDeskDataset(spark, data_dir)
    return union_all(
        prepend_labels(
            causes.classify_duplicates(dataset[name], id_column, SYNCED_AT),
            table_name=name,
        )
        for name, id_column in RECORD_ID_COLUMNS.items()
    )


def version_conflict_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between record versions, where deduplication would lose values."""
    dataset = SupportDeskDataset(spark, data_dir)

    def find_conflicts(name: str) -> DataFrame:
        id_column = RECORD_ID_COLUMNS[name]
        content_columns = dataset[name].drop(id_column, SYNCED_AT).columns
        return prepend_labels(
            varying_columns(dataset[name], [id_column], content_columns),
            table_name=name,
        )

    return union_all(map(find_conflicts, ("crm_accounts", "crm_contacts", "crm_cases")))


def reissued_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List support plans that duplicate another plan under a new id, with the original plan id."""
    plans = SupportDeskDataset(spark, data_dir).plans.filter("account_id IS NOT NULL")
    duplicates = find_content_duplicates(
        plans, "plan_id", plans.drop("plan_id").columns
    )
    return duplicates.withColumnRenamed("original_id", "original_plan_id")


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate comment ids that deduplication would miss at each idle-state TTL."""
    comments = SupportDeskDataset(spark, data_dir).comments
    return history.evaluate_dedup_ttls(
        comments, ["comment_id"], SYNCED_AT, DEDUP_TTL_HOURS
    )


def fanout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the row count of the case-comment join at the end of each day."""
    dataset = SupportDeskDataset(spark, data_dir)
    daily_stats = history.join_history(
        dataset.cases, dataset.comments, ["case_id"], SYNCED_AT
    )
    return daily_stats.toDF(
        "sync_date", "case_rows", "distinct_cases", "joined_rows", "fanout_ratio"
    )


def fanout_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when case or comment fanout spiked relative to the previous four weeks."""
    dataset = SupportDeskDataset(spark, data_dir)
    daily_stats = union_all(
        prepend_labels(
            history.daily_fanout(dataset[name], RECORD_ID_COLUMNS[name], SYNCED_AT),
            table_name=name,
        )
        for name in ("crm_cases", "crm_case_comments")
    )
    return history.flag_spikes(daily_stats, "table_name").drop("distinct_groups")


def revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much joining cases and comments overstates account revenue per segment."""
    dataset = SupportDeskDataset(spark, data_dir)
    accounts = dataset.current("crm_accounts", "segment", "annual_revenue")
    model = dataset.account_case_comments().with_table(
        0, accounts, like=dataset.accounts
    )
    return amount_inflation(model, "annual_revenue", ["segment"]).selectExpr(
        "segment",
        "parent_rows AS account_count",
        "joined_rows",
        "CAST(true_amount AS DECIMAL(38, 2)) AS true_revenue",
        "CAST(joined_amount AS DECIMAL(38, 2)) AS joined_revenue",
        "inflation_ratio",
    )


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cases whose comment count in the repaired mart differs from the actual count.

    The mart can be unique on its key and still double-count a comment or drop a case.
    """
    dataset = SupportDeskDataset(spark, data_dir)
    return causes.reconcile_rollup(
        dataset.account_cases(),
        dataset.cases,
        dataset.comments,
        ["case_id"],
        "comment_id",
    )


def overlapping_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping support plans and count the case rows that each overlap duplicates."""
    dataset = SupportDeskDataset(spark, data_dir)
    cases = dataset.cases.withColumn("opened_on", parse_iso_date("created_date"))
    overlaps = find_overlapping_periods(
        dataset.plans, "account_id", "plan_id", cases, "opened_on"
    )
    return overlaps.withColumnRenamed("event_rows", "case_rows")


def minimal_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every minimal set of columns on which the line items show no fanout."""
    return find_minimal_keys(Extracts(spark, data_dir)["lineitem"], LINE_KEY_CANDIDATES)


def recommend_fanout_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend repairs that make each failing mart pass its fanout check on the case id.

    Returns one row per repair, with the excess rows it removes and the resulting fanout ratio.
    """
    dataset = SupportDeskDataset(spark, data_dir)
    sources = {
        "crm_accounts": Source(
            "account_id", dataset.accounts.select("account_id").distinct()
        ),
        "crm_cases": Source(
            "case_id", materialize(dataset.current("crm_cases", "account_id"))
        ),
        "crm_case_comments": Source(
            "comment_id", dataset.current("crm_case_comments", "case_id")
        ),
    }
    goals = {
        "account_cases": RepairGoal(
            dataset.account_cases(), ["case_id"], max_ratio=1.0
        ),
        "account_case_comments": RepairGoal(
            dataset.account_case_comments(), ["case_id"]
        ),
        "account_cases_with_fix": RepairGoal(
            dataset.distinct_account_cases(), ["case_id"], max_ratio=1.0
        ),
    }
    return recommend_repairs(goals, sources)
