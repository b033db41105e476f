"""Model data quality checks. Except for declarative checks, each returns no rows on success."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.functions.text import trimmed_lower
from grainkeeper.jobs.desk import BASE_MODELS, SupportDeskDataset
from grainkeeper.operators import checks
from grainkeeper.plans.chain import JoinChain
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.workflows.declared import run_bindings, trace_bindings
from grainkeeper.workflows.suites import analyze_join_growth


def check_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail and report the fanout if the comment mart has over 5% more rows than case ids."""
    model = SupportDeskDataset(spark, data_dir).account_case_comments()
    return checks.check_key_fanout(model, ["case_id"])


def check_expression_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail if any account has duplicate contact emails after trimming and lowercasing."""
    key = ["account_id", trimmed_lower("email").alias("email")]
    return checks.check_key_fanout(
        SupportDeskDataset(spark, data_dir).contacts, key, max_ratio=1.0
    )


def check_row_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail if joining cases to support plans without a date condition adds rows."""
    dataset = SupportDeskDataset(spark, data_dir)
    model = JoinChain.of(dataset.cases).left_join(dataset.plans, "account_id")
    return checks.check_row_growth(model, dataset.cases)


def check_base_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail if the account-case mart has more rows than the cases table."""
    dataset = SupportDeskDataset(spark, data_dir)
    return checks.check_base_growth(dataset.account_cases(), dataset.cases)


def check_join_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail if joining comments to cases adds rows; report the join key and log both row counts."""
    dataset = SupportDeskDataset(spark, data_dir)
    model = JoinChain.of(dataset.cases).left_join(
        dataset.comments.select("case_id"), "case_id"
    )
    return analyze_join_growth(
        ("case_comments", model), ("crm_cases", dataset.cases), "case_id"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the account-case mart with a null case id."""
    return checks.check_not_null(
        SupportDeskDataset(spark, data_dir).account_cases(), "case_id"
    )


def case_fanout_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row for each joined mart that has more rows than the cases table."""
    dataset = SupportDeskDataset(spark, data_dir)
    models = {
        "account_cases has unexpected fanout": dataset.account_cases(),
        "account_case_comments has expected fanout": dataset.account_case_comments(),
    }
    return checks.check_growth_many(
        models, ("case", dataset.cases), ("account", dataset.accounts)
    )


def run_check_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every check in ``check_bindings`` on the source tables, tolerating invalid bindings."""
    dataset = SupportDeskDataset(spark, data_dir)
    return run_bindings(
        dataset["check_bindings"], {name: dataset[name] for name in BASE_MODELS}
    )


def trace_checks_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two marts and run their upstream checks on them to identify new failures."""
    dataset = SupportDeskDataset(spark, data_dir)
    warehouse = Warehouse.of(spark)
    marts = {
        "account_cases": dataset.account_cases(),
        "account_case_comments": dataset.account_case_comments(),
    }
    account_cases = warehouse.store("account_cases", marts["account_cases"].rows())
    warehouse.store(
        "account_case_comments", dataset.account_case_comments(account_cases).rows()
    )
    tables = {name: dataset[name] for name in BASE_MODELS}
    tables |= {name: warehouse.catalog_name(name) for name in marts}
    lineage = {
        name: [member.name for member in mart.members] for name, mart in marts.items()
    }
    return trace_bindings(dataset["check_bindings"], tables, lineage)
