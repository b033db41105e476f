"""Jobs that build the base models and marts and write them to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainkeeper.jobs.desk import BASE_MODELS, SupportDeskDataset, newest_user_records
from grainkeeper.operators.checks import (
    check_base_growth,
    check_key_fanout,
    check_not_null,
)
from grainkeeper.operators.diagnostics import row_counts
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.workflows.declared import (
    KEY_FANOUT,
    NOT_NULL,
    CheckSpec,
    run_and_record_checks,
)
from grainkeeper.workflows.publishing import (
    store_all,
    write_and_audit,
    write_with_counts,
)


def load_base_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five extracts unchanged to named tables and return their row counts."""
    dataset = SupportDeskDataset(spark, data_dir)
    warehouse = Warehouse.of(spark)
    store_all(warehouse, {name: dataset[name] for name in BASE_MODELS})
    return row_counts(
        {name: spark.table(warehouse.catalog_name(name)) for name in BASE_MODELS}
    )


def build_account_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join accounts to cases and write the result to ``account_cases``."""
    mart = SupportDeskDataset(spark, data_dir).account_cases()
    return Warehouse.of(spark).store("account_cases", mart.rows())


def build_account_case_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accounts, cases and comments into ``account_case_comments``, at comment grain."""
    mart = SupportDeskDataset(spark, data_dir).account_case_comments()
    return Warehouse.of(spark).store("account_case_comments", mart.rows())


def build_account_cases_with_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``account_cases_with_fix``, with comments aggregated to case grain."""
    mart = SupportDeskDataset(spark, data_dir).account_cases_with_fix()
    return Warehouse.of(spark).store("account_cases_with_fix", mart)


def build_users_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's latest record to ``no_duplicates``, breaking ties deterministically."""
    users = SupportDeskDataset(spark, data_dir).users
    return Warehouse.of(spark).store("no_duplicates", newest_user_records(users))


def build_and_test_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three marts, run seven checks on the stored tables, and return the results.

    Failing rows are written to the ``check_failures`` table.
    """
    dataset = SupportDeskDataset(spark, data_dir)
    warehouse = Warehouse.of(spark)
    account_cases = warehouse.store("account_cases", dataset.account_cases().rows())
    downstream_marts = {
        "account_case_comments": dataset.account_case_comments(account_cases),
        "account_cases_with_fix": dataset.account_cases_with_fix(account_cases),
    }
    marts = {"account_cases": account_cases} | store_all(warehouse, downstream_marts)
    unique_case_args = {"keys": ["case_id"], "max_ratio": 1.0}
    checks = [
        ("account_cases", KEY_FANOUT, check_key_fanout, unique_case_args),
        ("account_cases", NOT_NULL, check_not_null, {"columns": "case_id"}),
        ("account_cases", NOT_NULL, check_not_null, {"columns": "account_id"}),
        ("account_cases", "no_case_fanout", check_base_growth, {"base": dataset.cases}),
        ("account_case_comments", KEY_FANOUT, check_key_fanout, {"keys": ["case_id"]}),
        (
            "account_case_comments",
            "no_case_fanout",
            check_base_growth,
            {"base": dataset.cases},
        ),
        ("account_cases_with_fix", KEY_FANOUT, check_key_fanout, unique_case_args),
    ]
    specs = [
        CheckSpec(name, marts[name], check, args, label)
        for name, label, check, args in checks
    ]
    return run_and_record_checks(warehouse, specs)


def store_model_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account-case mart, then audit the stored table for fanout on ``account_id``."""
    model = SupportDeskDataset(spark, data_dir).account_cases()
    return write_and_audit(
        Warehouse.of(spark), "audited_account_cases", model, ["account_id"]
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated users and record row counts before and after deduplication."""
    users = SupportDeskDataset(spark, data_dir).users
    return write_with_counts(
        Warehouse.of(spark), "no_duplicates", users, newest_user_records
    )
