"""Test core operators against hand-computed results for 3 accounts, 4 cases and 6 comments."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import grainkeeper as gk
from tests.support import assert_rows, create_df


@pytest.fixture(scope="module", params=["joined", "unjoined"])
def desk(request, spark):
    """Return the source tables and three models built from them. Account A003 has no cases."""
    accounts = create_df(spark, "account_id string", [("A001",), ("A002",), ("A003",)])
    cases = create_df(
        spark,
        "case_id string, account_id string",
        [("CS001", "A001"), ("CS002", "A001"), ("CS003", "A002"), ("CS004", "A001")],
    )
    comments = create_df(
        spark,
        "comment_id string, case_id string, created_date string",
        [
            ("CM001", "CS001", "2023-01-16"),
            ("CM002", "CS001", "2023-01-17"),
            ("CM003", "CS002", "2023-01-21"),
            ("CM004", "CS003", "2023-02-06"),
            ("CM005", "CS004", "2023-02-11"),
            ("CM006", "CS004", "2023-02-12"),
        ],
    )
    if request.param == "joined":
        with_cases = gk.join_children(accounts, [(cases, "account_id")])
        fanned = gk.join_children(
            accounts, [(cases, "account_id"), (comments, "case_id")]
        )
    else:
        with_cases = gk.JoinChain.of(accounts).left_join(cases, "account_id")
        fanned = with_cases.left_join(comments, "case_id")
    fixed = gk.rollup_children(
        with_cases,
        comments,
        "case_id",
        ["account_id", "case_id"],
        "comment_id",
        "created_date",
    )
    tables = {"accounts": accounts, "cases": cases, "comments": comments}
    return SimpleNamespace(**tables, with_cases=with_cases, fanned=fanned, fixed=fixed)


def test_chained_left_joins_keep_unmatched_rows_and_fan_out(desk):
    joins = [(desk.cases, "account_id"), (desk.comments, "case_id")]
    assert_rows(
        gk.join_children(desk.accounts, joins, ["account_id", "case_id", "comment_id"]),
        [
            ("A001", "CS001", "CM001"),
            ("A001", "CS001", "CM002"),
            ("A001", "CS002", "CM003"),
            ("A001", "CS004", "CM005"),
            ("A001", "CS004", "CM006"),
            ("A002", "CS003", "CM004"),
            ("A003", None, None),
        ],
    )


def test_rollup_restores_the_case_grain(desk):
    assert_rows(
        desk.fixed,
        [
            ("A001", "CS001", 2, "2023-01-17"),
            ("A001", "CS002", 1, "2023-01-21"),
            ("A001", "CS004", 2, "2023-02-12"),
            ("A002", "CS003", 1, "2023-02-06"),
            ("A003", None, 0, None),
        ],
    )


def test_key_check_fails_only_for_model_with_fanout(desk):
    assert gk.check_key_fanout(desk.with_cases, ["case_id"], 1.0).isEmpty()
    assert gk.check_key_fanout(desk.fixed, ["case_id"], 1.0).isEmpty()
    failures_df = gk.check_key_fanout(desk.fanned, ["case_id"])
    assert_rows(failures_df, [("Fanout detected", 7, 5, 1.4, 1.05, 0.35)])


def test_growth_checks_count_unmatched_row_as_growth(desk):
    failures_df = gk.check_row_growth(desk.fanned, desk.cases)
    assert_rows(failures_df, [("Potential fanout detected", 7, 4, 3)])
    assert_rows(
        gk.check_base_growth(desk.with_cases, desk.cases),
        [("Fanout detected", 4, 5, 1)],
    )
    assert_rows(
        gk.check_base_growth(desk.fanned, desk.cases), [("Fanout detected", 4, 7, 3)]
    )


def test_join_check_returns_same_schema_on_pass_and_fail(desk):
    failed_df = gk.check_join_growth(desk.fanned, desk.cases, "case_id")
    passed_df = gk.check_join_growth(desk.fixed, desk.with_cases, "case_id")
    assert_rows(failed_df, [("case_id", 7, 4, "Fanout detected")])
    assert passed_df.isEmpty() and passed_df.dtypes == failed_df.dtypes


def test_growth_check_compares_multiple_models_to_one_baseline(desk):
    models = {"padded": desk.with_cases, "fanned": desk.fanned, "same": desk.cases}
    failures_df = gk.check_growth_many(
        models, ("case", desk.cases), ("account", desk.accounts)
    )
    assert failures_df.columns == [
        "issue",
        "account_count",
        "case_count",
        "model_count",
    ]
    assert_rows(failures_df, [("padded", 3, 4, 5), ("fanned", 3, 4, 7)])


def test_not_null_check_returns_unmatched_row(desk):
    assert_rows(gk.check_not_null(desk.with_cases, "case_id"), [("A003", None)])
    assert gk.check_not_null(desk.with_cases, "account_id").isEmpty()


def test_null_counts_as_distinct_key_but_not_as_distinct_id(desk):
    assert_rows(gk.key_fanout(desk.with_cases, ["case_id"]), [(5, 5, 1.0, None, False)])
    assert_rows(gk.id_fanout(desk.with_cases, "case_id"), [(5, 4, 1.25, True)])
    assert gk.top_duplicate_ids(desk.with_cases, "case_id").isEmpty()


def test_fanout_reports_return_ratios_and_top_duplicates(desk):
    duplicates = [("CS001", 2), ("CS004", 2)]
    assert_rows(gk.id_fanout(desk.fanned, "case_id"), [(7, 4, 1.75, True)])
    assert_rows(gk.key_fanout(desk.fanned, ["case_id"]), [(7, 5, 1.4, 40.0, True)])
    assert gk.top_duplicate_ids(desk.fanned, "case_id").collect() == duplicates
    assert gk.top_duplicate_keys(desk.fanned, ["case_id"]).collect() == duplicates


def test_heavy_groups_reports_percentage_of_total_rows(desk):
    assert gk.heavy_groups(desk.with_cases, ["account_id"]).collect() == [
        ("A001", 3, 60.0)
    ]
    heavy_cases = gk.heavy_groups(desk.fanned, ["case_id"]).collect()
    assert heavy_cases == [("CS001", 2, 28.57), ("CS004", 2, 28.57)]


def test_child_distribution_is_ascending_and_includes_zero_counts(desk):
    comments_per_case_df = gk.child_distribution(
        desk.cases, desk.comments, "case_id", ["case_id"], "comment_id"
    )
    cases_per_account_df = gk.child_distribution(
        desk.accounts, desk.cases, "account_id", ["account_id"], "case_id"
    )
    assert comments_per_case_df.collect() == [(1, 2, 50.0), (2, 2, 50.0)]
    assert cases_per_account_df.collect() == [
        (0, 1, 33.33),
        (1, 1, 33.33),
        (3, 1, 33.33),
    ]


def test_row_counts(desk):
    counts_df = gk.row_counts({"accounts": desk.accounts, "fanned": desk.fanned})
    assert_rows(counts_df, [("accounts", 3), ("fanned", 7)])


def test_suites_report_growth_and_fanout_per_model(desk):
    specs = [
        gk.ModelSpec("with_cases", desk.with_cases, desk.accounts, ["account_id"]),
        gk.ModelSpec("fanned", desk.fanned, desk.cases, ["case_id"]),
    ]
    assert_rows(
        gk.growth_suite(specs),
        [("with_cases", 3, 5, 2, True), ("fanned", 4, 7, 3, True)],
    )
    assert_rows(
        gk.growth_suite_details(specs),
        [
            ("with_cases", "account_id", "A001", 3, 60.0),
            ("fanned", "case_id", "CS001", 2, 28.57),
            ("fanned", "case_id", "CS004", 2, 28.57),
        ],
    )
    assert_rows(
        gk.key_fanout_many(specs),
        [
            ("with_cases", "account_id", 5, 3, 5 / 3, 66.67, True),
            ("fanned", "case_id", 7, 5, 1.4, 40.0, True),
        ],
    )


def test_run_checks_returns_one_result_per_spec(desk):
    strict_args = {"keys": ["case_id"], "max_ratio": 1.0}
    specs = [
        gk.CheckSpec("with_cases", desk.with_cases, gk.check_key_fanout, strict_args),
        gk.CheckSpec(
            "with_cases", desk.with_cases, gk.check_not_null, {"columns": "case_id"}
        ),
        gk.CheckSpec(
            "with_cases", desk.with_cases, gk.check_not_null, {"columns": "account_id"}
        ),
        gk.CheckSpec(
            "with_cases", desk.with_cases, gk.check_base_growth, {"base": desk.cases}
        ),
        gk.CheckSpec("fanned", desk.fanned, gk.check_key_fanout, {"keys": ["case_id"]}),
        gk.CheckSpec("fanned", desk.fanned, gk.check_base_growth, {"base": desk.cases}),
        gk.CheckSpec("fixed", desk.fixed, gk.check_key_fanout, strict_args),
    ]
    assert_rows(
        gk.run_checks(specs),
        [
            ("with_cases", "check_key_fanout", "case_id", 5, 0, True),
            ("with_cases", "check_not_null", "case_id", 5, 1, False),
            ("with_cases", "check_not_null", "account_id", 5, 0, True),
            ("with_cases", "check_base_growth", None, 5, 1, False),
            ("fanned", "check_key_fanout", "case_id", 7, 1, False),
            ("fanned", "check_base_growth", None, 7, 1, False),
            ("fixed", "check_key_fanout", "case_id", 5, 0, True),
        ],
    )


def test_write_and_audit_reports_fanout_of_written_table(desk, warehouse):
    audit_df = gk.write_and_audit(
        warehouse, "worked_example", desk.with_cases, ["account_id"]
    )
    assert_rows(audit_df, [(5, 3, 5 / 3, 66.67, True)])
    assert_rows(gk.key_fanout("worked_example", "account_id"), audit_df.collect())


def test_deduplication_keeps_latest_records_and_reports_row_counts(spark):
    users = create_df(
        spark,
        "customer_id bigint, name string, created_at timestamp_ntz",
        [
            (1, "old", datetime(2024, 1, 1)),
            (1, "new", datetime(2024, 2, 1)),
            (2, "undated", None),
            (2, "dated", datetime(2024, 1, 5)),
            (3, "only", datetime(2024, 1, 9)),
        ],
    )

    def deduplicate(df):
        return gk.keep_first(df, ["customer_id"], [F.desc("created_at")])

    assert_rows(deduplicate(users).select("name"), [("new",), ("dated",), ("only",)])
    assert_rows(
        gk.keep_latest(users, "customer_id", "created_at"), deduplicate(users).collect()
    )
    assert_rows(gk.stage_counts(users, deduplicate), [("before", 5), ("after", 3)])
