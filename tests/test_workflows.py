"""Test job side effects: output tables and log messages."""

from __future__ import annotations

import json
import logging
from datetime import date

import pytest

import grainkeeper as gk
from grainkeeper.jobs import checks, loads, marts, repairs, reports
from grainkeeper.jobs.desk import SupportDeskDataset
from grainkeeper.plans.frames import materialize
from grainkeeper.workflows import declared, incremental, publishing, relinking
from tests.support import assert_rows, connect_duckdb, create_df, physical_plan


def keys(spark, *values):
    return create_df(spark, "k int", [(value,) for value in values])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (marts.build_account_cases, "account_cases"),
        (marts.build_account_case_comments, "account_case_comments"),
        (marts.build_account_cases_with_fix, "account_cases_with_fix"),
        (marts.build_users_no_duplicates, "no_duplicates"),
        (repairs.clean_case_mart, "clean_cases"),
        (repairs.guarded_lookup_join, "case_accounts"),
    ],
)
def test_rerun_overwrites_target_table(spark, warehouse, untidy, empty, job, table):
    assert_rows(job(spark, untidy), spark.table(table).collect())
    assert not spark.table(table).isEmpty()
    job(spark, empty)
    assert spark.table(table).isEmpty()


def test_base_models_are_stored_unchanged(spark, untidy):
    marts.load_base_models(spark, untidy)
    assert_rows(
        spark.table("crm_users"),
        connect_duckdb(untidy).sql("FROM crm_users").fetchall(),
    )


def test_failing_rows_are_stored_for_every_failed_check(spark, untidy):
    results_df = marts.build_and_test_marts(spark, untidy)
    group_cols = ["model_name", "check_name", "target"]
    failures_df = spark.table("check_failures")
    failed_checks_df = results_df.filter("NOT passed").select(*group_cols, "failures")
    assert_rows(failures_df.groupBy(group_cols).count(), failed_checks_df.collect())
    unmatched_row = json.loads(
        failures_df.filter("check_name = 'not_null'").first().failing_row
    )
    assert unmatched_row["case_id"] is None and unmatched_row["account_id"]


def test_top_duplicate_keys_are_logged_only_for_models_with_fanout(spark, caplog):
    df = keys(spark, *[*range(7), None] * 2, 6)
    specs = [
        gk.ModelSpec("fanned", df, keys="k"),
        gk.ModelSpec("fine", keys(spark), keys="k"),
    ]
    with caplog.at_level(logging.INFO, "grainkeeper"):
        gk.analyze_models(specs)
    assert sorted(caplog.messages) == [
        "Fanout in fanned: 17 rows, 2.1250 per key. "
        'Most repeated: {"k":6} x3, {"k":0} x2, {"k":1} x2, {"k":2} x2, {"k":3} x2',
        "No fanout in fine: 0 rows, 0.0000 per key",
    ]


def test_jobs_log_duplicate_keys_and_row_counts(spark, untidy, caplog):
    with caplog.at_level(logging.INFO, "grainkeeper"):
        reports.id_fanout_report(spark, untidy)
        growth = checks.check_join_growth(spark, untidy).first()
        counts = dict(marts.stage_row_counts(spark, untidy).collect())
    assert 'Most repeated: {"customer_id":0}' in caplog.text
    assert (
        f"{growth.model_count} rows but crm_cases has {growth.base_model_count}"
        in caplog.text
    )
    assert (
        f"no_duplicates: {counts['before']} rows before, {counts['after']} after"
        in caplog.text
    )


def test_failing_candidate_does_not_overwrite_published_version(spark, warehouse):
    def publish(*values):
        candidate = gk.ModelSpec("gated", keys(spark, *values), keys="k")
        return gk.publish_passing(warehouse, [candidate])

    assert_rows(publish(1, 1), [("gated", 2, 2.0, False, 0)])
    assert not spark.catalog.tableExists("gated")
    assert_rows(publish(1, 2), [("gated", 2, 1.0, True, 2)])
    assert_rows(publish(3, 3, 3), [("gated", 3, 3.0, False, 2)])
    assert_rows(spark.table("gated"), [(1,), (2,)])


def test_live_rows_counts_table_published_by_previous_run(spark):
    def publish(*values):
        candidate = gk.ModelSpec("gated_across_runs", keys(spark, *values), keys="k")
        return gk.publish_passing(gk.Warehouse.of(spark), [candidate]).first()

    assert publish(1, 2).published
    assert publish(3, 3, 3).live_rows == spark.table("gated_across_runs").count() == 2


def test_batch_is_committed_only_after_uniqueness_check_passes(
    spark, warehouse, monkeypatch
):
    batches = {n: create_df(spark, "k int, t int", [(1, n), (n, n)]) for n in (1, 2)}
    counts = []

    def fail_on_second_check(name, table, keys):
        counts.append(table.count())
        if len(counts) == 2:
            raise publishing.GrainViolation

    monkeypatch.setattr(incremental, "require_unique", fail_on_second_check)
    with pytest.raises(publishing.GrainViolation):
        incremental.upsert_latest(warehouse, "checked_loads", batches, ["k"], ["t"])
    assert warehouse.table("checked_loads").batches() == {1}
    incremental.upsert_latest(warehouse, "checked_loads", batches, ["k"], ["t"])
    assert counts == [1, 2, 2] and spark.table("checked_loads").count() == 2


def test_invalid_check_specs_fail_in_isolation_and_models_are_counted_once(spark):
    model = materialize(keys(spark, 1, 2, 3))
    specs = [
        gk.CheckSpec("m", model, gk.check_not_null, {"columns": "k"}, "sound"),
        gk.CheckSpec("m", model, gk.check_not_null, {"columns": "gone"}, "no column"),
        gk.CheckSpec("m", model, gk.check_key_fanout, {"keys": []}, "no key"),
        gk.CheckSpec(
            "n", "no_such_table", gk.check_key_fanout, {"keys": "k"}, "no table"
        ),
    ]
    results_df = gk.run_checks(specs).select("check_name", "model_rows", "passed")
    expected_failures = [
        ("no column", 3, False),
        ("no key", 3, False),
        ("no table", None, False),
    ]
    assert_rows(results_df, [("sound", 3, True), *expected_failures])
    assert physical_plan(results_df).count("ReadSchema: struct<>") == 1


def test_bindings_accept_dataframes_table_names_and_join_chains(spark):
    child_df = create_df(spark, "k int, v int", [(1, 5), (1, None), (1, 5)])
    chain = gk.JoinChain.of(keys(spark, 1, 2)).left_join(child_df, "k")
    chain.rows().createOrReplaceTempView("bound_model")
    rows = [
        (1, "detect_fanout", ["v"], None),
        (2, "not_null", ["v"], None),
        (3, "no_fanout", [], "b"),
    ]
    schema = "binding_id long, check_name string, key_columns array<string>, base_model string"
    bindings = create_df(spark, schema, rows).selectExpr(
        "*", "'m' AS model_name", "2D AS max_ratio"
    )
    for model in (chain.rows(), "bound_model", chain):
        results_df = declared.run_bindings(bindings, {"m": model, "b": child_df})
        expected = [(1, 2, "pass"), (2, 2, "fail"), (3, 1, "fail")]
        assert_rows(results_df.select("binding_id", "observed", "outcome"), expected)


def test_growth_details_can_sort_keys_by_descending_row_count(spark):
    spec = gk.ModelSpec("m", keys(spark, *[1, None, 2, 3] * 2, 2), keys(spark), "k")
    details_df = gk.growth_suite_details([spec], worst_first=True)
    assert [row.key_value for row in details_df.collect()] == ["2", "1", "3", None]


def test_foreign_key_repair_changes_only_repaired_keys_and_is_idempotent(spark, untidy):
    report_df = repairs.repair_broken_links(spark, untidy)
    source = SupportDeskDataset(spark, untidy)
    output_df = spark.table("repaired_crm_case_comments")
    repaired_count = report_df.filter(
        "link = 'comments_cases' AND outcome = 'repaired'"
    ).count()
    assert output_df.exceptAll(source.comments).count() == repaired_count > 0
    assert_rows(output_df.drop("case_id"), source.comments.drop("case_id").collect())
    assert (
        relinking.find_key_repairs(source.cases, output_df, "case_id")
        .dropna()
        .isEmpty()
    )
    assert_rows(
        spark.table("broken_links_quarantine"),
        report_df.filter("new_key IS NULL").collect(),
    )


def test_grain_violation_raises_before_publishing(spark, warehouse):
    with pytest.raises(publishing.GrainViolation, match="2 rows for 1 values"):
        publishing.store_unique(warehouse, "not_unique", keys(spark, 1, 1), "k")
    assert not spark.catalog.tableExists("not_unique")
    with pytest.raises(publishing.GrainViolation, match="add up to 2"):
        publishing.require_all_rows(keys(spark, 1, 2), {"part": keys(spark, 1)})


def test_rejected_rows_are_written_to_quarantine_tables(spark, untidy):
    cases_df = loads.quarantine_duplicate_cases(spark, untidy)
    clean_df = cases_df.filter("disposition = 'kept'").drop("disposition")
    assert_rows(spark.table("cases_clean"), clean_df.collect())
    assert_rows(
        spark.table("cases_quarantine"),
        cases_df.filter("disposition != 'kept'").collect(),
    )
    ambiguous = (
        repairs.guarded_lookup_join(spark, untidy)
        .filter("candidate_count > 1")
        .collect()
    )
    assert ambiguous
    assert_rows(spark.table("case_accounts_quarantine"), ambiguous)


def test_paginated_contacts_match_unpaginated_contacts(spark, large_sample):
    paginated_df = repairs.nest_account_contact_pages(spark, large_sample)
    exprs = ["account_id", "inline_outer(contacts)"]
    unpaginated_df = repairs.nest_account_contacts(spark, large_sample)
    assert_rows(
        paginated_df.selectExpr(*exprs), unpaginated_df.selectExpr(*exprs).collect()
    )
    assert paginated_df.count() > unpaginated_df.count()


def test_upsert_of_redelivered_batch_writes_no_rows(spark, warehouse):
    first = create_df(spark, "k int, t int", [(1, 5), (None, 5)])
    late = create_df(spark, "k int, t int", [(1, 4), (None, 6), (2, None)])
    result = incremental.upsert_latest(
        warehouse, "t", {1: first, 2: late, 3: late}, ["k"], ["t"]
    )
    assert_rows(result, [(1, 5, 1, 1), (None, 6, 1, 2), (2, None, 2, 2)])
    assert warehouse.table("t").read_batch(2).count() == 2
    assert warehouse.table("t").read_batch(3).isEmpty()


def test_rollup_includes_child_rows_of_late_arriving_parent(spark, warehouse):
    def make_batch(parent_rows, child_rows):
        schemas = "k int, v int, s string", "k int, id int"
        return create_df(spark, schemas[0], parent_rows), create_df(
            spark, schemas[1], child_rows
        )

    spec = incremental.RollupSpec(["k"], ["s"], "v", "id", "id")
    batches = {1: make_batch([], [(1, 10), (1, 11)])}
    assert incremental.merge_rollup(warehouse, "rollup", batches, spec).isEmpty()
    batches = {
        2: make_batch([(1, 2, "new")], [(1, 11)]),
        3: make_batch([(1, 1, "old")], [(1, 9), (2, 1)]),
    }
    assert_rows(
        incremental.merge_rollup(warehouse, "rollup", batches, spec),
        [(1, "new", 3, 11)],
    )


def test_backfill_adds_only_missing_audits(spark, warehouse):
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)

    def backfill(rows, *dates):
        specs = [gk.ModelSpec("m", create_df(spark, "k int, day date", rows), keys="k")]
        history_df = incremental.backfill_audits(
            warehouse, "history", specs, "day", dates
        )
        return history_df.select("as_of_date", "total_rows")

    assert_rows(backfill([(1, january)], january), [(january, 1)])
    assert_rows(
        backfill([(1, january)] * 5, january, february), [(january, 1), (february, 5)]
    )
