"""Tests that duplicate classification uses one shuffle and is consistent for hot and regular keys."""

from __future__ import annotations

import itertools

import pytest

from grainkeeper.operators import causes
from tests.support import assert_rows, create_df, physical_plan, settings

SCHEMA = "k int, a string, b string, t int"


def test_table_without_hot_keys_is_shuffled_once(spark, no_broadcasts):
    df = spark.range(8000).selectExpr("id div 8 AS k", "id div 4 AS a", "id div 2 AS t")
    report_df = causes.classify_duplicates(df, "k", "t")
    assert physical_plan(report_df).count("Exchange hashpartitioning") == 1
    assert_rows(report_df, [(8000, 0, 1000, 4000, 2000, 1000)])


@pytest.mark.parametrize(
    ("hot_id", "expected"),
    [("0", (9000, 0, 6001, 2998, 0, 1)), ("NULL", (9000, 3000, 6000, 0, 0, 0))],
)
def test_hot_key_is_not_shuffled_to_a_single_task(
    spark, no_broadcasts, monkeypatch, hot_id, expected
):
    input_row_counts = []
    count_in_order = causes._count_in_order

    def count_in_order_spy(input_df):
        input_row_counts.append(input_df.count())
        return count_in_order(input_df)

    monkeypatch.setattr(causes, "_count_in_order", count_in_order_spy)
    df = spark.range(9000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS k", "id % 2", "0 AS t"
    )
    assert_rows(causes.classify_duplicates(df, "k", "t"), [expected])
    assert input_row_counts == [6000]


@pytest.mark.parametrize("limit", ["-1", "10m"], ids=["sampled", "small"])
@pytest.mark.parametrize("columns", ["kabt", "kt"], ids=["content", "no content"])
def test_distinguishes_null_from_empty_values(spark, limit, columns):
    payloads = list(itertools.product([None, "", "x"], [None, "x"], [None, 1, 2]))
    rows = [(key, *payload) for key in (None, -1) for payload in payloads * 10]
    pairs = itertools.combinations_with_replacement(payloads, 2)
    rows += [(key, *payload) for key, pair in enumerate(pairs) for payload in pair]
    df = create_df(spark, SCHEMA, rows).select(*columns)

    keyed_rows = [tuple(row) for row in df.collect() if row.k is not None]
    n_distinct_rows, n_versions, n_keys = (
        len({row[:end] for row in keyed_rows}) for end in (None, -1, 1)
    )
    duplicate_counts = (
        len(keyed_rows) - n_distinct_rows,
        n_distinct_rows - n_versions,
        n_versions - n_keys,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        report_df = causes.classify_duplicates(df, "k", "t")
        assert_rows(
            report_df,
            [(len(rows), len(rows) - len(keyed_rows), n_keys, *duplicate_counts)],
        )


def test_empty_table_reports_zero_counts(spark, no_broadcasts):
    assert_rows(
        causes.classify_duplicates(create_df(spark, SCHEMA, []), "k", "t"), [(0,) * 6]
    )
