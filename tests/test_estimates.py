"""Check that approximate results match exact results within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grainkeeper import Extracts, key_fanout
from grainkeeper.jobs import estimates
from grainkeeper.operators import sketches
from tests.support import assert_rows, connect_duckdb, create_df


@pytest.fixture(params=["large_sample", "untidy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def value_counts(folder, qualified_column: str) -> Counter:
    table, column = qualified_column.split(".")
    counts = connect_duckdb(folder).sql(
        f"SELECT {column}, count(*) FROM {table} GROUP BY 1"
    )
    return Counter(dict(counts.fetchall()))


def non_null_counts(folder, qualified_column: str) -> Counter:
    counts = value_counts(folder, qualified_column)
    del counts[None]
    return counts


def test_screen_is_within_two_percent_and_consistent_with_exact_check(spark, folder):
    keys = {
        "crm_accounts": "account_id",
        "crm_contacts": "contact_id",
        "crm_cases": "case_id",
        "crm_case_comments": "case_id, comment_id",
        "crm_users": "customer_id",
    }
    results = estimates.approx_key_fanout_screen(spark, folder).collect()
    assert sorted(row.table_name for row in results) == sorted(keys)
    for row in results:
        key = keys[row.table_name]
        exact_sql = f"SELECT count(*), count(DISTINCT row({key})) FROM {row.table_name}"
        ((row_count, group_count),) = connect_duckdb(folder).sql(exact_sql).fetchall()
        assert row.total_rows == row_count
        assert abs(row.approx_groups - group_count) <= 0.02 * group_count
        assert row.approx_ratio == (row_count / row.approx_groups if row_count else 0)
        assert row.verdict in (
            "recheck",
            "fail" if row_count > 1.05 * group_count else "pass",
        )


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [(1028, "pass"), (1029, "recheck"), (1072, "recheck"), (1073, "fail")],
)
def test_screen_flags_ratios_near_threshold_for_recheck(spark, rows, verdict):
    df = spark.range(rows).select((F.col("id") % 1000).alias("key"))
    assert sketches.screen_key_fanout(df, "key").first().verdict == verdict


def test_screen_distinguishes_composite_keys_by_null_position(spark):
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x"), (None, None)]
    )
    assert sketches.screen_key_fanout(df, ["a", "b"]).first().approx_groups == 3


def test_screen_with_recheck_matches_exact_check(spark, folder):
    results = estimates.screen_and_check_sources(spark, folder).collect()
    assert sorted(row.model_name for row in results) == sorted(estimates.SCREENED_KEYS)
    for row in results:
        df = Extracts(spark, folder)[row.model_name]
        key = estimates.SCREENED_KEYS[row.model_name]
        exact_ratio = key_fanout(df, key).first().fanout_ratio
        assert row.passed == (exact_ratio <= 1.05)
        tolerance = 0 if row.decided_by == "count" else 0.02
        assert row.fanout_ratio == pytest.approx(exact_ratio, rel=tolerance)
        assert row.decided_by == "count" or abs(exact_ratio - 1.05) > 0.01


def test_rolling_fanout_is_within_three_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        """WITH seen AS (SELECT synced_at::DATE AS day, case_id, count(*) AS n
                         FROM crm_case_comments GROUP BY ALL)
           SELECT d.day, sum(n), count(DISTINCT row(case_id))
           FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON d.day - s.day BETWEEN 0 AND 27
           GROUP BY 1 ORDER BY 1"""
    )
    estimated = sorted(estimates.approx_rolling_fanout(spark, folder).collect())
    for row, (day, row_count, group_count) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert (row.sync_date, row.total_rows) == (day, row_count)
        assert abs(row.approx_groups - group_count) <= max(0.03 * group_count, 2)
        assert row.approx_ratio == row_count / row.approx_groups


def test_heavy_keys_includes_hot_keys_and_excludes_rare_keys(spark, folder):
    heavy_keys = estimates.approx_heavy_keys(spark, folder).collect()
    for name in (
        "crm_case_comments.case_id",
        "crm_cases.account_id",
        "crm_contacts.account_id",
        "crm_users.email",
    ):
        exact = value_counts(folder, name)
        rows = [row for row in heavy_keys if row.column_name == name]
        values = [row.key_value for row in rows]
        assert len(values) == len(set(values))
        hot_keys = {
            value for value, n in exact.most_common(100) if n >= 0.01 * exact.total()
        }
        assert hot_keys <= set(values)
        for row in rows:
            assert row.total_rows == exact.total()
            assert exact[row.key_value] >= 0.005 * row.total_rows
            assert abs(row.approx_rows - exact[row.key_value]) <= 0.005 * row.total_rows


def test_join_size_estimate_is_within_error_bound(spark, folder):
    join_keys = {
        "accounts_cases": ("crm_accounts.account_id", "crm_cases.account_id"),
        "contacts_cases": ("crm_contacts.account_id", "crm_cases.account_id"),
        "users_contacts": ("crm_users.email", "crm_contacts.email"),
        "comments_comments": ("crm_case_comments.case_id", "crm_case_comments.case_id"),
    }
    estimated = estimates.approx_join_size(spark, folder).collect()
    assert sorted(row.link for row in estimated) == sorted(join_keys)
    for row in estimated:
        row_counts = [
            value_counts(folder, name).total() for name in join_keys[row.link]
        ]
        assert [row.left_rows, row.right_rows] == row_counts
        left, right = (non_null_counts(folder, name) for name in join_keys[row.link])
        exact_size = sum(n * right[value] for value, n in left.items())
        norm_product = math.prod(
            math.sqrt(sum(n * n for n in side.values())) for side in (left, right)
        )
        assert row.approx_inner_rows >= 0
        assert abs(row.approx_inner_rows - exact_size) <= max(
            0.05 * exact_size, 0.02 * norm_product
        )


def test_child_quantiles_are_within_rank_error_bound(spark, folder):
    exact = connect_duckdb(folder).sql(
        """WITH cases AS (SELECT case_id, first(priority ORDER BY synced_at DESC) AS priority
                          FROM crm_cases GROUP BY 1),
           sizes AS (SELECT priority, count(synced_at) AS n
                     FROM cases LEFT JOIN crm_case_comments USING (case_id)
                     GROUP BY case_id, priority)
           SELECT priority, list(n ORDER BY n) FROM sizes GROUP BY 1"""
    )
    sizes_by_priority = dict(exact.fetchall())
    estimated = estimates.approx_child_quantiles(spark, folder).collect()
    assert len(estimated) == len(sizes_by_priority)
    for priority, count, *quantiles in estimated:
        sizes = sizes_by_priority[priority]
        assert count == len(sizes) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            max_rank_error = 0.002 * count + 1
            valid_sizes = [
                n
                for rank, n in enumerate(sizes, 1)
                if abs(rank - q * count) <= max_rank_error
            ]
            assert value in valid_sizes


def test_join_key_discovery_is_within_five_percent(spark, folder):
    pairs = estimates.approx_join_key_discovery(spark, folder).collect()
    counts = {
        name: non_null_counts(folder, name)
        for name in {row.from_column for row in pairs}
    }
    assert len(counts) == 10
    assert len(pairs) == len({(row.from_column, row.to_column) for row in pairs}) == 76
    for row in pairs:
        source = counts[row.from_column]
        target = counts[row.to_column]
        assert 0 <= row.containment <= 1
        overlap = len(source.keys() & target.keys())
        assert row.containment == pytest.approx(overlap / max(len(source), 1), abs=0.05)
        assert row.rows_per_value == pytest.approx(
            target.total() / max(len(target), 1), rel=0.05
        )


@pytest.mark.parametrize("broadcast_limit", [sketches.MAX_BROADCAST_SAMPLE_ROWS, 0])
def test_join_key_discovery_handles_large_cardinality_difference(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sketches, "MAX_BROADCAST_SAMPLE_ROWS", broadcast_limit)
    tables = {
        "tiny": (spark.range(-1, 3), ["id"]),
        "huge": (spark.range(1_000_000), ["id"]),
    }
    candidates = {
        row.from_column: row for row in sketches.discover_join_keys(tables).collect()
    }
    assert candidates["tiny.id"].containment == 0.75
    assert candidates["tiny.id"].rows_per_value == pytest.approx(1, rel=0.05)
    assert candidates["huge.id"].containment < 0.001


def test_key_sample_keeps_all_rows_for_ten_percent_of_keys(spark, folder):
    cases = non_null_counts(folder, "crm_cases.case_id")
    comments = non_null_counts(folder, "crm_case_comments.case_id")
    sampled_df = estimates.sample_whole_keys(spark, folder)
    sampled_keys = {row.case_id for row in sampled_df.collect()}
    total_keys = len(cases | comments)
    assert abs(len(sampled_keys) - total_keys / 10) <= 1.5 * math.sqrt(total_keys)
    assert_rows(
        sampled_df,
        [(k, cases[k], comments[k], cases[k] * comments[k]) for k in sampled_keys],
    )
    assert spark.table("sampled_cases").count() == sum(
        cases[key] for key in sampled_keys
    )
    assert spark.table("sampled_comments").count() == sum(
        comments[key] for key in sampled_keys
    )


def test_key_sample_depends_only_on_key_and_seed(spark):
    def sample_keys(df, seed=0):
        return {
            row.id
            for row in df.filter(sketches.in_key_sample("id", 0.1, seed)).collect()
        }

    baseline = sample_keys(spark.range(500))
    assert baseline == {
        key for key in sample_keys(spark.range(2000).repartition(3)) if key < 500
    }
    assert baseline != sample_keys(spark.range(500), seed=1)
