"""Tests for physical plan structure and the distribution of hot keys across partitions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import grainkeeper as gk
from grainkeeper.jobs import marts, repairs
from grainkeeper.jobs.desk import SupportDeskDataset
from grainkeeper.operators import sketches
from grainkeeper.plans import hot_keys
from grainkeeper.plans.frames import materialize
from grainkeeper.plans.ranges import KeyRanges, add_exclusive_prefix_sums
from grainkeeper.plans.sizes import is_small, prevent_oversized_broadcast
from grainkeeper.plans.skew import expand, skew_aware_lookup
from tests.support import assert_rows, create_df, physical_plan, rows_read, settings


@pytest.fixture(scope="module")
def comments(spark, sample):
    return gk.Extracts(spark, sample)["crm_case_comments"]


@pytest.mark.parametrize("operator", [gk.check_key_fanout, gk.key_fanout, gk.id_fanout])
def test_fanout_uses_single_scan_of_key_column(comments, operator):
    plan = physical_plan(operator(comments, "case_id"))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<case_id:string>"]
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan


def test_heavy_groups_scans_input_once(comments):
    with rows_read(comments.sparkSession) as get_rows_read:
        gk.heavy_groups(comments, "case_id").collect()
    assert get_rows_read() == comments.count()


@pytest.mark.parametrize(
    "estimate",
    [
        lambda df: sketches.screen_key_fanout(df, "case_id"),
        lambda df: sketches.frequent_values(df, "case_id"),
    ],
)
def test_sketches_are_merged_by_group_before_final_merge(comments, estimate):
    assert re.search(
        r"Exchange .*Exchange hashpartitioning\(_group",
        physical_plan(estimate(comments)),
        re.S,
    )


def test_sketch_error_bounds_hold_across_many_partitions(spark):
    df = spark.range(300_000, numPartitions=60).selectExpr(
        "if(id % 50 = 0, NULL, id) AS k"
    )
    result = sketches.screen_key_fanout(df, "k").first()
    assert result.approx_groups == pytest.approx(294_001, rel=sketches.SCREEN_MARGIN)
    ((value, approx_rows, _),) = sketches.frequent_values(df, "k").collect()
    assert (value, approx_rows) == (None, pytest.approx(6000, abs=150))


@pytest.mark.parametrize("operator", [gk.top_duplicate_ids, gk.top_duplicate_keys])
def test_top_duplicates_avoid_global_sort(comments, operator):
    plan = physical_plan(operator(comments, "case_id"))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_keep_first_applies_partial_group_limit_before_shuffle(comments):
    plan = physical_plan(gk.keep_first(comments, "case_id", "synced_at"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_trillion_row_join_is_audited_without_materializing(spark, no_broadcasts):
    hot_key_df = spark.range(10_000).select(F.lit(0).alias("k"))
    model = (
        gk.JoinChain.of(hot_key_df)
        .left_join(hot_key_df, "k")
        .left_join(hot_key_df, "k")
    )
    assert gk.key_fanout(model, "k").first().total_rows == 10**12


def test_join_chain_rejects_ambiguous_and_unknown_columns(spark):
    df = create_df(spark, "k int, v int", [])
    with pytest.raises(ValueError, match=r"Rename or drop \['v'\]"):
        gk.JoinChain.of(df).left_join(df, "k")
    with pytest.raises(ValueError, match="no column 'other'"):
        gk.key_fanout(gk.JoinChain.of(df), "other")


@pytest.fixture
def many_tasks(spark, no_broadcasts):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key, payload="id"):
    df = spark.range(30_000, numPartitions=24)
    return df.selectExpr(f"if(id % 3 = 0, {hot_key}, id) AS k", f"{payload} AS payload")


@pytest.mark.parametrize(
    ("hot_key", "payload"), [("0", "id"), ("NULL", "id"), ("0", "'copy'")]
)
def test_lookup_distributes_hot_key_across_partitions(
    spark, many_tasks, hot_key, payload
):
    skewed_df = make_skewed_df(spark, hot_key, payload)
    lookup_df = spark.range(30_000).toDF("k")
    assert largest_partition_share(skewed_df.join(lookup_df, "k", "left")) > 0.33
    assert (
        largest_partition_share(skew_aware_lookup(skewed_df, lookup_df, ["k"])) < 0.12
    )


def test_left_join_distributes_skewed_children_across_partitions(spark, many_tasks):
    parents = spark.range(30_000).toDF("k")
    children = make_skewed_df(spark, "0")
    assert largest_partition_share(parents.join(children, "k", "left")) > 0.25
    assert largest_partition_share(expand(parents, children, ["k"])) < 0.12


def test_exact_duplicates_in_single_file_are_distributed_across_partitions(
    spark, many_tasks
):
    duplicates = materialize(make_skewed_df(spark, "0", payload="'copy'").coalesce(1))
    assert (
        largest_partition_share(
            expand(spark.range(30_000).toDF("k"), duplicates, ["k"])
        )
        < 0.12
    )


def test_shuffled_rows_are_not_salted_by_position(spark, many_tasks):
    shuffled_df = materialize(make_skewed_df(spark, "0")).distinct()
    plan = physical_plan(
        skew_aware_lookup(shuffled_df, spark.range(30_000).toDF("k"), ["k"])
    )
    assert "_salt" in plan and "monotonically_increasing_id" not in plan


def test_salted_joins_preserve_predicate_pushdown_and_column_pruning(
    spark, sample, many_tasks
):
    df = SupportDeskDataset(spark, sample).account_case_comments().rows()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(df.filter("segment > 'm'").select("case_id", "comment_id"))
    assert "_salt" in plan and "GreaterThan(segment,m)" in plan
    assert not re.search("account_name|industry|subject|comment_body", plan)


@pytest.mark.parametrize(
    "job",
    [
        marts.build_account_case_comments,
        marts.build_and_test_marts,
        repairs.allocate_order_totals,
    ],
)
def test_hot_key_detection_samples_only_source_tables_once_per_key(
    spark, sample, no_broadcasts, monkeypatch, job
):
    sample_calls = []
    original_sample = hot_keys._sample

    def sample_spy(table, keys, multipliers):
        assert "Join" not in table._jdf.queryExecution().analyzed().toString()
        sample_calls.append((*table.inputFiles(), *keys))
        return original_sample(table, keys, multipliers)

    monkeypatch.setattr(hot_keys, "_sample", sample_spy)
    job(spark, sample)
    assert sample_calls and len(sample_calls) == len(set(sample_calls))


@pytest.mark.parametrize("links", [30_000, 1], ids=["repeated parent", "padding"])
def test_join_chain_mitigates_skew_from_upstream_join(spark, many_tasks, links):
    parents = materialize(make_skewed_df(spark, "0", payload="'copy'"))
    children = materialize(spark.range(links).selectExpr("id AS k", "-id AS j"))
    chain = gk.JoinChain.of(parents).left_join(children, "k")
    joined = chain.left_join(materialize(spark.range(-30_000, 1).toDF("j")), "j").rows()
    assert joined.count() == 30_000 and largest_partition_share(joined) < 0.12


def test_exploded_input_is_not_considered_small(spark):
    assert is_small(spark.range(3))
    assert not is_small(spark.range(3).selectExpr("explode(sequence(0, id))"))


def test_highly_compressed_large_table_is_not_broadcast(spark):
    large_df = spark.range(100_000).toDF("k")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        for row_count, join_strategy in (
            (10, "BroadcastHashJoin"),
            (50_000, "SortMergeJoin"),
        ):
            compressed_df = materialize(spark.range(row_count).selectExpr("-1L AS k"))
            assert join_strategy in physical_plan(
                large_df.join(prevent_oversized_broadcast(compressed_df), "k")
            )


def test_prefix_sums_are_correct_across_balanced_key_ranges(spark, many_tasks):
    numbers = spark.range(20_000).selectExpr("id", "format_string('%05d', id) AS key")
    range_index = KeyRanges.of(numbers, F.col("key")).index(F.col("key"))
    totals = add_exclusive_prefix_sums(
        numbers, [], range_index, ["key"], before=F.col("id")
    )
    assert_rows(
        totals.select("id", "before"), [(i, i * (i - 1) // 2) for i in range(20_000)]
    )
    assert numbers.groupBy(range_index).count().agg(F.max("count")).first()[0] < 400


@pytest.fixture(scope="module")
def sides(spark):
    """Return join inputs with matched and unmatched hot keys on the left, right and both sides."""
    left_counts = {
        (1, "a"): 40,
        (2, "a"): 40,
        (3, "a"): 1,
        (4, None): 40,
        (5, "a"): 30,
        (6, "a"): 2,
    }
    right_counts = {
        (1, "a"): 2,
        (3, "a"): 900,
        (4, None): 500,
        (5, "a"): 200,
        (7, "a"): 900,
    }
    return [
        materialize(
            create_df(
                spark,
                f"k int, j string, {value_column} int",
                [
                    (*key, i % 700)
                    for key, row_count in key_counts.items()
                    for i in range(row_count)
                ],
            ).coalesce(1)
        )
        for value_column, key_counts in (("l", left_counts), ("r", right_counts))
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("limit", "sign"), [("-1", "_salt"), ("2000", "Inner, BuildLeft")]
)
def test_salted_and_broadcast_expand_match_plain_join(spark, sides, how, limit, sign):
    left, right = sides
    expected = left.join(right, ["k", "j"], how).collect()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = expand(left, right, ["k", "j"], how)
        assert sign in physical_plan(joined)
        assert_rows(joined, expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(sides, no_broadcasts, how):
    left, right = sides
    lookup_df = right.groupBy("k", "j").count()
    joined = skew_aware_lookup(left, lookup_df, ["k", "j"], how)
    assert "_salt" in physical_plan(joined)
    assert_rows(joined, left.join(lookup_df, ["k", "j"], how).collect())
