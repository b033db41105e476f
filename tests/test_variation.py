"""Tests for how ``varying_columns`` shuffles data, and that the strategy does not affect counts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grainkeeper.operators import variation
from grainkeeper.plans.chain import JoinChain
from grainkeeper.plans.hot_keys import split_by_hot_keys
from tests.support import assert_rows, create_df, physical_plan, settings


def test_child_table_is_shuffled_by_row_not_by_value(spark, no_broadcasts):
    child_df = spark.range(2000).selectExpr("id div 2 AS k", "id AS a", "id div 4 AS b")
    chain = JoinChain.of(spark.range(1000).toDF("k")).left_join(child_df, "k")
    report_df = variation.varying_columns(chain, ["k"], ["a", "b"])
    # Drop the ratio column: its subquery has its own plan, which would truncate the plan text.
    plan = physical_plan(report_df.drop("ratio_with_column"))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert shuffle_keys and not any("_value" in columns for columns in shuffle_keys)
    assert_rows(report_df, [("a", 1000, 2000, 1.0), ("b", 0, 1000, 2.0)])


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_values_are_distributed_across_partitions(
    spark, no_broadcasts, hot_key
):
    df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k", "id AS a"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        values_df = variation._distinct_values_after_shuffle(df, ["k"], ["a"])
        sizes = [
            size
            for _, size in values_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 30_000 and max(sizes) < 5000


@pytest.mark.parametrize(("limit", "hot"), [("-1", [(1,), (None,)]), ("10m", [])])
def test_counts_match_left_join_with_nulls_duplicates_and_orphans(spark, limit, hot):
    text_pairs = [
        (None, None),
        ("", None),
        (None, ""),
        ("a", "a"),
        ("A", "a"),
        ("a ", "a"),
    ]
    repeats_by_key = {1: 20, None: 20, 2: 1, 9: 1}
    rows = [
        (key, *pair)
        for key, count in repeats_by_key.items()
        for pair in text_pairs * count
    ]
    child_df = create_df(
        spark, "k int, x string, y string", [*rows, *[(3, None, None)] * 2]
    )
    parent_df = create_df(
        spark, "k int, p string", [(k, p) for k in (1, 2, 3, 4, None) for p in "ppq"]
    )
    chain = JoinChain.of(parent_df).left_join(child_df, "k")

    joined_rows = parent_df.join(child_df, "k", "left").collect()
    expected = []
    for column in "pxy":
        pairs = {(row.k, row[column]) for row in joined_rows}
        varying_keys = sum(n > 1 for n in Counter(key for key, _ in pairs).values())
        expected.append(
            (column, varying_keys, len(pairs), len(joined_rows) / len(pairs))
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_rows(split_by_hot_keys(child_df, ["k"])[1].select("k").distinct(), hot)
        assert_rows(variation.varying_columns(chain, ["k"], list("pxy")), expected)
