"""Tests for the stored row counts of an incrementally refreshed mart."""

from __future__ import annotations

from collections import Counter

import pytest

from grainkeeper.plans import hot_keys
from grainkeeper.plans.frames import materialize
from grainkeeper.workflows import refresh
from tests.support import assert_rows, create_df, rows_read, settings


def test_row_counts_accumulate_across_loads_without_merging_hash_collisions(
    spark, warehouse
):
    # Spark's hash functions skip nulls, so these two rows have the same hash.
    row_a, row_b = ("a", None), (None, "a")
    rows_by_load = {
        1: [row_a, row_a, ("b", "b")],
        2: [row_b, (None, None)],
        3: [row_a, (None, None)],
    }
    loads = {
        load_id: create_df(spark, "k string, v string", rows)
        for load_id, rows in rows_by_load.items()
    }
    refresh.refresh_mart(
        warehouse, "tallied", [refresh.Feed("things", loads, ["k", "v"])]
    )
    assert_rows(
        spark.table("tallied"),
        [(*row_a, 3), (*row_b, 1), ("b", "b", 1), (None, None, 2)],
    )


def test_running_totals_aggregate_only_previously_seen_rows(spark):
    schema = f"k int, {refresh.CHANGE} bigint"
    stored_dfs = []

    def store(hashes_df):
        stored_dfs.append(materialize(hashes_df))
        return stored_dfs[-1]

    previous_df = create_df(spark, schema, [(1, 1), (2, 1), (2, 1)])
    changes_df = create_df(spark, schema, [(2, -2), (3, 1)])
    assert_rows(
        refresh._running_totals(changes_df, previous_df, store), [(2, 0), (3, 1)]
    )
    assert [hashes_df.count() for hashes_df in stored_dfs] == [1]


def test_source_is_scanned_once_per_load(spark, warehouse):
    source_df = materialize(spark.range(10_000).selectExpr("id % 2 AS k", "id AS t"))
    # This filter cannot be pushed down to Parquet, so each read of a load scans the full source.
    loads = {load_id: source_df.filter(f"t div 3 = {load_id}") for load_id in (1, 2, 3)}
    feed = refresh.Feed("things", loads, ["k", "t"], versioned_by=("k", "t"))
    with rows_read(spark) as get_rows_read:
        refresh.refresh_mart(warehouse, "latest", [feed])
    assert get_rows_read() // 10_000 == len(loads)
    assert_rows(spark.table("latest"), [(0, 10, 1), (1, 11, 1)])


# Rows by load ID. Key 1 is hot, loses all its children, changes while childless, then regains one.
# Key 2 has a null-valued child that resembles an unmatched left join row.
# Load 3 contains a late-arriving stale version.
PARENTS = {
    1: [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")],
    2: [],
    3: [(1, "b"), (2, None), (4, "e"), (None, "d")],
    4: [(1, "a")],
}
CHILDREN = {
    1: [
        *((i, 1, 1, i % 15) for i in range(20)),
        (20, 1, 2, None),
        (21, 1, None, 0),
        (22, 1, 4, 0),
    ],
    2: [
        *((i, 2, 3, i % 15) for i in range(20)),
        (20, 2, None, None),
        (20, 2, None, None),
    ],
    3: [(0, 1, 1, 0)],
    4: [(0, 4, 1, 0), (20, 4, 2, None)],
}


def recompute_mart(load_id: int) -> Counter:
    """Rebuild the expected mart from ``PARENTS`` and ``CHILDREN`` as of the given load."""
    load_ids = range(1, load_id + 1)
    versions = sorted(
        (row for n in load_ids for row in CHILDREN[n]), key=lambda row: row[1]
    )
    latest_children = {record_id: (k, v) for record_id, _, k, v in versions}.values()
    return Counter(
        (key, name, value)
        for n in load_ids
        for key, name in PARENTS[n]
        for value in [v for k, v in latest_children if k is not None and k == key]
        or [None]
    )


@pytest.mark.parametrize("limit", ["-1", "10m"], ids=["salted", "small"])
def test_refresh_matches_full_rebuild_and_samples_only_materialized_rows(
    spark, warehouse, monkeypatch, limit
):
    original_sample = hot_keys._sample

    def sample_with_plan_check(df, keys, multipliers):
        assert "Aggregate" not in df._jdf.queryExecution().analyzed().toString()
        return original_sample(df, keys, multipliers)

    monkeypatch.setattr(hot_keys, "_sample", sample_with_plan_check)
    parents = {
        n: create_df(spark, "k int, p string", rows) for n, rows in PARENTS.items()
    }
    children = {
        n: create_df(spark, "i int, t int, k int, v int", rows)
        for n, rows in CHILDREN.items()
    }
    feeds = [
        refresh.Feed("parents", parents, ["k", "p"]),
        refresh.Feed("children", children, ["k", "v"], ["k"], ("i", "t")),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        changes_df = refresh.refresh_mart(warehouse, "families", feeds)

    expected = []
    for load_id in PARENTS:
        delta = recompute_mart(load_id)
        delta.subtract(recompute_mart(load_id - 1))
        expected += [(load_id, *row, change) for row, change in delta.items() if change]
    assert_rows(changes_df, expected)
    assert_rows(
        spark.table("families"),
        [(*row, count) for row, count in recompute_mart(4).items()],
    )
