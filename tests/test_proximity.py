"""Tests for the row counts of time-bounded joins on a key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from grainkeeper.operators.links import Link
from grainkeeper.operators.proximity import time_bound_sizes
from grainkeeper.plans.frames import materialize
from tests.support import assert_rows, create_df, physical_plan

START = datetime(2025, 1, 1)
SCHEMA = "k string, at timestamp_ntz"


def test_non_hot_keys_are_shuffled_once_for_all_bounds(spark):
    rows = [
        (f"k{i}", START + timedelta(hours=hours))
        for i in range(200)
        for hours in (0, 2)
    ]
    df = materialize(create_df(spark, SCHEMA, rows))
    sizes_df = time_bound_sizes(Link(df, df, "k"), "at", [1, 2, 24])
    plan = physical_plan(sizes_df)
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Generate") == 1
    assert_rows(sizes_df, [(1, 400, 0, 0, 1), (2, 800, 0, 0, 2), (24, 800, 0, 0, 2)])


def test_hot_and_non_hot_keys_match_pairwise_comparison(spark):
    rng = random.Random(0)
    keys = [*["hot", ""] * 30, None, *map(str, range(60))]
    times = [
        START + timedelta(hours=h, microseconds=m) for h in range(6) for m in (-1, 0, 1)
    ]
    left, right = (
        [(rng.choice(keys), rng.choice([None, *times])) for _ in range(200)]
        for _ in range(2)
    )

    def count_matches(row, others, hours):
        same_key = [
            other
            for other in others
            if None not in (*row, *other) and other[0] == row[0]
        ]
        return sum(
            abs(other[1] - row[1]) <= timedelta(hours=hours) for other in same_key
        )

    def compute_expected(hours):
        left_fanout = [count_matches(row, right, hours) for row in left]
        right_fanout = [count_matches(row, left, hours) for row in right]
        return (
            hours,
            sum(left_fanout),
            left_fanout.count(0),
            right_fanout.count(0),
            max(left_fanout),
        )

    link = Link(create_df(spark, SCHEMA, left), create_df(spark, SCHEMA, right), "k")
    assert_rows(
        time_bound_sizes(link, "at", [0, 1, 3]), map(compute_expected, [0, 1, 3])
    )
