"""Property-based tests comparing operators with brute-force Python implementations."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import grainkeeper as gk
from grainkeeper.operators.causes import chain_attribution
from grainkeeper.operators.periods import (
    flatten_periods,
    find_overlapping_periods,
    join_effective_period,
    join_as_of,
    build_version_periods,
)
from grainkeeper.operators.variation import varying_columns
from tests.support import assert_rows, create_df

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

values = st.sampled_from([0, 1, 2, None])


def tables(*columns, size=12):
    return st.lists(st.tuples(*columns), min_size=size // 2, max_size=size)


def left_join(
    left: list[dict], right: list[tuple], columns: list[str], on: list[str]
) -> list:
    joined = []
    for row in left:
        right_rows = [dict(zip(columns, right_row)) for right_row in right]
        matches = [
            r
            for r in right_rows
            if all(row[k] is not None and row[k] == r[k] for k in on)
        ]
        joined += [match | row for match in matches or [dict.fromkeys(columns)]]
    return joined


def build_chain_and_stages(spark, layout, contents):
    """Return a join chain and the expected rows at each stage, starting with the base table."""
    dfs = [
        create_df(spark, ", ".join(f"{column} int" for column in columns), rows)
        for (columns, _), rows in zip(layout, contents)
    ]
    chain = gk.JoinChain.of(dfs[0])
    stages = [[dict(zip(layout[0][0], row)) for row in contents[0]]]
    for (columns, on), rows, df in list(zip(layout, contents, dfs))[1:]:
        chain = chain.left_join(df, on)
        stages.append(left_join(stages[-1], rows, columns, on))
    return chain, stages


TREE = [
    (["a", "x"], []),
    (["a", "b", "y"], ["a"]),
    (["b", "z"], ["b"]),
    (["a", "w"], ["a"]),
]
tree_contents = st.tuples(
    *(tables(*[values] * len(columns), size=8) for columns, _ in TREE)
)


@few_examples
@given(tables(values, values))
def test_key_reports_match_python_counter(spark, rows):
    df = create_df(spark, "a int, b int", rows).repartition(3)
    counts = Counter(rows)
    duplicates = [(*key, n) for key, n in counts.items() if n > 1]
    assert gk.key_fanout(df, ["a", "b"]).first()[:2] == (len(rows), len(counts))
    assert_rows(gk.heavy_groups(df, ["a", "b"]).drop("percent_of_total"), duplicates)
    assert gk.check_key_fanout(df, ["a", "b"], 1.0).isEmpty() == (not duplicates)


@few_examples
@given(tables(values, values, values))
def test_keep_latest_deduplicates_and_is_idempotent(spark, rows):
    deduped_df = gk.keep_latest(create_df(spark, "k int, t int, v int", rows), "k", "t")
    latest = {
        row[0]: row
        for row in sorted(rows, key=lambda r: [(v is not None, v) for v in r[1:]])
    }
    assert_rows(deduped_df, latest.values())
    assert_rows(gk.keep_latest(deduped_df, "k", "t"), latest.values())


@pytest.mark.parametrize("columns", [["b"], ["x", "z"], ["a", "y", "w"]])
@few_examples
@given(contents=tree_contents)
def test_tally_matches_joined_row_counts(spark, columns, contents):
    chain, stages = build_chain_and_stages(spark, TREE, contents)
    counts = Counter(tuple(row[column] for column in columns) for row in stages[-1])
    assert_rows(chain.tally(columns), [(*key, n) for key, n in counts.items()])


@pytest.mark.parametrize("columns", [["x"], ["b", "y"], ["z"], ["y", "w"]])
@settings(few_examples, max_examples=4)
@given(contents=tree_contents)
def test_check_not_null_on_chain_matches_join_then_filter(spark, columns, contents):
    chain, stages = build_chain_and_stages(spark, TREE, contents)
    null_rows = [
        row for row in stages[-1] if any(row[column] is None for column in columns)
    ]
    expected = [tuple(row[column] for column in chain.columns) for row in null_rows]
    assert_rows(gk.check_not_null(chain, columns), expected)


@few_examples
@given(tables(values, values), tables(values, values), tables(values, values, values))
def test_composite_join_key_can_span_two_tables(spark, first, second, third):
    layout = [(["a", "x"], []), (["a", "y"], ["a"]), (["x", "y", "z"], ["x", "y"])]
    chain, stages = build_chain_and_stages(spark, layout, [first, second, third])
    assert_rows(
        chain.rows(), [tuple(row[c] for c in chain.columns) for row in stages[-1]]
    )
    assert_rows(chain.tally(["z"]), Counter(row["z"] for row in stages[-1]).items())


@few_examples
@given(tree_contents)
def test_chain_attribution_matches_counts_at_each_join(spark, contents):
    chain, stages = build_chain_and_stages(spark, TREE, contents)
    expected = []
    for step in range(1, len(TREE)):
        key_counts = Counter(row[0] for row in contents[step] if row[0] is not None)
        matches = [key_counts[row[TREE[step][1][0]]] for row in stages[step - 1]]
        counts = (
            len(matches),
            len(stages[step]),
            matches.count(0),
            sum(n > 1 for n in matches),
        )
        expected.append((step, *counts))
    assert_rows(
        chain_attribution(chain).drop("joined_table", "growth_factor"), expected
    )


@pytest.mark.parametrize("keys", [["a"], ["b"], ["y"], ["x", "z"]])
@settings(few_examples, max_examples=3)
@given(contents=tree_contents)
def test_varying_columns_matches_brute_force(spark, keys, contents):
    chain, stages = build_chain_and_stages(spark, TREE, contents)
    columns = [column for column in chain.columns if column not in keys]
    expected = []
    for column in columns:
        pairs = {(tuple(row[key] for key in keys), row[column]) for row in stages[-1]}
        varying_keys = sum(n > 1 for n in Counter(key for key, _ in pairs).values())
        expected.append(
            (column, varying_keys, len(pairs), len(stages[-1]) / len(pairs))
        )
    assert_rows(varying_columns(chain, keys, columns), expected)


@pytest.mark.parametrize("group", [["k", "g"], ["g"]])
@few_examples
@given(parents=tables(values, values), children=tables(values, values, values))
def test_rollup_matches_join_then_group_by(spark, group, parents, children):
    layout = [(["k", "g"], []), (["k", "id", "t"], ["k"])]
    chain, stages = build_chain_and_stages(spark, layout, [parents, children])
    groups = defaultdict(list)
    for row in stages[-1]:
        groups[tuple(row[column] for column in group)].append(row)
    expected = [
        (
            *key,
            sum(row["id"] is not None for row in rows),
            max({row["t"] for row in rows} - {None}, default=None),
        )
        for key, rows in groups.items()
    ]
    parent_df, child_df = (member.table for member in chain.members)
    assert_rows(
        gk.rollup_children(parent_df, child_df, "k", group, "id", "t"), expected
    )


days = st.one_of(
    st.integers(-9, 9).map(lambda n: date(1970, 1, 1) + timedelta(n)), st.none()
)
owners = st.sampled_from([0, 0, 0, 1, None])
period_tables = tables(owners, days, days, size=30).map(
    lambda rows: list(enumerate(rows))
)


def make_period_df(spark, periods):
    rows = [(period_id, *period) for period_id, period in periods]
    return create_df(spark, "id int, k int, valid_from date, valid_to date", rows)


def covers(period, key, day) -> bool:
    period_key, start, end = period
    return (
        None not in (key, day, start)
        and period_key == key
        and start <= day < (end or date.max)
    )


@few_examples
@given(period_tables, tables(owners, days, size=30))
def test_join_effective_period_picks_latest_start(spark, periods, rows):
    expected = []
    for row in rows:
        matches = [
            (period[1], period_id)
            for period_id, period in periods
            if covers(period, *row)
        ]
        expected.append((*row, len(matches), max(matches)[1] if matches else None))
    df = create_df(spark, "k int, day date", rows)
    assert_rows(
        join_effective_period(df, make_period_df(spark, periods), "k", "day", ["id"]),
        expected,
    )


@few_examples
@given(period_tables, tables(owners, days, size=30))
def test_overlapping_periods_match_pairwise_comparison(spark, periods, events):
    expected = []
    for (i, left), (j, right) in itertools.combinations(periods, 2):
        start = max(left[1] or date.min, right[1] or date.min)
        if covers(left, right[0], start) and covers(right, left[0], start):
            end = min({left[2], right[2]} - {None}, default=None)
            event_count = sum(
                covers(left, *event) and covers(right, *event) for event in events
            )
            expected.append((left[0], i, j, start, end, event_count))
    events_df = create_df(spark, "k int, day date", events)
    overlaps_df = find_overlapping_periods(
        make_period_df(spark, periods), "k", "id", events_df, "day"
    )
    assert_rows(overlaps_df, expected)


@few_examples
@given(period_tables)
def test_flatten_periods_keeps_only_effective_period_per_day(spark, periods):
    flattened = flatten_periods(make_period_df(spark, periods), "k", ["id"]).collect()
    for key, offset in itertools.product([0, 1], range(-10, 11)):
        day = date(1970, 1, 1) + timedelta(offset)
        matches = sorted(
            (period[1], n) for n, period in periods if covers(period, key, day)
        )
        actual_ids = [
            p.id for p in flattened if covers((p.k, p.valid_from, p.valid_to), key, day)
        ]
        assert actual_ids == [period_id for _, period_id in matches[-1:]]


keyed_timestamps = st.tuples(
    owners, st.integers(0, 40).map(lambda s: datetime(2025, 3, 9, 2, 0, s))
)


@few_examples
@given(
    st.dictionaries(keyed_timestamps, values, min_size=5),
    st.lists(keyed_timestamps, min_size=20),
)
def test_join_as_of_picks_latest_reading_at_or_before_timestamp(spark, readings, rows):
    expected = []
    for key, time in rows:
        matches = [
            (t, v)
            for (k, t), v in readings.items()
            if k == key is not None and t <= time
        ]
        expected.append((key, time, *max(matches, default=(None, None))))
    readings_df = create_df(
        spark,
        "k int, t timestamp_ntz, v int",
        [(*key_ts, v) for key_ts, v in readings.items()],
    )
    events_df = create_df(spark, "k int, t timestamp_ntz", rows)
    assert_rows(
        join_as_of(events_df, readings_df, ["k"], "t", ["v"], slice_seconds=7), expected
    )


@pytest.mark.parametrize("slice_seconds", [1, 7, 3600])
@few_examples
@given(readings=st.dictionaries(keyed_timestamps, values, min_size=20))
def test_version_periods_are_independent_of_slice_size(spark, slice_seconds, readings):
    rows = [(*key_ts, value) for key_ts, value in readings.items()]
    expected = []
    for key in {row[0] for row in rows}:
        history = sorted((time, value) for k, time, value in rows if k == key)
        starts = [
            next(run) for _, run in itertools.groupby(history, key=lambda pair: pair[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, n, v, t, end) for n, ((t, v), end) in enumerate(zip(starts, ends), 1)
        ]
    df = create_df(spark, "k int, t timestamp_ntz, v int", rows + rows[:5])
    assert_rows(build_version_periods(df, ["k"], ["v"], "t", slice_seconds), expected)
