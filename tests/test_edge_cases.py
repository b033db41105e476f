"""Edge case tests for thresholds, nulls, ties, empty inputs and invalid arguments."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import grainkeeper as gk
from grainkeeper.functions.columns import content_digest
from grainkeeper.functions.dates import parse_iso_date
from grainkeeper.functions.numbers import array_median, percent, safe_divide
from grainkeeper.functions.text import normalize_case_and_accents
from grainkeeper.operators import dedup
from grainkeeper.operators.causes import reconcile_rollup
from grainkeeper.operators.grain import find_minimal_keys
from grainkeeper.operators.history import evaluate_dedup_ttls
from grainkeeper.operators.links import find_sibling_explosions
from grainkeeper.operators.rollups import nest_children, nest_children_in_pages
from tests.support import assert_rows, create_df


def keys(spark, *values):
    return create_df(spark, "k int", [(value,) for value in values])


def test_composite_keys_with_nulls_are_counted(spark):
    df = create_df(
        spark, "a int, b string", [(1, "x"), (1, None), (None, None), (None, None)]
    )
    assert gk.key_fanout(df, ["a", "b"]).first()[:2] == (4, 3)
    assert gk.top_duplicate_keys(df, ["a", "b"]).collect() == [(None, None, 2)]


def test_fanout_ratio_equal_to_threshold_passes(spark):
    assert gk.check_key_fanout(keys(spark, *range(20), 0), "k").isEmpty()
    assert not gk.check_key_fanout(keys(spark, *range(20), 0, 0), "k").isEmpty()


def test_duplicate_within_tolerance_is_still_reported(spark):
    df = keys(spark, *range(1000), 0)
    assert not gk.key_fanout(df, "k").first().has_fanout
    assert gk.id_fanout(df, "k").first().has_fanout
    assert gk.top_duplicate_keys(df, "k").collect() == [(0, 2)]


def test_empty_table_passes_fanout_checks(spark):
    assert_rows(gk.key_fanout(keys(spark), "k"), [(0, 0, 0.0, None, False)])
    for operator in (gk.check_key_fanout, gk.top_duplicate_keys, gk.heavy_groups):
        assert operator(keys(spark), "k").isEmpty()


def test_all_null_key_is_flagged_by_key_fanout_but_not_id_fanout(spark):
    df = keys(spark, None, None, None)
    assert_rows(gk.id_fanout(df, "k"), [(3, 0, 0.0, False)])
    assert_rows(gk.key_fanout(df, "k"), [(3, 1, 3.0, 200.0, True)])


def test_only_key_check_detects_duplicate_offset_by_missing_row(spark):
    base = keys(spark, 1, 2, 3)
    model = keys(spark, 1, 1, 2)
    assert gk.check_row_growth(model, base).isEmpty()
    assert gk.check_base_growth(model, base).isEmpty()
    assert gk.check_join_growth(model, base, "k").isEmpty()
    assert gk.growth_suite_details(
        [gk.ModelSpec("model", model, base, ["k"])]
    ).isEmpty()
    assert not gk.check_key_fanout(model, "k").isEmpty()


def test_heavy_groups_percentage_uses_total_row_count(spark):
    assert gk.heavy_groups(keys(spark, 1, 1, 1, 2, 2, 3), "k", 2).collect() == [
        (1, 3, 50.0)
    ]


def test_ties_are_ordered_by_key_ascending_nulls_last(spark):
    df = keys(spark, *[None, 6, 5, 4, 3, 2, 1] * 2, 6)
    assert [row.k for row in gk.top_duplicate_ids(df, "k").collect()] == [6, 1, 2, 3, 4]
    assert [row.k for row in gk.heavy_groups(df, "k").collect()] == [
        6,
        1,
        2,
        3,
        4,
        5,
        None,
    ]


def test_duplicate_parent_doubles_child_count(spark):
    parents = keys(spark, 1, 1)
    children = create_df(spark, "p int, id int", [(1, 7), (1, 8), (1, 9)])
    assert_rows(
        gk.rollup_children(parents, children, {"k": "p"}, ["k"], "id", "id"),
        [(1, 6, 9)],
    )
    assert_rows(
        gk.child_distribution(parents, children, {"k": "p"}, ["k"], "id"),
        [(6, 1, 100.0)],
    )


def test_rollup_excludes_orphans_and_null_child_ids(spark):
    children = create_df(spark, "k int, id int", [(1, None), (2, 5), (None, 6)])
    rollup_df = gk.rollup_children(keys(spark, 1, None), children, "k", ["k"], "id")
    assert_rows(rollup_df, [(1, 0), (None, 0)])


def test_growth_suite_requires_base_and_details_require_keys(spark):
    model, base = keys(spark, 1, 1), keys(spark, 1)
    specs = [
        gk.ModelSpec("baseless", model, keys=["k"]),
        gk.ModelSpec("keyless", model, base),
    ]
    assert_rows(gk.growth_suite(specs), [("keyless", 1, 2, 1, True)])
    assert gk.growth_suite_details(specs).isEmpty()


def test_growth_details_serialize_composite_key_as_json(spark):
    df = create_df(spark, "a int, b string", [(1, None), (1, None)])
    details = gk.growth_suite_details(
        [gk.ModelSpec("m", df, keys(spark, 1), ["a", "b"])]
    )
    assert_rows(details, [("m", "a/b", '{"a":1,"b":null}', 2, 100.0)])


@pytest.mark.parametrize(
    "suite",
    [gk.growth_suite, gk.growth_suite_details, gk.key_fanout_many, gk.analyze_models],
)
def test_empty_suite_preserves_schema(spark, suite):
    non_empty_df = suite([gk.ModelSpec("m", keys(spark, 1, 1), keys(spark, 1), ["k"])])
    assert suite([]).isEmpty() and suite([]).dtypes == non_empty_df.dtypes


def test_check_declared_twice_is_reported_twice(spark):
    check_kwargs = {"keys": F.abs("k").alias("a")}
    spec = gk.CheckSpec("m", keys(spark, 1, -1), gk.check_key_fanout, check_kwargs)
    assert_rows(
        gk.run_checks([spec, spec]), [("m", "check_key_fanout", "a", 2, 1, False)] * 2
    )
    assert gk.run_checks([]).dtypes == gk.run_checks([spec]).dtypes


def test_invalid_keys_raise_value_error(spark):
    with pytest.raises(ValueError, match="at least one"):
        gk.key_fanout(keys(spark, 1), [])
    with pytest.raises(ValueError, match="row_count"):
        gk.top_duplicate_keys(keys(spark, 1).toDF("row_count"), ["row_count"])
    with pytest.raises(ValueError, match="no keys"):
        gk.key_fanout_many([gk.ModelSpec("m", keys(spark, 1))])


@pytest.mark.parametrize("name", ["order.id", "order `id`", "count"])
def test_special_column_names_are_supported(spark, name):
    df = keys(spark, 1, 1, 2).toDF(name)
    assert gk.heavy_groups(df, [name]).collect() == [(1, 2, 66.67)]
    assert gk.top_duplicate_ids(df, name).columns == [name, "occurrences"]
    assert gk.keep_first(df, name, name).count() == 2
    assert gk.keep_latest(df, name, name).count() == 2


def test_dedup_keeps_exactly_one_row_on_tie(spark):
    df = create_df(
        spark, "k int, t int, v string", [(1, 5, "a"), (1, 5, "b"), (1, None, "c")]
    )
    assert gk.keep_first(df, "k", "t").select("t").collect() == [(5,)]
    assert gk.keep_latest(df, "k", "t").collect() == [(1, 5, "b")]


def test_surplus_rows_returns_all_duplicates_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "COPIES_PER_CHUNK", 7)
    df = create_df(spark, "k int, t int", [(1, 1)] * 15 + [(1, 2)] * 50)
    surplus = dedup.surplus_rows(df, dedup.keep_latest(df, "k", "t"))
    assert_rows(
        surplus, [(1, 1, "superseded")] + [(1, 1, "copy")] * 14 + [(1, 2, "copy")] * 49
    )


def test_paginated_children_match_unpaginated_children(spark, no_broadcasts):
    parents = keys(spark, 0, 0, 1, 2)
    children = create_df(
        spark, "k int, id int", [(0, i) for i in range(200)] + [(1, -1), (None, -2)]
    )
    pages = nest_children_in_pages(
        parents, children, "k", ["id"], page_size=20
    ).collect()
    for parent in nest_children(parents, children, "k", ["id"]).collect():
        parent_pages = [page for page in pages if page.k == parent.k]
        assert (
            sorted(child for page in parent_pages for child in page.children)
            == parent.children
        )
        assert sorted(page.page_number for page in parent_pages) == list(
            range(1, len(parent_pages) + 1)
        )
    assert len(pages) == 12 and max(page.child_count for page in pages) < 40


def test_join_size_forecast_supports_counts_beyond_bigint(spark):
    duplicates = spark.range(100_000).select(F.lit(1).alias("k"))
    self_join = gk.JoinChain.of(duplicates).left_join(duplicates, "k")
    forecast = gk.forecast_join_size(
        gk.Link(self_join, self_join, "k"), "decimal(38,0)"
    )
    assert forecast.first().inner_rows == Decimal(10**20)


def test_minimal_keys_detects_duplicate_group_missed_by_key_sample(spark):
    df = spark.range(100_000).selectExpr(
        "greatest(id, 150) AS a", "id % 2 AS b", "id % 3 AS c"
    )
    assert_rows(
        find_minimal_keys(df, ["a", "b", "c"], tolerance=1.001485).select(
            "key_columns"
        ),
        [("a/c",)],
    )


@pytest.mark.parametrize("tolerance", [1.0, 1.001, 1.3])
def test_minimal_keys_match_brute_force_around_tolerance_boundary(spark, tolerance):
    rng, names = random.Random(2), list("abcde")
    rows = [
        (max(i, 3), max(i, 4), i % 500 or None, rng.randrange(900), rng.randrange(9))
        for i in range(3003)
    ]
    distinct_counts = {
        subset: len({tuple(row[i] for i in subset) for row in rows})
        for size in range(1, 6)
        for subset in combinations(range(5), size)
    }
    superkeys = [
        subset
        for subset, count in distinct_counts.items()
        if len(rows) / count <= tolerance
    ]
    minimal_keys = [
        s for s in superkeys if not any(set(other) < set(s) for other in superkeys)
    ]
    df = create_df(spark, ", ".join(f"{name} int" for name in names), rows)
    assert_rows(
        find_minimal_keys(df, names, tolerance).select(
            "key_columns", "distinct_groups"
        ),
        [
            ("/".join(names[i] for i in subset), distinct_counts[subset])
            for subset in minimal_keys
        ],
    )


def test_minimal_keys_supports_wide_composite_keys(spark):
    bits = spark.range(2**12).selectExpr(
        *(f"getbit(id, {i}) AS b{i}" for i in range(12))
    )
    assert find_minimal_keys(bits, bits.columns).collect() == [
        ("/".join(bits.columns), 12, 2**12, 1.0)
    ]


def test_null_keys_do_not_match_in_sibling_joins_or_reconciliation(spark):
    parents = keys(spark, None, 1)
    children = create_df(spark, "k int, id int", [(None, 7), (None, 7), (1, 8), (1, 8)])
    explosions = find_sibling_explosions(
        ("p", parents), {"a": children, "b": children}, "k"
    )
    assert explosions.collect() == [(1, 1, 2, 2, 4)]
    assert reconcile_rollup(parents, parents, children, ["k"], "id").collect() == [
        (1, 2, 1, 1)
    ]


def test_dedup_ttl_evaluation_matches_simulated_state_expiry(spark):
    rng = random.Random(4)
    start = datetime(1969, 12, 30)
    ttls = [0, 1, 2, 24]
    event_offsets = [
        (rng.randrange(40), rng.choice([20, 60, 61]) * rng.randrange(200))
        for _ in range(600)
    ]
    event_offsets += [(99, 0), (99, 30 * 1440), (99, 30 * 1440)]
    rows = [(key, start + timedelta(minutes=offset)) for key, offset in event_offsets]

    def simulate_dedup(ttl_hours):
        last_seen, within_ttl = {}, []
        for key, event_time in sorted(rows, key=lambda row: row[1]):
            if key in last_seen:
                within_ttl.append(
                    event_time - last_seen[key] <= timedelta(hours=ttl_hours)
                )
            last_seen[key] = event_time
        return ttl_hours, within_ttl.count(True), within_ttl.count(False)

    df = create_df(
        spark,
        "k int, t timestamp_ntz",
        [*rows, (None, start), (None, start), (1, None)],
    )
    assert_rows(evaluate_dedup_ttls(df, ["k"], "t", ttls), map(simulate_dedup, ttls))


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def test_safe_divide_preserves_precision_for_large_counts(spark):
    assert evaluate(spark, safe_divide(F.lit(2**24 + 1), F.lit(2**24))) > 1


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (201, 20_000, 1.01),
        (3, 60_000, 0.01),
        (1, 3, 33.33),
        (2**62, 2**63 - 1, 50.0),
        (0, 0, None),
    ],
)
def test_percent_rounds_half_up(spark, part, whole, expected):
    assert evaluate(spark, percent(F.lit(part), F.lit(whole))) == expected


@pytest.mark.parametrize(
    ("values", "expected"), [([], None), ([3, 1, 2], 2), ([4, 1, 2, 9], 3)]
)
def test_array_median(spark, values, expected):
    assert evaluate(spark, array_median(F.lit(values).cast("array<int>"))) == expected


def test_parse_iso_date_returns_null_for_invalid_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-2-03",
        "2025-02-03 ",
        "2025-02-03\n",
        "0000-01-01",
        "",
        None,
    ]
    df = create_df(
        spark, "text string", [(text,) for text in [*invalid_dates, "2024-02-29"]]
    )
    dates = df.select(parse_iso_date("text").alias("day")).dropna()
    assert dates.collect() == [(date(2024, 2, 29),)]


def test_accents_and_unicode_forms_are_normalized(spark):
    assert (
        evaluate(spark, normalize_case_and_accents(F.lit("Zoë Zoë Øst")))
        == "zoe zoe ost"
    )


def test_content_digest_distinguishes_column_boundaries_and_nulls(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        ("-", ""),
        ("1:a", ""),
        (None, None),
    ]
    df = create_df(spark, "a string, b string", rows)
    assert df.select(content_digest(df.schema)).distinct().count() == len(rows)
