"""Tests for candidate pair generation in contact matching. All names are synthetic."""

from __future__ import annotations

from grainkeeper.learning import candidates
from grainkeeper.plans.frames import scratch
from grainkeeper.plans.skew import expand
from tests.support import assert_rows, create_df

SCHEMA = "contact_id string, account string, given string, family string, mailbox string, domain string"


def test_expands_blocking_keys_only_for_names_with_a_shared_part(spark, monkeypatch):
    names = {f"s{i}": (f"given{i}", f"family{i}") for i in range(200)} | {
        "a": ("quentin", "harrowgate"),
        "b": ("quentin", "harowgate"),
        "c": ("quentni", "harrowgate"),
        "d": ("q", "harowgate"),
        "e": ("odile", "brandvold"),
        "f": ("odile", "brandvold"),
    }
    profiles_df = create_df(
        spark, SCHEMA, [(key, "A", *name, None, None) for key, name in names.items()]
    )
    input_row_counts = []

    def expand_spy(df, *args):
        input_row_counts.append(df.count())
        return expand(df, *args)

    monkeypatch.setattr(candidates, "expand", expand_spy)
    with scratch(spark) as store:
        pairs_df = candidates.generate_candidate_pairs(profiles_df, store)
        assert_rows(pairs_df, [("a", "b"), ("a", "c"), ("b", "d"), ("e", "f")])
    assert 0 < sum(input_row_counts) < len(names)
