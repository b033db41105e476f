"""Tests for mixture targets, exact quotas and the splitting tree's sampling distribution."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from grainkeeper.llm import jobs
from grainkeeper.llm.mixing import Mixture, MixtureConfig, assign_cyclic_weights
from grainkeeper.llm.splitting_tree import allocate_shard_quotas, sample_hypergeometric
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    verify_and_collect_documents,
    random_text,
    split_words,
    stored_rows,
)
from tests.support import create_df


def reference_targets(rows, weight_cycle=(5, 2, 1)):
    """Allocate words by weight, capping each source at 3x its size and redistributing the rest."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }, {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        targets = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source, target in targets.items()
                if target > 3 * sizes[source]
            ]
        ):
            return sizes, capped | targets
        capped |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(report, rows):
    sizes, targets = reference_targets(rows)
    assert Counter((r.doc_id, r.size) for r in report) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            r.source_size == sizes[source] and r.target == pytest.approx(target)
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        repeat_counts = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )


def test_job_meets_all_source_targets(spark, sample):
    rows = stored_rows(sample, "documents", "doc_id", "text", "source")
    assert_meets_targets(jobs.mix_sources(spark, sample).collect(), rows)


def test_mixture_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, no_broadcasts
):
    rows = edge_case_rows() + [
        (100 + i, random_text(i, 20 + i % 90), "hot") for i in range(900)
    ]
    rows += [
        (50, "", "Empty"),
        (51, random_text(1, 9000), "😀"),
        (52, random_text(2, 7000), "～"),
    ]
    df = documents(spark, rows)
    config = MixtureConfig(block_words=200, min_shards=5)
    mixture, repartitioned_mixture = (
        Mixture.plan(corpus, assign_cyclic_weights(corpus, (5, 2, 1)), config)
        for corpus in (df, df.repartition(3, "text"))
    )
    report = mixture.report().collect()
    mixed = mixture.rows().select("shard", "doc_id").collect()
    assert_meets_targets(report, rows)
    assert mixed == repartitioned_mixture.rows().select("shard", "doc_id").collect()
    assert Counter(mixed) == Counter(
        (shard, row.doc_id) for row in report for shard in row.shards
    )
    assert [row.shard for row in mixed] == sorted(row.shard for row in mixed)
    assert set(verify_and_collect_documents(mixture.rows(shard_column=None))) <= set(
        rows
    )


def test_excludes_sources_without_positive_weight(spark):
    df = documents(spark, [(i, random_text(i, 10), "abcd"[i % 4]) for i in range(40)])
    weights = create_df(
        spark, "source string, weight int", [("a", 1), ("b", 0), ("c", None), ("x", 9)]
    )
    report = Mixture.plan(df, weights, MixtureConfig(budget=0.5)).report()
    assert dict(report.groupBy("source").sum("taken").collect()) == {
        "a": 200,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_empty_input_returns_empty_mixture(spark):
    mixture = jobs.build_training_mixture(documents(spark, []))
    assert mixture.report().collect() == mixture.rows().collect() == []


def test_samples_follow_hypergeometric_distribution(spark):
    draw = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (20, 14, 9)), F.col("id")
    )
    observed = dict(spark.range(40_000).groupBy(draw).count().collect())
    pmf = {
        k: math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        for k in range(3, 10)
    }
    assert {k: count / 40_000 for k, count in observed.items()} == pytest.approx(
        pmf, abs=0.008
    )


def test_allocates_each_slot_once_to_balanced_shards_with_expected_variance(spark):
    quotas = {1: 60_000, 2: 30_001, 3: 7, 4: 0}
    num_shards = 300
    allocations = allocate_shard_quotas(
        create_df(spark, "source_id int, blocks long", quotas.items()), num_shards, 0
    ).collect()
    slots, shard_sizes = defaultdict(list), Counter()
    for row in allocations:
        slots[row.source_id] += range(row.first, row.first + row.blocks)
        shard_sizes[row.shard] += row.blocks
    assert all(
        sorted(slots[source]) == list(range(blocks))
        for source, blocks in quotas.items()
    )
    assert sorted(shard_sizes) == list(range(num_shards)) and set(
        shard_sizes.values()
    ) == {300, 301}
    variance = pvariance([row.blocks for row in allocations if row.source_id == 1])
    assert variance == pytest.approx(300 * 2 / 3 * 1 / 3, rel=0.25)
