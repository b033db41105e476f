"""Tests for near-duplicate grouping against a brute-force reference. All text is synthetic."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from grainkeeper.llm import jobs, near_duplicates, plain_sql
from grainkeeper.llm.minhash import MinHash
from grainkeeper.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from grainkeeper.plans.frames import materialize
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    verify_and_collect_documents,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, create_df, settings

# Lower the AQE skew thresholds so a few thousand rows are treated like a few gigabytes.
AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_groups(texts, shingle_size=5):
    word_lists = [split_words((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size, 0) + 1)
            if w
        }
        for w in word_lists
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            merged = {labels[i], labels[j]}
            labels = [min(merged) if label in merged else label for label in labels]
    return [
        (i, len(shingle_sets[i]), labels[i], labels[i] == i) for i in range(len(texts))
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def group_near_duplicates(spark, texts):
    df = documents(spark, [(i, text, None) for i, text in enumerate(texts)])
    return find_near_duplicates(df).drop("row_key")


def max_task_shuffle_records(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        status_store.taskList(stage, 0, 1000)
        for job in job_infos
        for stage in job.stageIds
    ]
    metrics = [
        tasks.apply(i).taskMetrics().get()
        for tasks in stages
        for i in range(tasks.size())
    ]
    return max(task.shuffleReadMetrics().recordsRead() for task in metrics)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return pair_counts


def test_chains_borderline_pairs_and_loose_clusters_match_brute_force(spark):
    words = random_text("chain", 500).split()
    texts = [" ".join(words[start : start + 104]) for start in range(0, 390, 10)]
    for seed in range(20):
        base_words = random_text(seed, 104).split()  # 104 words yield 100 shingles.
        texts += [" ".join(base_words), " ".join(base_words[: 83 + seed % 2])]
    texts += [
        apply_random_edits(random_text("loose", 150), seed, 1 + seed % 4)
        for seed in range(80)
    ]
    texts += ["Two Words", "two\twords", "two", "É", "é", "", "", None]
    random.Random(0).shuffle(texts)
    assert_rows(group_near_duplicates(spark, texts), reference_groups(texts))


def test_large_groups_and_shared_passages_need_few_comparisons(
    spark, no_broadcasts, compared
):
    base_text = random_text("hub", 150)
    passage = random_text("passage", 100)
    texts = [apply_random_edits(base_text, seed, 3) for seed in range(300)] + [
        base_text
    ]
    texts += [
        apply_random_edits(random_text("tight", 150), seed, 1) for seed in range(200)
    ]
    texts += [f"{passage} {random_text(seed, 30)}" for seed in range(300)] + [
        random_text("copied")
    ] * 400
    assert_rows(group_near_duplicates(spark, texts), reference_groups(texts))
    assert sum(compared) < 12 * len(texts)


def test_skewed_bucket_is_split_across_tasks(spark, no_broadcasts):
    nodes = spark.range(0, 60_000, numPartitions=8)
    members = materialize(
        nodes.selectExpr("if(id % 3 = 0, -1, id div 6) AS bucket", "id AS node")
    )
    candidates = members.join(
        materialize(members.select("bucket").distinct()), "bucket"
    )
    groups = create_df(spark, "node long, leader long", [(0, 0), (3, 0)]).hint(
        "broadcast"
    )

    def find_unresolved():
        unresolved = near_duplicates._find_unresolved_nodes(
            candidates, groups, materialize
        )
        assert materialize(unresolved).count() == 60_000

    with settings(spark, AGGRESSIVE_SKEW_SETTINGS):
        assert (
            max_task_shuffle_records(spark, find_unresolved)
            < members.filter("bucket = -1").count()
        )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    duplicates = [
        (None, random_text(8), "c"),
        (20, random_text(8).upper(), "c"),
        (21, random_text("no id"), "c"),
    ]
    deduplicated = verify_and_collect_documents(
        drop_near_duplicates(documents(spark, edge_case_rows() + duplicates))
    )
    assert deduplicated == Counter(
        {*edge_case_rows(), duplicates[2]} - {(None, random_text("no id"), "a")}
    )


def test_empty_input_returns_no_rows(spark):
    assert not verify_and_collect_documents(drop_near_duplicates(documents(spark, [])))


def test_prunes_pair_exactly_when_posterior_falls_below_miss_probability():
    minhash = MinHash()
    similarity = np.linspace(0, 1, 200_001)
    miss_budget = minhash.miss_probability / len(minhash.required_matches)
    for num_hashes, required in minhash.required_matches.items():
        densities = [
            similarity**m * (1 - similarity) ** (num_hashes - m)
            for m in (required - 1, required)
        ]
        posterior_below, posterior_at = (
            density[similarity >= 0.8].sum() / density.sum() for density in densities
        )
        assert posterior_below < miss_budget <= posterior_at


@pytest.mark.parametrize(("shingles_kept", "survivors"), [(80, 2000), (35, 0)])
def test_signatures_keep_pairs_at_threshold_and_prune_dissimilar_pairs(
    shingles_kept, survivors
):
    minhash = MinHash()
    texts = [random_text(seed, 104) for seed in range(2000)]
    truncated = [" ".join(text.split()[: shingles_kept + 4]) for text in texts]
    left, right = (minhash.sketch(pa.array(batch)) for batch in (texts, truncated))
    is_candidate = minhash.may_be_similar(
        left.field("signature"), right.field("signature")
    )
    assert sum(is_candidate.to_pylist()) == survivors
    bands = [sketch.field("buckets").flatten().to_numpy() for sketch in (left, right)]
    assert (bands[0] == bands[1]).mean() == pytest.approx(
        (shingles_kept / 100) ** 5, abs=0.01
    )


def test_job_matches_reference_sql(spark, sample):
    result = jobs.group_near_duplicates(spark, sample)
    assert_matches_sql(result, plain_sql.NEAR_DUPLICATE_GROUPS_SQL, sample)
