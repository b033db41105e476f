"""Allocate exact block quotas to shards, distributed as in a uniform shuffle of all blocks.

If all blocks are shuffled and split in two, the per-source counts in the first half follow a
multivariate hypergeometric distribution. Quotas are therefore split between two halves of the
shards by sampling that distribution, then recursively within each half. Every source keeps its
exact quota, shard sizes differ by at most one block, and only counts are processed. Each tree node
is a row, and the nodes of a level are split independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import evaluate_once
from grainkeeper.session import shuffle_partitions

# Number of tree levels between repartitions.
LEVELS_PER_STAGE = 8
# Limits samples to this many times sqrt(n) from the mean. By Hoeffding's inequality, the truncated
# tails have probability below 2 * exp(-50).
TAIL_BOUND_FACTOR = 5


def allocate_shard_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source_id``'s number of ``blocks`` across the shards.

    Returns ``shard``, ``source_id``, ``blocks`` and ``first``, the shard's starting offset into the
    source's slots. A source's slots are numbered from 0, and each is assigned to exactly one shard.
    """
    allocation = F.struct("source_id", F.lit(0).cast("long").alias("first"), "blocks")
    nodes = quotas.filter("blocks > 0").agg(
        F.sort_array(F.collect_list(allocation)).alias("shares")
    )
    nodes = nodes.select(
        F.lit(0).alias("shard"), F.lit(num_shards).alias("shards"), "shares"
    )
    children = evaluate_once(_sample_left_counts(seed), _split_node)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children))
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(shuffle_partitions(quotas.sparkSession), "shard")
    return nodes.select("shard", F.inline("shares"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many ``successes`` appear in ``draws`` from ``population`` without replacement.

    Uses the Gumbel-max trick: a single pass over the possible outcomes computes each log
    probability by recurrence and takes the argmax after adding Gumbel noise. This samples exactly
    without computing the normalizing constant.
    """
    mean = F.floor(successes * (draws / F.greatest(population, F.lit(1))))
    max_deviation = F.ceil(TAIL_BOUND_FACTOR * F.sqrt(F.least(successes, draws))) + 1
    lower_bound = F.greatest(
        F.lit(0), draws - (population - successes), mean - max_deviation
    )
    upper_bound = F.least(successes, draws, mean + max_deviation)

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_prob.alias("log_chance"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        remaining_failures = population - successes - (draws - k)
        log_ratio = (
            F.ln(successes - k)
            + F.ln(draws - k)
            - F.ln(k + 1)
            - F.ln(remaining_failures + 1)
        )
        next_state = make_state(
            acc["log_chance"] + log_ratio, acc["log_chance"] - F.ln(-F.ln(uniform)), k
        )
        return next_state.withField("best", F.greatest(acc["best"], next_state["best"]))

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["best"]["outcome"]


def _sample_left_counts(seed: int) -> Column:
    """Sample, one source at a time, how many of a node's blocks go to its left child."""

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("pool"), draws.alias("draws"), counts.alias("counts")
        )

    def sample_source(acc: Column, allocation: Column) -> Column:
        def update_state(count: Column) -> Column:
            counts = F.array_append(acc["counts"], count)
            return make_state(
                acc["pool"] - allocation["blocks"], acc["draws"] - count, counts
            )

        source_seed = F.xxhash64(
            F.lit(seed), "shard", "shards", allocation["source_id"]
        )
        return evaluate_once(
            sample_hypergeometric(
                acc["pool"], allocation["blocks"], acc["draws"], source_seed
            ),
            update_state,
        )

    population = F.aggregate(
        "shares.blocks", F.lit(0).cast("long"), lambda total, n: total + n
    )
    draws = F.call_function(
        "div", population * F.shiftright("shards", 1), F.col("shards")
    )
    initial_state = make_state(population, draws, F.array().cast("array<long>"))
    return F.aggregate("shares", initial_state, sample_source)["counts"]


def _split_node(counts: Column) -> Column:
    """Split a node into its two children. A single-shard node yields only itself."""

    def make_node(shard: Column, num_shards: Column, allocations: Column) -> Column:
        non_empty = F.filter(allocations, lambda allocation: allocation["blocks"] > 0)
        return F.struct(
            shard.alias("shard"), num_shards.alias("shards"), non_empty.alias("shares")
        )

    def get_remainder(allocation: Column, count: Column) -> Column:
        shifted = allocation.withField("first", allocation["first"] + count)
        return shifted.withField("blocks", allocation["blocks"] - count)

    shard = F.col("shard")
    num_shards = F.col("shards")
    half = F.shiftright("shards", 1)
    left = F.zip_with(
        "shares",
        counts,
        lambda allocation, count: allocation.withField("blocks", count),
    )
    right = F.zip_with("shares", counts, get_remainder)
    children = F.array(
        make_node(shard, half, left), make_node(shard + half, num_shards - half, right)
    )
    return F.filter(children, lambda child: child["shards"] > 0)
