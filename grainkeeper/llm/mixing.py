"""Mix sources by target weight into shards that are each representative of the full mixture.

1. Each source gets a target word count based on its weight, subject to a repeat limit.
2. A source's documents are shuffled with a seed, repeated as needed to reach its target, and split
   into blocks. The block count is the source's exact quota.
3. A hypergeometric splitting tree allocates the quotas across shards.
4. A seeded permutation assigns each source's blocks to shard slots.
5. Each shard is shuffled independently.

Planning uses only IDs, sizes and built-in functions. Every random choice is a hash of the seed and
the data, so results are deterministic regardless of input partitioning. Only the source list is
processed in a single task; a source's documents and blocks are sorted in range partitions, however
large the source is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.llm.rows import PassthroughFrame, row_key
from grainkeeper.llm.splitting_tree import allocate_shard_quotas
from grainkeeper.llm.words import WORD_PATTERN
from grainkeeper.plans.frames import materialize, collect_aggregates, scratch
from grainkeeper.plans.ranges import hash_range_index, add_exclusive_prefix_sums
from grainkeeper.plans.sizes import repartition_small_scan
from grainkeeper.plans.skew import skew_aware_lookup


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling and sharding settings for a mixture.

    Attributes:
        budget: Mixture size, as a multiple of the corpus word count.
        max_repeats: Maximum number of times a source or document is used. A source's shortfall is
            redistributed among the other sources by weight.
        block_words: Words per block, the unit in which a source is assigned to shards.
        shard_words: Target words per shard. With ``min_shards``, determines the number of shards.
    """

    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 2048
    shard_words: int = 2**24
    min_shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.max_repeats, self.block_words, self.shard_words, self.min_shards)
        if self.budget < 0 or min(sizes) < 1:
            raise ValueError(
                "The budget must not be negative, and all sizes must be positive"
            )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )
    return documents.select("source").distinct().withColumn("weight", weight)


@dataclass(frozen=True)
class Mixture:
    """A sampling and sharding plan for a weighted mixture of sources.

    Attributes:
        sources: Each ``source`` with its ``source_size``, ``weight``, ``target`` and ``blocks``.
        placements: One row per sampled document copy, with its ``block``, ``shard`` and ``order``.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        config: MixtureConfig = MixtureConfig(),
    ) -> Mixture:
        """Determine how many times each document is sampled and assign each copy to a shard.

        Documents are never split, regardless of length, so a source deviates from its target by at
        most half a document. Within a source, per-document sample counts differ by at most one.

        Null is treated as a regular source. Null or blank text has no words and is never sampled.
        Duplicate rows count as separate documents, and null IDs are allowed. Other columns are
        ignored. Empty input produces an empty mixture.

        Args:
            weights: ``source`` and ``weight``. Weights are summed per source, and sources without
                a positive total are excluded.
        """
        word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
            "long"
        )
        columns = [
            row_key("source"),
            F.struct(F.col("source").alias("name")),
            word_count,
        ]
        sizes = (
            repartition_small_scan(documents)
            .select(*columns)
            .toDF("row_key", "origin", "size")
        )
        sizes = materialize(sizes.withColumn("row", F.monotonically_increasing_id()))
        sources = materialize(_allocate_source_targets(sizes, weights, config))
        total_words = collect_aggregates(sources, words=F.sum("target")).words or 0
        num_shards = max(math.ceil(total_words / config.shard_words), config.min_shards)
        with scratch(documents.sparkSession) as store:
            blocks = _assign_blocks_to_shards(
                store(allocate_shard_quotas(sources, num_shards, config.seed)),
                config.seed,
            )
            # Force a sort-merge join: Spark estimates the size of blocks from the quota rows before
            # the explode and could wrongly broadcast it.
            placements = _sample_documents(sizes, sources, config).join(
                blocks.hint("merge"), ["source_id", "block"]
            )
            return cls(documents, sizes, sources, materialize(placements))

    def report(self) -> DataFrame:
        """Return each input row's ``size``, source statistics and sampled word count (``taken``)."""
        shards_by_row = self.placements.groupBy("row").agg(
            F.collect_list("shard").alias("used")
        )
        shards = F.sort_array(F.coalesce("used", F.array()))
        enriched = skew_aware_lookup(self.sizes, self.sources, ["origin"]).join(
            shards_by_row, "row", "left"
        )
        return enriched.select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            (F.size(shards) * F.col("size")).alias("taken"),
            "source",
            shards.alias("shards"),
        )

    def rows(self, shard_column: str | None = "shard") -> DataFrame:
        """Return sampled documents with all columns, sorted by shard and shuffled within each.

        Rows with the same ID, text and source all take their values from one representative row.

        Args:
            shard_column: Output column for the shard number. Replaces any column with that name.
        """
        passthrough = PassthroughFrame(self.documents, row_key=row_key("source"))
        placements = self.placements.select("row_key", "shard", "order")
        sharded = skew_aware_lookup(
            placements,
            passthrough.rows.dropDuplicates(["row_key"]),
            ["row_key"],
            "inner",
        )
        extra_columns = {shard_column: F.col("shard")} if shard_column else {}
        return passthrough.restore(sharded.orderBy("shard", "order"), **extra_columns)


def _allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Allocate the word budget in proportion to source weights, capped at each source's capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source,
    assuming that only the preceding ones saturate gives a candidate level (words per unit weight)
    for the rest. The highest candidate is the true level.
    """
    source_weights = weights.groupBy(
        F.struct(F.col("source").alias("name")).alias("origin")
    )
    source_weights = source_weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(source_weights, "origin", "left")
    sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))

    weight = F.col("weight")
    capacity = F.col("source_size") * config.max_repeats
    saturation_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "origin"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * config.budget
    remaining_budget = budget - F.zeroifnull(F.sum(capacity).over(preceding_window))
    remaining_weight = F.sum(weight).over(full_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    levels = sources.withColumn(
        "level", F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight))
    )
    target = F.least(capacity, weight * F.zeroifnull(F.max("level").over(full_window)))
    return levels.select(
        F.row_number().over(Window.orderBy("origin")).alias("source_id"),
        "origin",
        F.col("origin.name").alias("source"),
        "source_size",
        "weight",
        target.alias("target"),
        F.ceil(target / config.block_words).alias("blocks"),
    )


def _sample_documents(
    sizes: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return one row per document copy whose midpoint offset falls within its source's target."""
    active_sources = sources.filter("target > 0").select(
        "origin", "source_id", "source_size", "target"
    )
    candidates = skew_aware_lookup(
        sizes.filter("size > 0"), active_sources, ["origin"], "inner"
    )
    # Duplicate rows hash to the same sort key; their relative order does not matter.
    candidates = candidates.withColumn(
        "ticket", F.xxhash64(F.lit(config.seed), "row_key")
    )
    range_index = hash_range_index(candidates, F.col("ticket"))
    with_offsets = add_exclusive_prefix_sums(
        candidates, ["source_id"], range_index, ["ticket", "row"], start=F.col("size")
    )
    with_epochs = with_offsets.withColumn(
        "lap", F.explode(F.lit(list(range(config.max_repeats))))
    )
    midpoint = F.col("lap") * F.col("source_size") + F.col("start") + F.col("size") / 2
    return with_epochs.filter(midpoint < F.col("target")).select(
        "row",
        "row_key",
        "source_id",
        F.floor(midpoint / config.block_words).alias("block"),
        F.xxhash64("ticket", midpoint).alias("order"),
    )


def _assign_blocks_to_shards(quotas: DataFrame, seed: int) -> DataFrame:
    """Map each source's ``block`` to a ``shard``, using each slot's hash rank as its block."""
    slot = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    slots = quotas.select("shard", "source_id", slot.alias("slot"))
    slots = slots.withColumn("ticket", F.xxhash64(F.lit(seed), "source_id", "slot"))
    range_index = hash_range_index(slots, F.col("ticket"))
    ranked = add_exclusive_prefix_sums(
        slots, ["source_id"], range_index, ["ticket", "slot"], block=F.lit(1)
    )
    return ranked.select("source_id", "block", "shard")
