"""Sums over one-to-many joins: measure inflation from fanout and avoid double counting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.functions.numbers import total
from grainkeeper.operators.counts import Table, as_dataframe, key_counts
from grainkeeper.plans.chain import ROWS, JoinChain, On, join_columns
from grainkeeper.plans.frames import local_frame
from grainkeeper.plans.skew import skew_aware_lookup


def amount_inflation(chain: JoinChain, amount: str, by: Sequence[str]) -> DataFrame:
    """Compare the sum of ``amount`` in a chain's root table with its sum after the joins.

    Returns one row per combination of the ``by`` columns, which must also come from the root table.
    Null amounts count as 0. ``inflation_ratio`` is null when the pre-join sum is 0.
    """
    unit_weights = dict.fromkeys(chain.children_of(0), "1")
    row_counts = chain.tally(
        [*by, amount], {"parent_rows": unit_weights, "joined_rows": {}}
    )
    sums = row_counts.groupBy(*quote_identifiers(by)).agg(
        total("parent_rows").alias("parent_rows"),
        total("joined_rows").alias("joined_rows"),
        total(as_column(amount) * F.col("parent_rows")).alias("true_amount"),
        total(as_column(amount) * F.col("joined_rows")).alias("joined_amount"),
    )
    inflation_ratio = F.try_divide(F.col("joined_amount").cast("double"), "true_amount")
    return sums.withColumn("inflation_ratio", inflation_ratio)


def totals_by_child(
    parent: Table, child: Table, keys: Sequence[str], amount: str, by: Sequence[str]
) -> DataFrame:
    """Sum a parent amount by child attributes, counting each parent once per group.

    Returns every rollup level of ``by``, including the grand total ``all``, which is always
    present. ``total_level`` labels each level with its grouping columns joined by ``_``. Orphaned
    child rows are excluded.

    Args:
        parent: A table that is unique on ``keys``.
    """
    child = as_dataframe(child)
    parent_amounts = as_dataframe(parent).select(
        *quote_identifiers(keys), as_column(amount).alias("_amount")
    )
    child_counts = skew_aware_lookup(
        key_counts(child, [*keys, *by]), parent_amounts, keys, "inner", rows_like=child
    )

    def build_rollup_level(depth: int) -> Column:
        level_columns = [
            F.when(F.lit(i < depth), as_column(name)).alias(name)
            for i, name in enumerate(by)
        ]
        return F.struct(
            F.lit("_".join(by[:depth]) or "all").alias("total_level"), *level_columns
        )

    group_columns = ["total_level", *quote_identifiers(by)]
    rollup_levels = F.inline(
        F.array(*(build_rollup_level(depth) for depth in range(len(by) + 1)))
    )
    parents_by_group = (
        child_counts.select(*quote_identifiers(keys), "_amount", ROWS, rollup_levels)
        .groupBy(*group_columns, *quote_identifiers(keys), "_amount")
        .agg(F.sum(ROWS).alias(ROWS))
    )
    grand_total = local_frame(
        child.sparkSession, [{"total_level": "all"}], "total_level string"
    )
    return (
        parents_by_group.unionByName(grand_total, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            total(ROWS).alias("child_count"),
            F.count(ROWS).alias("parent_count"),
            total("_amount").alias("parent_amount"),
        )
    )


def allocate_amounts(
    parent: Table, child: Table, on: On, amounts: Mapping[str, str]
) -> DataFrame:
    """Left-join children to parents and allocate each parent's amounts evenly across its rows.

    ``row_weight`` sums to 1 for each parent row, so the allocated amounts preserve the totals.

    Args:
        amounts: Maps each output column name to the parent column to allocate.
    """
    on = join_columns(on)
    parent = as_dataframe(parent)
    child = as_dataframe(child)
    child_counts = key_counts(child, list(on.values())).toDF(*on, "_family")
    joined = (
        JoinChain.of(parent)
        .enriched(child_counts, list(on))
        .left_join(child, on)
        .rows()
    )
    rows_per_parent = F.coalesce("_family", F.lit(1))
    allocations = {
        name: as_column(source) / rows_per_parent for name, source in amounts.items()
    }
    return joined.withColumns({"row_weight": 1 / rows_per_parent, **allocations}).drop(
        "_family"
    )
