"""Operators for parent-child hierarchies of any depth, including malformed ones with cycles.

One self-join per level never terminates on a cycle, and the full transitive closure is quadratic in
the depth. These operators use pointer doubling: each node holds one ancestor pointer whose distance
doubles every iteration. The iteration count is logarithmic in the depth, and no iteration has more
rows than there are nodes. Each iteration is materialized to the shared directory.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.operators.counts import Table, as_dataframe
from grainkeeper.plans.frames import materialize, collect_aggregates, union_all
from grainkeeper.plans.skew import skew_aware_lookup


def find_hierarchy_roots(nodes: Table, id_column: str, parent_column: str) -> DataFrame:
    """Return each node with its ``root`` and its ``depth`` from that root.

    A node with a null or unknown parent is a root. A node that is on a cycle or leads into one has
    a null root and depth, and ``reaches_loop`` is true.

    Args:
        nodes: Table with one row per id.
    """
    edges_df = as_dataframe(nodes).select(
        as_column(id_column), as_column(parent_column)
    )
    edges_df = materialize(edges_df.toDF("id", "pointer"))
    known_ids_df = edges_df.selectExpr("id AS pointer", "true AS known")
    state_df = materialize(
        skew_aware_lookup(edges_df, known_ids_df, ["pointer"]).selectExpr(
            "id",
            "if(known, pointer, id) AS pointer",
            "if(known, 1L, 0L) AS hops",
            "known IS NULL AS rooted",
        )
    )
    resolved_dfs: list[DataFrame] = []
    for iteration in itertools.count(1):
        ancestors_df = union_all([*resolved_dfs, state_df]).toDF(
            "pointer", "next", "more", "arrived"
        )
        resolved_dfs.append(state_df.filter("rooted"))
        joined_df = skew_aware_lookup(
            state_df.filter("NOT rooted"), ancestors_df, ["pointer"], "inner"
        )
        state_df = materialize(
            joined_df.selectExpr(
                "id", "next AS pointer", "hops + more AS hops", "arrived AS rooted"
            )
        )
        progress = collect_aggregates(
            state_df,
            climbing=F.expr("count_if(NOT rooted)"),
            deepest=F.expr("max(if(rooted, hops, 0))"),
        )
        # If a longer path to a root existed, a node would have resolved at this iteration's max depth.
        if progress.climbing == 0 or progress.deepest < 2**iteration - 1:
            break
    return union_all([*resolved_dfs, state_df]).select(
        F.col("id").alias(id_column),
        F.expr("if(rooted, pointer, NULL) AS root"),
        F.expr("CAST(if(rooted, hops, NULL) AS INT) AS depth"),
        F.expr("NOT rooted AS reaches_loop"),
    )


def rollup_hierarchy(
    nodes: Table, id_column: str, parent_column: str, amount_columns: Sequence[str]
) -> DataFrame:
    """Sum ``amount_columns`` over each node and all its descendants.

    Each descendant is counted once. Nodes on a cycle are all descendants of each other, so they
    share the same total. Null amounts are treated as 0.

    Args:
        nodes: Table with one row per id.
    """
    quoted_amounts = quote_identifiers(amount_columns)
    sum_exprs = [F.sum(as_column(column)).alias(column) for column in amount_columns]
    nodes_df = materialize(
        as_dataframe(nodes).select(
            as_column(id_column).alias("_id"),
            as_column(parent_column).alias("_pointer"),
            *(
                F.zeroifnull(as_column(column)).alias(column)
                for column in amount_columns
            ),
        )
    )
    active_df = nodes_df.withColumn("_least", F.col("_id"))
    resolved_dfs: list[DataFrame] = []
    while True:
        state_df = materialize(_pointer_doubling_step(active_df, amount_columns))
        progress = collect_aggregates(
            state_df,
            reached=F.count_if("_reached"),
            unsettled=F.expr(
                "count_if(_reached AND (_pointer IS NULL OR _relabelled))"
            ),
        )
        if progress.unsettled == 0 and _only_cycles_remain(state_df, progress.reached):
            break
        is_resolved = F.expr("_pointer IS NULL AND NOT _reached")
        resolved_dfs.append(state_df.filter(is_resolved))
        active_df = state_df.filter(~is_resolved)

    resolved_dfs.append(state_df.filter("NOT _reached"))
    if progress.reached:
        component_members_df = state_df.filter("_pointer IS NOT NULL").select(
            "_id", "_loop"
        )
        cycle_totals_df = (
            component_members_df.join(nodes_df, "_id").groupBy("_loop").agg(*sum_exprs)
        )
        cycle_nodes_df = state_df.filter("_reached").select("_id", "_loop")
        resolved_dfs.append(
            skew_aware_lookup(cycle_nodes_df, cycle_totals_df, ["_loop"], "inner")
        )
    return union_all(df.select("_id", *quoted_amounts) for df in resolved_dfs).toDF(
        id_column, *amount_columns
    )


def _pointer_doubling_step(
    state_df: DataFrame, amount_columns: Sequence[str]
) -> DataFrame:
    """Double each node's pointer distance and the subtree depth that its sums cover.

    Given pointers ``d`` levels up and sums covering ``d`` levels down, adding the sums of all nodes
    that point to a node extends its sums to ``2d`` levels. ``_reached`` is true if any did.
    ``_least`` is the minimum id seen on the ancestor path, which eventually labels each cycle.
    """
    ancestors_df = state_df.selectExpr(
        "_id AS _pointer", "_pointer AS _next", "_least AS _loop"
    )
    descendant_sums_df = (
        state_df.filter("_pointer IS NOT NULL")
        .groupBy(F.col("_pointer").alias("_id"))
        .agg(
            F.struct(*(F.sum(as_column(c)).alias(c) for c in amount_columns)).alias(
                "_below"
            )
        )
    )
    return (
        skew_aware_lookup(
            state_df.select(
                "_id", "_pointer", "_least", *quote_identifiers(amount_columns)
            ),
            ancestors_df,
            ["_pointer"],
        )
        .join(descendant_sums_df, "_id", "left")
        .select(
            "_id",
            F.col("_next").alias("_pointer"),
            F.least("_least", "_loop").alias("_least"),
            "_loop",
            F.expr("_loop < _least AS _relabelled"),
            F.expr("_below IS NOT NULL AS _reached"),
            *(
                (as_column(c) + F.zeroifnull(F.col("_below")[c])).alias(c)
                for c in amount_columns
            ),
        )
    )


def _only_cycles_remain(state_df: DataFrame, num_reached: int) -> bool:
    """Check whether all reached nodes are on cycles.

    Reached nodes point to reached nodes, so this holds if no two of them share a target.
    """
    return (
        num_reached == 0
        or state_df.filter("_reached").select("_pointer").distinct().count()
        == num_reached
    )
