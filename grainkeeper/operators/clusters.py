"""Connected components for clustering ids that are transitively linked by shared values.

Uses randomized graph contraction: in each iteration, every node merges into the lowest-ranked node
it is known to be connected to, with new ranks drawn each time (Boegeholz, Brand and Todor, ICDE
2020). The graph shrinks by a constant factor per iteration regardless of topology, and each
iteration is checkpointed to shared storage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, any_null, as_column
from grainkeeper.operators.counts import Table, as_dataframe
from grainkeeper.plans.frames import materialize, scratch
from grainkeeper.plans.sizes import has_deterministic_order
from grainkeeper.plans.skew import skew_aware_lookup

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000


def build_shared_value_edges(
    table: Table, id_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ids that share a value. Nulls never match.

    Each id is connected to the smallest id with the same value, so the edge count is linear rather
    than quadratic in the number of ids.
    """
    quoted_columns = quote_identifiers(value_columns)
    node_id = as_column(id_column)
    valid_df = as_dataframe(table).filter(~any_null([id_column, *value_columns]))
    id_bounds_df = valid_df.groupBy(*quoted_columns).agg(
        F.min(node_id).alias("a"), F.max(node_id).alias("_last")
    )
    nodes_df = valid_df.select(*quoted_columns, node_id.alias("b"))
    return skew_aware_lookup(
        nodes_df, id_bounds_df.filter("a != _last"), value_columns, "inner"
    ).select("a", "b")


def assign_clusters(table: Table, id_column: str, edges_df: DataFrame) -> DataFrame:
    """Return each distinct id with ``cluster_id`` (its cluster's smallest id) and ``cluster_size``.

    Args:
        edges_df: Id pairs in columns ``a`` and ``b``. An id with no edges forms a singleton cluster.
    """
    components_df = connected_components(edges_df)
    cluster_stats_df = components_df.groupBy("leader").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments_df = skew_aware_lookup(
        components_df, cluster_stats_df, ["leader"], "inner"
    )
    nodes_df = (
        as_dataframe(table)
        .select(as_column(id_column).alias("node"))
        .dropna()
        .distinct()
    )
    return nodes_df.join(assignments_df, "node", "left").select(
        F.col("node").alias(id_column),
        F.coalesce("cluster_id", "node").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each non-isolated ``node`` with its component's representative as ``leader``."""
    contractions: list[DataFrame] = []
    with scratch(edges_df.sparkSession) as checkpoint:
        while True:
            remaining_df = edges_df.filter("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            remaining_df = (
                remaining_df
                if has_deterministic_order(edges_df)
                else checkpoint(remaining_df.distinct())
            )
            # Use as few chunks as possible, since larger chunks merge more of their nodes.
            num_chunks = max(math.ceil(remaining_df.count() / edges_per_chunk), 1)
            candidates_df = _find_local_components(
                remaining_df.coalesce(num_chunks), len(contractions), edges_per_chunk
            )
            if num_chunks == 1:
                break
            leaders_df = candidates_df.groupBy("node").agg(
                F.min_by("leader", "rank").alias("leader")
            )
            contractions.append(checkpoint(leaders_df))
            edges_df = remaining_df
            for endpoint in ("a", "b"):
                mapping_df = contractions[-1].toDF(endpoint, f"new_{endpoint}")
                edges_df = skew_aware_lookup(
                    edges_df, mapping_df, [endpoint], "inner", rows_like=remaining_df
                )
            edges_df = edges_df.selectExpr("new_a AS a", "new_b AS b")

        components_df = candidates_df.drop("rank")
        for contraction_df in reversed(contractions):
            resolved_df = skew_aware_lookup(
                contraction_df, components_df.toDF("leader", "final"), ["leader"]
            )
            components_df = resolved_df.selectExpr(
                "node", "coalesce(final, leader) AS leader"
            )
        return materialize(components_df)


def _find_local_components(
    edges_df: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Within each chunk of edges, map every node to the lowest-ranked node in its component."""

    # Nested and self-contained so it is pickled by value and executors don't need this package.
    def process_partition(batches):
        import numpy as np
        import pyarrow as pa

        def find_local_leaders(chunk):
            a, b, rank_a, rank_b = pa.Table.from_batches(chunk).columns
            endpoints = (
                pa.chunked_array(a.chunks + b.chunks)
                .combine_chunks()
                .dictionary_encode()
            )
            node_indices = endpoints.indices.to_numpy()
            rank = np.empty(len(endpoints.dictionary), np.int64)
            rank[node_indices] = np.concatenate([rank_a.to_numpy(), rank_b.to_numpy()])
            order = np.argsort(rank)
            left, right = np.split(np.argsort(order)[node_indices], 2)
            leader = np.arange(len(order))
            while (left != right).any():
                np.minimum.at(leader, np.maximum(left, right), np.minimum(left, right))
                while (leader[leader] != leader).any():
                    leader = leader[leader]
                left, right = leader[left], leader[right]
            nodes = endpoints.dictionary.take(order)
            columns = [nodes, nodes.take(leader), pa.array(rank[order][leader])]
            return pa.record_batch(columns, names=["node", "leader", "rank"])

        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                num_edges += chunk[-1].num_rows
                if num_edges >= edges_per_chunk:
                    yield find_local_leaders(chunk)
                    chunk, num_edges = [], 0
        if num_edges:
            yield find_local_leaders(chunk)

    id_type = edges_df.schema["a"].dataType.simpleString()
    ranks = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
        for endpoint in ("a", "b")
    ]
    schema = f"node {id_type}, leader {id_type}, rank bigint"
    return edges_df.select("a", "b", *ranks).mapInArrow(process_partition, schema)
