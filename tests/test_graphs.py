"""Test hierarchy and clustering operators on graph shapes that stress iterative algorithms."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from grainkeeper.operators.clusters import (
    assign_clusters,
    connected_components,
    build_shared_value_edges,
)
from grainkeeper.operators.hierarchy import find_hierarchy_roots, rollup_hierarchy
from tests.support import assert_rows, create_df


def make_cycle(ids: list[int]) -> dict[int, int]:
    return dict(zip(ids, ids[1:] + ids[:1]))


def shuffled_ids(count: int) -> list[int]:
    return random.Random(count).sample(range(count), count)


GRAPH_SHAPES = {
    "deep chain": {0: None} | {node: node - 1 for node in range(1, 130)},
    "chain as deep as a pass reaches": {node: node - 1 for node in range(8)},
    "long loop": make_cycle(shuffled_ids(37)),
    "loops of a power of two": make_cycle([0])
    | make_cycle([1, 2])
    | make_cycle([6, 3, 5, 4]),
    "long tail into a loop": make_cycle([50, 51, 52])
    | {node: node + 1 for node in range(50)},
    "star under an unknown parent": {0: -1} | dict.fromkeys(range(1, 60), 0),
    "random": dict(enumerate(random.Random(3).choices([*range(205), None], k=200))),
}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_hierarchy_roots_match_ancestor_traversal(spark, shape):
    parents, expected = GRAPH_SHAPES[shape], []
    for node in parents:
        *path_to_root, root = get_ancestor_path(parents, node)
        has_cycle = parents[root] in parents
        expected.append(
            (node, None, None, True)
            if has_cycle
            else (node, root, len(path_to_root), False)
        )
    nodes = create_df(spark, "id int, parent int", parents.items())
    assert_rows(find_hierarchy_roots(nodes, "id", "parent"), expected)


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_hierarchy_rollup_counts_each_descendant_once(spark, shape):
    parents = GRAPH_SHAPES[shape]
    sizes = Counter()
    sums = Counter()
    amounts = {node: None if node % 5 == 0 else node * node for node in parents}
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            sizes[ancestor] += 1
            sums[ancestor] += amounts[node] or 0
    rows = [(node, parent, 1, amounts[node]) for node, parent in parents.items()]
    nodes = create_df(spark, "id int, parent int, size bigint, amount bigint", rows)
    totals = rollup_hierarchy(nodes, "id", "parent", ["size", "amount"])
    assert_rows(totals, [(node, sizes[node], sums[node]) for node in parents])


@pytest.mark.parametrize("links_per_chunk", [1, 16, 10_000])
def test_connected_components_are_independent_of_chunk_size(spark, links_per_chunk):
    path = shuffled_ids(150)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(201, 240)),
        (300, 301),
    ]
    edges += [(301, 300), (400, 400), (401, None)]
    members = connected_components(
        create_df(spark, "a int, b int", edges), links_per_chunk
    ).collect()
    labels = {member.leader for member in members}
    components = sorted(
        sorted(m.node for m in members if m.leader == label) for label in labels
    )
    assert components == [list(range(150)), list(range(200, 240)), [300, 301]]


def test_shared_value_produces_at_most_one_edge_per_row(spark, no_broadcasts):
    rows = [(f"id{i:03}", "shared") for i in range(300)] + [
        ("x", None),
        ("y", None),
        ("z", "own"),
    ]
    df = create_df(spark, "id string, value string", rows)
    edges = build_shared_value_edges(df, "id", ["value"])
    assert edges.count() <= 300
    expected = [
        (i, "id000", 300) if value == "shared" else (i, i, 1) for i, value in rows
    ]
    assert_rows(assign_clusters(df, "id", edges), expected)
