"""Tests that compare graph operators with a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from meterfold import schemas
from meterfold.operators import graph, hierarchy
from meterfold.sources import scratch
from tests.builders import APRIL_GAS, make_df, make_measurement
from tests.comparison import assert_same_rows


def generate_test_edges(seed: int) -> list[tuple[str, str]]:
    """Build a chain, a cycle with a tail, a star, a tree and random edges, with shuffled IDs."""
    rng = random.Random(seed)
    edges = [(node, node + 1) for node in range(70)]
    edges += [(100 + node, 100 + (node + 1) % 19) for node in range(19)]
    edges += [(node + 1, node) for node in range(118, 130)]
    edges += [(node, 140) for node in range(140, 170)]
    edges += [(node, rng.randrange(170, node)) for node in range(171, 200)]
    edges += [(rng.randrange(200, 260), rng.randrange(190, 260)) for _ in range(70)]
    node_ids = rng.sample(range(260), 260)
    return [(f"n{node_ids[node]}", f"n{node_ids[parent]}") for node, parent in edges]


def compute_hop_distances(edges, start) -> dict[str, int]:
    adjacency = defaultdict(list)
    for node, parent in edges:
        adjacency[node].append(parent)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for parent in adjacency[node]:
            if parent not in distances:
                distances[parent] = distances[node] + 1
                queue.append(parent)
    return distances


@pytest.fixture(params=[1, 2])
def links(request):
    return generate_test_edges(request.param)


def get_nodes(edges) -> list[str]:
    return sorted({node for edge in edges for node in edge})


def test_connected_components_match_bfs(spark, links):
    undirected_edges = links + [edge[::-1] for edge in links]
    roots = {
        node: min(compute_hop_distances(undirected_edges, node))
        for node in get_nodes(links)
    }
    assert_same_rows(
        graph.find_connected_components(make_df(spark, links, "a string, b string")),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_tree_rollup_aggregates_descendants_of_each_meter(spark, links):
    usage = {node: float(i) for i, node in enumerate(get_nodes(links))}
    descendants = defaultdict(dict)
    for node in usage:
        for ancestor, hops in compute_hop_distances(links, node).items():
            if hops:
                descendants[ancestor][node] = hops
    measurements_df = make_df(
        spark,
        [make_measurement(node, 1, usage[node]) for node in usage],
        schemas.MEASUREMENTS,
    )
    tags_df = make_df(
        spark, [(node, "GDT", "parent", parent) for node, parent in links], schemas.TAGS
    )
    assert_same_rows(
        hierarchy.tree_rollup(measurements_df, tags_df, APRIL_GAS),
        [
            (
                node,
                len(hops),
                max(hops.values()),
                usage[node],
                sum(map(usage.get, hops)),
            )
            for node, hops in descendants.items()
        ],
    )


def test_aggregates_long_chain_without_transitive_closure(spark):
    """The 20,000-meter chain has 200 million ancestor pairs; the bottom two meters form a cycle."""
    length = 20_000
    chain_df = spark.range(length).selectExpr("id AS node", "id + 1 AS parent")
    edges_df = chain_df.union(spark.sql("SELECT 1L, 0L"))
    totals_df = graph.aggregate_descendants(
        edges_df, chain_df.selectExpr("node", "2D AS total")
    )
    assert_same_rows(
        totals_df,
        [
            (0, 1, 1, 2.0),
            *((node, node, node, 2.0 * node) for node in range(1, length + 1)),
        ],
    )


def test_nearest_targets_match_bfs(spark, links):
    targets = {links[69][1], *(parent for _, parent in links[-8:])}
    expected = []
    for node in set(get_nodes(links)) - targets:
        distances = compute_hop_distances(links, node)
        reachable_targets = [
            (hops, ancestor)
            for ancestor, hops in distances.items()
            if ancestor in targets
        ]
        if reachable_targets:
            expected.append((node, *min(reachable_targets)[::-1]))
    nearest_df = graph.find_nearest_targets(
        make_df(spark, links, "node string, parent string"),
        make_df(spark, [(target,) for target in targets], "target string"),
    )
    assert_same_rows(nearest_df.select("node", "target", "hops"), expected)


def test_intermediate_row_counts_stay_linear_for_two_parent_chain(spark, monkeypatch):
    """Each meter has the next two as parents, so the transitive closure would have 45,000 rows."""
    length = 300
    row_counts = []
    original_store = scratch._stored

    def store_and_count(df, folder):
        stored_df = original_store(df, folder)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_count)
    edges_df = spark.range(length).selectExpr(
        "id AS node", "explode(array(id + 1, id + 2)) AS parent"
    )
    nearest_df = graph.find_nearest_targets(edges_df, spark.range(length, length + 1))
    assert_same_rows(
        nearest_df, [(node, length, (length - node + 1) // 2) for node in range(length)]
    )
    assert max(row_counts) <= 16 * length
