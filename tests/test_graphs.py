"""Test graph algorithms against breadth-first search on a graph with a hub, a long path, a cycle and random edges."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from footfall.operators import graphs
from footfall.operators.reach import Reachability
from tests.site_model import build_undirected_adjacency, bfs_distances
from tests.support import assert_rows_equal, collect_rows, table

rng = Random(0)
CHAIN = [(f"c{i}", f"c{i + 1}") for i in range(70)]
RING = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)]
HUB = [(f"n{i}", "hub") for i in range(0, 150, 3)]
RANDOM_EDGES = [
    (f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(130)
]
CLIQUE = [(f"k{src}", f"k{dst}") for src in range(5) for dst in range(4)]
EDGES = sorted({*CHAIN, *RING, *HUB, *RANDOM_EDGES, *CLIQUE, ("loop", "loop")})
NEIGHBOURS = build_undirected_adjacency(EDGES)


@pytest.fixture
def edges(spark):
    return table(spark, "src string, dst string", EDGES)


@pytest.mark.parametrize("local_edges", [3, 1000])
def test_connected_components(edges, local_edges):
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        graphs.connected_components(edges, local_edges)
    ):
        nodes_by_component[component].add(node)
    expected = {
        frozenset(bfs_distances([src], NEIGHBOURS)) for src, dst in EDGES if src != dst
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_shortest_paths(edges):
    successors = defaultdict(set)
    for src, dst in EDGES:
        successors[src].add(dst)
    expected = [
        (src, dst, distance + 1)
        for src in list(successors)
        for dst, distance in bfs_distances(successors[src], successors).items()
    ]
    assert_rows_equal(graphs.compute_shortest_paths(edges), expected)


def test_path_doubling_is_used_for_long_path_but_not_star_graph(spark, monkeypatch):
    def record_decision(*dfs, original=graphs._doubling_is_cheap):
        decisions.append(original(*dfs))
        return decisions[-1]

    monkeypatch.setattr(graphs, "_doubling_is_cheap", record_decision)
    decisions, star_df = [], spark.range(1, 101).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (src, dst)"
    )
    assert_rows_equal(
        graphs.compute_shortest_paths(star_df).groupBy("length").count(),
        [(1, 200), (2, 100 * 100 + 1)],
    )
    assert decisions == [False, False]
    decisions, path_df = [], spark.range(200).selectExpr("id AS src", "id + 1 AS dst")
    assert (
        graphs.compute_shortest_paths(path_df).filter("length = dst - src").count()
        == 200 * 201 // 2
    )
    assert decisions == [True] * 8


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_ego_graph_edges(spark, edges, depth):
    ego_nodes = {
        seed: bfs_distances([seed], NEIGHBOURS, depth).keys()
        for seed in NEIGHBOURS
        if seed != "n3"
    }
    expected = [
        (seed, *edge)
        for seed, nodes in ego_nodes.items()
        for edge in EDGES
        if set(edge) <= nodes
    ]
    assert_rows_equal(
        graphs.find_ego_graph_edges(
            edges, table(spark, "seed string", [(seed,) for seed in ego_nodes]), depth
        ),
        expected,
    )


def test_ego_graph_sizes(edges):
    ego_nodes = {node: {node, *neighbours} for node, neighbours in NEIGHBOURS.items()}
    expected = [
        (
            node,
            len(nodes) - 1,
            sum(node in edge for edge in EDGES),
            sum(set(edge) <= nodes for edge in EDGES),
        )
        for node, nodes in ego_nodes.items()
    ]
    assert_rows_equal(graphs.compute_ego_graph_sizes(edges), expected)


@pytest.mark.parametrize("depth", [0, 1, 4])
def test_neighbourhood(spark, edges, depth):
    seeds = ["hub", "c3", "r0", "alone"]
    distances_by_seed = {
        seed: bfs_distances([seed], build_undirected_adjacency(EDGES), depth)
        for seed in seeds
    }
    expected = [
        (seed, node, hops, sum(src == node and dst in distances for src, dst in EDGES))
        for seed, distances in distances_by_seed.items()
        for node, hops in distances.items()
    ]
    assert_rows_equal(
        graphs.find_neighbourhood(
            edges, table(spark, "seed string", [(seed,) for seed in seeds]), depth
        ),
        expected,
    )


def test_reachability_shares_hub_traversal_across_seeds(spark):
    star_df = spark.range(1, 641, numPartitions=1).selectExpr("id AS src", "0L AS dst")
    reachability = Reachability.search(
        star_df, star_df.selectExpr("src AS seed"), depth=5
    )
    assert_rows_equal(
        reachability.levels.groupBy("hops").count(), [(0, 640), (1, 10), (2, 10 * 640)]
    )
    assert_rows_equal(
        reachability.per_seed(reachability.levels).groupBy("hops").count(),
        [(0, 640), (1, 640), (2, 640 * 639)],
    )


def test_negative_depth_returns_full_graph(spark, edges):
    neighbourhood_df = graphs.find_neighbourhood(
        edges, table(spark, "seed string", [("alone",)]), depth=-1
    )
    expected = [
        (node, sum(src == node for src, _ in EDGES)) for node in [*NEIGHBOURS, "alone"]
    ]
    assert_rows_equal(neighbourhood_df.select("node", "edges_out"), expected)
