"""Tests for the graph algorithms against simple reference implementations."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest

from holdlog.operators import graph
from holdlog.plans.common_sql import TRANSFER_COUNTS
from holdlog.plans.network import location_rank
from tests.builders import make_df
from tests.compare import assert_rows_equal, fetch_sql_rows

EDGES_SCHEMA = "src string, dst string, weight bigint"


def compute_stationary_distribution(edges: list[tuple]) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1_000)[0]))


def test_location_rank_matches_reference_on_edge_case_tables(spark, odd_dir):
    edges = fetch_sql_rows(f"FROM {TRANSFER_COUNTS}", odd_dir)
    result_rows = location_rank(spark, odd_dir).collect()
    assert {row.code: row.score for row in result_rows} == pytest.approx(
        compute_stationary_distribution(edges), rel=1e-8
    )
    for row in result_rows:
        assert row.transfers_out == sum(
            weight for src, _, weight in edges if src == row.code
        )
        assert row.transfers_in == sum(
            weight for _, dst, weight in edges if dst == row.code
        )


def test_page_rank_handles_dangling_node_unreachable_node_and_spider_trap(spark):
    edges = [
        ("start", "a", 1),
        ("a", "b", 5),
        ("b", "a", 1),
        ("start", "end", 2),
        ("", "end", 1),
    ]
    scores = dict(
        graph.page_rank(make_df(spark, EDGES_SCHEMA, edges))
        .select("node", "score")
        .collect()
    )
    assert scores == pytest.approx(compute_stationary_distribution(edges), rel=1e-8)


def test_shortest_paths_cover_all_pairs_in_directed_cycle(spark):
    num_nodes = 12
    edges = [(f"{node}", f"{(node + 1) % num_nodes}", 1) for node in range(num_nodes)]
    expected = [
        (f"{a}", f"{b}", (b - a) % num_nodes, f"{(a + 1) % num_nodes}")
        for a, b in permutations(range(num_nodes), 2)
    ]
    assert_rows_equal(
        graph.shortest_paths(make_df(spark, EDGES_SCHEMA, edges)), expected
    )


def test_shortest_paths_break_ties_by_smallest_first_hop(spark):
    edges = [
        ("s", "c", 9),
        ("s", "b", 1),
        ("s", "a", 1),
        ("c", "t", 9),
        ("b", "t", 1),
        ("a", "b", 1),
    ]
    paths_df = graph.shortest_paths(make_df(spark, EDGES_SCHEMA, edges))
    assert_rows_equal(paths_df.where("src = 's' AND dst = 't'"), [("s", "t", 2, "b")])


def test_long_heaviest_neighbour_chain_forms_one_cluster(spark):
    nodes = [f"{i:03}" for i in Random(1).sample(range(70), 70)]
    chain = [
        (src, dst, weight) for weight, (src, dst) in enumerate(zip(nodes, nodes[1:]), 1)
    ]
    clusters_df = graph.cluster_by_heaviest_neighbour(
        graph.to_undirected(make_df(spark, EDGES_SCHEMA, [*chain, ("y", "x", 1)]))
    )
    assert_rows_equal(
        clusters_df.groupBy("root").count(), [(min(nodes[-2:]), 70), ("x", 2)]
    )


def test_bounded_clusters_group_densely_connected_nodes(spark):
    clique_edges = [
        (f"{group}{a}", f"{group}{b}", 10)
        for group in "xyz"
        for a, b in permutations(range(4), 2)
    ]
    edges_df = graph.to_undirected(
        make_df(spark, EDGES_SCHEMA, [*clique_edges, ("x0", "y0", 1), ("y1", "z1", 1)])
    )
    expected = [(f"{group}{i}", f"{group}0") for group in "xyz" for i in range(4)]
    assert_rows_equal(graph.bounded_clusters(edges_df, 4), expected)


def test_bounded_clusters_respect_max_size_on_star_graph(spark):
    star_df = graph.to_undirected(
        make_df(spark, EDGES_SCHEMA, [("hub", f"leaf{i}", i) for i in range(1, 10)])
    )
    cluster_by_node = dict(graph.bounded_clusters(star_df, 3).collect())
    assert len(cluster_by_node) == 10
    assert max(Counter(cluster_by_node.values()).values()) == 3


def test_bounded_clusters_merge_until_no_adjacent_pair_fits_max_size(spark):
    chain_df = make_df(
        spark,
        "src int, dst int, weight bigint",
        [(n, n + 1, (n + 1) ** 3) for n in range(7)],
    )
    cluster_by_node = dict(
        graph.bounded_clusters(graph.to_undirected(chain_df), 2).collect()
    )
    sizes = Counter(cluster_by_node.values())
    assert all(
        sizes[cluster_by_node[node]] + sizes[cluster_by_node[node + 1]] > 2
        for node in range(7)
    )
