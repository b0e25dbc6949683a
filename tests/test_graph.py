"""Test connected components and PageRank against in-memory reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.comparing import create_df, collect_tuples
from tillstar.operators.graph import connected_components, page_rank
from tillstar.queries.baskets import product_affinity_rank


def test_connected_components_on_chain_star_and_sparse_subgraphs(spark):
    rng = random.Random(10)
    nodes = rng.sample(range(1_500), 1_500)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:800]
    sparse_nodes = nodes[800:]
    edges = [
        *pairwise(chain_nodes),
        *((max(star_nodes), spoke) for spoke in star_nodes),
        *(rng.sample(sparse_nodes, 2) for _ in range(300)),
    ]
    edges += [(dst, src) for src, dst in edges[::9]]

    component_by_node = {node: {node} for node in nodes}
    for node_a, node_b in edges:
        merged = component_by_node[node_a] | component_by_node[node_b]
        component_by_node |= dict.fromkeys(merged, merged)

    nodes_df = create_df(spark, [(node,) for node in nodes], "node int")
    components_df = connected_components(
        nodes_df, create_df(spark, edges, "node_a int, node_b int")
    )
    expected = sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )
    assert (
        sorted(
            collect_tuples(components_df.select("node", "component", "component_size"))
        )
        == expected
    )


def assert_matches_page_rank(result_df, edges, iterations):
    adjacency = defaultdict(dict)
    for src, neighbour, weight in edges:
        adjacency[src][neighbour] = adjacency[neighbour][src] = weight
    weighted_degrees = {
        node: sum(weights.values()) for node, weights in adjacency.items()
    }
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contributions = {
            node: sum(
                scores[neighbour] * weight / weighted_degrees[neighbour]
                for neighbour, weight in weights.items()
            )
            for node, weights in adjacency.items()
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    expected = [
        (node, len(adjacency[node]), pytest.approx(scores[node], rel=1e-10))
        for node in sorted(adjacency)
    ]
    assert sorted(collect_tuples(result_df)) == expected


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1_000])
def test_page_rank_with_and_without_broadcast(spark, max_broadcast_nodes):
    rng = random.Random(11)
    pairs = {(0, spoke) for spoke in range(1, 60)} | {
        tuple(sorted(rng.sample(range(90), 2))) for _ in range(120)
    }
    edges = [(*pair, rng.randrange(1, 9)) for pair in pairs]
    edges_df = create_df(spark, edges, "node_a int, node_b int, weight long")
    result_df = page_rank(edges_df, 7, max_broadcast_nodes=max_broadcast_nodes)
    assert_matches_page_rank(result_df, edges, 7)


def test_product_affinity_rank_is_empty_without_baskets(spark, empty_dir):
    assert product_affinity_rank(spark, empty_dir).count() == 0
