from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from tests.support import assert_same_rows, dataset_path, reference_rows, table
from tillhouse.analytics.queries import recommendation_pagerank, recommendation_reach
from tillhouse.operators import graphs

EDGES_SCHEMA = "source bigint, target bigint"
CLICKS_SQL = """
    SELECT product_id, recommended_product_id FROM distinct_visits
    WHERE event_type = 'recommendationClick' AND product_id <> recommended_product_id
"""


def reference_pagerank(edges: list[tuple], iterations: int = 20) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if node not in out_degree)
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def reference_hop_counts(start_nodes: list, edges: list[tuple]) -> dict:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    hops = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for target in adjacency[node]:
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, cluster_sized):
    shuffled_nodes = Random(0).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *[(5999, n) for n in range(5000, 5999)],
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (7000, 7000)]
    components = [range(300), shuffled_nodes, range(5000, 6000), [-1, -2, -3]]
    assert_same_rows(
        graphs.connected_components(table(spark, EDGES_SCHEMA, edges)),
        [(node, min(component)) for component in components for node in component],
    )


def test_shortest_path_lengths_has_no_depth_limit(spark):
    edges = [*pairwise(range(24)), (23, 0), (2, 5), (5, 5), (99, 1)]
    start_nodes_df = table(spark, "node bigint", [(0,), (50,)])
    distances_df = graphs.shortest_path_lengths(
        start_nodes_df, table(spark, EDGES_SCHEMA, edges)
    )
    assert_same_rows(distances_df, reference_hop_counts([0, 50], edges).items())


@pytest.mark.parametrize("dead_ends", [[], [(2, 8), (3, 9)]])
def test_pagerank_handles_graph_too_large_to_broadcast(
    spark, cluster_sized, monkeypatch, dead_ends
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 0)
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 1), *dead_ends]
    scores_df = graphs.pagerank(table(spark, EDGES_SCHEMA, edges), iterations=7)
    assert_same_rows(scores_df, reference_pagerank(edges, iterations=7).items())


def test_empty_graph_returns_no_nodes(spark):
    edges_df = table(spark, EDGES_SCHEMA, [])
    assert graphs.connected_components(edges_df).isEmpty()
    assert graphs.pagerank(edges_df, iterations=2).isEmpty()


@pytest.mark.parametrize("source", ["awkward", "sf0.001"])
def test_recommendation_pagerank(spark, awkward, source):
    data_dir = awkward if source == "awkward" else dataset_path(source)
    expected = reference_pagerank(reference_rows(data_dir, CLICKS_SQL))
    assert_same_rows(recommendation_pagerank(spark, data_dir), expected.items())


@pytest.mark.parametrize("source", ["awkward", "sf0.001"])
def test_recommendation_reach(spark, awkward, source):
    data_dir = awkward if source == "awkward" else dataset_path(source)
    most_viewed_sql = """
        SELECT product_id FROM distinct_visits
        WHERE event_type = 'productView' AND product_id IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, product_id LIMIT 10
    """
    products_sql = (
        "SELECT DISTINCT unnest([product_id, recommended_product_id]) FROM visits"
    )
    start_nodes = [product for (product,) in reference_rows(data_dir, most_viewed_sql)]
    hops = reference_hop_counts(start_nodes, reference_rows(data_dir, CLICKS_SQL))
    products = {product for (product,) in reference_rows(data_dir, products_sql)} - {
        None
    }
    assert_same_rows(
        recommendation_reach(spark, data_dir), [(p, hops.get(p)) for p in products]
    )
