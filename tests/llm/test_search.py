import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_meets_specification,
    assert_same_rows,
    dataset_path,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.cover_tree import CoverTree, DualTreeSearch
from tillhouse.llm.search import quantize_vector, top_inner_products


def run_search(spark, rows, k=5, **options):
    vectors_df = table(spark, "vec_id long, embedding array<double>", rows)
    vectors_df = with_conflicting_columns(
        vectors_df, "vector", "serial", "score", "tile"
    )
    is_query = col("vec_id") % 10 == 0
    return top_inner_products(
        vectors_df, quantize_vector("embedding", 4), is_query, k, **options
    )


def brute_force_top_k(rows, k=5):
    valid_rows = [
        (vec_id, [math.floor(4 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for i, (query_id, query) in enumerate(valid_rows):
        if query_id is not None and query_id % 10 == 0:
            candidates = valid_rows[:i] + valid_rows[i + 1 :]
            scored = [
                (id, sum(x * y for x, y in zip(query, vector)))
                for id, vector in candidates
            ]
            scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
            yield from (
                (query_id, rank, *pair) for rank, pair in enumerate(scored[:k], 1)
            )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(1).integers(-50, 50, (600, 3))
    tree = CoverTree(points, leaf_size=4)
    assert sorted(tree.order) == list(range(600))
    nodes = [tree.root]
    for node in nodes:
        nodes += node.children
        distances = np.linalg.norm(
            points[tree.order[node.start : node.end]] - node.centre, axis=1
        )
        assert distances.min() == 0 and distances.max() == pytest.approx(node.radius)
        for i, child in enumerate(node.children):
            separations = [
                np.linalg.norm(child.centre - sibling.centre)
                for sibling in node.children[:i]
            ]
            assert all(
                dist >= max(sibling.radius for sibling in node.children) - 1e-9
                for dist in separations
            )
            assert i or (child.centre == node.centre).all()


def test_search_on_clustered_vectors_is_exact_and_prunes_most_pairs():
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (40, 16))
    data = centres[rng.integers(40, size=4000)] + rng.integers(-9, 9, (4000, 16))
    search = DualTreeSearch(data[:400], data, np.arange(400), k=5, leaf_size=8)
    scores = data[:400] @ data.T
    np.fill_diagonal(scores, -(2**62))
    assert (search.rows == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert search.pairs_scored < 0.25 * scores.size


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow():
    data = np.array([[2**31 + 1, 1], [2**31 + 1, 2], [2**62, 0]])
    search = DualTreeSearch(data[:1], data, np.array([-1]), k=3)
    assert search.scores.tolist() == [
        [2**63 - 1, (2**31 + 1) ** 2 + 2, (2**31 + 1) ** 2 + 1]
    ]


def test_tiled_search_with_ties_and_edge_cases_matches_brute_force(
    spark, cluster_sized
):
    rng = random.Random(3)
    rows = [(id, [rng.uniform(-1, 1) for _ in range(3)]) for id in range(-50, 700)]
    rows += [(id, [0.9, 0.9, 0.9]) for id in range(700, 1100)] + rows[50:52]
    rows += [
        (None, [2.0, 2.0, 2.0]),
        (2000, []),
        (2010, [5.0]),
        (2020, None),
        (2030, [1.0, None]),
    ]
    rows += [(2040, [math.nan, 9.0]), (2050, [math.inf, 9.0]), (2060, [-math.inf, 9.0])]
    assert_same_rows(run_search(spark, rows, block_values=300), brute_force_top_k(rows))
    assert_same_rows(run_search(spark, rows), brute_force_top_k(rows))


@pytest.mark.parametrize("ids", [[], [0], [1, 2], [0, 1, 10]])
def test_fewer_than_k_rows(spark, ids):
    rows = [(id, [1.0, -id]) for id in ids]
    assert_same_rows(run_search(spark, rows), brute_force_top_k(rows))


def test_nearest_embeddings_query_meets_specification(spark):
    query = queries.nearest_embeddings
    data_dir = dataset_path("sf0.1")
    assert_meets_specification(query(spark, data_dir), query, data_dir)
