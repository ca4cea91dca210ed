"""Maximum inner product search between two blocks of integer vectors, using dual cover trees.

Based on Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). If queries lie within r of
a centre q, and vectors within s of a centre v, no score between them exceeds
dot(q, v) + r|v| + s|q| + rs. A node pair is pruned when this upper bound is below the lowest k-th
best score found so far among its queries.
"""

from dataclasses import dataclass, field

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

NO_SCORE = np.iinfo(np.int64).min
_SCALE_FACTOR = 2.0
_MAX_CHILDREN = 8
# Bounds are computed in floating point, so they are relaxed by this relative tolerance.
_ROUNDING_TOLERANCE = 1e-9


@dataclass
class Node:
    """A tree node covering the points in ``order[start:end]``, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: list["Node"] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


class CoverTree:
    """A cover tree built top-down by farthest-first traversal, with up to ``leaf_size`` points per leaf.

    A node shares its centre with its first child (nesting). Centres are added until every point is
    within half the node's radius of one (covering), and centres are more than that distance apart
    (separation). In high dimensions this would make every point a centre, so the number of children
    is capped and the radius shrinks only as far as those centres allow.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int):
        points = vectors.astype(np.float64)
        self.order = np.arange(len(points))
        self.root = Node(points[0], _distances(points, points[0]).max(), 0, len(points))
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.end - node.start > leaf_size:
                self._divide(node, points)
                stack += node.children

    def _divide(self, node: Node, points: np.ndarray) -> None:
        if not node.radius:
            middle = (node.start + node.end) // 2
            halves = (node.start, middle), (middle, node.end)
            node.children = [Node(node.centre, 0.0, *half) for half in halves]
            return
        indices = self.order[node.start : node.end]
        node_points = points[indices]
        centres = [node.centre]
        nearest = np.zeros(len(node_points), np.int64)
        distances = _distances(node_points, node.centre)
        while (
            len(centres) < _MAX_CHILDREN
            and distances.max() > node.radius / _SCALE_FACTOR
        ):
            centres.append(points[indices[distances.argmax()]])
            new_distances = _distances(node_points, centres[-1])
            nearest[new_distances < distances] = len(centres) - 1
            distances = np.minimum(distances, new_distances)
        indices[:] = indices[np.argsort(nearest, kind="stable")]
        offsets = (node.start + lengths_to_offsets(np.bincount(nearest))).tolist()
        node.children = [
            Node(centre, distances[nearest == i].max(), *offsets[i : i + 2])
            for i, centre in enumerate(centres)
        ]


def _inner_product_upper_bound(queries: Node, data: Node) -> float:
    max_norm_product = (queries.norm + queries.radius) * (data.norm + data.radius)
    return (
        float(queries.centre @ data.centre)
        - queries.norm * data.norm
        + max_norm_product * (1 + _ROUNDING_TOLERANCE)
    )


def _lossless_dtype(queries: np.ndarray, data: np.ndarray) -> type:
    """Return the fastest dtype that computes these inner products without rounding or overflow."""
    max_product = np.prod(
        [np.abs(vectors, dtype=float).max(initial=0) for vectors in (queries, data)]
    )
    bound = max_product * queries.shape[1]
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


class DualTreeSearch:
    """Find each query's top ``k`` ``scores`` and their ``rows`` in the data, highest score first.

    Ties are broken by lowest row index. ``excluded`` holds one row index to skip per query, or -1
    for none. Unfilled slots hold :data:`NO_SCORE`, and scores beyond 64 bits saturate.
    """

    def __init__(
        self,
        queries: np.ndarray,
        data: np.ndarray,
        excluded: np.ndarray,
        k: int,
        leaf_size: int = 256,
    ):
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.rows = np.full((len(queries), k), -1)
        self.pairs_scored = 0
        dtype = _lossless_dtype(queries, data)
        self._queries = queries.astype(dtype)
        self._data = data.astype(dtype)
        self._excluded = excluded
        self._walk(CoverTree(queries, leaf_size), CoverTree(data, leaf_size))

    def _walk(self, query_tree: CoverTree, data_tree: CoverTree) -> None:
        stack = [(np.inf, query_tree.root, data_tree.root)]
        while stack:
            bound, query_node, data_node = stack.pop()
            queries = query_tree.order[query_node.start : query_node.end]
            if max(bound, NO_SCORE + 1) < int(self.scores[queries, -1].min()):
                continue
            if data_node.children and (
                not query_node.children or data_node.radius >= query_node.radius
            ):
                pairs = [(query_node, child) for child in data_node.children]
            else:
                pairs = [(child, data_node) for child in query_node.children]
            if not pairs:
                self._score(queries, data_tree.order[data_node.start : data_node.end])
            bounded_pairs = [
                (_inner_product_upper_bound(*pair), *pair) for pair in pairs
            ]
            stack += sorted(bounded_pairs, key=lambda entry: entry[0])

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        self.pairs_scored += len(queries) * len(rows)
        products = self._queries[queries] @ self._data[rows].T
        if products.dtype == object:
            products = products.clip(NO_SCORE + 1, -(NO_SCORE + 1))
        products = products.astype(np.int64)
        products[self._excluded[queries, None] == rows] = NO_SCORE

        is_candidate = products >= self.scores[queries, -1:]
        query_mask = is_candidate.any(axis=1)
        row_mask = is_candidate.any(axis=0)
        queries = queries[query_mask]
        products = products[query_mask][:, row_mask]
        scores = np.hstack([self.scores[queries], products])
        rows = np.hstack(
            [self.rows[queries], np.broadcast_to(rows[row_mask], products.shape)]
        )
        top_k = np.lexsort((rows, ~scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.rows[queries] = np.take_along_axis(rows, top_k, axis=1)
