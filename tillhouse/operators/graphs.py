"""Graph algorithms implemented as iterative joins over (``source``, ``target``) edges.

Adjacency lists are never collected, so the cost of a high-degree node is linear in its edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import checkpoint, materialize_and_count

STEPS_PER_CHECKPOINT = 5
MAX_BROADCAST_NODES = 500_000


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    new_labels = labels.select(col("node").alias(column), col("label").alias("_label"))
    labelled = lookup_join(rows, new_labels, [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _find_tree_roots(edges: DataFrame) -> DataFrame:
    """Point each node at its smallest neighbour, and label it with the resulting tree's root.

    The root is the tree's smallest node, detected because it and its smallest neighbour point at
    each other. Each round of pointer jumping halves the depth of all trees.
    """
    undirected = edges.union(edges.select("target", "source"))
    parents = undirected.groupBy(col("source").alias("node")).agg(
        F.min("target").alias("label")
    )
    labels, changed_count = materialize_and_count(parents)
    while changed_count:
        grandparents = _relabel_nodes(
            labels.withColumn("parent", col("label")), "label", labels
        )
        is_mutual = col("label") == col("node")
        label = when(is_mutual, least("node", "parent")).otherwise(col("label"))
        labels, changed_count = materialize_and_count(
            grandparents.withColumn("label", label), counting="label != parent"
        )
    return labels.select("node", "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each connected ``node`` the smallest node in its component as its ``label``.

    Uses Boruvka contraction. Each pass contracts every tree from :func:`_find_tree_roots` to its
    root, which at least halves the node count, so even a very long chain needs few passes.
    """
    not_self_loop = col("source") != col("target")
    edges, edge_count = materialize_and_count(
        edges.select("source", "target").filter(not_self_loop)
    )
    labels = edges.limit(0).toDF("node", "label")
    roots_by_pass = []
    while edge_count:
        roots = _find_tree_roots(edges)
        roots_by_pass.append(roots)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", roots), "target", roots
        )
        edges, edge_count = materialize_and_count(
            contracted.filter(not_self_loop).distinct()
        )
    for roots in reversed(roots_by_pass):
        labels = _relabel_nodes(roots, "label", labels)
    return labels


def shortest_path_lengths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any start ``node`` to each reachable node, using BFS."""
    edges, _ = materialize_and_count(edges.select("source", "target").distinct())
    distances, frontier_size = materialize_and_count(
        start_nodes.select("node", lit(0).alias("hops"))
    )
    depth = 0
    while frontier_size:
        frontier = distances.filter(col("hops") == depth).select(
            col("node").alias("source")
        )
        visited = distances.select(col("node").alias("source"))
        for _ in range(STEPS_PER_CHECKPOINT):
            depth += 1
            out_edges = lookup_join(edges, frontier, ["source"], "left_semi")
            neighbours = out_edges.select(col("target").alias("source")).distinct()
            frontier = neighbours.join(visited, "source", "left_anti")
            distances = distances.union(frontier.withColumn("hops", lit(depth)))
        min_distances = distances.groupBy("node").agg(F.min("hops").alias("hops"))
        distances, frontier_size = materialize_and_count(
            min_distances, counting=f"hops = {depth}"
        )
    return distances


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by their occurrence count.

    Dangling nodes distribute their score evenly over all nodes. Until the last iteration they are
    merged into one virtual node, keyed by null, with an edge to every node. Each iteration is thus
    one join and one aggregation, with no total to collect in between.
    """
    weights = checkpoint(
        edges.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    endpoints = weights.select("source", "weight").union(
        weights.select("target", lit(0))
    )
    nodes, node_count = materialize_and_count(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    uniform_share = 1 / max(node_count, 1)

    targets = nodes.select(
        col("source").alias("target"),
        when(col("outgoing") > 0, col("source")).alias("lumped_target"),
    )
    edge_transitions = lookup_join(
        lookup_join(weights, nodes, ["source"]), targets, ["target"]
    ).select(
        *targets.columns, "source", (col("weight") / col("outgoing")).alias("share")
    )
    virtual_transitions = targets.select(
        "*", lit(None).alias("source"), lit(uniform_share).alias("share")
    )
    transitions = checkpoint(edge_transitions.union(virtual_transitions))

    def sum_scores(
        rows: DataFrame, target_col: str, contribution: Column | str
    ) -> DataFrame:
        return rows.groupBy(col(target_col).alias("source")).agg(
            F.sum(contribution).alias("score")
        )

    is_virtual = col("source").isNull()
    damped_score = damping * zeroifnull("score") + when(
        is_virtual, 1 - damping
    ).otherwise(0)
    scores = sum_scores(
        transitions.filter(is_virtual),
        "lumped_target" if iterations else "target",
        "share",
    )
    for iteration in range(1, iterations + 1):
        if node_count <= MAX_BROADCAST_NODES:
            scores = broadcast(scores)
        target_col = "target" if iteration == iterations else "lumped_target"
        scores = sum_scores(
            lookup_join(transitions, scores, ["source"], "left"),
            target_col,
            col("share") * damped_score,
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores.withColumnRenamed("source", "node")
