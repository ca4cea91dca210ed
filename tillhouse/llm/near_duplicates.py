"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each document has a few small
*collections* of minhashes, and every pair of collections forms one table's key, so m collections
yield m(m-1)/2 tables (Andoni and Indyk, 2006; Christiani, 2019). At a similarity of 0.8, 72
minhashes yield 276 tables and a false negative rate below one in a million.

The algorithm avoids all-pairs comparison within a bucket:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each node is verified by exact Jaccard similarity against the most central node (the *leader*)
   of each of its buckets.
3. If a bucket's other nodes still span multiple connected components, they are compared by prefix
   filtering on their rarest shingles. This finds every remaining edge while skipping the many
   pairs that share only boilerplate.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.arrays import GOLDEN_GAMMA, is_run_start, mix64
from tillhouse.llm.frames import (
    ROW_KEY,
    materialize_with_count,
    pack_rows,
    row_key,
    materialize_rows,
    utf8_bytes,
)
from tillhouse.llm.tasks import make_text_udf
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import first_per_key

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration, including the similarity threshold and maximum false negative rate.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set holds the distinct
    sequences of ``shingle_words`` consecutive words, or one shingle of all words if it has fewer.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    collection_size: int = 3

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @cached_property
    def collections(self) -> int:
        """Minimum number of collections that meets ``miss_probability`` at the threshold.

        A pair of documents is missed if fewer than two of their collections match.
        """
        match_prob = self.threshold**self.collection_size
        return next(
            n
            for n in count(2)
            if (1 - match_prob + n * match_prob) * (1 - match_prob) ** (n - 1)
            <= self.miss_probability
        )

    def reached_by(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Return whether sets with the given overlap and sizes meet the Jaccard threshold."""
        ratio = Fraction(str(self.threshold))
        return (
            overlap * ratio.denominator
            >= (left_size + right_size - overlap) * ratio.numerator
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(mix64(hashes))
        return hashes[is_run_start(hashes)]

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        return [self.shingles(text).view(np.int64) for text in texts]

    def signatures(self, texts: list[bytes]) -> list[tuple]:
        """Return each text's shingle set digest, shingle count and one hash per collection."""
        shape = (self.collections, self.collection_size)
        seeds = np.arange(1, math.prod(shape) + 1, dtype=np.uint64)
        permutations = mix64(seeds)[:, None] | np.uint64(1)
        minhashes = np.full(
            (len(texts), len(seeds)), np.iinfo(np.uint64).max, np.uint64
        )
        shingle_sets = [self.shingles(text) for text in texts]
        for signature, shingles in zip(minhashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        half_keys = mix64(minhashes).reshape(-1, *shape).sum(axis=2).view(np.int64)
        return list(
            zip(
                map(xxh3_128_digest, shingle_sets),
                map(len, shingle_sets),
                half_keys,
                strict=True,
            )
        )


def _build_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return the nodes of each multi-node ``bucket``, with its ``leader`` and ``members`` count.

    Half-keys unique to one node cannot form a shared bucket key, so they are dropped before
    pairing. Centrality within a group is estimated by how many nodes share a node's half-keys.
    """
    nodes = signatures.filter("size > 0").select("node", "size", "halves").distinct()
    half_keys = nodes.select("node", "size", explode("halves").alias("half"))
    shared_half_keys = half_keys.groupBy("half").count().filter("count > 1")
    bucketed_nodes = (
        lookup_join(half_keys, shared_half_keys, ["half"])
        .groupBy("node", "size")
        .agg(collect_list("half").alias("halves"), F.sum("count").alias("centrality"))
        .select("*", explode("halves").alias("low"))
        .select("*", explode("halves").alias("high"))
        .filter("low < high")
        .select(xxhash64("low", "high").alias("bucket"), "node", "size", "centrality")
    )
    leaders = (
        bucketed_nodes.groupBy("bucket")
        .agg(
            F.max(struct("centrality", "node", "size")).alias("top"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr(
            "bucket", "top.node AS leader", "top.size AS leader_size", "n AS members"
        )
    )
    return lookup_join(bucketed_nodes.drop("centrality"), leaders, ["bucket"])


def _build_shingle_sets(
    docs: DataFrame, signatures: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute the full shingle set of each given node from one representative document."""
    node_signatures = lookup_join(
        signatures, nodes.select("node").distinct(), ["node"], "left_semi"
    )
    representatives = first_per_key(
        node_signatures.select("node", *ROW_KEY), ["node"], ROW_KEY
    )
    texts = first_per_key(
        docs.select(*row_key(), utf8_bytes().alias("data")), ROW_KEY, []
    )
    shingles = make_text_udf(minhash.shingle_sets, "array<long>")("data")
    return texts.join(representatives, ROW_KEY).select(
        "node", shingles.alias("shingles")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the (``source``, ``target``) pairs whose full shingle sets meet the Jaccard threshold."""
    with_left = lookup_join(
        pairs.distinct(), shingle_sets.toDF("source", "left"), ["source"]
    )
    with_both = lookup_join(with_left, shingle_sets.toDF("target", "right"), ["target"])
    intersection = array_intersect("left", "right")
    sizes = [
        F.size(shingles).cast("long") for shingles in (intersection, "left", "right")
    ]
    return with_both.filter(minhash.reached_by(*sizes)).select(*pairs.columns)


def _with_component_labels(
    rows: DataFrame, labels: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Set ``label`` to the connected component of ``node_col``. Isolated nodes use their own ID."""
    joined = lookup_join(rows, labels.toDF(node_col, "component"), [node_col], "left")
    return joined.withColumn("label", coalesce("component", node_col)).drop("component")


def _find_unresolved_nodes(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Find nodes that share a bucket with a not-yet-compared node from another component."""
    non_leaders = _with_component_labels(
        buckets.filter("members > 2 AND node != leader"), labels
    )
    label_hash = xxhash64("label")
    bucket_status = non_leaders.groupBy("bucket").agg(
        (F.min(label_hash) < F.max(label_hash)).alias("open")
    )
    unresolved = lookup_join(
        non_leaders, bucket_status.filter("open"), ["bucket"], "left_semi"
    )
    return unresolved.select("node", "label").distinct()


def _select_prefix_shingles(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Select each node's prefix: shingles that could be the rarest it shares with a similar node.

    ``remaining`` counts the node's shingles from this one onward in ascending frequency order,
    which is an upper bound on the overlap.
    """
    postings = nodes.select(
        "node",
        "label",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles"),
    ).withColumnRenamed("col", "shingle")
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    size = col("size")
    remaining = col("remaining")
    return (
        lookup_join(postings, shared_shingles, ["shingle"])
        .groupBy("node", "label", "size")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("ranked"))
        .selectExpr(
            "node",
            "label",
            "size",
            "bigint(size(ranked)) AS shared",
            "posexplode(ranked)",
        )
        .selectExpr("col.shingle", "node", "label", "size", "shared - pos AS remaining")
        .filter(minhash.reached_by(remaining, size, remaining))
    )


def _find_cross_component_candidates(
    prefixes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find pairs from different components that pass the prefix, size and position filters.

    The largest component for each shingle is never self-joined, so its cost is linear in its size.
    """
    largest_components = (
        prefixes.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    postings = materialize_rows(lookup_join(prefixes, largest_components, ["shingle"]))
    in_largest = col("label") == col("largest")
    entry = struct("node", "label", "size", "remaining")
    partner_in_largest = when(in_largest, lit([False])).otherwise(lit([False, True]))
    larger_nodes = postings.select(
        "shingle", explode(partner_in_largest).alias("inside"), entry.alias("a")
    )
    can_be_smaller = minhash.reached_by(col("remaining"), col("size"), col("size"))
    smaller_nodes = postings.filter(can_be_smaller).select(
        "shingle", in_largest.alias("inside"), entry.alias("b")
    )
    max_overlap = least("a.remaining", "b.remaining")
    return (
        lookup_join(larger_nodes, smaller_nodes, ["shingle", "inside"])
        .filter("a.label != b.label AND (a.size, a.node) > (b.size, b.node)")
        .filter(minhash.reached_by(max_overlap, col("a.size"), col("b.size")))
        .select("a.node", "b.node", "a.label", "b.label")
        .toDF("source", "target", "source_label", "target_label")
    )


def _grouped(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document's ``doc_id``, row key, shingle set ``size`` and component ``label``."""
    signature_udf = make_text_udf(
        minhash.signatures, "node binary, size long, halves array<long>"
    )
    nested_signatures = docs.select(
        "doc_id", *row_key(), signature_udf(utf8_bytes()).alias("signature")
    )
    signatures = materialize_rows(
        nested_signatures.select("doc_id", *ROW_KEY, "signature.*")
    )
    buckets = materialize_rows(_build_lsh_buckets(signatures))
    shingle_sets = materialize_rows(
        _build_shingle_sets(docs, signatures, buckets, minhash)
    )

    sizes = col("size"), col("leader_size")
    is_candidate = (col("node") != col("leader")) & minhash.reached_by(
        least(*sizes), *sizes
    )
    leader_pairs = buckets.filter(is_candidate).selectExpr(
        "node AS source", "leader AS target"
    )
    labels = materialize_rows(
        connected_components(
            _verify_candidate_pairs(leader_pairs, shingle_sets, minhash)
        )
    )
    labeled_docs = _with_component_labels(signatures.drop("halves"), labels)

    unresolved = lookup_join(
        shingle_sets,
        materialize_rows(_find_unresolved_nodes(buckets, labels)),
        ["node"],
    )
    prefixes, prefix_count = materialize_with_count(
        _select_prefix_shingles(unresolved, minhash)
    )
    if prefix_count:
        edges = _verify_candidate_pairs(
            materialize_rows(
                _find_cross_component_candidates(prefixes, minhash).distinct()
            ),
            shingle_sets,
            minhash,
        )
        component_edges = edges.selectExpr(
            "source_label AS source", "target_label AS target"
        )
        labeled_docs = _with_component_labels(
            labeled_docs, connected_components(component_edges), "label"
        )
    return materialize_rows(labeled_docs.drop("node"))


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are connected if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the lowest ID in the connected component, and that document is kept. Texts
    with no words never match. Duplicate rows get identical results. ``component_id`` is null only
    if the component has no non-null ID.
    """
    labeled_docs = _grouped(docs, minhash)
    min_doc_ids = (
        labeled_docs.filter("size > 0")
        .groupBy("label")
        .agg(F.min("doc_id").alias("lowest"))
    )
    component_id = coalesce("lowest", "doc_id")
    return lookup_join(labeled_docs, min_doc_ids, ["label"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group, and drop duplicate rows."""
    labeled_docs = _grouped(docs, minhash)
    order_by = [asc_nulls_last("doc_id"), "text_hash"]
    representatives = first_per_key(
        labeled_docs.filter("size > 0"), ["label"], order_by
    )
    retained_keys = representatives.unionByName(
        labeled_docs.filter("size = 0").distinct()
    )
    unique_docs = first_per_key(pack_rows(docs, *row_key()), ROW_KEY, [])
    return unique_docs.join(retained_keys, ROW_KEY, "left_semi").select("row.*")
