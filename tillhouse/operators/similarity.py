"""Exact Jaccard similarity join on word sets, using prefix filtering to avoid a cross join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.workspace import checkpoint


def find_similar_pairs(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs ``id_a < id_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``rows`` must have a unique ``id`` and a sorted, non-empty array of distinct ``words``. Identical
    sets are deduplicated before the search, so each is processed only once.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above one half and at most 1")
    rows = checkpoint(rows.select("id", "words"))
    sets_df = checkpoint(
        rows.groupBy("words").agg(
            F.min("id").alias("set_id"), count("*").alias("members")
        )
    )
    self_pairs_df = sets_df.filter(col("members") > 1).select(
        col("set_id").alias("set_a"),
        col("set_id").alias("set_b"),
        "members",
        lit(1.0).alias("similarity"),
    )
    set_pairs_df = _verify_candidate_pairs(
        _generate_candidate_pairs(sets_df, threshold), sets_df, threshold
    ).union(self_pairs_df)

    ids_df = lookup_join(rows, sets_df, ["words"]).select("set_id", "id", "members")
    left_df = lookup_join(
        ids_df.drop("members").toDF("set_a", "a"), set_pairs_df, ["set_a"]
    )
    id_pairs_df = salted_join(
        left_df, ids_df.toDF("set_b", "b", "members"), "set_b", "b", "members"
    )
    return id_pairs_df.filter(
        (col("set_a") != col("set_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"), "similarity"
    )


def _generate_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets whose prefixes share at least two words.

    Each set is sorted by ascending word frequency. Two sets with an overlap of ``o`` words then
    share two words within their prefixes of length ``size - o + 2``. The threshold sets the minimum
    overlap as a fraction of either set's size, with a tighter bound for the smaller set.
    """
    words_df = sets_df.select("set_id", explode("words").alias("word"))
    word_counts_df = words_df.groupBy("word").count()
    sorted_sets_df = checkpoint(
        lookup_join(words_df, word_counts_df, ["word"])
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("count", "word")))["word"].alias("words"))
    )
    smaller_df = _build_prefix_signatures(
        sorted_sets_df, 2 * threshold / (1 + threshold), "a"
    )
    larger_df = _build_prefix_signatures(sorted_sets_df, threshold, "b")
    signature_counts_df = larger_df.groupBy("signature").count()
    smaller_df, larger_df = (
        lookup_join(df, signature_counts_df, ["signature"])
        for df in (smaller_df, larger_df)
    )
    size_a, size_b = col("size_a"), col("size_b")
    return (
        salted_join(smaller_df, larger_df, "signature", "set_b", "count")
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (col("set_a") < col("set_b")))
        )
        .filter(_meets_threshold(size_a, size_b, threshold))
        .select("set_a", "set_b")
        .distinct()
    )


def _build_prefix_signatures(
    sorted_sets_df: DataFrame, min_overlap: Fraction, side: str
) -> DataFrame:
    size = F.size("words")
    prefix_length = (
        size
        - ceil(size * min_overlap.numerator / min_overlap.denominator).cast("int")
        + 2
    )
    first_words_df = sorted_sets_df.select(
        "*", posexplode(F.slice("words", 1, prefix_length - 1)).alias("place", "first")
    )
    remaining_words = F.slice(
        "words", col("place") + 2, prefix_length - col("place") - 1
    )
    return first_words_df.select(
        "set_id", size.alias("size"), "first", explode(remaining_words).alias("second")
    ).select(
        col("set_id").alias(f"set_{side}"),
        col("size").alias(f"size_{side}"),
        xxhash64("first", "second").alias("signature"),
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    left_df = lookup_join(
        candidates_df, sets_df.drop("members").toDF("words_a", "set_a"), ["set_a"]
    )
    pairs_df = lookup_join(
        left_df, sets_df.toDF("words_b", "set_b", "members"), ["set_b"]
    )
    intersection_size = F.size(array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    return pairs_df.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    ).select(
        "set_a",
        "set_b",
        "members",
        (intersection_size / union_size).alias("similarity"),
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator
