"""DataFrame-backed :mod:`tillhouse.llm.kneser_ney` models, for count tables too large to broadcast.

No counts are pruned, so cross-entropies match those of the in-memory models. Surprisals (in bits)
of the most frequent n-grams are broadcast, and the remaining n-grams are scored through a join.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    sha2,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.arrays import SortedArrayMap, lengths_to_offsets
from tillhouse.llm.frames import pack_rows, materialize_rows, unpack_rows
from tillhouse.llm.kneser_ney import (
    DISCOUNT_RANGE,
    UNIFORM_PROBABILITY,
    Grams,
    hash_ngrams,
    decode_ngrams,
)
from tillhouse.llm.tasks import make_text_udf
from tillhouse.operators.joins import lookup_join


def _slice_ngram(start: int, length: int) -> Column:
    """Slice the ``gram`` column by character position, at four bytes per character."""
    return substring("gram", 4 * start + 1, 4 * length)


def _build_ngram_level(counts: DataFrame, length: int) -> DataFrame:
    """Add each n-gram's discounted probability and the backoff weight of its ``context``.

    These are stored in ``share`` and ``leftover`` respectively.
    """
    n, discount = col("n"), col("discount")
    n1, n2 = count_if(n == 1), count_if(n == 2)
    min_discount, max_discount = map(lit, DISCOUNT_RANGE)
    estimate = least(
        greatest(n1 / greatest(n1 + 2 * n2, lit(1)), min_discount), max_discount
    )
    discounts = counts.groupBy("lang").agg(estimate.alias("discount"))
    ngrams = counts.withColumn("context", _slice_ngram(0, length - 1))
    contexts = ngrams.groupBy("lang", "context").agg(
        F.sum(n).alias("total"), count("*").alias("kinds")
    )
    joined = lookup_join(
        lookup_join(ngrams, contexts, ["lang", "context"]), discounts, ["lang"]
    )
    discounted_prob = (n - discount) / col("total")
    backoff_weight = discount * col("kinds") / col("total")
    return joined.withColumns({"share": discounted_prob, "leftover": backoff_weight})


class ModelTables:
    """Per-language Kneser-Ney models built from counts ``n`` keyed by ``lang`` and ``gram``.

    At most ``max_broadcast_values`` surprisals are broadcast. This affects memory use, not results.
    """

    def __init__(self, counts: DataFrame, order: int, max_broadcast_values: int):
        self._order = order
        self._max_bits = max_broadcast_values
        self._levels: list[DataFrame] = []
        for length in range(order, 0, -1):
            self._levels.insert(0, materialize_rows(_build_ngram_level(counts, length)))
            suffixes = self._levels[0].select(
                "lang", _slice_ngram(1, length - 1).alias("gram")
            )
            counts = suffixes.groupBy("lang", "gram").agg(count("*").alias("n"))
        self.languages = sorted(row.lang for row in counts.collect())

    def _bits(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``gram`` with the per-language surprisal (``bits``) of its last character."""

        def join_level_values(
            df: DataFrame,
            level: DataFrame,
            key_col: str,
            value_col: str,
            join_key: Column,
        ):
            by_language = map_from_entries(collect_list(struct("lang", value_col)))
            entries = level.select(
                col(key_col).alias("key"), "lang", value_col
            ).distinct()
            lookup = entries.groupBy("key").agg(by_language.alias(value_col))
            return lookup_join(df.withColumn("key", join_key), lookup, ["key"], "left")

        def interpolate(lang: Column, lower_order_prob: Column) -> Column:
            backoff_weight = coalesce(try_element_at("leftover", lang), lit(1.0))
            return (
                zeroifnull(try_element_at("share", lang))
                + backoff_weight * lower_order_prob
            )

        df = ngrams.select(
            "gram", lit([UNIFORM_PROBABILITY] * len(self.languages)).alias("chances")
        )
        for length, level in enumerate(self._levels, 1):
            start = self._order - length
            df = join_level_values(
                df, level, "gram", "share", _slice_ngram(start, length)
            )
            df = join_level_values(
                df, level, "context", "leftover", _slice_ngram(start, length - 1)
            )
            probs = zip_with(lit(self.languages), "chances", interpolate)
            df = df.select("gram", probs.alias("chances"))
        return df.select(
            "gram", transform("chances", lambda prob: -log2(prob)).alias("bits")
        )

    def _commonest(self) -> tuple[SortedArrayMap, np.ndarray]:
        """Return a hash-to-row index and a surprisal matrix for the top n-grams to broadcast."""
        totals = self._levels[-1].groupBy("gram").agg(F.sum("n").alias("n"))
        top_ngrams = totals.orderBy(desc("n"), "gram").limit(
            self._max_bits // len(self.languages)
        )
        table = self._bits(top_ngrams).toArrow()
        hashes = hash_ngrams(decode_ngrams(table["gram"], self._order))
        bits = table["bits"].combine_chunks().flatten().to_numpy()
        return SortedArrayMap(hashes, np.arange(len(hashes))), bits.reshape(
            -1, len(self.languages)
        )

    def measure(
        self,
        docs: DataFrame,
        text_bytes: Column,
        extract_ngrams: Callable[[list[bytes]], Grams],
    ) -> DataFrame:
        """Add each text's ``length`` in n-grams and its ``bits`` per character in each language."""
        broadcast_scores = docs.sparkSession.sparkContext.broadcast(self._commonest())

        def compute_partial_scores(texts: list[bytes]) -> list[tuple]:
            (index_by_hash, bits), ngrams = broadcast_scores.value, extract_ngrams(
                texts
            )
            row_idx = index_by_hash.get(hash_ngrams(ngrams.distinct), -1)
            results = []
            for sequence in np.split(
                ngrams.sequence, lengths_to_offsets(ngrams.lengths)[1:-1]
            ):
                ngram_ids, counts = np.unique(sequence, return_counts=True)
                is_rare = row_idx[ngram_ids] < 0
                rare_counts = zip(
                    map(bytes, ngrams.distinct[ngram_ids[is_rare]]),
                    counts[is_rare].tolist(),
                    strict=True,
                )
                results.append(
                    (
                        len(sequence),
                        counts[~is_rare] @ bits[row_idx[ngram_ids[~is_rare]]],
                        list(rare_counts),
                    )
                )
            return results

        schema = "length long, common array<double>, rest array<struct<gram: binary, times: long>>"
        digest = unhex(sha2(text_bytes, 256)).alias("digest")
        texts = docs.select(digest, text_bytes.alias("data")).distinct()
        partial_scores = texts.select(
            "digest",
            make_text_udf(compute_partial_scores, schema)("data").alias("parts"),
        )
        partial_scores = materialize_rows(partial_scores.select("digest", "parts.*"))
        rare_ngrams = partial_scores.select("digest", inline("rest"))
        sums = [
            F.sum(col("bits")[i] * col("times")) for i in range(len(self.languages))
        ]
        rare_scores = (
            lookup_join(
                rare_ngrams, self._bits(rare_ngrams.select("gram").distinct()), ["gram"]
            )
            .groupBy("digest")
            .agg(array(*sums).alias("rare"))
        )
        scores = lookup_join(
            partial_scores.drop("rest"), rare_scores, ["digest"], "left"
        )
        total_bits = coalesce(zip_with("common", "rare", lambda x, y: x + y), "common")
        bits_per_char = transform(total_bits, lambda x: x / greatest("length", lit(1)))
        joined = lookup_join(
            pack_rows(docs, digest), materialize_rows(scores), ["digest"]
        )
        return unpack_rows(joined, {"bits": bits_per_char, "length": col("length")})
