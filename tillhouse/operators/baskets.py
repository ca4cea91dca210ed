"""Frequent itemset mining over distinct (``basket``, ``product_id``) rows."""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
)

from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.operators.keys import top_n_per_key
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import checkpoint

LARGE_BASKET_THRESHOLD = 200
# Per-product limit. Any further large baskets are mined normally, which is slower but still exact.
MAX_ISOLATED_BASKETS = 16

_IS_LARGE_BASKET = f"basket_size > {LARGE_BASKET_THRESHOLD}"
_ITEM_KEY = ["basket", "product_id"]

# Takes items with a ``basket_size`` column and a support threshold; returns the frequent itemsets.
Miner = Callable[[DataFrame, int], DataFrame]


class Baskets:
    """Frequent itemset miner with exact support counts.

    A faulty till can assign a large share of all sales to one basket, and mining cost is at least
    quadratic in basket size. Each product is therefore excluded from the ``k`` largest of its large
    baskets. Since all products rank baskets in the same order, an itemset in ``n`` baskets remains
    intact in at least ``n - k``. Mining with the threshold lowered by ``k`` thus misses nothing,
    and the candidates are then checked against the baskets they were excluded from.

    Infrequent products are pruned first, so they do not count towards basket size. The lowered
    threshold applies only to itemsets whose products all occur in large baskets.
    """

    def __init__(self, items: DataFrame):
        self.items = checkpoint(items)
        self.frequencies = self.items.groupBy("product_id").agg(
            count("*").alias("frequency")
        )
        self.count = _get_basket_sizes(self.items).count()

    def pairs(self, min_baskets: int) -> DataFrame:
        """Return product pairs that occur in at least ``min_baskets`` baskets, with their lift."""
        pairs = self._frequent(
            self._mine_pairs, min_baskets, set_aside=min_baskets - 1
        ).select(
            col("products")[0].alias("product_a"),
            col("products")[1].alias("product_b"),
            "baskets",
        )
        for side in ("a", "b"):
            frequencies = self.frequencies.toDF(f"product_{side}", f"frequency_{side}")
            pairs = lookup_join(pairs, frequencies, [f"product_{side}"])
        lift_denominator = col("frequency_a").cast("double") * col("frequency_b")
        lift = col("baskets") * float(self.count) / lift_denominator
        return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))

    def bundles(self, min_baskets: int, min_support: Fraction) -> DataFrame:
        """Return all multi-product itemsets that meet both ``min_baskets`` and ``min_support``."""
        threshold = max(min_baskets, math.ceil(min_support * self.count))
        return self._frequent(
            self._mine_sets, threshold, set_aside=threshold // 2
        ).select(
            array_join(col("products").cast("array<string>"), ",").alias("products"),
            size("products").alias("size"),
            "baskets",
            (col("baskets") / self.count).alias("support"),
        )

    def _frequent(self, miner: Miner, threshold: int, set_aside: int) -> DataFrame:
        """Mine frequent itemsets, handling large baskets separately.

        Itemsets with a product that is in no large basket are mined from the small baskets alone.
        """
        frequent_products = self.frequencies.filter(col("frequency") >= threshold)
        items = lookup_join(self.items, frequent_products, ["product_id"], "left_semi")
        items = checkpoint(lookup_join(items, _get_basket_sizes(items), ["basket"]))
        small_basket_itemsets = miner(
            items.filter(f"NOT {_IS_LARGE_BASKET}"), threshold
        )
        large_basket_items = items.filter(_IS_LARGE_BASKET)
        large_basket_count = large_basket_items.select("basket").distinct().count()
        if not large_basket_count:
            return small_basket_itemsets
        affected = lookup_join(
            items, large_basket_items.select("product_id").distinct(), ["product_id"]
        )
        set_aside = min(set_aside, large_basket_count, MAX_ISOLATED_BASKETS)
        return (
            small_basket_itemsets.union(
                self._with_long_baskets(miner, affected, threshold, set_aside)
            )
            .groupBy("products")
            .agg(F.max("baskets").alias("baskets"))
        )

    def _with_long_baskets(
        self, miner: Miner, items: DataFrame, threshold: int, set_aside: int
    ) -> DataFrame:
        large_basket_items = items.filter(_IS_LARGE_BASKET)
        largest_first = [desc("basket_size"), "basket"]
        excluded = checkpoint(
            top_n_per_key(large_basket_items, ["product_id"], largest_first, set_aside)
        )
        remaining = items.select(*_ITEM_KEY).join(excluded, _ITEM_KEY, "left_anti")
        remaining = checkpoint(
            lookup_join(remaining, _get_basket_sizes(remaining), ["basket"])
        )
        candidates = checkpoint(miner(remaining, threshold - set_aside))

        to_verify = lookup_join(
            _explode_itemsets(candidates), excluded, ["product_id"]
        ).select("products", "basket")
        uncounted = (
            lookup_join(
                _explode_itemsets(to_verify.distinct()),
                large_basket_items,
                _ITEM_KEY,
                "left_semi",
            )
            .groupBy("products", "basket")
            .count()
            .filter(col("count") == size("products"))
        )
        return (
            candidates.union(uncounted.select("products", lit(1)))
            .groupBy("products")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= threshold)
        )

    def _mine_pairs(self, items: DataFrame, threshold: int) -> DataFrame:
        lower = items.withColumnRenamed("product_id", "lower")
        higher = items.withColumnRenamed("product_id", "higher")
        pairs = salted_join(lower, higher, "basket", "higher", "basket_size")
        return (
            pairs.filter(col("lower") < col("higher"))
            .groupBy("lower", "higher")
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= threshold)
            .select(array("lower", "higher").alias("products"), "baskets")
        )

    def _mine_sets(self, items: DataFrame, threshold: int) -> DataFrame:
        # Minimum support bounds the number of frequent products, and so each basket's array size.
        baskets = checkpoint(
            items.groupBy("basket")
            .agg(collect_list("product_id").alias("items"))
            .filter(size("items") > 1)
            .select("items")
        )
        # FP-growth uses ceil(support * basket count); subtracting 0.5 guards against float error.
        min_support = (threshold - 0.5) / max(baskets.count(), threshold)
        num_partitions = get_shuffle_partitions(baskets.sparkSession)
        itemsets = (
            FPGrowth(minSupport=min_support, numPartitions=num_partitions)
            .fit(baskets)
            .freqItemsets
        )
        return itemsets.filter((size("items") > 1) & (col("freq") >= threshold)).select(
            sort_array("items").alias("products"), col("freq").alias("baskets")
        )


def _get_basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("basket").agg(count("*").alias("basket_size"))


def _explode_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.withColumn("product_id", explode("products"))
