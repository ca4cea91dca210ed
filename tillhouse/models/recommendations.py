"""Product recommendations based on purchases by customers with the same preferred category.

Customers are assigned to peer groups by their most purchased category, and each group ranks
products by buyer count. The cost scales with the number of purchases, since there are no pairwise
comparisons of customers or products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    length,
    lit,
    sequence,
    shiftright,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import first_per_key, top_n_per_key
from tillhouse.operators.ordered import with_row_number
from tillhouse.workspace import checkpoint

# Key of the global ranking. It cannot collide with a category, since empty strings load as null.
_GLOBAL_PEER_GROUP = ""


def recommend_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products by peer group popularity.

    ``score`` is the number of peers who bought the product. If the peer group has too few
    candidates, the rest come from the global ranking, with scores below 1.
    """
    purchases = checkpoint(
        sales.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("sales"), F.min("product_category").alias("category"))
    )
    customers = checkpoint(_get_customer_preferences(purchases))
    peer_groups = explode(array("taste", lit(_GLOBAL_PEER_GROUP))).alias("chart")
    buyer_counts = checkpoint(
        lookup_join(purchases, customers, ["customer_id"])
        .select("product_id", peer_groups)
        .groupBy("chart", "product_id")
        .agg(F.count("*").alias("buyers"))
    )
    rankings = with_row_number(
        buyer_counts, ["chart"], [desc("buyers"), "product_id"], "rank"
    )

    # The top ``products_owned + count`` ranks always include ``count`` unpurchased products.
    max_rank = col("products_owned") + count
    ranking_sizes = buyer_counts.groupBy(col("chart").alias("taste")).agg(
        F.count("*").alias("length")
    )
    customer_buckets = (
        lookup_join(customers, ranking_sizes, ["taste"])
        .select("*", peer_groups)
        .filter(col("chart").eqNullSafe(col("taste")) | (col("length") < max_rank))
        .withColumn("page", explode(sequence(lit(1), _rank_bucket(max_rank))))
    )
    score = when(col("chart") == _GLOBAL_PEER_GROUP, 1 / (1 + col("rank"))).otherwise(
        col("buyers")
    )
    candidates = (
        lookup_join(
            customer_buckets,
            rankings.withColumn("page", _rank_bucket(col("rank"))),
            ["chart", "page"],
        )
        .filter(col("rank") <= max_rank)
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_n_per_key(
        candidates, ["customer_id"], [desc("score"), "product_id"], count
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _get_customer_preferences(purchases: DataFrame) -> DataFrame:
    """Return each customer's top category (null if unknown) and distinct product count."""
    by_category = (
        purchases.groupBy("customer_id", col("category").alias("taste"))
        .agg(F.sum("sales").alias("sales"), F.count("*").alias("products"))
        .withColumn(
            "products_owned", F.sum("products").over(Window.partitionBy("customer_id"))
        )
    )
    order = [col("taste").isNull(), desc("sales"), "taste"]
    top_categories = first_per_key(by_category, ["customer_id"], order)
    return top_categories.select("customer_id", "taste", "products_owned")


def _rank_bucket(rank: Column) -> Column:
    """Bucket a rank. Buckets double in size, so even the largest accounts join few of them."""
    return length(F.bin(shiftright(rank, 3)))
