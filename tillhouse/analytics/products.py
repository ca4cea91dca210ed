"""Product analytics: market basket analysis and name similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from tillhouse.functions.parsing import word_set
from tillhouse.functions.times import is_midnight
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.similarity import find_similar_pairs

_CHECKOUT_KEY = ("customer_id", "branch_id", "transaction_date")


def build_checkout_baskets(sales: DataFrame) -> Baskets:
    """Group products into baskets by customer, branch and transaction timestamp.

    Midnight sales are excluded: they have no time of day, so cannot be assigned to a checkout.
    """
    valid = sales.dropna(subset=[*_CHECKOUT_KEY, "product_id"]).filter(
        ~is_midnight("transaction_date")
    )
    items = valid.select(*_CHECKOUT_KEY, "product_id").distinct()
    return Baskets(items.select(struct(*_CHECKOUT_KEY).alias("basket"), "product_id"))


def get_first_non_null_attributes(
    transactions: DataFrame, *attributes: str
) -> DataFrame:
    """Return each attribute's first non-null value per product, ordered by load date then value."""

    def first_non_null(col_name: str) -> Column:
        sort_key = when(col(col_name).isNotNull(), struct("load_date", col_name))
        return F.min(sort_key)[col_name].alias(col_name)

    by_product = transactions.dropna(subset="product_id").groupBy("product_id")
    return by_product.agg(*map(first_non_null, attributes))


def find_similar_names(
    transactions: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Return product pairs whose names have a token-set similarity of at least ``threshold``."""
    tokenized_names = get_first_non_null_attributes(
        transactions, "product_name"
    ).select(col("product_id").alias("id"), word_set("product_name").alias("words"))
    pairs = find_similar_pairs(tokenized_names.filter(size("words") > 0), threshold)
    return pairs.toDF("product_a", "product_b", "similarity")
