"""Pricing analytics: offer redemptions, uplift, price outliers and elasticity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log, try_divide, when

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.ordered import exact_medians
from tillhouse.workspace import checkpoint


def find_most_redeemed_offers(sales: DataFrame) -> DataFrame:
    """Return each product's most redeemed offer and its share of the product's redemptions."""
    redemptions = (
        sales.dropna(subset=["product_id", "offer"])
        .groupBy("product_id", "offer")
        .agg(count("*").alias("redemptions"))
    )
    share = col("redemptions") / F.sum("redemptions").over(
        Window.partitionBy("product_id")
    )
    return first_per_key(
        redemptions.withColumn("share", share),
        ["product_id"],
        [desc("redemptions"), "offer"],
    )


def compute_offer_uplift(sales: DataFrame) -> DataFrame:
    """Compute unit uplift per offer and category, relative to each product's no-offer baseline."""
    totals = (
        sales.filter(col("product_id").isNotNull() & (col("units") > 0))
        .groupBy("product_id", "offer", "product_category")
        .agg(count("*").alias("sales"), F.sum("units").alias("units"))
    )

    def sum_without_offer(col_name: str) -> Column:
        no_offer_value = when(col("offer").isNull(), col(col_name))
        return F.sum(no_offer_value).over(Window.partitionBy("product_id"))

    return (
        totals.withColumn(
            "baseline", sum_without_offer("units") / sum_without_offer("sales")
        )
        .dropna(subset=["offer", "baseline"])
        .groupBy("offer", "product_category")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("units").alias("units"),
            F.sum(col("sales") * col("baseline")).alias("expected_units"),
        )
        .withColumn("uplift", col("units") / col("expected_units"))
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the product's median price."""
    priced_sales = checkpoint(
        sales.select("transaction_id", "product_id", "unit_price").dropna()
    )
    price_counts = priced_sales.groupBy("product_id", "unit_price").count()
    medians = exact_medians(price_counts, ["product_id"], "unit_price", "count").filter(
        (col("occurrences") >= min_sales) & (col("median") > 0)
    )
    price = col("unit_price")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(priced_sales, medians, ["product_id"])
        .withColumns({"median_price": median.cast("double"), "direction": direction})
        .dropna(subset="direction")
        .select(*priced_sales.columns, "median_price", "direction")
    )


def estimate_price_elasticities(sales: DataFrame) -> DataFrame:
    """Estimate price elasticity per category by log-log regression with product fixed effects.

    Prices above twice or below half the product's median are excluded as data errors. The
    regression needs only sums, so the input is pre-aggregated to one row per product and price.
    """
    product_keys = ["product_category", "product_id"]
    price = col("unit_price")
    median = col("median")
    price_points = checkpoint(
        sales.dropna(subset=product_keys)
        .filter((col("units") > 0) & (price > 0))
        .groupBy(*product_keys, "unit_price")
        .agg(count("*").alias("sales"), F.sum(log("units")).alias("log_units"))
    )
    medians = exact_medians(price_points, product_keys, "unit_price", "sales")

    # Center log price on the median to keep the sums small and limit floating-point cancellation.
    x = log(price.cast("double") / median.cast("double"))
    n, y = col("sales"), col("log_units")
    price_varies = count("*") > 1
    product_stats = (
        lookup_join(price_points, medians, product_keys)
        .filter((price <= 2 * median) & (2 * price >= median))
        .groupBy(*product_keys)
        .agg(
            F.sum(n).alias("sale_count"),
            when(price_varies, F.sum(x * y) - F.sum(n * x) * F.sum(y) / F.sum(n)).alias(
                "xy"
            ),
            when(price_varies, F.sum(n * x * x) - F.sum(n * x) ** 2 / F.sum(n)).alias(
                "xx"
            ),
        )
    )
    return product_stats.groupBy("product_category").agg(
        F.sum("sale_count").alias("sale_count"),
        try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
    )
