"""Entry points for running the analytics queries against a dataset directory."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, losses, pricing, products, revenue, web
from tillhouse.dataset import (
    read_agents,
    read_events,
    read_sales,
    read_table,
    read_transactions,
)
from tillhouse.feeds import BRANCHES
from tillhouse.functions.times import DAY
from tillhouse.operators.conform import conform

FIRST_DAY = date(2023, 12, 1)
LAST_DAY = date(2024, 5, 31)


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue restatements caused by late-arriving transactions."""
    return revenue.compute_restatements(read_sales(spark, data_dir))


def revenue_by_branch_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly gross revenue by branch class as of the sale date."""
    branch_snapshots = conform(BRANCHES, read_table(spark, data_dir, BRANCHES.name))
    return revenue.aggregate_by_branch_class(
        read_sales(spark, data_dir), branch_snapshots
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales, customers and gross revenue over month, category and channel."""
    return revenue.cube(read_sales(spark, data_dir, through="is_online"))


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three agents by revenue for each branch and month."""
    return revenue.rank_top_agents(
        read_sales(spark, data_dir), read_agents(spark, data_dir)
    )


def branch_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return gap-filled daily revenue per branch, with a 7-day moving average and a 7-day lag."""
    return revenue.compute_branch_trend(
        read_sales(spark, data_dir), first_day, last_day
    )


def lowest_online_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by online sales in ascending order."""
    return revenue.rank_cities_by_online_sales(
        read_sales(spark, data_dir, through="shipping_address")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale amounts per category and channel."""
    return revenue.estimate_amount_quantiles(
        read_sales(spark, data_dir, through="is_online")
    )


def best_offer_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most redeemed offer."""
    return pricing.find_most_redeemed_offers(read_sales(spark, data_dir))


def offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's uplift in units sold relative to the no-offer baseline."""
    return pricing.compute_offer_uplift(read_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price is an outlier relative to the product's median price."""
    return pricing.find_price_outliers(read_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    return pricing.estimate_price_elasticities(read_sales(spark, data_dir))


def returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase."""
    return losses.match_returns_to_purchases(read_sales(spark, data_dir))


def chargeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chargeback rates by month, channel and payment method."""
    sales = read_sales(spark, data_dir, through="payment_method")
    return losses.compute_chargeback_rates(
        sales, read_table(spark, data_dir, "chargebacks")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in baskets and compute their lift."""
    return products.build_checkout_baskets(
        read_sales(spark, data_dir, through="product_id")
    ).pairs(min_baskets)


def frequent_product_bundles(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(2, 10_000),
) -> DataFrame:
    """Find all frequent itemsets in the checkout baskets."""
    baskets = products.build_checkout_baskets(
        read_sales(spark, data_dir, through="product_id")
    )
    return baskets.bundles(min_baskets, min_support)


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with near-duplicate names."""
    return products.find_similar_names(read_transactions(spark, data_dir))


def customer_value_scores(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY + DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_sales(spark, data_dir), as_of)


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, since: date = FIRST_DAY
) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        read_sales(spark, data_dir, through="customer_id"), since
    )


def customer_spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's lifetime and trailing 30-day spend."""
    return customers.compute_spend_history(read_sales(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared email or shipping addresses."""
    return customers.group_linked_accounts(read_transactions(spark, data_dir))


def approx_branch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per branch and month, with subtotals and a grand total."""
    return customers.estimate_distinct_customers(read_transactions(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per product at each funnel stage: view, add to cart and purchase."""
    return web.compute_funnel(read_events(spark, data_dir))


def recommendation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommendation algorithm's conversion rate within one day of the click."""
    return web.compute_click_conversion(read_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the traffic source of the last preceding product view."""
    return web.attribute_to_last_view(read_events(spark, data_dir))


def views_versus_sales(
    spark: SparkSession,
    data_dir: str,
    first_day: date = LAST_DAY.replace(day=1),
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compare views and sales per product to identify products with low conversion."""
    sales = read_sales(spark, data_dir, through="is_online")
    return web.compare_views_and_sales(
        read_events(spark, data_dir), sales, first_day, last_day
    )


def recommendation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the recommendation click graph."""
    return web.compute_click_pagerank(read_events(spark, data_dir))


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's distance in recommendation clicks from the ten most viewed."""
    return web.compute_click_distance(read_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers and products in the event data."""
    return web.find_heavy_hitters(read_events(spark, data_dir))
