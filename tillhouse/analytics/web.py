"""Clickstream analytics. Events have no ID, so identical rows are treated as duplicates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from tillhouse.functions.money import finite_or_null, round_to_cents
from tillhouse.functions.sketches import frequency_sketch, most_frequent
from tillhouse.functions.times import DAY, in_date_range, utc_day
from tillhouse.operators.events import (
    ADD_TO_CART,
    PURCHASE,
    RECOMMENDATION_CLICK,
    VIEW,
    filter_events_by_type,
)
from tillhouse.operators.graphs import shortest_path_lengths, pagerank
from tillhouse.operators.joins import lookup_join, flag_followed_within
from tillhouse.operators.ordered import as_of_join

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_SKETCH_MERGE_GROUPS = 64


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count customers per product at each ordered funnel stage: view, add to cart, purchase."""
    events = events.dropna(subset=[*_CUSTOMER_PRODUCT_KEY, "event_time"])

    def event_ts(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("event_time"))

    viewers = (
        events.filter(col("event_type").isin(VIEW, PURCHASE))
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            F.min(event_ts(VIEW)).alias("first_view"),
            F.max(event_ts(PURCHASE)).alias("last_buy"),
        )
        .dropna(subset="first_view")
    )
    cart_customers = (
        lookup_join(
            filter_events_by_type(events, ADD_TO_CART), viewers, _CUSTOMER_PRODUCT_KEY
        )
        .filter(col("event_time") >= col("first_view"))
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(bool_or(col("event_time") <= col("last_buy")).alias("bought"))
    )
    funnel_steps = viewers.select("product_id", lit(1).alias("step")).union(
        cart_customers.select("product_id", when(col("bought"), 3).otherwise(2))
    )
    return (
        funnel_steps.groupBy("product_id")
        .agg(
            count_if(col("step") == 1).alias("viewers"),
            count_if(col("step") >= 2).alias("carters"),
            count_if(col("step") == 3).alias("buyers"),
        )
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def compute_click_conversion(events: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Compute click-to-purchase conversion for recommended products, by day and algorithm."""
    clicks = (
        _recommendation_clicks(events, "customer_id", "event_time")
        .distinct()
        .withColumn("product_id", col("recommended_product_id"))
    )
    purchases = filter_events_by_type(
        events, PURCHASE, *_CUSTOMER_PRODUCT_KEY, "event_time"
    )
    return (
        flag_followed_within(
            clicks, purchases, _CUSTOMER_PRODUCT_KEY, "event_time", within, "bought"
        )
        .groupBy(utc_day("event_time").alias("click_day"), "algorithm")
        .agg(count("*").alias("click_count"), count_if("bought").alias("converted"))
        .withColumn("conversion", col("converted") / col("click_count"))
    )


def attribute_to_last_view(
    events: DataFrame, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Attribute daily purchases and revenue to the traffic source of the buyer's last prior view."""
    purchases = (
        filter_events_by_type(events, PURCHASE, "event_time")
        .distinct()
        .select("customer_id", "event_time", "total_amount")
    )
    view_sources = (
        filter_events_by_type(
            events.withColumn("source", col("metadata.source")), VIEW, "source"
        )
        .groupBy("customer_id", "event_time")
        .agg(F.min("source").alias("source"))
    )
    return (
        as_of_join(purchases, view_sources, ["customer_id"], "event_time", lookback)
        .groupBy(utc_day("event_time").alias("purchase_day"), "source")
        .agg(
            count("*").alias("purchases"),
            round_to_cents(F.sum(finite_or_null(col("total_amount")))).alias("revenue"),
        )
    )


def compare_views_and_sales(
    events: DataFrame, sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count views, online sales and other sales per product within the date range."""
    views = (
        filter_events_by_type(events, VIEW, "product_id")
        .filter(in_date_range("event_time", first_day, last_day))
        .distinct()
        .select("product_id", lit("views").alias("kind"))
    )
    period_sales = (
        sales.dropna(subset="product_id")
        .filter(in_date_range("transaction_date", first_day, last_day))
        .select(
            "product_id",
            when(col("is_online"), "online_sales").otherwise("other_sales"),
        )
    )
    metrics = ("views", "online_sales", "other_sales")
    return (
        views.union(period_sales)
        .groupBy("product_id")
        .agg(*[count_if(col("kind") == metric).alias(metric) for metric in metrics])
        .withColumn("sales_per_view", try_divide("online_sales", "views"))
    )


def compute_click_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank over the recommendation click graph, excluding self-loops."""
    edges = _click_edges(_recommendation_clicks(events, "product_id").distinct())
    scores = pagerank(edges.filter(col("source") != col("target")))
    return scores.withColumnRenamed("node", "product_id")


def compute_click_distance(events: DataFrame, num_seeds: int = 10) -> DataFrame:
    """Compute shortest click-graph distances from the most viewed products; null if unreachable."""
    views = filter_events_by_type(events, VIEW, "product_id").distinct()
    seeds = (
        views.groupBy(col("product_id").alias("node"))
        .count()
        .orderBy(desc("count"), "node")
        .limit(num_seeds)
    )
    distances = shortest_path_lengths(
        seeds, _click_edges(_recommendation_clicks(events, "product_id"))
    )
    product_id = explode(array("product_id", "recommended_product_id")).alias("node")
    products = events.select(product_id).dropna().distinct()
    return products.join(distances, "node", "left").withColumnRenamed(
        "node", "product_id"
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find customers and products whose estimated share of events is at least ``min_share``.

    Each task builds fixed-size frequency sketches, which are merged in two stages, so shuffle size
    does not grow with ID cardinality.
    """
    ids = events.select("customer_id", "product_id").toDF("customer", "product")
    return (
        ids.unpivot([], None, "kind", "entity_id")
        .dropna(subset="entity_id")
        .groupBy("kind", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(frequency_sketch("entity_id").alias("sketch"), count("*").alias("rows"))
        .groupBy("kind")
        .agg(
            most_frequent("sketch", int(2 / min_share)).alias("top"),
            F.sum("rows").alias("rows"),
        )
        .select("kind", "rows", inline("top").alias("entity_id", "events"))
        .filter(col("events") >= min_share * col("rows"))
        .drop("rows")
    )


def _recommendation_clicks(events: DataFrame, *required: str) -> DataFrame:
    return filter_events_by_type(
        events, RECOMMENDATION_CLICK, "recommended_product_id", *required
    )


def _click_edges(clicks: DataFrame) -> DataFrame:
    return clicks.select("product_id", "recommended_product_id").toDF(
        "source", "target"
    )
