"""Revenue analytics by day, branch, agent, city, category and channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    datediff,
    desc,
    grouping,
    lag,
    map_from_entries,
    percentile_approx,
    struct,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from tillhouse.functions.money import PAID_PRICE_COLUMN, gross, line_amount
from tillhouse.functions.parsing import parse_city
from tillhouse.functions.times import (
    explode_date_range,
    in_date_range,
    utc_day,
    utc_month,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import top_n_per_key
from tillhouse.operators.ordered import rank_distinct_values
from tillhouse.plans.reports import filter_online_sales, with_agent_name
from tillhouse.workspace import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_restatements(sales: DataFrame) -> DataFrame:
    """Compute each day's incremental and cumulative gross per load to track late-arriving sales."""
    load_totals = (
        sales.dropna(subset="transaction_date")
        .groupBy(utc_day("transaction_date").alias("sale_day"), "load_date")
        .agg(count("*").alias("sales_added"), F.sum(gross()).alias("gross"))
    )
    by_day = Window.partitionBy("sale_day")
    running = by_day.orderBy("load_date")
    return load_totals.select(
        "sale_day",
        "load_date",
        datediff("load_date", "sale_day").alias("days_late"),
        "sales_added",
        col("gross").cast("double").alias("gross_added"),
        F.sum("gross").over(running).cast("double").alias("gross_so_far"),
        (F.sum("sales_added").over(running) / F.sum("sales_added").over(by_day)).alias(
            "completeness"
        ),
    )


def aggregate_by_branch_class(
    sales: DataFrame, branch_snapshots: DataFrame
) -> DataFrame:
    """Aggregate monthly gross by branch class, using the latest snapshot as of the sale date."""
    daily_totals = (
        sales.dropna(subset="transaction_date")
        .groupBy("branch_id", utc_day("transaction_date").alias("day"))
        .agg(count("*").alias("sales"), F.sum(gross()).alias("gross"))
    )
    class_history = (
        branch_snapshots.dropna(subset="branch_id")
        .groupBy("branch_id", col("load_date").alias("day"))
        .agg(F.min(struct("load_date", "class")).alias("listing"))
    )
    # Both inputs have one row per branch and day, so the window partitions stay small.
    latest_snapshot = F.max("listing").over(
        Window.partitionBy("branch_id").orderBy("day")
    )
    return (
        daily_totals.unionByName(class_history, allowMissingColumns=True)
        .withColumn("class", latest_snapshot["class"])
        .dropna(subset="sales")
        .groupBy(trunc("day", "month").alias("sale_month"), "class")
        .agg(
            F.sum("sales").alias("sale_count"),
            count_distinct("branch_id").alias("branch_count"),
            F.sum("gross").cast("double").alias("gross"),
        )
    )


def cube(sales: DataFrame) -> DataFrame:
    """Cube sales by month, category and channel; ``grouped_by`` identifies the grouping set."""
    dims = ("sale_month", "product_category", "is_online")
    # The cube expands each row into eight, so pre-aggregate by customer and dimensions first.
    customer_totals = (
        sales.withColumn("sale_month", utc_month("transaction_date"))
        .groupBy(*dims, "customer_id")
        .agg(count("*").alias("sales"), F.sum(gross()).alias("gross"))
    )
    grouping_set = concat_ws(",", *[when(grouping(dim) == 0, dim) for dim in dims])
    totals = customer_totals.cube(*dims).agg(
        when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by"),
        F.sum("sales").alias("sale_count"),
        count_distinct("customer_id").alias("customers"),
        F.sum("gross").cast("double").alias("gross"),
    )
    return totals.select("grouped_by", *dims, "sale_count", "customers", "gross")


def rank_top_agents(sales: DataFrame, agents: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` agents in ``agents`` by revenue for each branch and month."""
    revenue = (
        sales.dropna(
            subset=["transaction_date", "branch_id", "sales_agent_id", "unit_price"]
        )
        .groupBy(
            "branch_id",
            utc_month("transaction_date").alias("sale_month"),
            "sales_agent_id",
        )
        .agg(F.sum(PAID_PRICE_COLUMN).alias("revenue"))
    )
    keys = ["branch_id", "sale_month"]
    top_agents = top_n_per_key(
        with_agent_name(revenue, agents),
        keys,
        [desc("revenue"), "sales_agent_id"],
        top_n,
    )
    return top_agents.select(
        *keys,
        "position",
        "sales_agent_id",
        "sales_agent_name",
        col("revenue").cast("double")
    )


def build_daily_series(
    sales: DataFrame, value: Column, first_day: date, last_day: date
) -> DataFrame:
    """Sum ``value`` per day for each branch with sales in the period, filling gaps with zero."""
    branch_totals = (
        sales.dropna(subset="branch_id")
        .filter(in_date_range("transaction_date", first_day, last_day))
        .groupBy("branch_id", utc_day("transaction_date").alias("sale_day"))
        .agg(F.sum(value).alias("total"))
        .groupBy("branch_id")
        .agg(
            map_from_entries(collect_list(struct("sale_day", "total"))).alias("by_day")
        )
    )
    date_spine = branch_totals.withColumn(
        "sale_day", explode_date_range(first_day, last_day)
    )
    daily_total = zeroifnull(try_element_at("by_day", "sale_day"))
    return date_spine.select("branch_id", "sale_day", daily_total.alias("total"))


def compute_branch_trend(
    sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return gap-filled daily gross per branch with 7-day average, 7-day lag and month to date."""
    branch_window = Window.partitionBy("branch_id").orderBy("sale_day")
    week_window = branch_window.rowsBetween(-6, Window.currentRow)
    month_window = Window.partitionBy("branch_id", trunc("sale_day", "month")).orderBy(
        "sale_day"
    )
    moving_avg = F.sum("total").over(week_window).cast("double") / count("*").over(
        week_window
    )
    return build_daily_series(sales, gross(), first_day, last_day).select(
        "branch_id",
        "sale_day",
        col("total").cast("double").alias("gross"),
        moving_avg.alias("week_average"),
        lag("total", 7).over(branch_window).cast("double").alias("gross_week_before"),
        F.sum("total").over(month_window).cast("double").alias("month_to_date"),
    )


def rank_cities_by_online_sales(sales: DataFrame) -> DataFrame:
    """Rank cities by online sales at list price. ``position`` 1 is lowest; ties share a rank."""
    city_totals = checkpoint(
        filter_online_sales(sales)
        .groupBy(parse_city(col("shipping_address")).alias("city"))
        .agg(
            count("*").alias("sale_count"),
            zeroifnull(F.sum("unit_price")).alias("total"),
        )
    )
    return lookup_join(
        city_totals, rank_distinct_values(city_totals, [], "total"), ["total"]
    ).select(
        "city",
        "sale_count",
        col("total").cast("double").alias("total_online_sales"),
        (col("below") + 1).alias("position"),
    )


def estimate_amount_quantiles(
    sales: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate line amount quantiles per category and channel using mergeable sketches."""
    amounts = sales.withColumn("amount", line_amount().cast("double")).dropna(
        subset="amount"
    )
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), int(1 / rank_error)
    )
    group_cols = ("product_category", "is_online")
    return (
        amounts.groupBy(*group_cols)
        .agg(count("*").alias("sale_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
