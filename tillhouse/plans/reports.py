"""The daily revenue dump and the four marketing reports.

The reports use three different metrics to match what their consumers expect: revenue sums the paid
price of one unit, best sellers sum units times list price, and online sales sum the list price.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from tillhouse.functions.money import PAID_PRICE_COLUMN, line_amount
from tillhouse.functions.times import DAY, is_midnight, utc_day
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import range_partition_for_write
from tillhouse.operators.star import DIM_AGENT, DIM_PRODUCT, FACT_SALES
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_csv, write_csv, write_single_csv
from tillhouse.workspace import materialize_and_count

# Output directory prefixes that downstream consumers depend on. The run date is appended to each.
DAILY_DUMP = "daily_dump"
BEST_SELLERS = "most_selling_products"
OFFERS = "most_redeemed_offers"
OFFERS_PER_PRODUCT = "most_redeemed_offers_per_product"
LOWEST_ONLINE = "lowest_cities_online_sales"

_NAME_COLUMNS = ("sales_agent_name", "product_name")


def with_agent_name(sales_df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Add the agent name to each sale, dropping sales with a null or unmatched agent ID."""
    agent_names_df = agents_df.select(
        col(DIM_AGENT.key).alias("sales_agent_id"), "sales_agent_name"
    )
    return lookup_join(
        sales_df.filter("sales_agent_id IS NOT NULL"),
        agent_names_df,
        ["sales_agent_id"],
    )


def join_sales_with_names(
    sales_df: DataFrame, products_df: DataFrame, agents_df: DataFrame
) -> DataFrame:
    """Inner join sales to the agent and product dimensions to add their names."""
    agent_sales_df = with_agent_name(
        sales_df.drop("product_name").filter("product_id IS NOT NULL"), agents_df
    )
    product_names_df = products_df.select("product_id", "product_name")
    joined_df = lookup_join(agent_sales_df, product_names_df, ["product_id"])
    return joined_df.select(
        "transaction_id", *_NAME_COLUMNS, PAID_PRICE_COLUMN, "transaction_date"
    )


def revenue_by_names(enriched_sales_df: DataFrame) -> DataFrame:
    """Sum revenue by agent name and product name. Different IDs sharing a name are combined."""
    return enriched_sales_df.groupBy(*_NAME_COLUMNS).agg(
        F.sum(PAID_PRICE_COLUMN).alias("total_revenue")
    )


def revenue_by_day(enriched_sales_df: DataFrame) -> DataFrame:
    """Build each day's revenue report, with a subtotal for date-only (midnight) timestamps."""
    return (
        enriched_sales_df.dropna(subset="transaction_date")
        .groupBy(utc_day("transaction_date").alias("sale_day"), *_NAME_COLUMNS)
        .agg(
            F.sum(PAID_PRICE_COLUMN).alias("total_revenue"),
            F.sum(when(is_midnight("transaction_date"), col(PAID_PRICE_COLUMN))).alias(
                "midnight_revenue"
            ),
        )
    )


def offer_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate gross sales and redemptions by product and offer, as input to three reports."""
    return fact_df.groupBy("product_id", "offer").agg(
        F.sum(line_amount()).alias("amount"), count("offer").alias("total_redemptions")
    )


def most_selling_products(totals_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return all products with their attributes, sorted by gross sales descending."""
    gross_sales_df = totals_df.groupBy("product_id").agg(
        F.sum("amount").alias("total_sales_amount")
    )
    return gross_sales_df.join(products_df, "product_id").orderBy(
        desc("total_sales_amount"), "product_id"
    )


def best_sellers(totals_df: DataFrame, products_df: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` products by gross sales, from 1. Limiting first avoids a full sort."""
    sort_order = (desc("total_sales_amount"), "product_id")
    product_sales_df = most_selling_products(totals_df, products_df).dropna(
        subset="total_sales_amount"
    )
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    top_products_df = product_sales_df.orderBy(*sort_order).limit(top_n)
    return top_products_df.select(
        position, "product_id", "product_name", "total_sales_amount"
    )


def offer_redemptions(totals_df: DataFrame) -> DataFrame:
    """Sum redemptions per offer, descending. Sales with no offer appear as a null offer with 0."""
    redemptions_df = totals_df.groupBy("offer").agg(
        F.sum("total_redemptions").alias("total_redemptions")
    )
    return redemptions_df.orderBy(desc("total_redemptions"), "offer")


def offer_redemptions_by_product(
    totals_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return each observed product-offer pair, sorted by redemption count descending."""
    joined_df = totals_df.drop("amount").join(products_df, "product_id")
    return joined_df.orderBy(desc("total_redemptions"), "product_id", "offer")


def filter_online_sales(sales_df: DataFrame) -> DataFrame:
    """Return online sales, excluding rows where ``is_online`` is null."""
    return sales_df.filter("is_online")


def lowest_online_sales(sales_df: DataFrame) -> DataFrame:
    """Sum online sales by full shipping address, sorted by total ascending."""
    return (
        filter_online_sales(sales_df)
        .groupBy("shipping_address")
        .agg(F.sum("unit_price").alias("total_online_sales"))
        .orderBy("total_online_sales", "shipping_address")
    )


def write_report(
    report: DataFrame, name: str, output_dir: str, run_date: date, replace: bool = False
) -> DataFrame:
    """Write a report as CSV to ``<name>_<dd-MM-yyyy>``, preserving row order, and read it back."""
    report_dir = f"{output_dir}/{name}_{run_date:%d-%m-%Y}"
    write_csv(report, report_dir, replace=replace)
    return read_csv(report.sparkSession, report_dir, report.schema)


def write_marketing_reports(
    warehouse: Warehouse, output_dir: str, run_date: date
) -> dict[str, DataFrame]:
    """Write or overwrite the four marketing reports for ``run_date`` and return them by name."""
    totals_df, _ = materialize_and_count(offer_totals(warehouse.read(FACT_SALES)))
    products_df = warehouse.read(DIM_PRODUCT)
    report_dfs = {
        BEST_SELLERS: most_selling_products(totals_df, products_df),
        OFFERS: offer_redemptions(totals_df),
        OFFERS_PER_PRODUCT: offer_redemptions_by_product(totals_df, products_df),
        LOWEST_ONLINE: lowest_online_sales(warehouse.sales()),
    }
    write_actions = {
        name: partial(write_report, report_df, name, output_dir, run_date, replace=True)
        for name, report_df in report_dfs.items()
    }
    return run_concurrently(warehouse.spark, write_actions)


def write_daily_dump(
    warehouse: Warehouse, output_dir: str, run_date: date, midnight_only: bool = False
) -> DataFrame:
    """Write the previous day's revenue as one CSV in ``daily_dump_<run date>`` and read it back.

    ``midnight_only`` restricts the report to sales with date-only (midnight) timestamps.
    """
    sales_df = warehouse.sales(run_date - DAY)
    if midnight_only:
        sales_df = sales_df.filter(is_midnight("transaction_date"))
    enriched_sales_df = join_sales_with_names(
        sales_df, warehouse.read(DIM_PRODUCT), warehouse.read(DIM_AGENT)
    )
    report_df = revenue_by_names(enriched_sales_df)
    report_dir = f"{output_dir}/{DAILY_DUMP}_{run_date:%Y-%m-%d}"
    write_single_csv(report_df, report_dir)
    return read_csv(warehouse.spark, report_dir, report_df.schema)


def write_revenue_history(enriched_sales_df: DataFrame, folder: str) -> DataFrame:
    """Write the revenue report partitioned by ``sale_day`` and read back all partitions.

    Only partitions for days with sales in the input are overwritten; the rest are preserved.
    """
    report_df = revenue_by_day(enriched_sales_df)
    partitioned_df = range_partition_for_write(report_df, "sale_day", *_NAME_COLUMNS)
    write_csv(partitioned_df, folder, replace=True, partition_by=["sale_day"])
    return read_csv(enriched_sales_df.sparkSession, folder, report_df.schema).select(
        *report_df.columns
    )
