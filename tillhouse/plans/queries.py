"""Entry points for running the batch jobs and their individual steps on a dataset directory.

Each query writes its tables and report files to a new path in the shared workspace.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.dataset import (
    MESSAGES,
    RAW_DROPS,
    read_agents,
    read_feeds,
    read_sales,
    read_table,
    read_transactions,
)
from tillhouse.feeds import (
    AGENTS,
    BRANCHES,
    COLUMN_NAME_CORRECTIONS,
    FEEDS,
    TRANSACTIONS,
)
from tillhouse.functions.money import (
    FIRST_OFFER_ONLY,
    PAID_PRICE_COLUMN,
    PERCENT_OFF,
    OfferRule,
    paid_price,
    redeemed_offer,
)
from tillhouse.operators.conform import MALFORMED_IDS, cast_feed_columns
from tillhouse.operators.joins import filter_new_rows
from tillhouse.operators.star import (
    DIM_AGENT,
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALES,
    FACT_SALES,
    PRODUCT_NAMES,
    STAR_TABLES,
    StarTable,
    get_dimension_candidates,
    dimension,
    project_to_table,
    with_offer_and_price,
)
from tillhouse.plans import audits, reports
from tillhouse.plans.ingest import parse_landed_records
from tillhouse.plans.merges import CorrectedSales, LatestCustomers, ProductHistory
from tillhouse.plans.upkeep import audit_join_cardinality, audit_key_integrity
from tillhouse.plans.warehouse import Warehouse, load_monthly_batches
from tillhouse.sources.catalog import Database
from tillhouse.workspace import checkpoint, generate_workspace_path

RUN_DATE = date(2024, 1, 16)


def _build_warehouse(
    spark: SparkSession, data_dir: str, *tables: StarTable
) -> Warehouse:
    warehouse = Warehouse(Database.in_workspace(spark))
    feed_dfs = read_feeds(spark, data_dir, *{table.feed for table in tables})
    warehouse.store(warehouse.screen(feed_dfs), tables)
    return warehouse


def _publish_report(report: DataFrame, name: str, run_date: date) -> DataFrame:
    return reports.write_report(
        report, name, generate_workspace_path(report.sparkSession, "reports"), run_date
    )


def _cast_to_double(rows: DataFrame, *amounts: str) -> DataFrame:
    return rows.withColumns({name: col(name).cast("double") for name in amounts})


def landing_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed transaction records into columns, flagging and quarantining malformed ones."""
    records_df = read_table(spark, data_dir, "landing_records")
    return parse_landed_records(
        TRANSACTIONS, records_df, generate_workspace_path(spark, "quarantine")
    )


def landing_slot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files and records in every hourly landing slot to detect missed runs."""
    return audits.audit_landing_slots(
        read_table(spark, data_dir, "landing_records"), TRANSACTIONS
    )


def drop_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each raw transaction drop to detect broken exports."""
    return audits.profile_columns(
        read_table(spark, data_dir, "drop_transactions"), by="drop_name"
    )


def drop_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branches and agents added, removed or changed in each raw drop."""
    branch_changes_df, agent_changes_df = (
        audits.diff_snapshots(feed, read_table(spark, data_dir, RAW_DROPS[feed]))
        for feed in (BRANCHES, AGENTS)
    )
    return branch_changes_df.union(agent_changes_df)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the archived event topic for offset gaps (lost messages)."""
    return audits.find_offset_gaps(read_table(spark, data_dir, MESSAGES))


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw transactions to the warehouse types and flag rows with malformed IDs."""
    typed_df = cast_feed_columns(
        TRANSACTIONS, read_table(spark, data_dir, "drop_transactions")
    )
    flagged_df = typed_df.withColumn("bad_id", col(MALFORMED_IDS).isNotNull()).drop(
        MALFORMED_IDS
    )
    return flagged_df.withColumnsRenamed(COLUMN_NAME_CORRECTIONS)


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows from the transactions."""
    return read_transactions(spark, data_dir).distinct()


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rows with a null key in each feed."""
    return audits.audit_null_keys(read_feeds(spark, data_dir, *FEEDS))


def offer_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw transaction's redeemed offer under every offer flag convention."""
    offer_cols = [redeemed_offer(rule).alias(f"offer_{rule}") for rule in OfferRule]
    raw_df = read_table(spark, data_dir, "drop_transactions")
    return raw_df.select("drop_name", "transaction_id", *offer_cols)


def offer_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each transaction's paid price under the three sets of offer multipliers."""
    transactions_df = read_transactions(spark, data_dir).withColumn(
        "offer", redeemed_offer()
    )
    return transactions_df.select(
        "transaction_id",
        "offer",
        "unit_price",
        paid_price().alias("paid_default"),
        paid_price(FIRST_OFFER_ONLY).alias("paid_first_only"),
        paid_price(PERCENT_OFF).alias("paid_percent_off"),
    )


def fact_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project landed transactions to the ``fact_sales`` schema without deduplicating."""
    return project_to_table(
        FACT_SALES, with_offer_and_price(read_transactions(spark, data_dir))
    )


def dim_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project landed transactions to the ``dim_sales`` schema without deduplicating."""
    return project_to_table(DIM_SALES, read_transactions(spark, data_dir))


def dim_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct candidate rows for the product dimension from the transaction feed."""
    return get_dimension_candidates(DIM_PRODUCT, read_transactions(spark, data_dir))


def dim_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct candidate rows for the customer dimension from the transaction feed."""
    return get_dimension_candidates(DIM_CUSTOMER, read_transactions(spark, data_dir))


def dim_branch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct candidate rows for the branch dimension from the branch feed."""
    return get_dimension_candidates(
        DIM_BRANCH, read_table(spark, data_dir, BRANCHES.name)
    )


def dim_agent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct candidate rows for the agent dimension from the agent feed."""
    return get_dimension_candidates(DIM_AGENT, read_table(spark, data_dir, AGENTS.name))


def unseen_key_rows(
    spark: SparkSession, data_dir: str, incoming_from: date = date(2024, 5, 1)
) -> DataFrame:
    """Return incoming rows whose customer-product pair was not loaded before ``incoming_from``."""
    transactions_df = read_transactions(spark, data_dir).select(
        "transaction_id", "transaction_date", "customer_id", "product_id", "load_date"
    )
    is_incoming = col("load_date") >= incoming_from
    return filter_new_rows(
        transactions_df.filter(is_incoming),
        transactions_df.filter(~is_incoming),
        ["customer_id", "product_id"],
    )


def table_insert_new(
    spark: SparkSession, data_dir: str, backfill_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Load recent rows into the customer dimension, backfill older ones, and return the table."""
    database = Database.in_workspace(spark)
    transactions_df = read_transactions(spark, data_dir)
    is_backfill = col("load_date") < backfill_before
    for batch_df in (
        transactions_df.filter(~is_backfill),
        transactions_df.filter(is_backfill),
    ):
        database.insert_new(
            DIM_CUSTOMER.name,
            project_to_table(DIM_CUSTOMER, batch_df),
            [DIM_CUSTOMER.key],
            ["load_date"],
        )
    return database.read(DIM_CUSTOMER.name)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse in monthly batches and return insert statistics per month and table."""
    warehouse = Warehouse(Database.in_workspace(spark))
    return load_monthly_batches(warehouse, read_feeds(spark, data_dir, *FEEDS))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected transaction rows and return them with their rejection reasons."""
    warehouse = Warehouse(Database.in_workspace(spark))
    warehouse.quarantine(
        warehouse.screen(read_feeds(spark, data_dir, TRANSACTIONS))[TRANSACTIONS]
    )
    return warehouse.rejects(TRANSACTIONS).drop(MALFORMED_IDS)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the daily report's source tables and for their join."""
    warehouse = _build_warehouse(
        spark, data_dir, FACT_SALES, DIM_SALES, DIM_PRODUCT, DIM_AGENT
    )
    return audit_join_cardinality(warehouse).select("relation", "row_count")


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing and unreferenced keys in each table of a newly loaded warehouse."""
    return audit_key_integrity(_build_warehouse(spark, data_dir, *STAR_TABLES))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, customer, branch and agent keys that arrived with conflicting attributes."""
    feed_dfs = read_feeds(spark, data_dir, *FEEDS)
    tables = (DIM_PRODUCT, DIM_CUSTOMER, DIM_BRANCH, DIM_AGENT)
    return audits.find_conflicting_keys(
        {table: feed_dfs[table.feed] for table in tables}
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned agent and branch foreign keys in sales, with the gross amount affected."""
    known_ids = {
        "sales_agent_id": read_table(spark, data_dir, AGENTS.name).select(AGENTS.key),
        "branch_id": read_table(spark, data_dir, BRANCHES.name).select(BRANCHES.key),
    }
    return audits.find_orphan_keys(read_sales(spark, data_dir), known_ids)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest known names and email in monthly batches."""
    customers = LatestCustomers(spark, generate_workspace_path(spark, "customers"))
    return customers.merge_month_by_month(read_transactions(spark, data_dir)).read()


def product_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product versions and their validity periods (SCD Type 2) in monthly batches."""
    history = ProductHistory(spark, generate_workspace_path(spark, "product_history"))
    return history.merge_month_by_month(read_transactions(spark, data_dir)).read()


def fact_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most recently delivered version of each transaction in monthly batches."""
    sales = CorrectedSales(spark, generate_workspace_path(spark, "corrected_sales"))
    return sales.merge_month_by_month(read_transactions(spark, data_dir)).read()


def sales_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by known agents with the agent name, product name and paid price."""
    required_cols = [
        "transaction_id",
        "transaction_date",
        "sales_agent_id",
        PAID_PRICE_COLUMN,
        "load_date",
    ]
    sales_df = checkpoint(
        read_sales(spark, data_dir).select(*required_cols, *PRODUCT_NAMES.columns)
    )
    return reports.join_sales_with_names(
        sales_df, dimension(PRODUCT_NAMES, sales_df), read_agents(spark, data_dir)
    )


def online_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full records of all online sales by joining ``fact_sales`` and ``dim_sales``."""
    return reports.filter_online_sales(
        _build_warehouse(spark, data_dir, FACT_SALES, DIM_SALES).sales()
    )


def daily_revenue_dump(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    midnight_only: bool = False,
) -> DataFrame:
    """Write and return the previous day's revenue by agent and product."""
    warehouse = _build_warehouse(
        spark, data_dir, FACT_SALES, DIM_SALES, DIM_PRODUCT, DIM_AGENT
    )
    dump_df = reports.write_daily_dump(
        warehouse, generate_workspace_path(spark, "dump"), run_date, midnight_only
    )
    return _cast_to_double(dump_df, "total_revenue")


def daily_revenue_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily revenue dump for sales with date-only (midnight) timestamps."""
    return daily_revenue_dump(spark, data_dir, midnight_only=True)


def daily_revenue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily revenue report for the full history, partitioned by day."""
    output_dir = generate_workspace_path(spark, "daily_revenue")
    history_df = reports.write_revenue_history(
        sales_star_join(spark, data_dir), output_dir
    )
    return _cast_to_double(history_df, "total_revenue", "midnight_revenue")


def marketing_reports(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write all four marketing reports and union their grouping columns and measures."""
    measure_cols = {
        reports.BEST_SELLERS: "total_sales_amount",
        reports.OFFERS: "total_redemptions",
        reports.OFFERS_PER_PRODUCT: "total_redemptions",
        reports.LOWEST_ONLINE: "total_online_sales",
    }
    warehouse = _build_warehouse(spark, data_dir, FACT_SALES, DIM_SALES, DIM_PRODUCT)
    report_dfs = reports.write_marketing_reports(
        warehouse, generate_workspace_path(spark, "reports"), run_date
    )
    labelled_dfs = [
        df.withColumns(
            {"report": lit(name), "measure": col(measure_cols[name]).cast("double")}
        )
        for name, df in report_dfs.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select(
        "report", "product_id", "offer", "shipping_address", "measure"
    )


def most_selling_products(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and return the report of all products ranked by gross sales."""
    sales_df = read_sales(spark, data_dir, through="load_source")
    totals_df = reports.offer_totals(sales_df)
    report_df = reports.most_selling_products(
        totals_df, dimension(DIM_PRODUCT, sales_df)
    )
    return _cast_to_double(
        _publish_report(report_df, reports.BEST_SELLERS, run_date), "total_sales_amount"
    )


def best_sellers_shortlist(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` products by gross sales."""
    sales_df = read_sales(spark, data_dir)
    totals_df = reports.offer_totals(sales_df)
    top_products_df = reports.best_sellers(
        totals_df, dimension(PRODUCT_NAMES, sales_df), top_n
    )
    return _cast_to_double(top_products_df, "total_sales_amount")


def offer_redemptions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and return the report of redemption counts per offer."""
    report_df = reports.offer_redemptions(
        reports.offer_totals(read_sales(spark, data_dir))
    )
    return _publish_report(report_df, reports.OFFERS, run_date)


def offer_redemptions_by_product(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and return the report of redemption counts per product and offer."""
    sales_df = read_sales(spark, data_dir, through="load_source")
    totals_df = reports.offer_totals(sales_df)
    report_df = reports.offer_redemptions_by_product(
        totals_df, dimension(DIM_PRODUCT, sales_df)
    )
    return _publish_report(report_df, reports.OFFERS_PER_PRODUCT, run_date)


def lowest_online_sales(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and return the report of online sales per shipping address, in ascending order."""
    report_df = reports.lowest_online_sales(
        read_sales(spark, data_dir, through="shipping_address")
    )
    return _cast_to_double(
        _publish_report(report_df, reports.LOWEST_ONLINE, run_date),
        "total_online_sales",
    )
