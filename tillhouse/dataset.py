"""Readers for a dataset directory, which holds one Parquet table per feed and event source.

The predefined queries in the ``queries`` modules all take a SparkSession and a dataset directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import AGENTS, BRANCHES, TRANSACTIONS, Feed
from tillhouse.operators.conform import conform
from tillhouse.operators.star import DIM_AGENT, dimension, extract_sales
from tillhouse.sources.topics import MESSAGE_SCHEMA, FolderTopic, stream_parquet

EVENTS = "shop_events"
MESSAGES = "topic_messages"
RAW_DROPS = {
    TRANSACTIONS: "drop_transactions",
    BRANCHES: "drop_branches",
    AGENTS: "drop_agents",
}

SCHEMAS = {
    TRANSACTIONS.name: """
        transaction_date timestamp, transaction_id bigint, customer_id bigint,
        customer_fname string, cusomter_lname string, cusomter_email string, sales_agent_id bigint,
        branch_id bigint, product_id bigint, product_name string, product_category string,
        offer_1 boolean, offer_2 boolean, offer_3 boolean, offer_4 boolean, offer_5 boolean,
        units int, unit_price decimal(18,2), is_online boolean, payment_method string,
        shipping_address string, load_date date, load_source string""",
    BRANCHES.name: """
        branch_id bigint, location string, establish_date string, class string,
        load_date date, load_source string""",
    AGENTS.name: """
        sales_person_id bigint, name string, hire_date string,
        load_date date, load_source string""",
    **{
        table: f"drop_name string, {feed.raw_schema}"
        for feed, table in RAW_DROPS.items()
    },
    "landing_records": "file_path string, record_no bigint, record_text string",
    "chargebacks": "transaction_id bigint, reported_date date",
    EVENTS: """
        event_type string, customer_id bigint, product_id bigint, event_time timestamp,
        metadata struct<category: string, source: string>, quantity int, total_amount double,
        payment_method string, recommended_product_id bigint, algorithm string""",
    MESSAGES: MESSAGE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_feeds(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.name) for feed in feeds}


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed transactions, including duplicate and redelivered rows."""
    return read_table(spark, data_dir, TRANSACTIONS.name)


def read_sales(
    spark: SparkSession, data_dir: str, through: str = "unit_price"
) -> DataFrame:
    """Read one row per sale, with the feed columns up to and including ``through``."""
    return extract_sales(read_transactions(spark, data_dir), through)


def read_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent dimension from the agents feed."""
    return dimension(
        DIM_AGENT, conform(AGENTS, read_table(spark, data_dir, AGENTS.name))
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shop events as recorded by the producer."""
    return read_table(spark, data_dir, EVENTS)


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, EVENTS), SCHEMAS[EVENTS])


def event_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the dataset's archived shop event messages."""
    return FolderTopic(table_path(data_dir, MESSAGES))
