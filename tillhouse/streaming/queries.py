"""Entry points for running the streaming jobs on a dataset directory.

Each query streams all rows of a table into a new workspace folder and returns the job's output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, json_object_keys

from tillhouse.dataset import event_topic, read_events, read_sales, stream_events
from tillhouse.operators.events import LOG_COLUMNS, decode_messages
from tillhouse.operators.star import DIM_CUSTOMER, DIM_PRODUCT, dimension
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming import behaviour, dashboards, event_log
from tillhouse.streaming.enrichment import EnrichedPurchases
from tillhouse.streaming.jobs import StreamJob
from tillhouse.workspace import checkpoint, generate_workspace_path


def _run(job: type[StreamJob], stream: DataFrame, **job_kwargs) -> DataFrame:
    spark = stream.sparkSession
    return (
        job(spark, generate_workspace_path(spark, job.__name__), **job_kwargs)
        .catch_up(stream)
        .result()
    )


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clickstream events and return each payload with its field names and decoded values."""
    topic = FolderTopic(generate_workspace_path(spark, "topic"))
    event_log.publish_events(read_events(spark, data_dir), topic)
    payload = col("payload").cast("string")
    return decode_messages(topic.read(spark)).select(
        payload.alias("payload"),
        array_join(json_object_keys(payload), ",").alias("fields"),
        *[name for name in LOG_COLUMNS if name not in event_log.EventLog.partition_by],
    )


def clickstream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, cleaned log of all messages on the event topic."""
    return _run(event_log.EventLog, event_topic(data_dir).stream(spark))


def event_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset and failure reason of each quarantined message."""
    dead_letters = _run(event_log.DeadLetters, event_topic(data_dir).stream(spark))
    return dead_letters.select("partition_id", "message_offset", "reason")


def event_log_rebuild(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 5, 10),
    last_day: date = date(2024, 5, 20),
) -> DataFrame:
    """Return the event log's daily totals after rebuilding a date range without duplicates."""
    topic = event_topic(data_dir)
    folder = generate_workspace_path(spark, "event_log")
    event_log.EventLog(spark, folder).catch_up(topic.stream(spark))
    event_log.rebuild_log_days(topic.read(spark), folder, first_day, last_day)
    return (
        event_log.read_log(spark, folder)
        .groupBy("event_date", "eventType")
        .agg(count("*").alias("events"), F.sum("quantity").alias("quantity"))
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's messages deduplicated by payload."""
    return _run(event_log.UniqueEvents, event_topic(data_dir).stream(spark))


def stream_enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase events with product attributes and a flag for customers found in sales."""
    product_dimension = DIM_PRODUCT.through("product_category")
    sales = read_sales(spark, data_dir, through="product_category")
    sales = checkpoint(
        sales.select("customer_id", *product_dimension.columns, "load_date")
    )
    dimensions = {
        DIM_PRODUCT: checkpoint(dimension(product_dimension, sales)),
        DIM_CUSTOMER: checkpoint(sales.select("customer_id").dropna().distinct()),
    }
    messages = event_topic(data_dir).stream(spark)
    return _run(EnrichedPurchases, messages, read_dimension=dimensions.get)


def stream_hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts, quantities and amounts by event type."""
    return _run(dashboards.HourlyTotals, event_topic(data_dir).stream(spark))


def stream_delay_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event latency metrics per topic partition and day."""
    return _run(dashboards.DelayMonitor, event_topic(data_dir).stream(spark))


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every 15 minutes."""
    return _run(dashboards.TrendingProducts, stream_events(spark, data_dir))


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity profile per customer."""
    return _run(dashboards.CustomerProfiles, stream_events(spark, data_dir))


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct visitor counts per day and trailing week."""
    return _run(dashboards.ActiveVisitors, stream_events(spark, data_dir))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sessions with event, view and purchase counts."""
    return _run(behaviour.Sessions, stream_events(spark, data_dir))


def stream_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for three or more purchases by one customer within ten minutes."""
    return _run(behaviour.PurchaseBursts, stream_events(spark, data_dir))


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events not followed by a purchase within a day."""
    return _run(behaviour.AbandonedCarts, stream_events(spark, data_dir))
