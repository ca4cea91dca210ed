"""Streaming aggregations over the event topic and clickstream events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from tillhouse.functions.money import finite_or_null, round_to_cents
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import utc_day
from tillhouse.operators.events import (
    PURCHASE,
    VIEW,
    decode_messages,
    filter_events_by_type,
)
from tillhouse.operators.keys import top_n_per_key
from tillhouse.streaming.jobs import AggregationJob, WindowedAggregationJob


class HourlyTotals(WindowedAggregationJob):
    """Aggregates topic messages into event count, quantity and amount per hour and event type."""

    keys = ("hour_start", "eventType")
    schema = "hour_start timestamp, eventType string, events bigint, quantity bigint, amount double"

    def _totals(self, messages: DataFrame) -> DataFrame:
        return (
            self._watermarked(decode_messages(messages))
            .groupBy(window("event_time", "1 hour"), "eventType")
            .agg(
                count("*").alias("events"),
                zeroifnull(F.sum("quantity")).alias("quantity"),
                round_to_cents(F.sum("totalAmount")).alias("amount"),
            )
            .withColumn("hour_start", col("window.start"))
        )


class DelayMonitor(AggregationJob):
    """Tracks the latency from event time to broker time per topic partition and day."""

    LATE_AFTER = timedelta(seconds=60)

    keys = ("partition_id", "broker_day")
    schema = (
        "partition_id bigint, broker_day date, messages bigint, untimed bigint, late bigint, "
        "early bigint, max_delay_seconds double"
    )

    def _totals(self, messages: DataFrame) -> DataFrame:
        delay = col("delay")
        return (
            decode_messages(messages)
            .withColumn(
                "delay", (unix_micros("broker_time") - unix_micros("event_time")) / 1e6
            )
            .groupBy("partition_id", utc_day("broker_time").alias("broker_day"))
            .agg(
                count("*").alias("messages"),
                count_if(delay.isNull()).alias("untimed"),
                count_if(delay > self.LATE_AFTER.total_seconds()).alias("late"),
                count_if(delay < 0).alias("early"),
                F.max(delay).alias("max_delay_seconds"),
            )
        )


class TrendingProducts(WindowedAggregationJob):
    """Ranks the most viewed products in one-hour windows that slide every 15 minutes."""

    PLACES = 5

    keys = ("period_start", "position")
    schema = "period_start timestamp, position int, product_id bigint, views bigint"

    def _totals(self, events: DataFrame) -> DataFrame:
        return (
            self._watermarked(
                filter_events_by_type(events, VIEW, "product_id", "event_time")
            )
            .groupBy(window("event_time", "1 hour", "15 minutes"), "product_id")
            .agg(count("*").alias("views"))
            .select(col("window.start").alias("period_start"), "product_id", "views")
        )

    def _table_rows(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Re-rank updated windows. Counts only grow, so the stored and updated top N suffice."""
        period_window = Window.partitionBy("period_start")
        candidates = (
            self._leaders(updates)
            .withColumn("is_new", lit(True))
            .unionByName(self.table.read(batch_id), allowMissingColumns=True)
            .withColumn("period_changed", F.max("is_new").over(period_window))
            .filter("period_changed")
            .groupBy("period_start", "product_id")
            .agg(F.max("views").alias("views"))
        )
        return self._leaders(candidates)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_n_per_key(
            counts, ["period_start"], [desc("views"), "product_id"], self.PLACES
        )


class CustomerProfiles(AggregationJob):
    """Maintains one activity summary per customer."""

    keys = ("customer_id",)
    schema = (
        "customer_id bigint, first_seen timestamp, last_seen timestamp, events bigint, "
        "purchases bigint, spend double, last_viewed_product bigint"
    )

    def _totals(self, events: DataFrame) -> DataFrame:
        is_purchase = col("event_type") == PURCHASE
        is_view = (col("event_type") == VIEW) & col("product_id").isNotNull()
        last_view = F.max(when(is_view, struct("event_time", "product_id")))
        return (
            events.dropna(subset=["customer_id", "event_time"])
            .groupBy("customer_id")
            .agg(
                F.min("event_time").alias("first_seen"),
                F.max("event_time").alias("last_seen"),
                count("*").alias("events"),
                count_if(is_purchase).alias("purchases"),
                round_to_cents(
                    F.sum(when(is_purchase, finite_or_null(col("total_amount"))))
                ).alias("spend"),
                last_view["product_id"].alias("last_viewed_product"),
            )
        )


class ActiveVisitors(AggregationJob):
    """Estimates distinct visitors per day and trailing seven-day window.

    The state holds one HLL sketch per day, accurate to about 1%. Weekly counts merge seven of them.
    """

    keys = ("event_day",)
    schema = "event_day date, sketch binary"

    def _totals(self, events: DataFrame) -> DataFrame:
        return (
            events.dropna(subset=["customer_id", "event_time"])
            .groupBy(utc_day("event_time").alias("event_day"))
            .agg(distinct_sketch("customer_id").alias("sketch"))
        )

    def result(self) -> DataFrame:
        daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("sketch"))
        return (
            self.table.read()
            .withColumn("days_later", explode(sequence(lit(0), lit(6))))
            .groupBy(date_add("event_day", "days_later").alias("event_day"))
            .agg(
                F.max(daily_estimate).alias("day_visitors"),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("week_visitors"),
            )
            .dropna(subset="day_visitors")
        )
