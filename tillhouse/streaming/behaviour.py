"""Sessions, purchase bursts and abandoned carts, with exact results for late or duplicate events.

Each micro-batch recomputes only the affected time ranges for the customers in that batch.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.functions.money import finite_or_null, round_to_cents
from tillhouse.functions.rows import row_digest
from tillhouse.functions.times import period_number, shift_timestamp
from tillhouse.operators.events import (
    ADD_TO_CART,
    PURCHASE,
    VIEW,
    filter_events_by_type,
)
from tillhouse.operators.joins import (
    lookup_join,
    flag_followed_within,
    build_scan_filter,
)
from tillhouse.session import cached
from tillhouse.sources.upserts import UpsertTable
from tillhouse.streaming.jobs import MergeJob


class Sessions(MergeJob):
    """Sessionize each customer's events, starting a new session after a gap of over 30 minutes."""

    GAP = timedelta(minutes=30)

    keys = ("customer_id", "session_end")
    cluster_by = "session_end"
    schema = (
        "customer_id bigint, session_start timestamp, session_end timestamp, "
        "events bigint, views bigint, purchases bigint"
    )

    def _prepared(self, events_df: DataFrame) -> DataFrame:
        valid_df = events_df.dropna(subset=["customer_id", "event_time"])
        return valid_df.select("customer_id", "event_time", "event_type")

    def _merge(self, events_df: DataFrame, batch_id: int) -> None:
        new_df = self._pieces(events_df)
        with cached(new_df):
            (min_start_micros,) = new_df.agg(
                F.min(unix_micros("session_start"))
            ).first()
            cutoff = shift_timestamp(timestamp_micros(lit(min_start_micros)), -self.GAP)
            existing_df = self.table.read(
                batch_id, build_scan_filter(new_df, "customer_id")
            )
            recent_df = existing_df.filter(col("session_end") >= cutoff)
            affected_df = lookup_join(recent_df, new_df, ["customer_id"], "left_semi")
            self.table.commit(
                batch_id,
                self._joined_up(new_df.union(affected_df)),
                removed=affected_df,
            )

    def _pieces(self, events_df: DataFrame) -> DataFrame:
        """Pre-aggregate events into partial sessions, one per customer and 30-minute period.

        Events in the same period always share a session. This limits skew: even a crawler produces
        at most 48 rows per day.
        """
        return (
            events_df.groupBy("customer_id", period_number("event_time", self.GAP))
            .agg(
                F.min("event_time").alias("session_start"),
                F.max("event_time").alias("session_end"),
                count("*").alias("events"),
                count_if(col("event_type") == VIEW).alias("views"),
                count_if(col("event_type") == PURCHASE).alias("purchases"),
            )
            .select(*self.table.columns)
        )

    def _joined_up(self, partial_sessions_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy(
            "session_start", "session_end"
        )
        prev_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions_df.withColumn(
                "after_gap", col("session_start") > shift_timestamp(prev_end, self.GAP)
            )
            .withColumn("visit", count_if("after_gap").over(window))
            .groupBy("customer_id", "visit")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *[F.sum(name).alias(name) for name in ("events", "views", "purchases")],
            )
        )


class _EventWindowJob(MergeJob):
    """Base class for jobs whose result for an event depends on the events within ``SPAN`` of it.

    Event time is bucketed into periods of length ``SPAN``. The job stores the relevant events,
    deduplicated, and recomputes only the periods in or adjacent to each batch.
    """

    SPAN: timedelta
    subject: tuple[str, ...]

    @abstractmethod
    def _verdicts(self, new_df: DataFrame, recent_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for the new events. ``recent_df`` includes those events."""

    def _merge(self, events_df: DataFrame, batch_id: int) -> None:
        new_df = events_df.distinct().withColumn(
            "period", period_number("event_time", self.SPAN)
        )
        state_table = self._table(
            "events", new_df.schema.toNullable().toDDL(), new_df.columns, "period"
        )
        with cached(new_df):
            state_table.commit(batch_id, new_df)
            (min_period,) = new_df.agg(F.min("period") - 1).first()
            scan_filter = (
                build_scan_filter(new_df, "customer_id") if batch_id > 0 else None
            )
            recent_df = state_table.read(batch_id + 1, scan_filter).filter(
                col("period") >= min_period
            )
            self.table.commit(batch_id, self._verdicts(new_df, recent_df))

    def _near(
        self, rows: DataFrame, new_df: DataFrame, steps: Sequence[int]
    ) -> DataFrame:
        """Keep rows at a period offset in ``steps`` from a new event with the same subject key."""
        periods = explode(array(*[col("period") + offset for offset in steps]))
        join_keys_df = new_df.select(*self.subject, periods.alias("period")).distinct()
        return lookup_join(rows, join_keys_df, join_keys_df.columns, "left_semi")


class PurchaseBursts(_EventWindowJob):
    """Emit an alert whenever a customer makes at least three purchases within ten minutes."""

    SPAN = timedelta(minutes=10)
    MIN_PURCHASES = 3

    subject = ("customer_id",)
    keys = ("customer_id", "alert_time")
    schema = "customer_id bigint, alert_time timestamp, purchases bigint, amount double"

    def _prepared(self, events_df: DataFrame) -> DataFrame:
        return filter_events_by_type(
            events_df, PURCHASE, "customer_id", "event_time"
        ).select(
            "customer_id",
            "event_time",
            finite_or_null(col("total_amount")).alias("amount"),
            row_digest().alias("digest"),
        )

    def _verdicts(self, new_df: DataFrame, recent_df: DataFrame) -> DataFrame:
        timestamp_totals_df = (
            self._near(recent_df, new_df, steps=(-1, 0, 1))
            .groupBy("customer_id", "event_time")
            .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
        )
        alerts_df = self._trailing_totals(timestamp_totals_df).filter(
            col("purchases") >= self.MIN_PURCHASES
        )
        return self._near(alerts_df, new_df, steps=(0, 1))

    def _trailing_totals(self, timestamp_totals_df: DataFrame) -> DataFrame:
        """Compute rolling ten-minute totals for each customer and timestamp.

        Each total is a prefix sum of the current period plus a suffix sum of the previous one.
        Every row is duplicated at its expiry time, one period later, so both sums can be computed
        within a single period and no task has to hold a customer's full history.
        """
        timestamps = array("event_time", shift_timestamp("event_time", self.SPAN))
        window = Window.partitionBy("customer_id", "period")
        is_copy = col("copy") == 1

        def rolling_sum(name: str) -> Column:
            prefix_sum = F.sum(when(~is_copy, col(name))).over(
                window.orderBy("alert_time")
            )
            suffix_sum = F.sum(when(is_copy, col(name))).over(
                window.orderBy(desc("alert_time"))
            )
            return zeroifnull(prefix_sum) + zeroifnull(suffix_sum)

        totals = {
            "purchases": rolling_sum("purchases"),
            "amount": round_to_cents(rolling_sum("amount")),
        }
        return (
            timestamp_totals_df.select(
                "*", posexplode(timestamps).alias("copy", "alert_time")
            )
            .withColumn("period", period_number("alert_time", self.SPAN))
            .withColumns(totals)
            .filter(~is_copy)
        )


class AbandonedCarts(_EventWindowJob):
    """Detect cart additions that are not followed by a purchase of the product within 24 hours.

    An addition is reported only once the maximum event time has passed the end of its 24-hour
    window. A late-arriving purchase retracts it.
    """

    SPAN = timedelta(hours=24)

    subject = ("customer_id", "product_id")
    keys = (*subject, "added_at")
    schema = "customer_id bigint, product_id bigint, added_at timestamp, quantity int, bought boolean"

    @property
    def _clock(self) -> UpsertTable:
        return self._table("clock", "latest_event timestamp", keys=["latest_event"])

    def _prepared(self, events_df: DataFrame) -> DataFrame:
        valid_df = events_df.dropna(subset="event_time")
        return valid_df.select(*self.subject, "event_time", "event_type", "quantity")

    def _merge(self, events_df: DataFrame, batch_id: int) -> None:
        cart_events_df = events_df.filter(col("event_type").isin(ADD_TO_CART, PURCHASE))
        super()._merge(cart_events_df.dropna(subset=self.subject), batch_id)
        # Advance the watermark last, so no addition is reported before its purchases are committed.
        self._clock.commit(
            batch_id, events_df.agg(F.max("event_time").alias("latest_event"))
        )

    def _verdicts(self, new_df: DataFrame, recent_df: DataFrame) -> DataFrame:
        additions_df = (
            self._near(
                filter_events_by_type(recent_df, ADD_TO_CART), new_df, steps=(-1, 0)
            )
            .groupBy(*self.subject, "event_time")
            .agg(F.max("quantity").alias("quantity"))
        )
        purchases_df = filter_events_by_type(recent_df, PURCHASE)
        flagged_df = flag_followed_within(
            additions_df, purchases_df, self.subject, "event_time", self.SPAN, "bought"
        )
        return flagged_df.withColumnRenamed("event_time", "added_at")

    def result(self) -> DataFrame:
        watermark = self._clock.read().agg(F.max("latest_event")).scalar()
        is_expired = shift_timestamp("added_at", self.SPAN) < watermark
        return self.table.read().filter(is_expired & ~col("bought")).drop("bought")
