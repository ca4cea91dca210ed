"""Anomaly scoring of streaming purchases. It is unsupervised, as events have no fraud labels."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    max_by,
    nullif,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import finite_or_null
from tillhouse.functions.times import HOUR, period_number
from tillhouse.operators.events import decode_purchase_events
from tillhouse.operators.joins import lookup_join, build_scan_filter
from tillhouse.operators.ordered import with_preceding_aggregates
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.upserts import UpsertTable
from tillhouse.streaming.jobs import BatchAppendJob

# High amount, high amount for this customer, short time since their last purchase, high quantity.
SIGNALS = ("amount", "overspend", "haste", "bulk")
# Maps column name to (signal, power) for each signal's count, sum and sum of squares.
_MOMENTS = {
    f"{signal}_{power}": (signal, power) for signal in SIGNALS for power in range(3)
}


class FraudScores(BatchAppendJob):
    """Assigns each purchase a ``score`` from 0 to 1, its strongest signal, and an ``alert`` flag.

    The score increases with the signals' positive z-scores. It uses only data available before the
    purchase arrived, so later purchases never change it, and a spike in fraud cannot contaminate
    its own baseline.

    The job maintains two state tables. ``habits`` tracks each customer's mean amount and last
    purchase time, updated with every purchase. ``model`` provides each signal's mean and variance
    across all customers over the ``MEMORY_HOURS`` before the current hour, so it adapts to price
    changes and seasonality. On a cold start, a signal contributes 0 until that lookback window
    contains ``MIN_HISTORY`` observations of it.
    """

    MEMORY_HOURS = 14 * 24
    MIN_HISTORY = 20
    ALERT_SCORE = 0.999
    # Standard deviation floor, so noise in a low-variance signal does not trigger alerts.
    MIN_DEVIATION = 0.1

    keys = ("partition_id", "message_offset")
    schema = (
        "partition_id bigint, message_offset bigint, customer_id bigint, broker_time timestamp, "
        "total_amount double, score double, strongest_signal string, alert boolean"
    )

    @property
    def habits(self) -> UpsertTable:
        schema = "customer_id bigint, amounts bigint, amount_sum double, last_purchase timestamp"
        return UpsertTable(
            self.spark, f"{self.folder}/_habits", schema, ["customer_id"]
        )

    @property
    def model(self) -> UpsertTable:
        """The table of signal moments, with one row per arrival hour."""
        schema = ", ".join(["hour bigint", *(f"{name} double" for name in _MOMENTS)])
        return UpsertTable(self.spark, f"{self.folder}/_model", schema, ["hour"])

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return self._prepared(messages).writeStream.foreachBatch(self._append)

    def _prepared(self, messages: DataFrame) -> DataFrame:
        log_amount = log1p(F.abs(finite_or_null(col("total_amount"))))
        return decode_purchase_events(messages).select(
            *self.keys,
            "customer_id",
            "broker_time",
            "total_amount",
            period_number("broker_time", HOUR).alias("hour"),
            log_amount.alias("amount"),
            log_amount.isNotNull().cast("int").alias("has_amount"),
            log1p(F.abs(col("quantity").cast("double"))).alias("bulk"),
        )

    def _append(self, purchases: DataFrame, batch_id: int) -> None:
        with cached(purchases):
            features = _with_customer_behavior_features(
                self._with_habits(purchases, batch_id)
            )
        with cached(features):
            self.model.commit(batch_id, self._updated_hours(features, batch_id))
            scores = self._scored(features, self.model.read(batch_id + 1))
            commits = {
                "scores": partial(self._store, scores, batch_id),
                "habits": partial(
                    self.habits.commit, batch_id, self._final_habits(features)
                ),
            }
            run_concurrently(self.spark, commits)

    def _with_habits(self, purchases: DataFrame, batch_id: int) -> DataFrame:
        """Add the customer's running statistics as of just before each purchase."""
        with_batch_stats = with_preceding_aggregates(
            purchases,
            ["customer_id"],
            ["broker_time", *self.keys],
            sums={"new_amounts": "has_amount", "new_sum": "amount"},
            maxima={"new_last": "broker_time"},
        )
        stored_stats = self.habits.read(
            batch_id, build_scan_filter(purchases, "customer_id")
        )
        return lookup_join(
            with_batch_stats, stored_stats, ["customer_id"], "left"
        ).withColumns(
            {
                "amounts": zeroifnull("amounts") + col("new_amounts"),
                "amount_sum": zeroifnull("amount_sum") + col("new_sum"),
                "last_purchase": greatest("last_purchase", "new_last"),
            }
        )

    def _final_habits(self, features: DataFrame) -> DataFrame:
        updated_stats = struct(
            (col("amounts") + col("has_amount")).alias("amounts"),
            (col("amount_sum") + zeroifnull("amount")).alias("amount_sum"),
            greatest("last_purchase", "broker_time").alias("last_purchase"),
        )
        return (
            features.dropna(subset="customer_id")
            .groupBy("customer_id")
            .agg(
                max_by(updated_stats, struct("broker_time", *self.keys)).alias("habits")
            )
            .select("customer_id", "habits.*")
        )

    def _updated_hours(self, features: DataFrame, batch_id: int) -> DataFrame:
        moment_columns = [
            F.pow(*moment).alias(name) for name, moment in _MOMENTS.items()
        ]
        batch_moments = features.select(
            "hour", *moment_columns, lit(True).alias("changed")
        )
        return (
            batch_moments.unionByName(
                self.model.read(batch_id), allowMissingColumns=True
            )
            .groupBy("hour")
            .agg(
                F.max("changed").alias("changed"),
                *[F.sum(name).alias(name) for name in _MOMENTS],
            )
            .filter("changed")
        )

    def _scored(self, features: DataFrame, hourly_moments: DataFrame) -> DataFrame:
        lookback = (
            Window.partitionBy(lit(0))
            .orderBy("hour")
            .rangeBetween(-self.MEMORY_HOURS, -1)
        )
        baseline = hourly_moments.withColumns(
            {name: F.sum(name).over(lookback) for name in _MOMENTS}
        )
        squared_distance = sum(col(signal) ** 2 for signal in SIGNALS)
        max_z_score = nullif(greatest(*SIGNALS), lit(0.0))
        strongest_signal = coalesce(
            *[when(col(signal) == max_z_score, signal) for signal in SIGNALS]
        )
        # Safe to broadcast: the model has only one row per hour.
        return (
            features.join(broadcast(baseline), "hour", "left")
            .withColumns({signal: self._excess(signal) for signal in SIGNALS})
            .withColumns(
                {
                    "score": 1 - exp(-squared_distance / 2),
                    "strongest_signal": strongest_signal,
                }
            )
            .withColumn("alert", col("score") >= self.ALERT_SCORE)
        )

    def _excess(self, signal: str) -> Column:
        """Return the signal's z-score, or 0 if it is negative, null or lacks enough history."""
        count = when(col(f"{signal}_0") >= self.MIN_HISTORY, col(f"{signal}_0"))
        mean = col(f"{signal}_1") / count
        variance = greatest(
            col(f"{signal}_2") / count - mean**2, lit(self.MIN_DEVIATION**2)
        )
        return greatest((col(signal) - mean) / sqrt(variance), lit(0.0))


def _with_customer_behavior_features(purchases: DataFrame) -> DataFrame:
    """Add features comparing each purchase with its customer's history; null if anonymous."""
    prior_count = col("amounts")
    # The square root factor corrects for the uncertainty of a mean over few purchases.
    overspend = (col("amount") - try_divide("amount_sum", prior_count)) * sqrt(
        prior_count / (prior_count + 1)
    )
    recency = -log1p(F.abs(unix_seconds("broker_time") - unix_seconds("last_purchase")))
    has_customer_id = isnotnull("customer_id")
    return purchases.withColumns(
        {
            "overspend": when(has_customer_id, overspend),
            "haste": when(has_customer_id, recency),
        }
    )
