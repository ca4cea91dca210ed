"""Upsert tables in which later loads take precedence, alongside the insert-only star schema.

Each merge aggregates a batch of typed transactions into updates, combines them with the existing
rows for the same keys, and commits only those rows. Merges are idempotent and atomic: repeating a
batch has no further effect, and a failed merge leaves the table unchanged.
"""

from abc import ABC, abstractmethod
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    equal_null,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tillhouse.feeds import COLUMN_NAME_CORRECTIONS, TRANSACTIONS
from tillhouse.operators.joins import ScanFilter, build_scan_filter
from tillhouse.operators.keys import first_per_key
from tillhouse.plans.batches import filter_by_load_month, get_load_months
from tillhouse.session import run_concurrently
from tillhouse.sources.upserts import UpsertTable
from tillhouse.workspace import checkpoint


class MergedTable(ABC):
    """Base class for tables upserted from batches of complete loads. The first key is the entity ID."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(spark, folder, self.schema, self.keys)
        self.id = self.keys[0]

    @abstractmethod
    def _news(self, transactions_df: DataFrame) -> DataFrame:
        """Aggregate a batch into updates for each ID, independently of the existing rows."""

    @abstractmethod
    def _changes(self, updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for the IDs in ``updates_df``."""

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, *batches: DataFrame) -> Self:
        """Merge batches in the given order, with one commit per batch."""
        tasks = {
            index: partial(self._reduced, batch_df)
            for index, batch_df in enumerate(batches)
        }
        for updates_df, scan_filter in run_concurrently(
            self.table.spark, tasks
        ).values():
            batch_no = self.table.batch_count()
            existing_df = self.table.read(batch_no, scan_filter)
            self.table.commit(batch_no, self._changes(updates_df, existing_df))
        return self

    def merge_month_by_month(self, transactions_df: DataFrame) -> Self:
        months = get_load_months(transactions_df)
        return self.merge(
            *[filter_by_load_month(transactions_df, month) for month in months]
        )

    def _reduced(self, transactions_df: DataFrame) -> tuple[DataFrame, ScanFilter]:
        updates_df = checkpoint(self._news(transactions_df.dropna(subset=self.id)))
        return updates_df, build_scan_filter(updates_df, self.id)

    def _beside_stored(
        self, updates_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        """Left join each update to its existing row as a ``stored`` struct, null for new IDs."""
        return updates_df.join(
            existing_df.select(self.id, struct("*").alias("stored")), self.id, "left"
        )


class LatestCustomers(MergedTable):
    """Each customer's latest names and email (SCD Type 1). Nulls never overwrite existing values."""

    _ATTRIBUTES = ("customer_fname", "customer_lname", "customer_email")
    # Store each value with its load and transaction dates so batches can be merged in any order.
    _SIGHTING = "struct<load_date: date, transaction_date: timestamp, value: string>"

    keys = ("customer_id",)
    schema = (
        f"customer_id bigint, customer_fname {_SIGHTING}, customer_lname {_SIGHTING}, "
        f"customer_email {_SIGHTING}, first_load date, last_load date"
    )

    def _news(self, transactions_df: DataFrame) -> DataFrame:
        def get_latest_non_null(name: str) -> Column:
            timestamped_value = struct(
                "load_date", "transaction_date", col(name).alias("value")
            )
            return F.max(when(isnotnull(name), timestamped_value)).alias(name)

        return (
            transactions_df.withColumnsRenamed(COLUMN_NAME_CORRECTIONS)
            .groupBy("customer_id")
            .agg(
                *map(get_latest_non_null, self._ATTRIBUTES),
                F.min("load_date").alias("first_load"),
                F.max("load_date").alias("last_load"),
            )
        )

    def _changes(self, updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return self._beside_stored(updates_df, existing_df).select(
            "customer_id",
            *[
                greatest(name, f"stored.{name}").alias(name)
                for name in self._ATTRIBUTES
            ],
            least("first_load", "stored.first_load").alias("first_load"),
            greatest("last_load", "stored.last_load").alias("last_load"),
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumns({name: col(name)["value"] for name in self._ATTRIBUTES})
        )


class CorrectedSales(MergedTable):
    """The latest version of each transaction, flagged if its units or price differ from the first."""

    _DELIVERY = "struct<load_date: date, product_id: bigint, units: int, unit_price: decimal(18,2)>"

    keys = ("transaction_id",)
    schema = f"transaction_id bigint, earliest {_DELIVERY}, latest {_DELIVERY}, load_dates array<date>"

    def _news(self, transactions_df: DataFrame) -> DataFrame:
        order_by = TRANSACTIONS.columns[: TRANSACTIONS.columns.index("unit_price") + 1]
        deduped_df = first_per_key(
            transactions_df, ["transaction_id", "load_date"], order_by
        )
        delivery = struct("load_date", "product_id", "units", "unit_price")
        return deduped_df.groupBy("transaction_id").agg(
            F.min(delivery).alias("earliest"),
            F.max(delivery).alias("latest"),
            collect_list("load_date").alias("load_dates"),
        )

    def _changes(self, updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        all_dates = coalesce(
            array_union("load_dates", "stored.load_dates"), "load_dates"
        )
        return self._beside_stored(updates_df, existing_df).select(
            "transaction_id",
            least("earliest", "stored.earliest").alias("earliest"),
            greatest("latest", "stored.latest").alias("latest"),
            all_dates.alias("load_dates"),
        )

    def read(self) -> DataFrame:
        same_units = equal_null("earliest.units", "latest.units")
        same_price = equal_null("earliest.unit_price", "latest.unit_price")
        return self.table.read().select(
            "transaction_id",
            "latest.product_id",
            "latest.units",
            "latest.unit_price",
            "latest.load_date",
            size("load_dates").cast("bigint").alias("deliveries"),
            (~(same_units & same_price)).alias("corrected"),
        )


class ProductHistory(MergedTable):
    """SCD Type 2 history of each product's name and category, with validity based on load dates.

    The most frequent name and category pair per load date is used, so an occasional typo does not
    create a version. Loads must be merged oldest first; those before the current version are ignored.
    """

    _STATE = ("product_name", "product_category")

    keys = ("product_id", "version")
    schema = (
        "product_id bigint, version int, product_name string, product_category string, "
        "valid_from date, valid_to date, is_current boolean"
    )

    def _news(self, transactions_df: DataFrame) -> DataFrame:
        group_keys = ["product_id", "load_date"]
        state_counts_df = transactions_df.groupBy(*group_keys, *self._STATE).count()
        most_frequent_df = first_per_key(
            state_counts_df, group_keys, [desc("count"), *self._STATE]
        )
        return most_frequent_df.drop("count").withColumnRenamed(
            "load_date", "valid_from"
        )

    def _changes(self, updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        # Each window partition has at most one row per load date, plus the current version.
        product_window = Window.partitionBy("product_id")
        history_window = product_window.orderBy("valid_from", asc_nulls_last("version"))
        state = struct(*self._STATE)
        current_valid_from = F.max(when(col("is_current"), col("valid_from"))).over(
            product_window
        )
        versions_df = (
            updates_df.unionByName(
                existing_df.filter("is_current"), allowMissingColumns=True
            )
            .withColumn("_current_from", current_valid_from)
            .filter(col("valid_from") >= coalesce("_current_from", "valid_from"))
            .withColumn("_previous", lag(state).over(history_window))
            .filter(~equal_null("_previous", state))
        )
        first_version = coalesce(first("version").over(history_window), lit(1))
        history_df = versions_df.withColumns(
            {
                "_is_new": isnull("version"),
                "version": first_version + row_number().over(history_window) - 1,
                "valid_to": lead("valid_from").over(history_window),
            }
        ).withColumn("is_current", isnull("valid_to"))
        return history_df.filter("_is_new OR NOT is_current")
