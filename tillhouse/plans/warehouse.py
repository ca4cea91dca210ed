"""Load landed feeds into the star schema.

Plain tables do not support multi-table transactions. Instead, loads only insert new keys and write
the fact table last. A partial load therefore never exposes a sale without its dimensions, and
retries are idempotent: they complete the load without inserting duplicates.

Externally created tables are used as is: without buckets or month partitions, with their existing
column types, and with either spelling of the customer columns.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.feeds import COLUMN_NAME_CORRECTIONS, FEEDS, Feed
from tillhouse.functions.money import DEFAULT_MULTIPLIERS, Multipliers
from tillhouse.functions.rows import row_digest
from tillhouse.functions.times import in_date_range, utc_month
from tillhouse.operators.conform import DEFAULT_DIALECT, TillDialect, conform
from tillhouse.operators.screening import ValidatedFeed
from tillhouse.operators.star import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALES,
    FACT_SALES,
    STAR_TABLES,
    StarTable,
    dimension,
    project_to_table,
    with_offer_and_price,
)
from tillhouse.plans.batches import filter_by_load_month, get_load_months
from tillhouse.plans.ingest import read_landed
from tillhouse.session import create_literal_df, run_concurrently
from tillhouse.sources.catalog import Database, InsertStats, TableLayout

logger = logging.getLogger(__name__)

# Both sales tables have one row per sale and share a layout. Bucketing avoids shuffling stored rows
# when joining the tables or checking for new keys, and month partitioning lets daily reports prune
# all other months.
SALE_TABLES = (FACT_SALES, DIM_SALES)
SALE_MONTH = "sale_month"
SALE_LAYOUT = TableLayout(bucket_by=FACT_SALES.key, partition_by=SALE_MONTH)
# These dimensions grow with the business, so they are also bucketed to speed up new-key checks.
GROWING_DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER)

Batch = Mapping[Feed, ValidatedFeed]


class Warehouse:
    """The star schema and its quarantine tables in one catalog database."""

    def __init__(
        self,
        database: Database,
        multipliers: Multipliers = DEFAULT_MULTIPLIERS,
        dialect: TillDialect = DEFAULT_DIALECT,
    ):
        self.spark = database.spark
        self.database = database
        self.multipliers = multipliers
        self.dialect = dialect

    def read(self, table: StarTable) -> DataFrame:
        df = self.database.read(table.name)
        return df.withColumnsRenamed(COLUMN_NAME_CORRECTIONS).select(*table.columns)

    def read_latest(self, table: StarTable) -> DataFrame:
        """Refresh and read a table to include rows loaded by other jobs since the last read."""
        self.database.refresh(table.name)
        return self.read(table)

    def sales(self, day: date | None = None) -> DataFrame:
        """Join ``dim_sales`` with the fact table, optionally filtering to a single UTC day."""
        details_df = self.database.read(DIM_SALES.name)
        fact_df = self.database.read(FACT_SALES.name)
        if day is not None:
            details_df = _prune_to_month(details_df, day).filter(
                in_date_range("transaction_date", day, day)
            )
            # Facts have no date, so skip files by ID range: IDs are sorted and increase over time.
            id_range = details_df.agg(
                F.min(FACT_SALES.key), F.max(FACT_SALES.key)
            ).first()
            fact_df = _prune_to_month(fact_df, day).filter(
                col(FACT_SALES.key).between(*id_range)
            )
        return details_df.drop(SALE_MONTH).join(
            fact_df.drop(SALE_MONTH), FACT_SALES.key
        )

    def rejects(self, feed: Feed) -> DataFrame:
        """Return all of the feed's quarantined rows with their rejection reasons."""
        return self.database.read(_quarantine_table_name(feed)).drop("row_digest")

    def load_slot(self, slot_folder: str) -> dict[str, InsertStats]:
        """Load the three CSV feeds of a landing slot."""
        read_actions = {
            feed: partial(read_landed, self.spark, feed, slot_folder) for feed in FEEDS
        }
        return self.load(run_concurrently(self.spark, read_actions))

    def load(self, feed_dfs: Mapping[Feed, DataFrame]) -> dict[str, InsertStats]:
        """Load landed feeds with string or typed columns and return insert statistics per table."""
        return self.load_batch(self.screen(feed_dfs))

    def screen(
        self, feed_dfs: Mapping[Feed, DataFrame], delivery: Sequence[str] = ()
    ) -> Batch:
        """Conform and validate feeds, as a single load or as one load per ``delivery`` value."""

        def validate_feed(feed: Feed) -> ValidatedFeed:
            return ValidatedFeed(
                feed, conform(feed, feed_dfs[feed], self.dialect), delivery
            )

        return run_concurrently(
            self.spark, {feed: partial(validate_feed, feed) for feed in feed_dfs}
        )

    def unseen_sales(self, batch: Batch) -> DataFrame:
        """Return the batch's sales not yet in the fact table, with their offer and paid price."""
        validated = batch[FACT_SALES.feed]
        sales_df = with_offer_and_price(validated.accepted, self.multipliers)
        return self.database.unseen(
            FACT_SALES.name, sales_df, [FACT_SALES.key], validated.key_range
        )

    def load_batch(self, batch: Batch) -> dict[str, InsertStats]:
        """Store a batch's accepted rows and quarantine its rejected rows."""
        quarantine_actions = {
            feed.name: partial(self.quarantine, batch[feed]) for feed in batch
        }
        return run_concurrently(
            self.spark, {"star": partial(self.store, batch)} | quarantine_actions
        )["star"]

    def store(
        self, batch: Batch, tables: Sequence[StarTable] = STAR_TABLES
    ) -> dict[str, InsertStats]:
        """Insert rows with new keys into each of ``tables`` whose source feed is in the batch."""
        write_actions = {
            table.name: partial(self._store_table, table, batch[table.feed])
            for table in tables
            if table.feed in batch
        }
        write_fact = write_actions.pop(FACT_SALES.name, None)
        insert_stats = run_concurrently(self.spark, write_actions)
        if write_fact:
            insert_stats[FACT_SALES.name] = write_fact()
        return insert_stats

    def quarantine(self, validated: ValidatedFeed) -> None:
        """Quarantine a feed's rejected rows idempotently and log a warning for missing keys."""
        feed = validated.feed
        if missing_key_count := validated.keyless_rows:
            logger.warning(
                "%s has %d rows without a %s", feed.name, missing_key_count, feed.key
            )
        rejected_df = validated.rejected().withColumn("row_digest", row_digest())
        self.database.append_unseen(
            _quarantine_table_name(feed),
            rejected_df,
            ["row_digest"],
            within=validated.load_range,
        )

    def _store_table(self, table: StarTable, validated: ValidatedFeed) -> InsertStats:
        if table not in SALE_TABLES:
            aligned_df = self._as_stored(
                table, dimension(table, validated.winners, validated.arrival)
            )
            layout = TableLayout(
                bucket_by=table.key if table in GROWING_DIMENSIONS else None
            )
            return self.database.append_unseen(
                table.name, aligned_df, [table.key], layout
            )
        sales_df = with_offer_and_price(validated.accepted, self.multipliers)
        sales_df = sales_df.withColumn(SALE_MONTH, utc_month("transaction_date"))
        aligned_df = self._as_stored(
            table, project_to_table(table, sales_df, SALE_MONTH)
        )
        return self.database.append_unseen(
            table.name,
            aligned_df,
            [table.key],
            SALE_LAYOUT,
            validated.key_range,
            validated.winner_count,
        )

    def _as_stored(self, table: StarTable, rows: DataFrame) -> DataFrame:
        """Match an existing table's column names, dropping the month column if it has none."""
        if not self.database.has(table.name):
            return rows
        target_cols = self.database.read(table.name).columns
        rename_map = {
            corrected: legacy
            for legacy, corrected in COLUMN_NAME_CORRECTIONS.items()
            if legacy in target_cols
        }
        return rows.withColumnsRenamed(rename_map).drop(
            *{SALE_MONTH}.difference(target_cols)
        )


def _prune_to_month(df: DataFrame, day: date) -> DataFrame:
    in_month = col(SALE_MONTH) == day.replace(day=1)
    return df.filter(in_month) if SALE_MONTH in df.columns else df


def _quarantine_table_name(feed: Feed) -> str:
    return f"rejected_{feed.name}"


def load_monthly_batches(
    warehouse: Warehouse, feed_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Load historical typed feeds in batches by calendar month of load, oldest first.

    Returns one row per month and table with the candidate key count (``offered``), the inserted
    row count (``inserted``), and the table's row count after the load (``stored``).
    """
    database = warehouse.database
    row_counts = {
        t.name: warehouse.read(t).count() if database.has(t.name) else 0
        for t in STAR_TABLES
    }

    def validate_month(month: date) -> Batch:
        return warehouse.screen(
            {feed: filter_by_load_month(df, month) for feed, df in feed_dfs.items()}
        )

    validation_actions = {
        month: partial(validate_month, month)
        for month in get_load_months(*feed_dfs.values())
    }
    report_rows = []
    for month, batch in run_concurrently(warehouse.spark, validation_actions).items():
        for table_name, stats in warehouse.load_batch(batch).items():
            row_counts[table_name] += stats.inserted
            report_rows.append((month, table_name, *stats, row_counts[table_name]))
    schema = "load_month date, table_name string, offered bigint, inserted bigint, stored bigint"
    return create_literal_df(warehouse.spark, report_rows, schema)
