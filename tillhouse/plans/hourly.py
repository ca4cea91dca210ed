"""The hourly pipeline: land the latest drop, load it, write reports and reconcile row counts."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from tillhouse.feeds import DEFAULT_LOAD_SOURCE, FEEDS
from tillhouse.functions.times import as_utc
from tillhouse.operators.star import DIM_AGENT, DIM_BRANCH, FACT_SALES
from tillhouse.plans.ingest import ingest_latest_drop
from tillhouse.plans.reports import write_daily_dump, write_marketing_reports
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import create_literal_df, run_concurrently
from tillhouse.sources.catalog import InsertStats

_RECONCILIATION_SCHEMA = "feed string, landed_rows bigint, invalid_rows bigint, repeated_rows bigint, stored_rows bigint"


def load_and_report(
    warehouse: Warehouse, slot_folder: str, report_folder: str, run_date: date
) -> dict[str, InsertStats]:
    """Load a slot, write the daily dump and marketing reports, and return insert stats per table.

    The slot and tables may come from another program, so this can take over an existing warehouse.
    """
    insert_stats = warehouse.load_slot(slot_folder)
    report_tasks = {
        "dump": lambda: write_daily_dump(warehouse, report_folder, run_date),
        "marketing": lambda: write_marketing_reports(
            warehouse, report_folder, run_date
        ),
    }
    run_concurrently(warehouse.spark, report_tasks)
    return insert_stats


def run_hourly(
    warehouse: Warehouse,
    drop_folder: str,
    landing_folder: str,
    report_folder: str,
    run_time: datetime,
    load_source: str = DEFAULT_LOAD_SOURCE,
) -> DataFrame:
    """Run the pipeline once and return a row count reconciliation for each feed.

    Each row counts as invalid, stored (one per key), or a duplicate of a stored key. Malformed
    lines count as invalid rows.

    Each stage starts only after the previous one succeeds, and is idempotent: it either overwrites
    its output or inserts only what is missing. After any failure, the whole run can be retried
    with the same run time.
    """
    spark = warehouse.spark
    slot = ingest_latest_drop(
        spark, drop_folder, landing_folder, run_time, FEEDS, load_source
    )
    insert_stats = load_and_report(
        warehouse, slot.folder, report_folder, as_utc(run_time).date()
    )
    stored_counts = {
        t.feed: insert_stats[t.name].offered
        for t in (DIM_BRANCH, DIM_AGENT, FACT_SALES)
    }
    reconciliation_rows = [
        (
            feed.name,
            total,
            invalid,
            total - invalid - stored_counts[feed],
            stored_counts[feed],
        )
        for feed, (total, invalid) in slot.receipts.items()
    ]
    return create_literal_df(spark, reconciliation_rows, _RECONCILIATION_SCHEMA)
