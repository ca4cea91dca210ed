"""Backfill all pending drops, since the hourly pipeline only processes the latest one."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, when

from tillhouse.feeds import DEFAULT_LOAD_SOURCE, TRANSACTIONS
from tillhouse.functions.slots import slot_for_run
from tillhouse.operators.screening import is_loadable
from tillhouse.plans.ingest import land_feed, read_landed
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import create_literal_df, run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.drops import Drop, list_drops

STARTED = "backfills_started"
FINISHED = "backfills_finished"
LEDGER = "backfilled_deliveries"
_KEY = TRANSACTIONS.key


def _read_progress(database: Database, table: str) -> dict[int, datetime]:
    """Read a progress table as a mapping from drop number to run time."""
    rows = database.read(table).collect() if database.has(table) else []
    return {drop_no: datetime.fromisoformat(run_time) for drop_no, run_time in rows}


def _record_progress(
    database: Database, table: str, run_times: dict[Drop, datetime]
) -> None:
    rows = [(drop.number, run_time.isoformat()) for drop, run_time in run_times.items()]
    progress_df = create_literal_df(
        database.spark, rows, "drop_no bigint, run_time string"
    )
    database.append_unseen(table, progress_df, ["drop_no"])


def _load(warehouse: Warehouse, slots: list[str]) -> None:
    """Record each drop's deliveries and which sales are new in the ledger, then load the batch."""
    drop_no = regexp_extract("_metadata.file_path", r"/drop([0-9]+)/[^/]+/[^/]+\z", 1)
    landed_df = read_landed(warehouse.spark, TRANSACTIONS, *slots)
    with_drop_no_df = landed_df.withColumn("drop_no", drop_no.cast("bigint"))
    batch = warehouse.screen({TRANSACTIONS: with_drop_no_df}, delivery=["drop_no"])

    ledger_keys = [_KEY, "drop_no"]
    valid_df = batch[TRANSACTIONS].conformed.filter(is_loadable(TRANSACTIONS))
    new_sales_df = warehouse.unseen_sales(batch).select(
        *ledger_keys, lit(True).alias("added")
    )
    ledger_df = (
        valid_df.groupBy(*ledger_keys).count().join(new_sales_df, ledger_keys, "left")
    )
    warehouse.database.append_unseen(LEDGER, ledger_df, ledger_keys)
    warehouse.load_batch(batch)


def backfill_drops(
    warehouse: Warehouse,
    drop_folder: str,
    landing_folder: str,
    run_time: datetime,
    load_source: str = DEFAULT_LOAD_SOURCE,
) -> DataFrame:
    """Land each pending drop's transactions in a separate slot and load them in order.

    The result is the same as loading the drops one by one, but the warehouse is checked for
    existing keys only once. Reruns are idempotent: finished drops are skipped, and a drop whose
    backfill was interrupted reuses the run time of that attempt.

    Returns the sales inserted by backfills, each with the first drop that delivered it and its
    delivery count.
    """
    spark = warehouse.spark
    database = warehouse.database
    started = _read_progress(database, STARTED)
    finished = _read_progress(database, FINISHED)
    pending = {
        drop: started.get(drop.number, run_time)
        for drop in list_drops(spark, drop_folder)
        if drop.number not in finished
    }
    if pending:
        tasks = {}
        for drop, time in pending.items():
            slot = f"{landing_folder}/{slot_for_run(time)}/drop{drop.number}"
            paths = drop.feed_paths(TRANSACTIONS)
            tasks[slot] = partial(
                land_feed, spark, TRANSACTIONS, paths, slot, time, load_source
            )
        _record_progress(database, STARTED, pending)
        _load(warehouse, list(run_concurrently(spark, tasks)))
        _record_progress(database, FINISHED, pending)
    if not database.has(LEDGER):
        return create_literal_df(
            spark, [], f"{_KEY} bigint, drop_no bigint, deliveries bigint"
        )
    return (
        database.read(LEDGER)
        .groupBy(_KEY)
        .agg(
            F.min(when(col("added"), col("drop_no"))).alias("drop_no"),
            F.sum("count").alias("deliveries"),
        )
        .dropna(subset="drop_no")
    )
