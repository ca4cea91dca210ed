"""Command-line entry point for schedulers, with one subcommand per job."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import SparkSession

from tillhouse.analytics import queries as analytics_queries
from tillhouse.feeds import DEFAULT_LOAD_SOURCE, FEEDS, TRANSACTIONS
from tillhouse.functions.money import DEFAULT_MULTIPLIERS, OfferRule
from tillhouse.functions.times import as_utc
from tillhouse.models import queries as model_queries
from tillhouse.operators.conform import TillDialect
from tillhouse.operators.events import decode_events
from tillhouse.plans import queries as batch_queries
from tillhouse.plans.backfill import backfill_drops
from tillhouse.plans.hourly import load_and_report, run_hourly
from tillhouse.plans.ingest import ingest_latest_drop, stream_landed
from tillhouse.plans.replay import replay_landing_zone
from tillhouse.plans.reports import write_daily_dump, write_marketing_reports
from tillhouse.plans.upkeep import (
    compact_sales,
    audit_join_cardinality,
    audit_key_integrity,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session
from tillhouse.sources.catalog import Database
from tillhouse.sources.topics import FolderTopic, KafkaTopic, Topic
from tillhouse.streaming import behaviour, dashboards, event_log
from tillhouse.streaming import queries as streaming_queries
from tillhouse.streaming.enrichment import EnrichedPurchases
from tillhouse.streaming.fraud import FraudScores
from tillhouse.streaming.sales_load import SalesLoader

MESSAGE_JOBS = {
    "event-log": event_log.EventLog,
    "dead-letters": event_log.DeadLetters,
    "unique-events": event_log.UniqueEvents,
    "hourly-totals": dashboards.HourlyTotals,
    "delays": dashboards.DelayMonitor,
    "fraud-scores": FraudScores,
}
EVENT_JOBS = {
    "trending": dashboards.TrendingProducts,
    "profiles": dashboards.CustomerProfiles,
    "visitors": dashboards.ActiveVisitors,
    "sessions": behaviour.Sessions,
    "bursts": behaviour.PurchaseBursts,
    "abandoned-carts": behaviour.AbandonedCarts,
}


def discover_queries(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public query functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    batch_queries, analytics_queries, streaming_queries, model_queries
)

_ARGUMENTS = {
    "job": {"choices": [*MESSAGE_JOBS, *EVENT_JOBS]},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "dataset folder with one Parquet table per source",
    },
    "--drops": {"required": True, "help": "folder of numbered raw drops"},
    "--landing": {"required": True, "help": "root folder of the hourly landing slots"},
    "--slot": {"required": True, "help": "folder of one landing slot"},
    "--output": {"required": True, "help": "folder to write to"},
    "--events": {"required": True, "help": "Parquet table of shop events"},
    "--feed": {"choices": [feed.name for feed in FEEDS], "help": "default: all three"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC date or time; default: now",
    },
    "--load-source": {
        "default": DEFAULT_LOAD_SOURCE,
        "help": "lineage stamp of the sender",
    },
    "--first-day": {"type": date.fromisoformat, "required": True},
    "--last-day": {"type": date.fromisoformat, "required": True},
    "--database": {"required": True, "help": "catalog database of the warehouse"},
    "--location": {"help": "where a new database keeps its files"},
    "--buckets": {
        "type": int,
        "help": "buckets of new sale tables; required on a cluster",
    },
    "--max-files-per-bucket": {
        "type": int,
        "default": 24,
        "help": "per month; default: 24",
    },
    "--offer-rule": {
        "type": OfferRule,
        "choices": list(OfferRule),
        "default": OfferRule.TRUE,
    },
    "--multipliers": {
        "type": json.loads,
        "default": DEFAULT_MULTIPLIERS,
        "help": '{"1": 0.85}',
    },
    "--topic": {
        "required": True,
        "help": "Kafka topic, or a folder if no servers are given",
    },
    "--servers": {"help": "Kafka bootstrap servers"},
    "--broker-options": {
        "type": Path,
        "help": "JSON file of connector options and credentials",
    },
    "--checkpoint": {"help": "default: inside the output folder"},
    "--once": {"action": "store_true", "help": "stop after what has arrived so far"},
}
_LANDING_ARGS = ("--drops", "--landing", "--run-time", "--load-source")
_WAREHOUSE_ARGS = (
    "--database",
    "--location",
    "--buckets",
    "--offer-rule",
    "--multipliers",
)
_TOPIC_ARGS = ("--topic", "--servers", "--broker-options")
_STREAM_ARGS = ("--output", "--checkpoint", "--once")


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    database = Database(spark, args.database, args.location, args.buckets)
    return Warehouse(database, args.multipliers, TillDialect(args.offer_rule))


def _build_topic(args: Namespace) -> Topic:
    if not args.servers:
        return FolderTopic(args.topic)
    options = json.loads(args.broker_options.read_text()) if args.broker_options else {}
    return KafkaTopic(args.servers, args.topic, options)


def _resolve_run_time(args: Namespace) -> datetime:
    return as_utc(args.run_time or datetime.now(UTC))


def _landing_options(args: Namespace) -> dict:
    return {
        "drop_folder": args.drops,
        "landing_folder": args.landing,
        "run_time": _resolve_run_time(args),
        "load_source": args.load_source,
    }


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the latest raw drop into the hourly landing slot."""
    feeds = [feed for feed in FEEDS if args.feed in (None, feed.name)]
    print(ingest_latest_drop(spark, feeds=feeds, **_landing_options(args)).folder)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a landing slot into the star schema."""
    for table, stats in _build_warehouse(spark, args).load_slot(args.slot).items():
        print(f"{table}: {stats.inserted} of {stats.offered} keys were new")


def daily_dump(spark: SparkSession, args: Namespace) -> None:
    """Write the previous day's revenue by agent and product."""
    write_daily_dump(
        _build_warehouse(spark, args), args.output, _resolve_run_time(args).date()
    )


def marketing(spark: SparkSession, args: Namespace) -> None:
    """Write the four marketing reports."""
    write_marketing_reports(
        _build_warehouse(spark, args), args.output, _resolve_run_time(args).date()
    )


def hourly(spark: SparkSession, args: Namespace) -> None:
    """Ingest, load and report in one run."""
    run_hourly(
        _build_warehouse(spark, args),
        report_folder=args.output,
        **_landing_options(args),
    ).show()


def take_over(spark: SparkSession, args: Namespace) -> None:
    """Load a slot into existing tables (either may be created externally) and write reports."""
    load_and_report(
        _build_warehouse(spark, args),
        args.slot,
        args.output,
        _resolve_run_time(args).date(),
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a lost warehouse from the landing zone's transaction files."""
    slot_stats_df = replay_landing_zone(_build_warehouse(spark, args), args.landing)
    for row in slot_stats_df.orderBy("slot").collect():
        print(row.asDict())


def audit(spark: SparkSession, args: Namespace) -> None:
    """Compare table and join row counts to show where sales are dropped or duplicated."""
    audit_join_cardinality(_build_warehouse(spark, args)).show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Ingest and load transactions from all pending drops."""
    backfilled_df = backfill_drops(
        _build_warehouse(spark, args), **_landing_options(args)
    )
    print(f"{backfilled_df.count()} sales come from backfilled drops")


def upkeep(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the warehouse and check key integrity."""
    warehouse = _build_warehouse(spark, args)
    for table, month in compact_sales(warehouse, args.max_files_per_bucket):
        print(f"{table}: merged the files of {month or 'undated sales'}")
    audit_key_integrity(warehouse).show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming jobs on the event topic."""
    messages_df = _build_topic(args).stream(spark)
    job = (MESSAGE_JOBS | EVENT_JOBS)[args.job](spark, args.output, args.checkpoint)
    source_df = decode_events(messages_df) if args.job in EVENT_JOBS else messages_df
    job.start(source_df, continuous=not args.once).awaitTermination()


def stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Stream landed transactions into the warehouse and maintain daily revenue per branch."""
    job = SalesLoader(_build_warehouse(spark, args), args.output, args.checkpoint)
    landed_df = stream_landed(spark, TRANSACTIONS, args.landing)
    job.start(landed_df, continuous=not args.once).awaitTermination()


def stream_purchases(spark: SparkSession, args: Namespace) -> None:
    """Enrich streaming purchase events with product details from the warehouse."""
    read_dimension = _build_warehouse(spark, args).read_latest
    job = EnrichedPurchases(
        spark, args.output, args.checkpoint, read_dimension=read_dimension
    )
    job.start(
        _build_topic(args).stream(spark), continuous=not args.once
    ).awaitTermination()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of shop events to the event topic."""
    event_log.publish_events(spark.read.parquet(args.events), _build_topic(args))


def rebuild_log(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a date range of the daily event log from the topic, removing duplicates."""
    messages_df = _build_topic(args).read(spark)
    event_log.rebuild_log_days(messages_df, args.output, args.first_day, args.last_day)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset directory and write the result as Parquet."""
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


_COMMANDS = {
    ingest: (*_LANDING_ARGS, "--feed"),
    load: ("--slot", *_WAREHOUSE_ARGS),
    daily_dump: ("--output", "--run-time", *_WAREHOUSE_ARGS),
    marketing: ("--output", "--run-time", *_WAREHOUSE_ARGS),
    hourly: (*_LANDING_ARGS, "--output", *_WAREHOUSE_ARGS),
    take_over: ("--slot", "--output", "--run-time", *_WAREHOUSE_ARGS),
    replay: ("--landing", *_WAREHOUSE_ARGS),
    audit: _WAREHOUSE_ARGS,
    backfill: (*_LANDING_ARGS, *_WAREHOUSE_ARGS),
    upkeep: ("--max-files-per-bucket", *_WAREHOUSE_ARGS),
    stream: ("job", *_TOPIC_ARGS, *_STREAM_ARGS),
    stream_sales: ("--landing", *_STREAM_ARGS, *_WAREHOUSE_ARGS),
    stream_purchases: (*_TOPIC_ARGS, *_STREAM_ARGS, *_WAREHOUSE_ARGS),
    publish: ("--events", *_TOPIC_ARGS),
    rebuild_log: ("--output", "--first-day", "--last-day", *_TOPIC_ARGS),
    query: ("name", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="tillhouse", description="Retail data jobs on Spark.")
    subcommands = parser.add_subparsers(dest="command", required=True)
    for handler, arguments in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subcommand.set_defaults(run=handler)
        for argument in arguments:
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or build_session(
        f"tillhouse {args.command}", with_metastore="database" in args
    )
    args.run(spark, args)
