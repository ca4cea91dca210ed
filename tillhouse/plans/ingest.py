"""Ingest raw drops into hourly landing slots, adding load date and source lineage columns."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import assert_true, col, count, count_if, format_string, lit

from tillhouse.feeds import (
    COLUMN_NAME_CORRECTIONS,
    DEFAULT_LOAD_SOURCE,
    FEEDS,
    Feed,
    string_schema,
)
from tillhouse.functions.slots import slot_for_run
from tillhouse.functions.times import as_utc
from tillhouse.operators.conform import has_loadable_ids
from tillhouse.operators.records import RECORD_TEXT, split_records
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import DIALECT, read_csv, write_csv
from tillhouse.sources.csv_lines import CsvLines
from tillhouse.sources.drops import latest_drop
from tillhouse.sources.folders import exists

logger = logging.getLogger(__name__)

# Nested in the feed's folder, where readers ignore it and a rerun overwrites it along with the data.
MALFORMED_FOLDER = "_malformed/lines"


class IngestStats(NamedTuple):
    """A feed's total and invalid row counts. Both include malformed lines."""

    rows: int
    invalid: int


class LandingSlot(NamedTuple):
    folder: str
    receipts: dict[Feed, IngestStats]


def read_records(
    spark: SparkSession, paths: list[str], columns: Sequence[str]
) -> DataFrame:
    """Read records and malformed lines. Headers must match ``columns`` or their corrected names."""
    lines = CsvLines(spark, paths)
    column_patterns = [
        f'"?(?:{name}|{COLUMN_NAME_CORRECTIONS.get(name, name)})"?' for name in columns
    ]
    header_pattern = rf"(?i)^{','.join(column_patterns)}\z"
    if (
        mismatch := lines.first_lines()
        .filter(~col("text").rlike(header_pattern))
        .first()
    ):
        raise ValueError(
            f"the header of {mismatch.file} is not {','.join(columns)}: {mismatch.text}"
        )
    return lines.records(columns).filter(~col(RECORD_TEXT).rlike(header_pattern))


def with_lineage(rows: DataFrame, run_time: datetime, load_source: str) -> DataFrame:
    load_date = as_utc(run_time).date()
    return rows.withColumns(
        {"load_date": lit(load_date), "load_source": lit(load_source)}
    )


def land_feed(
    spark: SparkSession,
    feed: Feed,
    raw_paths: list[str],
    slot_folder: str,
    run_time: datetime,
    load_source: str = DEFAULT_LOAD_SOURCE,
) -> IngestStats:
    """Copy a feed's raw files to ``<slot>/<feed>``, overwriting any previous run's output.

    Values are preserved as received, even if invalid. No column of a malformed line can be trusted,
    so its raw text is quarantined in ``<slot>/<feed>/_malformed/lines`` instead.
    """
    records_df = read_records(spark, raw_paths, feed.columns)
    is_malformed = col("malformed")
    observation = Observation()
    observed_df = records_df.observe(
        observation,
        count("*").alias("rows"),
        count_if(~has_loadable_ids(feed)).alias("invalid"),
        count_if(is_malformed).alias("malformed"),
    )
    rows = observed_df.filter(~is_malformed).select(*feed.columns)
    folder = f"{slot_folder}/{feed.name}"
    write_csv(with_lineage(rows, run_time, load_source), folder, replace=True)
    if malformed_count := observation.get["malformed"]:
        logger.warning(
            "%s: %d malformed records were set aside", feed.name, malformed_count
        )
        malformed_df = records_df.filter(is_malformed).select("file", RECORD_TEXT)
        write_csv(malformed_df, f"{folder}/{MALFORMED_FOLDER}")
    return IngestStats(observation.get["rows"], observation.get["invalid"])


def ingest_latest_drop(
    spark: SparkSession,
    drop_folder: str,
    landing_folder: str,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    load_source: str = DEFAULT_LOAD_SOURCE,
) -> LandingSlot:
    """Land the given feeds from the latest drop in the slot for ``run_time``.

    Fails before writing anything if there is no drop or the latest one is missing a feed.
    """
    drop = latest_drop(spark, drop_folder)
    folder = f"{landing_folder}/{slot_for_run(run_time)}"
    land = partial(
        land_feed, spark, slot_folder=folder, run_time=run_time, load_source=load_source
    )
    tasks = {feed: partial(land, feed, drop.feed_paths(feed)) for feed in feeds}
    return LandingSlot(folder, run_concurrently(spark, tasks))


def resolve_landed_path(spark: SparkSession, feed: Feed, slot_folder: str) -> str:
    """Return a feed's folder in a slot, falling back to the ``<feed>.csv`` other programs write."""
    folder = f"{slot_folder}/{feed.name}"
    return folder if exists(spark, folder) else f"{folder}.csv"


def read_landed(spark: SparkSession, feed: Feed, *slot_folders: str) -> DataFrame:
    """Read a feed from one or more slots as strings, failing on a bad header or malformed line.

    Landing writes small files, which Spark reads in parallel. A single-file feed can be arbitrarily
    large, so it uses the line-based reader.
    """
    paths = [resolve_landed_path(spark, feed, slot) for slot in slot_folders]
    columns = feed.landed_columns
    if any(path.endswith(".csv") for path in paths):
        error_message = format_string("%s has a broken line: %s", "file", RECORD_TEXT)
        is_well_formed = assert_true(~col("malformed"), error_message).isNull()
        return (
            read_records(spark, paths, columns).filter(is_well_formed).select(*columns)
        )
    header_aliases = {}
    if COLUMN_NAME_CORRECTIONS.keys() & set(columns) and (
        header := spark.read.text(paths[0]).first()
    ):
        header_aliases = {
            name: alias
            for name, alias in COLUMN_NAME_CORRECTIONS.items()
            if alias in header.value
        }
    rows = read_csv(
        spark,
        paths,
        string_schema([header_aliases.get(name, name) for name in columns]),
    )
    return rows.withColumnsRenamed(
        {alias: name for name, alias in header_aliases.items()}
    )


def stream_landed(spark: SparkSession, feed: Feed, landing_folder: str) -> DataFrame:
    """Stream a feed from all hourly slots as strings, picking up new slots as they land.

    Files removed by a rerun are skipped, since the stream picks up their replacements.
    """
    return spark.readStream.options(**DIALECT, ignoreMissingFiles=True).csv(
        f"{landing_folder}/*/day*/hour*/{feed.name}",
        feed.landed_schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
    )


def parse_landed_records(
    feed: Feed, records_df: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Parse the ``record_text`` of landed records into the feed's columns.

    Malformed records remain in the result, flagged and with null values. They are also written
    with their raw text to the quarantine folder, which must not already exist.
    """
    parsed_df = split_records(records_df, RECORD_TEXT, feed.landed_columns)
    malformed_df = parsed_df.filter("malformed").select(*records_df.columns)
    malformed_df.write.parquet(quarantine_folder)
    return parsed_df.drop(RECORD_TEXT)
