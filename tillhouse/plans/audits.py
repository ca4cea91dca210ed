"""Data quality checks on drops, the landing zone, sales and the topic. Findings never fail a job."""

import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    trim,
    when,
    zeroifnull,
)

from tillhouse.feeds import LINEAGE_COLUMNS, Feed
from tillhouse.functions.money import gross
from tillhouse.functions.slots import slot_name, slot_start
from tillhouse.functions.times import HOUR, period_number
from tillhouse.operators.conform import cast_feed_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_preceding_aggregates
from tillhouse.operators.star import WAREHOUSE_NAMES, StarTable
from tillhouse.sources.drops import drop_number
from tillhouse.workspace import checkpoint

logger = logging.getLogger(__name__)

_HOURS_PER_ARRAY = 10_000


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def audit_null_keys(landed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's distinct rows and those with a null key, logging a warning for null keys."""
    counts_df = _union_all(
        rows.distinct().agg(
            lit(feed.name).alias("feed"),
            lit(feed.key).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(feed.key).isNull()).alias("null_count"),
        )
        for feed, rows in landed_dfs.items()
    )
    audit_df = checkpoint(counts_df.withColumn("has_nulls", col("null_count") > 0))
    for row in audit_df.filter("has_nulls").collect():
        logger.warning(
            "%s has %d rows without a %s", row.feed, row.null_count, row.column_name
        )
    return audit_df


def find_conflicting_keys(landed_dfs: Mapping[StarTable, DataFrame]) -> DataFrame:
    """Find dimension keys that arrived in multiple versions. The warehouse keeps only one."""

    def find_table_conflicts(table: StarTable, rows: DataFrame) -> DataFrame:
        attributes = [name for name in table.attributes if name not in LINEAGE_COLUMNS]
        return (
            rows.withColumnsRenamed(WAREHOUSE_NAMES)
            .dropna(subset=table.key)
            .groupBy(col(table.key).alias("key_id"), *attributes)
            .agg(
                F.min("load_date").alias("first_load"),
                F.max("load_date").alias("last_load"),
            )
            .groupBy(lit(table.name.removeprefix("dim_")).alias("dimension"), "key_id")
            .agg(
                count("*").alias("versions"),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
            .filter(col("versions") > 1)
        )

    return _union_all(
        find_table_conflicts(table, rows) for table, rows in landed_dfs.items()
    )


def find_orphan_keys(
    sales_df: DataFrame, reference_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Find orphan foreign keys in sales, including nulls, with their sale count and gross amount.

    ``reference_dfs`` maps each foreign key column to a single-column DataFrame of valid IDs.
    """
    join_keys = ["column_name", "orphan_id"]
    valid_ids_df = _union_all(
        df.dropna().select(lit(name), "*").toDF(*join_keys)
        for name, df in reference_dfs.items()
    )
    sales_by_key_df = (
        sales_df.withColumn("gross", gross())
        .unpivot("gross", list(reference_dfs), *join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("sale_count"), F.sum("gross").cast("double").alias("gross")
        )
    )
    return lookup_join(sales_by_key_df, valid_ids_df.distinct(), join_keys, "left_anti")


def profile_columns(rows: DataFrame, by: str) -> DataFrame:
    """Profile the other string columns per ``by``: null, blank and exact distinct counts, max length."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        rows.unpivot(by, None, "column_name", "value")
        .groupBy(by, "column_name", "value")
        .count()
        .groupBy(by, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trim(value) == "").alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def audit_landing_slots(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Count files and records per hour from the first landing slot to the last, flagging gaps."""
    text = col("record_text")
    is_data = (text != "") & ~text.startswith(f"{feed.columns[0]},")
    hourly_counts_df = (
        records_df.groupBy("file_path")
        .agg(count_if(is_data).alias("records"))
        .groupBy(period_number(slot_start(col("file_path")), HOUR).alias("hour"))
        .agg(count("*").alias("files"), F.sum("records").alias("records"))
    )
    hourly_counts_df = checkpoint(hourly_counts_df)

    # A misdated path can be centuries off, so generate the hours in chunks to bound the array size.
    chunk_starts = sequence("first", "last", lit(_HOURS_PER_ARRAY))
    chunk_hours = sequence("block", least("last", col("block") + _HOURS_PER_ARRAY - 1))
    hours_df = (
        hourly_counts_df.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .select(explode(chunk_starts).alias("block"), "last")
        .select(explode(chunk_hours).alias("hour"))
    )
    start_time = timestamp_seconds(col("hour") * int(HOUR.total_seconds()))
    return hours_df.join(hourly_counts_df, "hour", "left").select(
        start_time.alias("slot_start"),
        slot_name(start_time).alias("slot"),
        zeroifnull("files").alias("files"),
        zeroifnull("records").alias("records"),
        col("files").isNull().alias("missing"),
    )


def diff_snapshots(feed: Feed, snapshots_df: DataFrame) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` in each raw drop since the previous one.

    Every drop is a full snapshot of branches and agents, but the warehouse is insert-only. This
    diff is therefore the only place where branch closures, departures and renames are visible.
    """
    typed_df = cast_feed_columns(feed, snapshots_df).withColumn(
        "drop_no", drop_number("drop_name")
    )
    drops_df = typed_df.select("drop_no").dropna().distinct()
    window = Window.orderBy("drop_no")
    # Each snapshot is the new side of its own diff, unless it is the first, and the old side of the next.
    current_drop_no = when(lag("drop_no").over(window).isNotNull(), col("drop_no"))
    drops_df = drops_df.withColumn(
        "comparisons", array(current_drop_no, lead("drop_no").over(window))
    )
    entries_df = lookup_join(typed_df, drops_df, ["drop_no"]).select(
        col(feed.key).alias("key_id"),
        struct(*[name for name in feed.columns if name != feed.key]).alias("entry"),
        posexplode("comparisons").alias("side", "drop_no"),
    )
    new, old = (F.min(when(col("side") == side, col("entry"))) for side in (0, 1))
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(new != old, "changed")
    )
    return (
        entries_df.dropna(subset=["drop_no", "key_id"])
        .groupBy(lit(feed.name).alias("feed"), "drop_no", "key_id")
        .agg(change.alias("change"))
        .dropna(subset="change")
    )


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Summarize gaps between the first and last archived offsets of each topic partition."""
    offsets_df = messages_df.select("partition_id", "message_offset")
    offset = col("message_offset")
    previous_offset = col("previous")
    with_previous_df = with_preceding_aggregates(
        offsets_df,
        ["partition_id"],
        ["message_offset"],
        maxima={"previous": "message_offset"},
    )
    gap_size = when(offset - 1 > previous_offset, offset - 1 - previous_offset)
    return with_previous_df.groupBy("partition_id").agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count("*").alias("messages"),
        count(gap_size).alias("gaps"),
        zeroifnull(F.sum(gap_size)).alias("missing"),
        zeroifnull(F.max(gap_size)).alias("longest_gap"),
    )
