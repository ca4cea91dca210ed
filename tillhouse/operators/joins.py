"""Joins that tolerate key skew on the left side."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.times import period_number, shift_timestamp

MAX_BROADCAST_IDS = 2_000_000
ROWS_PER_TILE = 64

ScanFilter = Callable[[DataFrame], DataFrame]


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table on shared key columns, using null-safe equality.

    Adaptive query execution broadcasts the table if it is small, and otherwise splits skewed
    partitions. It can only split a join that has its own shuffles, though, and a plain join reuses
    the shuffle of an adjacent aggregation on the same key. Null-safe keys are hashed differently,
    so this join never shares a shuffle and can always be split.
    """
    table_keys = {key: f"_table_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(name)) for key, name in table_keys.items()]
    return rows.join(table.withColumnsRenamed(table_keys), condition, how).drop(
        *table_keys.values()
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is new or contains a null, without deduplicating."""
    return lookup_join(
        incoming, existing.select(*keys).dropna().distinct(), keys, "left_anti"
    )


def build_scan_filter(batch: DataFrame, key: str) -> ScanFilter:
    """Build a scan filter that prunes rows of a large table that cannot match a cached batch.

    The batch's ID range enables file skipping. If there are few enough IDs, they are also
    broadcast, so the join shuffles only the table's matching rows.
    """
    min_id, max_id, id_count = batch.agg(F.min(key), F.max(key), count(key)).first()

    def apply_filter(table: DataFrame) -> DataFrame:
        in_range = table.filter(col(key).between(min_id, max_id))
        if id_count > MAX_BROADCAST_IDS:
            return in_range
        return in_range.join(broadcast(batch.select(key)), key, "left_semi")

    return apply_filter


def salted_join(
    rows: DataFrame, members: DataFrame, key: str, member_col: str, group_size_col: str
) -> DataFrame:
    """Join each row to all members with the same key, salting large groups across tasks.

    Both sides must have the group's member count in ``group_size_col``. Members are hashed into
    salt buckets of a few dozen and each row is replicated to every bucket, so small groups are
    effectively unsalted.
    """
    num_buckets = ceil(col(group_size_col) / ROWS_PER_TILE)
    replicated = rows.withColumn("_tile", explode(sequence(lit(0), num_buckets - 1)))
    salted = members.withColumn("_tile", pmod(xxhash64(member_col), num_buckets)).drop(
        group_size_col
    )
    return replicated.join(salted, [key, "_tile"]).drop("_tile")


def flag_followed_within(
    rows: DataFrame,
    follow_ups: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within: timedelta,
    flag_col: str,
) -> DataFrame:
    """Flag rows that have a follow-up with the same key in ``[time, time + within]``.

    Time is bucketed into periods of length ``within``. A row is flagged if the last follow-up in
    its period is not before it, or the first follow-up in the next period is within the interval.
    Each row thus joins at most one summary row, however many rows and follow-ups share its key.
    """
    period = period_number(time_col, within)
    is_same_period = col("_period") == period
    summary = (
        follow_ups.select(
            *keys, time_col, explode(array(period, period - 1)).alias("_period")
        )
        .groupBy(*keys, "_period")
        .agg(
            F.max(when(is_same_period, col(time_col))).alias("_last_here"),
            F.min(when(~is_same_period, col(time_col))).alias("_first_next"),
        )
    )
    has_follow_up = (col("_last_here") >= col(time_col)) | (
        col("_first_next") <= shift_timestamp(time_col, within)
    )
    joined = lookup_join(
        rows.withColumn("_period", period), summary, [*keys, "_period"], "left"
    )
    return joined.select(
        *rows.columns, coalesce(has_follow_up, lit(False)).alias(flag_col)
    )
