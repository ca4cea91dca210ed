"""Running totals, ranks, exact quantiles and as-of joins over groups of any size.

A plain window sends a whole group to one task, which stalls on hot keys such as a walk-in account
or a crawler. These operators instead range-partition the rows into equally sized slices,
regardless of group boundaries, and carry one summary row from each slice to the next.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.times import shift_timestamp
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import SortOrder
from tillhouse.workspace import checkpoint_with_metrics

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``sums`` and ``maxima`` map output columns to source columns. With no preceding rows, a sum is
    0 and a maximum is null. Without keys, all rows form one group. Rows that tie in ``order`` stay
    in one slice, so the order should break ties within large groups.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, source) for name, source in sums.items()}
    aggregates |= {name: (F.max, source) for name, source in maxima.items()}

    # Range boundaries are sampled, so checkpoint to give both passes below the same partitioning.
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    sliced, metrics = checkpoint_with_metrics(
        partitioned, slices=f"coalesce(max({_SLICE}), 0) + 1"
    )

    slice_window = Window.partitionBy(*keys or [lit(0)]).orderBy(_SLICE)
    preceding_slices = slice_window.rowsBetween(*_PRECEDING_FRAME)
    carryover = (
        sliced.groupBy(*keys, _SLICE)
        .agg(
            *[
                agg_fn(source).alias(name)
                for name, (agg_fn, source) in aggregates.items()
            ]
        )
        .select(
            *keys,
            _SLICE,
            lag(_SLICE).over(slice_window).alias("_continues"),
            *[
                agg_fn(name).over(preceding_slices).alias(f"_carried_{name}")
                for name, (agg_fn, _) in aggregates.items()
            ],
        )
        .filter(col("_continues").isNotNull())
    )

    preceding_rows = (
        Window.partitionBy(*keys, _SLICE).orderBy(*order).rowsBetween(*_PRECEDING_FRAME)
    )
    repartitioned = sliced.repartitionById(metrics["slices"], _SLICE)
    local_aggregates = repartitioned.withColumns(
        {
            name: agg_fn(source).over(preceding_rows)
            for name, (agg_fn, source) in aggregates.items()
        }
    )
    # Only a slice's first group can continue from an earlier slice, so ``carryover`` always has
    # fewer rows than there are shuffle partitions and is safe to broadcast.
    return lookup_join(
        local_aggregates, broadcast(carryover), [*keys, _SLICE], "left"
    ).select(
        *rows.columns,
        *[
            (zeroifnull(name) + zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ],
        *[greatest(name, f"_carried_{name}").alias(name) for name in maxima],
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_preceding_aggregates(
        rows.withColumn("_one", lit(1)), keys, order, sums={name: "_one"}
    )
    return counted.select(*rows.columns, (col(name) + 1).alias(name))


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows ``equal`` to and ``below`` each distinct non-null value in its group."""
    counts = (
        rows.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"))
    )
    return with_preceding_aggregates(counts, keys, [value_col], sums={"below": "equal"})


def exact_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's ``median`` from one row per value, with its frequency in ``weight_col``.

    Also returns the group's total ``occurrences``. If it is even, the middle two are averaged.
    """
    ranked = with_preceding_aggregates(
        counts.select(*keys, value_col, weight_col),
        keys,
        [value_col],
        sums={"_below": weight_col},
    )
    totals = counts.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    spans_midpoint = col("_total").between(
        2 * col("_below"), 2 * (col("_below") + col(weight_col))
    )
    return (
        lookup_join(ranked, totals, keys)
        .filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"), F.max("_total").alias("occurrences"))
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each row to the latest history row with the same key at or before its timestamp.

    ``history`` must be unique by key and time. Rows with no match, a null key, or a match older
    than ``tolerance`` get nulls. The two sides are unioned and ordered by time to avoid a range join.
    """
    value_cols = [name for name in history.columns if name not in {*keys, time_col}]
    entries = history.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, struct(time_col, *value_cols).alias("_entry")
    )
    # Salting lets rows with the same key and time span slices. History's null salt sorts first.
    salted_rows = rows.withColumn("_spread", xxhash64(*rows.columns))
    merged = with_preceding_aggregates(
        salted_rows.unionByName(entries, allowMissingColumns=True),
        keys,
        [time_col, "_spread"],
        maxima={"_match": "_entry"},
    )
    match = col("_match")
    if tolerance is not None:
        match = when(
            shift_timestamp(match[time_col], tolerance) >= col(time_col), match
        )
    return merged.filter(col("_entry").isNull()).select(
        *rows.columns, *[match[name].alias(name) for name in value_cols]
    )


def range_partition_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition rows evenly across all cores before a partitioned write.

    Pass the partition columns first, followed by one that varies within a partition. A small
    partition is then written as one file, while a large one is split across tasks.
    """
    return rows.repartitionByRange(
        rows.sparkSession.sparkContext.defaultParallelism, *columns
    )
