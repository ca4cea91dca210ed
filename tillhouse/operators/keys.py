"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

SortOrder = Sequence[Column | str]


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``position_col``.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at
    most ``n`` rows per key, so even a heavily skewed key shuffles little data.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order or keys))
    return rows.withColumn(position_col, row_number).filter(col(position_col) <= n)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key. Columns given by name sort ascending with nulls first."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")
