"""Helpers for replaying historical landed rows in load order."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit, trunc


def get_load_months(*feed_dfs: DataFrame) -> list[date]:
    """Return the first day of each month in which any feed has a load, in ascending order."""
    month_dfs = [
        rows.select(trunc("load_date", "month").alias("month")) for rows in feed_dfs
    ]
    return sorted(
        row.month for row in reduce(DataFrame.union, month_dfs).distinct().collect()
    )


def filter_by_load_month(rows: DataFrame, month: date) -> DataFrame:
    """Filter to one month with a range predicate directly on ``load_date``, to allow file skipping."""
    load_date = col("load_date")
    return rows.filter((load_date >= month) & (load_date < add_months(lit(month), 1)))
