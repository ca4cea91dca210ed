"""Forecast daily demand per branch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    datediff,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.analytics.revenue import build_daily_series
from tillhouse.functions.times import DAY, explode_date_range
from tillhouse.workspace import checkpoint

HALF_LIFE_DAYS = 28


def forecast_demand(
    sales: DataFrame, first_day: date, last_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily units per branch after ``last_day``, alongside the final week's actuals.

    The forecast is a branch's level times a weekday seasonality factor. Per-branch data is noisy,
    so the factors are estimated across all branches. The level is a seasonally adjusted,
    exponentially weighted mean of the branch's daily units.
    """
    daily_units = checkpoint(
        build_daily_series(sales, col("units"), first_day, last_day)
    )
    weekday = F.weekday("sale_day")
    weekday_means = dict(daily_units.groupBy(weekday).agg(avg("total")).collect())
    seasonality = lit([max(weekday_means.get(day, 0.0), 0.0) for day in range(7)])

    age_days = datediff(lit(last_day), "sale_day")
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    level = try_divide(
        F.sum(weight * col("total")), F.sum(weight * seasonality[weekday])
    )
    last_week = map_from_entries(
        collect_list(when(age_days < 7, struct(weekday, "total")))
    )
    return (
        daily_units.groupBy("branch_id")
        .agg(greatest(level, lit(0.0)).alias("level"), last_week.alias("last_week"))
        .withColumn(
            "sale_day",
            explode_date_range(last_day + DAY, last_day + horizon_days * DAY),
        )
        .select(
            "branch_id",
            col("sale_day").alias("forecast_day"),
            try_element_at("last_week", weekday).alias("last_week_units"),
            (col("level") * seasonality[weekday]).alias("forecast_units"),
        )
    )
