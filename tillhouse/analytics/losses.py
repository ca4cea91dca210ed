"""Revenue loss analytics: returns and chargebacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, desc, lit, when

from tillhouse.functions.money import gross
from tillhouse.functions.parsing import normalize_text
from tillhouse.functions.times import utc_day, utc_month
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.ordered import as_of_join
from tillhouse.workspace import checkpoint


def match_returns_to_purchases(sales: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of the same product, if any.

    Returns that are unmatched or priced above the matched purchase should be reviewed.
    """
    keys = ["customer_id", "product_id"]
    time_col = "transaction_date"
    lines = checkpoint(
        sales.select("transaction_id", *keys, time_col, "units", "unit_price")
    )
    returns = lines.filter(col("units") < 0)
    candidates = lookup_join(
        lines.filter(col("units") > 0), returns.select(*keys).distinct(), keys
    )
    purchases = first_per_key(
        candidates, [*keys, time_col], [desc("transaction_id")]
    ).select(
        *keys,
        time_col,
        col("transaction_id").alias("purchase_id"),
        utc_day(time_col).alias("purchase_day"),
        col("unit_price").alias("purchase_price"),
    )
    return as_of_join(returns, purchases, keys, time_col).select(
        "transaction_id",
        *keys,
        "purchase_id",
        datediff(utc_day(time_col), "purchase_day").alias("days_kept"),
        (col("unit_price") > col("purchase_price")).alias("overpaid"),
    )


def compute_chargeback_rates(sales: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Compute chargeback rates and average days to report by month, channel and payment method."""
    first_reports = chargebacks.groupBy("transaction_id").agg(
        F.min("reported_date").alias("first_report"), lit(True).alias("is_reported")
    )
    gross_lost = F.sum(when(col("is_reported"), gross()).otherwise(0))
    return (
        sales.join(first_reports, "transaction_id", "left")
        .groupBy(
            utc_month("transaction_date").alias("sale_month"),
            "is_online",
            normalize_text("payment_method").alias("payment_method"),
        )
        .agg(
            count("*").alias("sale_count"),
            count("is_reported").alias("charged_back"),
            gross_lost.cast("double").alias("gross_lost"),
            avg(datediff("first_report", utc_day("transaction_date"))).alias(
                "days_to_report"
            ),
        )
        .withColumn("rate", col("charged_back") / col("sale_count"))
    )
