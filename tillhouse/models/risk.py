"""Risk models for fraud chargebacks and customer lapse (churn)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    floor,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.functions.money import gross
from tillhouse.functions.parsing import normalize_text
from tillhouse.functions.times import is_before, is_midnight, utc_day, utc_hour
from tillhouse.models.logistic import LogisticModel
from tillhouse.workspace import checkpoint

LAPSE_PERIOD = timedelta(days=30)

_CATEGORICAL_SALE_FEATURES = ("channel", "payment", "part_of_day", "category")
_LAPSE_FEATURES = (
    "log_recency",
    "log_tenure",
    "log_days",
    "log_recent_days",
    "overdue",
)


def build_sale_features(sales: DataFrame) -> DataFrame:
    """Build the chargeback model's features. Each sale's features depend only on its own row."""
    hour = when(~is_midnight("transaction_date"), utc_hour("transaction_date"))
    return sales.select(
        "transaction_id",
        "transaction_date",
        col("is_online").cast("string").alias("channel"),
        normalize_text("payment_method").alias("payment"),
        floor(hour / 3).cast("string").alias("part_of_day"),
        normalize_text("product_category").alias("category"),
        log1p(F.abs(gross()).cast("double")).alias("log_amount"),
    )


def train_chargeback_model(
    features: DataFrame, chargebacks: DataFrame, cutoff: date, model_path: str
) -> None:
    """Train on sales made and chargebacks reported before ``cutoff``, and save the model."""
    labels = (
        chargebacks.filter(col("reported_date") < cutoff)
        .select("transaction_id", lit(True).alias("label"))
        .distinct()
    )
    training_data = (
        features.filter(is_before("transaction_date", cutoff))
        .join(labels, "transaction_id", "left")
        .fillna({"label": False})
    )
    model = LogisticModel.fit(training_data, ["log_amount"], _CATEGORICAL_SALE_FEATURES)
    model.save(features.sparkSession, model_path)


def score_chargeback_risk(features: DataFrame, model_path: str) -> DataFrame:
    """Score each sale's chargeback ``risk`` with a saved model."""
    model = LogisticModel.load(features.sparkSession, model_path)
    return features.select("transaction_id", model.probability().alias("risk"))


def predict_lapse_risk(sales: DataFrame, as_of: date) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 30 days from ``as_of``.

    The model is trained on a snapshot from 30 days earlier, whose labels are already known.
    Sales on or after ``as_of`` are excluded.
    """
    purchase_days = checkpoint(
        sales.dropna(subset="customer_id")
        .filter(is_before("transaction_date", as_of))
        .select("customer_id", utc_day("transaction_date").alias("day"))
        .distinct()
    )
    model = LogisticModel.fit(
        _build_lapse_features(purchase_days, as_of - LAPSE_PERIOD), _LAPSE_FEATURES
    )
    return _build_lapse_features(purchase_days, as_of).select(
        "customer_id", "last_sale_day", model.probability().alias("lapse_risk")
    )


def _build_lapse_features(purchase_days: DataFrame, as_of: date) -> DataFrame:
    """Build customer features from purchases before ``as_of``; ``label`` is true if none follow."""
    age_days = when(col("day") < as_of, datediff(lit(as_of), "day"))
    recency = F.min(age_days)
    tenure = F.max(age_days)
    frequency = count(age_days)
    return (
        purchase_days.groupBy("customer_id")
        .agg(
            date_sub(lit(as_of), recency).alias("last_sale_day"),
            log(recency).alias("log_recency"),
            log(tenure).alias("log_tenure"),
            log(frequency).alias("log_days"),
            log1p(count_if(age_days <= LAPSE_PERIOD.days)).alias("log_recent_days"),
            log1p(recency * frequency / tenure).alias("overdue"),
            (F.max("day") < as_of).alias("label"),
        )
        .dropna(subset="last_sale_day")
    )
