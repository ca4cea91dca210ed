"""Entry points that train and apply each model on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import read_sales, read_table, read_transactions
from tillhouse.functions.times import is_before
from tillhouse.models import risk
from tillhouse.models.categories import predict_categories
from tillhouse.models.forecast import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import segment_customers
from tillhouse.workspace import checkpoint, generate_workspace_path

CUTOFF = date(2024, 5, 1)


def chargeback_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train and save a fraud model on pre-cutoff data, then score sales from the cutoff onwards."""
    features = checkpoint(
        risk.build_sale_features(read_sales(spark, data_dir, through="payment_method"))
    )
    model_dir = generate_workspace_path(spark, "chargeback_model")
    chargebacks = read_table(spark, data_dir, "chargebacks")
    risk.train_chargeback_model(features, chargebacks, cutoff, model_dir)
    new_sales = features.filter(~is_before("transaction_date", cutoff))
    return risk.score_chargeback_risk(new_sales, model_dir)


def customer_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's churn risk: no purchase in the 30 days from the cutoff."""
    return risk.predict_lapse_risk(
        read_sales(spark, data_dir, through="customer_id"), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten new products to each customer, based on sales before the cutoff."""
    sales = read_sales(spark, data_dir, through="product_category")
    return recommend_products(sales.filter(is_before("transaction_date", cutoff)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments."""
    return segment_customers(read_sales(spark, data_dir, through="is_online"))


def branch_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 5, 17),
) -> DataFrame:
    """Forecast each branch's daily units for the two weeks after the training period."""
    return forecast_demand(
        read_sales(spark, data_dir, through="units"), first_day, last_day
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category with a model trained on the names of labelled products."""
    return predict_categories(read_transactions(spark, data_dir))
