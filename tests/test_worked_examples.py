"""Test analytics on small inputs against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    assert_same_rows,
    table,
    make_transaction,
    make_transactions_df,
    utc,
)
from tillhouse.analytics import customers, losses, pricing, revenue, web
from tillhouse.dataset import EVENTS, SCHEMAS
from tillhouse.operators.star import extract_sales


def sales(spark, columns: str, *rows: tuple):
    def cast_value(column: str, value):
        converter = {"transaction_date": utc, "unit_price": Decimal}.get(column)
        return converter(value) if converter and value is not None else value

    overrides = [
        {
            column: cast_value(column, value)
            for column, value in zip(columns.split(), row)
        }
        for row in rows
    ]
    return extract_sales(
        make_transactions_df(
            spark,
            *[make_transaction(n, **fields) for n, fields in enumerate(overrides)],
        )
    )


def test_funnel_step_counts_only_at_or_after_previous_step(spark):
    view = "productView"
    cart = "addToCart"
    purchase = "purchase"
    journeys = {
        1: [(view, 0), (cart, 0), (purchase, 0)],
        2: [(cart, 0), (view, 1), (purchase, 2)],
        3: [(view, 0), (purchase, 1), (cart, 2)],
        4: [(cart, 0), (view, 1), (view, 9), (cart, 2), (purchase, 3), (purchase, 3)],
        5: [(cart, 0), (purchase, 1)],
        None: [(view, 0)],
    }
    events = [
        (event_type, customer_id, 7, utc("2024-05-01") + timedelta(minutes=minute))
        for customer_id, steps in journeys.items()
        for event_type, minute in steps
    ]
    assert_same_rows(
        web.compute_funnel(table(spark, SCHEMAS[EVENTS], events)), [(7, 4, 3, 2, 0.5)]
    )


def test_elasticity_compares_prices_within_product_and_ignores_outliers(spark):
    # Both products sell a quarter as many units at twice the price, so the log-log slope is -2.
    sales_df = sales(
        spark,
        "product_category product_id unit_price units",
        *[("Tea", 1, 10, 8), ("Tea", 1, 20, 2), ("Tea", 1, 1000, 50)],
        *[("Tea", 2, 100, 400), ("Tea", 2, 200, 100), ("Tea", 2, 100, -1)],
        *[("Salt", 3, 5, 1), ("Salt", 3, 5, 9), (None, 4, 5, 1)],
    )
    assert_same_rows(
        pricing.estimate_price_elasticities(sales_df),
        [("Tea", 4, -2.0), ("Salt", 2, None)],
    )


def test_revenue_uses_branch_class_as_of_sale_date(spark):
    branch_history = [
        (1, branch_class, date(2024, 1, day))
        for branch_class, day in (("B", 10), ("C", 20), ("A", 20))
    ]
    sales_df = sales(
        spark,
        "branch_id transaction_date units",
        *[(1, "2024-01-09 23:59", 1), (2, "2024-01-15", 2), (1, "2024-01-10", 4)],
        *[(1, "2024-01-20", 8), (1, "2024-02-01", None), (1, None, 16)],
    )
    branches_df = table(
        spark, "branch_id long, class string, load_date date", branch_history
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_same_rows(
        revenue.aggregate_by_branch_class(sales_df, branches_df),
        [
            (january, None, 2, 2, 300.0),
            (january, "B", 1, 1, 400.0),
            (january, "A", 1, 1, 800.0),
            (february, "A", 1, 1, 0.0),
        ],
    )


def test_rfm_scores_count_strictly_lower_ranked_customers(spark):
    # With three customers, 0, 1 or 2 can rank strictly lower, giving scores of 1, 2 and 4.
    sales_df = sales(
        spark,
        "customer_id transaction_date units",
        *[
            (1, "2024-05-31 23:00", 1),
            (1, "2024-05-31 01:00", 1),
            (1, "2024-06-01", 99),
        ],
        *[(2, "2024-05-22", 3), (2, "2024-05-01", -1), (3, "2024-05-02", 5)],
    )
    assert_same_rows(
        customers.compute_rfm_scores(sales_df, date(2024, 6, 1)),
        [
            (1, 1, 1, 200.0, 4, 1, 1),
            (2, 10, 2, 200.0, 2, 4, 1),
            (3, 30, 1, 500.0, 1, 1, 4),
        ],
    )


def test_return_matches_latest_prior_purchase_of_same_product(spark):
    sales_df = sales(
        spark,
        "product_id transaction_date units unit_price",
        *[
            (1, "2024-01-01", 1, 30),
            (1, "2024-01-05", 1, 20),
            (1, "2024-01-08", -1, 25),
        ],
        *[(1, "2024-01-09", 1, 40), (2, "2024-01-09", -1, 10)],
    )
    expected = [(2, 1, 1, 1, 3, True), (4, 1, 2, None, None, None)]
    assert_same_rows(losses.match_returns_to_purchases(sales_df), expected)
