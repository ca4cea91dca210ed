"""Test that each model beats a naive baseline on held-out data and handles edge cases."""

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    dataset_path,
    reference_rows,
    roc_auc,
    collect_rows,
    table,
    make_transaction,
    make_transactions_df,
)
from tillhouse.dataset import read_sales, read_table
from tillhouse.functions.times import timestamp_literal
from tillhouse.models import queries, risk
from tillhouse.models.categories import predict_categories
from tillhouse.models.logistic import LogisticModel
from tillhouse.models.segments import segment_customers
from tillhouse.operators.star import extract_sales


@pytest.fixture
def history() -> str:
    return dataset_path("sf0.01")


def query_value_set(data_dir: str, sql: str) -> set:
    return {value for (value,) in reference_rows(data_dir, sql)}


def test_chargeback_model_ranks_held_out_fraud_high(spark, history):
    fraud_ids = query_value_set(history, "SELECT transaction_id FROM chargebacks")
    risk_scores = collect_rows(queries.chargeback_risk_model(spark, history))
    assert (
        roc_auc([(score, sale_id in fraud_ids) for sale_id, score in risk_scores]) > 0.8
    )


def test_chargeback_model_scores_every_new_sale(spark, awkward):
    risk_scores = collect_rows(queries.chargeback_risk_model(spark, awkward))
    new_sale_ids = query_value_set(
        awkward, "SELECT transaction_id FROM sales WHERE sale_day >= '2024-05-01'"
    )
    assert sorted(
        sale_id for sale_id, score in risk_scores if 0 <= score <= 1
    ) == sorted(new_sale_ids)


def test_post_cutoff_and_undated_chargebacks_do_not_leak_into_training(
    spark, awkward, tmp_path
):
    features_df = risk.build_sale_features(
        read_sales(spark, awkward, through="payment_method")
    )
    all_chargebacks_df = read_table(spark, awkward, "chargebacks")
    pre_cutoff_df = all_chargebacks_df.filter(col("reported_date") < queries.CUTOFF)
    weights = []
    for name, chargebacks_df in {
        "every": all_chargebacks_df,
        "early": pre_cutoff_df,
    }.items():
        risk.train_chargeback_model(
            features_df, chargebacks_df, queries.CUTOFF, str(tmp_path / name)
        )
        weights.append(LogisticModel.load(spark, str(tmp_path / name)).weights)
    assert weights[0] == pytest.approx(weights[1], abs=1e-8)


@pytest.mark.parametrize("labels", [[], [False] * 20])
def test_logistic_model_fits_without_positive_labels(spark, labels):
    schema = "label boolean, size double, kind string"
    train_df = table(spark, schema, [(label, 1.0, None) for label in labels])
    model = LogisticModel.fit(train_df, ["size"], ["kind"])
    ((probability,),) = collect_rows(
        table(spark, schema, [{"size": 1.0}]).select(model.probability())
    )
    assert 0 <= probability <= 0.5


def test_fraud_in_rare_category_increases_its_risk_score(spark):
    schema = "label boolean, kind string"
    rows = [
        (rank == 39, f"kind {rank}") for rank in range(50) for _ in range(80 - rank)
    ]
    model = LogisticModel.fit(table(spark, schema, rows), [], ["kind"])
    risk_scores = dict(
        collect_rows(
            table(spark, schema, set(rows)).select("kind", model.probability())
        )
    )
    assert risk_scores.pop("kind 39") > 0.5 > 10 * max(risk_scores.values())


def test_lapse_model_ranks_churned_customers_high(spark, history):
    may_customers_sql = "SELECT customer_id FROM sales WHERE sale_day BETWEEN '2024-05-01' AND '2024-05-30'"
    retained_customers = query_value_set(history, may_customers_sql)
    risk_scores = collect_rows(queries.customer_lapse_model(spark, history))
    assert (
        roc_auc(
            [
                (score, customer not in retained_customers)
                for customer, _, score in risk_scores
            ]
        )
        > 0.75
    )


def test_lapse_model_ignores_post_cutoff_sales(spark, awkward):
    risk_scores = collect_rows(queries.customer_lapse_model(spark, awkward))
    pre_cutoff_df = read_sales(spark, awkward).filter(
        col("transaction_date") < timestamp_literal(queries.CUTOFF)
    )
    assert_same_rows(
        risk.predict_lapse_risk(pre_cutoff_df, queries.CUTOFF), risk_scores
    )
    last_purchase_sql = """
        SELECT customer_id, max(sale_day) FROM sales
        WHERE customer_id IS NOT NULL AND sale_day < '2024-05-01' GROUP BY ALL
    """
    assert_same_rows(
        [row[:2] for row in risk_scores if 0 <= row[2] <= 1],
        reference_rows(awkward, last_purchase_sql),
    )


def purchases_by_customer(data_dir: str, date_filter: str) -> dict[int, set]:
    sql = f"""
        SELECT customer_id, list(product_id) FROM sales
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_day {date_filter} GROUP BY ALL
    """
    return {
        customer: set(products) for customer, products in reference_rows(data_dir, sql)
    }


def get_validated_recommendations(spark, data_dir: str) -> dict[int, set]:
    past_purchases = purchases_by_customer(data_dir, "< '2024-05-01'")
    all_products = set().union(*past_purchases.values())
    recommendations = defaultdict(list)
    for customer, *entry in sorted(
        collect_rows(queries.product_recommendations(spark, data_dir))
    ):
        recommendations[customer].append(entry)
    assert set(recommendations) <= set(past_purchases)
    for customer, products in past_purchases.items():
        entries, candidates = recommendations[customer], all_products - products
        scores = [score for *_, score in entries]
        assert [rank for rank, *_ in entries] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({product for _, product, _ in entries} & candidates) == len(entries)
        assert scores == sorted(scores, reverse=True)
    return {
        customer: {product for _, product, _ in recommendations[customer]}
        for customer in past_purchases
    }


def test_recommendations_beat_popularity_baseline(spark, history):
    past_purchases = purchases_by_customer(history, "< '2024-05-01'")
    future_purchases = purchases_by_customer(history, ">= '2024-05-01'")
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        customer: set(
            islice(
                (product for product in ranked_products if product not in products), 10
            )
        )
        for customer, products in past_purchases.items()
    }

    def count_hits(recommendations: dict[int, set]) -> int:
        return sum(
            bool(recommendations[customer] & future_purchases.get(customer, set()))
            for customer in past_purchases
        )

    assert count_hits(get_validated_recommendations(spark, history)) > 1.5 * count_hits(
        best_sellers
    )


@pytest.mark.parametrize("source", ["awkward", "sf0.001"])
def test_short_recommendation_lists_are_padded_from_all_products(
    spark, awkward, cluster_sized, source
):
    get_validated_recommendations(
        spark, awkward if source == "awkward" else dataset_path(source)
    )


def test_segments_have_low_within_cluster_variance(spark, history):
    rows = np.array(collect_rows(queries.customer_segments(spark, history)))
    features, segments = np.c_[np.log(rows[:, 1]), rows[:, 2:4]], rows[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.98
    assert ((features - centroids[segments]) ** 2).sum() < 0.4 * (features**2).sum()


def test_segments_include_exact_customer_profiles(spark, awkward):
    profiles_sql = """
        SELECT customer_id, count(*),
            count(*) FILTER (is_online) / count(*), count(offer) / count(*)
        FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    segments_df = queries.customer_segments(spark, awkward).filter(
        "segment BETWEEN 0 AND 4"
    )
    assert_same_rows(segments_df.drop("segment"), reference_rows(awkward, profiles_sql))


@pytest.mark.parametrize("kinds", [1, 2])
def test_customers_with_identical_features_share_a_segment(spark, kinds):
    rows = [
        make_transaction(n, customer_id=n, is_online=bool(n % kinds)) for n in range(8)
    ]
    segments_df = segment_customers(extract_sales(make_transactions_df(spark, *rows)))
    assert segments_df.select("online_share", "segment").distinct().count() == kinds


def demand_by_branch_day(data_dir: str) -> dict[tuple, int]:
    sql = "SELECT branch_id, sale_day, coalesce(sum(units), 0) FROM sales GROUP BY ALL"
    return {
        (branch, day): units for branch, day, units in reference_rows(data_dir, sql)
    }


def test_forecast_beats_seasonal_naive_baseline(spark, history):
    actual = demand_by_branch_day(history)
    rows = collect_rows(queries.branch_demand_forecast(spark, history))
    baseline_sse, forecast_sse = (
        sum((row[index] - actual.get(row[:2], 0)) ** 2 for row in rows)
        for index in (2, 3)
    )
    assert forecast_sse < 0.7 * baseline_sse


def test_every_branch_has_14_day_forecast_with_baseline(spark, awkward):
    actual = demand_by_branch_day(awkward)
    rows = collect_rows(queries.branch_demand_forecast(spark, awkward))
    active_branches_sql = "SELECT branch_id FROM sales WHERE sale_day BETWEEN '2023-12-01' AND '2024-05-17'"
    assert Counter(row[0] for row in rows) == dict.fromkeys(
        query_value_set(awkward, active_branches_sql) - {None}, 14
    )
    for branch, day, baseline, forecast in rows:
        assert baseline == actual.get(
            (branch, day.replace(day=11 + (day.day - 11) % 7)), 0
        )
        assert math.isfinite(forecast) and forecast >= 0


def test_category_model_is_accurate_on_held_out_products(spark):
    rows = queries.product_category_model(spark, dataset_path("sf0.1")).collect()
    held_out = [row for row in rows if row.role == "test"]
    labeled = [row for row in rows if row.role != "unfiled"]
    assert len(held_out) / len(labeled) == pytest.approx(0.2, abs=0.03)
    assert (
        np.mean([row.predicted_category == row.known_category for row in held_out])
        > 0.9
    )
    assert all(row.predicted_category for row in rows)


def test_unlabeled_products_are_classified_by_case_insensitive_name(spark):
    labeled = [("Maß Krug", "Bar"), ("Bike Pump", "Cycling")] * 10
    unlabeled = [
        ("MASS", None),
        ("maß", None),
        ("pump", None),
        ("--", None),
        (None, None),
    ]
    rows = [
        make_transaction(n, product_id=n, product_name=name, product_category=category)
        for n, (name, category) in enumerate(labeled + unlabeled)
    ]
    predictions_df = predict_categories(make_transactions_df(spark, *rows)).filter(
        "role = 'unfiled'"
    )
    *name_predictions, no_token_prediction = [
        row[-1] for row in sorted(collect_rows(predictions_df))
    ]
    assert name_predictions == ["Bar", "Bar", "Cycling"]
    assert no_token_prediction in ("Bar", "Cycling")


def test_predicted_category_is_null_without_labeled_products(spark):
    predictions_df = predict_categories(
        make_transactions_df(spark, make_transaction(1))
    )
    assert collect_rows(predictions_df) == [(1, None, "unfiled", None)]
