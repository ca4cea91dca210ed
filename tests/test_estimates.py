"""Test that sketch-based queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import dataset_path, reference_rows, collect_rows
from tillhouse.analytics import queries
from tillhouse.streaming.queries import approx_active_visitors


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward) -> str:
    return awkward if request.param == "awkward" else dataset_path(request.param)


def test_customers_per_branch_and_month(spark, data_dir):
    exact_sql = """
        SELECT branch_id, date_trunc('month', transaction_date)::DATE AS sale_month,
            count(DISTINCT customer_id)
        FROM transactions
        WHERE customer_id IS NOT NULL AND branch_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY CUBE (branch_id, sale_month)
    """
    counts = {row[:2]: row[2] for row in reference_rows(data_dir, exact_sql)}
    estimates = collect_rows(queries.approx_branch_customers(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        counts, rel=0.03, abs=1
    )


def test_daily_and_weekly_visitors(spark, data_dir):
    exact_sql = """
        SELECT event_time::DATE, list(DISTINCT customer_id) FROM visits
        WHERE customer_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """
    daily_visitors = dict(reference_rows(data_dir, exact_sql))
    estimates = collect_rows(approx_active_visitors(spark, data_dir))
    assert sorted(day for day, *_ in estimates) == sorted(daily_visitors)
    for day, *counts in estimates:
        weekly_visitors = set().union(
            *(
                ids
                for other, ids in daily_visitors.items()
                if 0 <= (day - other).days < 7
            )
        )
        assert counts == pytest.approx(
            [len(daily_visitors[day]), len(weekly_visitors)], rel=0.03, abs=1
        )


def test_amount_quantiles(spark, data_dir):
    exact_sql = """
        SELECT product_category, is_online, list(amount::DOUBLE ORDER BY amount)
        FROM sales WHERE amount IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in reference_rows(data_dir, exact_sql)}
    estimates = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(groups[key]) for key in groups
    }
    for category, is_online, count, *values in estimates:
        amounts = groups[category, is_online]
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in amounts
            assert bisect_right(amounts, value) >= (quantile - 0.002) * count
            assert bisect_left(amounts, value) <= (quantile + 0.002) * count


@pytest.mark.parametrize("kind", ["customer", "product"])
def test_heavy_hitters(spark, data_dir, kind):
    exact_sql = f"SELECT {kind}_id, count(*) FROM visits WHERE {kind}_id IS NOT NULL GROUP BY ALL"
    counts = dict(reference_rows(data_dir, exact_sql))
    total = sum(counts.values())
    rows = collect_rows(queries.approx_heavy_hitters(spark, data_dir))
    estimates = {
        entity: estimate
        for entity_kind, entity, estimate in rows
        if entity_kind == kind
    }
    assert {entity for entity in counts if counts[entity] >= 0.005 * total} <= set(
        estimates
    )
    for entity, estimate in estimates.items():
        assert counts[entity] >= 0.004 * total
        assert abs(estimate - counts[entity]) <= 0.001 * total
