from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.support import assert_meets_specification, assert_same_rows, collect_rows
from tillhouse.dataset import read_transactions
from tillhouse.plans import queries
from tillhouse.plans.merges import CorrectedSales, LatestCustomers, ProductHistory
from tillhouse.sources import upserts

MERGES = {
    LatestCustomers: queries.customer_upsert,
    CorrectedSales: queries.fact_corrections_merge,
    ProductHistory: queries.product_history_merge,
}


@pytest.fixture
def loads(spark, awkward):
    transactions_df = read_transactions(spark, awkward)
    load_dates = sorted(collect_rows(transactions_df.select("load_date").distinct()))
    return [
        transactions_df.filter(col("load_date") == load_date)
        for (load_date,) in load_dates
    ]


@pytest.mark.parametrize("kind", MERGES)
def test_merge_is_idempotent(spark, awkward, tmp_path, loads, kind):
    target_table = kind(spark, str(tmp_path))
    first_df, second_df, third_df = loads
    for load_df in (first_df, first_df, second_df, third_df, third_df, second_df):
        target_table.merge(load_df)
    assert_meets_specification(target_table.read(), MERGES[kind], awkward)


@pytest.mark.parametrize("kind", [LatestCustomers, CorrectedSales])
def test_out_of_order_merges_keep_latest_records(spark, awkward, tmp_path, loads, kind):
    target_table = kind(spark, str(tmp_path))
    for load_df in reversed(loads):
        target_table.merge(load_df)
    assert_meets_specification(target_table.read(), MERGES[kind], awkward)


@pytest.mark.parametrize("kind", MERGES)
def test_failed_merge_leaves_table_unchanged(spark, awkward, tmp_path, loads, kind):
    target_table = kind(spark, str(tmp_path)).merge(loads[0])
    rows_before = collect_rows(target_table.read())
    with pytest.raises(PySparkException, match="lost task"):
        target_table.merge(
            loads[1].withColumn("load_date", raise_error("lost task").cast("date"))
        )
    assert_same_rows(target_table.read(), rows_before)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(upserts, "create_marker", Mock(side_effect=ConnectionError))
        target_table.merge(loads[1])
    assert list(tmp_path.glob("batch_1_*/*.parquet"))
    assert_same_rows(target_table.read(), rows_before)
    assert_meets_specification(
        target_table.merge(*loads[1:]).read(), MERGES[kind], awkward
    )
