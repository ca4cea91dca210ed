from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    assert_same_rows,
    reference_rows,
    final_plan,
    collect_rows,
    table,
    make_transaction,
    make_transactions_df,
    utc,
)
from tillhouse.dataset import read_feeds
from tillhouse.feeds import AGENTS, BRANCHES, FEEDS, TRANSACTIONS
from tillhouse.functions.money import PAID_PRICE_COLUMN, PERCENT_OFF, OfferRule
from tillhouse.operators.conform import TillDialect
from tillhouse.operators.screening import HOT_KEY_THRESHOLD
from tillhouse.operators.star import (
    DIM_AGENT,
    DIM_PRODUCT,
    DIM_SALES,
    FACT_SALES,
    STAR_TABLES,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.csv_files import write_csv


def make_landed_df(spark, feed, *rows: dict):
    lineage = {"load_date": "2024-07-01", "load_source": "source1"}
    return table(spark, feed.landed_schema, [lineage | row for row in rows])


def test_load_deduplicates_keys_and_is_idempotent(spark, warehouse, awkward):
    feeds = read_feeds(spark, awkward, *FEEDS)
    warehouse.load(feeds)
    rows_by_table = {
        star_table: collect_rows(warehouse.read(star_table))
        for star_table in STAR_TABLES
    }
    rejected_rows = collect_rows(warehouse.rejects(TRANSACTIONS))

    for rows in rows_by_table.values():
        keys = [row[0] for row in rows]
        assert keys and None not in keys and len(set(keys)) == len(keys)
    assert_same_rows(
        rows_by_table[DIM_PRODUCT], reference_rows(awkward, "FROM products")
    )
    assert len(rows_by_table[FACT_SALES]) + len(rejected_rows) == len(
        reference_rows(awkward, "FROM deliveries")
    )

    assert [stats.inserted for stats in warehouse.load(feeds).values()] == [0] * len(
        STAR_TABLES
    )
    for star_table, rows in rows_by_table.items():
        assert_same_rows(warehouse.read(star_table), rows)
    assert_same_rows(warehouse.rejects(TRANSACTIONS), rejected_rows)


@pytest.mark.parametrize("keyless", FEEDS, ids=lambda feed: feed.name)
def test_load_warns_only_for_feed_with_null_keys(spark, warehouse, caplog, keyless):
    rows_by_feed = {
        feed: [{feed.key: "1"}] + [{}, {}] * (feed == keyless) for feed in FEEDS
    }
    warehouse.load(
        {feed: make_landed_df(spark, feed, *rows_by_feed[feed]) for feed in FEEDS}
    )
    assert caplog.messages == [f"{keyless.name} has 1 rows without a {keyless.key}"]


def test_retry_completes_load_interrupted_before_fact_write(spark, warehouse):
    feeds = {
        TRANSACTIONS: make_transactions_df(
            spark, make_transaction(1), make_transaction(2)
        )
    }
    warehouse.store(warehouse.screen(feeds), [DIM_SALES, DIM_PRODUCT])
    stats_by_table = warehouse.load(feeds)
    assert {name: stats.inserted for name, stats in stats_by_table.items()} == {
        "dim_sales": 0,
        "dim_product": 0,
        "dim_customer": 1,
        "fact_sales": 2,
    }
    assert_same_rows(warehouse.sales().select("transaction_id"), [(1,), (2,)])


def test_fact_table_is_not_written_if_dimension_load_fails(spark, warehouse):
    warehouse.database.append(DIM_PRODUCT.name, spark.range(1).toDF("product_id"))
    with pytest.raises(ValueError, match="dim_product has the columns"):
        warehouse.load({TRANSACTIONS: make_transactions_df(spark, make_transaction(1))})
    assert not warehouse.database.has(FACT_SALES.name)


def test_rejected_rows_include_reason(spark, warehouse):
    landed_df = make_landed_df(
        spark,
        TRANSACTIONS,
        {"transaction_id": "7", "units": "1"},
        {"transaction_id": "007", "units": "1.0"},
        {"transaction_id": "7.0", "units": "2"},
        {"transaction_id": "7", "units": "1", "load_date": "2024-07-02"},
        {"transaction_id": "7", "branch_id": "x"},
        {"transaction_id": "7.5"},
        {"transaction_id": " "},
    )
    warehouse.load({TRANSACTIONS: landed_df})
    assert collect_rows(
        warehouse.read(FACT_SALES).select("transaction_id", "units")
    ) == [(7, 1)]
    assert_same_rows(
        warehouse.rejects(TRANSACTIONS).select("reason", "malformed_ids"),
        [
            ("conflict", None),
            ("resent", None),
            ("bad_id", "branch_id=x"),
            ("bad_id", "transaction_id=7.5"),
            ("null_key", None),
        ],
    )


def test_all_distinct_rejects_are_recorded_for_hot_key(spark, warehouse):
    num_rows = 3 * HOT_KEY_THRESHOLD
    rows = [make_transaction(1, units=units) for units in range(num_rows)] * 2
    warehouse.load(
        {
            TRANSACTIONS: make_transactions_df(
                spark, *rows, *[make_transaction(None)] * num_rows
            )
        }
    )
    assert collect_rows(warehouse.read(FACT_SALES).select("units")) == [(0,)]
    assert_same_rows(
        warehouse.rejects(TRANSACTIONS).select("reason", "units"),
        [("null_key", 1), *[("conflict", units) for units in range(1, num_rows)]],
    )


def test_agent_load_renames_columns_and_parses_dates(spark, warehouse):
    rows = [
        {"sales_person_id": "1", "name": "Ann", "hire_date": "2020-06-15"},
        {"sales_person_id": "2", "name": "", "hire_date": "junk"},
    ]
    warehouse.load({AGENTS: make_landed_df(spark, AGENTS, *rows)})
    assert_same_rows(
        warehouse.read(DIM_AGENT).select("sales_agent_name", "hire_date", "load_date"),
        [
            ("Ann", utc("2020-06-15"), utc("2024-07-01")),
            (None, None, utc("2024-07-01")),
        ],
    )


def test_offer_rule_and_multipliers_are_configurable(spark, warehouse):
    custom_warehouse = Warehouse(
        warehouse.database, PERCENT_OFF, TillDialect(OfferRule.CODE)
    )
    row = {"transaction_id": "1", "offer_1": "true", "offer_2": "2", "unit_price": "10"}
    custom_warehouse.load({TRANSACTIONS: make_landed_df(spark, TRANSACTIONS, row)})
    assert collect_rows(
        custom_warehouse.read(FACT_SALES).select("offer", PAID_PRICE_COLUMN)
    ) == [("2", Decimal("7.5"))]


def test_header_mismatch_fails_load_before_any_write(spark, warehouse, tmp_path):
    for feed in FEEDS:
        landed_df = make_landed_df(spark, feed, {feed.key: "1"})
        columns = reversed(landed_df.columns) if feed == BRANCHES else landed_df.columns
        write_csv(landed_df.select(*columns), str(tmp_path / feed.name))
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        warehouse.load_slot(str(tmp_path))
    assert not any(
        warehouse.database.has(star_table.name) for star_table in STAR_TABLES
    )


def test_daily_sales_read_prunes_partitions_and_avoids_shuffle(
    spark, warehouse, cluster_sized
):
    warehouse.load({TRANSACTIONS: make_transactions_df(spark, make_transaction(1))})
    plan = final_plan(warehouse.sales(date(2024, 1, 15)))
    assert "Exchange" not in plan
    assert plan.count("= 2024-01-01)]") == 2
    assert "GreaterThanOrEqual(transaction_date" in plan


def test_new_sales_check_reads_only_keys_and_shuffles_only_incoming_batch(
    spark, warehouse, cluster_sized
):
    warehouse.load({TRANSACTIONS: make_transactions_df(spark, make_transaction(1))})
    batch_df = make_transactions_df(spark, make_transaction(1), make_transaction(2))
    plan = final_plan(
        warehouse.database.unseen(FACT_SALES.name, batch_df, [FACT_SALES.key])
    )
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<transaction_id:bigint>" in plan
