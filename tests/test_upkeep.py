from datetime import date

from pyspark.sql.functions import input_file_name

from tests.support import (
    assert_same_rows,
    dataset_path,
    final_plan,
    collect_rows,
    table,
    make_transaction,
    make_transactions_df,
    utc,
)
from tillhouse.dataset import read_feeds
from tillhouse.feeds import AGENTS, FEEDS, TRANSACTIONS
from tillhouse.operators.star import DIM_PRODUCT, DIM_SALES, FACT_SALES
from tillhouse.plans.audits import find_offset_gaps
from tillhouse.plans.upkeep import (
    compact_sales,
    audit_join_cardinality,
    audit_key_integrity,
    get_sales_file_stats,
)


def sales(spark, transaction_ids: range, day: str = "2024-01-15") -> dict:
    rows = [
        make_transaction(txn_id, transaction_date=utc(day))
        for txn_id in transaction_ids
    ]
    return {TRANSACTIONS: make_transactions_df(spark, *rows)}


def test_compaction_preserves_rows_and_bucketing_and_allows_later_loads(
    spark, warehouse, cluster_sized
):
    for transaction_ids in (range(100), range(100, 200)):
        warehouse.load(sales(spark, transaction_ids))
    warehouse.load(sales(spark, range(200, 201), day="2024-02-01"))
    rows_before = collect_rows(warehouse.sales())
    num_buckets = warehouse.database.buckets

    january = date(2024, 1, 1)
    assert compact_sales(warehouse) == [("dim_sales", january), ("fact_sales", january)]
    assert (
        warehouse.read(FACT_SALES).select(input_file_name()).distinct().count()
        <= num_buckets + 1
    )
    assert_same_rows(warehouse.sales(), rows_before)
    assert "Exchange" not in final_plan(warehouse.sales())
    assert compact_sales(warehouse) == []

    assert warehouse.load(sales(spark, range(150, 250)))["fact_sales"].inserted == 49
    assert warehouse.sales().count() == 250


def test_null_date_partition_is_compacted_and_reported(spark, warehouse):
    for start_id in (0, 50, 100):
        rows = [
            make_transaction(start_id + i, transaction_date=None) for i in range(50)
        ]
        warehouse.load({TRANSACTIONS: make_transactions_df(spark, *rows)})
    assert compact_sales(warehouse) == [("dim_sales", None), ("fact_sales", None)]
    expected = [
        (star_table.name, None, 150, 1) for star_table in (FACT_SALES, DIM_SALES)
    ]
    assert_same_rows(get_sales_file_stats(warehouse), expected)


def test_join_audit_reports_unmatched_rows_and_fan_out_per_table(spark, warehouse):
    rows = [
        make_transaction(1),
        make_transaction(2, product_id=2),
        make_transaction(3, sales_agent_id=None),
    ]
    agents_df = table(
        spark, AGENTS.landed_schema, [("1", "Ann", "", "2024-01-01", "s")]
    )
    warehouse.load(
        {TRANSACTIONS: make_transactions_df(spark, *rows), AGENTS: agents_df}
    )
    warehouse.database.append(
        DIM_PRODUCT.name, warehouse.read(DIM_PRODUCT).filter("product_id = 1")
    )
    assert_same_rows(
        audit_join_cardinality(warehouse),
        [
            ("fact_sales", 3, 0, 0),
            ("dim_sales", 3, 0, 0),
            ("dim_product", 3, 0, 2),
            ("dim_agent", 1, 1, 0),
            ("star_join", 3, 1, 1),
        ],
    )


def test_key_audit_detects_partial_load_and_duplicate_keys(spark, warehouse):
    warehouse.load(read_feeds(spark, dataset_path("sf0.001"), *FEEDS))
    warehouse.store(warehouse.screen(sales(spark, range(-3, 0))), [DIM_SALES])
    warehouse.database.append(DIM_PRODUCT.name, warehouse.read(DIM_PRODUCT).limit(2))
    audit_by_table = {
        row.table_name: row for row in audit_key_integrity(warehouse).collect()
    }
    assert (
        audit_by_table["fact_sales"].missing_keys
        == audit_by_table["dim_sales"].unused_keys
        == 3
    )
    assert [row.repeated_keys for row in audit_by_table.values()] == [0, 0, 2, 0, 0, 0]


def test_missing_offsets_are_counted_per_partition(spark, cluster_sized):
    offsets = [(0, n) for n in range(500) if n not in (7, 100, 101, 102)] + [(1, 2**40)]
    audit_df = find_offset_gaps(
        table(spark, "partition_id bigint, message_offset bigint", offsets)
    )
    assert_same_rows(
        audit_df, [(0, 0, 499, 496, 2, 4, 3), (1, 2**40, 2**40, 1, 0, 0, 0)]
    )
