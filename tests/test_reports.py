from datetime import date
from decimal import Decimal

from tests.support import (
    assert_same_rows,
    read_csv_rows,
    dataset_path,
    final_plan,
    table,
    make_transaction,
    make_transactions_df,
    utc,
)
from tillhouse.dataset import read_feeds
from tillhouse.feeds import AGENTS, TRANSACTIONS
from tillhouse.functions.money import PAID_PRICE_COLUMN
from tillhouse.plans import reports
from tillhouse.workspace import checkpoint

RUN_DATE = date(2024, 1, 16)


def test_daily_dump_writes_full_previous_day_to_single_file(spark, warehouse, tmp_path):
    timestamps = ["2024-01-14 23:59:59", "2024-01-15", "2024-01-15 13:00", "2024-01-16"]
    sales = [
        make_transaction(
            index, transaction_date=utc(timestamp), unit_price=Decimal(10**index)
        )
        for index, timestamp in enumerate(timestamps)
    ]
    agents_df = table(
        spark, AGENTS.landed_schema, [("1", "Ann", "", "2024-01-01", "s")]
    )
    unknown_agent_sale = make_transaction(9, sales_agent_id=2)
    warehouse.load(
        {
            TRANSACTIONS: make_transactions_df(spark, *sales, unknown_agent_sale),
            AGENTS: agents_df,
        }
    )
    output_dir = tmp_path / "daily_dump_2024-01-16"

    reports.write_daily_dump(warehouse, str(tmp_path), RUN_DATE)
    assert read_csv_rows(output_dir) == [["Ann", "Kettle", "110.0000"]]
    reports.write_daily_dump(warehouse, str(tmp_path), RUN_DATE, midnight_only=True)
    assert read_csv_rows(output_dir) == [["Ann", "Kettle", "10.0000"]]
    (csv_file,) = output_dir.glob("*.csv")
    assert csv_file.read_text().startswith(
        "sales_agent_name,product_name,total_revenue\n"
    )


def test_marketing_reports_are_sorted_and_overwritten_on_rerun(
    spark, warehouse, tmp_path, cluster_sized
):
    warehouse.load(read_feeds(spark, dataset_path("sf0.001"), TRANSACTIONS))
    reports.write_marketing_reports(warehouse, str(tmp_path), RUN_DATE)
    written_reports = reports.write_marketing_reports(
        warehouse, str(tmp_path), RUN_DATE
    )
    for name, report_df in written_reports.items():
        output_dir = tmp_path / f"{name}_16-01-2024"
        (measure_index,) = [
            index for index, column in enumerate(report_df.columns) if "total" in column
        ]
        records = read_csv_rows(output_dir)
        measures = [Decimal(record[measure_index] or "-Infinity") for record in records]
        assert len(list(output_dir.glob("*.csv"))) > 1
        assert measures == sorted(measures, reverse=name != reports.LOWEST_ONLINE)
        assert len({tuple(record) for record in records}) == len(records)


def test_revenue_history_overwrites_only_affected_date_partitions(spark, tmp_path):
    schema = f"sales_agent_name string, product_name string, {PAID_PRICE_COLUMN} int, transaction_date timestamp"

    def write_history(*sales):
        sales_df = table(
            spark,
            schema,
            [
                ("Ann", None, paid_price, utc(timestamp))
                for timestamp, paid_price in sales
            ],
        )
        return reports.write_revenue_history(sales_df, str(tmp_path))

    write_history(("2024-01-01", 1), ("2024-01-02", 2))
    assert_same_rows(
        write_history(("2024-01-02 08:00", 5)).drop("sales_agent_name", "product_name"),
        [(date(2024, 1, 1), 1, 1), (date(2024, 1, 2), 5, None)],
    )


def test_null_join_keys_are_filtered_before_shuffle(spark, cluster_sized):
    rows = [
        make_transaction(1),
        make_transaction(2, sales_agent_id=None),
        make_transaction(3, product_id=None),
    ]
    sales_df = make_transactions_df(spark, *rows).withColumnRenamed(
        "unit_price", PAID_PRICE_COLUMN
    )
    agents_df = table(
        spark, "sales_person_id long, sales_agent_name string", [(1, "A"), (None, "B")]
    )
    products_df = table(
        spark, "product_id long, product_name string", [(1, "Pan"), (None, "Wok")]
    )
    joined_df = reports.join_sales_with_names(
        checkpoint(sales_df), products_df, agents_df
    )
    assert_same_rows(joined_df.select("transaction_id"), [(1,)])
    plan = final_plan(joined_df)
    assert plan.index("Exchange") < plan.index("isnotnull(sales_agent_id")
