from datetime import date

import pytest

from tests.support import (
    assert_meets_specification,
    read_csv_rows,
    dataset_path,
    make_raw_sale,
    collect_rows,
    write_raw_drop,
)
from tillhouse.cli import QUERIES, main
from tillhouse.dataset import table_path
from tillhouse.streaming.behaviour import Sessions
from tillhouse.streaming.sales_load import SalesLoader


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark)


@pytest.fixture
def landed(run, tmp_path) -> None:
    write_raw_drop(
        tmp_path / "drops/drop1",
        sales_transactions=[make_raw_sale(1, offer_1="True")],
        sales_agents=[{"sales_person_id": 1, "name": "Ann"}],
        branches=[],
    )
    run(
        f"ingest --drops {tmp_path}/drops --landing {tmp_path}/landing --run-time 2024-07-01T13:30"
    )


def test_batch_jobs_run_end_to_end(run, landed, warehouse, tmp_path, capsys):
    database_arg = f"--database {warehouse.database.name}"
    run(
        f'load --slot {tmp_path}/landing/2024/day183/hour14 {database_arg} --multipliers {{"1":0.85}}'
    )
    run(f"daily-dump --output {tmp_path} --run-time 2024-07-01 {database_arg}")
    run(f"marketing --output {tmp_path} --run-time 2024-07-01 {database_arg}")
    assert "fact_sales: 1 of 1 keys were new" in capsys.readouterr().out
    assert read_csv_rows(tmp_path / "daily_dump_2024-07-01") == [
        ["Ann", "Kettle", "85.0000"]
    ]
    assert read_csv_rows(tmp_path / "most_redeemed_offers_01-07-2024") == [["1", "1"]]


def test_stream_sales_loads_landed_files(run, landed, warehouse, tmp_path):
    database_arg = f"--database {warehouse.database.name}"
    run(
        f"stream-sales --landing {tmp_path}/landing --output {tmp_path}/totals --once {database_arg}"
    )
    totals_df = SalesLoader(warehouse, str(tmp_path / "totals")).result()
    assert collect_rows(totals_df) == [(date(2024, 6, 30), 1, 1, 15.0)]


def test_streaming_job_consumes_published_events(spark, run, tmp_path):
    data_dir = dataset_path("sf0.001")
    run(
        f"publish --events {table_path(data_dir, 'shop_events')} --topic {tmp_path}/topic"
    )
    run(f"stream sessions --topic {tmp_path}/topic --output {tmp_path}/sessions --once")
    sessions_df = Sessions(spark, str(tmp_path / "sessions")).result()
    assert_meets_specification(sessions_df, QUERIES["stream_sessions"], data_dir)


def test_warehouse_commands_share_tables(spark, run, landed, warehouse, tmp_path):
    database_arg = f"--database {warehouse.database.name}"
    ingest_args = (
        f"--drops {tmp_path}/drops --landing {tmp_path}/landing --run-time 2024-07-01"
    )
    run(f"hourly {ingest_args} --output {tmp_path}/reports {database_arg}")
    write_raw_drop(
        tmp_path / "drops/drop2", sales_transactions=[make_raw_sale(2, product_id=1000)]
    )
    run(f"backfill {ingest_args} {database_arg}")
    run(f"upkeep --max-files-per-bucket 0 {database_arg}")
    assert warehouse.sales().count() == 2

    topic = table_path(dataset_path("sf0.01"), "topic_messages")
    run(
        f"stream-purchases --topic {topic} --output {tmp_path}/purchases --once {database_arg}"
    )
    products_df = spark.read.parquet(str(tmp_path / "purchases")).select(
        "product_id", "product_name"
    )
    assert collect_rows(products_df.dropna().distinct()) == [(1000, "Kettle")]


def test_runs_query_by_name(spark, run, awkward, tmp_path):
    run(f"query offer_price --data {awkward} --output {tmp_path}/result")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_meets_specification(result_df, QUERIES["offer_price"], awkward)
