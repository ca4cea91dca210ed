from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_raw_sale,
    collect_rows,
    table,
    utc,
    write_raw_drop,
)
from tillhouse.feeds import FEEDS, TRANSACTIONS
from tillhouse.operators.star import DIM_CUSTOMER, DIM_PRODUCT, DIM_SALES, FACT_SALES
from tillhouse.plans import hourly
from tillhouse.plans.backfill import backfill_drops
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.catalog import Database

RUN_TIME = utc("2024-07-01 13:30")
LINEAGE = {"load_date": "2024-07-01", "load_source": "source1"}
DIMENSION_ROWS = {
    "branches": [{"branch_id": "1"}, {"branch_id": "01"}],
    "sales_agents": [{"sales_person_id": "1", "name": "Ann"}, {"name": "Nobody"}],
}


def fail(*args):
    raise ConnectionError("outage")


def run_hourly(warehouse, folder):
    paths = [str(folder / name) for name in ("drops", "landing", "reports")]
    return hourly.run_hourly(warehouse, *paths, RUN_TIME)


def backfill(warehouse, folder, run_time=RUN_TIME):
    return backfill_drops(
        warehouse, str(folder / "drops"), str(folder / "landing"), run_time
    )


@pytest.mark.parametrize(
    ("owner", "stage"), [(Warehouse, "quarantine"), (hourly, "write_marketing_reports")]
)
def test_hourly_pipeline_can_be_retried_after_stage_failure(
    warehouse, tmp_path, owner, stage
):
    sales = [
        make_raw_sale(1, offer_2="yes"),
        make_raw_sale("1.0", offer_2="yes"),
        make_raw_sale(2),
        make_raw_sale("x"),
    ]
    write_raw_drop(tmp_path / "drops/drop1", sales_transactions=sales, **DIMENSION_ROWS)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, stage, fail)
        run_hourly(warehouse, tmp_path)

    dimension_counts = [("branches", 2, 0, 1, 1), ("sales_agents", 2, 1, 0, 1)]
    assert_same_rows(
        run_hourly(warehouse, tmp_path),
        [*dimension_counts, ("sales_transactions", 4, 1, 1, 2)],
    )
    assert warehouse.read(FACT_SALES).count() == 2
    assert warehouse.rejects(TRANSACTIONS).count() == 1
    assert read_csv_rows(tmp_path / "reports/daily_dump_2024-07-01") == [
        ["Ann", "Kettle", "125.0000"]
    ]
    assert len(list((tmp_path / "reports").glob("*_01-07-2024"))) == 4


def test_nothing_is_loaded_if_feed_is_missing(warehouse, tmp_path):
    write_raw_drop(
        tmp_path / "drops/drop1", sales_transactions=[make_raw_sale(1)], branches=[]
    )
    with pytest.raises(FileNotFoundError, match="sales_agents"):
        run_hourly(warehouse, tmp_path)
    assert not warehouse.database.has(FACT_SALES.name)


def test_backfill_prefers_lower_numbered_drops_and_resumes_after_failure(
    warehouse, tmp_path
):
    write_raw_drop(
        tmp_path / "past/drops/drop1",
        sales_transactions=[make_raw_sale(1, units=1)],
        **DIMENSION_ROWS,
    )
    run_hourly(warehouse, tmp_path / "past")
    drops = {
        2: [
            make_raw_sale(1, units=0),
            make_raw_sale(2, units=9),
            make_raw_sale(3, branch_id="x"),
        ],
        9: [
            make_raw_sale(2, units=5),
            make_raw_sale(3, units=7, product_id=2, product_name="Wok"),
        ],
        10: [
            make_raw_sale(3, units=2, product_id=2),
            make_raw_sale(4, product_id=2, product_name="Pan"),
        ],
    }

    write_raw_drop(tmp_path / "drops/drop2", sales_transactions=drops.pop(2))
    assert_same_rows(backfill(warehouse, tmp_path), [(2, 2, 1)])
    for drop_number, sales in drops.items():
        write_raw_drop(tmp_path / f"drops/drop{drop_number}", sales_transactions=sales)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "store", fail)
        backfill(warehouse, tmp_path)

    assert_same_rows(backfill(warehouse, tmp_path), [(2, 2, 2), (3, 9, 2), (4, 10, 1)])
    fact_df = warehouse.read(FACT_SALES).select("transaction_id", "units")
    assert_same_rows(fact_df, [(1, 1), (2, 9), (3, 7), (4, 1)])
    assert_same_rows(
        warehouse.read(DIM_PRODUCT).select("product_name"), [("Kettle",), ("Wok",)]
    )
    assert (
        warehouse.rejects(TRANSACTIONS).filter("malformed_ids = 'branch_id=x'").count()
        == 1
    )
    assert (
        len(list(tmp_path.glob("landing/2024/day183/hour14/drop*/sales_transactions")))
        == 3
    )


def test_backfill_without_pending_drops_is_noop(warehouse, tmp_path):
    assert backfill(warehouse, tmp_path).isEmpty()


def test_backfill_matches_sequential_loads_and_is_idempotent(
    spark, warehouse, tmp_path
):
    drops = [
        [make_raw_sale(1), make_raw_sale(1, units=5), make_raw_sale("x")],
        [
            make_raw_sale(1, product_id=2, customer_id=2),
            make_raw_sale(2, product_name="Apple"),
        ],
    ]
    sequential_warehouse = Warehouse(Database.in_workspace(spark))
    for drop_number, sales in enumerate(drops):
        write_raw_drop(tmp_path / f"drops/drop{drop_number}", sales_transactions=sales)
        rows = [
            {column: str(value) for column, value in sale.items()} | LINEAGE
            for sale in sales
        ]
        sequential_warehouse.load(
            {TRANSACTIONS: table(spark, TRANSACTIONS.landed_schema, rows)}
        )
    for run_time in (RUN_TIME, RUN_TIME + timedelta(days=1)):
        assert_same_rows(
            backfill(warehouse, tmp_path, run_time), [(1, 0, 3), (2, 1, 1)]
        )
    for star_table in (FACT_SALES, DIM_SALES, DIM_PRODUCT, DIM_CUSTOMER):
        assert_same_rows(
            warehouse.read(star_table),
            collect_rows(sequential_warehouse.read(star_table)),
        )
    assert_same_rows(
        warehouse.rejects(TRANSACTIONS),
        collect_rows(sequential_warehouse.rejects(TRANSACTIONS)),
    )
    assert [day_dir.name for day_dir in (tmp_path / "landing/2024").iterdir()] == [
        "day183"
    ]


def test_hourly_reconciliation_includes_malformed_records(warehouse, tmp_path):
    write_raw_drop(
        tmp_path / "drops/drop1",
        sales_transactions=[make_raw_sale(1)],
        **DIMENSION_ROWS,
    )
    with open(tmp_path / "drops/drop1/branches_raw.csv", "a") as file:
        # The truncated record is synthetic test data.
        file.write('2,"Cut\n3,Ayr,,A\n')
    assert collect_rows(run_hourly(warehouse, tmp_path))[0] == ("branches", 4, 1, 1, 2)


def format_landed_line(feed, row: dict) -> str:
    return ",".join(
        str((LINEAGE | row).get(column, "")) for column in feed.landed_columns
    )


def test_load_supports_legacy_tables_and_landing_files(spark, warehouse, tmp_path):
    fact_sales_schema = """transaction_id bigint, customer_id bigint, sales_agent_id bigint, branch_id bigint,
        product_id bigint, offer string, units int, unit_price double,
        total_paid_price_after_discount double"""
    dim_sales_schema = """transaction_id bigint, transaction_date timestamp, is_online boolean,
        payment_method string, shipping_address string, load_date timestamp, load_source string"""
    dim_customer_schema = """customer_id bigint, customer_fname string, cusomter_lname string,
        cusomter_email string, load_date timestamp, load_source string"""
    legacy_schemas = {
        FACT_SALES: fact_sales_schema,
        DIM_SALES: dim_sales_schema,
        DIM_CUSTOMER: dim_customer_schema,
    }
    for star_table, schema in legacy_schemas.items():
        warehouse.database.append(
            star_table.name, table(spark, schema, [(1,), (1,), (None,)])
        )
    sales = [
        make_raw_sale(1),
        make_raw_sale(2, customer_id=2, cusomter_lname="Lee", offer_1="true"),
    ]
    for feed in FEEDS:
        header = ",".join(feed.landed_columns).replace("cusomter_l", "customer_l")
        lines = [
            format_landed_line(feed, row)
            for row in DIMENSION_ROWS.get(feed.name, sales)
        ]
        (tmp_path / f"{feed.name}.csv").write_text("\n".join([header, *lines]))

    for expected_stats in ((2, 1), (2, 0)):
        stats_by_table = hourly.load_and_report(
            warehouse, str(tmp_path), str(tmp_path), date(2024, 7, 1)
        )
        assert stats_by_table[FACT_SALES.name] == expected_stats
    for star_table, schema in legacy_schemas.items():
        assert (
            warehouse.database.read(star_table.name).dtypes
            == table(spark, schema, []).dtypes
        )
        assert_same_rows(
            warehouse.read(star_table).select(star_table.key),
            [(1,), (1,), (None,), (2,)],
        )
    assert collect_rows(
        warehouse.read(DIM_CUSTOMER).select("customer_lname").dropna()
    ) == [("Lee",)]
    assert read_csv_rows(tmp_path / "daily_dump_2024-07-01") == [
        ["Ann", "Kettle", "15.0"]
    ]
