"""Shared test helpers for Spark sessions, assertions and sample data."""

import csv
import math
import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.dataset import SCHEMAS
from tillhouse.feeds import FEEDS, TRANSACTIONS
from tillhouse.specs import get_spec_sql, with_common_ctes


def start_session(tmp_dir: Path) -> SparkSession:
    """Start a local Spark session in a non-UTC time zone to expose session time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_transaction(transaction_id: int | None, **overrides) -> dict:
    return {
        "transaction_id": transaction_id,
        "transaction_date": utc("2024-01-15 10:00"),
        "customer_id": 1,
        "sales_agent_id": 1,
        "branch_id": 1,
        "product_id": 1,
        "product_name": "Kettle",
        "units": 1,
        "unit_price": Decimal(100),
        "load_date": date(2024, 1, 15),
        "load_source": "source1",
    } | overrides


def make_transactions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, SCHEMAS[TRANSACTIONS.name], rows)


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to UTC."""
    return [
        tuple(map(_normalize_value, row.values())) for row in df.toArrow().to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against a dataset's tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def reference_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, with_common_ctes(sql))[1]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return exact_values, [
        float(value) for value in row if isinstance(value, float | Decimal)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a small float tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_meets_specification(
    result_df: DataFrame, query: Callable, data_dir: str
) -> None:
    columns, rows = run_sql(data_dir, get_spec_sql(query))
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_same_rows(result_df, rows)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def write_raw_drop(folder: Path, **feeds: list[dict]) -> None:
    """Write a raw drop in the shops' source format: one CSV file per feed, with CRLF line endings."""
    folder.mkdir(parents=True)
    for feed in FEEDS:
        if feed.name in feeds:
            with open(
                folder / f"{feed.name}_raw.csv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(file, feed.columns)
                writer.writeheader()
                writer.writerows(feeds[feed.name])


def make_raw_sale(transaction_id: object, **overrides) -> dict:
    return {
        "transaction_id": transaction_id,
        "transaction_date": "2024-06-30 10:00:00",
        "customer_id": 1,
        "sales_agent_id": 1,
        "branch_id": 1,
        "product_id": 1,
        "product_name": "Kettle",
        "units": 1,
        "unit_price": "100",
    } | overrides


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Read records from a folder's CSV files in filename order, skipping headers."""
    records = []
    for path in sorted(folder.glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, counting ties as 0.5."""
    negative_scores = sorted(
        score for score, is_positive in scores_and_labels if not is_positive
    )
    concordant_counts = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for score, is_positive in scores_and_labels
        if is_positive
    ]
    return sum(concordant_counts) / (len(concordant_counts) * len(negative_scores))
