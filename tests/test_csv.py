import csv
import io
from datetime import date
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    read_csv_rows,
    dataset_path,
    collect_rows,
    table,
    utc,
)
from tillhouse.dataset import read_table
from tillhouse.feeds import TRANSACTIONS
from tillhouse.operators.records import split_records
from tillhouse.plans.ingest import parse_landed_records
from tillhouse.plans.queries import landing_csv_parse
from tillhouse.sources.csv_files import read_csv, write_csv, write_single_csv


@pytest.mark.parametrize("separator", [",", ";"])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, separator):
    rng, alphabet = Random(0), "a\"',;\\\n\r\t #é\x00﻿"
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(3000)
    ]
    df = table(spark, "a string, b string, c string", rows)
    output_dir = str(tmp_path / "out")
    write_csv(df, output_dir, separator=separator)
    assert_same_rows(
        read_csv(spark, output_dir, df.schema, separator=separator),
        [tuple(value or None for value in row) for row in rows],
    )


def test_infers_schema_from_all_rows(spark, tmp_path):
    lines = [
        "id;price;flag;day;time;nothing",
        *["1;2;true;2024-01-01;2024-01-01 10:00:00;"] * 2000,
    ]
    (tmp_path / "feed.csv").write_text(
        "\n".join([*lines, "3000000000;2.5;false;2024-01-02;;"])
    )
    inferred_df = read_csv(spark, str(tmp_path), separator=";")
    expected_types = ["bigint", "double", "boolean", "date", "timestamp", "string"]
    assert [dtype for _, dtype in inferred_df.dtypes] == expected_types
    assert collect_rows(inferred_df)[0] == (
        1,
        2.0,
        True,
        date(2024, 1, 1),
        utc("2024-01-01 10:00"),
        None,
    )


def test_headerless_file_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("1,x\n")
    assert collect_rows(
        read_csv(spark, str(tmp_path), "a int, b string", header=False)
    ) == [(1, "x")]


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,2,3\n"])
def test_read_fails_on_mismatched_header_or_malformed_record(spark, tmp_path, text):
    (tmp_path / "feed.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="CSV header does not conform|MALFORMED"):
        read_csv(spark, str(tmp_path), "a string, b string").collect()


def test_overwrites_existing_output_only_when_replace_is_set(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_csv(spark.range(1), str(output_dir))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(5, 6), str(output_dir))
    write_csv(spark.range(5, 6), str(output_dir), replace=True)
    assert read_csv_rows(output_dir) == [["5"]]


def test_write_single_csv_merges_all_partitions(spark, tmp_path):
    write_single_csv(spark.range(100, numPartitions=8), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 1
    assert len(read_csv_rows(tmp_path)) == 100


@pytest.mark.parametrize("source", ["awkward", "sf0.01"])
def test_landed_record_parsing_matches_csv_module(spark, awkward, source):
    data_dir = awkward if source == "awkward" else dataset_path(source)
    num_columns = len(TRANSACTIONS.landed_columns)
    expected = []
    for path, record_no, text in collect_rows(
        read_table(spark, data_dir, "landing_records")
    ):
        if text not in ("", ",".join(TRANSACTIONS.landed_columns)):
            (fields,) = csv.reader(io.StringIO(text, newline=""))
            values = (
                [field or None for field in fields]
                if len(fields) == num_columns
                else [None] * num_columns
            )
            expected.append((path, record_no, len(fields) != num_columns, *values))
    assert_same_rows(landing_csv_parse(spark, data_dir), expected)


def test_long_quoted_field_is_not_truncated(spark):
    value = 'say "hi", ' * 50_000
    records_df = table(
        spark, "text string", [('1,"' + value.replace('"', '""') + '"',)]
    )
    assert collect_rows(split_records(records_df, "text", ["a", "b"]).drop("text")) == [
        (False, "1", value)
    ]


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    rows = [("f", 1, "," * 22), ("f", 2, "too,short")]
    records_df = table(
        spark, "file_path string, record_no bigint, record_text string", rows
    )
    parse_landed_records(TRANSACTIONS, records_df, str(tmp_path / "quarantine"))
    assert collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == rows[1:]
