"""Test that the parallel CSV reader matches a sequential parser on synthetic files."""

import csv
import re
from random import Random

import pytest

from tests.support import assert_same_rows
from tillhouse.sources.csv_lines import CsvLines

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*)'
RECORD_PATTERN = re.compile(rf"{FIELD_PATTERN},{FIELD_PATTERN},{FIELD_PATTERN}(?=\n)")


def parse_sequentially(text: str) -> list[tuple]:
    rows, pos = [], 0
    while pos < len(text):
        if record := RECORD_PATTERN.match(text, pos):
            (fields,) = csv.reader([record.group()])
            rows.append((record.group(), False, *(field or None for field in fields)))
            pos = record.end() + 1
        else:
            line = text[pos : text.index("\n", pos)]
            rows += [(line, True, None, None, None)] * bool(line)
            pos += len(line) + 1
    return rows


@pytest.fixture(params=["64m", "150"])
def split_bytes(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_parallel_reader_matches_sequential_parser_on_arbitrary_quoting(
    spark, tmp_path, split_bytes
):
    rng = Random(0)
    lines = [
        "a,b,c",
        'a,"b',
        'a,b,"',
        '",c',
        '"',
        '",b,"',
        'b",c',
        "",
        "x",
        '"a""",,""',
        'a,b,c"',
    ]
    texts = [
        "\n".join(rng.choices(lines, k=900)) + "\n",
        "".join(rng.choices('",,\na', k=2000)) + "\n",
        '",b,"\n' * 3 + 'a,b,"\n' * 71 + 'a,"' + "long\n" * 200 + '",c\n',
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    records_df = CsvLines(spark, [str(tmp_path)]).records(["a", "b", "c"]).drop("file")
    assert_same_rows(
        records_df, [row for text in texts for row in parse_sequentially(text)]
    )
