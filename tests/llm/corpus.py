"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import dataset_path, table

Document = tuple[int | None, str | None]

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "x"),
    (9005, "Ünïcödé ΣΑΣ İ é 漢字 🙂🙂 \x00 <|endoftext|> it's 12345"),
    (9006, "a row that is there twice"),
    (9006, "a row that is there twice"),
    (9007, "one id"),
    (9007, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "the lowest id"),
]
# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "data",
    "size",
    "rank",
    "label",
    "count",
    "result",
    "id_hash",
    "_slice",
    "a.b",
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        "*",
        *[
            lit(f"own {name}").alias(name)
            for name in [*CONFLICTING_COLUMNS, *extra_cols]
        ],
    )


def assert_columns_preserved(result: DataFrame, *overwritten_cols: str) -> None:
    row = result.first()
    assert len(set(result.columns)) == len(result.columns)
    for name in [*CONFLICTING_COLUMNS, *overwritten_cols]:
        assert (row[name] == f"own {name}") != (name in overwritten_cols)


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(random_words(rng, num_words, alphabet))


def read_dataset_rows(scale: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{dataset_path(scale)}/{table_name}.parquet").to_pylist()
