import random

import pytest

from tests.llm.corpus import random_text
from tests.support import assert_same_rows, table
from tillhouse.llm import queries
from tillhouse.llm.cli import main
from tillhouse.llm.token_store import TokenStore
from tillhouse.llm.tokenizing import resolve_tokenizer_path

SCHEMA = """doc_id long, text string, lang string, source string, toxic int,
    vec_id long, embedding array<float>"""
ROWS = [
    (i, random_text(random.Random(i % 5), 60), "xx", "web", 0, i, [i, 1])
    for i in range(6)
]


@pytest.fixture
def run(spark, tmp_path):
    table(spark, SCHEMA, ROWS).write.parquet(f"{tmp_path}/in")

    def run_command(command: str, source: str = "in", target: str = "out") -> str:
        path_args = [
            "--input",
            f"{tmp_path}/{source}",
            "--output",
            f"{tmp_path}/{target}",
        ]
        main([*command.format(folder=tmp_path).split(), *path_args], spark)
        return path_args[-1]

    return run_command


@pytest.mark.parametrize(
    ("command", "column", "rows"),
    [
        ("languages", "lang_pred", 6),
        ("toxicity --labels {folder}/in --terms dunce", "matches", 6),
        ("near-dedup --threshold 0.9", "text", 5),
        ("cut-passages --min-length 50", "text", 4),
        ("fingerprint", "anchors", 6),
        ('mix --weights {{"web":1}} --share 2', "copies", 12),
        ("shard --shards 2 --together md5(text)", "slot", 6),
        ("search --queries vec_id<2 --k 3", "rank", 6),
    ],
)
def test_command_writes_output_table(spark, run, command, column, rows):
    assert spark.read.parquet(run(command)).select(column).dropna().count() == rows


def test_encode_decode_and_store_tokens_are_consistent(spark, run):
    tokenizer_arg = f"--tokenizer {resolve_tokenizer_path(queries.BYTE_TOKENIZER)}"
    encoded = spark.read.parquet(run(f"encode {tokenizer_arg}", target="ids")).first()
    decoded = spark.read.parquet(run(f"decode {tokenizer_arg}", source="ids"))
    assert_same_rows(decoded.select("doc_id", "text"), [row[:2] for row in ROWS])
    store = TokenStore.open(
        run(f"store-tokens {tokenizer_arg} --end-id 70000", target="store")
    )
    assert store.get(encoded.doc_id).tolist() == [*encoded.token_ids, 70_000]
