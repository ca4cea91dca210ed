import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_dataset_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset_path, table
from tillhouse.llm import queries
from tillhouse.llm.perfect_hash import PerfectHash
from tillhouse.llm.pieces import PretokenCache
from tillhouse.llm.token_store import TokenStore, write_token_store
from tillhouse.llm.tokenizing import PackingTokenizer, resolve_tokenizer_path


def reference_token_ids(
    texts: list[str | None], name: str = queries.WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.fixture
def tokenizer() -> PackingTokenizer:
    return PackingTokenizer(resolve_tokenizer_path(queries.WORD_TOKENIZER), end_id=2)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_serializes_compactly(count):
    keys = np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    perfect_hash, size = PerfectHash.read(serialized + b"entries follow")
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert size == len(serialized) <= count / 2 + 100


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_packed_ids_match_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *" \t\n\x0b\x1c\x85 ́aAΣİé1.'<",
        "'s",
        "'LL",
        "<|endoftext|>",
        "the",
        "🙂",
    ]
    fragments += ["<|ENDOFTEXT|>", "ß", "í", "×", "\u3000"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += [f"a{chr(code)}b {chr(code)}! 1{chr(code)}</w>" for code in range(0x180)]
    packed = PackingTokenizer(resolve_tokenizer_path(name), 2).encode(
        [text.encode() for text in texts]
    )
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in packed
    ] == reference_token_ids(texts, name)


def test_cache_retains_recent_pretokens_and_evicts_old_entries():
    misses = []
    cache = PretokenCache(
        lambda pretokens: misses.extend(pretokens) or pretokens,
        pa.binary(),
        capacity=30,
    )
    for rare_value in [*range(100), 0]:
        texts = [b"", b"common %d" % rare_value]
        assert cache.joined(texts) == texts
    assert (misses.count(b"common"), misses.count(b" 0")) == (1, 2)


def test_store_preserves_token_order_and_indexes_every_document(
    spark, tmp_path, tokenizer
):
    rng = random.Random(2)
    rows = [(id, random_text(rng, 20)) for id in rng.sample(range(5000), 300)]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (5001, "long words " * 150_000),
        (5002, "and then some"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "serial", "shard"
    )
    write_token_store(
        docs_df, str(tmp_path), tokenizer, shard_bytes=1000, keys_per_index_part=50
    )
    store = TokenStore.open(str(tmp_path))
    stored_rows = store.read(spark).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]

    expected = zip(
        [id for id, _ in rows], reference_token_ids([text for _, text in rows])
    )
    assert_same_rows(zip([row.doc_id for row in stored_rows], token_ids), expected)
    sorted_doc_ids = sorted(id for id, _ in rows if id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_doc_ids, None, None]
    assert [row.start for row in stored_rows] == [0, *accumulate(map(len, token_ids))][
        :-1
    ]
    shards = [
        np.fromfile(path.removeprefix("file:"), store.id_type)
        for path in store.shard_files()
    ]
    assert len(shards) > 8 and np.concatenate(shards).tolist() == [
        id for ids in token_ids for id in ids
    ]
    assert [
        store.get(row.doc_id, row.occurrence).tolist() for row in stored_rows
    ] == token_ids

    assert all(store.get(missing_id) is None for missing_id in range(10_000, 10_500))
    lookup_keys_df = table(
        spark, "doc_id int, occurrence int", [(9006, 1), (9006, 2), (10_000, 0)]
    )
    assert_same_rows(
        store.fetch(lookup_keys_df).select("doc_id", "occurrence"), [(9006, 1)]
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), tokenizer)


def test_ignores_files_from_failed_write(spark, tmp_path, tokenizer):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / f"{1:016x}.bin").write_bytes(b"cut off")
    store = write_token_store(
        make_documents_df(spark, [(1, "whole")]), str(tmp_path), tokenizer
    )
    assert len(store.shard_files()) == 1 and [
        store.get(1).tolist()
    ] == reference_token_ids(["whole"])


def test_empty_input(spark, tmp_path, tokenizer):
    store = write_token_store(make_documents_df(spark, []), str(tmp_path), tokenizer)
    assert (
        store.read(spark).collect() == store.shard_files() == []
        and store.get(1) is None
    )


def test_stored_tokens_query_matches_reference_tokenizer(spark):
    docs = sorted(read_dataset_rows("sf0.001"), key=lambda doc: doc["doc_id"])
    token_ids = reference_token_ids([doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], end - len(ids), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, end in zip(docs, token_ids, accumulate(map(len, token_ids)))
    ]
    assert_same_rows(queries.stored_tokens(spark, dataset_path("sf0.001")), expected)
