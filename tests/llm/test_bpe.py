import hashlib
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    read_dataset_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset_path, table
from tillhouse.llm import queries
from tillhouse.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tillhouse.llm.merge_rules import MergeRules
from tillhouse.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def assert_matches_reference_tokenizer(
    codec: BytePairCodec, reference: Tokenizer, texts: list[str]
) -> None:
    for text, packed in zip(
        texts, codec.encode([text.encode() for text in texts]), strict=True
    ):
        token_ids = np.frombuffer(packed, "<u4")
        assert (
            token_ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        )
        assert codec.decode(token_ids) == text


@settings(deadline=None)
@for_all(st.lists(st.text() | st.text(" \n\x1c\x85'stdae01=é")))
def test_encoding_matches_reference_on_arbitrary_text(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_encoding_matches_reference_on_repeats_long_words_and_unicode(codec, library):
    rng = random.Random(1)
    texts = [
        unit * count
        for unit in ("a", " ", "=", "ab", "0", "é")
        for count in range(1, 140)
    ]
    texts += [
        "".join(rng.choices("etaoin", k=50_000)),
        "<|endoftext|>" * 2 + " <|endoftext",
    ]
    texts += ["".join(rng.choices("  \n\xa0\u2003'sé1.", k=12)) for _ in range(5000)]
    code_points = [*range(1, 0xD800, 7), *range(0xE000, 0x40000, 7)]
    texts += ["".join(f"a{chr(code_point)}1" for code_point in code_points)]
    assert_matches_reference_tokenizer(codec, library, texts)


def test_token_pair_is_compatible_iff_it_encodes_to_itself():
    rules = MergeRules(
        [(b"a", b"a"), (b"b", b"a"), (b"a", b"b"), (b"aa", b"b"), (b"ba", b"ba")]
    )
    pairs = list(product([97, 98, *range(256, 261)], repeat=2))
    for (left, right), is_compatible in zip(
        pairs, rules.compatible(*np.array(pairs).T)
    ):
        word = np.frombuffer(rules.tokens[left] + rules.tokens[right], np.uint8)
        merged = rules.merge(word, np.array([0]), np.array([len(word)]))
        assert is_compatible == (merged[merged >= 0].tolist() == [left, right])


def test_encoding_skips_unreachable_tokens():
    rules = MergeRules([(b"a", b"a"), (b"b", b"a"), (b"ba", b"aa")])
    assert [rules.tokens[token] for token in rules.encode([b"baaa"])[0]] == [
        b"b",
        b"aa",
        b"a",
    ]


def test_falls_back_to_merge_only_for_words_that_fail_fast_path(monkeypatch):
    rules = MergeRules([(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")])
    merge, merge_offsets = rules.merge, []
    monkeypatch.setattr(
        rules, "merge", lambda *args: merge_offsets.extend(args[1]) or merge(*args)
    )
    tokens, counts = rules.encode([b"abd", b"abc"])
    assert [rules.tokens[token] for token in tokens] == [b"ab", b"d", b"a", b"bc"]
    assert counts.tolist() == [2, 2] and merge_offsets == [3]


def test_encode_decode_round_trip(spark, codec, library):
    rows = [*EDGE_CASE_DOCUMENTS, (1, random_text(random.Random(2), 250_000, "the"))]
    encoded = encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens"), codec
    )
    assert_columns_preserved(encoded, "n_tokens")
    decoded = decode_documents(encoded.drop("text"), codec).select(
        "doc_id", "text", "token_ids"
    )
    expected = [
        (doc_id, text or "", library.encode(text or "").ids) for doc_id, text in rows
    ]
    assert_same_rows(decoded, expected)


def test_decoding_handles_null_ids_invalid_ids_and_partial_utf8(spark, codec, library):
    truncated_ids = library.encode("🙂").ids[:1]
    rows = [(None,), ([],), ([64, None, -1, 10**6, 65],), (truncated_ids,)]
    decoded = decode_documents(table(spark, "token_ids array<int>", rows), codec)
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        "ab",
        library.decode(truncated_ids),
    ]


def test_empty_input(spark, codec):
    assert encode_documents(make_documents_df(spark, []), codec).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_query_matches_reference_tokenizer(spark, library):
    def summarize(text: str) -> tuple:
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc["doc_id"], *summarize(doc["text"])) for doc in read_dataset_rows("sf0.001")
    ]
    assert_same_rows(
        queries.byte_pair_round_trip(spark, dataset_path("sf0.001")), expected
    )
