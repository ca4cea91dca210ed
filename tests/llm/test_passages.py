import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    read_dataset_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset_path
from tillhouse.llm import burrows_wheeler, queries
from tillhouse.llm.passages import find_repeated_passages, remove_repeated_passages


def brute_force_passages(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[pos : pos + length] for doc in encoded for pos in range(len(doc))
    )
    results = []
    for doc in encoded:
        mask = bytearray(len(doc))
        for pos in range(len(doc) - length + 1):
            if counts[doc[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                spans,
                bytes(byte for byte, is_repeated in zip(doc, mask) if not is_repeated),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    actual_df = find_repeated_passages(
        make_documents_df(spark, rows), length, **options
    )
    expected = brute_force_passages([text for _, text in rows], length)
    assert_same_rows(
        actual_df, [(*row, *result) for row, result in zip(rows, expected)]
    )


@settings(deadline=None)
@for_all(
    st.binary(max_size=60) | st.text("ab", max_size=200).map(str.encode),
    st.integers(1, 40),
)
def test_lcp_array_matches_brute_force_up_to_limit(block, limit):
    symbols = burrows_wheeler.terminated_symbols(block)
    suffix_array = burrows_wheeler.suffix_array(symbols)
    suffixes = [block[start:] for start in suffix_array]
    assert suffixes == sorted(block[start:] for start in range(len(block) + 1))
    expected_lcp = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    actual_lcp = burrows_wheeler.lcp_array(symbols[suffix_array - 1], limit)
    assert actual_lcp.tolist() == np.minimum(expected_lcp, limit).tolist()


def test_varied_repeat_patterns_match_brute_force(spark, cluster_sized):
    rng = random.Random(1)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 50_000)
    at_threshold = random_text(rng, 99, "rstuv")[:200]
    below_threshold = random_text(rng, 99, "rstuv")[:199]
    texts = [
        *(
            f"{random_text(rng, count)} {passage} {random_text(rng, 30)}"
            for count in range(0, 60, 7)
        ),
        *(
            f"{marker}{part}{marker}"
            for marker in "12"
            for part in (at_threshold, below_threshold)
        ),
        at_threshold[:120],
        at_threshold[120:],
        "z" * 200,
        "y" * 201,
        "xw" * 40_000,
        (random_text(rng, 50) + "|") * 2,
        long_text,
        long_text[60_000:70_000],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS], 200)


def test_skewed_anchors_are_split_across_blocks_without_losing_matches(spark):
    rng = random.Random(2)
    line = random_text(rng, 4)
    passage = random_text(rng, 12)
    texts = [
        f"{random_text(rng, 9)}{shared}{random_text(rng, 9)}"
        for shared in [line, passage] * 100
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 40, anchor_bytes=300)


def test_very_short_windows(spark):
    rng = random.Random(3)
    assert_matches_brute_force(
        spark, [(id, random_text(rng, 6)) for id in range(30)] + EDGE_CASE_DOCUMENTS, 3
    )


def test_removal_produces_valid_utf8_and_preserves_other_columns(spark):
    passage = random_text(random.Random(4), 60)
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"cũ{passage}èd"),
        (3, f" {passage}"),
        (4, None),
        (5, ""),
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, "ab"), (2, "cd"), (4, None), (5, "")]
    )
    assert_columns_preserved(cleaned_df)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_rejects_length_exceeding_block_size(spark):
    with pytest.raises(ValueError):
        find_repeated_passages(make_documents_df(spark, []), 2**21)


def test_repeated_passages_query_matches_brute_force(spark):
    docs = read_dataset_rows("sf0.001")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc, (spans, cleaned) in zip(
            docs, brute_force_passages([doc["text"] for doc in docs], 200)
        )
        for size in [len(doc["text"].encode())]
    ]
    assert_same_rows(
        queries.repeated_passages(spark, dataset_path("sf0.001")), expected
    )
