import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import final_plan, collect_rows, table
from tillhouse.llm.fingerprints import (
    Syncmers,
    fingerprint_similarity,
    matching_positions,
    with_fingerprints,
)


def test_anchors_match_closed_syncmers(spark):
    rng, (k, s) = random.Random(1), (24, 5)
    texts = [random_text(rng, 4000), "a" * 100]
    texts += [random_text(rng, 20, "abc")[:size] for size in range(20, 50)]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    encoded = [(text or "").encode() for _, text in rows]
    smers = {(data[i : i + s],) for data in encoded for i in range(len(data))}
    hash_by_smer = dict(
        collect_rows(
            table(spark, "inner binary", smers).select("inner", F.hash("inner"))
        )
    )

    docs = with_conflicting_columns(make_documents_df(spark, rows), "anchors")
    result = with_fingerprints(docs, Syncmers(k, s))
    assert_columns_preserved(result, "anchors")
    assert not any(
        operator in final_plan(result) for operator in ("Python", "Exchange")
    )
    for row in result.collect():
        data = (row.text or "").encode()
        hashes = [hash_by_smer[data[i : i + s]] for i in range(len(data))]
        starts = [
            i
            for i in range(len(data) - k + 1)
            if min(hashes[i : i + k - s + 1]) in (hashes[i], hashes[i + k - s])
        ]
        assert [anchor.position for anchor in row.anchors] == starts
        assert all(
            next_start - start <= k - s for start, next_start in zip(starts, starts[1:])
        )
        checksums = {zlib.crc32(data[i : i + k]) for i in starts} or {zlib.crc32(data)}
        assert row.fingerprint == "".join(
            f"{checksum:08X}" for checksum in sorted(checksums)
        )


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (random_text(rng, 800) for _ in range(3))
    pairs = [
        (text_a, text_a),
        (None, ""),
        ("a", "b"),
        (text_a, text_b),
        (text_a + text_b, text_a + text_c),
    ]
    fingerprints = map(Syncmers().fingerprint, ["one", "other"])
    scores = (
        table(spark, "one string, other string", pairs)
        .select(fingerprint_similarity(*fingerprints))
        .collect()
    )
    assert [row[0] for row in scores[:4]] == [1, 1, 0, 0] and 0.28 < scores[4][0] < 0.38


def test_shifted_passage_anchors_match_at_constant_offset(spark):
    rng = random.Random(3)
    passage = random_text(rng, 100)
    row = (
        passage,
        "x" * 7 + passage + random_text(rng, 50),
        random_text(rng, 99, "uvw")[:300] + passage,
    )
    passage_anchors, left_anchors, right_anchors = map(
        Syncmers().anchors, ["alone", "one", "other"]
    )
    df = table(spark, "alone string, one string, other string", [row])
    anchors, matches = df.select(
        passage_anchors, matching_positions(left_anchors, right_anchors)
    ).first()
    assert [match.position - 7 for match in matches] == [
        anchor.position for anchor in anchors
    ]
    assert list(
        Counter(match.other_position - match.position for match in matches)
    ) == [293]


def test_empty_input(spark):
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
