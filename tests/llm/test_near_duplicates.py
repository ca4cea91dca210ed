import random
from itertools import combinations

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_meets_specification, assert_same_rows, dataset_path
from tillhouse.llm import queries
from tillhouse.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingle_set(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_groups(rows: list, width: int) -> list[tuple]:
    shingles = [shingle_set(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if shingles[i] and 5 * len(shingles[i] & shingles[j]) >= 4 * len(
            shingles[i] | shingles[j]
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    results = []
    for (doc_id, _), doc_shingles, doc_group in zip(rows, shingles, groups):
        ids = [
            id
            for (id, _), group in zip(rows, groups)
            if group == doc_group and id is not None
        ]
        min_id = min(ids, default=None)
        results.append((doc_id, len(doc_shingles), min_id, doc_id == min_id))
    return results


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = random_words(rng, 1)[0]
    return edited


def test_groups_match_brute_force(spark, cluster_sized):
    rng = random.Random(1)
    original = random_words(rng, 200)
    passage = random_text(rng, 100)
    chain = [random_words(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    nine_words = random_words(rng, 9)
    texts = [
        *map(" ".join, chain),
        # The original is omitted; these variants' pairwise similarities straddle the threshold.
        *(
            " ".join(apply_random_edits(rng, original, rng.randint(3, 5)))
            for _ in range(120)
        ),
        *(f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(120)),
        *(" ".join(nine_words[:count]) for count in (9, 8, 6)),
        *("Two  Words", "two\nwords", "É", "é", random_text(rng, 40_000)),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (None, "TWO words")]
    result = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows), "node", "kept")
    )
    assert_same_rows(result, brute_force_groups(rows, 5))


def test_pairs_at_threshold_share_lsh_buckets_and_unrelated_pairs_do_not():
    rng = random.Random(2)
    minhash = MinHash(shingle_words=1)
    assert minhash.collections * minhash.collection_size == 72

    def count_collisions(left: list[str], right: list[str]) -> int:
        first, second = minhash.signatures(
            [" ".join(left).encode(), " ".join(right).encode()]
        )
        return (first[2] == second[2]).sum()

    texts = [[str(rng.random()) for _ in range(50)] for _ in range(2000)]
    counts = [count_collisions(text[:45], text[5:]) for text in texts]
    assert min(counts) >= 2
    assert abs(np.mean(counts) - 24 * 0.512) < 0.3
    assert abs(np.var(counts) - 24 * 0.512 * 0.488) < 0.7
    assert not any(count_collisions(*pair) for pair in zip(texts, texts[1:]))


def test_keeps_one_document_per_duplicate_group(spark):
    text = random_text(random.Random(3), 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (5, None),
        (6, ""),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        result.select("doc_id", "text"), [(2, text + " more"), (5, None), (6, "")]
    )
    assert_columns_preserved(result)


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_meets_specification(spark):
    query = queries.near_duplicates
    data_dir = dataset_path("sf0.001")
    assert_meets_specification(query(spark, data_dir), query, data_dir)
