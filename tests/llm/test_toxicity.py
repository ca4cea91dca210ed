"""Tests for toxicity scoring. The insults are synthetic test data."""

import random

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
from tests.support import dataset_path, roc_auc, table
from tillhouse.llm import queries
from tillhouse.llm.lexicon import NO_MATCH, Lexicon, allowed_edits
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(source: str, target: str) -> int:
    costs = np.add.outer(range(len(source) + 1), range(len(target) + 1))
    for i, j in np.ndindex(len(source), len(target)):
        candidates = [
            costs[i, j] + (source[i] != target[j]),
            costs[i, j + 1] + 1,
            costs[i + 1, j] + 1,
        ]
        if i and j and (source[i], source[i - 1]) == (target[j - 1], target[j]):
            candidates.append(costs[i - 1, j - 1] + 1)
        costs[i + 1, j + 1] = min(candidates)
    return costs[-1, -1]


def min_edit_distance(word: str, terms: list[str]) -> int:
    distances = {term: edit_distance(word, term) for term in terms}
    candidates = [
        distance
        for term, distance in distances.items()
        if distance <= allowed_edits(term)
    ]
    candidates += [
        1 for term in terms if term.endswith("*") and word.startswith(term[:-1])
    ]
    for stem in (term for term in terms if term.endswith("*")):
        prefix_distance = min(
            edit_distance(word[:end], stem[:-1]) for end in range(len(word) + 1)
        )
        candidates += [prefix_distance + 1] * int(
            prefix_distance <= allowed_edits(stem)
        )
    return min(candidates, default=NO_MATCH)


def scores(model: ToxicityModel, *texts: str) -> list[float]:
    return [score for score, _ in model.score([text.encode() for text in texts])]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    rows = [
        (id, f"{random_text(rng, 60)} dance {random_text(rng, 20)}")
        for id in range(200)
    ]
    for id in range(200, 230):
        inflections = " ".join(
            f"zorb{suffix}" for suffix in random_text(rng, 3).split()
        )
        rows.append(
            (
                id,
                f"{random_text(rng, 60)} dunce {inflections} nincompoop {random_text(rng, 9)}",
            )
        )
    rows += [(id, f"{rows[200][1]} wombat {id}") for id in range(300, 340)]
    labels = [(id, int(id >= 200)) for id, _ in rows] + [
        (None, 1),
        (5, None),
        (200, 0),
        (9001, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + rows[:9] + EDGE_CASE_DOCUMENTS), "toxic"
    )
    return train_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))


@settings(deadline=None)
@for_all(
    st.lists(
        st.text("abé", min_size=1, max_size=12) | st.text("ab", min_size=9, max_size=11)
    ),
    st.lists(st.text("ab", min_size=4, max_size=6), max_size=1),
    st.lists(
        st.text("abéz", max_size=13) | st.text("ab", min_size=8, max_size=12),
        max_size=12,
    ),
)
def test_lexicon_automata_match_reference_edit_distance(terms, stems, words):
    terms += [stem + "*" for stem in stems]
    assert Lexicon(terms).distances(words).tolist() == [
        min_edit_distance(word, terms) for word in words
    ]


def test_detects_misspelled_masked_and_inflected_terms(model):
    insults = ["DUNCE", "dunse", "dnuce", "dunc3", "d*nce", "nincumpop", "zorbz"]
    assert min(scores(model, *[f"you {insult}" for insult in insults])) > 0.5
    assert max(scores(model, "you dance", "a fine wombat", "", "z" * 999)) < 0.5


def test_detects_short_terms_and_long_stems_when_misspelled_or_masked():
    model = ToxicityModel(
        Lexicon(["zorb", "aes", "blorfen*"]), harmless=frozenset({"sorb"})
    )
    insults = [
        "z*rb",
        "z**b",
        "zorbb",
        "zurb",
        "a*s",
        "blurfening",
        "bl**fens",
        "so**zorb**",
    ]
    assert min(scores(model, *[f"you {insult}" for insult in insults])) > 0.5
    assert (
        max(scores(model, "you sorb", "you aer", "you x**b", "you 4*5", "you ****"))
        < 0.5
    )


def test_training_retains_examples_that_only_share_a_passage(spark):
    rng = random.Random(2)
    passages = [random_text(rng, 60) for _ in range(30)]
    texts = [
        f"{passage} {random_text(rng, 12)}{suffix}"
        for suffix in ("", " dunce")
        for passage in passages
    ]
    labels_df = table(spark, LABELS_SCHEMA, [(id, int(id >= 30)) for id in range(60)])
    model = train_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df)
    assert model.lexicon.terms == ["dunce"]


def test_quotation_scores_lower_than_abuse(model):
    direct_abuse, third_person, mentioned, quoted, unclosed_quote = scores(
        model,
        "what a dunce you are today",
        "what a dunce he is today",
        "the word dunce is old today",
        'she wrote "you dunce" on it',
        'a 5" nail\nfor a dunce like you"',
    )
    assert direct_abuse > third_person > mentioned > quoted and quoted < 0.5 < min(
        third_person, unclosed_quote
    )


def test_scores_edge_case_documents(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "fine " * 300_000 + "dunce " * 3000)]
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows), "score"), model
    )
    assert_columns_preserved(scored_df, "score")
    *clean_rows, toxic_row = scored_df.select("score", "matches").collect()
    assert len(clean_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score < 0.5 for row in clean_rows
    )
    assert toxic_row.score > 0.5 and tuple(toxic_row.matches[0]) == (
        "dunce",
        300_000,
        0,
        1.0,
    )


def test_falls_back_to_known_terms_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    model = train_toxicity_model(
        empty_df, table(spark, LABELS_SCHEMA, []), known_terms=["Dunce"]
    )
    assert [score > 0.5 for score in scores(model, "you dunse", "hello")] == [
        True,
        False,
    ]
    assert score_toxicity(empty_df, model).collect() == []


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_dataset_rows("sf0.1", "labels")
    }
    predictions = (
        queries.toxicity_scores(spark, dataset_path("sf0.1"))
        .filter("held_out")
        .collect()
    )
    labelled = [
        (row, labels[row.doc_id]) for row in predictions if row.doc_id in labels
    ]
    # About one in fifteen documents labelled toxic contains no abusive terms.
    assert roc_auc([(row.score, toxic) for row, toxic in labelled]) > 0.96
    assert np.mean([row.predicted == toxic for row, toxic in labelled]) > 0.99
