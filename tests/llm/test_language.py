import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    read_dataset_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import dataset_path, table
from tillhouse.llm import queries
from tillhouse.llm.arrays import code_points
from tillhouse.llm.kneser_ney import CharacterModel, Grams, ngram_probabilities
from tillhouse.llm.language import identify_languages, train_language_identifier

SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "aeiklm", "bb": "aeorst", "cc": "бвгдео"}


def build_character_model(text: str, order: int) -> CharacterModel:
    ngrams = Grams.of([text], order)
    return CharacterModel(ngrams.distinct, np.bincount(ngrams.sequence))


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(60)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        (random_text(rng, 99, "xyz"), None),
    ]
    rows += rows[:5]
    return train_language_identifier(
        with_conflicting_columns(table(spark, SCHEMA, rows), "set_aside")
    )


def test_ngrams_ignore_case_and_symbols_and_respect_document_boundaries():
    ngrams = Grams.of(["Ab, 12 É", "?", "c"], 3)
    decoded = ["".join(map(chr, ngram)) for ngram in ngrams.distinct[ngrams.sequence]]
    assert decoded == ["  a", " ab", "ab ", "b é", " é ", "  c", " c "]
    assert ngrams.lengths.tolist() == [5, 0, 2]


@pytest.mark.parametrize("context", ["ab", " a", "zb", "zz"])
def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(context):
    model = build_character_model(random_text(random.Random(2), 200, "abcd"), 3)
    ngrams = np.column_stack(
        [np.tile(code_points(context), (2**16, 1)), np.arange(2**16)]
    )
    assert ngram_probabilities(
        [model], ngrams.astype(np.uint32)
    ).sum() == pytest.approx(1)


def test_unseen_context_backs_off_to_continuation_counts():
    model = build_character_model("qu " * 50 + "ae be ce de", 2)
    [[frequent_prob, many_contexts_prob]] = ngram_probabilities(
        [model], code_points("zuze").reshape(2, 2)
    )
    assert many_contexts_prob > frequent_prob


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    rng = random.Random(3)
    texts = [
        random_text(rng, size, alphabet)
        for alphabet in ALPHABETS.values()
        for size in (3, 250_000)
    ]
    texts += [random_text(rng, 60, "xyz"), random_text(rng, 60, "漢字かな")]
    predictions = identify_languages(
        make_documents_df(spark, enumerate(texts)), identifier
    ).collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "aa",
        "aa",
        "bb",
        "bb",
        "cc",
        "cc",
    ]
    assert [row.rejected for row in predictions] == [False] * 6 + [True] * 2
    assert all(row.rejected == (row.score < 0.5) for row in predictions)


@pytest.mark.parametrize("rare_texts", [1, 2, 5])
def test_rejects_unknown_language_when_trained_with_rare_label(spark, rare_texts):
    rng = random.Random(5)
    full_alphabet = "abcdefghijklmnopqrstuvwxyz"
    rows = [
        (random_text(rng, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(60)
    ]
    rows += [(random_text(rng, 20, full_alphabet), "rare") for _ in range(rare_texts)]
    identifier = train_language_identifier(table(spark, SCHEMA, rows))
    texts = [
        random_text(rng, 100, alphabet)
        for alphabet in ("dnpuvxyz", *ALPHABETS.values())
    ]
    predictions = identifier.identify([text.encode() for text in [*texts, rows[-1][0]]])
    assert [prediction[3] for prediction in predictions] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert np.isfinite(
        [identifier.calibrations[lang] for lang in identifier.models]
    ).all()


def test_models_too_large_to_broadcast_match_in_memory_results(spark):
    rng = random.Random(6)
    rows = [
        (random_text(rng, 99, ALPHABETS[lang]), lang) for lang in ("aa", "aa", "cc")
    ]
    texts = [random_text(rng, 30, alphabet) for alphabet in ALPHABETS.values()]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS]), "bits"
    )
    results = []
    for kwargs in ({}, {"max_grams": 40}):
        identifier = train_language_identifier(
            table(spark, SCHEMA, rows), order=3, **kwargs
        )
        predictions = identify_languages(docs, identifier).collect()
        results.append(sorted(map(tuple, predictions), key=lambda row: repr(row[:2])))
    for in_memory, from_tables in zip(*results, strict=True):
        assert from_tables == pytest.approx(in_memory)


def test_repeated_foreign_line_does_not_dominate_prediction(identifier):
    rng = random.Random(4)
    text = (
        random_text(rng, 40, ALPHABETS["aa"])
        + f"\n{random_text(rng, 5, ALPHABETS['bb'])}" * 50
    )
    assert identifier.identify([text.encode()])[0][0] == "aa"


def test_handles_edge_case_documents(spark, identifier):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 ?! ́")]), "score"
    )
    predictions = identify_languages(docs, identifier)
    assert_columns_preserved(predictions, "score")
    assert predictions.count() == docs.count()
    for row in predictions.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert identifier.identify([b""]) == [("und", 0.0, None, True)]
    assert identify_languages(make_documents_df(spark, []), identifier).collect() == []


@pytest.mark.parametrize(("rows", "lang"), [([], "und"), ([("one text", "en")], "en")])
def test_accepts_alphabetic_text_when_training_data_is_insufficient(spark, rows, lang):
    [prediction] = train_language_identifier(table(spark, SCHEMA, rows)).identify(
        ["жжж".encode()]
    )
    assert (prediction[0], prediction[3]) == (lang, False)


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_dataset_rows("sf0.01")}
    predictions = (
        queries.predicted_languages(spark, dataset_path("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert 200 < len(predictions) < 300
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.98
    assert np.mean([row.rejected for row in predictions]) < 0.01
