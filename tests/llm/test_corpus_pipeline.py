"""Check that each pipeline stage removes only the test data injected for that stage."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, table
from tillhouse.llm.frames import materialize_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        id: random_text(rng, 150, "aeiklm" if id % 2 else "ourstv") for id in range(90)
    }
    passage = random_text(rng, 60, "aeiklm")
    texts |= {id: f"{texts[id]} {passage}" for id in (1, 3)}
    texts |= {101: texts[5], 103: texts[7] + " mile"}
    rows = [
        (id, text, "ab"[id % 2], f"s{id % 3}", len(text)) for id, text in texts.items()
    ]
    rows += [(200, random_text(rng, 150, "xyz")), rows[9], *EDGE_CASE_DOCUMENTS]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, rows), "score", "copies", "kept_bytes"
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_rows(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(
            collect_rows(
                docs.filter("doc_id BETWEEN 0 AND 999").select("doc_id", "text")
            )
        )
    filtered, deduplicated, trimmed, mixed = stage_outputs
    assert dict(filtered) == texts
    assert sorted(deduplicated) == [(id, texts[id]) for id in range(90)]
    assert {id for id, text in trimmed if text != texts[id]} == {1, 3} and len(
        trimmed
    ) == 90
    assert not any(passage[:200] in text for _, text in trimmed)
    assert set(mixed) < set(trimmed) and len(set(mixed)) < len(mixed)
    assert docs.filter("n_chars != length(text)").isEmpty()

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert (
        encoded.filter("lossless AND length(packed_ids) = 4 * n_tokens").count()
        == docs.count()
    )


def test_removes_duplicate_passages_over_50_words_regardless_of_byte_length(
    spark, tmp_path
):
    rng = random.Random(2)
    over_limit, at_limit, unique = (
        " ".join(rng.choices("abcdé", k=size)) for size in (51, 50, 70)
    )
    unchanged = [
        f"five {at_limit} six",
        f"seven {at_limit} eight",
        unique,
        "x " * 51,
        "",
        None,
    ]
    texts = [
        f"one {over_limit} two",
        f"three {over_limit} four",
        "y " * 52 + "end",
        *unchanged,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    result = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).orderBy(
        "doc_id"
    )
    assert [row.text for row in result.collect()] == [
        "one  two",
        "three  four",
        " end",
        *unchanged,
    ]


def test_empty_corpus(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
