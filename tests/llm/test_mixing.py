import random
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    read_dataset_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    dataset_path,
    final_plan,
    collect_rows,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.frames import word_count
from tillhouse.llm.mixing import (
    mix_sources,
    named_weights,
    replicate_rows,
    cyclic_weights,
)

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = cyclic_weights([5, 2, 1])


def redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while remaining_weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped = [
            name
            for name, weight in remaining_weights.items()
            if scale * weight > 3 * sizes[name]
        ]
        for name in capped or list(remaining_weights):
            targets[name] = min(scale * remaining_weights.pop(name), 3 * sizes[name])
    return targets


def assert_near_targets(rows: list[tuple]) -> None:
    """Assert each source is near its target. Rows are (source, size, source_size, target, taken)."""
    by_source = defaultdict(list)
    for source, *metrics in rows:
        by_source[source].append(metrics)
    totals = {source: sum(doc[0] for doc in docs) for source, docs in by_source.items()}
    for source, target in redistributed_targets(totals).items():
        sizes, source_sizes, targets, sampled_sizes = zip(*by_source[source])
        assert set(source_sizes) == {totals[source]} and targets[0] == pytest.approx(
            target
        )
        assert abs(sum(sampled_sizes) - target) <= max(sizes) / 2 + 1e-6
        copies = {
            sampled / size for sampled, size in zip(sampled_sizes, sizes) if size
        } or {0}
        assert copies <= {0, 1, 2, 3} and max(copies) - min(copies) <= 1


def test_sources_reach_capped_targets(spark, cluster_sized):
    rng = random.Random(1)
    counts = {"Big": 600, "a": 3, "b": 90, "c": 20, "￿": 60, "🙂": 200, None: 70}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_DOCUMENTS] + [
        (1, None, "empty"),
        (2, "w " * 9999, "Big"),
    ]
    rows += [(3, "one row over and over", "repeats")] * 500
    docs = with_conflicting_columns(table(spark, SCHEMA, rows), "copies")
    mixed = mix_sources(docs, WEIGHTS, word_count())
    assert_near_targets(
        collect_rows(
            mixed.selectExpr("source", "size", "source_size", "target", "size * copies")
        )
    )
    assert_columns_preserved(mixed, "size", "copies")
    assert replicate_rows(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert "Python" not in final_plan(mixed)

    mixed_reversed = mix_sources(
        table(spark, SCHEMA, rows[::-1]), WEIGHTS, word_count()
    )
    assert_same_rows(
        mixed_reversed, collect_rows(mixed.select(*mixed_reversed.columns))
    )


def test_sampling_rate_is_proportional_to_importance(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'web' AS source", "id % 3 + 1 AS quality"
    )
    mixed = mix_sources(
        docs,
        named_weights({"web": 1}),
        lit(1),
        importance=lambda _: col("quality"),
        share=0.4,
    )
    rates = dict(mixed.groupBy("quality").avg("copies").collect())
    assert rates == pytest.approx({1: 0.2, 2: 0.4, 3: 0.6}, abs=0.03)
    assert sum(rates.values()) * 3000 == pytest.approx(3600)


def test_excludes_unweighted_source_even_when_others_are_capped(spark):
    docs = table(spark, SCHEMA, [(1, "a", None), (2, "b " * 99, "unwanted")])
    mixed = mix_sources(docs, named_weights({None: 1}), word_count())
    assert_same_rows(mixed.select("doc_id", "copies"), [(1, 3), (2, 0)])


def test_empty_input(spark):
    assert mix_sources(table(spark, SCHEMA, []), WEIGHTS, word_count()).collect() == []


def test_query_reaches_source_targets(spark):
    docs = {doc["doc_id"]: doc for doc in read_dataset_rows("sf0.01")}
    rows = collect_rows(queries.source_mix(spark, dataset_path("sf0.01")))
    sizes = [
        (doc_id, len(doc["text"].encode().split())) for doc_id, doc in docs.items()
    ]
    assert_same_rows([row[:2] for row in rows], sizes)
    assert_near_targets(
        [(docs[doc_id]["source"], *metrics) for doc_id, *metrics in rows]
    )
