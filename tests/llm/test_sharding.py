import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    read_dataset_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset_path
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, assign_groups_to_shards, write_shards


def assign_sequentially(loads: list[int], sizes: list[int]) -> list[int]:
    loads = list(loads)
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@for_all(
    st.lists(st.integers(0, 99), min_size=1), st.integers(0, 9), st.integers(1, 99)
)
def test_batch_assignment_matches_sequential_assignment(loads, size, num_groups):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    groups_per_shard = assign_groups_to_shards(heap, size, num_groups)
    expected = assign_sequentially(loads, [size] * num_groups)
    assert sorted(heap) == sorted((load, shard) for shard, load in enumerate(expected))
    assert [
        load + size * groups_per_shard[shard] for shard, load in enumerate(loads)
    ] == expected
    assert groups_per_shard.total() == num_groups


def test_groups_are_colocated_and_loads_match_greedy_assignment(
    spark, cluster_sized, tmp_path
):
    rng = random.Random(1)
    texts = (
        [random_text(rng, rng.randint(1, 9)) for _ in range(400)]
        + ["hot"] * 200
        + ["a" * 3000]
    )
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "shard")
    assigned_df = assign_shards(docs_df, col("text"), length("text"), shards=5)
    assert_columns_preserved(assigned_df, "shard")
    write_shards(assigned_df, str(tmp_path / "shards"))

    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], rows)
    group_sizes = Counter()
    loads = [0] * 5
    slots_by_shard = defaultdict(list)
    for row in written_rows:
        group_sizes[row.text] += len(row.text or "")
        loads[row.shard] += len(row.text or "")
        slots_by_shard[row.shard].append(row.slot)
    assert len({(row.text, row.shard) for row in written_rows}) == len(group_sizes)
    assert loads == assign_sequentially([0] * 5, list(group_sizes.values()))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_empty_input(spark):
    assert (
        assign_shards(make_documents_df(spark, []), col("text"), lit(1), 3).collect()
        == []
    )


def test_balanced_shards_query_distributes_bytes_evenly(spark):
    result_df = queries.balanced_shards(spark, dataset_path("sf0.01"))
    texts = {doc["doc_id"]: doc["text"].encode() for doc in read_dataset_rows("sf0.01")}
    assert_same_rows(
        result_df.drop("shard", "slot"),
        [
            (id, len(text) + 1, zlib.crc32(text), "bytes", None)
            for id, text in texts.items()
        ],
    )
    loads = dict(result_df.groupBy("shard").sum("size").collect())
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.001 * min(
        loads.values()
    )
