"""Size-balanced sharding of grouped rows, using longest-processing-time (LPT) scheduling.

LPT assigns each group, in descending order of size, to the least-loaded shard. Groups of the same
size are interchangeable, so the heap only needs a histogram of group sizes. Since k distinct sizes
sum to at least k(k-1)/2, the histogram grows no faster than the square root of the total data
size. Spark then ranks the groups and maps each one to its shard.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from tillhouse.llm.frames import pack_rows, materialize_rows, unpack_rows
from tillhouse.llm.tasks import map_partition_batches
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_row_number


def assign_groups_to_shards(
    heap: list[tuple[int, int]], group_size: int, num_groups: int
) -> Counter:
    """Add equal-sized groups to a (load, shard) heap in place and return the count per shard."""
    shard_counts = Counter()
    if not group_size:
        return Counter({heap[0][1]: num_groups})
    if num_groups > len(heap):
        # Assign in bulk: binary search for the highest load the groups can bring every shard up to.
        low, high = heap[0][0], heap[0][0] + group_size * num_groups
        while low < high:
            mid = (low + high + 1) // 2
            groups_needed = sum(
                -((load - mid) // group_size) for load, _ in heap if load < mid
            )
            low, high = (mid, high) if groups_needed <= num_groups else (low, mid - 1)
        shard_counts.update(
            {shard: -((load - low) // group_size) for load, shard in heap if load < low}
        )
        heap[:] = sorted(
            (load + group_size * shard_counts[shard], shard) for load, shard in heap
        )
    for _ in range(num_groups - shard_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + group_size, shard))
        shard_counts[shard] += 1
    return shard_counts


def _plan_shard_assignments(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[list]:
    """For each group size, yield the target shards and the last group rank assigned to each."""
    heap = [(0, shard) for shard in range(shards)]
    for batch in batches:
        sizes, counts = batch.to_pydict().values()
        allocations = [
            assign_groups_to_shards(heap, *entry)
            for entry in zip(sizes, counts, strict=True)
        ]
        yield [
            sizes,
            list(map(list, allocations)),
            [list(accumulate(allocation.values())) for allocation in allocations],
        ]


def assign_shards(
    rows: DataFrame, group_key: Column, size: Column, shards: int
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both zero-based and contiguous.

    Rows with the same ``group_key``, including null, share a shard and get consecutive slots
    ordered by ``doc_id``. A null or negative ``size`` is treated as 0. Ties in load go to the lowest
    shard id. The largest shard is at most 4/3 the size of the largest in an optimal assignment.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest(size.cast("long"), lit(0))
    packed = pack_rows(rows, group_key.alias("group"), size.alias("size"))
    groups = materialize_rows(packed.groupBy("group").agg(F.sum("size").alias("size")))
    size_counts = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    shard_plan = map_partition_batches(
        size_counts,
        partial(_plan_shard_assignments, shards=shards),
        "size long, takers array<int>, ends array<long>",
    )
    target_idx = F.size(F.filter("ends", lambda end: end < col("rank")))
    group_shards = lookup_join(
        with_row_number(groups, ["size"], ["group"], "rank"), shard_plan, ["size"]
    ).select("group", col("takers")[target_idx].alias("shard"))
    assigned = lookup_join(packed, group_shards, ["group"]).select(
        "row", "shard", "group", "row.doc_id"
    )
    ranked = with_row_number(assigned, ["shard"], ["group", "doc_id"], "rank")
    return unpack_rows(ranked, {"shard": col("shard"), "slot": col("rank") - 1})


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(folder)
