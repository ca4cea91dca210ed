"""Fixed-size, mergeable sketches for approximate counting."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hll_sketch_agg, lit

# With 2^14 registers, the estimate is usually within 1% of the true distinct count.
_LOG2_REGISTERS = 14
# With this many counters, the error in an item's count is below 0.03% of the total row count.
_TRACKED_ITEMS = 10_000


def distinct_sketch(id_col: Column | str) -> Column:
    """Aggregate IDs into a HyperLogLog sketch for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return hll_sketch_agg(id_col, _LOG2_REGISTERS)


def frequency_sketch(item_col: str) -> Column:
    """Aggregate items into a frequency sketch for :func:`most_frequent`."""
    return call_function("approx_top_k_accumulate", item_col, lit(_TRACKED_ITEMS))


def most_frequent(sketch_col: str, k: int) -> Column:
    """Aggregate frequency sketches into an array of the top ``k`` items and estimated counts."""
    merged = call_function("approx_top_k_combine", sketch_col, lit(_TRACKED_ITEMS))
    return call_function("approx_top_k_estimate", merged, lit(k))
