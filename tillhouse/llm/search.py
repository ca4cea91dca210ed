"""Exact top-k inner product search for a given set of queries against all vectors.

Queries and vectors are randomly partitioned into blocks of bounded size, so duplicate vectors
cannot cause skew. Each pair of a query block and a vector block forms a *tile*, which is searched
with two cover trees. Each tile emits k candidates per query, and Spark selects the global top k.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.cover_tree import NO_SCORE, DualTreeSearch
from tillhouse.llm.frames import materialize_with_count
from tillhouse.llm.tasks import configure_python_workers
from tillhouse.operators.keys import top_n_per_key


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the length of the longest."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by(
        [(name, "ascending") for name in ("is_query", "vec_id", "serial")]
    )
    data_count = len(tile) - pc.sum(tile["is_query"]).as_py()
    data = tile[:data_count]
    queries = tile[data_count:]
    query_idx = data_idx = scores = np.zeros(0, np.int64)
    if len(data) and len(queries):
        vectors = _to_padded_matrix(tile["vector"])
        self_match_idx = (
            pc.index_in(queries["serial"], data["serial"]).fill_null(-1).to_numpy()
        )
        search = DualTreeSearch(
            vectors[data_count:],
            vectors[:data_count],
            self_match_idx,
            min(k, data_count),
        )
        has_score = search.scores != NO_SCORE
        query_idx = np.nonzero(has_score)[0]
        data_idx = search.rows[has_score]
        scores = search.scores[has_score]
    return pa.table(
        {
            "serial": queries["serial"].take(query_idx),
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": data["vec_id"].take(data_idx),
            "score": scores,
        }
    )


def top_inner_products(
    rows: DataFrame,
    vector: Column,
    is_query: Column,
    k: int,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query row's top ``k`` other rows as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``rows`` must have a ``vec_id``, and ``vector`` is an integer array (see :func:`quantize_vector`).
    Rows whose vector is null or contains a null are skipped, and shorter vectors are zero-padded.
    Ties are broken by ascending id, nulls last. Duplicate rows can match each other, and each gets
    its own results. A block holds about ``block_values`` vector components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_python_workers(rows.sparkSession)
    vectors, vector_count = materialize_with_count(
        rows.select(
            col("vec_id").cast("long"),
            vector.cast("array<long>").alias("vector"),
            coalesce(is_query, lit(False)).alias("is_query"),
            monotonically_increasing_id().alias("serial"),
        ).filter(forall("vector", lambda x: x.isNotNull()))
    )
    query_count, max_dim = vectors.agg(
        count_if("is_query"), F.max(size("vector"))
    ).first()
    rows_per_block = max(block_values // (max_dim or 1), 1)
    num_data_blocks = vector_count // rows_per_block + 1
    num_query_blocks = query_count // rows_per_block + 1

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("serial"), lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    data = vectors.withColumn("is_query", lit(False)).select(
        "*",
        hash_to_block(num_data_blocks).alias("across"),
        explode_block_ids(num_query_blocks).alias("down"),
    )
    queries = vectors.filter("is_query").select(
        "*",
        explode_block_ids(num_data_blocks).alias("across"),
        hash_to_block(num_query_blocks).alias("down"),
    )
    tile_id = (col("down") * num_data_blocks + col("across")).cast("int")
    candidates = (
        data.union(queries)
        .select(*vectors.columns, tile_id.alias("tile"))
        .repartitionById(num_data_blocks * num_query_blocks, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda rows: _search_tile(rows, k),
            "serial long, query_id long, vec_id long, score long",
        )
    )
    order_by = [desc("score"), asc_nulls_last("vec_id")]
    top_k = top_n_per_key(candidates, ["serial"], order_by, k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")
