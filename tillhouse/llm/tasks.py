"""Helpers for running Python functions on executors in chunks of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import tillhouse
from tillhouse.llm.arrays import chunk_slices

CHUNK_BYTES = 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_workers(spark: SparkSession) -> None:
    """Add this package's import root to the workers' PYTHONPATH and limit the Arrow batch size.

    Batches are capped at 4 MB unless the session already sets a limit. With Spark's 64 MB default,
    workers would hold several copies of each large batch off-heap, for no benefit.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    environment = spark.sparkContext.environment
    import_root = str(Path(tillhouse.__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def iter_chunks(
    columns: Sequence[pa.Array], chunk_size: int = CHUNK_BYTES
) -> Iterator[list[list]]:
    """Yield the columns as lists, in chunks of about ``chunk_size`` first-column bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    for chunk_slice in chunk_slices(length_fn(columns[0]).to_numpy(), chunk_size):
        yield [column[chunk_slice].to_pylist() for column in columns]


def make_text_udf(
    function: Callable[..., list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps one list per column to a list of results.

    The first column must contain non-null texts, as bytes or as lists of token ids.
    """
    configure_python_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_chunks(batch if isinstance(batch, tuple) else [batch]):
                yield pa.array(function(*columns), arrow_type)

    # Mark as nondeterministic so a filter on the result doesn't make the optimiser run it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()


def map_partition_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. It must yield lists of columns."""
    configure_python_workers(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(apply, spark_schema)


def decoded(text: bytes) -> str:
    return text.decode("utf-8", "replace")
