"""Recommended Spark session settings and helpers for jobs that run multiple actions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings affect performance and memory usage at scale, but never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams that wait for late events keep more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A load runs dozens of short queries. These three settings cut planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 12


def build_session(app_name: str, with_metastore: bool = False) -> SparkSession:
    """Build a session with the recommended settings as defaults that ``spark-submit`` can override.

    Jobs that use the warehouse need a metastore so that its tables persist across runs.
    """
    # SparkConf cannot read spark-submit settings until the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    if with_metastore:
        conf.setIfMissing("spark.sql.catalogImplementation", "hive")
    for name, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently and return their results by key.

    This lets small writes use the cores that a large one leaves idle. If an action fails, the
    others still finish before its error is raised, so a retry never overlaps with them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    values = inline(structs.cast(ArrayType(StructType.fromDDL(schema))))
    return spark.range(1, numPartitions=1).select(values).filter(lit(bool(rows)))


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Cache DataFrames within a block. Lineage is preserved, so lost partitions are recomputed."""
    for df in dfs:
        df.persist()
    try:
        yield
    finally:
        for df in dfs:
            df.unpersist()
