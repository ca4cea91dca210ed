"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever lies there outlives any executor, so a job that has cut its lineage can still lose one.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_workspace_root(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        if not shared_dir and not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def generate_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the workspace root."""
    return f"{get_workspace_root(spark)}/{generate_unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in a plan that reads it several times."""
    get_workspace_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with named SQL aggregates computed in the same pass."""
    observation = Observation()
    expressions = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return checkpoint(rows.observe(observation, *expressions)), observation.get


def materialize_and_count(
    rows: DataFrame, counting: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame as Parquet; return it with the count of rows matching ``counting``.

    Iterative jobs use this instead of :func:`checkpoint`. The planner sees the table's actual size,
    so it can broadcast data that has become small, and size estimates do not compound across
    iterations.
    """
    spark = rows.sparkSession
    folder = generate_workspace_path(spark, "snapshot")
    observation = Observation()
    rows.observe(observation, count_if(expr(counting)).alias("rows")).write.parquet(
        folder
    )
    return spark.read.schema(rows.schema).parquet(folder), observation.get["rows"]
