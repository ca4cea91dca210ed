from unittest.mock import Mock

import pytest

from tests.support import assert_meets_specification, collect_rows
from tillhouse.analytics.queries import linked_accounts, purchase_attribution
from tillhouse.plans.queries import load_rejects
from tillhouse.session import create_literal_df, run_concurrently
from tillhouse.workspace import materialize_and_count, get_workspace_root


def mock_cluster_session(conf: dict) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(mock_cluster_session({}))


def test_checkpoint_dir_is_read_from_session_conf():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_workspace_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_materialize_writes_to_workspace_and_counts_matching_rows(spark):
    df, even_count = materialize_and_count(spark.range(5), counting="id % 2 = 0")
    assert even_count == 3
    assert all(
        get_workspace_root(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_run_concurrently_finishes_other_actions_before_raising(spark):
    counts = []
    actions = {
        "fails": lambda: 1 / 0,
        "counts": lambda: counts.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, actions)
    assert counts == [3]


@pytest.mark.parametrize("rows", [[], [(None, 1), ("a", 2**40)]])
def test_create_literal_df_applies_schema(spark, rows):
    df = create_literal_df(spark, rows, "name string, size bigint")
    assert df.dtypes == [("name", "string"), ("size", "bigint")]
    assert collect_rows(df) == rows


@pytest.mark.parametrize("query", [purchase_attribution, linked_accounts, load_rejects])
def test_results_survive_loss_of_shuffle_output_and_cache(
    spark, awkward, cluster_sized, query
):
    result = query(spark, awkward)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_meets_specification(result, query, awkward)
