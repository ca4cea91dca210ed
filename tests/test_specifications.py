"""Test that each built-in query with a SQL specification returns exactly the specified rows."""

import pytest

from tests.support import assert_meets_specification, dataset_path
from tillhouse.cli import QUERIES
from tillhouse.specs import get_spec_sql

QUERIES_WITH_SPECS = [name for name, query in QUERIES.items() if get_spec_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_standard_data(spark, name):
    data_dir = dataset_path("sf0.001")
    assert_meets_specification(QUERIES[name](spark, data_dir), QUERIES[name], data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_edge_cases_with_cluster_plans(
    spark, awkward, cluster_sized, name
):
    result_df = QUERIES[name](spark, awkward)
    assert_meets_specification(result_df, QUERIES[name], awkward)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        slow_operator in plan
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
