"""Test that skew-aware operators return exact results and distribute hot keys across tasks."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support import (
    assert_meets_specification,
    assert_same_rows,
    final_plan,
    collect_rows,
    table,
    utc,
)
from tillhouse.analytics.customers import compute_spend_history
from tillhouse.analytics.queries import customer_spend_history
from tillhouse.dataset import read_sales
from tillhouse.operators import joins, ordered
from tillhouse.operators.keys import first_per_key

pytestmark = pytest.mark.usefixtures("cluster_sized")

HOUR = timedelta(hours=1)


def random_skewed_key(rng: Random) -> int | None:
    return rng.choice([0, 0, 0, None, rng.randrange(20)])


def random_timestamped_rows(rng: Random, num_rows: int) -> list[tuple]:
    start = utc("1969-12-31 12:00")
    return [
        (random_skewed_key(rng), start + rng.randrange(96) * HOUR / 2)
        for _ in range(num_rows)
    ]


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    plan = final_plan(first_per_key(df, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_between_aggregations_uses_skew_join(spark, how):
    key = when(col("id") % 10 < 9, 0).otherwise(col("id") % 500)
    df = spark.range(50_000).withColumn("key", key)
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"], how)
    assert "skew=true" in final_plan(joined_df.groupBy("key").sum())


def test_salted_join_distributes_hot_key_across_tasks(spark):
    group_df = spark.range(1000).select(
        "id", lit(1).alias("key"), lit(1000).alias("size")
    )
    joined_df = joins.salted_join(
        group_df.toDF("other", "key", "size"), group_df, "key", "id", "size"
    )
    rows_per_task = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == joined_df.distinct().count() == 1000**2
    assert max(rows_per_task) < 1000**2 / 3


def test_filter_new_rows_keeps_duplicates_and_null_keys(spark):
    schema = "a int, b int"
    existing_df = table(spark, schema, [(1, 1), (1, 1), (1, None)])
    incoming_df = table(spark, schema, [(1, 1), (1, 2), (1, 2), (1, None)])
    assert_same_rows(
        joins.filter_new_rows(incoming_df, existing_df, ["a", "b"]),
        [(1, 2), (1, 2), (1, None)],
    )


def test_flag_followed_within_uses_inclusive_bounds(spark):
    rng, schema = Random(0), "key int, time timestamp"
    rows = random_timestamped_rows(rng, 500)
    follow_up_rows = random_timestamped_rows(rng, 25)
    flagged_df = joins.flag_followed_within(
        table(spark, schema, rows),
        table(spark, schema, follow_up_rows),
        ["key"],
        "time",
        2 * HOUR,
        "f",
    )
    expected = [
        (
            key,
            time,
            any(k == key and time <= t <= time + 2 * HOUR for k, t in follow_up_rows),
        )
        for key, time in rows
    ]
    assert_same_rows(flagged_df, expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_accumulate_across_partitions(spark, keys):
    rng = Random(0)
    rows = [
        (random_skewed_key(rng), n, rng.choice([None, *range(-9, 99)]))
        for n in range(2000)
    ]
    preceding_by_key, expected = defaultdict(list), []
    for key, position, value in rows:
        values = preceding_by_key[key if keys else None]
        expected.append((key, position, value, sum(values), max(values, default=None)))
        values += [] if value is None else [value]
    rng.shuffle(rows)
    result_df = ordered.with_preceding_aggregates(
        table(spark, "key int, place int, value int", rows),
        keys,
        ["place"],
        sums={"total": "value"},
        maxima={"highest": "value"},
    )
    assert_same_rows(result_df, expected)


def test_row_number_distributes_single_group_across_tasks(spark):
    ranked_df = ordered.with_row_number(spark.range(20_000), [], [desc("id")], "rank")
    rows = collect_rows(ranked_df.withColumn("task", spark_partition_id()))
    assert all(rank == 20_000 - value for value, rank, _ in rows)
    assert max(Counter(task for *_, task in rows).values()) < 20_000 / 2


@pytest.mark.parametrize("busy_from", [1, 50])
def test_spend_history_matches_spec_for_hot_keys(spark, awkward, busy_from):
    history_df = compute_spend_history(read_sales(spark, awkward), busy_from)
    assert "Union" in final_plan(history_df) or busy_from == 1
    assert_meets_specification(history_df, customer_spend_history, awkward)


def test_medians_are_exact(spark):
    rng, values_by_key = Random(0), defaultdict(list)
    for _ in range(400):
        values_by_key[random_skewed_key(rng)].append(rng.randrange(60))
    counts = [
        (key, *value_count)
        for key in values_by_key
        for value_count in Counter(values_by_key[key]).items()
    ]
    histogram_df = table(spark, "key int, value int, times int", counts)
    medians_df = ordered.exact_medians(histogram_df, ["key"], "value", "times")
    expected = [
        (key, float(statistics.median(group)), len(group))
        for key, group in values_by_key.items()
    ]
    assert_same_rows(medians_df, expected)


def test_as_of_join_matches_latest_record_within_tolerance(spark):
    rng = Random(0)
    rows = random_timestamped_rows(rng, 500)
    history = {
        entry: rng.choice([None, *range(50)])
        for entry in random_timestamped_rows(rng, 30)
    }

    def get_value_as_of(key, time):
        times = [
            t for k, t in history if k == key is not None and time - HOUR <= t <= time
        ]
        return history[key, max(times)] if times else None

    joined_df = ordered.as_of_join(
        table(spark, "key int, time timestamp", rows),
        table(
            spark,
            "key int, time timestamp, value int",
            [(*k, v) for k, v in history.items()],
        ),
        ["key"],
        "time",
        tolerance=HOUR,
    )
    assert_same_rows(joined_df, [(*row, get_value_as_of(*row)) for row in rows])
