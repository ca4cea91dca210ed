from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, raise_error, when

from tests.support import assert_same_rows, final_plan, table
from tillhouse.operators.joins import build_scan_filter
from tillhouse.sources import catalog, upserts
from tillhouse.sources.catalog import Database, InsertStats, TableLayout
from tillhouse.sources.upserts import UpsertTable

SCHEMA = "id bigint, name string"


@pytest.fixture
def database(spark) -> Database:
    return Database.in_workspace(spark)


@pytest.fixture
def names(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, str(tmp_path), SCHEMA, ["id"])


def test_append_resolves_columns_by_name_and_preserves_existing_files(
    spark, database, tmp_path
):
    layout = TableLayout(location=str(tmp_path / "pairs"))
    database.append("pairs", table(spark, "a string, b string", [("a1", "b1")]), layout)
    initial_files = set((tmp_path / "pairs").glob("*.parquet"))
    database.append(
        "pairs", table(spark, "b string, a string", [("b2", "a2")] * 2), layout
    )
    assert_same_rows(database.read("pairs"), [("a1", "b1"), ("a2", "b2"), ("a2", "b2")])
    assert initial_files and initial_files < set((tmp_path / "pairs").glob("*.parquet"))


def test_failed_initial_write_can_be_retried(spark, database):
    failing_predicate = assert_true(col("id") < 7, "lost task").isNull()
    with pytest.raises(PySparkException, match="lost task"):
        database.append("ids", spark.range(8).filter(failing_predicate))
    database_dir = Path(
        spark.catalog.getDatabase(database.name).locationUri.removeprefix("file:")
    )
    (database_dir / "ids/_temporary/0").mkdir(parents=True, exist_ok=True)
    database.append("ids", spark.range(8))
    assert database.read("ids").count() == 8


def test_insert_new_keeps_first_inserted_version(spark, database):
    first_df = table(spark, SCHEMA, [(1, "b"), (1, "a"), (None, "keyless")])
    second_df = table(spark, SCHEMA, [(1, "A"), (2, None), (2, "c"), (None, "keyless")])
    insert_stats = [
        database.insert_new("names", df, ["id"])
        for df in (first_df, second_df, second_df)
    ]
    assert insert_stats == [InsertStats(1, 1), InsertStats(2, 1), InsertStats(2, 0)]
    assert_same_rows(database.read("names"), [(1, "a"), (2, None)])


def test_insert_new_supports_composite_keys(spark, database):
    database.insert_new("names", table(spark, SCHEMA, [(1, "a")]), ["id", "name"])
    df = table(spark, SCHEMA, [(1, "a"), (1, "b"), (1, None)])
    assert database.insert_new("names", df, ["id", "name"]) == InsertStats(2, 1)


def test_insert_new_requires_key_column(spark, database):
    with pytest.raises(ValueError, match="key column"):
        database.insert_new("names", table(spark, SCHEMA, [(1, "a")]), [])


def test_existing_table_keeps_bucket_count_when_config_changes(spark, database):
    layout = TableLayout(bucket_by="id")
    for num_buckets, num_rows in ((3, 10), (5, 20)):
        reconfigured_db = Database(spark, database.name, buckets=num_buckets)
        assert (
            reconfigured_db.append_unseen(
                "ids", spark.range(num_rows), ["id"], layout
            ).inserted
            == 10
        )
    assert len(database.read("ids").inputFiles()) <= 2 * 3


def test_new_table_requires_explicit_bucket_count_on_cluster(
    spark, database, monkeypatch
):
    monkeypatch.setattr(catalog, "is_single_machine", lambda spark: False)
    with pytest.raises(ValueError, match="how many buckets"):
        Database(spark, database.name).append("ids", spark.range(5), TableLayout("id"))
    Database(spark, database.name, buckets=2).append(
        "ids", spark.range(5), TableLayout("id")
    )
    Database(spark, database.name).append("ids", spark.range(5), TableLayout("id"))


def test_large_load_uses_multiple_writers_per_bucket(
    spark, database, monkeypatch, cluster_sized
):
    monkeypatch.setattr(catalog, "ROWS_PER_WRITER", 100)
    two_bucket_db = Database(spark, database.name, buckets=2)
    two_bucket_db.append("ids", spark.range(100), TableLayout("id"))
    stats = two_bucket_db.append_unseen(
        "ids", spark.range(900), ["id"], TableLayout("id"), expected_rows=900
    )
    assert stats == InsertStats(900, 800)
    assert len(two_bucket_db.read("ids").inputFiles()) > 2 * 2
    assert two_bucket_db.unseen("ids", spark.range(901), ["id"]).count() == 1


def test_reading_recent_rows_skips_old_state_files(
    spark, tmp_path, monkeypatch, cluster_sized
):
    monkeypatch.setattr(upserts, "FAN_IN", 2)
    state_table = UpsertTable(
        spark, str(tmp_path), "id bigint, day bigint", ["id", "day"], "day"
    )
    for batch_id in range(2):
        state_table.commit(
            batch_id, spark.range(batch_id, 8000, 2).withColumn("day", col("id") % 100)
        )
    recent_df = state_table.read().filter("day = 99")
    assert len(recent_df.collect()) == 80
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2000


def test_existing_unbucketed_table_accepts_new_keys(spark, database):
    database.append("ids", spark.range(5))
    assert database.append_unseen(
        "ids", spark.range(8), ["id"], TableLayout("id")
    ) == InsertStats(8, 3)


def test_upserts_match_in_memory_reference_model(spark, names, monkeypatch):
    monkeypatch.setattr(upserts, "FAN_IN", 3)
    rng, snapshots = Random(0), [{}]
    for batch_id in range(14):
        deleted_keys = rng.sample([None, *range(8)], 3)
        updates = {key: f"v{batch_id}" for key in rng.sample([None, *range(8)], 3)}
        names.commit(
            batch_id,
            table(spark, SCHEMA, updates.items()),
            removed=table(spark, "id bigint", [(key,) for key in deleted_keys]),
        )
        snapshots.append(
            {k: v for k, v in snapshots[-1].items() if k not in deleted_keys} | updates
        )
        assert names.batch_count() == batch_id + 1
    for before_batch_id, snapshot in enumerate(snapshots):
        assert_same_rows(names.read(before_batch_id), snapshot.items())
    assert [int(folder.split("_")[-2]) for folder in names.live_folders()] == [
        13,
        12,
        11,
        8,
    ]


def test_scan_filter_is_applied_before_shuffle(spark, names, cluster_sized):
    for batch_id in range(2):
        names.commit(
            batch_id, table(spark, SCHEMA, [(n, f"v{batch_id}") for n in range(50)])
        )
    filtered_df = names.read(
        narrowing=build_scan_filter(table(spark, SCHEMA, [(3,), (7,)]), "id")
    )
    assert_same_rows(filtered_df, [(3, "v1"), (7, "v1")])
    plan = final_plan(filtered_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert "LessThanOrEqual(id,7)" in plan


def test_replay_of_committed_batch_is_ignored(spark, names):
    names.commit(0, table(spark, SCHEMA, [(1, "first")]))
    names.commit(0, table(spark, SCHEMA, [(1, "replayed")]))
    assert_same_rows(names.read(), [(1, "first")])


def test_failed_commit_leaves_table_unchanged(spark, names):
    names.commit(0, table(spark, SCHEMA, [(1, "kept")]))
    failing_column = when(col("id") == 7, raise_error("lost task")).otherwise("partial")
    with pytest.raises(PySparkException, match="lost task"):
        names.commit(1, spark.range(8).withColumn("name", failing_column))
    assert_same_rows(names.read(), [(1, "kept")])
    names.commit(1, table(spark, SCHEMA, [(2, "retried")]))
    assert_same_rows(names.read(), [(1, "kept"), (2, "retried")])


def test_commit_rejects_stale_batch_id_after_checkpoint_loss(spark, names):
    for batch_id in range(2):
        names.commit(batch_id, table(spark, SCHEMA, []))
    with pytest.raises(ValueError, match="already past batch 0"):
        names.commit(0, table(spark, SCHEMA, []))


def test_commit_rejects_gap_in_batch_ids(spark, names):
    with pytest.raises(ValueError, match="lacks batch 0"):
        names.commit(1, table(spark, SCHEMA, []))
