"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import (
    assert_meets_specification,
    assert_same_rows,
    reference_rows,
    collect_rows,
    table,
    utc,
)
from tillhouse.dataset import EVENTS, MESSAGES, event_topic, read_sales, table_path
from tillhouse.operators import joins
from tillhouse.operators.star import dimension
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.topics import MESSAGE_SCHEMA, FolderTopic, stream_parquet
from tillhouse.sources.upserts import UpsertTable
from tillhouse.streaming import behaviour, dashboards, event_log, queries
from tillhouse.streaming.enrichment import EnrichedPurchases
from tillhouse.streaming.sales_load import SalesLoader

TABLE_JOBS = {
    dashboards.HourlyTotals: (MESSAGES, queries.stream_hourly_dashboard),
    dashboards.DelayMonitor: (MESSAGES, queries.stream_delay_monitor),
    dashboards.TrendingProducts: (EVENTS, queries.stream_trending_products),
    dashboards.CustomerProfiles: (EVENTS, queries.stream_customer_profiles),
    behaviour.Sessions: (EVENTS, queries.stream_sessions),
    behaviour.PurchaseBursts: (EVENTS, queries.stream_purchase_bursts),
    behaviour.AbandonedCarts: (EVENTS, queries.stream_abandoned_carts),
}


def make_shuffled_batches(data_dir: str, table_name: str) -> list[pa.Table]:
    """Shuffle a table into four out-of-order batches: two large, one empty and one small."""
    rows = pq.read_table(table_path(data_dir, table_name))
    rows = rows.take(Random(0).sample(range(len(rows)), len(rows)))
    return [rows[:150], rows[150:-15], rows[:0], rows[-15:]]


def append_batch(spark, folder: Path, batch: pa.Table):
    """Write a batch to the input directory and return a new stream over all its files."""
    input_dir = folder / "arrivals"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    return stream_parquet(
        spark, str(input_dir), spark.read.parquet(str(input_dir)).schema
    )


def crash_after(target_class: type, method_name: str, job, stream) -> None:
    """Run a job and inject a failure after the first successful call to the given method."""
    original_method = getattr(target_class, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise ConnectionError("outage")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target_class, method_name, call_then_fail)
        with pytest.raises(StreamingQueryException, match="outage"):
            job.catch_up(stream)


@pytest.mark.parametrize("kind", TABLE_JOBS)
def test_table_jobs_handle_late_data_restarts_and_batch_replay(
    spark, awkward, tmp_path, kind
):
    source_table, query = TABLE_JOBS[kind]
    job = kind(spark, str(tmp_path / "job"))
    for batch_index, batch in enumerate(make_shuffled_batches(awkward, source_table)):
        stream = append_batch(spark, tmp_path, batch)
        if batch_index == 1:
            crash_after(UpsertTable, "commit", job, stream)
        job.catch_up(stream)
    assert job.catch_up(stream).table.batch_count() == 4
    assert_meets_specification(job.result(), query, awkward)


@pytest.fixture
def one_by_one(spark, awkward, tmp_path):
    """Return a runner that processes one customer's events, one per micro-batch.

    The runner takes (minute offset, event type) pairs and returns the result after each event.
    """
    schema = pq.read_schema(table_path(awkward, EVENTS))

    def run(job_class, *events: tuple[int, str], **job_kwargs) -> list[list[tuple]]:
        job = job_class(spark, str(tmp_path / "job"), **job_kwargs)
        results = []
        for minutes, event_type in events:
            event_time = utc("2024-05-01") + timedelta(minutes=minutes)
            row = {
                "event_type": event_type,
                "customer_id": 1,
                "product_id": 1,
                "event_time": event_time,
            }
            job.catch_up(
                append_batch(spark, tmp_path, pa.Table.from_pylist([row], schema))
            )
            results.append(sorted(collect_rows(job.result())))
        return results

    return run


def test_late_event_merges_two_sessions(one_by_one):
    results = one_by_one(
        behaviour.Sessions, (0, "productView"), (60, "purchase"), (30, "other")
    )
    assert [len(sessions) for sessions in results] == [1, 2, 1]
    assert results[-1] == [(1, utc("2024-05-01"), utc("2024-05-01 01:00"), 3, 1, 1)]


def test_late_purchase_completes_burst_but_duplicate_does_not(one_by_one):
    results = one_by_one(
        behaviour.PurchaseBursts, *[(t, "purchase") for t in (12, 15, 15, 5)]
    )
    assert results == [[], [], [], [(1, utc("2024-05-01 00:15"), 3, 0.0)]]


def test_abandoned_cart_is_emitted_after_timeout_and_retracted_by_late_purchase(
    one_by_one,
):
    events = [(5, "addToCart"), (1445, "other"), (1446, "other"), (1445, "purchase")]
    assert [len(carts) for carts in one_by_one(behaviour.AbandonedCarts, *events)] == [
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(("lateness", "views"), [(None, 2), (timedelta(hours=2), 1)])
def test_late_view_is_counted_unless_it_exceeds_allowed_lateness(
    one_by_one, lateness, views
):
    events = [(minutes, "productView") for minutes in (0, 600, 1)]
    rankings = one_by_one(dashboards.TrendingProducts, *events, lateness=lateness)
    assert (utc("2024-05-01"), 1, 1, views) in rankings[-1]


def run_in_batches(spark, job, data_dir: str, source_table: str, folder: Path):
    for batch in make_shuffled_batches(data_dir, source_table):
        stream = append_batch(spark, folder, batch)
        job.catch_up(stream)
    return job.catch_up(stream).result()


def test_event_log_writes_each_message_once_to_its_hourly_partition(
    spark, awkward, tmp_path
):
    log = event_log.EventLog(spark, str(tmp_path / "log"), str(tmp_path / "progress"))
    log_df = run_in_batches(spark, log, awkward, MESSAGES, tmp_path)
    assert_meets_specification(log_df, queries.clickstream_event_log, awkward)
    assert list(tmp_path.glob("log/event_date=2024-05-09/event_hour=23/*.parquet"))


def test_long_running_job_triggers_every_minute_and_stays_active(
    spark, awkward, tmp_path
):
    query = event_log.EventLog(spark, str(tmp_path)).start(
        event_topic(awkward).stream(spark)
    )
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 60_000
        assert not query.awaitTermination(1)
    finally:
        query.stop()


def test_dead_letters_preserve_payload(spark, awkward, tmp_path):
    job = event_log.DeadLetters(spark, str(tmp_path / "job"))
    dead_letters_df = run_in_batches(spark, job, awkward, MESSAGES, tmp_path)
    reasons_df = dead_letters_df.select("partition_id", "message_offset", "reason")
    assert_meets_specification(reasons_df, queries.event_dead_letters, awkward)
    assert (
        dead_letters_df.drop("reason")
        .exceptAll(event_topic(awkward).read(spark))
        .isEmpty()
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_IDS])
def test_enrichment_handles_restarts_and_batch_replay(
    spark, awkward, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_limit)
    sales_df = read_sales(spark, awkward, through="load_source")
    read_dimension = partial(dimension, rows=sales_df)
    job = EnrichedPurchases(spark, str(tmp_path / "job"), read_dimension=read_dimension)
    for batch_index, batch in enumerate(make_shuffled_batches(awkward, MESSAGES)):
        stream = append_batch(spark, tmp_path, batch)
        if batch_index == 1:
            crash_after(EnrichedPurchases, "_append", job, stream)
        job.catch_up(stream)
    assert_meets_specification(job.result(), queries.stream_enrich_purchases, awkward)


def test_events_are_deduplicated_within_run_and_across_restarts(
    spark, awkward, tmp_path
):
    input_rows = reference_rows(
        awkward, "SELECT payload, partition_id, message_offset FROM topic_messages"
    )
    job = event_log.UniqueEvents(spark, str(tmp_path / "job"))
    for result_df in (
        queries.stream_drop_repeats(spark, awkward),
        run_in_batches(spark, job, awkward, MESSAGES, tmp_path),
    ):
        deduplicated_rows = collect_rows(result_df)
        assert set(deduplicated_rows) <= set(input_rows)
        assert sorted(row[0] for row in deduplicated_rows) == sorted(
            {row[0] for row in input_rows if row[0]}
        )


def test_visitor_sketches_persist_across_restarts(spark, awkward, tmp_path):
    job = dashboards.ActiveVisitors(spark, str(tmp_path / "job"))
    single_batch_rows = collect_rows(queries.approx_active_visitors(spark, awkward))
    assert_same_rows(
        run_in_batches(spark, job, awkward, EVENTS, tmp_path), single_batch_rows
    )


def test_streamed_sales_load_exactly_once_after_failure_at_any_stage(
    spark, warehouse, awkward, tmp_path
):
    rows = pq.read_table(table_path(awkward, "sales_transactions"))
    load_dates = sorted(rows["load_date"].unique().to_pylist())
    failure_points = [
        (Warehouse, "screen"),
        (UpsertTable, "commit"),
        (Warehouse, "load_batch"),
    ]
    job = SalesLoader(warehouse, str(tmp_path / "job"))
    for load_date, failure_point in zip(load_dates, failure_points, strict=True):
        stream = append_batch(
            spark, tmp_path, rows.filter(pc.field("load_date") == load_date)
        )
        crash_after(*failure_point, job, stream)
        job.catch_up(stream)
    totals_sql = "SELECT sale_day, branch_id, count(*), sum(paid)::DOUBLE FROM sales GROUP BY ALL"
    assert_same_rows(job.result(), reference_rows(awkward, totals_sql))
    assert_same_rows(
        warehouse.sales().select("transaction_id", "units", "shipping_address"),
        reference_rows(
            awkward, "SELECT transaction_id, units, shipping_address FROM sales"
        ),
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_rebuild_is_idempotent_and_only_rewrites_requested_dates(
    spark, awkward, tmp_path, streamed
):
    topic = event_topic(awkward)
    log_dir = tmp_path / "log"
    messages_df = topic.read(spark)
    if streamed:
        event_log.EventLog(spark, str(log_dir)).catch_up(topic.stream(spark))
    else:
        event_log.write_daily_log(messages_df, str(log_dir))
    out_of_range_files = set(log_dir.glob("event_date=2024-05-21/**/*.parquet"))
    for _ in range(2):
        event_log.rebuild_log_days(
            messages_df, str(log_dir), date(2024, 5, 10), date(2024, 5, 20)
        )
    totals_df = (
        event_log.read_log(spark, str(log_dir))
        .groupBy("event_date", "eventType")
        .agg(count("*").alias("events"), F.sum("quantity").alias("quantity"))
    )
    assert_meets_specification(totals_df, queries.event_log_rebuild, awkward)
    assert out_of_range_files and out_of_range_files == set(
        log_dir.glob("event_date=2024-05-21/**/*.parquet")
    )


def make_purchase_messages(*offsets: int) -> pa.Table:
    payload = (
        '{"eventType": "purchase", "timestamp": "2024-05-10T10:00:00", "quantity": %d}'
    )
    return pa.table(
        {
            "message_offset": offsets,
            "partition_id": [0] * len(offsets),
            "payload": [(payload % offset).encode() for offset in offsets],
        }
    )


def test_messages_logged_after_rebuild_appear_exactly_once(spark, tmp_path):
    log = event_log.EventLog(spark, str(tmp_path / "log"))
    day = date(2024, 5, 10)
    log.catch_up(append_batch(spark, tmp_path, make_purchase_messages(0)))
    append_batch(spark, tmp_path, make_purchase_messages(1))
    event_log.rebuild_log_days(
        spark.read.parquet(str(tmp_path / "arrivals")), log.folder, day, day
    )
    log.catch_up(append_batch(spark, tmp_path, make_purchase_messages(2)))
    assert_same_rows(log.result().select("quantity"), [(0,), (1,), (2,)])


def test_high_volume_hour_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(event_log, "OFFSETS_PER_FILE", 10)
    stream = append_batch(spark, tmp_path, make_purchase_messages(*range(200)))
    assert (
        event_log.EventLog(spark, str(tmp_path / "log"))
        .catch_up(stream)
        .result()
        .count()
        == 200
    )
    assert (
        len(list(tmp_path.glob("log/event_date=2024-05-10/event_hour=10/*.parquet")))
        > 4
    )


def test_low_volume_hour_across_topic_partitions_is_written_to_one_file(
    spark, tmp_path
):
    payload = b'{"eventType": "purchase", "timestamp": "2024-05-10T10:00:00"}'
    messages = [
        (partition_id * 10**9, partition_id, None, payload)
        for partition_id in range(16)
    ]
    topic = FolderTopic(str(tmp_path / "archive"))
    table(spark, MESSAGE_SCHEMA, messages).coalesce(1).write.parquet(topic.path)
    log = event_log.EventLog(spark, str(tmp_path / "log")).catch_up(topic.stream(spark))
    assert log.result().count() == 16
    assert len(list(tmp_path.glob("log/event_date=*/event_hour=*/*.parquet"))) == 1


def test_event_log_supports_non_file_sources(spark, tmp_path):
    rate_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=5)
    stream = rate_stream.selectExpr(
        "value AS message_offset", "0L AS partition_id", "X'' AS payload"
    )
    assert (
        event_log.EventLog(spark, str(tmp_path / "log"))
        .catch_up(stream)
        .result()
        .count()
        == 5
    )
