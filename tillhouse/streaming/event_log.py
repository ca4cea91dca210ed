"""Event publishing and ingestion: the event log, dead letters, deduplication and rebuilds."""

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    isnotnull,
    length,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse import workspace
from tillhouse.operators.events import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    encode_events,
    get_invalid_messages,
    to_log_rows,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.folders import list_visible_names
from tillhouse.sources.topics import MESSAGE_SCHEMA, Topic, is_stream_sink
from tillhouse.streaming.jobs import AppendJob, start_query

OFFSETS_PER_FILE = 500_000

_MESSAGE_POSITION_COLUMNS = ("partition_id", "message_offset")
_DEDUP_SALT_BUCKETS = 256
_REBUILT_DAYS_FOLDER = "_rebuilt/days"


def publish_events(
    events: DataFrame,
    topic: Topic,
    checkpoint: str | None = None,
    continuous: bool = True,
) -> StreamingQuery | None:
    """Publish clickstream events as unkeyed JSON messages.

    Batch input is published immediately. Streaming input requires a checkpoint, and its running
    query is returned.
    """
    messages = encode_events(events)
    if not events.isStreaming:
        topic.publish(messages)
        return None
    if checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint folder")
    return start_query(topic.publisher(messages, checkpoint), checkpoint, continuous)


class EventLog(AppendJob):
    """Appends one flattened row per message, partitioned by event date and hour.

    The files also store each message's topic partition and offset, which rebuilds require.
    """

    schema = LOG_SCHEMA
    partition_by = ("event_date", "event_hour")

    def _rows(self, messages: DataFrame) -> DataFrame:
        # Live events are skewed toward one hour, so split each hour by input partition and position.
        split_keys = spark_partition_id(), floor(
            _read_position(messages) / OFFSETS_PER_FILE
        )
        num_partitions = get_shuffle_partitions(self.spark)
        return to_log_rows(messages, *_MESSAGE_POSITION_COLUMNS).repartition(
            num_partitions, *self.partition_by, *split_keys
        )

    def result(self) -> DataFrame:
        return read_log(self.spark, self.folder)


class DeadLetters(AppendJob):
    """Stores messages that the event log cannot fully parse, with their payload and the reason."""

    schema = f"{MESSAGE_SCHEMA}, reason string"

    def _rows(self, messages: DataFrame) -> DataFrame:
        return get_invalid_messages(messages)


class UniqueEvents(AppendJob):
    """Deduplicates by payload, however late a duplicate arrives. The state holds only digests."""

    schema = "payload binary, partition_id bigint, message_offset bigint"

    def _rows(self, messages: DataFrame) -> DataFrame:
        salt = pmod(
            xxhash64("partition_id", "message_offset"), lit(_DEDUP_SALT_BUCKETS)
        )
        # Streams have no map-side deduplication. The salted pass deduplicates a hot payload
        # across many tasks, then the second pass removes the remaining duplicates.
        return (
            messages.filter(length("payload") > 0)
            .withColumns({"digest": _payload_digest(), "salt": salt})
            .dropDuplicates(["digest", "salt"])
            .dropDuplicates(["digest"])
            .select("payload", "partition_id", "message_offset")
        )


def write_daily_log(messages: DataFrame, folder: str) -> None:
    """Write retained messages as a new event log partitioned by date."""
    _date_partitioned_writer(to_log_rows(messages)).parquet(folder)


def rebuild_log_days(
    messages: DataFrame, folder: str, first_day: date, last_day: date
) -> None:
    """Overwrite a date range of the log with the deduplicated retained messages.

    Dates outside the range and dates with no retained messages are left unchanged.
    Do not include a date that the topic has only partially retained.

    A streaming sink tracks its files in a metadata log, so they must not be modified. In that case,
    rebuilt days are written separately, each with a high-water mark (max offset) per topic
    partition. :func:`read_log` filters out streamed rows up to those offsets, so the stream can
    keep running, and a message logged before or after the rebuild appears exactly once.
    """
    rows = to_log_rows(
        messages.withColumn("digest", _payload_digest()),
        "digest",
        *_MESSAGE_POSITION_COLUMNS,
    )
    rows_in_range = rows.filter(col("event_date").between(first_day, last_day))
    if is_stream_sink(messages.sparkSession, folder):
        # The topic keeps growing, so the rows and their offsets must come from the same snapshot.
        folder = f"{folder}/{_REBUILT_DAYS_FOLDER}"
        rows_in_range = workspace.checkpoint(rows_in_range)
        max_offset = F.max("message_offset").alias("message_offset")
        high_water_marks = rows_in_range.groupBy("event_date", "partition_id").agg(
            max_offset
        )
        rebuilt = _deduplicate_log_rows(rows_in_range).unionByName(
            high_water_marks, allowMissingColumns=True
        )
    else:
        rebuilt = _deduplicate_log_rows(rows_in_range)
    _date_partitioned_writer(rebuilt).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(folder, mode="overwrite")


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read an event log written by a streaming or batch job, merging in any rebuilt days."""
    reader = spark.read.schema(
        f"{LOG_SCHEMA}, partition_id bigint, message_offset bigint"
    )
    log = reader.parquet(folder)
    if not list_visible_names(spark, f"{folder}/{_REBUILT_DAYS_FOLDER}"):
        return log.select(*LOG_COLUMNS)
    rebuilt = reader.parquet(f"{folder}/{_REBUILT_DAYS_FOLDER}")
    is_high_water_mark = isnotnull("partition_id")
    join_keys = ["event_date", "partition_id"]
    # Safe to broadcast: there is one high-water mark per rebuilt day and topic partition.
    high_water_marks = broadcast(
        rebuilt.filter(is_high_water_mark).selectExpr(
            *join_keys, "message_offset AS highest"
        )
    )
    newer_rows = log.join(high_water_marks, join_keys, "left").filter(
        "highest IS NULL OR message_offset > highest"
    )
    return newer_rows.select(*LOG_COLUMNS).union(
        rebuilt.filter(~is_high_water_mark).select(*LOG_COLUMNS)
    )


def _read_position(messages: DataFrame) -> Column:
    """Return a message's row index for a file source, or its offset for a broker source.

    A file interleaves topic partitions whose offsets are far apart. Bucketing by offset would
    write one file per topic partition, even for a low-volume hour.
    """
    try:
        return messages.metadataColumn("_metadata")["row_index"]
    except AnalysisException:
        return col("message_offset")


def _deduplicate_log_rows(rows: DataFrame) -> DataFrame:
    return rows.drop(*_MESSAGE_POSITION_COLUMNS).distinct().drop("digest")


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256))


def _date_partitioned_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer rebalanced so small dates get one file and large ones span several tasks."""
    return rows.hint("rebalance", "event_date").write.partitionBy("event_date")
