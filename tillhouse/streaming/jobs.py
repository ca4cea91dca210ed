"""Base classes for streaming jobs that append, aggregate or merge micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.upserts import UpsertTable

TRIGGER_INTERVAL = "60 seconds"


def start_query(
    writer: DataStreamWriter, checkpoint: str, continuous: bool
) -> StreamingQuery:
    """Start a query that triggers every minute, or one that processes available data and stops."""
    trigger = (
        {"processingTime": TRIGGER_INTERVAL} if continuous else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class StreamJob(ABC):
    """Streams to an output folder. The checkpoint is tied to it and stored there by default."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str, checkpoint: str | None = None):
        self.spark = spark
        self.folder = folder
        self.checkpoint = checkpoint or f"{folder}/_checkpoint"

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far. Safe to call while the job is running."""

    def start(self, stream: DataFrame, continuous: bool = True) -> StreamingQuery:
        """Start the query, or resume it after the last committed batch."""
        return start_query(self._writer(stream), self.checkpoint, continuous)

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(stream, continuous=False).awaitTermination()
        return self


class AppendJob(StreamJob):
    """Appends to Parquet files. The file sink's metadata log guarantees exactly-once output."""

    partition_by: tuple[str, ...] = ()

    @abstractmethod
    def _rows(self, stream: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            self._rows(stream).writeStream.format("parquet").option("path", self.folder)
        )
        return writer.partitionBy(*self.partition_by)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)


class BatchAppendJob(StreamJob):
    """Appends rows that must be computed with batch operators.

    Each micro-batch overwrites its own partition, so replays are idempotent.
    """

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        batch_rows = rows.to(StructType.fromDDL(self.schema)).withColumn(
            "batch", lit(batch_id)
        )
        writer = batch_rows.write.partitionBy("batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, "overwrite")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder).drop("batch")


class KeyedTableJob(StreamJob):
    """Maintains a keyed table through upserts."""

    keys: tuple[str, ...]
    cluster_by: str | None = None

    @property
    def table(self) -> UpsertTable:
        return self._table("table", self.schema, self.keys, self.cluster_by)

    def _table(
        self, name: str, schema: str, keys: Sequence[str], cluster_by: str | None = None
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", schema, keys, cluster_by
        )

    def result(self) -> DataFrame:
        return self.table.read()


class AggregationJob(KeyedTableJob):
    """Aggregates in Spark's state store and upserts the aggregates updated by each batch.

    Late events are always counted, so state is never evicted. It holds one row per group.
    """

    @abstractmethod
    def _totals(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def _table_rows(self, updates: DataFrame, batch_id: int) -> DataFrame:
        return updates

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._totals(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if self.table.is_replay(batch_id):
            # This batch is already in the table, but the state store only advances if it is consumed.
            updates.write.save(format="noop", mode="append")
        else:
            self.table.commit(batch_id, self._table_rows(updates, batch_id))


class WindowedAggregationJob(AggregationJob):
    """Aggregates by time window, with an optional watermark that trades accuracy for bounded state.

    With ``lateness``, windows that far behind the latest event are evicted from state and no longer
    updated. A producer whose clock runs ahead then advances the watermark and temporarily causes
    other producers' events to be dropped, so there is no watermark by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checkpoint: str | None = None,
        lateness: timedelta | None = None,
    ):
        super().__init__(spark, folder, checkpoint)
        self.lateness = lateness

    def _watermarked(self, events: DataFrame) -> DataFrame:
        if self.lateness is None:
            return events
        return events.withWatermark(
            "event_time", f"{self.lateness.total_seconds()} seconds"
        )


class MergeJob(KeyedTableJob):
    """Merges each micro-batch into stored tables with batch operators.

    Use this for results that a late event can split, merge or retract. Unlike a stateful function,
    which processes all of a key's events in one task, it also stays parallel on a hot key. A merge
    must read its tables as of its batch ID, so a replay sees the same snapshot as the first attempt.
    """

    @abstractmethod
    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the batch to each of the job's tables."""

    def _prepared(self, stream: DataFrame) -> DataFrame:
        """Apply filters and projections, which are pushed down only when applied to the stream."""
        return stream

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._prepared(stream).writeStream.foreachBatch(self._merge)
