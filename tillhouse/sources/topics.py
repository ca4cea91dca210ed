"""Topics of unkeyed messages, backed by Kafka or by a folder of Parquet files.

Both expose the same four columns, so jobs can read them interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.sources.folders import exists, is_folder, list_visible_names

MESSAGE_SCHEMA = (
    "message_offset bigint, partition_id bigint, broker_time timestamp, payload binary"
)
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
# Rate limit for streams with a backlog. Excess messages are deferred to later batches, not dropped.
MESSAGES_PER_BATCH = 10_000_000


def is_stream_sink(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_spark_metadata")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files, oldest first, in micro-batches sized for a single wave of tasks."""
    if exists(spark, path) and not is_folder(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used as an archive or in place of a broker in development and tests.

    Messages published directly to the folder have no partition or offset. A hash of the file name
    is used as the partition ID, and the row index as the offset.

    A folder accepts either batch writes or a single streaming writer. Mixing them is rejected,
    because readers would only see the files listed in the streaming sink's metadata log.
    """

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._placed(stream_parquet(spark, self.path, MESSAGE_SCHEMA))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._placed(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def publish(self, messages_df: DataFrame) -> None:
        if is_stream_sink(messages_df.sparkSession, self.path):
            raise ValueError(
                f"{self.path} belongs to a stream and takes no other messages"
            )
        self._outgoing(messages_df).write.parquet(self.path, mode="append")

    def publisher(self, messages_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        spark = messages_df.sparkSession
        is_resuming = is_stream_sink(spark, self.path) and list_visible_names(
            spark, f"{checkpoint}/offsets"
        )
        if list_visible_names(spark, self.path) and not is_resuming:
            raise ValueError(
                f"{self.path} holds other messages, which a new stream would hide"
            )
        return (
            self._outgoing(messages_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _placed(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select(
            coalesce("message_offset", "_metadata.row_index").alias("message_offset"),
            coalesce("partition_id", xxhash64("_metadata.file_name")).alias(
                "partition_id"
            ),
            "broker_time",
            "payload",
        )

    @staticmethod
    def _outgoing(messages_df: DataFrame) -> DataFrame:
        return messages_df.select(
            current_timestamp().alias("broker_time"), col("payload").cast("binary")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed through to the connector; see :func:`sasl_plain_options` for
    authentication.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    @property
    def stream_options(self) -> dict[str, str]:
        return {"maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH), **self.read_options}

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.stream_options)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(spark.read.load(format="kafka", **self.read_options))

    def publish(self, messages_df: DataFrame) -> None:
        self._outgoing(messages_df).write.save(
            format="kafka", mode="append", **self.write_options
        )

    def publisher(self, messages_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer. Kafka allows multiple producers, so ``checkpoint`` is unused."""
        return (
            self._outgoing(messages_df)
            .writeStream.format("kafka")
            .options(**self.write_options)
        )

    @staticmethod
    def _outgoing(messages_df: DataFrame) -> DataFrame:
        return messages_df.select(col("payload").alias("value"))


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema used by the jobs."""
    return records_df.select(
        col("offset").alias("message_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        col("timestamp").alias("broker_time"),
        col("value").alias("payload"),
    )


def sasl_plain_options(username: str, password: str) -> dict[str, str]:
    """Return Kafka connector options for SASL/PLAIN authentication over TLS."""

    def quote(value: str) -> str:
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f"username={quote(username)} password={quote(password)};"
        ),
    }
