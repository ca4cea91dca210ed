"""Parquet tables in the session's catalog, which may or may not be a Hive metastore."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.rows import evaluate_once
from tillhouse.operators.keys import first_per_key
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import (
    is_single_machine,
    generate_workspace_path,
    generate_unique_name,
)

logger = logging.getLogger(__name__)

SINGLE_MACHINE_BUCKETS = 8
ROWS_PER_WRITER = 2_000_000

_STORED = "_stored"
_IS_NEW = f"{_STORED} IS NULL"

Repartitioner = Callable[[DataFrame], DataFrame]


class InsertStats(NamedTuple):
    """The number of input keys and the number inserted as new rows."""

    offered: int
    inserted: int


@dataclass(frozen=True)
class TableLayout:
    """Bucketing, partitioning and location of a table. Existing tables keep their own layout."""

    bucket_by: str | None = None
    partition_by: str | None = None
    location: str | None = None


PLAIN = TableLayout()


class Database:
    """A catalog database, created if missing. Concurrent writes to a table are not supported.

    ``buckets`` is the bucket count for new bucketed tables. It is fixed at table creation, so there
    is no default on a cluster: allow about one bucket per gigabyte of monthly sales data.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self.buckets = buckets or (
            SINGLE_MACHINE_BUCKETS if is_single_machine(spark) else None
        )
        self._bucket_counts: dict[str, int] = {}
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        if location:
            statement += " LOCATION :location"
        spark.sql(statement, {"name": name, "location": location})

    @classmethod
    def in_workspace(cls, spark: SparkSession) -> Self:
        """Create an empty database in the shared workspace.

        On a cluster, the bucket count matches the session's number of shuffle partitions.
        """
        buckets = None if is_single_machine(spark) else get_shuffle_partitions(spark)
        return cls(
            spark,
            generate_unique_name("tillhouse"),
            generate_workspace_path(spark, "database"),
            buckets,
        )

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def refresh(self, table: str) -> None:
        """Invalidate the session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self._qualified(table))

    def bucket_count(self, table: str) -> int:
        """Return the table's bucket count (0 if unbucketed), or the default for a new table."""
        if table not in self._bucket_counts:
            count = (
                self._describe(table).get("Num Buckets", 0)
                if self.has(table)
                else self.buckets
            )
            if count is None:
                raise ValueError(
                    f"say how many buckets the new table {table} is to have"
                )
            self._bucket_counts[table] = int(count)
        return self._bucket_counts[table]

    def append(self, table: str, rows: DataFrame, layout: TableLayout = PLAIN) -> None:
        """Append all rows, matching columns by name.

        The first write creates the table. Existing files are never rewritten.
        """
        self._insert(table, self._by_bucket(table, layout)(rows), layout)

    def unseen(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        within: Column | str = "true",
    ) -> DataFrame:
        """Return the rows whose key is not in the table. Input keys must be unique.

        Only the key columns are read, and a table that is bucketed by its key is not shuffled.
        ``within`` is a predicate for file pruning and must hold for every matching stored row.
        """
        return self._marked(table, rows, keys, within).filter(_IS_NEW).drop(_STORED)

    def append_unseen(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        layout: TableLayout = PLAIN,
        within: Column | str = "true",
        expected_rows: int = 0,
    ) -> InsertStats:
        """Append rows with new keys (see :meth:`unseen`). Input keys must be unique and non-null.

        If ``expected_rows`` is large, each bucket's join and write are split across several tasks.
        """
        repartitioner = self._by_bucket(table, layout, expected_rows)
        # Observing the write avoids an extra pass and does not double-count retried tasks.
        observation = Observation()
        observed_df = self._marked(
            table, repartitioner(rows), keys, within, repartitioner
        ).observe(
            observation,
            expr("count(*) AS offered"),
            expr(f"count_if({_IS_NEW}) AS inserted"),
        )
        self._insert(table, observed_df.filter(_IS_NEW).select(*rows.columns), layout)
        stats = InsertStats(**observation.get)
        logger.info("%s: %d of %d keys were new", table, stats.inserted, stats.offered)
        return stats

    def insert_new(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        layout: TableLayout = PLAIN,
    ) -> InsertStats:
        """Insert one row for each non-null key that is not already in the table.

        Deduplication keeps the first row per key, sorted by ``order_by`` and then by the remaining
        columns. Existing rows are never updated, so the operation is idempotent.
        """
        if not keys:
            raise ValueError(
                f"new rows for {table} cannot be told apart without a key column"
            )
        sort_cols = [
            *order_by,
            *(name for name in rows.columns if name not in {*keys, *order_by}),
        ]
        deduplicated_df = first_per_key(rows.dropna(subset=list(keys)), keys, sort_cols)
        return self.append_unseen(table, deduplicated_df, keys, layout)

    def compact_partition(
        self, table: str, layout: TableLayout, value: str | None
    ) -> None:
        """Compact one partition of a bucketed table into a single file per bucket.

        The data is written to a new folder before the partition location is switched, so readers
        never see a mix of old and new files. Old files are left for a retention job to delete.
        """
        staging_table = generate_unique_name(table)
        folder = (
            f"{self.spark.catalog.getDatabase(self.name).locationUri}/{staging_table}"
        )
        self._bucket_counts[staging_table] = self.bucket_count(table)
        rows = self.read(table).filter(col(layout.partition_by).eqNullSafe(value))
        # Hide the bucket column from the planner. Otherwise it eliminates the shuffle and then
        # disables the bucketed scan, leaving the file count unchanged.
        rows = rows.withColumn(layout.bucket_by, evaluate_once(col(layout.bucket_by)))
        self.append(staging_table, rows, replace(layout, location=folder))

        partition_spec = f"PARTITION ({layout.partition_by} = :value)"
        location = self._describe(staging_table, partition_spec, value=value)[
            "Location"
        ]
        statement = (
            f"ALTER TABLE IDENTIFIER(:table) {partition_spec} SET LOCATION :location"
        )
        self._sql(statement, table, value=value, location=location)
        # The staging table is external, so dropping it leaves its data files in place.
        self._sql("DROP TABLE IDENTIFIER(:table)", staging_table)

    def _qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def _sql(self, statement: str, table: str, **parameters: object) -> DataFrame:
        return self.spark.sql(
            statement, {"table": self._qualified(table), **parameters}
        )

    def _describe(
        self, table: str, partition: str = "", **parameters: object
    ) -> dict[str, str]:
        """Return table properties by name; those of the given partition take precedence."""
        statement = f"DESCRIBE TABLE EXTENDED IDENTIFIER(:table) {partition}"
        properties = self._sql(statement, table, **parameters).collect()
        return {row.col_name: row.data_type for row in reversed(properties)}

    def _by_bucket(
        self, table: str, layout: TableLayout, expected_rows: int = 0
    ) -> Repartitioner:
        """Return a function that repartitions by the bucket column, or a no-op if unbucketed.

        The partition count is a multiple of the bucket count, so each task handles one bucket and
        writes one file.
        """
        buckets = self.bucket_count(table) if layout.bucket_by else 0
        if not buckets:
            return lambda rows: rows
        writers_per_bucket = expected_rows // (buckets * ROWS_PER_WRITER) + 1
        return lambda rows: rows.repartition(
            buckets * writers_per_bucket, layout.bucket_by
        )

    def _marked(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        within: Column | str,
        repartitioner: Repartitioner = lambda rows: rows,
    ) -> DataFrame:
        """Flag the rows whose key already exists in the table.

        Existing keys are co-partitioned with the input; otherwise the join would fall back to one
        task per bucket.
        """
        if not self.has(table):
            return rows.withColumn(_STORED, lit(None))
        existing_keys_df = repartitioner(
            self.read(table).filter(within).select(*keys).distinct()
        )
        return rows.join(
            existing_keys_df.withColumn(_STORED, lit(True)), list(keys), "left"
        )

    def _create(self, table: str, rows: DataFrame, layout: TableLayout) -> None:
        """Create an empty table, so files left by a failed first write cannot block a retry."""
        schema_ddl = rows.schema.toNullable().toDDL()
        statement = f"CREATE TABLE IDENTIFIER(:table) ({schema_ddl}) USING parquet"
        if layout.partition_by:
            statement += f" PARTITIONED BY ({layout.partition_by})"
        if key := layout.bucket_by:
            buckets = self.bucket_count(table)
            statement += (
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
            )
        if layout.location:
            statement += " LOCATION :location"
        self._sql(statement, table, location=layout.location)

    def _insert(self, table: str, rows: DataFrame, layout: TableLayout) -> None:
        if not self.has(table):
            self._create(table, rows, layout)
        columns = self.read(table).columns
        if set(columns) != set(rows.columns):
            raise ValueError(f"{table} has the columns {columns}, not {rows.columns}")
        rows.select(*columns).write.insertInto(self._qualified(table))
        # Micro-batch DataFrames use another session, whose writes are not visible until a refresh.
        self.refresh(table)
