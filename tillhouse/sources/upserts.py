"""Keyed Parquet tables with batch upserts, since plain Parquet does not support MERGE."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import ScanFilter
from tillhouse.operators.keys import first_per_key
from tillhouse.session import create_literal_df
from tillhouse.sources.folders import create_marker, list_visible_names
from tillhouse.workspace import generate_unique_name

FAN_IN = 8
_BATCH = "_batch"
_TOMBSTONE = "_removed"


class UpsertTable:
    """A merge-on-read table with one subfolder of changes per batch.

    Reads return the latest row for each key. Batch IDs are consecutive from 0, as in Structured
    Streaming. Each write attempt uses a new subfolder, which becomes visible only once its commit
    marker exists. A failed write therefore leaves the table unchanged, and a replayed batch is
    detected by its ID.

    A batch writes only changed rows. Every 8th batch also compacts the previous 7, every 64th the
    previous 63, and so on, so read and write amplification both grow logarithmically with the
    number of batches.

    ``cluster_by`` names a key column that reads filter on, such as a timestamp. Files are sorted by
    it, and compacted folders are range-partitioned by it, so that those reads can skip old rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.cluster_by = cluster_by
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, {_BATCH} bigint, {_TOMBSTONE} boolean"

    def is_replay(self, batch_id: int) -> bool:
        """Return True for the last committed batch and False for the next batch.

        Any other ID raises ``ValueError``, as the stream's checkpoint does not match this table.
        """
        if self._committed_attempts(batch_id + 1):
            raise ValueError(f"{self.folder} is already past batch {batch_id}")
        if batch_id > 0 and not self._committed_attempts(batch_id - 1):
            raise ValueError(f"{self.folder} lacks batch {batch_id - 1}")
        return bool(self._committed_attempts(batch_id))

    def batch_count(self) -> int:
        """Count committed batches, using binary search to avoid listing them all."""
        low, high = 0, 0
        while self._committed_attempts(high):
            low, high = high + 1, 2 * high + 1
        while low < high:
            middle = (low + high) // 2
            low, high = (
                (middle + 1, high)
                if self._committed_attempts(middle)
                else (low, middle)
            )
        return low

    def read(
        self, before: int | None = None, narrowing: ScanFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the given batch.

        Filters on key columns, including the ``narrowing`` scan filter, are applied before the
        shuffle that selects the latest row per key. All other predicates are applied after it.
        """
        batch_ids = list(
            _iter_covering_batches(0, self.batch_count() if before is None else before)
        )
        rows = self._stored(batch_ids)
        if narrowing:
            rows = narrowing(rows)
        if len(batch_ids) > 1:
            rows = self._latest(rows)
        return rows.filter(~col(_TOMBSTONE)).select(*self.columns)

    def commit(
        self, batch_id: int, updates_df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``updates_df`` (one row per key) and delete keys that appear only in ``removed``.

        If the batch is already committed, this is a no-op and the inputs are not evaluated.
        """
        if self.is_replay(batch_id):
            return
        dfs = [self._stamped(updates_df, batch_id, removed=False)]
        if removed is not None:
            dfs.append(self._stamped(removed, batch_id, removed=True))
        compaction_start = batch_id + 1 - _compaction_span(batch_id)
        if batches_to_compact := list(
            _iter_covering_batches(compaction_start, batch_id)
        ):
            dfs.append(self._stored(batches_to_compact))
        rows = self._latest(reduce(DataFrame.union, dfs)) if len(dfs) > 1 else dfs[0]
        if compaction_start == 0:
            rows = rows.filter(~col(_TOMBSTONE))
        if self.cluster_by:
            partitioned_df = (
                rows.repartitionByRange(self.cluster_by, *self.keys)
                if batches_to_compact
                else rows
            )
            rows = partitioned_df.sortWithinPartitions(self.cluster_by)
        attempt_id = generate_unique_name(f"batch_{batch_id}")
        rows.write.parquet(f"{self.folder}/{attempt_id}")
        create_marker(self.spark, f"{self._marker_folder(batch_id)}/{attempt_id}")

    def live_folders(self) -> list[str]:
        """Return the current snapshot's batch folders. A retention job may delete the others."""
        return [
            self._path(batch_id)
            for batch_id in _iter_covering_batches(0, self.batch_count())
        ]

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{self._committed_attempts(batch_id)[0]}"

    def _committed_attempts(self, batch_id: int) -> list[str]:
        return list_visible_names(self.spark, self._marker_folder(batch_id))

    def _marker_folder(self, batch_id: int) -> str:
        return f"{self.folder}/_commits/{batch_id}"

    def _stored(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_literal_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self._path, batch_ids)
        )

    def _stamped(self, rows: DataFrame, batch_id: int, removed: bool) -> DataFrame:
        versioned_df = rows.withColumns(
            {_BATCH: lit(batch_id), _TOMBSTONE: lit(removed)}
        )
        return versioned_df.to(StructType.fromDDL(self._stored_schema))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, [desc(_BATCH), _TOMBSTONE])


def _compaction_span(batch_id: int) -> int:
    """Return the number of batches compacted into this batch's folder, including itself."""
    span = 1
    while (batch_id + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span


def _iter_covering_batches(start: int, stop: int) -> Iterator[int]:
    """Yield the IDs of the batches whose folders together cover ``range(start, stop)``."""
    batch_id = stop - 1
    while batch_id >= start:
        yield batch_id
        batch_id -= _compaction_span(batch_id)
