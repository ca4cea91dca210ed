"""Store token ids in flat binary shards, with constant-time lookup by document id.

A store is a directory on a file system accessible to both Spark and PyArrow:

``shards/<name>.bin``
    Raw little-endian token ids that a trainer can memory-map directly.
``index/<name>.idx``
    One index partition: a minimal perfect hash of its keys, then one :data:`INDEX_ENTRY_DTYPE`
    record per key. Keys are not stored; lookups are verified against the entry's fingerprint.
``keys/<name>``
    A Parquet table of all keys.
``manifest.json``
    The token id dtype and the names of the shards (in order), index partitions and key table.

Each task attempt writes uniquely named files. The manifest is written last and lists only files
from successful attempts, so a lost executor can leave orphaned files but cannot corrupt the store.
"""

import hashlib
import json
import secrets
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    crc32,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    unhex,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import chunk_slices, item_lengths, lengths_to_offsets
from tillhouse.llm.frames import materialize_with_count, materialize_rows, utf8_bytes
from tillhouse.llm.perfect_hash import PerfectHash
from tillhouse.llm.tasks import CHUNK_BYTES, iter_chunks, map_partition_batches
from tillhouse.llm.tokenizing import PackingTokenizer
from tillhouse.operators.joins import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.folders import exists, qualify_path

# Offset, length and start are in tokens. Offset is relative to the shard, start to the whole store.
_LOCATION_COLUMNS = ["shard", "offset", "length", "start"]
INDEX_ENTRY_DTYPE = np.dtype(
    {
        "names": ["fingerprint", *_LOCATION_COLUMNS],
        "formats": "<u8 <i8 <u4 <u4 <i8".split(),
    }
)
_KEY_COLUMNS = ["doc_id", "occurrence"]


def _open(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _create(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path)


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shards/{shard_id:016x}.bin"


def _index_path(folder: str, file_id: int) -> str:
    return f"{folder}/index/{file_id:016x}.idx"


def _key_digest(doc_id: int | None, occurrence: int) -> bytes:
    """Return a 16-byte digest: 8 bytes of perfect hash input, then an 8-byte fingerprint."""
    key = f"{occurrence}" if doc_id is None else f"{occurrence}:{doc_id}"
    return hashlib.md5(key.encode(), usedforsecurity=False).digest()


def _with_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    """Add each key's ``digest`` (matching :func:`_key_digest`) and index partition, ``part``."""
    digest = unhex(md5(concat_ws(":", "occurrence", "doc_id")))
    return keys.withColumn("digest", digest).withColumn(
        "part", crc32("digest") % num_partitions
    )


def _split_digests(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T


@lru_cache(maxsize=4)
def _load_index(uri: str) -> tuple[PerfectHash, np.ndarray]:
    with _open(uri) as file:
        data = file.read()
    perfect_hash, hash_size = PerfectHash.read(data)
    return perfect_hash, np.frombuffer(data, INDEX_ENTRY_DTYPE, offset=hash_size)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store, keyed by ``doc_id`` and ``occurrence`` (0 unless ids repeat)."""

    folder: str
    id_type: str
    shards: list[int]
    index_parts: list[int | None]
    key_table: str

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a store by its absolute path or URI. This and :meth:`get` need no Spark session."""
        with _open(f"{folder}/manifest.json") as file:
            return cls(folder, **json.loads(file.read()))

    def shard_files(self) -> list[str]:
        """Return the shard paths. Concatenated, the files hold all token ids in document order."""
        return [_shard_path(self.folder, shard_id) for shard_id in self.shards]

    def _find(
        self, partition_id: int, digests: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found in an index partition, and their index entries."""
        if self.index_parts[partition_id] is None:
            return np.zeros(len(digests), bool), np.zeros(0, INDEX_ENTRY_DTYPE)
        perfect_hash, entries = _load_index(
            _index_path(self.folder, self.index_parts[partition_id])
        )
        hashes, fingerprints = _split_digests(digests)
        slots = perfect_hash.numbers(hashes)
        found = (slots >= 0) & (entries["fingerprint"][slots] == fingerprints)
        return found, entries[slots[found]]

    def _ids_at(self, file: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            file.read_at(length * itemsize, offset * itemsize), self.id_type, length
        )

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        digest = _key_digest(doc_id, occurrence)
        _, entries = self._find(zlib.crc32(digest) % len(self.index_parts), [digest])
        if not len(entries):
            return None
        _, shard_id, offset, length, _ = entries[0].tolist()
        with _open(_shard_path(self.folder, shard_id)) as file:
            return self._ids_at(file, offset, length)

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            for partition_id in np.unique(partition_ids):
                keys = batch.filter(partition_ids == partition_id)
                found, entries = self._find(partition_id, keys["digest"].to_pylist())
                locations = [
                    entries[field].astype(np.int64) for field in _LOCATION_COLUMNS
                ]
                yield [*keys.select(_KEY_COLUMNS).filter(found).columns, *locations]

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in chunk_slices(batch["length"].to_numpy(), CHUNK_BYTES):
                locations = zip(
                    *batch[chunk].select(_LOCATION_COLUMNS).to_pydict().values(),
                    strict=True,
                )
                payloads = []
                for shard_id, shard_locations in groupby(locations, itemgetter(0)):
                    with _open(_shard_path(self.folder, shard_id)) as file:
                        for _, offset, length, _ in shard_locations:
                            ids = self._ids_at(file, offset, length)
                            payloads.append(ids.astype("<u4").tobytes())
                yield [
                    *batch[chunk].select([*_KEY_COLUMNS, "start", "length"]).columns,
                    payloads,
                ]

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up keys in the index and read their documents. Unknown keys are dropped.

        Returns the key columns, ``start``, ``n_tokens`` and ``ids``. The token ids are packed as
        little-endian 32-bit integers regardless of their on-disk dtype.
        """
        hashed_keys = _with_index_partition(
            keys.select(*[col(name).cast("long") for name in _KEY_COLUMNS]),
            len(self.index_parts),
        )
        locations = map_partition_batches(
            hashed_keys.hint("rebalance", "part").sortWithinPartitions("part"),
            self._locate,
            ", ".join(f"{name} long" for name in [*_KEY_COLUMNS, *_LOCATION_COLUMNS]),
        )
        # The rows are small but reference large payloads, so partitions must not be coalesced.
        chunk_id = floor(col("start") / CHUNK_BYTES)
        repartitioned = locations.repartition(
            get_shuffle_partitions(keys.sparkSession), chunk_id
        )
        return map_partition_batches(
            repartitioned.sortWithinPartitions("start"),
            self._load,
            "doc_id long, occurrence long, start long, n_tokens long, ids binary",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, with the same schema as :meth:`fetch`."""
        return self.fetch(spark.read.parquet(f"{self.folder}/{self.key_table}"))


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    shard_bytes: int,
) -> Iterator[list]:
    """Tokenize a partition's sorted documents, write them to shards and yield their locations."""
    itemsize = np.dtype(tokenizer.value.id_type).itemsize
    chunks = (columns for batch in batches for columns in iter_chunks(batch.columns))
    chunk = next(chunks, None)
    while chunk:
        shard_id, tokens_written = secrets.randbits(63), 0
        with _create(_shard_path(folder, shard_id)) as file:
            while chunk and tokens_written * itemsize < shard_bytes:
                texts, doc_ids, serials = chunk
                payloads = tokenizer.value.encode(texts)
                file.write(b"".join(payloads))
                offsets = (
                    tokens_written
                    + lengths_to_offsets(item_lengths(payloads)) // itemsize
                )
                yield [
                    doc_ids,
                    serials,
                    [shard_id] * len(texts),
                    offsets[:-1],
                    np.diff(offsets),
                ]
                chunk, tokens_written = next(chunks, None), offsets[-1]


def _write_index(
    folder: str, index_entries: DataFrame, num_partitions: int
) -> list[int | None]:
    """Write the index partitions and return their file ids, with None for empty partitions."""

    def write_partition(keys: pa.Table) -> pa.Table:
        hashes, fingerprints = _split_digests(keys["digest"].to_pylist())
        perfect_hash = PerfectHash.build(hashes)
        slots = perfect_hash.numbers(hashes)
        entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
        entries["fingerprint"][slots] = fingerprints
        for field in _LOCATION_COLUMNS:
            entries[field][slots] = keys[field].to_numpy()
        file_id = secrets.randbits(63)
        with _create(_index_path(folder, file_id)) as file:
            file.write(perfect_hash.to_bytes() + entries.tobytes())
        return pa.table({"part": keys["part"][:1], "name": [file_id]})

    by_partition = _with_index_partition(index_entries, num_partitions).groupBy("part")
    file_ids = dict(
        by_partition.applyInArrow(write_partition, "part long, name long").collect()
    )
    return [file_ids.get(partition_id) for partition_id in range(num_partitions)]


def _build_shard_table(locations: DataFrame) -> DataFrame:
    """Return one row per shard, with cumulative token and document counts of preceding shards."""
    shard_window = Window.partitionBy(lit(0)).orderBy("first")
    preceding_window = shard_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = locations.groupBy("shard").agg(
        F.min("serial").alias("first"),
        F.sum("length").alias("ids"),
        count("*").alias("docs"),
    )
    return totals.withColumns(
        {
            f"{name}_before": zeroifnull(F.sum(name).over(preceding_window))
            for name in ("ids", "docs")
        }
    )


def _build_index_entries(locations: DataFrame, shards: DataFrame) -> DataFrame:
    """Return the key and location columns of each document's index entry."""
    numbered_docs = lookup_join(locations, shards, ["shard"]).selectExpr(
        "*", "ids_before + offset AS start", "docs_before + serial - first AS number"
    )
    duplicate_ids = (
        numbered_docs.groupBy("doc_id")
        .agg(F.min("number").alias("first_number"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    occurrence = zeroifnull(col("number") - col("first_number"))
    return lookup_join(numbered_docs, duplicate_ids, ["doc_id"], "left").select(
        "doc_id", occurrence.alias("occurrence"), *_LOCATION_COLUMNS
    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: PackingTokenizer,
    *,
    shard_bytes: int = 1 << 29,
    keys_per_index_part: int = 1 << 17,
) -> TokenStore:
    """Tokenize all documents and write them to a new store in ascending ``doc_id`` order.

    Null or empty texts are stored as just the end-of-sequence (EOS) id. Null ids sort last. Rows
    with a duplicate id are all kept, with ``occurrence`` numbered from 0 in text hash order. Raises
    ``FileExistsError`` if ``folder`` already holds a store; a failed run's folder can be reused.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest.json"):
        raise FileExistsError(f"{folder} already holds a token store")
    if not 0 < shard_bytes <= 1 << 32:
        raise ValueError("a shard holds up to 4 GiB")

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("data")]
    sorted_docs = (
        docs.select(utf8_bytes().alias("data"), col("doc_id").cast("long"))
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("serial", monotonically_increasing_id())
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    write_shards = partial(
        _write_shards, folder=folder, tokenizer=tokenizer_bc, shard_bytes=shard_bytes
    )
    schema = "doc_id long, serial long, shard long, offset long, length long"
    locations, doc_count = materialize_with_count(
        map_partition_batches(sorted_docs, write_shards, schema)
    )
    shards = materialize_rows(_build_shard_table(locations))
    index_entries = materialize_rows(_build_index_entries(locations, shards))
    key_table = f"keys/{secrets.token_hex(8)}"
    index_entries.select(*_KEY_COLUMNS).write.parquet(f"{folder}/{key_table}")

    store = TokenStore(
        folder,
        tokenizer.id_type,
        [shard_id for _, shard_id in sorted(shards.select("first", "shard").collect())],
        _write_index(folder, index_entries, doc_count // keys_per_index_part + 1),
        key_table,
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    with _create(f"{folder}/manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return store
