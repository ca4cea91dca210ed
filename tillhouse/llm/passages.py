"""Exact substring deduplication of a corpus, using suffix arrays.

A *window* is a substring of ``min_length`` bytes. A corpus is too large for a single suffix array,
so windows are first partitioned such that identical windows are co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings. Adjacent windows
   usually share an anchor, so a text splits into overlapping *segments* with one anchor each.
2. Segments with a unique anchor cannot contain a repeat and are dropped. The rest are counted and
   deduplicated before their bytes are fetched.
3. Segments with the same anchor go into the same block, whose Burrows-Wheeler transform identifies
   the repeated windows (:mod:`tillhouse.llm.burrows_wheeler`).
4. Segments of a skewed anchor that would overflow a block are split recursively with longer
   anchors. In the base case an anchor covers a whole window, so all its segments are identical.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_slices,
    item_lengths,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from tillhouse.llm.burrows_wheeler import MAX_BLOCK_BYTES, count_weighted_occurrences
from tillhouse.llm.frames import (
    ROW_KEY,
    let,
    pack_rows,
    row_key,
    materialize_rows,
    unpack_rows,
    utf8_bytes,
)
from tillhouse.llm.tasks import iter_chunks, map_partition_batches, make_text_udf
from tillhouse.operators.joins import lookup_join
from tillhouse.session import get_shuffle_partitions

# Scan this many bytes at a time so that the working arrays fit in the CPU cache.
_SCAN_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 18
_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENT_SCHEMA = "id_hash long, text_hash long, copies long, start int, windows int, anchor long, digest long"


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the offsets at which to combine overlapping spans to reach ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        width += step
        yield step


@dataclass(frozen=True)
class _AnchoredWindows:
    """Windows of ``length`` bytes, anchored by substrings that are ``slack`` bytes shorter."""

    length: int
    slack: int
    anchor_bytes: int

    @property
    def pieces_per_anchor(self) -> int:
        return max(self.anchor_bytes // (self.length + self.slack), 1)

    def _anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and a mask of the windows that end with their anchor."""
        width = 8 if self.length - self.slack >= 8 else 1
        hashes = np.ndarray(
            len(data) - width + 1, f"<u{width}", data, strides=1
        ).astype(np.uint64)
        for step in _doubling_steps(width, self.length - self.slack):
            left = hashes[:-step] * GOLDEN_GAMMA
            left ^= left >> np.uint64(29)
            hashes = np.add(left, hashes[step:], out=left)
        anchors = hashes = (hashes * GOLDEN_GAMMA).view(np.int64)
        for step in _doubling_steps(1, self.slack + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        return anchors, anchors == hashes[self.slack :]

    def _pieces(self, chunks: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return each segment's chunk index, offset in the chunk, window count, anchor and digest."""
        data = b"".join(chunks)
        offsets = lengths_to_offsets(item_lengths(chunks))
        anchors, ends_with_anchor = self._anchors(data)
        is_start = is_run_start(anchors)
        is_start[offsets[:-1]] = True
        # A run whose anchor recurs may contain an internal repeat, so it must count as two segments.
        recurrences = np.flatnonzero(ends_with_anchor & ~is_start)
        is_start[
            recurrences[
                is_run_start(np.searchsorted(np.flatnonzero(is_start), recurrences))
            ]
        ] = True
        starts = np.flatnonzero(is_start)
        chunk_idx = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(anchors)),
            offsets[chunk_idx + 1] - self.length + 1,
        )

        # Periodic text can keep the same anchor indefinitely, so split long runs.
        max_windows = self.slack + 1
        split_counts = np.maximum(-((starts - ends) // max_windows), 0)
        chunk_idx = np.repeat(chunk_idx, split_counts)
        ends = np.repeat(ends, split_counts)
        starts = np.repeat(starts, split_counts) + max_windows * concat_ranges(
            np.zeros_like(starts), split_counts
        )
        window_counts = np.minimum(ends - starts, max_windows)
        spans = map(
            slice, starts.tolist(), (starts + window_counts + self.length - 1).tolist()
        )
        digests = np.fromiter(
            map(xxh3_64_intdigest, map(data.__getitem__, spans)), np.uint64
        )
        return (
            chunk_idx,
            starts - offsets[chunk_idx],
            window_counts,
            anchors[starts],
            digests.view(np.int64),
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Split texts into segments and yield their metadata, without the bytes."""
        for batch in batches:
            for texts, *metadata in iter_chunks(batch.columns):
                origins = [
                    (row, offset)
                    for row, text in enumerate(texts)
                    for offset in range(0, len(text) - self.length + 1, _SCAN_BYTES)
                ]
                chunks = [
                    texts[row][pos : pos + _SCAN_BYTES + self.length - 1]
                    for row, pos in origins
                ]
                segments, metadata = [], np.array(metadata)
                for scan_slice in chunk_slices(item_lengths(chunks), _SCAN_BYTES):
                    chunk_idx, starts, *rest = self._pieces(chunks[scan_slice])
                    row, offset = np.array(origins[scan_slice])[chunk_idx].T
                    segments.append(
                        np.vstack([metadata[:, row], offset + starts, *rest])
                    )
                if segments:
                    yield list(np.hstack(segments))

    def _repeats_in(self, block: list[tuple]) -> list[np.ndarray]:
        segments, *metadata = zip(*block, strict=True)
        anchors, digests, copies = np.array(metadata)
        sizes = item_lengths(segments)
        offsets = lengths_to_offsets(sizes)
        window_counts = sizes - self.length + 1
        # Windows that cross a segment boundary get zero weight.
        weights = np.zeros(offsets[-1])
        weights[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
            copies, window_counts
        )
        is_repeated = (
            count_weighted_occurrences(b"".join(segments), weights, self.length) > 1
        ) & (weights > 0)
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        segment_idx = np.searchsorted(offsets, starts, side="right") - 1
        return [
            anchors[segment_idx],
            digests[segment_idx],
            starts - offsets[segment_idx],
            ends - 1 - offsets[segment_idx],
        ]

    def find_repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield runs of repeated windows. Input segments must be sorted by anchor."""
        block, block_size = [], 0
        for batch in batches:
            for columns in iter_chunks(batch.columns):
                for data, anchor, digest, copies in zip(*columns, strict=True):
                    if block_size >= _BLOCK_BYTES and anchor != block[-1][1]:
                        yield self._repeats_in(block)
                        block, block_size = [], 0
                    block.append((data, anchor, digest, copies))
                    block_size += len(data)
        if block:
            yield self._repeats_in(block)


def _deduplicate_segments(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return one row per distinct segment, with its count in ``copies`` and bytes in ``data``."""
    representatives = candidates.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*ROW_KEY, "start", "windows")).alias("at"),
    )
    segments_by_text = (
        representatives.select(*_SEGMENT_KEY, "copies", "at.*")
        .groupBy(*ROW_KEY)
        .agg(
            collect_list(struct(*_SEGMENT_KEY, "copies", "start", "windows")).alias(
                "wanted"
            )
        )
    )
    segments_with_data = let(
        col("data"),
        lambda data: transform(
            "wanted",
            lambda segment: segment.withField(
                "data",
                substring(data, segment["start"] + 1, segment["windows"] + length - 1),
            ),
        ),
    )
    segments = lookup_join(texts, segments_by_text, ROW_KEY).select(
        inline(segments_with_data)
    )
    return segments.select("data", *_SEGMENT_KEY, "copies").distinct()


def _find_repeated_windows(texts: DataFrame, windows: _AnchoredWindows) -> DataFrame:
    """Return runs of repeated windows as a row key and ``first`` and ``last`` window offsets.

    ``texts`` must have the columns ``data``, the row key and ``copies``.
    """
    segments = materialize_rows(
        map_partition_batches(texts, windows.cut, _SEGMENT_SCHEMA)
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    candidates = materialize_rows(
        lookup_join(segments, repeated_anchors, ["anchor"], "left_semi")
    )
    distinct_segments = materialize_rows(
        _deduplicate_segments(candidates, texts, windows.length)
    )

    is_skewed = (col("count") > windows.pieces_per_anchor) & lit(windows.slack > 0)
    skewed_anchors = materialize_rows(
        distinct_segments.groupBy("anchor").count().filter(is_skewed)
    )
    sorted_segments = (
        lookup_join(distinct_segments, skewed_anchors, ["anchor"], "left_anti")
        .repartition(get_shuffle_partitions(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
    )
    runs = map_partition_batches(
        sorted_segments,
        windows.find_repeats,
        "anchor long, digest long, first int, last int",
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = lookup_join(
            distinct_segments, skewed_anchors, ["anchor"], "left_semi"
        ).toDF(*texts.columns)
        runs = runs.union(
            _find_repeated_windows(
                skewed_segments, replace(windows, slack=windows.slack // 16)
            )
        )
    return lookup_join(candidates, runs, _SEGMENT_KEY).select(
        *ROW_KEY,
        *[(col("start") + col(bound)).alias(bound) for bound in ("first", "last")],
    )


def _iter_short_ngrams(text: bytes, ngram_size: int, length: int) -> Iterator[tuple]:
    """Yield the word n-grams that are shorter than ``length`` bytes.

    Each item is ``(digest, start, end, copies)``. Overlapping occurrences of an n-gram are merged.
    """
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    ends = boundaries[2 * ngram_size - 1 :: 2]
    starts = boundaries[::2][: len(ends)]
    is_short, open_spans = ends - starts < length, {}
    for start, end in zip(
        starts[is_short].tolist(), ends[is_short].tolist(), strict=True
    ):
        digest = xxh3_128_digest(text[start:end])
        if digest in open_spans and open_spans[digest][1] < start:
            yield digest, *open_spans.pop(digest)
        span_start, _, copies = open_spans.get(digest, (start, end, 0))
        open_spans[digest] = (span_start, end, copies + 1)
    yield from ((digest, *span) for digest, span in open_spans.items())


def _find_repeated_short_ngrams(
    texts: DataFrame, ngram_size: int, length: int
) -> DataFrame:
    """Return repeated word n-grams shorter than a window, as runs covering only their bytes."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for columns in iter_chunks(batch.columns, _BLOCK_BYTES):
                rows = [
                    (*key, *ngram)
                    for text, *key in zip(*columns, strict=True)
                    for ngram in _iter_short_ngrams(text, ngram_size, length)
                ]
                if rows:
                    yield list(map(list, zip(*rows, strict=True)))

    schema = (
        "id_hash long, text_hash long, digest binary, first int, end int, copies long"
    )
    ngrams = materialize_rows(
        map_partition_batches(texts.select("data", *ROW_KEY), extract_ngrams, schema)
    )
    repeated_digests = (
        ngrams.groupBy("digest").agg(F.sum("copies").alias("total")).filter("total > 1")
    )
    repeats = lookup_join(ngrams, repeated_digests, ["digest"], "left_semi")
    return repeats.select(*ROW_KEY, "first", (col("end") - length).alias("last"))


def _merge_runs_into_spans(
    text: bytes, runs: list[dict], length: int, whole_characters: bool
) -> list:
    def splits_character(position: int) -> bool:
        return (
            whole_characters
            and 0 < position < len(text)
            and text[position] & 0xC0 == 0x80
        )

    spans = []
    for run in runs:
        start, end = run["first"], run["last"] + length
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _remove_spans(
    texts: list[bytes], runs: list, length: int, whole_characters: bool
) -> list[tuple]:
    results = []
    for text, text_runs in zip(texts, runs, strict=True):
        spans = _merge_runs_into_spans(text, text_runs or [], length, whole_characters)
        boundaries = [0, *(bound for span in spans for bound in span), len(text)]
        kept_bytes = b"".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        results.append((spans, kept_bytes))
    return results


def find_repeated_passages(
    docs: DataFrame,
    min_length: int = 200,
    *,
    min_words: int | None = None,
    whole_characters: bool = False,
    anchor_bytes: int = 3 << 19,
) -> DataFrame:
    """Add ``removed_spans`` (maximal repeated byte ranges) and ``kept_bytes`` (the remainder).

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also occurs
    elsewhere, in the same row or another. Every occurrence is removed, so two duplicate rows both
    become empty. Null, empty and shorter texts are unaffected. Spans are zero-based with an
    exclusive ``end``; ``whole_characters`` widens them so that the remainder is valid UTF-8.

    If ``min_words`` is set, repeated sequences of that many words are also removed, regardless of
    their length in bytes. Words are separated by ASCII whitespace.

    ``anchor_bytes`` limits the size of the segments that a task indexes together for one anchor.
    It affects memory usage but never the result.
    """
    if (
        min_length < 2
        or max(anchor_bytes, 2 * min_length) + _BLOCK_BYTES > MAX_BLOCK_BYTES
    ):
        raise ValueError(
            "min_length must be 2 or more, and an anchor's pieces must fit a block"
        )
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be 1 or more")
    texts = docs.select(
        utf8_bytes().alias("data"), *row_key(), lit(1).cast("long").alias("copies")
    )
    repeats = _find_repeated_windows(
        texts, _AnchoredWindows(min_length, min_length * 2 // 3, anchor_bytes)
    )
    if min_words:
        repeats = repeats.union(
            _find_repeated_short_ngrams(texts, min_words, min_length)
        )
    runs = repeats.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(struct("first", "last"))).alias("runs")
    )
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, length=min_length, whole_characters=whole_characters),
        "spans array<struct<start: int, end: int>>, kept binary",
    )
    joined = lookup_join(
        pack_rows(docs, *row_key()), materialize_rows(runs), ROW_KEY, "left"
    )
    deduplicated = joined.select(
        "row", remove_spans_udf(utf8_bytes("row.text"), "runs").alias("cut")
    )
    return unpack_rows(
        deduplicated, {"removed_spans": col("cut.spans"), "kept_bytes": col("cut.kept")}
    )


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 200, *, min_words: int | None = None
) -> DataFrame:
    """Remove repeated passages and drop any documents that become blank as a result.

    Texts without repeats are returned unchanged, including null and empty ones.
    """
    packed = pack_rows(docs, "doc_id", "text")
    annotated = find_repeated_passages(
        packed, min_length, min_words=min_words, whole_characters=True
    )
    is_unchanged = size("removed_spans") == 0
    kept_text = col("kept_bytes").cast("string")
    remaining = annotated.filter(is_unchanged | kept_text.rlike(r"\S"))
    return unpack_rows(
        remaining, {"text": when(is_unchanged, col("text")).otherwise(kept_text)}
    )
