"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions.

A k-mer, a run of k UTF-8 bytes, is a closed syncmer if the lowest hash among its inner runs of s
bytes belongs to the first or the last of them. That depends on the k-mer alone, so a passage has
the same anchors wherever it stands, and among any k - s k-mers in a row there is one.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    concat,
    crc32,
    flatten,
    get,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.frames import let, utf8_bytes

_BLOCK_KMERS = 8192
_DIGITS = 8


@dataclass(frozen=True)
class Syncmers:
    """About 2 in k - s + 1 positions of a text become anchors."""

    k: int = 24
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def _is_closed(self, hashes: Column, start: Column) -> Column:
        last = self.k - self.s

        def is_lowest(edge: int) -> Column:
            # Nested to the right, the tests stop at the first lower hash, mostly within three.
            own = get(hashes, start + edge)
            tests = [
                own <= get(hashes, start + at) for at in range(last + 1) if at != edge
            ]
            return reduce(lambda later, test: test & later, tests)

        return is_lowest(0) | is_lowest(last)

    def _starts_in(self, block: Column) -> Column:
        """Where the syncmers of a block of at least k bytes start, from 0."""
        inner_hashes = transform(
            sequence(lit(1), length(block) - self.s + 1),
            lambda at: F.hash(substring(block, at, self.s)),
        )
        starts = sequence(lit(0), length(block) - self.k)
        return let(
            inner_hashes,
            lambda own: F.filter(starts, lambda at: self._is_closed(own, at)),
        )

    def _starts(self, data: Column) -> Column:
        """The anchors' positions. Long texts are read in overlapping blocks, to bound memory."""

        def in_block(offset: Column) -> Column:
            block = substring(data, offset + 1, _BLOCK_KMERS + self.k - 1)
            return transform(let(block, self._starts_in), lambda start: start + offset)

        blocks = sequence(lit(0), length(data) - self.k, lit(_BLOCK_KMERS))
        starts = flatten(transform(blocks, in_block))
        return when(length(data) >= self.k, starts).otherwise(array())

    def _kmer(self, data: Column, start: Column) -> Column:
        return substring(data, start + 1, self.k)

    def anchors(self, text: Column | str) -> Column:
        """A text's syncmers in order, each with its 64-bit ``hash`` and its byte ``position``."""

        def of_bytes(data: Column) -> Column:
            return transform(
                self._starts(data),
                lambda at: struct(
                    xxhash64(self._kmer(data, at)).alias("hash"), at.alias("position")
                ),
            )

        return let(utf8_bytes(text), of_bytes)

    def fingerprint(self, text: Column | str) -> Column:
        """The 32-bit hashes of a text's different syncmers, sorted, as one hexadecimal string.

        A text too short to have a syncmer is its own anchor, and a null text is the empty one.
        """

        def of_bytes(data: Column) -> Column:
            hashes = transform(
                self._starts(data), lambda at: crc32(self._kmer(data, at))
            )
            whole_text = array(crc32(data))
            return let(
                hashes, lambda own: when(size(own) > 0, own).otherwise(whole_text)
            )

        hashes = sort_array(array_distinct(let(utf8_bytes(text), of_bytes)))
        return array_join(
            transform(hashes, lambda own: lpad(F.hex(own), _DIGITS, "0")), ""
        )


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """The share of all anchors of two fingerprints that both have: 1 for equal texts."""
    left, right = (
        regexp_extract_all(side, lit(f".{{{_DIGITS}}}"), 0)
        for side in (fingerprint, other)
    )
    total = (octet_length(fingerprint) + octet_length(other)) / _DIGITS
    return let(
        size(array_intersect(left, right)), lambda shared: shared / (total - shared)
    )


def matching_positions(anchors: Column | str, other: Column | str) -> Column:
    """Where two texts have the same anchor, as ``position`` and ``other_position``, in order.

    A shared passage shows as a series with one distance between the two. An anchor that repeats
    within a text is matched once: its last place in the first text with its first in the other.
    """

    def from_side(own: Column | str, side: int) -> Column:
        tagged = transform(
            own, lambda one: struct(one["hash"], lit(side), one["position"])
        )
        return tagged.cast("array<struct<hash: long, side: int, at: int>>")

    def matches(merged: Column) -> Column:
        def with_next(entry: Column, index: Column) -> Column:
            following = get(merged, index + 1)
            meets = (entry["hash"] == following["hash"]) & (
                entry["side"] < following["side"]
            )
            places = entry["at"].alias("position"), following["at"].alias(
                "other_position"
            )
            return when(meets, struct(*places))

        return sort_array(array_compact(transform(merged, with_next)))

    return let(sort_array(concat(from_side(anchors, 0), from_side(other, 1))), matches)


def with_fingerprints(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Add each text's ``fingerprint`` and its ``anchors``. Nothing is shuffled.

    Null, empty and very short texts have a fingerprint but no anchors.
    """
    return docs.withColumns(
        {
            "fingerprint": syncmers.fingerprint("text"),
            "anchors": syncmers.anchors("text"),
        }
    )
