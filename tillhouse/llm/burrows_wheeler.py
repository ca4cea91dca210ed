"""Count substring occurrences in a byte block using its Burrows-Wheeler transform (BWT).

Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013). The suffix-array intervals for all substrings of a given
length are extended in one vectorized step.
"""

import numpy as np

from tillhouse.llm.arrays import is_run_start

# Two ranks and a position are packed into a single 63-bit sort key.
_POSITION_BITS = 21
MAX_BLOCK_BYTES = (1 << _POSITION_BITS) - 1


def terminated_symbols(block: bytes) -> np.ndarray:
    """Map bytes to dense ranks starting at 1 and append a 0 sentinel."""
    if len(block) > MAX_BLOCK_BYTES:
        raise ValueError(f"a block holds at most {MAX_BLOCK_BYTES} bytes")
    data = np.frombuffer(block, np.uint8)
    byte_ranks = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
    return np.append(byte_ranks[data], np.uint16(0))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 2 * _POSITION_BITS // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        packed_keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffixes = packed_keys & MAX_BLOCK_BYTES
        is_group_start = is_run_start(packed_keys >> _POSITION_BITS)
        order[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied_indices = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows = rows[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = rank[suffixes] << _POSITION_BITS | rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BackwardSearchIndex:
    """Maps a string's suffix-array interval to the intervals of its left extensions."""

    def __init__(self, bwt: np.ndarray):
        self._size = len(bwt)
        self._run = np.cumsum(is_run_start(bwt), dtype=np.int32)
        self._last_to_first = np.empty(self._size, np.int32)
        self._last_to_first[np.argsort(bwt, kind="stable")] = np.arange(self._size)
        # Build a wavelet matrix from the lowest bit up, so its last level is the first (sorted)
        # column of the BWT matrix.
        self._ones_before = []
        for bit in range(int(bwt.max()).bit_length()):
            is_set = bwt & (1 << bit) > 0
            self._ones_before.append(
                np.append(np.int32(0), np.cumsum(is_set, dtype=np.int32))
            )
            bwt = np.append(bwt.compress(~is_set), bwt.compress(is_set))

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-extend each interval into one half-open interval per distinct preceding symbol."""
        is_single_run = self._run.take(starts) == self._run.take(ends - 1)
        mapped_starts = self._last_to_first.take(starts.compress(is_single_run))
        mapped_ends = mapped_starts + (ends - starts).compress(is_single_run)

        bounds = np.stack([starts, ends]).compress(~is_single_run, axis=1)
        for ones_before in self._ones_before:
            ones = ones_before.take(bounds)
            bounds = np.concatenate(
                [bounds - ones, self._size - ones_before[-1] + ones], axis=1
            )
            bounds = bounds.compress(bounds[0] < bounds[1], axis=1)
        return np.append(mapped_starts, bounds[0]), np.append(mapped_ends, bounds[1])


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a BWT, capping values at ``max_lcp``.

    Iteration ``length`` finds exactly the entries with that value, which immediately follow the
    intervals of strings one symbol longer. Entries still unresolved at the end keep ``max_lcp``.
    """
    size = len(bwt)
    index = BackwardSearchIndex(bwt)
    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        starts, ends = index.extend(starts, ends)
        is_unresolved = lcp.take(ends) == max_lcp
        starts = starts.compress(is_unresolved)
        ends = ends.compress(is_unresolved)
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]


def count_weighted_occurrences(
    block: bytes, weights: np.ndarray, length: int
) -> np.ndarray:
    """For each position, sum the weights of all occurrences of its ``length``-byte substring."""
    symbols = terminated_symbols(block)
    order = suffix_array(symbols)
    interval_ids = np.cumsum(lcp_array(symbols[order - 1], length) < length)
    totals = np.empty(len(symbols))
    totals[order] = np.bincount(interval_ids, np.append(weights, 0)[order])[
        interval_ids
    ]
    return totals[:-1]
