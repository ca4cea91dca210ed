"""Memoization of expensive computations, so they run per distinct word, not per occurrence."""

import string
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import item_lengths, lengths_to_offsets

_LETTERS = string.ascii_letters.encode()
ASCII_NON_LETTERS = bytes(byte for byte in range(128) if byte not in _LETTERS)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def _byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


class PretokenCache:
    """Splits texts into roughly word-sized pretokens and caches the ``compute`` result for each.

    A pretoken starts at the space before a word, or at any byte in ``word_ends`` that follows an
    ASCII letter. Entries that have not been used recently are evicted to bound memory usage.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        result_type: pa.DataType,
        word_ends: bytes = ASCII_NON_LETTERS,
        capacity: int = 3 << 20,
    ):
        self._compute = compute
        self._result_type = result_type
        self._word_ends = word_ends
        self._capacity, self._recent_bytes = capacity, 0
        self._recent, self._older = {}, {}

    def of_pieces(self, pretokens: list[bytes]) -> list:
        """Return the results for a list of distinct pretokens, computing any cache misses."""
        if self._recent_bytes > self._capacity:
            self._recent, self._older, self._recent_bytes = {}, self._recent, 0
        results = list(map(self._recent.get, pretokens))
        misses = [i for i, result in enumerate(results) if result is None]
        for i in misses:
            results[i] = self._older.pop(pretokens[i], None)
        if uncached := [i for i in misses if results[i] is None]:
            for i, result in zip(
                uncached, self._compute([pretokens[i] for i in uncached]), strict=True
            ):
                results[i] = result
        for i in misses:
            self._recent[pretokens[i]] = results[i]
            self._recent_bytes += len(pretokens[i])
        return results

    def of_texts(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the results for all pretokens in order, and each text's offsets into them."""
        data = b"".join(texts)
        offsets = lengths_to_offsets(item_lengths(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            _byte_membership_mask(data, _LETTERS)[:-1]
            & _byte_membership_mask(data, self._word_ends)[1:]
        )
        is_boundary[:-2] |= (
            _byte_membership_mask(data, b" ")[:-1]
            & ~_byte_membership_mask(data, _WHITESPACE_LEAD_BYTES)[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        pretokens = pretokens.dictionary_encode()
        results = self.of_pieces(
            pretokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ordered_results = pa.array(results, self._result_type).take(pretokens.indices)
        return ordered_results, np.searchsorted(boundaries, offsets)

    def joined(self, texts: list[bytes]) -> list[bytes]:
        """Concatenate the pretoken results for each text. The results must be bytes."""
        results, text_offsets = self.of_texts(texts)
        _, offsets_buffer, data = results.buffers()
        byte_offsets = np.frombuffer(offsets_buffer, np.int32)[text_offsets].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(byte_offsets)]
