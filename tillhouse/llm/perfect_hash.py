"""Minimal perfect hashing of 64-bit keys, using about four bits per key.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for
massive key sets" (2017). Each level is a bit array marking the positions that exactly one key
hashes to. Colliding keys are rehashed at the next level, and a key's index is the rank of its bit.
"""

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_ONE = np.uint64(1)


def _hash_to_bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    salt = np.uint64(int(GOLDEN_GAMMA) * (level + 1) % 2**64)
    return (mix64(keys ^ salt) % np.uint64(64 * num_words)).astype(np.int64)


class PerfectHash:
    """Maps n known keys to indices 0 to n - 1. Unknown keys map to an arbitrary index or -1."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray):
        self._level_words, self._bits = level_words, bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            num_words = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _hash_to_bit_positions(keys, len(levels), num_words)
            has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        level_words = np.array([len(level) // 8 for level in levels], "<u8")
        return cls(level_words, np.frombuffer(b"".join(levels), "<u8"))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        indices = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, num_words in enumerate(self._level_words.tolist()):
            word_idx, bit_idx = np.divmod(
                _hash_to_bit_positions(keys[pending], level, num_words), 64
            )
            bits = self._bits[level_offset + word_idx]
            mask = _ONE << bit_idx.astype(np.uint64)
            is_set = bits & mask > 0
            rank = self._set_before[level_offset + word_idx] + np.bitwise_count(
                bits & (mask - _ONE)
            )
            indices[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + num_words
            if not len(pending):
                break
        return indices

    def to_bytes(self) -> bytes:
        """Serialize the level count, level lengths and bit arrays as little-endian 64-bit words."""
        header = len(self._level_words).to_bytes(8, "little")
        return header + self._level_words.tobytes() + self._bits.tobytes()

    @classmethod
    def read(cls, data: bytes) -> tuple["PerfectHash", int]:
        """Deserialize a hash from the start of ``data`` and return it with its size in bytes."""
        level_words = np.frombuffer(
            data, "<u8", int.from_bytes(data[:8], "little"), offset=8
        )
        bits = np.frombuffer(
            data, "<u8", int(level_words.sum()), offset=8 + level_words.nbytes
        )
        return cls(level_words, bits), 8 + level_words.nbytes + bits.nbytes
