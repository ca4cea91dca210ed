"""Vectorized byte-pair encoding (BPE) using greedy longest-match tokenization with verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair encodes to
itself in isolation (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The greedy
result is therefore verified pair by pair, and only words that fail fall back to iterative merging.

Token IDs follow merge rank: the 256 byte tokens come first, then one token per merge, in order.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import (
    SortedArrayMap,
    item_lengths,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

BYTE_TOKENS = 256
# A vectorized step costs as much for one word as for thousands, so longer words use a heap.
LONG_WORD = 128
_NO_MERGE = 2**31 - 1
_NO_TOKEN = -1


class MergeRules:
    """BPE encoder defined by a list of merges, each combining two earlier tokens into a new one.

    Intermediate arrays have one slot per input byte, and each token is stored at the position of
    one of its bytes.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.tokens = [bytes([byte]) for byte in range(BYTE_TOKENS)] + [
            a + b for a, b in merges
        ]
        token_ids = {token: token_id for token_id, token in enumerate(self.tokens)}
        pairs = [(byte, byte) for byte in range(BYTE_TOKENS)]
        pairs += [
            (token_ids.get(a, _NO_MERGE), token_ids.get(b, _NO_MERGE))
            for a, b in merges
        ]
        self._left, self._right = np.array(pairs).T
        merged_ids = np.arange(BYTE_TOKENS, len(self.tokens))
        max_part_ids = np.maximum(self._left, self._right)[merged_ids]
        if len(token_ids) < len(self.tokens) or (max_part_ids >= merged_ids).any():
            raise ValueError("every merge must make a new token out of two older ones")
        self._merges = SortedArrayMap(
            self._left[merged_ids] << 32 | self._right[merged_ids], merged_ids
        )
        self._build_trie()

    def _build_trie(self) -> None:
        """Build a trie of tokens that encode to themselves. No others can appear in an encoding."""
        lengths = item_lengths(self.tokens)
        data = np.frombuffer(b"".join(self.tokens), np.uint8)
        starts = lengths_to_offsets(lengths)[:-1]
        token_counts = np.add.reduceat(
            self.merge(data, starts, lengths) != _NO_TOKEN, starts
        )
        edges, token_by_node = {}, {}
        for token in np.flatnonzero(token_counts == 1).tolist():
            node = 0
            for byte in self.tokens[token]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            token_by_node[node] = token
        self._children = SortedArrayMap(
            np.array(list(edges)), np.array(list(edges.values()))
        )
        self._token_at = np.array(
            [token_by_node.get(node, _NO_TOKEN) for node in range(len(edges) + 1)]
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get(left << 32 | right, _NO_MERGE)

    def propose(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Tokenize each word by greedy longest match."""
        proposed = np.full(len(data), _NO_TOKEN)
        pos, end = starts, starts + lengths
        node = token = token_end = np.zeros_like(starts)
        while len(pos):
            byte = data.take(pos, mode="clip")
            node = np.where(pos < end, self._children.get(node << 8 | byte, 0), 0)
            is_token = self._token_at[node] != _NO_TOKEN
            token = np.where(is_token, self._token_at[node], token)
            token_end = np.where(is_token, pos + 1, token_end)
            match_ended = node == 0
            proposed[token_end[match_ended] - 1] = token[match_ended]
            pos = np.where(match_ended, token_end, pos + 1)
            active = np.flatnonzero(~match_ended | (pos < end))
            pos, end, node, token, token_end = (
                x[active] for x in (pos, end, node, token, token_end)
            )
        return proposed

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair encodes to itself, assuming both of its tokens do.

        Undoes the merges that built the two tokens in reverse rank order. A pair is incompatible
        if, at any step, the tokens at its boundary would have merged before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = _NO_MERGE
        while len(pair_idx):
            has_conflict = self._merged(left, right) < rank_limit
            is_compatible[pair_idx[has_conflict]] = False
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(left, right) >= BYTE_TOKENS)
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            # Equal-rank merges apply left to right, so a boundary merge precedes the right token's.
            left_is_newer = left > right
            rank_limit = np.where(left_is_newer, left, right + 1)
            left = np.where(left_is_newer, self._right[left], left)
            right = np.where(left_is_newer, right, self._left[right])
        return is_compatible

    def merge(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run exact BPE, applying each word's lowest-rank, leftmost merge on every iteration."""
        result = np.full(len(data), _NO_TOKEN)
        pos = concat_ranges(starts, lengths)
        word_ids = np.repeat(starts, lengths)
        tokens = data[pos].astype(np.int64)
        merged_ids = np.empty_like(tokens)
        is_stale = np.ones(len(pos), bool)
        while len(pos):
            is_word_start = is_run_start(word_ids)
            stale_idx = np.flatnonzero(is_stale)
            merged_ids[stale_idx] = self._merged(
                tokens[stale_idx], tokens.take(stale_idx + 1, mode="clip")
            )
            merged_ids[np.roll(is_word_start, -1)] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                merged_ids << 32 | np.arange(len(pos)), np.flatnonzero(is_word_start)
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            is_active = can_merge[np.cumsum(is_word_start) - 1]
            result[pos[~is_active]] = tokens[~is_active]

            merge_idx = best_merges[can_merge] & 0xFFFFFFFF
            tokens[merge_idx], is_active[merge_idx + 1] = merged_ids[merge_idx], False
            is_stale = np.zeros(len(pos), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active = np.flatnonzero(is_active)
            pos = pos[active]
            word_ids = word_ids[active]
            tokens = tokens[active]
            merged_ids = merged_ids[active]
            is_stale = is_stale[active]
        return result

    @cached_property
    def _merge_of(self) -> dict[int, int]:
        return dict(
            zip(self._merges.keys.tolist(), self._merges.values.tolist(), strict=True)
        )

    def _merge_long(self, word: bytes) -> list[int]:
        """Run exact BPE on a single word in O(n log n) time using a heap."""
        tokens = [*word, _NO_TOKEN]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = []

        def get_merge(pos: int) -> int | None:
            return self._merge_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        def push_merge(pos: int) -> None:
            if pos >= 0 and (merged_id := get_merge(pos)):
                heapq.heappush(heap, merged_id << 32 | pos)

        for pos in range(len(word)):
            push_merge(pos)
        while heap:
            merged_id, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_merge(pos) == merged_id:
                tokens[pos], tokens[next_pos[pos]] = merged_id, _NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return tokens[:-1]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning concatenated token IDs and per-word token counts."""
        lengths = item_lengths(words)
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = lengths_to_offsets(lengths)[:-1]
        is_short = lengths <= LONG_WORD
        tokens = self.propose(data, starts[is_short], lengths[is_short])

        pos = np.flatnonzero(tokens != _NO_TOKEN)
        word_ids = np.repeat(np.arange(len(words)), lengths)[pos]
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed_words = np.unique(
            word_ids[
                pair_idx[
                    ~self.compatible(tokens[pos[pair_idx]], tokens[pos[pair_idx + 1]])
                ]
            ]
        )
        fallback_pos = concat_ranges(starts[failed_words], lengths[failed_words])
        tokens[fallback_pos] = self.merge(
            data, starts[failed_words], lengths[failed_words]
        )[fallback_pos]
        for i in np.flatnonzero(~is_short):
            tokens[starts[i] : starts[i] + lengths[i]] = self._merge_long(words[i])
        is_token = tokens != _NO_TOKEN
        return tokens[is_token], np.add.reduceat(is_token, starts)
