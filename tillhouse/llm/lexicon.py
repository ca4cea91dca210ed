"""Fuzzy term matching by intersecting each word's Levenshtein automaton with a trie.

Each automaton is stored as a few bit vectors (Wu and Manber, 1992): bit i of vector e is set if the
input so far is within e edits of the word's first i characters. The search follows the trie's edges
and prunes a branch when no state is active. The traversal is vectorized over a batch of words.
"""

from collections.abc import Iterable

import numpy as np

from tillhouse.llm.arrays import (
    SortedArrayMap,
    code_points,
    item_lengths,
    lengths_to_offsets,
    concat_ranges,
)

NO_MATCH = -1
MAX_TERM_LENGTH = 40
_MAX_EDITS = 2
# Truncate words to this length so states fit in 63 bits. No term matches this far, even with edits.
_REACH = 60
_MASK_BATCH_SIZE = 1 << 18


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms and stems get 0 to avoid false positives."""
    if term.endswith("*"):
        return 0 if len(term.removesuffix("*")) < 6 else 1
    return 0 if len(term) < 4 else 1 if len(term) < 9 else _MAX_EDITS


class Lexicon:
    """A trie of terms. An edit is an insertion, deletion, substitution or adjacent transposition.

    A term ending in ``*`` is a stem, which matches by prefix at the cost of one extra edit. A ``*``
    in a word is a single-character wildcard. A word that is at least half wildcards is too
    ambiguous to allow edits, so its remaining characters must match exactly.
    """

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(set(terms))
        if not all(
            0 < len(term.removesuffix("*")) <= MAX_TERM_LENGTH for term in self.terms
        ):
            raise ValueError(f"terms have 1 to {MAX_TERM_LENGTH} characters")
        literals = [term.removesuffix("*") for term in self.terms]
        prefixes = {
            literal[:end] for literal in literals for end in range(len(literal) + 1)
        }
        # Breadth-first order keeps each node's children contiguous.
        paths = sorted(prefixes | {""}, key=lambda path: (len(path), path))
        node_ids = {path: node for node, path in enumerate(paths)}
        parents = np.array([node_ids[path[:-1]] for path in paths[1:]], np.int64)
        self._child_count = np.bincount(parents, minlength=len(paths))
        self._first_child = lengths_to_offsets(self._child_count) + 1

        labels = code_points("".join(path[-1] for path in paths[1:]))
        alphabet, symbols = np.unique(labels, return_inverse=True)
        self._symbols = SortedArrayMap(alphabet, np.arange(len(alphabet)))
        self._symbol_at = np.append(0, symbols)

        self._stem_edits_at = np.full(len(paths), NO_MATCH)
        self._edits_at = np.full(len(paths), NO_MATCH)
        self._edits_below = np.zeros(len(paths), np.int64)
        for term, literal in zip(self.terms, literals, strict=True):
            path_nodes = [node_ids[literal[:end]] for end in range(len(literal) + 1)]
            self._edits_below[path_nodes] = np.maximum(
                self._edits_below[path_nodes], allowed_edits(term)
            )
            if term == literal:
                self._edits_at[path_nodes[-1]] = allowed_edits(term)
            else:
                self._stem_edits_at[path_nodes[-1]] = allowed_edits(term)

    def distances(self, words: list[str]) -> np.ndarray:
        """Return each word's minimum edit distance to a matching term, or :data:`NO_MATCH`."""
        batch_size = max(_MASK_BATCH_SIZE // (len(self._symbols.keys) + 1), 1)
        min_edits = np.empty(len(words), np.int64)
        for start in range(0, len(words), batch_size):
            batch = [word[:_REACH] for word in words[start : start + batch_size]]
            min_edits[start : start + batch_size] = self._intersect(batch)
        return np.where(min_edits > _MAX_EDITS, NO_MATCH, min_edits)

    def _masks(
        self, words: list[str], lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word bitmasks of the one-based positions matching each symbol, and of wildcards."""
        unknown = len(self._symbols.keys)
        masks = np.zeros((len(words), unknown + 1), np.int64)
        wildcards = np.zeros(len(words), np.int64)
        word_idx = np.repeat(np.arange(len(words)), lengths)
        codes = code_points("".join(words))
        symbol = self._symbols.get(codes, unknown)
        is_wildcard = codes == ord("*")
        bits = 1 << concat_ranges(np.ones_like(lengths), lengths)
        np.add.at(masks.ravel(), word_idx * (unknown + 1) + symbol, bits)
        np.add.at(wildcards, word_idx[is_wildcard], bits[is_wildcard])
        return masks | wildcards[:, None], wildcards

    def _intersect(self, words: list[str]) -> np.ndarray:
        lengths = item_lengths(words)
        (masks, wildcards), accept_bit = self._masks(words, lengths), 1 << lengths
        max_edits = np.where(2 * np.bitwise_count(wildcards) < lengths, _MAX_EDITS, 0)
        min_edits = np.full(len(words), _MAX_EDITS + 1)
        word_idx = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        states = np.repeat(
            (2 << np.arange(_MAX_EDITS + 1))[:, None] - 1, len(words), axis=1
        )
        pending_swaps = np.zeros_like(states[1:])
        while len(word_idx):
            child_counts = self._child_count[node]
            node = concat_ranges(self._first_child[node], child_counts)
            word_idx = np.repeat(word_idx, child_counts)
            prev_states, pending_swaps = (
                np.repeat(bits, child_counts, axis=1)
                for bits in (states, pending_swaps)
            )
            mask = masks[word_idx, self._symbol_at[node]]

            states = prev_states << 1 & mask
            states[1:] |= (
                prev_states[:-1] | prev_states[:-1] << 1 | pending_swaps & mask << 1
            )
            for edits in range(_MAX_EDITS):
                states[edits + 1] |= states[edits] << 1
            states &= 2 * accept_bit[word_idx] - 1
            pending_swaps = prev_states[:-1] << 2 & mask

            stem_idx = np.flatnonzero(self._stem_edits_at[node] != NO_MATCH)
            distance = (states[:, stem_idx] == 0).sum(axis=0)
            stem_word_idx = word_idx[stem_idx]
            is_match = distance <= np.minimum(
                self._stem_edits_at[node[stem_idx]], max_edits[stem_word_idx]
            )
            np.minimum.at(min_edits, stem_word_idx[is_match], distance[is_match] + 1)
            distance = (states & accept_bit[word_idx] == 0).sum(axis=0)
            is_match = distance <= np.minimum(self._edits_at[node], max_edits[word_idx])
            np.minimum.at(min_edits, word_idx[is_match], distance[is_match])
            active_idx = np.flatnonzero(
                states[self._edits_below[node], np.arange(len(node))]
            )
            word_idx = word_idx[active_idx]
            node = node[active_idx]
            states, pending_swaps = states.take(active_idx, axis=1), pending_swaps.take(
                active_idx, axis=1
            )
        return min_edits
