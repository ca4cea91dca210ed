"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

Each n-gram is an array row of code points. Letters are lower-cased and each run of other characters
is collapsed to one space, so that digits and markup do not affect language identification.
"""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    SortedArrayMap,
    code_points,
    item_lengths,
    lengths_to_offsets,
)

_SPACE = ord(" ")
# Uniform prior over characters, used as the base case of the interpolation.
UNIFORM_PROBABILITY = 2.0**-16
DISCOUNT_RANGE = (0.3, 0.95)


@cache
def _normalize_code_page(page: int) -> np.ndarray:
    characters = map(chr, range(page << 8, (page + 1) << 8))
    normalized = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in characters
    )
    return code_points("".join(normalized))


def _normalize_code_points(text: str) -> np.ndarray:
    codes = code_points(text)
    pages = range((int(codes.max()) >> 8) + 1)
    return np.concatenate([_normalize_code_page(page) for page in pages]).take(codes)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


def decode_ngrams(column: pa.ChunkedArray, order: int) -> np.ndarray:
    """Decode n-grams from a binary column that stores four bytes per character."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, order)


class Grams(NamedTuple):
    """Dictionary-encoded n-grams: ``distinct`` values, an index ``sequence`` and per-text ``lengths``."""

    distinct: np.ndarray
    sequence: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str], order: int) -> "Grams":
        """Extract the n-grams that end at each letter and at the space after each word."""
        padded = [f"{' ' * (order - 1)}{text} " for text in texts]
        starts = lengths_to_offsets(item_lengths(padded))[:-1]
        codes = _normalize_code_points("".join(padded))
        is_letter = codes != _SPACE
        is_ngram_end = is_letter | np.roll(is_letter, 1)
        keep_mask = is_ngram_end.copy()
        keep_mask[starts[:, None] + np.arange(order - 1)] = keep_mask[-1] = True
        windows = np.lib.stride_tricks.sliding_window_view(codes[keep_mask], order)
        positions = np.flatnonzero(is_ngram_end[keep_mask][order - 1 :])

        encoded = pa.array(hash_ngrams(windows)[positions]).dictionary_encode()
        sequence = encoded.indices.to_numpy().astype(np.int64)
        distinct_positions = np.empty(len(encoded.dictionary), np.int64)
        distinct_positions[sequence] = positions
        return cls(
            windows[distinct_positions], sequence, np.add.reduceat(is_ngram_end, starts)
        )


def _estimate_discount(counts: np.ndarray) -> float:
    singletons = np.count_nonzero(counts == 1)
    doubletons = np.count_nonzero(counts == 2)
    return float(
        np.clip(singletons / max(singletons + 2 * doubletons, 1), *DISCOUNT_RANGE)
    )


class CharacterModel:
    """A model for one language, fitted on the counts of its distinct highest-order n-grams.

    Each order has two lookup tables sorted by hash: the discounted probability of each n-gram and
    the backoff weight of each context. Lower orders use continuation counts (the number of distinct
    preceding characters) instead of raw frequencies.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.levels: list[tuple[SortedArrayMap, SortedArrayMap]] = []
        while ngrams.shape[1]:
            contexts, context_idx = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discount = _estimate_discount(counts)
            discounted_probs = SortedArrayMap(
                hash_ngrams(ngrams), (counts - discount) / totals[context_idx]
            )
            backoff_weights = SortedArrayMap(
                contexts, discount * np.bincount(context_idx) / totals
            )
            self.levels.insert(0, (discounted_probs, backoff_weights))
            suffix_hashes = hash_ngrams(ngrams[:, 1:])
            _, first_idx, counts = np.unique(
                suffix_hashes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]


def ngram_probabilities(models: list[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of the last character given its context, for each model and n-gram."""
    order = ngrams.shape[1]
    if not order:
        return np.full((len(models), len(ngrams)), UNIFORM_PROBABILITY)
    keys, first_idx, key_idx = np.unique(
        hash_ngrams(ngrams), return_index=True, return_inverse=True
    )
    contexts, context_idx = np.unique(
        hash_ngrams(ngrams[first_idx, :-1]), return_inverse=True
    )
    result = ngram_probabilities(models, ngrams[first_idx, 1:])
    for model, probs in zip(models, result, strict=True):
        discounted_probs, backoff_weights = model.levels[order - 1]
        probs[:] = (
            discounted_probs.get(keys, 0.0)
            + backoff_weights.get(contexts, 1.0)[context_idx] * probs
        )
    return result.take(key_idx, axis=1)


def cross_entropies(models: list[CharacterModel], ngrams: Grams) -> np.ndarray:
    """Return bits per character for each text and model, or 0 for texts without letters."""
    has_ngrams = ngrams.lengths > 0
    starts = lengths_to_offsets(ngrams.lengths)[:-1][has_ngrams]
    totals = np.zeros((len(models), len(ngrams.lengths)))
    for total, bits in zip(
        totals, -np.log2(ngram_probabilities(models, ngrams.distinct)), strict=True
    ):
        total[has_ngrams] = np.add.reduceat(bits.take(ngrams.sequence), starts)
    return (totals / np.maximum(ngrams.lengths, 1)).T
