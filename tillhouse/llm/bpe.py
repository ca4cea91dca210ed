"""Encode and decode documents with a byte-level BPE vocabulary.

Token IDs match the ``tokenizers`` library's output without added special tokens, truncation or
padding. The vocabulary is broadcast, and no text is shuffled.
"""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import item_lengths, lengths_to_offsets
from tillhouse.llm.frames import utf8_bytes, with_struct_fields
from tillhouse.llm.merge_rules import MergeRules
from tillhouse.llm.pieces import PretokenCache
from tillhouse.llm.tasks import decoded, make_text_udf

# Byte-level pre-tokenization splits text into words; BPE merges never cross word boundaries.
_PRE_TOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)
_ID_TYPE = np.dtype("<u4")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(CHAR_TO_BYTE).encode("latin-1")


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _pre_tokenize(piece: bytes) -> list[bytes]:
    if piece.removeprefix(b" ").isalpha():
        return [piece]
    text = decoded(piece)
    if text.isprintable() or "Cn" not in map(unicodedata.category, text):
        return [word.encode() for word in _PRE_TOKENIZER_PATTERN.findall(text)]
    # Regex engines disagree on which new Unicode characters are letters, so defer to tokenizers.
    return [
        _token_to_bytes(word)
        for word, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


class BytePairCodec:
    """A byte-level BPE encoder and decoder. The tokenizer file is read only on the driver."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = b"|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(b"(%b)" % (longest_first or b"(?!)"))

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.rules = MergeRules(
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges]
        )
        base_tokens = model["vocab"].keys() - map(decoded, self._added)
        token_to_id = {
            _token_to_bytes(token): model["vocab"][token] for token in base_tokens
        } | self._added
        self._ids = np.array(
            [token_to_id[token] for token in self.rules.tokens], _ID_TYPE
        )
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self._spellings = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

    @cached_property
    def _cache(self) -> PretokenCache:
        return PretokenCache(self._encode_pieces, pa.binary())

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        word_lists = list(map(_pre_tokenize, pieces))
        tokens, counts = self.rules.encode(list(chain.from_iterable(word_lists)))
        byte_offsets = (
            lengths_to_offsets(counts)[lengths_to_offsets(item_lengths(word_lists))]
            * _ID_TYPE.itemsize
        )
        packed_ids = self._ids[tokens].tobytes()
        return [packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's token IDs, packed as little-endian 32-bit integers."""
        # Plain text segments alternate with added tokens, such as the end-of-text token.
        splits = list(map(self._added_pattern.split, texts))
        encoded_segments = iter(
            self._cache.joined([segment for parts in splits for segment in parts[::2]])
        )
        for parts in splits:
            parts[::2] = [next(encoded_segments) for _ in parts[::2]]
            parts[1::2] = [
                self._added[token].to_bytes(4, "little") for token in parts[1::2]
            ]
        return [b"".join(parts) for parts in splits]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        return decoded(tokens.buffers()[2][: tokens.total_values_length].to_pybytes())


def _make_codec_udf(
    codec: BytePairCodec, batch_fn: Callable, return_type: str
) -> Callable[..., Column]:
    broadcast_codec = SparkSession.active().sparkContext.broadcast(codec)
    return make_text_udf(
        lambda values: batch_fn(broadcast_codec.value, values), return_type
    )


def _encode_batch(codec: BytePairCodec, texts: list[bytes]) -> list[tuple]:
    id_lists = [np.frombuffer(ids, "<i4") for ids in codec.encode(texts)]
    return [(ids, len(ids)) for ids in id_lists]


def _decode_batch(codec: BytePairCodec, id_lists: list[list[int]]) -> list[str]:
    return [codec.decode(np.array(ids, np.int64)) for ids in id_lists]


def _round_trip_batch(codec: BytePairCodec, texts: list[bytes]) -> list[tuple]:
    id_lists = [np.frombuffer(ids, _ID_TYPE) for ids in codec.encode(texts)]
    return [(ids.tobytes(), len(ids), codec.decode(ids)) for ids in id_lists]


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null and empty texts produce no tokens."""
    encode_udf = _make_codec_udf(
        codec, _encode_batch, "token_ids array<int>, n_tokens long"
    )
    return with_struct_fields(docs_df, encode_udf(utf8_bytes()))


def decode_documents(rows: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into ``text``, skipping null and unknown IDs. Null arrays give ''."""
    ids = coalesce(array_compact("token_ids"), array())
    return rows.withColumn("text", _make_codec_udf(codec, _decode_batch, "string")(ids))


def round_trip_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass, for verifying that a corpus is tokenized losslessly.

    Adds ``packed_ids`` (token IDs as little-endian 32-bit integers), ``n_tokens`` and ``decoded``.
    """
    round_trip_udf = _make_codec_udf(
        codec, _round_trip_batch, "packed_ids binary, n_tokens long, decoded string"
    )
    return with_struct_fields(docs_df, round_trip_udf(utf8_bytes()))
