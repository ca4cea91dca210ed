"""Encode texts as packed token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillhouse.llm.arrays import item_lengths, lengths_to_offsets
from tillhouse.llm.bpe import CHAR_TO_BYTE
from tillhouse.llm.pieces import PretokenCache
from tillhouse.llm.tasks import decoded

# Spaces stay unmapped because they delimit the words in a batch sent to the model.
_CHARACTER_OF_BYTE = {
    byte: code for code, byte in CHAR_TO_BYTE.items() if byte != ord(" ")
}

# Normalizer and pre-tokenizer steps that lowercase text, split it into words and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PREPROCESSING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"
# For text limited to ASCII and Latin-1 letters, those steps reduce to the _LATIN_WORDS regex.
_LATIN_TEXT = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
_LATIN_WORDS = re.compile(r"[a-zß-ÿ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\sa-zß-ÿ0-9]+")
_PRETOKEN_BATCH_SIZE = 512


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_word_level_bpe(config: dict) -> bool:
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        normalizer.get("normalizers", []) + pre_tokenizer.get("pretokenizers", [])
        == _WORD_PREPROCESSING_STEPS
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and not any(token["normalized"] for token in config["added_tokens"])
    )


class PackingTokenizer:
    """Encodes texts as little-endian ids, without added special tokens, truncation or padding.

    The tokenizer file is read once on the driver; executors do not need it. For word-level BPE
    tokenizers, encodings are cached so that repeated words are not encoded again.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        vocab = Tokenizer.from_str(self._definition).get_vocab()
        max_id = max(end_id, *vocab.values())
        self.id_type = "<u2" if max_id < 2**16 else "<u4"
        self._end = np.array([end_id], self.id_type).tobytes()
        config = json.loads(self._definition)
        self._added = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._by_word = _is_word_level_bpe(config)
        self._ends_word = np.zeros(max_id + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(_WORD_END)]
        ] = True

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so disable the library's own parallelism.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PretokenCache:
        return PretokenCache(self._encode_pieces, pa.binary())

    @cached_property
    def _bare_model(self) -> Tokenizer:
        """The tokenizer model without its preprocessing, which costs more than the model itself."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = WhitespaceSplit()
        return tokenizer

    def _encode_whole(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decoded(text)], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type).tobytes()

    def _encode_words(self, words: list[str]) -> np.ndarray:
        byte_level_text = (
            " ".join(words).encode().decode("latin-1").translate(_CHARACTER_OF_BYTE)
        )
        return np.array(
            self._bare_model.encode_batch_fast([byte_level_text])[0].ids, self.id_type
        )

    def _encode_pieces(self, pretokens: list[bytes]) -> Iterator[bytes]:
        for batch_start in range(0, len(pretokens), _PRETOKEN_BATCH_SIZE):
            batch = pretokens[batch_start : batch_start + _PRETOKEN_BATCH_SIZE]
            word_lists = [
                (
                    _LATIN_WORDS.findall(text.lower())
                    if _LATIN_TEXT.fullmatch(text)
                    else []
                )
                for text in map(decoded, batch)
            ]
            ids = self._encode_words(list(chain.from_iterable(word_lists)))
            word_offsets = (
                np.append(0, np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
            )
            data = ids.tobytes()
            offsets = word_offsets[
                lengths_to_offsets(item_lengths(word_lists))
            ].tolist()
            for pretoken, (start, end) in zip(batch, pairwise(offsets), strict=True):
                yield data[start:end] or self._encode_whole(pretoken)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's packed token ids, followed by the end-of-sequence (EOS) id."""
        lowercased = (
            {i: text.lower() for i, text in enumerate(texts)} if self._by_word else {}
        )
        cacheable = {
            i: text
            for i, text in lowercased.items()
            if not any(map(text.count, self._added))
        }
        packed = dict(
            zip(cacheable, self._cache.joined(list(cacheable.values())), strict=True)
        )
        packed |= {
            i: self._encode_whole(text)
            for i, text in enumerate(texts)
            if i not in cacheable
        }
        return [packed[i] + self._end for i in range(len(texts))]
