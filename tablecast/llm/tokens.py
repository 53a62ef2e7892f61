"""Tokenize full texts using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Token id columns are binary, with each id packed using this dtype.
ID_TYPE = np.dtype("<u4")
# Encoder cache limits: the number of words (about 100 MB when full) and the length of each word.
REMEMBERED_WORDS = 650_000
MAX_CACHED_LENGTH = 64

_SPACES = " \t\n\r"
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
# Tokenizer steps, in vocabulary file format, that use no context across the space after a word.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Letters that need no special handling, then an optional suffix starting with an ASCII non-letter.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)((?![A-Za-z])[\x00-\x7f].*)?", re.DOTALL)
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_word_normalizer(definition: dict) -> Callable[[str], str] | None:
    """Build a function that converts plain letters following a space to tokenizer model input.

    Returns None unless the definition guarantees that word-by-word encoding gives the same ids as
    encoding the full text.
    """

    def get_steps(stage: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(f"{stage.replace('_', '')}s", [step]) if step else []

    normalizers, (*splits, last_step) = get_steps("normalizer"), get_steps(
        "pre_tokenizer"
    ) or [{"type": None}]
    if last_step["type"] != "ByteLevel" or last_step["add_prefix_space"]:
        return None
    if splits != ([] if last_step.get("use_regex", True) else [_WORDWISE_SPLIT]):
        return None
    if any(step not in _WORDWISE_NORMALIZERS for step in normalizers):
        return None
    if definition["model"].get("dropout"):
        return None
    for token in definition["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if (
            is_context_sensitive
            or " " in token["content"]
            or token["content"][0].isalpha()
        ):
            return None

    prefix = "" if splits else " ".translate(_BYTE_TO_UNICODE)
    should_lowercase = {"type": "Lowercase"} in normalizers

    def normalize(letters: str) -> str:
        letters = letters.lower() if should_lowercase else letters
        if letters.isascii():
            return prefix + letters
        return prefix + letters.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)

    return normalize


def _build_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of adjacent byte pairs that can be split without changing token ids.

    Only valid for definitions accepted by :func:`_build_word_normalizer`. Their tokens never span
    from a visible character to whitespace, or from a letter to an ASCII non-letter.
    """
    can_split = np.zeros((256, 256), bool)
    letters = list(string.ascii_letters.encode())
    can_split[np.ix_(letters, np.setdiff1d(range(0x80), letters))] = True
    can_split[0x21:, list(_SPACES.encode())] = True
    for token in definition["added_tokens"]:
        for first, second in pairwise(token["content"].encode()):
            can_split[first, second] = False
    return can_split.ravel()


def _find_split_offsets(
    data: np.ndarray, bounds: np.ndarray, split_table: np.ndarray
) -> np.ndarray:
    """Return the safe split offsets in concatenated UTF-8 texts delimited by ``bounds``."""
    is_split = np.zeros(len(data) + 4, bool)
    is_split[1 : len(data)] = split_table[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    # Do not split after characters with these leading bytes, as they may be Unicode whitespace.
    is_split[2:-2] &= data != 0xC2
    is_split[3:-1] &= (data < 0xE1) | (data > 0xE3)
    is_split[bounds] = True
    return np.flatnonzero(is_split)


def _offsets(strings: Sequence[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return np.concatenate([[0], np.cumsum(lengths)])


class _Memory(dict):
    """Bounded cache of token ids for short strings, populated on first access."""

    def __init__(self, encode: Callable[[Any], bytes], capacity: int):
        super().__init__()
        self._encode, self._capacity = encode, capacity

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self._encode(word)
        if len(self) >= self._capacity:
            # Frequent words tend to appear early, so evict the newest entries.
            for _ in range(self._capacity // 4):
                self.popitem()
        if len(word) <= MAX_CACHED_LENGTH:
            self[word] = ids
        return ids


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    If ``special_tokens_as_text`` is set, special tokens in the input are encoded as ordinary text.
    """

    definition: str
    end_id: int
    special_tokens_as_text: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, folder: str | None = None, **options: bool
    ) -> Vocabulary:
        """Load ``name`` from ``folder`` or ``$TOKENIZER_DIR``. Only the driver needs the file."""
        path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        return cls(path.read_text(encoding="utf-8"), end_id, **options)

    def largest_id(self) -> int:
        """Return the maximum token id, including ``end_id``."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def _library_calls(self) -> tuple[Callable[[str], bytes], Callable[[str], list]]:
        """Return encoding functions for the full tokenizer pipeline and for its model alone."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.special_tokens_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Avoid oversubscribing cores that Spark has allocated to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

        def encode(text: str) -> bytes:
            return _pack_ids(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )

        return encode, tokenizer.model.tokenize

    def encoder(self) -> Callable[[bytes], bytes]:
        """Build a function that encodes a text as packed :data:`ID_TYPE` ids ending in ``end_id``.

        When the definition guarantees identical ids, encodings are cached per word and plain
        letters are passed directly to the tokenizer model. This is several times faster than
        running the full text through the tokenizer.
        """
        encode, tokenize = self._library_calls()
        packed_end_id = _pack_ids([self.end_id])
        if (normalize := _build_word_normalizer(json.loads(self.definition))) is None:
            return lambda text: encode(text.decode(errors="replace")) + packed_end_id
        unprefixed_cache = _Memory(encode, REMEMBERED_WORDS // 10)

        def encode_after_space(word: str) -> bytes:
            if not (match := _PLAIN_WORD.fullmatch(word)):
                return encode(f" {word}")
            letters, suffix = match.groups()
            if suffix:
                return encode_cached(letters) + unprefixed_cache[suffix]
            return _pack_ids([token.id for token in tokenize(normalize(letters))])

        encode_cached = _Memory(encode_after_space, REMEMBERED_WORDS).__getitem__

        def encode_by_word(text: bytes) -> bytes:
            first, *rest = _SPACE_AFTER_WORD.split(text.decode(errors="replace"))
            return b"".join(
                [unprefixed_cache[first], *map(encode_cached, rest), packed_end_id]
            )

        return encode_by_word

    def block_encoder(
        self,
    ) -> Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]:
        """Build a batched :meth:`encoder` that returns concatenated ids and per-text token counts.

        NumPy splits the block into pieces and Arrow deduplicates them, so Python processes each
        distinct piece only once per block.
        """
        definition = json.loads(self.definition)
        normalize = _build_word_normalizer(definition)
        if normalize is None or any(
            token["normalized"] for token in definition["added_tokens"]
        ):
            return partial(_encode_individually, self.encoder())
        (encode, tokenize), split_table = self._library_calls(), _build_split_table(
            definition
        )
        ignores_spaces = not normalize("")
        suffix_cache = _Memory(encode, REMEMBERED_WORDS // 10)

        def encode_piece(piece: bytes) -> bytes:
            text = piece.decode(errors="replace")
            word = text.lstrip(_SPACES) if ignores_spaces else text.removeprefix(" ")
            match = (
                _PLAIN_WORD.fullmatch(word) if ignores_spaces or word != text else None
            )
            if not match:
                return encode(text)
            letters, suffix = match.groups()
            if suffix:
                return encode_cached(f" {letters}".encode()) + suffix_cache[suffix]
            return _pack_ids([token.id for token in tokenize(normalize(letters))])

        encode_cached = _Memory(encode_piece, REMEMBERED_WORDS).__getitem__

        def encode_block(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
            data = np.frombuffer(b"".join(texts), np.uint8)
            bounds = _offsets(texts)
            split_offsets = _find_split_offsets(data, bounds, split_table)
            buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
            pieces = pa.Array.from_buffers(
                pa.large_binary(), len(split_offsets) - 1, buffers
            )
            dict_array = pieces.dictionary_encode()
            distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
            encoded = pa.array(
                list(map(encode_cached, distinct)), pa.large_binary()
            ).take(dict_array.indices)
            _, byte_offsets, packed_ids = encoded.buffers()
            ends = (
                np.frombuffer(byte_offsets, np.int64)[
                    split_offsets.searchsorted(bounds)
                ]
                // ID_TYPE.itemsize
            )
            ids = np.frombuffer(packed_ids, ID_TYPE, ends[-1])
            return np.insert(ids, ends[1:], self.end_id), np.diff(ends) + 1

        return encode_block


def _encode_individually(
    encode: Callable[[bytes], bytes], texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = list(map(encode, texts))
    lengths = np.diff(_offsets(encoded)) // ID_TYPE.itemsize
    return np.frombuffer(b"".join(encoded), ID_TYPE), lengths


def cache_encoder_per_worker(
    spark: SparkSession, make_encoder: Callable[[], Callable]
) -> Callable:
    """Return a lazily initialized encoder whose cache is shared by tasks on the same worker."""
    # A worker retains its copy of a broadcast variable for as long as its tasks reference it.
    encoder_cache = spark.sparkContext.broadcast([])

    def encode(data: Any) -> Any:
        if not (encoders := encoder_cache.value):
            encoders.append(make_encoder())
        return encoders[0](data)

    return encode


def worker_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[bytes], bytes]:
    """Return a :meth:`Vocabulary.encoder` cached per worker for use in Spark tasks."""
    return cache_encoder_per_worker(spark, vocabulary.encoder)
