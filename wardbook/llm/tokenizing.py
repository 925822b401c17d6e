"""Batch tokenization with a public tokenizer, cached so that each distinct pre-token is encoded only once.

Texts are split into pre-tokens where a space or newline follows a non-whitespace character, and where
punctuation follows an ASCII letter. Common tokenizers never merge across these boundaries, so a text's token
ids are the concatenated ids of its pre-tokens. Other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardbook.llm.arrays import to_binary_array, to_flat_bytes, lengths_to_offsets

# Larger batches contain more repeated words, and tokenization needs little memory per byte.
TOKENIZER_BATCH_BYTES = 2 << 20
CACHE_BYTES = 22 << 20

_ENCODE_BATCH_SIZE = 512
_PUNCTUATION = ".,;:!?"
_PRE_TOKEN_BOUNDARY = re.compile(rf"\S[ \n]|[A-Za-z][{_PUNCTUATION}]")
_PROBE_TEXTS = [
    "It's one, two\nthree.\n\n 4  five \tsix\r\n",
    "  É à 七 ! ",
    "a",
    " ",
    "",
]

_EncodeFn = Callable[[list[str]], list[list[int]]]
_ENCODER_CACHE: dict[str, Encoder] = {}


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A `tokenizers` .json or `sentencepiece` .model file, read once and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, "rb") as file:
            content = file.read()
        self._is_sentencepiece = str(path).endswith(".model")
        self._digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def open(self) -> Encoder:
        """Return the per-process encoder, which is reused across tasks to keep its cache warm."""
        encoder = _ENCODER_CACHE.get(self._digest)
        if encoder is None:
            _ENCODER_CACHE.clear()
            encoder = _ENCODER_CACHE[self._digest] = Encoder(
                self._content.value, self._is_sentencepiece
            )
        return encoder


class Encoder:
    """Produces the library's token ids without BOS, EOS, padding or truncation. Nulls are treated as empty."""

    def __init__(
        self, content: bytes, is_sentencepiece: bool, cache_bytes: int = CACHE_BYTES
    ) -> None:
        load = _load_sentencepiece if is_sentencepiece else _load_tokenizers
        encode_texts, encode_pre_tokens, vocab_size = load(content)
        self.id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
        self._cuts = encode_pre_tokens is not None
        self._leading_space = is_sentencepiece
        self.cache = PreTokenCache(encode_pre_tokens, self.id_type, cache_bytes)
        if not self._cuts or self._encode_probes() != encode_texts(_PROBE_TEXTS):
            self._cuts = self._leading_space = False
            self.cache = PreTokenCache(encode_texts, self.id_type, cache_bytes)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offset into that array."""
        data, offsets = to_flat_bytes(texts)
        if self._leading_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], 0x20)
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts:
            is_boundary[1:-1] = _find_pre_token_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets, appending `end_id` to each text if given."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        id_lists = self.cache.look_up(pre_tokens.dictionary).take(pre_tokens.indices)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()[text_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_probes(self) -> list[list[int]]:
        ids, offsets = self.encode(pa.array(_PROBE_TEXTS))
        return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


class PreTokenCache:
    """A size-bounded LFU cache of a worker's pre-tokens and their token ids, backed by Arrow arrays."""

    def __init__(self, encode: _EncodeFn, id_type: str, limit_bytes: int) -> None:
        self._encode = encode
        self._limit_bytes = limit_bytes
        self._keys = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(np.dtype(id_type))))
        self._uses = np.zeros(0, np.int32)

    @property
    def nbytes(self) -> int:
        return self._keys.nbytes + self._ids.nbytes

    def look_up(self, keys: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, encoding and caching any misses. `keys` must be distinct."""
        keys = keys.cast(pa.binary())
        query_indices = pc.index_in(self._keys, value_set=keys).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(keys), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        self._add(keys.take(misses))
        self._uses[cache_indices] += 1
        id_lists = self._ids.take(cache_indices)
        while self.nbytes > self._limit_bytes and len(self._keys):
            self._forget_rarest_third()
        # Each copy of the growing arrays is too large to reuse the memory freed by the previous one.
        pa.default_memory_pool().release_unused()
        return id_lists

    def _add(self, keys: pa.Array) -> None:
        texts = keys.cast(pa.string())
        batches = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encoded = [
            pa.array(self._encode(batch.to_pylist()), self._ids.type)
            for batch in batches
        ]
        self._keys = pa.concat_arrays([self._keys, keys])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses = np.concatenate([self._uses, np.zeros(len(keys), np.int32)])

    def _forget_rarest_third(self) -> None:
        retained = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) * 2 // 3]
        )
        self._keys, self._ids, self._uses = (
            self._keys.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )


def _load_tokenizers(content: bytes) -> tuple[_EncodeFn, _EncodeFn | None, int]:
    """Return the text encoder, the pre-token encoder (None if unsupported) and the vocabulary size."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_at_boundaries = pre_tokenizer and all(
        pre_tokenizer.pre_tokenize_str(f"a{separator}b")[0][1] == (0, 1)
        for separator in f" \n{_PUNCTUATION}"
    )
    spans_boundary = any(
        t.rstrip or t.single_word or _PRE_TOKEN_BOUNDARY.search(t.content)
        for t in added_tokens
    )
    return (
        encode,
        encode if splits_at_boundaries and not spans_boundary else None,
        tokenizer.get_vocab_size(),
    )


def _load_sentencepiece(content: bytes) -> tuple[_EncodeFn, _EncodeFn | None, int]:
    processor = SentencePieceProcessor(model_proto=content, num_threads=1)
    prefix_length = len(processor.encode("\n"))

    def encode_pre_tokens(pre_tokens: list[str]) -> list[list[int]]:
        """Encode with a newline prefix to absorb SentencePiece's leading space, then strip the ids of both."""
        return [
            ids[prefix_length:]
            for ids in processor.encode([f"\n{pre_token}" for pre_token in pre_tokens])
        ]

    pieces = (
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(processor))
    )
    spans_boundary = any(
        _PRE_TOKEN_BOUNDARY.search(piece) or "\n" in piece for piece in pieces
    )
    return (
        processor.encode,
        None if spans_boundary else encode_pre_tokens,
        len(processor),
    )


def _find_pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token boundaries between adjacent UTF-8 bytes. Omitting a boundary is always safe."""
    before, after = data[:-1], data[1:]
    at_space = ((after == 0x20) | (after == 0x0A)) & (before > 0x20)
    # All non-ASCII whitespace, and the SentencePiece space marker, has a lead byte of C2 or E1 to E3.
    at_space[1:] &= data[:-2] != 0xC2
    at_space[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    at_punctuation = np.any([after == byte for byte in _PUNCTUATION.encode()], axis=0)
    lowercase = before | 0x20
    return at_space | (
        at_punctuation & (lowercase >= ord("a")) & (lowercase <= ord("z"))
    )
