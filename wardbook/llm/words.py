"""Case-insensitive character encoding and word hashing for batches of texts. Positions are in code points."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from wardbook.llm.arrays import lengths_to_offsets, splitmix64

SEPARATOR_CODE = 0
HASH_BASE = 0x9E3779B97F4A7C15

# Predicate that returns True for word characters.
Alphabet = Callable[[str], bool]


class Words(NamedTuple):
    """All words in a batch, in order. The words of text i are at indices `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def is_visible(character: str) -> bool:
    return not character.isspace()


def encode_casefolded(
    texts: Sequence[str | None], alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return one case-insensitive code per character (`SEPARATOR_CODE` outside `alphabet`) and per-text offsets.

    An extra `SEPARATOR_CODE` is appended to each text. Nulls are treated as empty.
    """
    texts = [text or "" for text in texts]
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return _codes(alphabet).take(code_points), lengths_to_offsets(
        np.array([len(text) + 1 for text in texts])
    )


def split_words(texts: Sequence[str | None], alphabet: Alphabet) -> Words:
    """Split texts into maximal runs of `alphabet` characters, each with a case-insensitive 64-bit hash."""
    codes, text_offsets = encode_casefolded(texts, alphabet)
    boundaries = np.flatnonzero(np.diff(codes != SEPARATOR_CODE, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    # Rescale each word's part of the batch's polynomial hash to exponent zero to make it position-independent.
    partial_sums = np.add.reduceat(codes * _powers(HASH_BASE, len(codes)), starts)
    hashes = splitmix64(
        partial_sums * _powers(pow(HASH_BASE, -1, 1 << 64), len(codes))[starts]
    )
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return Words(hashes, starts - text_starts, ends - text_starts, offsets)


@cache
def _codes(alphabet: Alphabet) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) + 1 if alphabet(c) else SEPARATOR_CODE for c in characters),
        np.uint32,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
