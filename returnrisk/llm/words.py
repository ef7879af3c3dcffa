"""Tokenize a chunk of texts into words and word shingles, stored as flat arrays."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from returnrisk.llm.batches import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    expand_runs,
    flatten_bytes,
    hash_slices,
    mix64,
)

SHINGLE_WORDS, MIN_SIMILARITY = 5, 0.8
SHINGLE_BITS = 44
# Allow for floating-point error in sums of logs, so a similarity at the threshold still matches.
TOLERANCE = 1e-9


def build_byte_mask(characters: str) -> np.ndarray:
    """Return a lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE = build_byte_mask(string.whitespace)
_IS_WORD = build_byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


class Words(NamedTuple):
    """Words as slices of ``data``. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.

    Each text in ``data`` is newline-terminated, and ``byte_bounds`` holds the texts' start offsets.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def as_typed(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalization."""
        data, byte_bounds = _flatten_with_newlines(texts)
        return cls._of_mask(data, byte_bounds, ~_IS_SPACE.take(data))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Tokenize texts into lowercase words without punctuation."""
        data, byte_bounds = _flatten_with_newlines(pc.utf8_lower(texts))
        in_word = _IS_WORD.take(data)
        # Latin-1 symbols (C2 xx), general punctuation (E2 80 xx) and CJK punctuation (E3 80 xx).
        symbols = np.flatnonzero(data == 0xC2)
        punct = np.flatnonzero(data | 1 == 0xE3)
        punct = punct[data[punct + 1] == 0x80]
        in_word[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
            False
        )
        return cls._of_mask(data, byte_bounds, in_word)

    @classmethod
    def _of_mask(
        cls, data: np.ndarray, byte_bounds: np.ndarray, in_word: np.ndarray
    ) -> Words:
        edges = np.flatnonzero(np.diff(in_word[: byte_bounds[-1]], prepend=False))
        starts = edges[0::2].copy()
        lengths = edges[1::2] - starts
        bounds = starts.searchsorted(byte_bounds)
        return cls(data, byte_bounds, starts, lengths, bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_slices(self.data, self.starts, self.lengths)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word boolean or integer values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that are selected by a mask over ``data``."""
        return np.diff(np.flatnonzero(mask).searchsorted(self.byte_bounds))


def _flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n"))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive word hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for offset in range(size):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + num_windows]
    return windows


class ShingleSets(NamedTuple):
    """The distinct shingles of several texts, sorted by text index (``owners``).

    A shingle that occurs n times has weight 1 + ln n (sublinear term frequency), so repeats count
    without dominating the text.
    """

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, size: int) -> ShingleSets:
        """Build shingle sets from the normalized words of each text."""
        words = Words.normalized(texts)
        return cls.of_words(words.hashes(), words.counts(), size)

    @classmethod
    def of_words(cls, hashes: np.ndarray, counts: np.ndarray, size: int) -> ShingleSets:
        """Build shingle sets for up to a million word sequences.

        A non-empty sequence shorter than ``size`` produces a single shingle.
        """
        padded = np.insert(hashes, np.repeat(np.cumsum(counts), size - 1), 0)
        text_indices, positions = expand_runs(
            np.maximum(counts - size + 1, np.minimum(counts, 1))
        )
        windows = window_hashes(padded, size)[
            counts_to_offsets(counts + size - 1)[text_indices] + positions
        ]
        packed_keys = cls.keys(
            text_indices, mix64(windows) >> np.uint64(64 - SHINGLE_BITS)
        )
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        text_indices = (packed_keys >> np.uint64(SHINGLE_BITS)).astype(np.int64)
        weights = 1 + np.log(frequencies)
        shingles = packed_keys & np.uint64((1 << SHINGLE_BITS) - 1)
        return cls(
            text_indices,
            shingles,
            weights,
            np.bincount(text_indices, weights, len(counts)),
        )

    @staticmethod
    def keys(text_indices: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Pack each text index and shingle into one key that sorts by text, then by shingle."""
        return text_indices.astype(np.uint64) << np.uint64(SHINGLE_BITS) | shingles
