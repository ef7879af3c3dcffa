"""Sparse suffix sorting using hash comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common extension of two suffixes, and the next byte determines their order. A merge sort
uses this comparison. Because hashes can collide, the result is verified against the bytes, and the
sort is retried with a different base if verification fails.
"""

from itertools import count

import numpy as np

from returnrisk.llm.batches import expand_runs, mix64

MODULUS = (1 << 31) - 1


class Suffixes:
    """Suffixes of ``data`` truncated to ``lengths``, for example at document boundaries."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        suffix_ids, offsets = expand_runs(lengths)
        self._data = np.append(data[starts[suffix_ids] + offsets], np.uint8(0))
        self._starts = np.cumsum(lengths) - lengths
        self._lengths = lengths
        powers = np.array(
            [pow(base, offset, MODULUS) for offset in range(lengths.max(initial=0))]
        )
        # Powers restart with each suffix, so equal prefixes have equal sums without rescaling.
        terms = self._data[:-1] * powers.astype(np.uint64)[offsets]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, compared by hash."""
        low = np.zeros(len(first), np.int64)
        high = np.minimum(self._lengths[first], self._lengths[second])
        first = self._starts[first]
        second = self._starts[second]
        start_diff = self._sums[first] - self._sums[second]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            is_match = (
                self._sums[first + middle] - self._sums[second + middle] == start_diff
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def compare(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compare suffix pairs: negative if the first is smaller, zero if equal, else positive."""
        lcp = self.common_extension(first, second)
        return self._byte_at(first, lcp) - self._byte_at(second, lcp)

    def are_in_order(
        self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Verify against the bytes that each pair is in order and has exactly the given LCP."""
        left_byte = self._byte_at(first, lcp)
        right_byte = self._byte_at(second, lcp)
        pairs, offsets = expand_runs(lcp)
        left, right = (
            self._data[self._starts[side][pairs] + offsets] for side in (first, second)
        )
        return np.array_equal(left, right) and bool(
            np.all((left_byte < right_byte) | (left_byte < 0))
        )

    def _byte_at(self, suffix_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self._data[self._starts[suffix_ids] + offsets].astype(np.int16)
        return np.where(offsets < self._lengths[suffix_ids], values, -1)


def suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each consecutive group of suffixes independently.

    Return the sort order and the LCP array: the length of the prefix each suffix shares with the
    previous one, or -1 for the first in a group. Both are exact.
    """
    non_first = np.flatnonzero(expand_runs(group_sizes)[1])
    for attempt in count():
        suffixes = Suffixes(data, starts, lengths, hash_base(attempt))
        order = _mergesort(suffixes, group_sizes)
        adjacent_pairs = order[non_first - 1], order[non_first]
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(*adjacent_pairs)
        if suffixes.are_in_order(*adjacent_pairs, lcp[non_first]):
            return order, lcp


def hash_base(attempt: int) -> int:
    """Return the polynomial hash base for the given sort attempt."""
    return int(mix64(np.array([attempt]))[0]) % MODULUS


def _mergesort(suffixes: Suffixes, group_sizes: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, placing right-run suffixes with a vectorized binary search."""
    offsets = expand_runs(group_sizes)[1]
    order = np.arange(len(offsets))
    for level in range(int(offsets.max(initial=0)).bit_length()):
        width = 1 << level
        right_indices = np.flatnonzero(offsets & width)
        run_starts = right_indices - (offsets[right_indices] & (2 * width - 1))
        low = np.zeros(len(right_indices), np.int64)
        high = np.full(len(right_indices), width)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            pivots = order[run_starts[active] + middle]
            is_after = suffixes.compare(order[right_indices[active]], pivots) >= 0
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
        # Insert each right-run suffix just before the first greater suffix in the left run.
        positions = 2 * np.arange(len(order)) + 1
        positions[right_indices] = 2 * (run_starts + low)
        order = order[np.argsort(positions, kind="stable")]
    return order
