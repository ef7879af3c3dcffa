"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element defines a region that spans its weight on one axis and ranks from zero up on the other.
Hashing generates pseudorandom points ("darts") in these regions, one per unit area on average, and
assigns each to a signature bucket. Each bucket keeps its minimum-rank dart, so two sets agree in a
bucket with probability equal to their weighted Jaccard similarity. For k buckets, a set of size n
costs about n + k ln k darts, compared with n * k hashes for classic MinHash.
"""

import math

import numpy as np

from returnrisk.llm.batches import GOLDEN_RATIO_64, expand_runs, mix64
from returnrisk.llm.words import SHINGLE_BITS, ShingleSets

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
# Maps a uniform 16-bit value to the Poisson-distributed number of darts in a unit cell.
_DART_COUNT_TABLE = np.int8(
    _POISSON_CDF.searchsorted((np.arange(1 << 16) + 0.5) / (1 << 16))
)


def compute_signatures(sets: ShingleSets, num_hashes: int) -> np.ndarray:
    """Return each set's minimum dart rank per signature bucket, or infinity for empty sets."""
    min_ranks = np.full((len(sets.totals), num_hashes), np.inf)
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    rank_spans = np.ceil(target_darts / np.maximum(sets.totals, 1)).astype(np.int64)
    is_incomplete = sets.totals > 0
    start_ranks = np.zeros_like(rank_spans)
    while is_incomplete.any():
        _generate_darts(sets, start_ranks, rank_spans * is_incomplete, min_ranks)
        start_ranks = start_ranks + rank_spans
        rank_spans = (rank_spans + 1) // 2
        is_incomplete &= np.isinf(min_ranks).any(axis=1)
    return min_ranks


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. A dart has only one bucket, so bands never collide."""
    hashes = mix64(signatures.view(np.uint64)).reshape(len(signatures), num_bands, -1)
    return hashes.sum(axis=2).view(np.int64)


def _generate_darts(
    sets: ShingleSets,
    start_ranks: np.ndarray,
    rank_spans: np.ndarray,
    min_ranks: np.ndarray,
) -> None:
    """Generate darts over ``rank_spans`` from ``start_ranks``, updating ``min_ranks`` in place."""
    elements, weight_offsets = expand_runs(
        np.ceil(sets.weights).astype(np.int64) * (rank_spans > 0)[sets.owners]
    )
    set_indices = sets.owners[elements]
    remaining_weights = sets.weights[elements] - weight_offsets
    seeds = mix64(
        sets.shingles[elements]
        | weight_offsets.astype(np.uint64) << np.uint64(SHINGLE_BITS)
    )

    seed_indices, cell_ranks = expand_runs(rank_spans[set_indices])
    cell_ranks += start_ranks[set_indices][seed_indices]
    cell_hashes = mix64(seeds[seed_indices] + cell_ranks.view(np.uint64))
    cell_indices, dart_indices = expand_runs(
        _DART_COUNT_TABLE[cell_hashes.astype(np.uint16)]
    )
    darts = mix64(
        cell_hashes[cell_indices] + dart_indices.view(np.uint64) * GOLDEN_RATIO_64
    )
    seed_indices = seed_indices[cell_indices]

    # Dart hash layout: 16 bits for weight within the cell, 16 for the bucket, 32 for fractional rank.
    weight_bits = darts.astype(np.uint16)
    bucket_bits = darts.astype(np.uint32) >> np.uint32(16)
    ranks = cell_ranks[cell_indices] + (darts >> np.uint64(32)).view(np.int64) / 2**32
    ranks[weight_bits >= (remaining_weights * 2**16)[seed_indices]] = np.inf
    num_hashes = min_ranks.shape[1]
    flat_indices = (set_indices * num_hashes)[seed_indices] + (
        bucket_bits * np.uint32(num_hashes) >> np.uint32(16)
    )
    np.minimum.at(min_ranks.reshape(-1), flat_indices, ranks)
