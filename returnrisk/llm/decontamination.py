"""Benchmark contamination detection with SimHash and multi-index Hamming search.

A sliding window of each item size is applied to every document, and its words are hashed to a
64-bit SimHash. Sizes are rounded down to a few significant bits, so the number of sizes is
logarithmic in the longest item's length; an item is indexed by all windows of its rounded size. The
index splits fingerprints into four blocks. If two fingerprints differ in at most r bits, some block
differs in at most r // 4, so probing those block values finds every fingerprint within the radius
(Norouzi et al., 2012). Each candidate is then expanded to the item's full length and verified using
weighted shingles.

An exact match has distance 0 and is always found. The search never shuffles the corpus: the
benchmark is broadcast instead, in shards of bounded size if it is large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.batches import (
    counts_to_offsets,
    expand_runs,
    apply_in_chunks,
    to_list_array,
    to_struct_array,
)
from returnrisk.llm.corpus import (
    nest_documents,
    select_keyed_text,
    row_key,
    sanitized_text,
)
from returnrisk.llm.findings import join_findings
from returnrisk.llm.words import (
    MIN_SIMILARITY,
    SHINGLE_WORDS,
    TOLERANCE,
    ShingleSets,
    Words,
)
from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import stage
from returnrisk.sources.tables import union_all

BLOCKS, BLOCK_VALUES = 4, 1 << 16
SLAB_WINDOWS, VERIFIED_WORDS = 1 << 13, 1 << 19
# Minimum length at which a single line of an item indicates contamination (Brown et al., 2020).
MIN_FRAGMENT_WORDS = 13


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    Similarity is the fraction of the item's shingle weight contained in the window. Window sizes
    keep ``size_digits`` significant bits; with 3, a window covers more than 80% of an item. The
    benchmark is processed in shards of about ``part_bytes`` bytes.
    """

    threshold: float = MIN_SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    radius: int = 7
    size_digits: int = 3
    part_bytes: int = 2 << 20


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and max ``similarity`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. The full text is searched, ignoring case and
    punctuation. Documents and items with no words, including empty and null ones, never match, and
    a clean document has similarity 0. Items with identical text all match, null item IDs are
    omitted from ``item_ids``, and duplicate rows get the same result.
    """
    matches = _find_matches(docs, benchmark, config).groupBy("row_key")
    matches = matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    joined = Lookup.of(matches).join_to(
        select_keyed_text(docs).drop("text"), ["row_key"]
    )
    return joined.select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Drop documents that match any benchmark item, leaving all columns unchanged."""
    contaminated_keys = Lookup.of(
        _find_matches(docs, benchmark, config).select("row_key").distinct()
    )
    return join_findings(nest_documents(docs), contaminated_keys, "anti").select(
        "doc.*"
    )


def with_line_fragments(
    benchmark: DataFrame, min_words: int = MIN_FRAGMENT_WORDS
) -> DataFrame:
    """Return the items plus the fragments of multi-line items that may survive line deduplication.

    A fragment is a single line, or the first and last lines joined, of at least ``min_words`` words.
    """
    lines = F.split(sanitized_text(), "\n")
    first_and_last = F.concat_ws("\n", lines[0], F.element_at(lines, -1))
    fragments = F.filter(
        F.when(F.size(lines) > 1, F.array_append(lines, first_and_last)).otherwise(
            F.array()
        ),
        lambda fragment: F.regexp_count(fragment, F.lit(r"(?U)\w+")) >= min_words,
    )
    texts = F.explode(F.array_append(fragments, F.col("text")))
    return benchmark.select("item_id", texts.alias("text"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``row_key``, ``item_id`` and ``similarity`` for each document-item match."""
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0]
    num_shards = max(math.ceil((total_bytes or 0) / config.part_bytes), 1)
    item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    return union_all(
        stage(_search_items(docs, items.filter(item_shard == shard), config))
        for shard in range(num_shards)
    )


def _search_items(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    items_table = items.toArrow()
    ids, texts = (column.combine_chunks() for column in items_table.columns)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (ids, BenchmarkIndex(texts, config))
    )

    def search_chunk(chunk: pa.Array) -> pa.Array:
        item_ids, index = broadcast_index.value
        doc_indices, item_indices, similarities = index.search(chunk)
        matches = to_struct_array(
            item_id=item_ids.take(item_indices), similarity=similarities
        )
        return to_list_array(doc_indices, len(chunk), matches)

    return_type = f"array<struct<item_id: {items.dtypes[0][1]}, similarity: double>>"
    matches = apply_in_chunks(search_chunk, sanitized_text(), return_type)
    results = docs.select("doc_id", "text", matches.alias("found"))
    return results.filter(F.size("found") > 0).select(
        row_key().alias("row_key"), F.inline("found")
    )


def cumulative_bit_counts(hashes: np.ndarray, max_window_size: int) -> np.ndarray:
    """Return per-bit prefix sums of 64-bit word hashes, in a dtype that fits ``max_window_size``."""
    counts = np.zeros((len(hashes) + 1, 64), np.min_scalar_type(max_window_size))
    counts[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    # Sum several counters per uint64 (SWAR). Carries between them cancel when sums are subtracted.
    return np.cumsum(counts.view(np.uint64), axis=0).view(counts.dtype)


def window_fingerprints(counts: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each sliding window's SimHash, the bitwise majority of its word hashes."""
    packed = counts.view(np.uint64)
    window_counts = (packed[window_size:] - packed[:-window_size]).view(counts.dtype)
    return np.packbits(window_counts.reshape(-1) > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within a Hamming radius of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        )
        slots = (self._slots(fingerprints)[:, None] ^ flip_masks).ravel()
        self._entries = (np.argsort(slots) // (BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        slot_sizes = np.bincount(slots, minlength=BLOCKS * BLOCK_VALUES)
        self._bounds = counts_to_offsets(slot_sizes).astype(np.int32)
        self._is_used = slot_sizes > 0

    def within_radius(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and stored indices of the pairs within the radius. Pairs may be duplicated."""
        slots = self._slots(fingerprints)
        hits = np.flatnonzero(self._is_used.take(slots))
        starts = self._bounds[slots[hits]]
        hit_indices, positions = expand_runs(self._bounds[slots[hits] + 1] - starts)
        query_indices = hits[hit_indices] // BLOCKS
        stored_indices = self._entries[starts[hit_indices] + positions]
        distances = np.bitwise_count(
            fingerprints[query_indices] ^ self._fingerprints[stored_indices]
        )
        in_radius = distances <= self._radius
        return query_indices[in_radius], stored_indices[in_radius]

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        slots = fingerprints.view(np.uint16).astype(np.int64)
        for block in range(1, BLOCKS):
            slots[block::BLOCKS] += block * BLOCK_VALUES
        return slots


class BenchmarkIndex:
    """Index of one benchmark shard: a Hamming index per window size, plus the items' shingles."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        words = Words.normalized(texts)
        hashes, lengths = words.hashes(), words.counts()
        self._matching, self._lengths = config, lengths
        self._sets = ShingleSets.of_words(hashes, lengths, config.shingle_words)
        self._keys = ShingleSets.keys(self._sets.owners, self._sets.shingles)

        dropped_bits = np.maximum(np.frexp(lengths)[1] - config.size_digits, 0)
        window_sizes = lengths >> dropped_bits << dropped_bits
        self._longest = int(window_sizes.max(initial=1))
        counts = cumulative_bit_counts(hashes, self._longest)
        self._by_size = {}
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            item_indices, offsets = expand_runs(
                (lengths - size + 1) * (window_sizes == size)
            )
            fingerprints = window_fingerprints(counts, size)[
                words.bounds[item_indices] + offsets
            ]
            self._by_size[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                offsets,
            )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, item index and best similarity of each match, in index order."""
        words = Words.normalized(texts)
        hashes, best_scores = words.hashes(), {}
        for doc_indices, item_indices, starts in self._candidates(words, hashes):
            ends = np.minimum(
                starts + self._lengths[item_indices], words.bounds[doc_indices + 1]
            )
            starts = np.maximum(starts, words.bounds[doc_indices])
            similarities = self._similarities(hashes, starts, ends, item_indices)
            for match in np.flatnonzero(
                similarities >= self._matching.threshold - TOLERANCE
            ):
                pair = doc_indices[match], item_indices[match]
                best_scores[pair] = max(best_scores.get(pair, 0), similarities[match])
        pairs = sorted(best_scores)
        doc_indices, item_indices = np.array(pairs, np.int64).reshape(-1, 2).T
        return (
            doc_indices,
            item_indices,
            np.array([best_scores[pair] for pair in pairs], float),
        )

    def _candidates(self, words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidates as document indices, item indices and start word offsets."""
        batch_size = VERIFIED_WORDS // self._longest + 1
        for chunk_start in range(0, len(hashes), SLAB_WINDOWS):
            counts = cumulative_bit_counts(
                hashes[chunk_start : chunk_start + SLAB_WINDOWS + self._longest],
                self._longest,
            )
            candidates = [np.empty((3, 0), np.int64)]
            for size, (index, item_indices, offsets) in self._by_size.items():
                fingerprints = window_fingerprints(counts, size)[:SLAB_WINDOWS]
                windows, entries = index.within_radius(fingerprints)
                if len(windows):
                    windows += chunk_start
                    doc_indices = words.bounds.searchsorted(windows, "right") - 1
                    hits = np.stack(
                        [doc_indices, item_indices[entries], windows - offsets[entries]]
                    )
                    candidates.append(
                        hits[:, windows + size <= words.bounds[doc_indices + 1]]
                    )
            unique_candidates = np.unique(np.hstack(candidates), axis=1)
            for start in range(0, unique_candidates.shape[1], batch_size):
                yield unique_candidates[:, start : start + batch_size]

    def _similarities(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_indices: np.ndarray,
    ) -> np.ndarray:
        windows, positions = expand_runs(ends - starts)
        window_hashes = hashes[starts[windows] + positions]
        sets = ShingleSets.of_words(
            window_hashes, ends - starts, self._matching.shingle_words
        )
        lookup_keys = ShingleSets.keys(item_indices[sets.owners], sets.shingles)
        entries = np.minimum(self._keys.searchsorted(lookup_keys), len(self._keys) - 1)
        item_weights = self._sets.weights[entries] * (
            self._keys[entries] == lookup_keys
        )
        overlap = np.minimum(sets.weights, item_weights)
        return (
            np.bincount(sets.owners, overlap, len(item_indices))
            / self._sets.totals[item_indices]
        )
