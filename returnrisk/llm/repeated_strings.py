"""Exact substring deduplication using a sparse suffix array.

Only a subset of the suffixes is sorted. Each window of ``min_bytes`` has an anchor (its minimizer):
the position with the smallest hash, which depends only on the window's bytes. Equal windows thus
have equal anchors, and the suffixes at those anchors begin with the same bytes, called the seed.
Consecutive windows with the same anchor form a segment (``pieces`` in the code). Segments are
bucketed by seed, and the content of single-segment buckets is never shuffled.

Each bucket sorts the suffixes that start at the anchors and the reversed prefixes that end there.
A window is repeated if and only if it matches the same segment in both orders over its full extent.
Identical segments are counted and sorted once, and a bucket with too many distinct segments is
split using longer seeds, so the work per task is bounded however often a passage occurs.
"""

import math
from collections.abc import Iterator
from functools import partial
from operator import methodcaller

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.arrays import let
from returnrisk.llm import spans
from returnrisk.llm.batches import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    flatten_bytes,
    hash_slices,
    apply_in_chunks,
    to_list_array,
    to_struct_array,
)
from returnrisk.llm.corpus import digest, select_keyed_text, filter_duplicate_keys
from returnrisk.llm.findings import join_findings
from returnrisk.llm.suffix_sort import suffix_array
from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import stage
from returnrisk.sources.tables import union_all

MIN_BYTES = 400
MAX_BUCKET_PIECES, BUCKET_SPLIT = 512, 8
SLAB_WINDOWS = 1 << 16


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for every row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere in the same document or another, including overlapping occurrences. All occurrences
    are removed, so no tie-breaking is needed, and duplicate rows count as ordinary copies. Spans are
    maximal, end-exclusive byte ranges and may split a character. Texts are never truncated, and
    nothing is removed from those under ``min_bytes``, including empty and null ones.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    docs = select_keyed_text(docs).select(
        "doc_id", "row_key", F.col("text").cast("binary").alias("data")
    )
    schema = (
        "array<struct<bucket: long, start: int, size: int, anchor: int, echo: int>>"
    )
    segments = apply_in_chunks(
        partial(_plan_segments, min_bytes), F.col("data"), schema
    )
    plans = stage(
        docs.withColumn("listed", segments).select("row_key", F.inline("listed"))
    )

    end = (F.col("start") + F.col("size") + F.col("echo")).alias("end")
    tandem_repeats = plans.filter(F.col("echo") > 0).select("row_key", "start", end)
    repeated_spans = _find_repeated_spans(
        _extract_segments(docs, plans), min_bytes, max_bucket_pieces
    )
    removed_spans = (
        union_all([tandem_repeats, *repeated_spans])
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("covered"))
        .select("row_key", let(F.col("covered"), _merge_spans).alias("removed"))
    )

    docs_with_spans = join_findings(docs, Lookup.of(removed_spans))
    docs_with_spans = docs_with_spans.withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return docs_with_spans.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "removed",
        let(F.col("data"), lambda data: _remove_spans(data, F.col("removed"))).alias(
            "kept"
        ),
    )


def _merge_spans(ordered: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted by start."""

    def merge(max_ends: Column) -> Column:
        def merge_groups(first_indices: Column) -> Column:
            def build_span(first: Column, index: Column) -> Column:
                stop = F.coalesce(F.get(first_indices, index + 1), F.size(ordered))
                return F.struct(
                    ordered[first]["start"].alias("start"), max_ends[stop].alias("end")
                )

            return F.transform(first_indices, build_span)

        indices = F.sequence(F.lit(0), F.size(ordered) - 1)
        first_indices = F.filter(
            indices, lambda i: (i == 0) | (ordered[i]["start"] > max_ends[i])
        )
        return let(first_indices, merge_groups)

    return let(spans.running_max_ends(ordered), merge)


def _remove_spans(data: Column, removed_spans: Column) -> Column:
    retained_slices = F.zip_with(
        F.array_prepend(removed_spans["end"], 0),
        F.array_append(removed_spans["start"], F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(retained_slices, "").cast("binary")


def _count_anchor_positions(min_bytes: int) -> int:
    """Count the possible anchor positions in a window, reserving a third of it for the seed."""
    return min_bytes - max(min_bytes // 3, 1) + 1


def _plan_segments(min_bytes: int, texts: pa.Array) -> pa.Array:
    """List each text's segments, collapsing each run of identical segments into its first.

    ``echo`` is the number of bytes that the run extends past that first segment.
    """
    data, bounds = flatten_bytes(texts)
    n_windows = bounds[-1] - min_bytes + 1
    slabs = [
        _plan_slab_segments(
            data, bounds, first, min(SLAB_WINDOWS, n_windows - first), min_bytes
        )
        for first in range(0, n_windows, SLAB_WINDOWS)
    ]
    buckets, starts, sizes, anchors, repeat_bytes = np.hstack(
        [np.empty((5, 0), np.int64), *slabs]
    )
    row_ids = bounds.searchsorted(starts, "right") - 1
    starts = starts - bounds[row_ids]
    pieces = to_struct_array(
        bucket=buckets, start=starts, size=sizes, anchor=anchors, echo=repeat_bytes
    )
    return to_list_array(row_ids, len(texts), pieces)


def _plan_slab_segments(
    data: np.ndarray, bounds: np.ndarray, first: int, n_windows: int, min_bytes: int
) -> np.ndarray:
    n_positions = _count_anchor_positions(min_bytes)
    seed_size = min_bytes - n_positions + 1
    ngrams = np.ndarray(n_windows + n_positions - 1, "<u8", data, first, (1,))
    # Rank each position by the hash of its leading bytes, breaking ties by position.
    ranks = (ngrams << np.uint64(64 - 8 * min(seed_size, 8))) * GOLDEN_RATIO_64
    ranks = (ranks >> np.uint64(33) << np.uint64(32)).view(np.int64) | np.arange(
        len(ngrams)
    )
    width = 1
    while width < n_positions:
        step = min(width, n_positions - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step

    splits = np.concatenate([[0], bounds - first, bounds - first - min_bytes + 1])
    anchor_changes = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
    splits = np.union1d(splits[(splits >= 0) & (splits < n_windows)], anchor_changes)
    starts, sizes = first + splits, np.diff(splits, append=n_windows) + min_bytes - 1
    anchors = (ranks[splits] & 0xFFFFFFFF) - splits
    in_bounds = starts + sizes <= bounds[bounds.searchsorted(starts, "right")]
    starts, sizes, anchors = starts[in_bounds], sizes[in_bounds], anchors[in_bounds]

    repeats_previous = np.zeros(len(starts), bool)
    adjacent_same_size = (np.diff(starts) == sizes[1:] - min_bytes + 1) & (
        np.diff(sizes) == 0
    )
    in_same_text = np.diff(bounds.searchsorted(starts, "right")) == 0
    for i in np.flatnonzero(adjacent_same_size & in_same_text).tolist():
        current, following = (
            data[start : start + sizes[i]] for start in starts[i : i + 2]
        )
        repeats_previous[i + 1] = current.tobytes() == following.tobytes()
    run_starts = np.flatnonzero(~repeats_previous)
    repeat_bytes = (
        starts[np.append(run_starts, len(starts))[1:] - 1] - starts[run_starts]
    )
    starts, sizes, anchors = starts[run_starts], sizes[run_starts], anchors[run_starts]
    buckets = hash_slices(data, starts + anchors, np.full(len(starts), seed_size)).view(
        np.int64
    )
    return np.stack([buckets, starts, sizes, anchors, repeat_bytes])


def _extract_segments(docs: DataFrame, plans: DataFrame) -> DataFrame:
    """Extract the ``content`` of each segment that shares its bucket with another."""
    candidates = filter_duplicate_keys(plans, "bucket").groupBy("row_key")
    candidates = candidates.agg(
        F.collect_set(F.struct("bucket", "start", "size", "anchor")).alias("plans")
    )

    def slice_segments(data: Column) -> Column:
        def add_content(plan: Column) -> Column:
            return plan.withField(
                "content", F.substring(data, plan["start"] + 1, plan["size"])
            )

        return F.transform("plans", add_content)

    # The plans grow in proportion to the text, so they are never worth broadcasting.
    joined = Lookup(candidates, is_small=False).join_to(docs, ["row_key"], how="inner")
    return joined.select("row_key", F.inline(let(F.col("data"), slice_segments)))


def _find_repeated_spans(
    pieces: DataFrame, min_bytes: int, max_pieces: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``row_key``, ``start`` and ``end`` for each round of bucketing."""
    n_positions = _count_anchor_positions(min_bytes)
    key_bytes = F.concat(
        F.concat_ws(":", "bucket", "anchor", F.lit("")).cast("binary"), "content"
    )
    while True:
        pieces = stage(pieces.withColumn("piece_key", digest(key_bytes)))
        piece_counts = stage(pieces.groupBy("bucket", "piece_key", "size").count())
        shared_buckets = Lookup.of(
            piece_counts.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        is_oversized = (F.col("count") > max_pieces) & F.lit(n_positions > 1)
        oversized = shared_buckets.part(methodcaller("where", is_oversized))
        sortable = shared_buckets.part(methodcaller("where", ~is_oversized))

        partial_repeats = _sorted_repeats(
            sortable.join_to(pieces, ["bucket"], how="semi"), min_bytes
        )
        full_repeats = piece_counts.filter(F.col("count") > 1).select(
            "piece_key", F.lit(0), "size"
        )
        repeats = partial_repeats.union(full_repeats).groupBy("piece_key")
        repeats = Lookup.of(
            repeats.agg(F.min("first").alias("first"), F.max("end").alias("end"))
        )
        matched = repeats.join_to(pieces, ["piece_key"], how="inner")
        start = F.col("start")
        span_columns = {"start": start + F.col("first"), "end": start + F.col("end")}
        yield matched.withColumns(span_columns).select("row_key", *span_columns)

        if not oversized.table.count():
            return
        n_positions = math.ceil(n_positions / BUCKET_SPLIT)
        pieces = _split_segments(
            oversized.join_to(pieces, ["bucket"], how="semi"), min_bytes, n_positions
        )


def _split_segments(pieces: DataFrame, min_bytes: int, max_windows: int) -> DataFrame:
    """Split segments into parts of at most ``max_windows`` windows, grouped by anchor offset.

    A part's seed is the bytes its windows share, so fewer windows give a longer seed. When
    ``max_windows`` is 1, the seed is the whole window.
    """
    anchor, shift = F.col("anchor"), F.col("shift")
    min_offset = anchor - (F.length("content") - min_bytes)
    shifts = F.sequence(
        min_offset - min_offset % max_windows, anchor, F.lit(max_windows)
    )
    low = F.greatest(shift, min_offset)
    high = F.least(shift + max_windows - 1, anchor)
    seed_bytes = F.substring("content", anchor - shift + 1, min_bytes - max_windows + 1)
    size = high - low + min_bytes
    return pieces.withColumn("shift", F.explode(shifts)).select(
        "row_key",
        F.xxhash64("bucket", shift, seed_bytes).alias("bucket"),
        (F.col("start") + anchor - high).alias("start"),
        (high - shift).alias("anchor"),
        size.alias("size"),
        F.substring("content", anchor - high + 1, size).alias("content"),
    )


def _sorted_repeats(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``piece_key`` and the span (``first`` to ``end``) repeated elsewhere in its bucket."""
    distinct_pieces = F.collect_set(F.struct("piece_key", "anchor", "content")).alias(
        "pieces"
    )
    schema = "array<struct<piece_key: binary, first: int, end: int>>"
    repeats = apply_in_chunks(
        partial(_find_repeats_in_buckets, min_bytes), F.col("pieces"), schema
    )
    buckets = pieces.groupBy("bucket").agg(distinct_pieces)
    return buckets.select(repeats.alias("repeats")).select(F.inline("repeats"))


def _find_repeats_in_buckets(min_bytes: int, buckets: pa.Array) -> pa.Array:
    pieces = buckets.flatten()
    bucket_sizes = buckets.value_lengths().to_numpy()
    data, bounds = flatten_bytes(pieces.field("content"))
    sizes = np.diff(bounds)
    anchors = pieces.field("anchor").to_numpy().astype(np.int64)
    starts = bounds[:-1] + anchors
    forward = suffix_array(data, starts, sizes - anchors, bucket_sizes)
    backward = suffix_array(data[::-1], len(data) - starts, anchors, bucket_sizes)

    def label_intervals(order: np.ndarray, lcp: np.ndarray, depth: int) -> np.ndarray:
        """Assign the same LCP interval ID to suffixes that share their first ``depth`` bytes."""
        interval_ids = np.empty(len(order), np.int64)
        interval_ids[order] = np.cumsum(lcp < depth)
        return interval_ids

    first, end = sizes.copy(), np.zeros_like(sizes)
    for offset in range(max(min_bytes - forward[1].max(), 0), backward[1].max() + 1):
        window_keys = label_intervals(*backward, offset) << 32 | label_intervals(
            *forward, min_bytes - offset
        )
        order = np.argsort(window_keys, kind="stable")
        duplicates = np.flatnonzero(np.diff(window_keys[order]) == 0)
        repeated = order[np.concatenate([duplicates, duplicates + 1])]
        first[repeated] = np.minimum(first[repeated], anchors[repeated] - offset)
        end[repeated] = np.maximum(
            end[repeated], anchors[repeated] - offset + min_bytes
        )
    matched = np.flatnonzero(first < end)
    repeats = to_struct_array(
        piece_key=pieces.field("piece_key"), first=first, end=end
    ).take(matched)
    return pa.ListArray.from_arrays(
        matched.searchsorted(counts_to_offsets(bucket_sizes)), repeats
    )
