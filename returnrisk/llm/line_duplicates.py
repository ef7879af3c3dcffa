"""Deduplicate lines that match an earlier line exactly or within a small edit distance.

Lines within k edits of each other share a variant with at most k characters deleted from each
(Bocek et al., 2007). Variants are hashed into join keys, the edit distance of each candidate pair is
verified, and the earliest line is kept. The keys also encode which deletions occur at the same gap
and so count as one substitution. Lines that match on a key are therefore close, and only the
earliest line per key is needed: the join yields one match per row, however many lines are similar.

Two lossless prefilters limit the number of variants. First, identical lines are deduplicated.
Second, k edits leave at least one of a line's k + 1 segments unchanged, so a line that shares no
segment with another has no near duplicate and is skipped.
"""

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.arrays import let
from returnrisk.llm.batches import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    apply_in_chunks,
    mix64,
)
from returnrisk.llm.corpus import (
    nest_documents,
    corpus_sort_key,
    digest,
    select_keyed_text,
    filter_duplicate_keys,
)
from returnrisk.llm.findings import join_findings
from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import checkpoint, stage

MAX_EDITS = 1

# A variant key's low bits hold two counts: all deletions, and those whose position is not encoded.
_COUNT_BITS = 2
_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def find_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` and deduplicated ``text``.

    The result has one row per input row. Lines are split on ``\\n``, numbered from 0 and may be of
    any length. A line is removed if any earlier line, kept or not, is within ``max_edits`` character
    insertions, deletions and substitutions. Lines are ordered by ``doc_id`` (nulls last), then by
    position; content breaks ties between rows with the same id. Rows with the same id and text are
    treated as one document and get the same result. Blank lines are always kept, so empty and null
    texts are unchanged. A line of n characters has about n ** ``max_edits`` variants.
    """
    return _with_deduplicated_text(docs, max_edits).select(
        "doc.doc_id",
        F.size(F.split(F.ifnull("doc.text", F.lit("")), "\n"))
        .cast("long")
        .alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array()).alias("removed_lines"),
        "text",
    )


def drop_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping all columns and dropping rows that become blank."""
    rows = _with_deduplicated_text(docs, max_edits)
    rows = rows.filter(F.col("removed").isNull() | _has_content(F.col("text")))
    return rows.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``, in time linear in string length."""
    if left == right or abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    skips = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in skips
    )


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _with_deduplicated_text(docs: DataFrame, max_edits: int) -> DataFrame:
    if not 0 <= max_edits < 1 << _COUNT_BITS:
        raise ValueError(f"max_edits must be from 0 to {(1 << _COUNT_BITS) - 1}")

    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda number: lines[number]), "\n"
        )

    rows = join_findings(
        nest_documents(docs),
        Lookup.of(_find_lines_to_remove(select_keyed_text(docs), max_edits)),
    )
    deduped_text = F.when(
        F.col("removed").isNotNull(), let(F.split("doc.text", "\n"), rebuild_text)
    )
    return rows.select(
        "doc", "removed", deduped_text.otherwise(F.col("doc.text")).alias("text")
    )


def _find_lines_to_remove(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return ``row_key`` and the ``removed`` line numbers for documents with duplicate lines."""
    numbered_line = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines = docs.select("doc_id", "row_key", numbered_line)
    lines = stage(
        lines.filter(_has_content(F.col("line")))
        .withColumn("length", F.length("line"))
        .select(
            corpus_sort_key("number").alias("place"),
            digest("line").alias("line_key"),
            _segment_keys(F.col("line"), F.col("length"), max_edits).alias("segments"),
        )
    )
    distinct_lines = stage(
        lines.groupBy("line_key").agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
    )
    duplicate_keys = Lookup.of(
        distinct_lines.filter(F.col("copies") > 1).select("line_key", "first")
    )
    exact_duplicates = duplicate_keys.join_to(lines, ["line_key"], how="inner").filter(
        F.col("place") > F.col("first")
    )
    to_remove = exact_duplicates.select("place")
    if max_edits:
        to_remove = to_remove.union(
            _find_near_duplicate_lines(
                stage(_find_candidate_lines(docs, distinct_lines)), max_edits
            )
        )
    line_numbers = F.sort_array(F.collect_set("place.number")).alias("removed")
    return to_remove.groupBy("place.row_key").agg(line_numbers)


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Hash segments so that lines within ``max_edits`` share at least one key (Li et al., 2011).

    The keys cover the segments for every line length up to ``max_edits`` shorter than the actual
    length, at each possible shift.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        target_length = length - length_diff
        starts = [
            (target_length / (max_edits + 1) * i).cast("int")
            for i in range(max_edits + 1)
        ]
        for segment, (start, end) in enumerate(
            zip(starts, [*starts[1:], target_length], strict=True)
        ):
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                content = F.substring(line, start + shift + 1, end - start)
                keys.append(F.xxhash64(target_length, F.lit(segment), content))
    return F.array(*keys)


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return ``line``, first ``place`` and ``line_id`` for distinct lines that share a segment."""
    segments = distinct_lines.select("first.*", "segments").withColumn(
        "segment", F.explode("segments")
    )
    numbers_by_doc = filter_duplicate_keys(segments, "segment").groupBy("row_key")
    numbers_by_doc = Lookup.of(
        numbers_by_doc.agg(F.collect_set("number").alias("numbers"))
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers", lambda n: F.struct(n.alias("number"), lines[n].alias("line"))
        )

    candidates = join_findings(docs, numbers_by_doc, "inner")
    candidates = candidates.select(
        "doc_id", "row_key", F.inline(let(F.split("text", "\n"), select_lines))
    )
    candidates = candidates.select(
        corpus_sort_key("number").alias("place"), "line"
    ).distinct()
    return candidates.withColumn("line_id", F.monotonically_increasing_id())


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each candidate line within ``max_edits`` of an earlier candidate."""

    def list_variants(lines: pa.Array) -> pa.Array:
        keys = [_variant_keys(line, max_edits) for line in lines.to_pylist()]
        return pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, keys))), np.concatenate(keys)
        )

    def verify_pairs(pairs: pa.Array) -> list[bool]:
        return [
            is_within_edit_distance(*pair.values(), max_edits)
            for pair in pairs.to_pylist()
        ]

    mask = (1 << _COUNT_BITS) - 1
    variants = (
        candidates.withColumn(
            "codes", apply_in_chunks(list_variants, F.col("line"), "array<long>")
        )
        .select("line_id", F.explode("codes").alias("code"))
        .select(
            "line_id",
            F.shiftright("code", 2 * _COUNT_BITS).alias("variant"),
            F.shiftright("code", _COUNT_BITS)
            .bitwiseAND(mask)
            .cast("int")
            .alias("deleted"),
            F.col("code").bitwiseAND(mask).alias("unlocated"),
        )
    )
    lines = Lookup.of_stored(candidates)
    positions = lines.part(lambda df: df.drop("line"))
    shared_variants = checkpoint(
        positions.join_to(
            filter_duplicate_keys(variants, "variant"), ["line_id"], candidates
        )
    )

    # The edit count is this line's deletions plus the matching line's unlocated deletions.
    earliest_by_budget = (
        F.min(F.when(F.col("unlocated") <= edit_budget, F.struct("place", "line_id")))
        for edit_budget in range(max_edits + 1)
    )
    earliest = Lookup.of(
        shared_variants.groupBy("variant").agg(
            F.array(*earliest_by_budget).alias("earliest")
        )
    )
    match = F.col("earliest")[max_edits - F.col("deleted")]
    pairs = earliest.join_to(shared_variants, ["variant"]).filter(
        match["place"] < F.col("place")
    )
    pairs = checkpoint(
        pairs.select("line_id", match["line_id"].alias("earlier_id")).distinct()
    )

    earlier_lines = lines.part(
        lambda df: df.selectExpr("line_id earlier_id", "line earlier")
    )
    pairs = earlier_lines.join_to(
        lines.join_to(pairs, ["line_id"]), ["earlier_id"], pairs
    )
    pairs = pairs.withColumn(
        "is_close",
        apply_in_chunks(verify_pairs, F.struct("line", "earlier"), "boolean"),
    )
    return pairs.filter("is_close").select("place")


def _variant_keys(line: str, max_edits: int) -> np.ndarray:
    """Return a key per variant and subset of its deletion positions, packed with both counts."""
    char_hashes = mix64(np.frombuffer(line.encode("utf-32-le"), np.uint32))
    codes = []
    for hashes, gaps in _hash_deletion_variants(char_hashes, max_edits, ()):
        for n_located in range(len(gaps) + 1):
            counts = np.uint64(len(gaps) << _COUNT_BITS | len(gaps) - n_located)
            for located_gaps in combinations(gaps, n_located):
                keys = sum(
                    (mix64(np.atleast_1d(gap)) for gap in located_gaps), mix64(hashes)
                )
                codes.append(keys << np.uint64(2 * _COUNT_BITS) | counts)
    return np.unique(np.concatenate(codes)).view(np.int64)


def _hash_deletion_variants(
    char_hashes: np.ndarray, max_edits: int, gaps: tuple
) -> Iterator[tuple[np.ndarray, tuple]]:
    """Yield polynomial hashes and gap positions of variants with up to ``max_edits`` more deletions.

    Deletions are applied from left to right. The last one is vectorized over all positions.
    """
    powers = np.cumprod(np.full(len(char_hashes), GOLDEN_RATIO_64))
    prefixes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(char_hashes * powers)])
    if not gaps:
        yield prefixes[-1:], ()
    positions = np.arange(gaps[-1] if gaps else 0, len(char_hashes))
    yield prefixes[positions] + (
        prefixes[-1:] - prefixes[positions + 1]
    ) * _INVERSE_BASE, (*gaps, positions)
    for position in positions.tolist() if max_edits > 1 else ():
        yield from _hash_deletion_variants(
            np.delete(char_hashes, position), max_edits - 1, (*gaps, position)
        )
