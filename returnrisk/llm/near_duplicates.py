"""Cluster near duplicates using LSH on DartMinHash signatures and exact weighted similarity.

Two texts are connected by an edge if they share an LSH band and the weighted Jaccard similarity of
their word shingles meets the threshold. A cluster is a connected component of this graph. With the
default 32 bands of 6 hash values, a pair with similarity 0.8 is missed with probability 1 in 17,000,
and a pair at 0.85 with probability 1 in four million.

Candidate pairs are never materialized. Exact duplicates are collapsed first. Buckets with the same
minimum node id (the pivot) form a candidate group, to which each member is shuffled once. Each group
is split into blocks of bounded size, and each block emits just enough edges to connect its clusters.
For the remaining edges between blocks, see :func:`_find_cross_block_edges`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm import darts
from returnrisk.llm.batches import counts_to_offsets, apply_in_chunks, to_struct_array
from returnrisk.llm.components import connected_components
from returnrisk.llm.corpus import (
    nest_documents,
    corpus_sort_key,
    digest,
    select_keyed_text,
)
from returnrisk.llm.findings import join_findings
from returnrisk.llm.words import MIN_SIMILARITY, SHINGLE_WORDS, TOLERANCE, ShingleSets
from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import checkpoint, stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. Block sizes affect only how the work is partitioned."""

    threshold: float = MIN_SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_width: int = 6
    block_texts: int = 128
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.bands <= 64):
            raise ValueError(
                "the threshold must lie above 0 and up to 1, and bands from 1 to 64"
            )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    ``class_id`` is the smallest id in the cluster, or null if all its ids are null, and ``kept``
    marks the row with that id; content breaks ties between rows with the same id. Duplicate rows
    count toward the size and get the same result. Texts are compared in full, ignoring case and
    punctuation. A text shorter than a shingle counts as one shingle. Texts without words, such as
    empty and null ones, are clustered only with their exact duplicates.
    """
    return _assign_clusters(docs, config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one row per cluster, with all columns unchanged. Duplicate rows are kept at most once."""
    clustered = _assign_clusters(docs, config).filter(F.col("class_size") > 1)
    key_counts = clustered.groupBy("row_key", "kept").count()
    affected_keys = Lookup.of(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    rows = join_findings(nest_documents(docs), affected_keys, "anti")
    duplicate_keys = affected_keys.part(lambda df: df.filter("kept"))
    if duplicate_keys.table.count():
        duplicate_rows = join_findings(nest_documents(docs), duplicate_keys, "semi")
        rows = rows.union(duplicate_rows.dropDuplicates(["row_key"]))
    return rows.select("doc.*")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    docs = select_keyed_text(docs)
    metadata_cols = {"text_key": digest("text"), "bytes": F.octet_length("text")}
    rows = stage(
        docs.withColumns(metadata_cols | {"bands": _lsh_band_keys(config)}).drop("text")
    )
    nodes = stage(
        rows.groupBy("text_key", "bytes")
        .agg(
            F.min(corpus_sort_key()).alias("first"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = checkpoint(_build_candidate_groups(nodes))
    member_texts = stage(_get_member_texts(docs, nodes, members))

    block_counts = members.groupBy("pivot").agg(
        _block_count(config, F.lit(True)).alias("blocks")
    )
    oversized_groups = Lookup.of(block_counts.filter(F.col("blocks") > 1))
    tiled = oversized_groups.join_to(members, ["pivot"]).withColumns(
        {"tile": _block_id(F.coalesce("blocks", F.lit(1))), "root": F.col("node")}
    )
    roots = connected_components(_find_edges_within_tiles(tiled, member_texts, config))
    if oversized_groups.table.count():
        split_members = _with_roots(tiled.dropna(subset="blocks").drop("root"), roots)
        cross_block_edges = _find_cross_block_edges(
            checkpoint(split_members), member_texts, config
        )
        roots = connected_components(roots.union(cross_block_edges))

    nodes = _with_roots(nodes.drop("bands"), roots)
    clusters = nodes.groupBy("root")
    clusters = clusters.agg(
        F.min("first").alias("leader"), F.sum("copies").alias("size")
    )
    clusters = Lookup.of(clusters.filter(F.col("size") > 1)).join_to(
        nodes, ["root"], how="inner"
    )
    clustered = Lookup.of(clusters.select("text_key", "leader", "size")).join_to(
        rows, ["text_key"]
    )
    representative = F.coalesce("leader", corpus_sort_key())
    return clustered.select(
        "row_key",
        "doc_id",
        representative["doc_id"].alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (representative["row_key"] == F.col("row_key")).alias("kept"),
    )


def _lsh_band_keys(config: SimilarityConfig) -> Column:
    def compute_keys(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of_texts(texts, config.shingle_words)
        signatures = darts.compute_signatures(
            shingle_sets, config.bands * config.band_width
        )
        has_words = shingle_sets.totals > 0
        keys = darts.compute_band_keys(signatures, config.bands)[has_words]
        return pa.ListArray.from_arrays(
            counts_to_offsets(has_words * config.bands), keys.ravel()
        )

    return apply_in_chunks(compute_keys, F.col("text"), "array<long>")


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``pivot`` and ``node`` pairs, with a ``bands`` bitmask of the buckets they share."""
    entries = nodes.select(
        "node", "bytes", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket")
    buckets = buckets.agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
    shared_buckets = Lookup.of(buckets.filter(F.col("size") > 1).drop("size"))
    members = shared_buckets.join_to(entries, ["bucket"], how="inner").groupBy(
        "pivot", "node", "bytes"
    )
    return members.agg(F.expr("bit_or(shiftleft(1L, band))").alias("bands"))


def _get_member_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``node`` and ``text`` for each node that belongs to a candidate group."""
    member_keys = nodes.join(members.hint("merge"), "node", "semi").select(
        "first.row_key", "node"
    )
    member_docs = join_findings(docs, Lookup.of(member_keys), "inner")
    return member_docs.select("node", "text").dropDuplicates(["node"])


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = Lookup.of_stored(roots).join_to(df, ["node"])
    return joined.withColumn("root", F.coalesce("root", "node"))


def _block_count(config: SimilarityConfig, condition: Column) -> Column:
    by_texts = F.count_if(condition) / config.block_texts
    by_bytes = F.sum(F.when(condition, F.col("bytes"))) / config.block_bytes
    return F.ceil(F.greatest(by_texts, by_bytes))


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), n_blocks)


def _find_cross_block_edges(
    members: DataFrame, member_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the remaining edges in multi-block groups, given each member's current ``root``.

    Two lossless pruning rules avoid nearly all comparisons. A text whose shingles mostly occur in no
    other cluster cannot match one, which eliminates buckets caused by a shared passage. Members of a
    group's largest cluster need not be compared with each other, which eliminates large sets of near
    duplicates. Each block of the remaining minority-cluster members is compared with every block in
    its group, using one tile per pair of blocks.
    """
    member_texts = stage(_prune_candidates(members, member_texts, config))
    members = checkpoint(members.join(member_texts.hint("merge"), "node", "semi"))
    cluster_sizes = members.groupBy("pivot", "root").count()
    mixed_groups = cluster_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("classes"),
    )
    mixed_groups = Lookup.of(mixed_groups.filter(F.col("classes") > 1))
    members = mixed_groups.join_to(members, ["pivot"], how="inner")

    is_minority = F.col("root") != F.col("largest")
    minority_blocks = F.col("stray_blocks")
    majority_blocks = F.col("other_blocks")
    block_counts = members.groupBy("pivot").agg(
        _block_count(config, is_minority).alias("stray_blocks"),
        _block_count(config, ~is_minority).alias("other_blocks"),
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_minority, minority_blocks + majority_blocks).otherwise(
            minority_blocks
        )
        - 1,
    )
    block = F.when(is_minority, _block_id(minority_blocks)).otherwise(
        minority_blocks + _block_id(majority_blocks)
    )
    paired = Lookup.of(block_counts).join_to(members, ["pivot"])
    paired = paired.withColumn("partner", F.explode(partner_blocks))
    tile = F.least(block, "partner") * (minority_blocks + majority_blocks) + F.greatest(
        block, "partner"
    )
    return _find_edges_within_tiles(
        paired.withColumn("tile", tile), member_texts, config
    )


def _prune_candidates(
    members: DataFrame, member_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``text`` of members sharing enough shingle weight with other clusters.

    Texts in a block have most shingles in common, so each shingle is shuffled once per block.
    """

    def list_shingles(blocks: pa.Array) -> pa.Array:
        per_block = []
        for shingle_sets, roots in _iter_block_shingles(blocks, config):
            shingle_roots = pa.table(
                {"shingle": shingle_sets.shingles, "root": roots[shingle_sets.owners]}
            )
            root_ranges = shingle_roots.group_by("shingle").aggregate(
                [("root", "min"), ("root", "max")]
            )
            per_block.append(root_ranges.to_struct_array().combine_chunks())
        return pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, per_block))), pa.concat_arrays(per_block)
        )

    def compute_shared_fractions(rows: pa.Array) -> list[np.ndarray]:
        block_shingles = _iter_block_shingles(rows.field("texts"), config)
        fractions = []
        for (shingle_sets, _), shared in zip(
            block_shingles, rows.field("shared"), strict=True
        ):
            is_shared = np.isin(shingle_sets.shingles.view(np.int64), shared.values)
            fractions.append(
                np.bincount(shingle_sets.owners, shingle_sets.weights * is_shared)
                / shingle_sets.totals
            )
        return fractions

    assignments = members.groupBy("node", "root").agg(
        F.min(F.struct("pivot", "tile")).alias("home")
    )
    blocks = assignments.join(member_texts.hint("merge"), "node").groupBy(
        F.xxhash64("home").alias("block")
    )
    blocks = checkpoint(
        blocks.agg(F.collect_list(F.struct("node", "root", "text")).alias("texts"))
    )

    return_type = "array<struct<shingle: long, root_min: long, root_max: long>>"
    shingle_list = apply_in_chunks(list_shingles, F.col("texts"), return_type).alias(
        "listed"
    )
    shingles = checkpoint(blocks.select("block", shingle_list)).select(
        "block", F.inline("listed")
    )
    is_shared = F.min("root_min") < F.max("root_max")
    shingle_flags = shingles.groupBy("shingle").agg(is_shared.alias("is_shared"))
    shared = Lookup.of(shingle_flags.filter("is_shared")).join_to(
        shingles, ["shingle"], how="semi"
    )
    shared = shared.groupBy("block").agg(F.collect_list("shingle").alias("shared"))

    fractions = apply_in_chunks(
        compute_shared_fractions, F.struct("texts", "shared"), "array<double>"
    )
    scored_blocks = blocks.join(shared.hint("merge"), "block").withColumn(
        "shares", fractions
    )
    min_fraction = config.threshold - TOLERANCE
    candidates = F.filter("texts", lambda _, i: F.col("shares")[i] >= min_fraction)
    return scored_blocks.select(F.inline(candidates)).drop("root")


def _iter_block_shingles(
    blocks: pa.Array, config: SimilarityConfig
) -> Iterator[tuple[ShingleSets, np.ndarray]]:
    """Yield the shingle sets and cluster roots of each block's texts."""
    for block in blocks:
        texts = block.values.field("text")
        roots = block.values.field("root")
        yield ShingleSets.of_texts(texts, config.shingle_words), roots.to_numpy()


def _find_edges_within_tiles(
    tiled: DataFrame, member_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from ``node`` to ``root`` that merge clusters with similar members in a tile."""

    def compute_edges(tiles: pa.Array) -> pa.Array:
        members = tiles.flatten()
        shingle_sets = ShingleSets.of_texts(members.field("text"), config.shingle_words)
        old_roots, bands = (
            members.field(name).to_numpy() for name in ("root", "bands")
        )
        new_roots = old_roots.copy()
        offsets = counts_to_offsets(tiles.value_lengths().to_numpy())
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            _union_similar_members(
                shingle_sets,
                start,
                bands[start:end],
                new_roots[start:end],
                config.threshold,
            )
        changed = np.flatnonzero(new_roots != old_roots)
        edges = to_struct_array(node=old_roots[changed], root=new_roots[changed])
        return pa.ListArray.from_arrays(changed.searchsorted(offsets), edges)

    tiles = tiled.join(member_texts.hint("merge"), "node").groupBy("pivot", "tile")
    tiles = tiles.agg(
        F.collect_list(F.struct("root", "bands", "text")).alias("members")
    )
    edges = apply_in_chunks(
        compute_edges, F.col("members"), "array<struct<node: long, root: long>>"
    )
    return tiles.select(edges.alias("links")).select(F.inline("links"))


def _union_similar_members(
    shingle_sets: ShingleSets,
    tile_start: int,
    bands: np.ndarray,
    roots: np.ndarray,
    threshold: float,
) -> None:
    """Merge similar members' ``roots`` in place. The tile's shingle sets begin at ``tile_start``."""
    offsets = shingle_sets.owners.searchsorted(
        np.arange(tile_start, tile_start + len(roots) + 1)
    )
    tile_slice = slice(offsets[0], offsets[-1])
    totals = shingle_sets.totals[tile_start:]
    vocabulary, shingle_ids = np.unique(
        shingle_sets.shingles[tile_slice], return_inverse=True
    )
    weights = shingle_sets.weights[tile_slice]
    offsets = offsets - offsets[0]
    member_weights = np.zeros(len(vocabulary))
    for member in range(1, len(roots)):
        is_candidate = (bands[:member] & bands[member] != 0) & (
            roots[:member] != roots[member]
        )
        if not is_candidate.any():
            continue
        start, end = offsets[member : member + 2]
        member_weights[shingle_ids[start:end]] = weights[start:end]
        overlaps = np.minimum(member_weights[shingle_ids[:start]], weights[:start])
        member_weights[shingle_ids[start:end]] = 0
        intersection = np.add.reduceat(overlaps, offsets[:member])
        is_similar = (
            intersection / (totals[:member] + totals[member] - intersection)
            >= threshold - TOLERANCE
        )
        roots_to_merge = np.append(
            roots[:member][is_candidate & is_similar], roots[member]
        )
        roots[(roots[:, None] == roots_to_merge).any(axis=1)] = roots_to_merge.min()
