"""Audit replicas of a WARC collection using Merkle trees.

Each replica's tree has these levels: root, shelves (hash buckets of archives), archives, wide and
narrow offset ranges, and records. A node's digest covers its children's keys and digests in sorted
order. Nodes are keyed by byte offset rather than record index, so a missing record affects only its
own branch. The audit compares the roots, then descends only into the mismatched nodes at each level.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import checkpoint, stage
from returnrisk.sources.tables import union_all

# A node at depth n is keyed by the first n of these columns.
MERKLE_PATH_COLUMNS = ("shelf", "archive", "wide_range", "narrow_range", "offset")
SHELVES = 1024
WIDE_BYTES = 16 << 20
NARROW_BYTES = 64 << 10


def build_merkle_levels(replicas: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Build the Merkle trees of all replicas as one materialized DataFrame per level, roots first.

    Each replica is a DataFrame from :func:`returnrisk.llm.warc.list_records`. Every level has
    ``replica``, its path columns and ``digest``; the leaf level also keeps the other record columns.
    A null archive is treated as ``""`` and a null offset as -1.
    """
    levels = [
        stage(
            union_all(
                _build_leaf_nodes(name, records) for name, records in replicas.items()
            )
        )
    ]
    for depth in reversed(range(len(MERKLE_PATH_COLUMNS))):
        children = F.sort_array(
            F.collect_set(F.struct(MERKLE_PATH_COLUMNS[depth], "digest"))
        )
        parents = levels[0].groupBy("replica", *MERKLE_PATH_COLUMNS[:depth])
        levels.insert(0, checkpoint(parents.agg(_hash(children).alias("digest"))))
    return levels


def audit_replicas(replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Return the discrepancies between replicas, or no rows if all match or all are empty.

    Each row has ``replica``, ``archive``, ``offset`` and ``problem``, plus the expected record's
    ``length``, ``record_id``, ``target_uri`` and the replica to ``repair_from``. The expected record
    is the intact version held by the most replicas. The problem is ``corrupt`` for damaged bytes,
    ``missing`` if no record starts at the offset, and ``altered`` for an intact record that is
    outvoted. Tied versions are ``disputed`` and have no repair source. Duplicate rows count once,
    and records and archives may be of any length. Corruption shared by all replicas is not reported
    here: it appears as ``intact`` being false in their record listings.
    """
    levels = build_merkle_levels(replicas)
    names = sorted(replicas)
    root_digests = [row["digest"] for row in levels[0].collect()]
    if len(root_digests) == len(names) and len(set(root_digests)) == 1:
        return _findings(levels[-1].limit(0), names)

    candidates = levels[1]
    for depth in range(1, len(MERKLE_PATH_COLUMNS)):
        replicas_agree = (F.count("*") == len(names)) & (
            F.min("digest") == F.max("digest")
        )
        nodes = candidates.groupBy(*MERKLE_PATH_COLUMNS[:depth]).agg(
            replicas_agree.alias("agree")
        )
        mismatched = Lookup.of(nodes.filter(~F.col("agree")).drop("agree"))
        candidates = mismatched.join_to(
            levels[depth + 1], MERKLE_PATH_COLUMNS[:depth], how="semi"
        )
    return _findings(candidates, names)


def _hash(value: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(value), 256))


def _build_leaf_nodes(replica: str, records: DataFrame) -> DataFrame:
    archive = F.ifnull("archive", F.lit(""))
    offset = F.ifnull("offset", F.lit(-1))
    return records.select(
        F.lit(replica).alias("replica"),
        F.pmod(F.xxhash64(archive), F.lit(SHELVES)).alias("shelf"),
        archive.alias("archive"),
        F.floor(offset / WIDE_BYTES).alias("wide_range"),
        F.floor(offset / NARROW_BYTES).alias("narrow_range"),
        offset.alias("offset"),
        F.ifnull("digest", F.lit(b"")).alias("digest"),
        F.ifnull("intact", F.lit(False)).alias("intact"),
        "length",
        "record_id",
        "target_uri",
    )


def _findings(leaves: DataFrame, names: list[str]) -> DataFrame:
    """Classify each replica's discrepancies at every offset where any replica has a leaf."""
    version = F.struct(
        "replica", "digest", "intact", "length", "record_id", "target_uri"
    )
    locations = leaves.groupBy("archive", "offset").agg(
        F.collect_set(version).alias("versions")
    )

    def rank_by_votes(record: Column) -> Column:
        votes = F.size(
            F.filter("versions", lambda other: other["digest"] == record["digest"])
        )
        rank = F.when(record["intact"], -votes).otherwise(0)
        return F.struct(rank.alias("rank"), record.alias("held"))

    locations = locations.withColumn(
        "versions", F.sort_array(F.transform("versions", rank_by_votes))
    )
    top_ranked = F.col("versions")[0]
    versions = F.col("versions")
    expected = top_ranked["held"]
    conflicts = F.filter(
        versions, lambda entry: entry["held"]["digest"] != expected["digest"]
    )
    is_tied = F.exists(conflicts, lambda entry: entry["rank"] == top_ranked["rank"])
    actual = F.try_element_at(
        F.filter(versions, lambda entry: entry["held"]["replica"] == F.col("replica")),
        F.lit(-1),
    )
    problem = (
        F.when(actual.isNull(), F.when(expected["intact"], "missing"))
        .when(~actual["held"]["intact"], "corrupt")
        .when(is_tied & (actual["rank"] == top_ranked["rank"]), "disputed")
        .when(actual["held"]["digest"] != expected["digest"], "altered")
    )
    mismatched = locations.filter(
        (F.size(conflicts) > 0) | (F.size(versions) < len(names))
    )
    classified = mismatched.withColumn("replica", F.explode(F.lit(names))).select(
        "replica",
        "archive",
        "offset",
        problem.alias("problem"),
        *(
            expected[field].alias(field)
            for field in ("length", "record_id", "target_uri")
        ),
        F.when(expected["intact"] & ~is_tied, expected["replica"]).alias("repair_from"),
    )
    return classified.filter(F.col("problem").isNotNull())
