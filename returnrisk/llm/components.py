"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import checkpoint, stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``edge_list`` has two columns of node IDs; duplicate edges and self-loops are ignored.
    The number of iterations is roughly logarithmic in the longest path, and no step collects all
    of a node's neighbors in one task.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col), F.least(src_col, dst_col)
    ).toDF("node", "root")
    edges = stage(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        # Stage to reset the size estimate, which blows up with every join and survives a checkpoint.
        edges = stage(_large_star(checkpoint(_small_star(edges))))
    return edges


def _min_neighbors(edges: DataFrame) -> Lookup:
    return Lookup.of(edges.groupBy("node").agg(F.min("root").alias("least")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = _min_neighbors(edges).join_to(edges, ["node"])
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _min_neighbors(edges).part(
        lambda df: df.withColumnRenamed("node", "root")
    )
    joined = min_neighbors.join_to(edges, ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0
