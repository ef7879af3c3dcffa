"""Approximate aggregates from mergeable sketches, using one scan and shuffling only sketches.

Sketches are merged in two stages so that no single task receives one from every partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.counting import count_non_null

MERGE_GROUPS = 256

# A theta sketch keeps the 2**15 smallest hashes, for a standard error of about 0.6 percent. Unlike
# Spark's HyperLogLog sketch, its estimate does not depend on the order or grouping of the rows.
DISTINCT_SKETCH_BITS = 15
# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size has a normalized rank error below
# 0.0002 with 99% confidence. An error of 0.001 practically never occurs.
QUANTILE_SKETCH_SIZE = 16_384


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    partial_aggs, final_aggs = [], []
    for name in columns:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        partial_aggs.append(
            F.theta_sketch_agg(hashed, DISTINCT_SKETCH_BITS).alias(f"{name}_sketch")
        )
        partial_aggs.append(count_non_null(df, name).alias(f"{name}_count"))
        union = F.theta_union_agg(f"{name}_sketch", DISTINCT_SKETCH_BITS)
        final_aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(F.sum(f"{name}_count"), F.lit(0)).alias("filled_rows"),
                F.theta_sketch_estimate(union).alias("distinct_estimate"),
            )
        )
    sketches = (
        df.withColumn("_group", _merge_group_id()).groupBy("_group").agg(*partial_aggs)
    )
    return sketches.agg(F.array(*final_aggs).alias("estimates")).select(
        F.inline("estimates")
    )


def estimate_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    also_by: str | None = None,
) -> DataFrame:
    """Return the exact ``value_count`` and an array of approximate ``quantiles`` per group.

    Groups with only null values are omitted. ``also_by`` adds a subgroup row for each value of that
    column, alongside the group-level row where it is null. Each value is still sketched only once.
    """
    subgroup_cols = [also_by] if also_by else []
    non_null_df = df.filter(F.col(value_col).isNotNull()).withColumn(
        "_group", _merge_group_id()
    )
    sketches = non_null_df.groupBy(*group_cols, *subgroup_cols, "_group").agg(
        F.kll_sketch_agg_double(value_col, QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    if also_by:
        sketches = sketches.withColumn(
            also_by, F.explode(F.array(also_by, F.lit(None)))
        )
    merged = sketches.groupBy(*group_cols, *subgroup_cols).agg(
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    ranks = F.expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    return merged.select(
        *group_cols,
        *subgroup_cols,
        F.kll_sketch_get_n_double("sketch").alias("value_count"),
        F.kll_sketch_get_quantile_double("sketch", ranks).alias("quantiles"),
    )


def _merge_group_id() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS
