"""Exact row numbers and running totals without forcing a whole group into one task.

Rows are range-partitioned and checkpointed to fix the partition boundaries. Each partition is then
processed independently, and a small table supplies the offsets from preceding partitions.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from returnrisk.operators.staging import checkpoint
from returnrisk.schemas import BIGINT, schema
from returnrisk.sources.tables import create_literal_table

POSITION = "position"


@dataclass(frozen=True)
class IndexedRows:
    """Rows with a zero-based ``position`` column, and the row count of each group."""

    rows: DataFrame
    sizes: dict[Any, int]


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: str | None = None
) -> IndexedRows:
    """Assign zero-based row numbers in the given order, restarting for each ``within`` group.

    ``within`` must be a low-cardinality, non-null column, such as a class label; its groups may be
    of any size. If it is omitted, all rows belong to the group ``None``.
    """
    group_cols = [within] if within else []
    # Break ties by source partition so that a long run of equal keys can span partitions.
    partitioned_df = checkpoint(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_by, "_source")
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
        .drop("_source")
    )
    segment_keys = ["_range", *group_cols]
    segments_df = partitioned_df.groupBy(*segment_keys).agg(
        F.min("_serial").alias("first"), F.count("*").alias("n")
    )

    # The data is sorted, so there are at most (partitions + groups) segments to collect.
    group_sizes: Counter = Counter()
    offsets = []
    for segment in sorted(segments_df.collect(), key=lambda segment: segment["first"]):
        group = segment[within] if within else None
        offsets.append(
            (
                *(segment[key] for key in segment_keys),
                group_sizes[group] - segment["first"],
            )
        )
        group_sizes[group] += segment["n"]

    offset_schema = schema(partitioned_df.select(*segment_keys).schema, _shift=BIGINT)
    offsets_df = create_literal_table(df.sparkSession, offsets, offset_schema)
    indexed_df = partitioned_df.join(F.broadcast(offsets_df), segment_keys).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(POSITION)
    )
    return IndexedRows(indexed_df, dict(group_sizes))


def rank_all(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Add a one-based rank to every row."""
    indexed_df = number_rows(df, order_by).rows
    return indexed_df.withColumn(rank_col, (F.col(POSITION) + 1).cast("int")).drop(
        POSITION
    )


def rank_top(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a one-based ``rank`` as the first column.

    The limit is applied first, so the window processes only those rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("rank")
    return df.orderBy(*order_by).limit(n).select(rank, *df.columns)


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive running total ``<col>_so_far`` and overall ``<col>_total``.

    The ``by`` columns must not be null and ``order_by`` must be unique within a group, as it is
    after an aggregation. There may be any number of groups, of any size.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_keys = ["_range", *by]
    segment_window = Window.partitionBy(*segment_keys).orderBy(*order_by)
    windows = {
        "so_far": segment_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": segment_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    local_totals_df = partitioned_df.withColumns(
        _build_window_sums(windows, value_cols)
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return local_totals_df.drop("_range")

    # Only a partition's first and last groups can span other partitions, so there are at most two
    # rows per partition to broadcast.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = _build_window_sums(
        {"before": preceding_window, "in_all": group_window}, value_cols
    )
    offsets_df = (
        partitioned_df.groupBy(*segment_keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns(offset_exprs | {"_spans": F.count("*").over(group_window)})
        .filter(F.col("_spans") > 1)
        .select(*segment_keys, *offset_exprs)
    )
    adjusted_totals = {}
    for name in value_cols:
        adjusted_totals[f"{name}_so_far"] = F.col(f"{name}_so_far") + F.zeroifnull(
            f"{name}_before"
        )
        adjusted_totals[f"{name}_total"] = F.coalesce(f"{name}_in_all", f"{name}_total")
    joined_df = local_totals_df.join(F.broadcast(offsets_df), segment_keys, "left")
    return joined_df.withColumns(adjusted_totals).select(*df.columns, *adjusted_totals)


def _build_window_sums(
    windows: Mapping[str, WindowSpec], value_cols: Sequence[str]
) -> dict[str, Column]:
    return {
        f"{name}_{suffix}": F.sum(name).over(window)
        for name in value_cols
        for suffix, window in windows.items()
    }
