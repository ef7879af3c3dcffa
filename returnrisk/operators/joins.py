"""Skew-aware equi-joins that salt hot keys and broadcast only tables measured to be small.

Hot keys are detected from a sample and then salted: their rows are split into buckets on each side,
and every pair of left and right buckets is joined in its own task. Sampling affects only how work
is distributed, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from returnrisk.functions.counting import MULTIPLICITY_COLUMN
from returnrisk.operators.staging import checkpoint, estimate_size_in_bytes
from returnrisk.schemas import BIGINT, INT, schema
from returnrisk.sources.tables import create_literal_table

BROADCAST_BYTES = 32 << 20
# Target sample size, and the minimum sampling fraction for large inputs.
SAMPLE_BYTES = 256 << 10
MIN_SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 20_000
# Use several salts per shuffle partition to even out hash collisions.
SALTS_PER_PARTITION = 8
# Only the hottest keys are salted. Any other key has under 0.1% of the work and joins unsalted.
MAX_HOT_KEYS = 1000

IS_HOT = "_is_hot"


class HotKey(NamedTuple):
    """A hot key's hash and its number of salt buckets on each side of the join."""

    key_hash: int
    left_parts: int
    right_parts: int


def is_broadcastable(table: DataFrame) -> bool:
    """Measure whether a table is small enough to broadcast. Map columns are not supported."""
    size_exprs = [
        "8L",
        *(
            _size_in_bytes_sql(f"`{field.name}`", field.dataType)
            for field in table.schema
        ),
    ]
    total_bytes = table.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def groups_are_broadcastable(
    rows: DataFrame, keys: Sequence[str], numbers: int
) -> Column:
    """Build an aggregate that estimates whether a grouped result is small enough to broadcast.

    Assumes one row per group, holding the ``keys`` plus ``numbers`` numeric columns.
    """
    key_bytes = " + ".join(
        _size_in_bytes_sql(f"`{key}`", rows.schema[key].dataType) for key in keys
    )
    row_bytes = 8 + F.zeroifnull(F.avg(F.expr(key_bytes))) + 8 * numbers
    return F.approx_count_distinct(F.xxhash64(*keys)) * row_bytes <= BROADCAST_BYTES


def _size_in_bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression for a value's in-memory size within a row."""
    if isinstance(kind, StringType | BinaryType):
        return f"8 + nvl(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(_size_in_bytes_sql(f"{value}.`{f.name}`", f.dataType) for f in kind),
            ]
        )
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, NumericType):
            return f"8 + 8L * nvl(array_size({value}), 0)"
        item_bytes = _size_in_bytes_sql("item", kind.elementType)
        return f"nvl(aggregate({value}, 8L, (total, item) -> total + {item_bytes}), 8)"
    return "8"


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table is small enough, else a sort-merge join."""
    return F.broadcast(table) if is_broadcastable(table) else table.hint("merge")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, and whether it can be broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Create a lookup by checkpointing the rows and measuring their size."""
        return cls.of_stored(checkpoint(rows))

    @classmethod
    def of_stored(cls, table: DataFrame) -> Lookup:
        """Create a lookup by measuring a table that is already cheap to rescan."""
        return cls(table, is_broadcastable(table))

    def part(self, selector: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Select rows or columns. A large table's subset is remeasured, as it may be small."""
        table = selector(self.table)
        return Lookup(table, self.is_small or is_broadcastable(table))

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        key_source: DataFrame | None = None,
        how: Literal["left", "inner", "semi", "anti"] = "left",
    ) -> DataFrame:
        """Join the lookup to ``rows``, using a broadcast join if it is small, else a salted join.

        Null can be a hot key too. ``key_source`` is an optional DataFrame that has the same keys as
        ``rows`` but is cheaper to sample.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(keys), how)
        sample_df = _sample_keys(rows if key_source is None else key_source, keys)
        top_keys = _select_top_hot_keys(
            sample_df, _estimate_row_count("weight"), F.lit(1.0)
        )
        # Split only the left side. Replicating it would duplicate unmatched rows in the result.
        hot_keys = [key._replace(right_parts=1) for key in top_keys]
        # The partition ID is stable across task retries, regardless of row order.
        left, right, salt_cols = salt_hot_keys(
            rows, self.table, keys, hot_keys, F.spark_partition_id()
        )
        return left.join(right.hint("merge"), [*keys, *salt_cols], how).drop(*salt_cols)


def matching_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join of two materialized tables.

    Adaptive query execution splits partitions by input size, so it misses keys whose modest inputs
    fan out into a huge output. Here the larger side of such a key is salted round-robin. This
    requires inputs whose row order is stable across task retries, such as files.
    """
    hot_keys = find_hot_keys(left, right, key)
    return _salted_join(left, right, key, hot_keys, F.monotonically_increasing_id())


def counting_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a pre-aggregated :func:`matching_join`; each row represents ``copies`` matches.

    Duplicate hot-key rows are counted on each side before the join, and the counts are multiplied
    instead of materializing every match. Inputs with fewer columns aggregate to fewer rows.
    """
    hot_keys = find_hot_keys(left, right, key)
    left = _aggregate_hot_keys(left, key, hot_keys, "_left_copies")
    right = _aggregate_hot_keys(right, key, hot_keys, "_right_copies")
    joined_df = _salted_join(left, right, key, hot_keys, F.xxhash64("*"))
    match_count = F.col("_left_copies") * F.col("_right_copies")
    return joined_df.withColumn(MULTIPLICITY_COLUMN, match_count).drop(
        "_left_copies", "_right_copies"
    )


def find_hot_keys(left: DataFrame, right: DataFrame, key: str) -> list[HotKey]:
    """Find the keys with the most rows or inner-join matches, each split on its larger side.

    Small files are sampled too: duplicate rows compress very well but still fan out in a join.
    """
    left_keys = _sample_keys(left.dropna(subset=key), [key]).toDF("_key", "left_weight")
    right_keys = _sample_keys(right.dropna(subset=key), [key]).toDF(
        "_key", "right_weight"
    )
    sample_df = left_keys.unionByName(right_keys, allowMissingColumns=True)
    return _select_top_hot_keys(
        sample_df,
        _estimate_row_count("left_weight"),
        _estimate_row_count("right_weight"),
    )


def mark_hot_keys(rows: DataFrame, key: str, limit: float | None = None) -> DataFrame:
    """Add ``IS_HOT`` to materialized rows, true if the key's estimated count exceeds ``limit``.

    All rows of a key, including null, get the same flag. The number of hot keys is not capped, so
    the remaining groups stay small regardless of table size.
    """
    limit = ROWS_PER_SALT if limit is None else limit
    key_counts = (
        _sample_keys(rows, [key])
        .groupBy("_key")
        .agg(_estimate_row_count("weight").alias("_rows"))
    )
    hot_key_lookup = Lookup.of(
        key_counts.filter(F.col("_rows") > limit).toDF("_hash", "_rows")
    )
    joined_df = hot_key_lookup.join_to(
        rows.withColumn("_hash", F.xxhash64(key)), ["_hash"]
    )
    return joined_df.select(*rows.columns, F.col("_rows").isNotNull().alias(IS_HOT))


def preaggregate_for_join(
    rows: DataFrame, key: str, count_col: str, greatest: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate materialized rows for a join, with each row's multiplicity in ``count_col``.

    Only hot-key rows are shuffled and counted. Those that differ only in the ``greatest`` columns
    are merged, keeping the maximum of each. The other keys have so few rows that joining two of
    them yields at most about ``ROWS_PER_SALT`` matches.
    """
    marked_df = mark_hot_keys(rows, key, limit=math.sqrt(ROWS_PER_SALT))
    non_hot_df = marked_df.filter(~F.col(IS_HOT)).select(
        *rows.columns, F.lit(1).cast(BIGINT).alias(count_col)
    )
    hot_groups = marked_df.filter(IS_HOT).groupBy(*rows.drop(*greatest).columns)
    max_exprs = [F.max(column).alias(column) for column in greatest]
    return non_hot_df.unionByName(
        hot_groups.agg(F.count("*").alias(count_col), *max_exprs)
    )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[HotKey],
    salt_expr: Column,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with their hot keys salted, plus the salt column names to join on.

    ``salt_expr`` is an integer expression that determines each row's salt bucket.
    """
    if not hot_keys:
        return left, right, []
    bucket_counts = create_literal_table(
        left.sparkSession, hot_keys, schema(_key=BIGINT, _left=INT, _right=INT)
    )

    def add_salts(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            F.coalesce(side, F.lit(1)) for side in (this_side, other_side)
        )
        df = rows.withColumn("_dealer", salt_expr)
        return df.join(
            F.broadcast(bucket_counts), F.xxhash64(*keys) == F.col("_key"), "left"
        ).select(
            *rows.columns,
            F.pmod("_dealer", num_buckets).cast("int").alias(f"{this_side}_salt"),
            F.explode(F.sequence(F.lit(0), num_other_buckets - 1)).alias(
                f"{other_side}_salt"
            ),
        )

    salt_cols = ["_left_salt", "_right_salt"]
    return (
        add_salts(left, "_left", "_right"),
        add_salts(right, "_right", "_left"),
        salt_cols,
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: Sequence[HotKey],
    salt_expr: Column,
) -> DataFrame:
    left, right = (side.filter(F.col(key).isNotNull()) for side in (left, right))
    left, right, salt_cols = salt_hot_keys(left, right, [key], hot_keys, salt_expr)
    # Both sides grow with the data, so prevent Spark from broadcasting based on a size estimate.
    return left.join(right.hint("merge"), [key, *salt_cols]).drop(*salt_cols)


def _aggregate_hot_keys(
    rows: DataFrame, key: str, hot_keys: Sequence[HotKey], count_col: str
) -> DataFrame:
    """Count duplicate rows of hot keys. Other keys rarely repeat and are not worth a shuffle."""
    unaggregated_df = rows.withColumn(count_col, F.lit(1).cast(BIGINT))
    if not hot_keys:
        return unaggregated_df
    is_hot = F.xxhash64(key).isin([hot_key.key_hash for hot_key in hot_keys])
    return unaggregated_df.filter(~is_hot).union(
        rows.filter(is_hot).groupBy(*rows.columns).count()
    )


def _sample_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample key hashes, each with a ``weight`` equal to the inverse sampling fraction."""
    fraction = max(
        SAMPLE_BYTES / max(estimate_size_in_bytes(rows), SAMPLE_BYTES),
        MIN_SAMPLE_FRACTION,
    )
    # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
    sample_df = rows.select(*keys).sample(fraction=fraction, seed=0)
    return sample_df.select(
        F.xxhash64(*keys).alias("_key"), F.lit(1 / fraction).alias("weight")
    )


def _estimate_row_count(weight_col: str) -> Column:
    """Estimate a key's row count from its sample weights.

    Any key may be sampled once by chance, so its first occurrence counts as a single row.
    """
    return F.expr(f"1 + zeroifnull(sum({weight_col}) - max({weight_col}))")


def _select_top_hot_keys(
    sample_df: DataFrame, left_count_expr: Column, right_count_expr: Column
) -> list[HotKey]:
    """Select the keys with the most estimated matches and allocate salt buckets to each."""
    key_counts = sample_df.groupBy("_key").agg(
        left_count_expr.alias("left"), right_count_expr.alias("right")
    )
    match_count = F.col("left") * F.col("right")
    top_keys = (
        key_counts.filter(match_count > ROWS_PER_SALT)
        .orderBy(match_count.desc())
        .take(MAX_HOT_KEYS)
    )

    num_partitions = int(
        sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_matches = sum(
        left_count * right_count for _, left_count, right_count in top_keys
    )
    matches_per_salt = max(
        ROWS_PER_SALT, total_matches / (SALTS_PER_PARTITION * num_partitions)
    )
    hot_keys = []
    for key_hash, left_count, right_count in top_keys:
        # Equal bucket sizes on both sides minimize row replication. If one side is too small for
        # that, it stays in a single bucket and the other side's buckets grow.
        bucket_size = matches_per_salt / min(
            left_count, right_count, math.sqrt(matches_per_salt)
        )
        hot_keys.append(
            HotKey(
                key_hash,
                math.ceil(left_count / bucket_size),
                math.ceil(right_count / bucket_size),
            )
        )
    return hot_keys
