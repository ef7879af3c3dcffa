"""Exact distributed quantiles for data of any size.

Spark's ``median`` and ``percentile`` collect a group's distinct values in one task. This module
counts the values first, then computes cumulative counts across range partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.counting import (
    MULTIPLICITY_COLUMN,
    row_multiplicity,
    count_rows,
)
from returnrisk.operators.ordering import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``place`` (the column index) and ``value``.

    Columns are identified by index until aggregation because integers hash faster than strings.
    """
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return df.selectExpr(*id_cols, f"posexplode(array({values_sql})) AS (place, value)")


def column_name_at_index(columns: Sequence[str]) -> Column:
    """Map the ``place`` index from :func:`melt` back to its column name."""
    return F.get(F.lit(list(columns)), "place")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) per numeric column (``measure``) and ``value``, including nulls."""
    unpivoted_df = melt(
        df.withColumn(MULTIPLICITY_COLUMN, row_multiplicity(df)),
        columns,
        [*by, MULTIPLICITY_COLUMN],
    )
    counts = unpivoted_df.groupBy(*by, "place", "value").agg(
        count_rows(unpivoted_df).alias("n")
    )
    return counts.select(
        column_name_at_index(columns).alias("measure"), *by, "value", "n"
    )


def compute_quantiles(
    counts: DataFrame, by: Sequence[str], quantile_levels: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and each named quantile per group from :func:`value_counts` output.

    Quantiles linearly interpolate the sorted values at the zero-based position
    ``(count - 1) * level``. All-null groups are omitted.
    """
    cumulative_df = add_running_totals(
        counts.filter(F.col("value").isNotNull()), by, ["value"], ["n"]
    )
    quantile_exprs = []
    for name, level in quantile_levels.items():
        position = (F.col("n_total") - 1) * level
        lower = F.min(F.when(F.col("n_so_far") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("n_so_far") > F.ceil(position), F.col("value")))
        quantile_exprs.append(
            (lower + (upper - lower) * F.max(position - F.floor(position))).alias(name)
        )
    return cumulative_df.groupBy(*by).agg(
        F.sum("n").alias("value_count"), *quantile_exprs
    )


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has non-null values."""
    medians_df = compute_quantiles(
        value_counts(df, columns), ["measure"], {"median": 0.5}
    )
    return {row["measure"]: row["median"] for row in medians_df.collect()}
