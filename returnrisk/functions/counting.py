"""Aggregate expressions weighted by row multiplicity.

If a DataFrame has a ``copies`` column, it is the frequency weight; otherwise each row counts once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.schemas import LABEL

MULTIPLICITY_COLUMN = "copies"


def row_multiplicity(df: DataFrame) -> Column:
    """Return each row's frequency weight: the ``copies`` column if present, otherwise 1."""
    return (
        F.col(MULTIPLICITY_COLUMN)
        if MULTIPLICITY_COLUMN in df.columns
        else F.lit(1).alias(MULTIPLICITY_COLUMN)
    )


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Count all rows, or only those matching ``condition``."""
    weight = (
        row_multiplicity(df)
        if condition is None
        else F.when(condition, row_multiplicity(df))
    )
    return F.coalesce(F.sum(weight), F.lit(0))


def count_non_null(df: DataFrame, column: str) -> Column:
    """Count the rows where ``column`` is not null."""
    return count_rows(df, F.col(column).isNotNull())


def count_class(df: DataFrame, label: int) -> Column:
    """Count the rows with the given class label."""
    return count_rows(df, F.col(LABEL) == label)


def count_orders_and_returns(df: DataFrame) -> list[Column]:
    """Count all rows as ``orders`` and returned orders as ``returns``."""
    return [count_rows(df).alias("orders"), count_class(df, 1).alias("returns")]


def total(df: DataFrame, value: Column) -> Column:
    """Return the weighted sum, or null if all values are null."""
    return F.sum(value * row_multiplicity(df))


def mean(df: DataFrame, value: Column) -> Column:
    """Return the weighted mean, ignoring nulls."""
    return F.try_divide(total(df, value), count_rows(df, value.isNotNull()))


def checksum(*columns: str) -> Column:
    """Compute a checksum of the given columns that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.sum(row_hash.cast("decimal(20,0)"))
