"""Stratified random splits and folds with exact class proportions.

Each class is put into a random order that depends only on the seed and the row values. Splits are
then assigned by row position, so they are deterministic across partitionings and task retries.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.counting import (
    MULTIPLICITY_COLUMN,
    count_class,
    count_rows,
    mean,
)
from returnrisk.functions.randomness import uniform_long, uniform_double
from returnrisk.operators.ordering import POSITION, IndexedRows, number_rows
from returnrisk.schemas import BIGINT, INT, LABEL, ORDER_KEY, TEXT, schema
from returnrisk.sources.tables import create_literal_table

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def count_by_class(rows: DataFrame) -> dict[int, int]:
    """Return the row count for each label present in the data."""
    return dict(rows.groupBy(LABEL).agg(count_rows(rows)).collect())


def shuffle_within_classes(rows: DataFrame, seed: int, stream_name: str) -> IndexedRows:
    """Assign zero-based positions in random order within each class.

    The primary sort key is derived from the sub-order key, so the same orders sort the same way
    regardless of their other columns.
    """
    sort_keys = {
        "_order_draw": uniform_long(seed, stream_name, ORDER_KEY),
        "_row_draw": uniform_long(seed, stream_name, *sorted(rows.columns)),
    }
    indexed = number_rows(rows.withColumns(sort_keys), list(sort_keys), within=LABEL)
    return IndexedRows(indexed.rows.drop(*sort_keys), indexed.sizes)


def allocate_proportionally(count: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``count`` in proportion to class sizes using the largest remainder method."""
    total = max(sum(sizes.values()), 1)
    allocation = {label: count * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(count * sizes[label] % total), label)
    )
    for label in by_remainder[: count - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def fraction_to_count(total: int, fraction: float) -> int:
    """Return ``ceil(total * fraction)``, treating the fraction as an exact decimal."""
    return math.ceil(total * Fraction(str(fraction)))


def mark_systematic_sample(
    shuffled: IndexedRows, sample_sizes: Mapping[int, int]
) -> IndexedRows:
    """Mark the requested number of rows per class as ``taken``, and reindex the rest from 0.

    Rows are sampled at even intervals through the random order. Duplicates of an order are
    adjacent, so taking the first rows instead would put a heavily repeated order all in one split.
    """
    sample_size = _lookup_by_class(sample_sizes)
    class_size = F.greatest(_lookup_by_class(shuffled.sizes), F.lit(1))
    # The product of two row counts can overflow bigint. Decimals hold it, but divide far slower.
    fits_bigint = all(
        n * sample_sizes[label] < 1 << 63 for label, n in shuffled.sizes.items()
    )
    scaled_position = (
        F.col(POSITION).cast("bigint" if fits_bigint else "decimal(19,0)") * sample_size
    )
    marked_df = shuffled.rows.withColumns(
        {
            "taken": scaled_position % class_size + sample_size >= class_size,
            POSITION: F.col(POSITION)
            - F.call_function("div", scaled_position, class_size),
        }
    )
    return IndexedRows(
        marked_df,
        {label: n - sample_sizes[label] for label, n in shuffled.sizes.items()},
    )


def split_stratified(
    rows: DataFrame, fractions: Mapping[str, float], seed: int
) -> DataFrame:
    """Add a ``split`` column stratified by label.

    Each named split gets its fraction of all rows, rounded up. The rest go to the training split.
    """
    remaining = shuffle_within_classes(rows, seed, "split")
    total = sum(remaining.sizes.values())
    split_col = F.lit(None)
    for name, fraction in fractions.items():
        count = min(fraction_to_count(total, fraction), sum(remaining.sizes.values()))
        remaining = mark_systematic_sample(
            remaining, allocate_proportionally(count, remaining.sizes)
        )
        marked_df = remaining.rows.withColumn(
            "split", F.coalesce(split_col, F.when(F.col("taken"), name))
        )
        remaining = IndexedRows(marked_df, remaining.sizes)
        split_col = F.col("split")
    return remaining.rows.select(
        *rows.columns, F.coalesce(split_col, F.lit(TRAIN)).alias("split")
    )


def split_by_order(rows: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add an unstratified random ``split`` per sub-order, so no order is in both train and test."""
    is_test = uniform_double(seed, "holdout", ORDER_KEY) < test_fraction
    return rows.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def assign_stratified_folds(rows: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, both per class and overall."""
    shuffled = shuffle_within_classes(rows, seed, "folds")
    class_offset = F.col(LABEL).cast("bigint") * shuffled.sizes.get(0, 0)
    fold = ((F.col(POSITION) + class_offset) % num_folds).cast("int")
    return shuffled.rows.select(*rows.columns, fold.alias("fold"))


def part(rows: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of one split, without the ``split`` column."""
    return rows.filter(F.col("split") == split_name).drop("split")


def summarize_splits(rows: DataFrame, by: str = "split") -> DataFrame:
    """Compute the row count, class counts and return rate of each split."""
    return rows.groupBy(by).agg(
        count_rows(rows).alias("orders"),
        count_class(rows, 0).alias("delivered"),
        count_class(rows, 1).alias("returned"),
        mean(rows, F.col(LABEL)).alias("rto_rate"),
    )


def summarize_planned_split(rows: DataFrame, test_fraction: float) -> DataFrame:
    """Compute :func:`summarize_splits` for a stratified split from the class counts alone."""
    class_counts = count_by_class(rows)
    test_counts = allocate_proportionally(
        fraction_to_count(sum(class_counts.values()), test_fraction), class_counts
    )
    records = [(TEST, label, test_counts[label]) for label in class_counts]
    records += [
        (TRAIN, label, count - test_counts[label])
        for label, count in class_counts.items()
    ]
    counts_df = create_literal_table(
        rows.sparkSession, records, schema(split=TEXT, is_rto=INT, copies=BIGINT)
    )
    return summarize_splits(counts_df.filter(F.col(MULTIPLICITY_COLUMN) > 0))


def _lookup_by_class(values: Mapping[int, int]) -> Column:
    return (
        F.when(F.col(LABEL) == 1, values.get(1, 0))
        .otherwise(values.get(0, 0))
        .cast("bigint")
    )
