"""Data profiling: row counts, class balance, nulls, distinct counts and numeric distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.counting import (
    MULTIPLICITY_COLUMN,
    count_class,
    count_rows,
    count_non_null,
    mean,
    count_orders_and_returns,
)
from returnrisk.functions.numbers import round_half_even
from returnrisk.operators.ordering import rank_top
from returnrisk.operators.quantiles import (
    QUARTILES,
    column_name_at_index,
    melt,
    compute_quantiles,
    value_counts,
)
from returnrisk.operators.sketches import estimate_quantiles
from returnrisk.operators.staging import checkpoint
from returnrisk.schemas import LABEL, ORDER_KEY

PRICE_COLUMNS = ("list_price", "final_price", "shipping_charges_total")
BOXPLOT_COLUMNS = ("final_price", "shipping_charges_total")

# Distance from the quartiles to the box plot's outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def build_overview(orders: DataFrame) -> DataFrame:
    """Summarize row count, class balance, duplicate keys, and distinct states and PIN codes."""
    counts = orders.agg(
        count_rows(orders).alias("labeled_rows"),
        count_class(orders, 0).alias("delivered"),
        count_class(orders, 1).alias("returned"),
        F.count_distinct(ORDER_KEY).alias("distinct_keys"),
        F.count_distinct("delivery_state").alias("distinct_states"),
        F.count_distinct("pin").alias("distinct_pins"),
    )
    return counts.select(
        "labeled_rows",
        "delivered",
        "returned",
        (F.try_divide("delivered", "labeled_rows") * 100).alias("delivered_pct"),
        (F.try_divide("returned", "labeled_rows") * 100).alias("returned_pct"),
        F.try_divide("delivered", "returned").alias("imbalance_ratio"),
        (F.col("labeled_rows") - F.col("distinct_keys")).alias("duplicate_keys"),
        "distinct_states",
        "distinct_pins",
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find sub-orders with multiple labeled rows, and flag those with conflicting labels."""
    counts = orders.groupBy(ORDER_KEY).agg(*count_orders_and_returns(orders))
    has_label_conflict = F.col("returns").between(1, F.col("orders") - 1)
    return counts.filter(F.col("orders") > 1).withColumn(
        "labels_disagree", has_label_conflict
    )


def gaps(df: DataFrame) -> DataFrame:
    """Return null counts and percentages for columns with nulls, ranked by highest percentage."""
    column_names = [name for name in df.columns if name != MULTIPLICITY_COLUMN]
    non_null_counts = [
        F.struct(
            F.lit(name).alias("column_name"), count_non_null(df, name).alias("filled")
        )
        for name in column_names
    ]
    counts = df.agg(
        count_rows(df).alias("total"), F.array(*non_null_counts).alias("columns")
    )
    null_count = F.col("total") - F.col("filled")
    profile = (
        counts.select("total", F.inline("columns"))
        .filter(null_count > 0)
        .select(
            "column_name",
            null_count.alias("missing_rows"),
            round_half_even(null_count / F.col("total") * 100, 2).alias("missing_pct"),
        )
    )
    ranked = rank_top(
        profile, [F.desc("missing_pct"), "column_name"], len(column_names)
    )
    return ranked.select(*profile.columns, "rank")


def compute_means_by_outcome(
    orders: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Compute each column's mean for delivered and for returned orders. Skip missing columns."""
    means = [
        F.struct(
            F.lit(name).alias("measure"),
            mean(orders, F.when(F.col(LABEL) == 0, F.col(name))).alias(
                "delivered_mean"
            ),
            mean(orders, F.when(F.col(LABEL) == 1, F.col(name))).alias("returned_mean"),
        )
        for name in columns
        if name in orders.columns
    ]
    return orders.agg(F.array(*means).alias("means")).select(F.inline("means"))


def compute_boxplot_stats(
    orders: DataFrame, columns: Sequence[str] = BOXPLOT_COLUMNS
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each column and outcome."""
    group_keys = ["measure", LABEL]
    counts = checkpoint(
        value_counts(orders, columns, [LABEL]).filter(F.col("value").isNotNull())
    )
    # Safe to broadcast: there are two rows per column, regardless of the number of orders.
    quartiles = F.broadcast(compute_quantiles(counts, group_keys, QUARTILES))
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        counts.join(quartiles, group_keys)
        .groupBy(*group_keys, "value_count", *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(is_inlier, F.col("value"))).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("outliers"),
        )
    )


def estimate_quartiles(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate each column's quartiles for delivered, returned and all orders in one pass."""
    unpivoted = melt(orders, columns, [LABEL])
    estimates = estimate_quantiles(
        unpivoted, "value", ["place"], [*QUARTILES.values()], also_by=LABEL
    )
    outcome = F.when(F.col(LABEL) == 0, "delivered").when(F.col(LABEL) == 1, "returned")
    return estimates.select(
        column_name_at_index(columns).alias("feature"),
        outcome.otherwise("all").alias("outcome"),
        "value_count",
        *(
            F.get("quantiles", index).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
    )
