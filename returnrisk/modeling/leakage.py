"""Measure target leakage from an order's own label into its history features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.features.history import DIMENSIONS, GROUP_COLUMNS
from returnrisk.functions.counting import (
    MULTIPLICITY_COLUMN,
    row_multiplicity,
    count_class,
    count_rows,
)
from returnrisk.modeling.metrics import compute_auc_from_counts
from returnrisk.operators.staging import checkpoint
from returnrisk.schemas import LABEL, ORDER_KEY

_RATES = ("in_sample", "left_out")


def audit_leakage(orders: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each dimension's in-sample and leave-one-sub-order-out return rates.

    ``revealed_rows`` counts rows whose in-sample rate equals their label. ``compared_rows`` counts
    rows with other sub-orders in their group; only these rows are used for the AUCs.
    """
    rates = checkpoint(_count_by_rates(orders))
    row_count = F.col("returned") + F.col("delivered")
    sizes = rates.groupBy("dimension").agg(
        F.sum(row_count).alias("keyed_rows"),
        F.sum(F.when(F.col("in_sample").isin(0.0, 1.0), row_count)).alias(
            "revealed_rows"
        ),
        F.sum(F.when(F.col("left_out").isNotNull(), row_count)).alias("compared_rows"),
    )

    comparable_rates = rates.filter(F.col("left_out").isNotNull())
    counts = (
        comparable_rates.unpivot(
            ["dimension", "returned", "delivered"], _RATES, "rate", "probability"
        )
        .groupBy("dimension", "rate", "probability")
        .agg(F.sum("returned").alias("returned"), F.sum("delivered").alias("delivered"))
    )
    aucs = (
        compute_auc_from_counts(counts, ["dimension", "rate"])
        .groupBy("dimension")
        .agg(
            *(
                F.max(F.when(F.col("rate") == rate, F.col("roc_auc"))).alias(
                    f"{rate}_auc"
                )
                for rate in _RATES
            )
        )
    )
    dimension_names = F.explode(F.lit([dim.name for dim in DIMENSIONS])).alias(
        "dimension"
    )
    dimensions = orders.sparkSession.range(1).select(dimension_names)
    return (
        dimensions.join(sizes, "dimension", "left")
        .fillna(0)
        .join(aucs, "dimension", "left")
    )


def _count_by_rates(orders: DataFrame) -> DataFrame:
    """Count returned and delivered rows by group, in-sample rate and leave-one-out rate."""
    keys = [F.col(dim.key).alias(dim.name) for dim in DIMENSIONS]
    keyed_orders = orders.select(ORDER_KEY, LABEL, row_multiplicity(orders), *keys)
    unpivoted = keyed_orders.unpivot(
        [ORDER_KEY, LABEL, MULTIPLICITY_COLUMN], None, *GROUP_COLUMNS
    )
    sub_orders = (
        unpivoted.filter(F.col("group_value").isNotNull())
        .groupBy(*GROUP_COLUMNS, ORDER_KEY)
        .agg(
            count_rows(unpivoted).alias("own_rows"),
            count_class(unpivoted, 1).alias("own_returns"),
        )
    )
    # Sub-orders with equal counts have equal rates. Pre-aggregating them leaves only a few rows in
    # even the largest group, so group totals can safely be computed with a window.
    aggregated = sub_orders.groupBy(*GROUP_COLUMNS, "own_rows", "own_returns").agg(
        F.sum("own_rows").alias("rows"), F.sum("own_returns").alias("returned")
    )
    group_window = Window.partitionBy(*GROUP_COLUMNS)
    total = F.sum("rows").over(group_window)
    returns = F.sum("returned").over(group_window)
    return aggregated.select(
        "dimension",
        "returned",
        (F.col("rows") - F.col("returned")).alias("delivered"),
        (returns / total).alias("in_sample"),
        F.try_divide(returns - F.col("own_returns"), total - F.col("own_rows")).alias(
            "left_out"
        ),
    )
