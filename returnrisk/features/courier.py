"""Courier metrics by location: volume, failures, delivery time and address quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.dates import parse_date
from returnrisk.functions.places import clean_state, pad_pin
from returnrisk.operators.joins import Lookup

MIN_PIN_SHIPMENTS = 3

# Aggregated metrics to join to orders, mapped to their output column names.
PIN_METRICS = {
    "total_shipments": "courier_pin_shipments",
    "failure_rate": "courier_pin_failure_rate",
    "avg_delivery_days": "courier_pin_days",
    "avg_address_quality": "courier_address_quality",
}
STATE_METRICS = {
    "total_shipments": "courier_state_shipments",
    "failure_rate": "courier_state_failure_rate",
    "avg_delivery_days": "courier_state_days",
}


def aggregate_by_state(consignments: DataFrame) -> DataFrame:
    """Compute shipment count, failure rate and mean delivery days per normalized receiver state."""
    valid_df = consignments.filter(F.col("receiver_state").isNotNull())
    return valid_df.groupBy(
        clean_state(F.col("receiver_state")).alias("state_clean")
    ).agg(F.count("*").alias("total_shipments"), _failure_rate(), _avg_delivery_days())


def aggregate_by_pin(
    scored_df: DataFrame, min_shipments: int = MIN_PIN_SHIPMENTS
) -> DataFrame:
    """Aggregate failures, delivery days and address quality per PIN meeting ``min_shipments``.

    ``scored_df`` contains consignments with their address completeness columns.
    """
    valid_df = scored_df.filter(F.col("receiver_pincode").isNotNull())
    pin_stats = valid_df.groupBy(pad_pin(F.col("receiver_pincode")).alias("pin")).agg(
        *_failure_counts(),
        _failure_rate(),
        _avg_delivery_days(),
        (1 - _failure_rate()).alias("success_rate"),
        F.avg("completeness").alias("avg_address_quality"),
        *(
            F.avg(name).alias(f"avg_{name}")
            for name in (
                "has_building",
                "has_pincode",
                "has_landmark",
                "address_length",
            )
        ),
    )
    return pin_stats.filter(F.col("total_shipments") >= min_shipments)


def count_failures_by_score(scored_df: DataFrame) -> DataFrame:
    """Count shipments and failures per address score, using -1 for a missing address."""
    points = F.coalesce("score_points", F.lit(-1)).alias("score_points")
    return scored_df.groupBy(points).agg(*_failure_counts(), _failure_rate())


def with_courier_metrics(
    orders: DataFrame, pin_stats: DataFrame, state_stats: DataFrame
) -> DataFrame:
    """Join courier metrics on ``pin`` and ``state_clean``; unmatched locations get nulls."""
    joined = orders
    rollups = (
        ("pin", pin_stats, PIN_METRICS),
        ("state_clean", state_stats, STATE_METRICS),
    )
    for join_key, rollup, renames in rollups:
        lookup = Lookup.of(
            rollup.select(join_key, *renames).withColumnsRenamed(renames)
        )
        joined = lookup.join_to(joined, [join_key], key_source=orders)
    return joined.select(
        *orders.columns, *PIN_METRICS.values(), *STATE_METRICS.values()
    )


def _failure_counts() -> list[Column]:
    return [
        F.count("*").alias("total_shipments"),
        F.count_if("failed").alias("failed_shipments"),
    ]


def _failure_rate() -> Column:
    """Compute the failure rate, excluding in-transit shipments, which have no outcome yet."""
    return F.avg(F.col("failed").cast("int")).alias("failure_rate")


def _avg_delivery_days() -> Column:
    days = F.datediff(
        parse_date(F.col("receive_date")), parse_date(F.col("sender_date"))
    )
    return F.avg(days).alias("avg_delivery_days")
