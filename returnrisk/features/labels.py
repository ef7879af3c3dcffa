"""Join order lines to shipment reports and label orders as returned or delivered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.counting import count_class, count_rows, count_non_null
from returnrisk.functions.numbers import nan_to_null
from returnrisk.operators.joins import counting_join, matching_join
from returnrisk.schemas import (
    INT,
    LABEL,
    LABELED_ORDERS,
    ORDER_FEED,
    ORDER_KEY,
    SHIPMENT_FEED,
    SHIPMENT_KEY,
    TABLES,
    schema,
)

# Shipment statuses that determine the label. Others, such as an exchange, leave it null.
RETURNED_STATUSES = ("return", "rto", "cancelled")
DELIVERED_STATUSES = ("delivered", "shipped")

SHIPMENT_STATUS_SCHEMA = schema(TABLES["shipments"], is_rto=INT)

_SHIPMENT_RENAMES = {
    SHIPMENT_KEY: ORDER_KEY,
    "order_date": "forward_order_date",
    "state": "delivery_state",
    "price": "final_price",
}


def return_label(status: Column) -> Column:
    """Map a status to 1 (returned), 0 (delivered) or null. Ignores case but does not trim."""
    status_lower = F.lower(status)
    return F.when(status_lower.isin(*DELIVERED_STATUSES), 0).when(
        status_lower.isin(*RETURNED_STATUSES), 1
    )


def join_orders_to_shipments(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join order lines to all their reports regardless of status; ``is_rto`` may be null."""
    return _join_shipments(order_lines, _label_shipments(shipments))


def join_orders_with_status(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join order lines to reports with a non-null status; ``is_rto`` is null if it is unmapped."""
    return _join_shipments(
        order_lines,
        _label_shipments(shipments).filter(F.col("order_status").isNotNull()),
    )


def label(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Label order lines by joining them to reports with a returned or delivered status."""
    return _join_shipments(
        order_lines, _label_shipments(shipments).filter(F.col(LABEL).isNotNull())
    )


def label_counted(
    order_lines: DataFrame, shipments: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the key, label and ``columns`` of labeled orders, plus ``copies`` for aggregation."""
    reports = _label_shipments(shipments).filter(F.col(LABEL).isNotNull())
    return _join_shipments_with_counts(order_lines, reports, columns)


def count_labels(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute :func:`summarize_labels` from the source tables without expanding the full join."""
    reports = _label_shipments(shipments).filter(F.col("order_status").isNotNull())
    return summarize_labels(_join_shipments_with_counts(order_lines, reports, []))


def summarize_labels(pairs: DataFrame) -> DataFrame:
    """Return one row of returned, delivered and unlabeled counts for joined rows with a status.

    The denominator is labeled rows for ``returned_pct``, but all rows for ``delivered_pct``.
    """
    total = count_rows(pairs)
    labeled = count_non_null(pairs, LABEL)
    returned = count_class(pairs, 1)
    delivered = count_class(pairs, 0)
    return pairs.agg(
        total.alias("total"),
        returned.alias("returned"),
        delivered.alias("delivered"),
        (total - labeled).alias("unlabeled"),
        (F.try_divide(returned, labeled) * 100).alias("returned_pct"),
        (F.try_divide(delivered, total) * 100).alias("delivered_pct"),
    )


def latest_reports(shipments: DataFrame) -> DataFrame:
    """Return the latest shipment report for each sub-order, with its label.

    Ties within the same hour are broken by status and then by the remaining columns, so the result
    is deterministic regardless of input order or batching.
    """
    sort_columns = ["loaded_at", "order_status"]
    tiebreakers = [
        c for c in SHIPMENT_FEED.names if c not in (SHIPMENT_KEY, *sort_columns)
    ]
    latest_record = F.max(F.struct(*sort_columns, *tiebreakers)).alias("newest")
    reports = nan_to_null(shipments).groupBy(SHIPMENT_KEY).agg(latest_record)
    labeled = reports.select(
        SHIPMENT_KEY,
        "newest.*",
        return_label(F.col("newest.order_status")).alias(LABEL),
    )
    return labeled.select(*SHIPMENT_STATUS_SCHEMA.names)


def _label_shipments(shipments: DataFrame) -> DataFrame:
    columns = [
        F.col(name).alias(_SHIPMENT_RENAMES.get(name, name))
        for name in SHIPMENT_FEED.names
    ]
    return shipments.select(*columns, return_label(F.col("order_status")).alias(LABEL))


def _join_shipments(order_lines: DataFrame, reports: DataFrame) -> DataFrame:
    joined = matching_join(order_lines.select(*ORDER_FEED.names), reports, ORDER_KEY)
    return nan_to_null(joined.select(*LABELED_ORDERS.names))


def _join_shipments_with_counts(
    order_lines: DataFrame, reports: DataFrame, columns: Sequence[str]
) -> DataFrame:
    required_columns = {ORDER_KEY, LABEL, *columns}
    lines = order_lines.select(
        *(name for name in ORDER_FEED.names if name in required_columns)
    )
    reports = reports.select(
        *(name for name in reports.columns if name in required_columns)
    )
    return nan_to_null(counting_join(lines, reports, ORDER_KEY))
