"""Historical return rate and order volume by PIN, state and product.

A history is a table of counts per ``dimension`` and ``group_value``. It is aggregated and joined
back to avoid skew: a window over the key would put all orders for a popular product in one task.
Such a window is used only for the low-frequency keys of a large daily history.
All functions expect orders with a zero-padded PIN and a normalized state.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.counting import (
    MULTIPLICITY_COLUMN,
    row_multiplicity,
    count_orders_and_returns,
)
from returnrisk.functions.numbers import flag
from returnrisk.functions.randomness import uniform_int
from returnrisk.operators.joins import (
    IS_HOT,
    Lookup,
    groups_are_broadcastable,
    mark_hot_keys,
)
from returnrisk.operators.staging import stage
from returnrisk.schemas import BIGINT, LABEL, ORDER_KEY, TEXT, schema

GROUP_COLUMNS = ("dimension", "group_value")
HISTORY_SCHEMA = schema(dimension=TEXT, group_value=TEXT, orders=BIGINT, returns=BIGINT)

# Dimension and group value of the grand total across all orders.
OVERALL, EVERY_ORDER = "overall", "all"


@dataclass(frozen=True)
class Dimension:
    """A grouping dimension for history features, and its key column."""

    name: str
    key: str

    @property
    def rate(self) -> str:
        return f"{self.name}_rto_rate"

    @property
    def count(self) -> str:
        return f"{self.name}_order_count"


PIN = Dimension("pin", "pin")
STATE = Dimension("state", "state_clean")
PRODUCT = Dimension("product", "product_name")
DIMENSIONS = (PIN, STATE, PRODUCT)
HISTORY_FEATURES = tuple(name for dim in DIMENSIONS for name in (dim.rate, dim.count))


def aggregate_history(
    orders: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count orders and returns per non-null group and overall, in a single pass and shuffle."""
    keys = [F.col(dim.key).alias(dim.name) for dim in dimensions]
    keyed = orders.select(
        LABEL, row_multiplicity(orders), *by, *keys, F.lit(EVERY_ORDER).alias(OVERALL)
    )
    unpivoted = keyed.unpivot([LABEL, MULTIPLICITY_COLUMN, *by], None, *GROUP_COLUMNS)
    grouped = unpivoted.filter(F.col("group_value").isNotNull()).groupBy(
        *GROUP_COLUMNS, *by
    )
    return grouped.agg(*count_orders_and_returns(unpivoted))


def add_up(histories: DataFrame) -> DataFrame:
    """Sum the counts from multiple histories into one row per group."""
    return histories.groupBy(*GROUP_COLUMNS).agg(
        *(F.sum(c).alias(c) for c in ("orders", "returns"))
    )


def with_rto_rate(history: DataFrame) -> DataFrame:
    """Add ``rto_rate``, the ratio of returns to orders."""
    return history.withColumn("rto_rate", F.try_divide("returns", "orders"))


def with_history(
    orders: DataFrame,
    history: Lookup,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each dimension's return rate and order count. Unmatched keys get null for both."""
    joined = orders
    for dim in dimensions:
        dim_lookup = history.part(partial(_select_dimension_rates, dim, by))
        joined = dim_lookup.join_to(joined, [dim.key, *by], key_source=orders)
    return joined


def with_history_or_defaults(orders: DataFrame, history: Lookup) -> DataFrame:
    """Join history from other orders. Null or unseen keys get a count of 0 and the overall rate."""
    overall_rows = with_rto_rate(
        history.table.filter(F.col("dimension") == OVERALL)
    ).collect()
    overall_rate = F.lit(overall_rows[0]["rto_rate"] if overall_rows else None).cast(
        "double"
    )
    return _fill_unseen_keys(
        with_history(orders, history).withColumn("_overall", overall_rate)
    )


def with_out_of_fold_history(orders: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Assign each sub-order a ``fold`` and add history features computed from the other folds."""
    orders = orders.withColumn(
        "fold", uniform_int(num_folds, seed, "fold", ORDER_KEY).cast("int")
    )
    group_window = Window.partitionBy(*GROUP_COLUMNS)
    out_of_fold_counts = aggregate_history(orders, by=["fold"]).withColumns(
        {
            name: F.sum(name).over(group_window) - F.col(name)
            for name in ("orders", "returns")
        }
    )
    return _join_history_by(orders, Lookup.of(out_of_fold_counts), "fold")


def with_prior_history(
    orders: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add point-in-time history features computed from strictly earlier order dates.

    Orders with a null date have no history and do not contribute to any. ``orders`` is scanned
    several times, so it should be materialized.
    """
    # Convert dates to integers: a broadcast keyed by a date allocates a full memory page.
    result = orders = orders.withColumn("order_date", F.unix_date("order_date"))
    size_checks = [
        groups_are_broadcastable(orders, [dim.key, "order_date"], numbers=2)
        for dim in dimensions
    ]
    broadcast_dims = list(compress(dimensions, orders.agg(*size_checks).first()))
    for dim in dimensions:
        if dim not in broadcast_dims:
            result = _join_large_history(
                result if result is orders else stage(result), dim
            )
    if broadcast_dims:
        result = _join_history_by(
            result, _prior_counts(orders, broadcast_dims), "order_date", broadcast_dims
        )
    return result.withColumn("order_date", F.date_from_unix_date("order_date"))


def _join_large_history(orders: DataFrame, dim: Dimension) -> DataFrame:
    """Add prior history to materialized orders when it is too large to broadcast.

    A low-frequency key has about as many daily aggregates as orders, so its running totals use a
    window with one shuffle. Only hot keys, which would cause skew, are aggregated daily and joined.
    """
    flagged_df = mark_hot_keys(orders, dim.key)
    key, is_hot = F.col(dim.key), F.col(IS_HOT)
    # Orders whose key is set to null still count towards the overall rate.
    history = _prior_counts(flagged_df.withColumn(dim.key, F.when(is_hot, key)), [dim])
    hot_df = with_history(flagged_df.filter(is_hot), history, [dim], by=["order_date"])

    date_window = Window.partitionBy(dim.key).orderBy("order_date")
    prior_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    weight = F.when(
        key.isNotNull() & F.col("order_date").isNotNull(), row_multiplicity(orders)
    )
    order_count = F.sum(weight).over(prior_window)
    return_count = F.sum(weight * flag(F.col(LABEL) == 1)).over(prior_window)
    cold_df = flagged_df.filter(~is_hot).withColumns(
        {dim.rate: F.try_divide(return_count, order_count), dim.count: order_count}
    )

    overall_lookup = history.part(partial(_overall_rates, "order_date"))
    joined = overall_lookup.join_to(
        hot_df.unionByName(cold_df), ["order_date"], key_source=orders
    )
    return _fill_unseen_keys(joined, [dim]).drop(IS_HOT)


def _prior_counts(orders: DataFrame, dimensions: Sequence[Dimension]) -> Lookup:
    """Compute each group's cumulative counts before each order date, omitting its first date."""
    daily = aggregate_history(orders, dimensions, ["order_date"]).filter(
        F.col("order_date").isNotNull()
    )
    # Each window partition has one row per day, regardless of order volume.
    date_window = Window.partitionBy(*GROUP_COLUMNS).orderBy("order_date")
    prior_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = daily.withColumns(
        {c: F.sum(c).over(prior_window) for c in ("orders", "returns")}
    )
    return Lookup.of(cumulative.filter(F.col("orders").isNotNull()))


def _select_dimension_rates(
    dim: Dimension, by: Sequence[str], history: DataFrame
) -> DataFrame:
    rates = with_rto_rate(history.filter(F.col("dimension") == dim.name))
    selected = rates.select("group_value", *by, "rto_rate", "orders")
    return selected.toDF(dim.key, *by, dim.rate, dim.count)


def _overall_rates(column: str, history: DataFrame) -> DataFrame:
    rates = with_rto_rate(history.filter(F.col("dimension") == OVERALL))
    return rates.select(column, F.col("rto_rate").alias("_overall"))


def _join_history_by(
    orders: DataFrame,
    history: Lookup,
    column: str,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Join history with ``column`` as an extra join key.

    Unseen keys fall back to the overall rate for the same value of ``column``.
    """
    joined = with_history(orders, history, dimensions, by=[column])
    overall_lookup = history.part(partial(_overall_rates, column))
    return _fill_unseen_keys(
        overall_lookup.join_to(joined, [column], key_source=orders), dimensions
    )


def _fill_unseen_keys(
    orders: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    rates = {dim.rate: F.coalesce(dim.rate, "_overall") for dim in dimensions}
    counts = {dim.count: F.coalesce(dim.count, F.lit(0)) for dim in dimensions}
    return orders.withColumns(rates | counts).drop("_overall")
