"""Return rates of labeled orders by state, product and weekday."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.counting import count_orders_and_returns
from returnrisk.functions.dates import day_name, parse_date
from returnrisk.functions.numbers import round_half_even
from returnrisk.operators.ordering import rank_all, rank_top


def count_returns(orders: DataFrame, key: str) -> DataFrame:
    """Count ``orders`` and ``returns`` per non-null value of ``key``, without normalizing it."""
    return (
        orders.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*count_orders_and_returns(orders))
    )


def compute_rates_by(orders: DataFrame, key: str) -> DataFrame:
    """Add ``rto_pct``, rounded to two decimal places, to the result of :func:`count_returns`."""
    return_pct = F.col("returns") / F.col("orders") * 100
    return count_returns(orders, key).withColumn(
        "rto_pct", round_half_even(return_pct, 2)
    )


def rate_sort_order(key: str) -> list[Column]:
    """Return the sort order for rate reports: rounded rate descending, then ``key`` ascending."""
    return [F.desc("rto_pct"), F.asc(key)]


def rank_states(orders: DataFrame) -> DataFrame:
    """Rank all delivery states by return rate."""
    return rank_all(
        compute_rates_by(orders, "delivery_state"), rate_sort_order("delivery_state")
    )


def get_riskiest_products(
    orders: DataFrame, limit: int, min_orders: int = 1
) -> DataFrame:
    """Return the top products by return rate among those with at least ``min_orders`` orders."""
    eligible_products = compute_rates_by(orders, "product_name").filter(
        F.col("orders") >= min_orders
    )
    return rank_top(eligible_products, rate_sort_order("product_name"), limit)


def compute_rates_by_weekday(orders: DataFrame) -> DataFrame:
    """Compute order count and unrounded rate by weekday, parsing each distinct date string once."""
    daily_counts = count_returns(orders, "order_date").withColumn(
        "day_of_week", F.weekday(parse_date(F.col("order_date")))
    )
    order_count = F.sum("orders")
    return (
        daily_counts.filter(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week", day_name(F.col("day_of_week")).alias("day_name"))
        .agg(
            order_count.alias("orders"),
            (F.sum("returns") / order_count).alias("rto_rate"),
        )
    )
