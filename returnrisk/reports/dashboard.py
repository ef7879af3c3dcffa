"""Metric tables for the returns dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.counting import count_rows, count_non_null, total
from returnrisk.functions.dates import SATURDAY, day_name
from returnrisk.operators.ordering import rank_all, rank_top
from returnrisk.reports.rates import count_returns, rate_sort_order
from returnrisk.schemas import BIGINT, DOUBLE, INT, LABEL, ORDER_KEY, TEXT, schema

STATE = "delivery_state"
DEFAULT_STATE_COUNT = 5
TOP_STATE_COUNT = 15

SAMPLE_COLUMNS = (
    ORDER_KEY,
    STATE,
    "final_price",
    "is_metro",
    LABEL,
    "pin_rto_rate",
    "state_rto_rate",
)

SUMMARY = schema(
    delivery_state=TEXT,
    day_of_week=INT,
    is_metro=INT,
    is_rto=INT,
    orders=BIGINT,
    priced_orders=BIGINT,
    price_sum=DOUBLE,
)

_OPTION_ORDER = ("first_order", STATE)


def get_filter_options(orders: DataFrame) -> DataFrame:
    """Rank the state filter options by minimum order key, and flag the first few as defaults."""
    options = rank_all(
        _get_first_order_per_state(orders), _OPTION_ORDER, "option_index"
    )
    return options.withColumn(
        "is_default", F.col("option_index") <= DEFAULT_STATE_COUNT
    )


def filter_by_states(orders: DataFrame, states: Sequence[str] | None) -> DataFrame:
    """Filter orders by state. ``None`` uses the defaults; an empty sequence keeps all rows."""
    if states is None:
        defaults = (
            _get_first_order_per_state(orders)
            .orderBy(*_OPTION_ORDER)
            .limit(DEFAULT_STATE_COUNT)
        )
        states = [row[STATE] for row in defaults.collect()]
    return orders.filter(F.col(STATE).isin(*states)) if states else orders


def summarize(features: DataFrame) -> DataFrame:
    """Pre-aggregate additive totals for all panels by state, weekday, metro flag and outcome."""
    return features.groupBy(STATE, "day_of_week", "is_metro", LABEL).agg(
        count_rows(features).alias("orders"),
        count_non_null(features, "final_price").alias("priced_orders"),
        F.coalesce(total(features, F.col("final_price")), F.lit(0.0)).alias(
            "price_sum"
        ),
    )


def build_panels(summary: DataFrame) -> DataFrame:
    """Compute order and return counts, return rate and mean price per item in the five panels."""
    weekday = F.col("day_of_week")
    panel_items = {
        "overall": F.lit("All"),
        "outcome": F.when(F.col(LABEL) == 1, "RTO").otherwise("Delivered"),
        "weekday": day_name(weekday),
        "weekend": F.when(weekday >= SATURDAY, "Weekend").otherwise("Weekday"),
        "metro": F.when(F.col("is_metro") == 1, "Metro").otherwise("Non-Metro"),
    }
    id_columns = [LABEL, "orders", "priced_orders", "price_sum"]
    unpivoted = summary.withColumns(panel_items).unpivot(
        id_columns, list(panel_items), "panel", "item"
    )
    order_count = F.sum("orders")
    return_count = F.sum(F.col("orders") * F.col(LABEL))
    return (
        unpivoted.filter(F.col("item").isNotNull())
        .groupBy("panel", "item")
        .agg(
            order_count.alias("orders"),
            return_count.alias("returns"),
            (return_count / order_count * 100).alias("rto_pct"),
            F.try_divide(F.sum("price_sum"), F.sum("priced_orders")).alias(
                "avg_final_price"
            ),
        )
    )


def build_scorecard(orders: DataFrame) -> DataFrame:
    """Compute each state's order count, return rate (to one decimal place) and rank."""
    return rank_all(_compute_state_rates(orders), rate_sort_order(STATE))


def get_riskiest_states(orders: DataFrame, limit: int = TOP_STATE_COUNT) -> DataFrame:
    """Return the top states by return rate, with the first three in ``top_three`` on every row."""
    top_states = rank_top(_compute_state_rates(orders), rate_sort_order(STATE), limit)
    aggregated = top_states.agg(
        F.sort_array(F.collect_list(F.struct(*top_states.columns))).alias("states")
    )
    top_three = F.array_join(F.slice(F.col("states")[STATE], 1, 3), ", ")
    return aggregated.select(F.inline("states"), top_three.alias("top_three"))


def draw_sample(features: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample orders for display without replacement. Duplicates are treated as separate rows."""
    return features.select(*SAMPLE_COLUMNS).orderBy(F.rand(seed)).limit(size)


def _get_first_order_per_state(orders: DataFrame) -> DataFrame:
    orders_with_state = orders.filter(F.col(STATE).isNotNull())
    return orders_with_state.groupBy(STATE).agg(F.min(ORDER_KEY).alias("first_order"))


def _compute_state_rates(orders: DataFrame) -> DataFrame:
    returns_per_thousand = F.rint(F.col("returns") / F.col("orders") * 1000)
    return count_returns(orders, STATE).withColumn("rto_pct", returns_per_thousand / 10)
