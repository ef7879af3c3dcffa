"""Order features: calendar, location, price, address and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.features.history import aggregate_history, with_history
from returnrisk.functions.dates import SATURDAY, parse_date
from returnrisk.functions.numbers import clip, safe_divide, flag
from returnrisk.functions.places import (
    clean_state,
    metro_flag,
    pad_pin,
    pin_prefix,
    valid_pin_flag,
)
from returnrisk.operators.joins import Lookup
from returnrisk.schemas import ORDER_FEATURES

# Inclusive day-of-month thresholds for the month-start and month-end flags.
MONTH_START_DAY, MONTH_END_DAY = 5, 25

# Price bands and their inclusive upper bounds.
PRICE_BANDS = (("low", 200), ("medium", 500), ("high", 1000), ("premium", float("inf")))

# Component weights of the address quality score.
VALID_PIN_WEIGHT, STATE_WEIGHT = 0.6, 0.4


def with_calendar(orders: DataFrame) -> DataFrame:
    """Parse ``order_date`` and add date parts and flags. Weekdays start at Monday = 0."""
    parsed_df = orders.withColumn("order_date", parse_date(F.col("order_date")))
    weekday = F.weekday("order_date")
    day = F.dayofmonth("order_date")
    return parsed_df.withColumns(
        {
            "day_of_week": weekday,
            "day_of_month": day,
            "month": F.month("order_date"),
            "is_weekend": flag(weekday >= SATURDAY),
            "is_month_start": flag(day <= MONTH_START_DAY),
            "is_month_end": flag(day >= MONTH_END_DAY),
        }
    )


def with_place(orders: DataFrame) -> DataFrame:
    """Zero-pad ``pin`` and add its prefix, the metro flag and the normalized state."""
    return orders.withColumn("pin", pad_pin(F.col("pin"))).withColumns(
        {
            "pin_prefix": pin_prefix(F.col("pin")),
            "is_metro": metro_flag(F.col("pin")),
            "state_clean": clean_state(F.col("delivery_state")),
        }
    )


def with_prices(orders: DataFrame) -> DataFrame:
    """Add unit price, discount, shipping ratio and price band."""
    price = F.col("final_price")
    list_price = F.col("list_price")
    discount = list_price - price
    return orders.withColumns(
        {
            "price_per_unit": safe_divide(price, F.col("quantity")),
            "discount_amount": discount,
            "discount_pct": clip(safe_divide(discount, list_price) * 100, 0.0, 100.0),
            "shipping_to_price_ratio": safe_divide(
                F.col("shipping_charges_total"), price
            ),
            "price_category": price_band(price),
        }
    )


def price_band(price: Column) -> Column:
    """Return the price band for a positive price, otherwise null."""
    band = F.when(price <= 0, None)
    for name, upper_bound in PRICE_BANDS:
        band = band.when(price <= upper_bound, name)
    return band


def with_address_quality(orders: DataFrame) -> DataFrame:
    """Add PIN and state flags and an address quality score. ``pin`` must already be padded."""
    has_valid_pin = valid_pin_flag(F.col("pin"))
    has_state = flag(F.col("delivery_state").isNotNull())
    return orders.withColumns(
        {
            "has_valid_pincode": has_valid_pin,
            "has_state": has_state,
            "address_quality_score": VALID_PIN_WEIGHT * has_valid_pin
            + STATE_WEIGHT * has_state,
        }
    )


def with_row_features(orders: DataFrame) -> DataFrame:
    """Add all row-level features, i.e. everything except the history features."""
    return (
        orders.transform(with_calendar)
        .transform(with_place)
        .transform(with_prices)
        .transform(with_address_quality)
        .withColumn("product_length", F.length("product_name"))
    )


def order_features(labeled_orders: DataFrame) -> DataFrame:
    """Build the feature table from materialized labeled orders.

    The return rates include each order's own label; this target leakage inflates model metrics.
    See :mod:`returnrisk.features.history` for variants that exclude it.
    """
    df = with_row_features(labeled_orders)
    return with_history(df, Lookup.of(aggregate_history(df))).select(
        *ORDER_FEATURES.names
    )
