"""Numeric helpers for missing values, flags, ratios, rounding and parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"[+-]?\d+(?:\.\d+)?"
WHOLE_DECIMAL = r"([+-]?\d+)(?:\.0+)?"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, so missing values have one representation."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_columns}
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, treating a zero denominator as 1."""
    return numerator / F.when(denominator == 0, 1).otherwise(denominator)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even as NumPy does: scale the double, round to an integer, and scale back.

    ``bround`` uses the decimal representation instead, so it differs for values such as 1.015.
    """
    return F.rint(value * 10**decimals) / 10**decimals


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double, allowing surrounding spaces; null if invalid."""
    return F.when(text.rlike(rf"^ *{PLAIN_DECIMAL} *\z"), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse an integer string as a bigint, allowing a zero fractional part; null if invalid."""
    digits = F.regexp_extract(text, rf"^ *{WHOLE_DECIMAL} *\z", 1)
    return digits.try_cast("bigint")


def sql_double(value: float) -> str:
    """Format a value as an exact SQL double, since a bare ``0.6`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"
