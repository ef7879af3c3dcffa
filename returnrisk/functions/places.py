"""Column expressions for postal codes (PINs) and state names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnrisk.functions.numbers import flag
from returnrisk.functions.text import strip, title_case

PIN_LENGTH = 6

# PIN prefixes of the six metro areas.
METRO_PREFIXES = ("110", "400", "500", "560", "600", "700")

_NORMALIZED_NAME_PATTERN = r"^[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def pad_pin(pin: Column) -> Column:
    """Pad with leading zeros. ``lpad`` alone would truncate an overlong PIN to a valid one."""
    return F.when(F.length(pin) < PIN_LENGTH, F.lpad(pin, PIN_LENGTH, "0")).otherwise(
        pin
    )


def pin_prefix(padded_pin: Column) -> Column:
    """Return the three-character prefix that identifies the PIN's district."""
    return F.substring(padded_pin, 1, 3)


def metro_flag(padded_pin: Column, prefixes: Sequence[str] = METRO_PREFIXES) -> Column:
    """Return 1 if the PIN is in a metro area, otherwise 0."""
    return flag(pin_prefix(padded_pin).isin(*prefixes))


def valid_pin_flag(padded_pin: Column) -> Column:
    """Return 1 if the PIN is exactly six ASCII digits, otherwise 0."""
    return flag(padded_pin.rlike(rf"^[0-9]{{{PIN_LENGTH}}}\z"))


def clean_state(state: Column) -> Column:
    """Trim and title-case a state name. Most are already normalized and cost one regex match."""
    return F.when(state.rlike(_NORMALIZED_NAME_PATTERN), state).otherwise(
        title_case(strip(state))
    )
