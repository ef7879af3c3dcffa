"""Date parsing and helpers for timestamps without a time zone (``timestamp_ntz``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
SATURDAY = DAY_NAMES.index("Sat")

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string with an optional time as a date; return null if invalid.

    The regex check is needed because a cast alone also accepts a bare year or trailing characters.
    """
    return F.when(text.rlike(_ISO_DATE), F.substring(text, 1, 10).try_cast("date"))


def day_name(day_of_week: Column) -> Column:
    """Return the abbreviated weekday name, where Monday = 0."""
    return F.get(F.lit(list(DAY_NAMES)), day_of_week)


def micros_since_epoch(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, independent of the session time zone."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
    return minutes * 60_000_000 + (
        F.extract(F.lit("SECOND"), timestamp) * 1_000_000
    ).cast("bigint")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
