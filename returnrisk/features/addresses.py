"""Completeness scoring for free-text delivery addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.text import contains_any

# Keywords that indicate an address component, matched anywhere in the address.
ROAD_WORDS = ("road", "rd", "street", "lane")
AREA_WORDS = ("sector", "colony", "nagar")
LANDMARK_WORDS = ("near", "opposite", "beside")

# Points for each component, out of 100.
COMPONENT_POINTS = {
    "has_building": 25,
    "has_pincode": 25,
    "has_road": 15,
    "has_area": 15,
    "has_landmark": 10,
    "has_city": 10,
}


def get_city_names(postal_districts: DataFrame) -> list[str]:
    """Collect distinct lowercase cities from the PIN directory (one row per three-digit prefix)."""
    cities = postal_districts.select(F.lower("city")).dropna().distinct()
    return [row[0] for row in cities.collect()]


def with_address_completeness(
    df: DataFrame, column: str, cities: Sequence[str]
) -> DataFrame:
    """Add the component flags, ``score_points``, ``completeness`` and ``address_length``.

    ``cities`` must be lowercase. All added columns are null for a null address.
    """
    address = F.col(column)
    address_lower = F.col("_lowered")
    component_checks = {
        "has_building": address.rlike(r"\d(?<!\w\d)\d*+(?!\w)"),
        "has_pincode": address.rlike(r"\d(?<!\w\d)\d{5}(?!\w)"),
        "has_road": contains_any(address_lower, ROAD_WORDS),
        "has_area": contains_any(address_lower, AREA_WORDS),
        "has_landmark": contains_any(address_lower, LANDMARK_WORDS),
        "has_city": contains_any(address_lower, cities),
    }
    flagged_df = df.withColumn("_lowered", F.lower(address)).withColumns(
        {name: condition.cast("int") for name, condition in component_checks.items()}
    )
    points = sum(F.col(name) * weight for name, weight in COMPONENT_POINTS.items())
    return flagged_df.drop("_lowered").withColumns(
        {
            "score_points": points,
            "completeness": points / 100,
            "address_length": F.length(address),
        }
    )
