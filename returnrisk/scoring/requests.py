"""Parse JSON requests into typed orders and validate their fields.

Bodies are read as ``VARIANT`` to preserve each value's JSON type. ``from_json`` cannot distinguish
``5`` from ``"5"`` in a string field, and would drop ``2.0`` or ``"2"`` in an integer field.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.numbers import PLAIN_DECIMAL, WHOLE_DECIMAL
from returnrisk.operators.staging import is_small
from returnrisk.schemas import (
    CATEGORY_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    INTEGER_INPUTS,
)

# The ``item_index`` of the placeholder row emitted for a malformed request.
MALFORMED_INDEX = -1

Bounds = Mapping[str, tuple[float | None, float | None]]

# Inclusive lower and upper bounds for each numeric field. ``None`` means unbounded.
REQUEST_BOUNDS: Bounds = {
    **dict.fromkeys(NUMERIC_INPUTS, (0, None)),
    **{name: (0, 1) for name in NUMERIC_INPUTS if name.startswith(("is_", "has_"))},
    **{name: (0, 1) for name in NUMERIC_INPUTS if name.endswith("_rto_rate")},
    "day_of_week": (0, 6),
    "day_of_month": (1, 31),
    "month": (1, 12),
    "quantity": (1, None),
    "discount_pct": (0, 100),
    "address_quality_score": (0, 1),
}

# Allow negative discounts: shipping often pushes real orders above their list price.
ORDER_BOUNDS: Bounds = {**REQUEST_BOUNDS, "discount_amount": (None, None)}

_END_SENTINEL = "end of request body"

# SQL that casts a JSON value ``v`` to each field type, returning null if it is invalid. Numeric
# fields also accept plain decimal strings and booleans.
_AS_INTEGER = rf"""
    CASE schema_of_variant(v)
        WHEN 'BIGINT' THEN try_cast(v AS bigint)
        WHEN 'STRING' THEN try_cast(regexp_extract(string(v), r'^{WHOLE_DECIMAL}\z') AS bigint)
        WHEN 'BOOLEAN' THEN try_cast(v AS bigint)
        WHEN 'DOUBLE' THEN
            if(double(v) % 1 = 0 AND double(v) < power(2, 63), try_cast(v AS bigint), NULL)
        ELSE try_cast(regexp_extract(to_json(v), r'^{WHOLE_DECIMAL}\z') AS bigint)
    END"""
_AS_DOUBLE = rf"""
    if(schema_of_variant(v) != 'STRING' OR string(v) RLIKE r'^{PLAIN_DECIMAL}\z',
       try_cast(v AS double), NULL)"""
_AS_TEXT = "if(schema_of_variant(v) = 'STRING', string(v), NULL)"

_FIELD_TYPES = {
    "_wholes": (INTEGER_INPUTS, _AS_INTEGER),
    "_doubles": (
        [name for name in NUMERIC_INPUTS if name not in INTEGER_INPUTS],
        _AS_DOUBLE,
    ),
    "_texts": (CATEGORY_INPUTS, _AS_TEXT),
}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Partial aggregation drops duplicates before the shuffle."""
    deduped = requests.dropDuplicates(["request_id"])
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    return (
        deduped.repartition(num_partitions, "request_id")
        if is_small(requests)
        else deduped
    )


def explode_orders(requests: DataFrame, keep_empty_lists: bool = False) -> DataFrame:
    """Explode ``body`` into one row per order, with ``item_index`` and ``fields`` columns.

    ``is_list`` distinguishes an array from a single object. A malformed body yields one row with
    index -1, and non-object elements have null fields. An empty array yields no rows, or one row
    with a null index if ``keep_empty_lists`` is set.
    """
    other_cols = [name for name in requests.columns if name != "body"]
    # The JSON parser stops after the first value, so append a sentinel to detect trailing content
    # in the body.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(f',"{_END_SENTINEL}"]'))
    )
    parsed = requests.select(
        *other_cols, wrapped.try_cast("array<variant>").alias("parts")
    )
    is_valid = (F.size("parts") == 2) & (
        F.get("parts", 1).try_cast("string") == _END_SENTINEL
    )
    payloads = parsed.select(
        *other_cols, F.when(is_valid, F.get("parts", 0)).alias("value")
    )

    elements = F.col("value").try_cast("array<variant>")
    arrays = payloads.select(
        *other_cols,
        elements.isNotNull().alias("is_list"),
        F.coalesce(elements, F.array("value")).alias("items"),
    )
    # Always use ``posexplode_outer``: with ``posexplode``, Spark adds a filter that reparses bodies.
    items = arrays.select(
        *other_cols, "is_list", F.posexplode_outer("items").alias("place", "item")
    )
    orders = items.withColumn("fields", F.col("item").try_cast("map<string,variant>"))
    is_order = F.col("is_list") | F.col("fields").isNotNull()
    index = (
        F.when(is_order, F.col("place")).otherwise(MALFORMED_INDEX).alias("item_index")
    )
    if not keep_empty_lists:
        orders = orders.filter(F.col("place").isNotNull())
    return orders.select(*other_cols, "is_list", index, "fields")


def with_typed_fields(orders: DataFrame) -> DataFrame:
    """Add the 27 typed model inputs to exploded orders; missing or mistyped values become null."""
    converted = orders.selectExpr(
        "*",
        *(
            f"transform({_json_values_sql(names)}, v -> {cast_sql}) AS {array_col}"
            for array_col, (names, cast_sql) in _FIELD_TYPES.items()
        ),
    )
    field_exprs = {
        name: f"{array_col}[{index}] AS {name}"
        for array_col, (names, _) in _FIELD_TYPES.items()
        for index, name in enumerate(names)
    }
    return converted.selectExpr(
        *orders.columns, *(field_exprs[name] for name in MODEL_INPUTS)
    )


def within_bounds_sql(name: str, bounds: Bounds) -> str:
    """Build a SQL predicate: true if a typed field is non-null and in range, else false or null."""
    lower, upper = bounds.get(name, (None, None))
    checks = [f"{name} >= {lower}"] if lower is not None else [f"{name} IS NOT NULL"]
    checks += [f"{name} <= {upper}"] if upper is not None else []
    return f"({' AND '.join(checks)})"


def find_field_errors(orders: DataFrame, bounds: Bounds = REQUEST_BOUNDS) -> DataFrame:
    """Return one row per missing, mistyped or out-of-range field in exploded, typed orders."""
    errors_sql = ", ".join(
        f"if({within_bounds_sql(name, bounds)}, NULL, "
        f"struct('{name}' AS field, {name} IS NULL AS empty))"
        for name in MODEL_INPUTS
    )
    invalid_fields = orders.selectExpr(
        "request_id",
        "item_index",
        "fields",
        f"inline(array_compact(array({errors_sql})))",
    )
    error_type = (
        F.when(~F.col("empty"), "out_of_range")
        .when(F.col("fields")[F.col("field")].try_cast("string").isNull(), "missing")
        .otherwise("wrong_type")
    )
    return invalid_fields.select(
        "request_id", "item_index", "field", error_type.alias("problem")
    )


def _json_values_sql(names: Sequence[str]) -> str:
    return "array(" + ", ".join(f"fields['{name}']" for name in names) + ")"
