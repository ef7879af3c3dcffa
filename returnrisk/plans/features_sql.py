"""DuckDB reference queries for :mod:`returnrisk.plans.features`."""

from pyspark.sql.types import StructType

from returnrisk import schemas
from returnrisk.plans.inputs_sql import (
    DERIVED_CTES,
    FEATURE_CTES,
    HISTORY_KEYS,
    NEW_ORDER_CTES,
    history_counts_sql,
)


def _feature_group_sql(source_col: str, feature_schema: StructType) -> str:
    return f"WITH {FEATURE_CTES} SELECT sub_order_no, {source_col}, {', '.join(feature_schema.names)} FROM features"


def _windowed_history_sql(order_by: str, frame: str, condition: str = "true") -> str:
    """Build SQL for the six history columns over a window frame.

    Missing rates fall back to the frame's overall rate.
    """
    label = f"if({condition}, is_rto, NULL)"
    columns = []
    for name, key in HISTORY_KEYS.items():
        per_key_window = f"(if({key} IS NULL, NULL, {label})) OVER (PARTITION BY {key} {order_by} {frame})"
        overall_rate = f"avg({label}) OVER ({order_by} {frame})"
        columns.append(
            f"coalesce(avg{per_key_window}, {overall_rate}) AS {name}_rto_rate"
        )
        columns.append(f"count{per_key_window} AS {name}_order_count")
    return ", ".join(columns)


ORDER_FEATURES = f"WITH {FEATURE_CTES} SELECT {', '.join(schemas.ORDER_FEATURES.names)} FROM features"
CALENDAR_FEATURES = _feature_group_sql("order_date", schemas.CALENDAR_FEATURES)
PLACE_FEATURES = _feature_group_sql("pin", schemas.PLACE_FEATURES)
PRICE_FEATURES = _feature_group_sql("final_price", schemas.PRICE_FEATURES)
ADDRESS_FEATURES = _feature_group_sql("pin", schemas.ADDRESS_FEATURES)
PRODUCT_FEATURES = _feature_group_sql("product_name", schemas.PRODUCT_FEATURES)

HISTORIES = f"WITH {DERIVED_CTES} {history_counts_sql('derived')}"

MERGED_HISTORIES = f"""
WITH {NEW_ORDER_CTES},
together AS (FROM derived UNION ALL FROM new_orders WHERE is_rto IS NOT NULL),
merged AS ({history_counts_sql("together")})
SELECT merged.*, merged.orders - coalesce(histories.orders, 0) AS new_orders
FROM merged LEFT JOIN histories USING (dimension, group_value)"""

_PRIOR_HISTORY_COLUMNS = _windowed_history_sql(
    "ORDER BY order_date NULLS FIRST",
    "GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "order_date IS NOT NULL",
)

PRIOR_HISTORY_CTES = f"""{DERIVED_CTES},
with_prior_history AS (SELECT *, {_PRIOR_HISTORY_COLUMNS} FROM derived)"""

PRIOR_HISTORY = f"""
WITH {PRIOR_HISTORY_CTES}
SELECT sub_order_no, order_date, is_rto, COLUMNS('_rto_rate$|_order_count$')
FROM with_prior_history"""


def _roc_auc_sql(rate_col: str) -> str:
    """Build a SQL expression for ROC AUC using the rank-sum formula."""
    positives = "sum(is_rto) FILTER (compared)"
    negatives = "sum(1 - is_rto) FILTER (compared)"
    rank_sum = f"sum({rate_col}_rank * is_rto) FILTER (compared)"
    return f"({rank_sum} - {positives} * ({positives} + 1) / 2) / nullif({positives} * {negatives}, 0)"


def _mid_rank_sql(rate_col: str) -> str:
    min_rank = f"rank() OVER (PARTITION BY dimension, compared ORDER BY {rate_col})"
    return f"{min_rank} + (count(*) OVER (PARTITION BY dimension, compared, {rate_col}) - 1) / 2"


HISTORY_LEAKAGE = f"""
WITH {DERIVED_CTES},
keyed AS (
    SELECT sub_order_no, is_rto, unnest(['pin', 'state', 'product']) AS dimension,
           unnest([pin, state_clean, product_name]) AS group_value
    FROM derived
),
rated AS (
    SELECT dimension, is_rto, sum(is_rto) OVER whole / count(*) OVER whole AS in_sample,
           (sum(is_rto) OVER whole - sum(is_rto) OVER own)
               / nullif(count(*) OVER whole - count(*) OVER own, 0) AS left_out,
           left_out IS NOT NULL AS compared
    FROM keyed WHERE group_value IS NOT NULL
    WINDOW whole AS (PARTITION BY dimension, group_value),
           own AS (PARTITION BY dimension, group_value, sub_order_no)
),
ranked AS (
    SELECT *, {_mid_rank_sql("in_sample")} AS in_sample_rank, {_mid_rank_sql("left_out")} AS left_out_rank
    FROM rated
)
SELECT dimension, count(is_rto) AS keyed_rows,
       count(*) FILTER (in_sample = is_rto) AS revealed_rows, count(left_out) AS compared_rows,
       {_roc_auc_sql("in_sample")} AS in_sample_auc, {_roc_auc_sql("left_out")} AS left_out_auc
FROM (SELECT unnest(['pin', 'state', 'product']) AS dimension) LEFT JOIN ranked USING (dimension)
GROUP BY dimension"""

_KNOWN_HISTORY_COLUMNS = ", ".join(
    f"coalesce({name}_history.rto_rate, (SELECT avg(is_rto) FROM labeled)) AS {name}_rto_rate, "
    f"coalesce({name}_history.orders, 0) AS {name}_order_count"
    for name in HISTORY_KEYS
)
_HISTORY_JOINS = " ".join(
    f"LEFT JOIN histories {name}_history "
    f"ON {name}_history.dimension = '{name}' AND {name}_history.group_value = {key}"
    for name, key in HISTORY_KEYS.items()
)

KNOWN_HISTORY_CTES = f"""{NEW_ORDER_CTES},
with_known_history AS (SELECT new_orders.*, {_KNOWN_HISTORY_COLUMNS} FROM new_orders {_HISTORY_JOINS})"""

NEW_ORDER_INPUTS = f"""
WITH {KNOWN_HISTORY_CTES}
SELECT sub_order_no, {", ".join(schemas.MODEL_INPUTS)} FROM with_known_history"""
