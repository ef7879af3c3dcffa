"""DuckDB SQL for the results of :mod:`returnrisk.plans.scoring`."""

from returnrisk.plans.features_sql import KNOWN_HISTORY_CTES, PRIOR_HISTORY_CTES
from returnrisk.schemas import (
    CATEGORY_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    INTEGER_INPUTS,
)

_IN_RANGE = """
    CASE WHEN field = 'day_of_week' THEN amount BETWEEN 0 AND 6
         WHEN field = 'day_of_month' THEN amount BETWEEN 1 AND 31
         WHEN field = 'month' THEN amount BETWEEN 1 AND 12
         WHEN field = 'discount_pct' THEN amount BETWEEN 0 AND 100
         WHEN field = 'quantity' THEN amount >= 1
         WHEN regexp_matches(field, '^is_|^has_|_rto_rate$|_score$') THEN amount BETWEEN 0 AND 1
         ELSE amount >= 0 OR category IS NOT NULL END"""

_REQUEST_FIELD_CTES = rf"""
bodies AS (
    SELECT *, coalesce(json_type(document), 'INVALID') AS shape
    FROM (
        SELECT DISTINCT request_id, received_at, if(json_valid(body), body, NULL) AS document
        FROM score_requests
    )
),
items AS (
    SELECT request_id, received_at, unnest(elements) AS item,
           (generate_subscripts(elements, 1) - 1)::INT AS item_index
    FROM (
        SELECT *, if(shape = 'ARRAY', json_extract(document, '$[*]'), [document::JSON]) AS elements
        FROM bodies WHERE shape IN ('ARRAY', 'OBJECT')
    )
),
sent AS (
    SELECT * EXCLUDE (value), coalesce(json_type(value), 'NULL') AS kind, value ->> '$' AS text
    FROM (
        SELECT request_id, item_index, received_at, unnest({list(MODEL_INPUTS)}) AS field,
               unnest(json_extract(item, {[f"$.{name}" for name in MODEL_INPUTS]})) AS value
        FROM items
    )
),
numbers AS (
    SELECT *, CASE WHEN field IN {CATEGORY_INPUTS} THEN NULL
                   WHEN kind = 'BOOLEAN' THEN if(text = 'true', 1, 0)
                   WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR regexp_full_match(text, '[+-]?\d+(\.\d+)?') THEN try_cast(text AS DOUBLE)
              END AS number
    FROM sent
),
request_fields AS (
    SELECT *, if(field IN {INTEGER_INPUTS} AND (number % 1 != 0 OR abs(number) >= 2 ** 63),
                 NULL, number) AS amount,
           if(field IN {CATEGORY_INPUTS} AND kind = 'VARCHAR', text, NULL) AS category
    FROM numbers
)"""


def _predictions_sql(fields: str, keys: str, is_valid: str = _IN_RANGE) -> str:
    """Build SQL to score long-format orders: one row per field, with ``amount`` or ``category``."""
    return f"""
    SELECT {keys}, if(error IS NULL, 1 / (1 + exp(-z)), NULL) AS rto_probability,
           (rto_probability > 0.5)::INT AS predicted_rto,
           CASE WHEN rto_probability >= 0.6 THEN 'High' WHEN rto_probability >= 0.3 THEN 'Medium'
                WHEN rto_probability >= 0 THEN 'Low' END AS risk_level,
           2 * abs(rto_probability - 0.5) AS confidence, error
    FROM (
        SELECT {keys},
               CASE WHEN NOT bool_and(coalesce({is_valid}, false)) THEN 'invalid'
                    WHEN NOT bool_and(list_contains(categories, category)) THEN 'unknown_category'
               END AS error,
               sum(coefficient * (coalesce(amount, list_position(categories, category) - 1)
                                  - mean_value) / scale_value)
                   + (SELECT coefficient FROM deployed_model WHERE feature = 'intercept') AS z
        FROM {fields} JOIN deployed_model ON feature = field
        GROUP BY {keys}
    )"""


def _order_predictions_sql(orders: str, passthrough_columns: str) -> str:
    fields = f"""(
        SELECT line, {passthrough_columns}, unnest({list(MODEL_INPUTS)}) AS field,
               unnest([{", ".join(NUMERIC_INPUTS)}]::DOUBLE[]) AS amount,
               unnest([{"NULL, " * len(NUMERIC_INPUTS)} price_category, state_clean]) AS category
        FROM (SELECT *, row_number() OVER () AS line FROM {orders})
    )"""
    is_valid = f"if(field = 'discount_amount', amount IS NOT NULL, {_IN_RANGE})"
    return _predictions_sql(fields, f"line, {passthrough_columns}", is_valid)


REQUEST_PREDICTION_CTES = f"""{_REQUEST_FIELD_CTES},
answers AS (
    {_predictions_sql("request_fields", "request_id, item_index, received_at")}
    UNION ALL BY NAME
    SELECT request_id, -1 AS item_index, received_at, 'malformed' AS error
    FROM bodies WHERE shape NOT IN ('ARRAY', 'OBJECT')
)"""

_TYPED_FIELDS = ", ".join(
    f"(max({'category' if name in CATEGORY_INPUTS else 'amount'}) FILTER (field = '{name}'))"
    f"{'::BIGINT' if name in INTEGER_INPUTS else ''} AS {name}"
    for name in MODEL_INPUTS
)

REQUESTED_ORDERS = f"""
WITH {_REQUEST_FIELD_CTES}
SELECT request_id, item_index, {_TYPED_FIELDS}
FROM request_fields GROUP BY request_id, item_index"""

FIELD_ERRORS = f"""
WITH {_REQUEST_FIELD_CTES}
SELECT request_id, item_index, field,
       CASE WHEN kind = 'NULL' THEN 'missing'
            WHEN amount IS NULL AND category IS NULL THEN 'wrong_type'
            WHEN NOT {_IN_RANGE} THEN 'out_of_range' END AS problem
FROM request_fields WHERE problem IS NOT NULL"""

PREDICTIONS = (
    f"WITH {REQUEST_PREDICTION_CTES} SELECT * EXCLUDE (received_at) FROM answers"
)

NEW_ORDER_SCORES = f"""
WITH {KNOWN_HISTORY_CTES}
SELECT * EXCLUDE (line) FROM ({_order_predictions_sql("with_known_history", "sub_order_no")})"""

RISK_BAND_OUTCOMES = f"""
WITH {PRIOR_HISTORY_CTES}
SELECT date_trunc('month', order_date)::DATE AS order_month,
       coalesce(risk_level, 'Unscored') AS risk_level, count(*) AS orders,
       sum(is_rto)::BIGINT AS returns, avg(is_rto) AS rto_rate,
       avg(rto_probability) AS mean_probability,
       sum((predicted_rto = is_rto)::INT)::BIGINT AS correct
FROM ({_order_predictions_sql("with_prior_history", "order_date, is_rto")})
WHERE order_date IS NOT NULL
GROUP BY 1, 2"""
