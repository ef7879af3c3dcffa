"""DuckDB reference queries for :mod:`returnrisk.plans.labeling`."""

from returnrisk.plans.inputs_sql import LABELED_CTES, status_to_label_sql, number
from returnrisk.schemas import LABELED_ORDERS as LABELED_SCHEMA
from returnrisk.schemas import TEXT

LABELED_ORDERS = f"WITH {LABELED_CTES} SELECT * FROM labeled"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in LABELED_SCHEMA
    if field.dataType == TEXT
)

LABELED_ORDERS_FROM_CSV = (
    f"WITH {LABELED_CTES} SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM labeled"
)

LABEL_COUNTS = f"""
WITH {LABELED_CTES}
SELECT count(*) AS total, count(*) FILTER (is_rto = 1) AS returned,
       count(*) FILTER (is_rto = 0) AS delivered, count(*) FILTER (is_rto IS NULL) AS unlabeled,
       avg(is_rto) * 100 AS returned_pct, avg(if(is_rto = 0, 1, 0)) * 100 AS delivered_pct
FROM paired WHERE order_status IS NOT NULL"""

CURRENT_STATUS = f"""
WITH reports AS (
    SELECT * REPLACE (
        {number("gst_amount")} AS gst_amount, {number("list_price")} AS list_price,
        {number("shipping_charges_total")} AS shipping_charges_total, {number("price")} AS price
    )
    FROM shipments WHERE sub_order_num IS NOT NULL
)
SELECT *, {status_to_label_sql("order_status")} AS is_rto
FROM reports
QUALIFY row_number() OVER (
    PARTITION BY sub_order_num
    ORDER BY loaded_at DESC, order_status DESC, order_date DESC, state DESC, pin DESC,
             gst_amount DESC, list_price DESC, shipping_charges_total DESC, price DESC
) = 1"""
