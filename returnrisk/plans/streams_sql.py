"""DuckDB SQL for the final results of :mod:`returnrisk.plans.streams`."""

from returnrisk.plans.ingestion_sql import FILE_COUNT_CTES
from returnrisk.plans.inputs_sql import status_to_label_sql, pad_pin_sql
from returnrisk.plans.scoring_sql import REQUEST_PREDICTION_CTES

TIMESTAMPED_PREDICTIONS = f"WITH {REQUEST_PREDICTION_CTES} SELECT * FROM answers"

HOURLY_OUTCOMES = f"""
WITH {REQUEST_PREDICTION_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, coalesce(risk_level, error) AS outcome,
       count(*) AS answers, avg(rto_probability) AS mean_probability
FROM answers GROUP BY ALL"""

DISTINCT_FILE_TOTALS = f"""
WITH {FILE_COUNT_CTES}
SELECT feed, count(*) AS files_loaded, sum(rows_loaded)::BIGINT AS table_rows,
       sum(rows_rejected)::BIGINT AS rows_rejected
FROM (SELECT DISTINCT feed, file_name, content, rows_loaded, rows_rejected FROM files)
WHERE content IS NOT NULL
GROUP BY feed"""

PAIRS_WITHIN_WINDOW = f"""
SELECT sub_order_no, product_name, order_status, pin, state AS delivery_state,
       {status_to_label_sql("order_status")} AS is_rto, greatest(o.loaded_at, s.loaded_at) AS labeled_at
FROM order_lines o JOIN shipments s ON sub_order_no = sub_order_num
WHERE is_rto IS NOT NULL AND labeled_at <= least(o.loaded_at, s.loaded_at) + INTERVAL 90 DAY"""

PIN_HISTORY = f"""
SELECT pin, count(*) AS pin_order_count, sum(is_rto)::BIGINT AS returns,
       avg(is_rto) AS pin_rto_rate, max(loaded_at) AS last_loaded_at
FROM (
    SELECT {pad_pin_sql("pin")} AS pin, {status_to_label_sql("order_status")} AS is_rto, s.loaded_at
    FROM order_lines JOIN shipments s ON sub_order_no = sub_order_num
)
WHERE pin IS NOT NULL AND is_rto IS NOT NULL
GROUP BY pin"""
