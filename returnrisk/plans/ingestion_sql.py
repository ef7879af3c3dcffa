"""DuckDB reference queries for :mod:`returnrisk.plans.ingestion`."""

from returnrisk.plans.inputs_sql import (
    EXPORT_RECORD_CTES,
    EXPORTED_FEED_CTES,
    parse_date_sql,
    number,
    pad_pin_sql,
)

FILE_COUNT_CTES = f"""{EXPORT_RECORD_CTES},
files AS (
    SELECT f.*, coalesce(loaded, 0) AS rows_loaded, coalesce(rejected, 0) AS rows_rejected
    FROM csv_files f LEFT JOIN (
        SELECT file_id, count(*) FILTER (is_loaded) AS loaded,
               count(*) FILTER (NOT is_loaded) AS rejected
        FROM records GROUP BY file_id
    ) USING (file_id)
)"""

MANIFEST = f"""
WITH {FILE_COUNT_CTES}
SELECT file_id, feed, if(content IS NULL, 'missing', 'loaded') AS status, rows_loaded,
       rows_rejected, (sum(rows_loaded) OVER (PARTITION BY feed))::BIGINT AS table_rows
FROM files"""

DAILY_GROWTH = f"""
WITH {FILE_COUNT_CTES},
judged AS (
    SELECT *, content IS NOT NULL AND count(content) OVER (
        PARTITION BY feed, file_name ORDER BY listed_at, file_id) = 1 AS is_new
    FROM files
),
days AS (
    SELECT feed, listed_at::DATE AS load_date, count(*) FILTER (is_new) AS files_loaded,
           count(*) FILTER (NOT is_new) AS files_skipped,
           sum(if(is_new, rows_loaded, 0))::BIGINT AS rows_added
    FROM judged GROUP BY ALL
)
SELECT *, (sum(rows_added) OVER (PARTITION BY feed ORDER BY load_date))::BIGINT AS table_rows
FROM days"""

EXPORTED_ORDERS = f"WITH {EXPORTED_FEED_CTES} SELECT * FROM exported_orders"

EXPORTED_SHIPMENTS = f"WITH {EXPORTED_FEED_CTES} SELECT * FROM exported_shipments"

REJECTED_RECORDS = f"""
WITH {EXPORT_RECORD_CTES} SELECT file_id, feed, line AS text FROM records WHERE NOT is_loaded"""

FEED_COLUMNS = rf"""
WITH {EXPORT_RECORD_CTES},
cells AS (
    SELECT feed, unnest(header) AS column_name, NULL AS value, true AS is_header FROM headers
    UNION ALL
    SELECT feed, unnest(header), trim(unnest(fields), ' '), false FROM records WHERE is_loaded
)
SELECT feed, column_name,
       CASE WHEN count(value) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_header) AS files, count(value) AS filled_values
FROM cells GROUP BY feed, column_name"""

TABLE_COLUMNS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, (row_number() OVER () - 1)::INT AS column_index,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS column_type,
       (count(*) OVER ())::INT AS column_count, (SELECT count(*) FROM {table}) AS row_count
FROM (DESCRIBE {table})""" for table in ("order_lines", "shipments", "consignments"))

FIRST_CONSIGNMENTS = "SELECT * FROM consignments ORDER BY ALL NULLS LAST LIMIT 5"

STATUS_COUNTS = (
    "SELECT order_status, count(*) AS shipment_rows FROM shipments GROUP BY ALL"
)

CLEAN_SHIPMENTS = f"""
WITH typed AS (
    SELECT sub_order_num, {parse_date_sql("order_date")} AS order_date, order_status, state,
           {pad_pin_sql("pin")} AS pin, {number("gst_amount")} AS gst_amount,
           {number("list_price")} AS list_price,
           {number("shipping_charges_total")} AS shipping_charges_total, {number("price")} AS price
    FROM shipments
)
SELECT * REPLACE (coalesce(price, median(price) OVER ()) AS price), price IS NULL AS price_missing
FROM typed WHERE order_date IS NOT NULL AND pin IS NOT NULL"""

CLEAN_CONSIGNMENTS = f"""
SELECT * REPLACE (
    {pad_pin_sql("sender_pincode")} AS sender_pincode,
    {pad_pin_sql("receiver_pincode")} AS receiver_pincode,
    {parse_date_sql("sender_date")} AS sender_date,
    {parse_date_sql("receive_date")} AS receive_date,
    coalesce(payment_mode, 'unknown') AS payment_mode,
    coalesce({number("price")}, median({number("price")}) OVER ()) AS price
)
FROM consignments"""
