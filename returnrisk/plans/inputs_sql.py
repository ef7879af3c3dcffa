"""DuckDB SQL expressions and CTEs for shared job inputs.

Written from the business rules rather than the Spark code, so that the tests compare two
independent implementations.
"""

from returnrisk.schemas import NUMERIC_INPUTS


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a date from an ISO date or timestamp string."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' "
        f"THEN try_cast({expr}[1:10] AS DATE) END"
    )


def pad_pin_sql(pin: str) -> str:
    """Return SQL that left-pads a pin with zeros to six characters."""
    return f"(repeat('0', greatest(6 - length({pin}), 0)) || {pin})"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    whitespace = r"[\s\v\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def clean_state_sql(state: str) -> str:
    """Return SQL that trims a state name and converts it to title case."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({trim_sql(state)}, '[{cased}]+|[^{cased}]+')"
    title_cased = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
    )
    return f"CASE WHEN {state} IS NOT NULL THEN coalesce({title_cased}, '') END"


def status_to_label_sql(status: str) -> str:
    """Return SQL that maps a shipment status to its label."""
    return (
        f"CASE WHEN lower({status}) IN ('return', 'rto', 'cancelled') THEN 1 "
        f"WHEN lower({status}) IN ('delivered', 'shipped') THEN 0 END"
    )


def number(expr: str) -> str:
    """Return SQL that replaces NaN with null in a double expression.

    The check uses the string form because Parquet min/max statistics exclude NaN, which leads
    DuckDB to treat a numeric NaN predicate as always false.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def join_shipments_sql(order_lines: str, shipments: str) -> str:
    """Return SQL that inner-joins order lines to shipment reports and adds the label."""
    return f"""
    SELECT o.reason_for_credit_entry, o.sub_order_no, o.order_date, o.customer_state,
           o.product_name, o.sku, o.size, o.quantity,
           {number("o.supplier_listed_price")} AS supplier_listed_price,
           {number("o.supplier_discounted_price")} AS supplier_discounted_price,
           s.order_status, s.pin, s.state AS delivery_state,
           {number("s.gst_amount")} AS gst_amount,
           {number("s.list_price")} AS list_price,
           {number("s.shipping_charges_total")} AS shipping_charges_total,
           {number("s.price")} AS final_price,
           s.order_date AS forward_order_date,
           {status_to_label_sql("s.order_status")} AS is_rto
    FROM {order_lines} o JOIN {shipments} s ON o.sub_order_no = s.sub_order_num"""


def row_features_sql(orders: str) -> str:
    """Return SQL that adds all row-level features to the joined orders."""
    return rf"""
    SELECT *,
           (isodow(order_date) - 1)::INT AS day_of_week,
           day(order_date)::INT AS day_of_month,
           month(order_date)::INT AS month,
           if(isodow(order_date) >= 6, 1, 0) AS is_weekend,
           if(day(order_date) <= 5, 1, 0) AS is_month_start,
           if(day(order_date) >= 25, 1, 0) AS is_month_end,
           pin[1:3] AS pin_prefix,
           if(pin[1:3] IN ('110', '400', '500', '560', '600', '700'), 1, 0) AS is_metro,
           {clean_state_sql("delivery_state")} AS state_clean,
           final_price / if(quantity = 0, 1, quantity) AS price_per_unit,
           list_price - final_price AS discount_amount,
           CASE WHEN discount_amount IS NOT NULL THEN
               least(100, greatest(0, discount_amount / if(list_price = 0, 1, list_price) * 100))
           END AS discount_pct,
           shipping_charges_total / if(final_price = 0, 1, final_price) AS shipping_to_price_ratio,
           CASE WHEN final_price > 1000 THEN 'premium' WHEN final_price > 500 THEN 'high'
                WHEN final_price > 200 THEN 'medium' WHEN final_price > 0 THEN 'low'
           END AS price_category,
           if(regexp_full_match(pin, '\d{{6}}'), 1, 0) AS has_valid_pincode,
           if(delivery_state IS NULL, 0, 1) AS has_state,
           (0.6 * has_valid_pincode + 0.4 * has_state)::DOUBLE AS address_quality_score,
           length(product_name)::INT AS product_length
    FROM (
        SELECT * REPLACE ({parse_date_sql("order_date")} AS order_date, {pad_pin_sql("pin")} AS pin)
        FROM {orders}
    )"""


def history_counts_sql(orders: str) -> str:
    """Return SQL that aggregates orders and returns by pin, state, product and overall."""
    return f"""
    SELECT dimension, group_value, count(*) AS orders, sum(is_rto)::BIGINT AS returns,
           avg(is_rto) AS rto_rate
    FROM (
        SELECT is_rto, unnest(['pin', 'state', 'product', 'overall']) AS dimension,
               unnest([pin, state_clean, product_name, 'all']) AS group_value
        FROM {orders}
    )
    WHERE group_value IS NOT NULL
    GROUP BY ALL"""


HISTORY_KEYS = {"pin": "pin", "state": "state_clean", "product": "product_name"}

LABELED_CTES = f"""
paired AS ({join_shipments_sql("order_lines", "shipments")}),
labeled AS (FROM paired WHERE is_rto IS NOT NULL)"""

DERIVED_CTES = f"""{LABELED_CTES},
derived AS ({row_features_sql("labeled")})"""

_IN_SAMPLE_HISTORY_COLUMNS = ", ".join(
    f"if({key} IS NULL, NULL, avg(is_rto) OVER (PARTITION BY {key})) AS {dimension}_rto_rate, "
    f"if({key} IS NULL, NULL, count(*) OVER (PARTITION BY {key})) AS {dimension}_order_count"
    for dimension, key in HISTORY_KEYS.items()
)

FEATURE_CTES = f"""{DERIVED_CTES},
features AS (SELECT *, {_IN_SAMPLE_HISTORY_COLUMNS} FROM derived)"""

FEATURE_VALUE_CTES = f"""{FEATURE_CTES},
feature_values AS (
    SELECT is_rto, unnest({list(NUMERIC_INPUTS)}) AS feature,
           unnest([{", ".join(NUMERIC_INPUTS)}]::DOUBLE[]) AS value
    FROM features
)"""

EXPORT_RECORD_CTES = rf"""
export_lines AS (
    SELECT file_id, feed, unnest(found) AS line, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS found
        FROM csv_files
    )
),
export_fields AS (
    SELECT file_id, feed, line, place,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM export_lines
),
headers AS (
    SELECT file_id, feed,
           [replace(lower({trim_sql("name")}), ' ', '_') FOR name IN fields] AS header
    FROM export_fields WHERE place = 1
),
records AS (
    SELECT file_id, feed, line, header, len(fields) <= len(header) AS is_loaded,
           [if(field IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan'), NULL, field)
            FOR field IN fields] AS fields
    FROM export_fields JOIN headers USING (file_id, feed) WHERE place > 1
)"""


def _text_columns_sql(*names: str) -> str:
    return ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in names
    )


def _decimal_columns_sql(*names: str) -> str:
    def parse_decimal_sql(name: str) -> str:
        predicate = (
            f"found LIKE '{name}%'"
            if name.startswith("supplier")
            else f"found = '{name}'"
        )
        field = (
            f"trim(fields[list_position([{predicate} FOR found IN header], true)], ' ')"
        )
        return rf"try_cast(regexp_extract({field}, '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS {name}"

    return ", ".join(map(parse_decimal_sql, names))


EXPORTED_FEED_CTES = f"""{EXPORT_RECORD_CTES},
exported_orders AS (
    SELECT * REPLACE (try_cast(if(quantity % 1 = 0, quantity, NULL) AS BIGINT) AS quantity)
    FROM (
        SELECT file_id,
               {_text_columns_sql("reason_for_credit_entry", "sub_order_no", "order_date", "customer_state")},
               {_text_columns_sql("product_name", "sku", "size")},
               {_decimal_columns_sql("quantity", "supplier_listed_price", "supplier_discounted_price")}
        FROM records WHERE feed = 'orders' AND is_loaded
    )
),
exported_shipments AS (
    SELECT file_id, {_text_columns_sql("sub_order_num", "order_date", "order_status", "state", "pin")},
           {_decimal_columns_sql("gst_amount", "list_price", "shipping_charges_total", "price")}
    FROM records WHERE feed = 'shipments' AND is_loaded
)"""

NEW_ORDER_CTES = f"""{DERIVED_CTES}, {EXPORTED_FEED_CTES},
histories AS ({history_counts_sql("derived")}),
new_pairs AS ({join_shipments_sql("exported_orders", "exported_shipments")}),
new_orders AS ({row_features_sql("new_pairs")})"""
