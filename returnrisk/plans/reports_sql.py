"""DuckDB reference queries for :mod:`returnrisk.plans.reports`."""

from returnrisk.plans.inputs_sql import DERIVED_CTES, LABELED_CTES

_RTO_PCT_TWO_DECIMALS = "round_even(returns / orders * 100 * 100, 0) / 100"
_RTO_PCT_ONE_DECIMAL = "round_even(returns / orders * 1000, 0) / 10"


def _ranked_rates_sql(
    key: str, pct_expr: str, source: str = "labeled", min_orders: int = 1
) -> str:
    return f"""
    SELECT *, (row_number() OVER (ORDER BY rto_pct DESC, {key}))::INT AS rank
    FROM (
        SELECT *, {pct_expr} AS rto_pct
        FROM (
            SELECT {key}, count(*) AS orders, sum(is_rto)::BIGINT AS returns
            FROM {source} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= {min_orders}
        )
    )"""


OVERVIEW = f"""
WITH {LABELED_CTES}
SELECT count(*) AS labeled_rows, count(*) FILTER (is_rto = 0) AS delivered,
       count(*) FILTER (is_rto = 1) AS returned, avg(1 - is_rto) * 100 AS delivered_pct,
       avg(is_rto) * 100 AS returned_pct, delivered / nullif(returned, 0) AS imbalance_ratio,
       count(*) - count(DISTINCT sub_order_no) AS duplicate_keys,
       count(DISTINCT delivery_state) AS distinct_states, count(DISTINCT pin) AS distinct_pins,
       (SELECT count(*) FROM consignments) AS consignment_rows
FROM labeled"""

STATE_RATES = (
    f"WITH {LABELED_CTES} {_ranked_rates_sql('delivery_state', _RTO_PCT_TWO_DECIMALS)}"
)

PRODUCT_RATES = f"""
WITH {LABELED_CTES} SELECT * EXCLUDE (rank) FROM ({_ranked_rates_sql("product_name", _RTO_PCT_TWO_DECIMALS)})"""

TOP_PRODUCTS = f"""
WITH {LABELED_CTES}
SELECT rank, * EXCLUDE (rank)
FROM ({_ranked_rates_sql("product_name", _RTO_PCT_TWO_DECIMALS)}) WHERE rank <= 10"""

TOP_SUPPORTED_PRODUCTS = f"""
WITH {LABELED_CTES}
SELECT rank, * EXCLUDE (rank)
FROM ({_ranked_rates_sql("product_name", _RTO_PCT_TWO_DECIMALS, min_orders=2)}) WHERE rank <= 5"""

WEEKDAY_RATES = f"""
WITH {DERIVED_CTES}
SELECT day_of_week, strftime(order_date, '%a') AS day_name, count(*) AS orders,
       avg(is_rto) AS rto_rate
FROM derived WHERE order_date IS NOT NULL GROUP BY ALL"""

_PRICE_CTES = f"""{LABELED_CTES},
prices AS (
    SELECT is_rto, unnest(['list_price', 'final_price', 'shipping_charges_total']) AS measure,
           unnest([list_price, final_price, shipping_charges_total]) AS value
    FROM labeled
)"""

MEAN_PRICES = f"""
WITH {_PRICE_CTES}
SELECT measure, avg(value) FILTER (is_rto = 0) AS delivered_mean,
       avg(value) FILTER (is_rto = 1) AS returned_mean
FROM (SELECT unnest(['list_price', 'final_price', 'shipping_charges_total']) AS measure)
LEFT JOIN prices USING (measure)
GROUP BY measure"""

PRICE_BOXPLOT_STATS = f"""
WITH {_PRICE_CTES},
boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, median(value) OVER box AS median,
           quantile_cont(value, 0.75) OVER box AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM prices WHERE value IS NOT NULL AND measure != 'list_price'
    WINDOW box AS (PARTITION BY measure, is_rto)
)
SELECT measure, is_rto, count(*) AS value_count, q1, median, q3,
       min(value) FILTER (inside) AS lower_whisker, max(value) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY ALL"""

NULL_COUNTS = f"""
WITH {LABELED_CTES},
counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM labeled)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_rows
),
shares AS (
    SELECT *, round_even(missing_rows / total * 100 * 100, 0) / 100 AS missing_pct
    FROM (SELECT *, (SELECT count(*) FROM labeled) AS total FROM counts WHERE missing_rows > 0)
)
SELECT * EXCLUDE (total), (row_number() OVER (ORDER BY missing_pct DESC, column_name))::INT AS rank
FROM shares"""

DUPLICATE_ORDERS = f"""
WITH {LABELED_CTES}
SELECT sub_order_no, count(*) AS orders, sum(is_rto)::BIGINT AS returns,
       min(is_rto) != max(is_rto) AS labels_disagree
FROM labeled GROUP BY sub_order_no HAVING count(*) > 1"""

_STATE_OPTION_CTES = f"""{DERIVED_CTES},
options AS (
    SELECT delivery_state, min(sub_order_no) AS first_order,
           (row_number() OVER (ORDER BY first_order, delivery_state))::INT AS option_index,
           option_index <= 5 AS is_default
    FROM labeled WHERE delivery_state IS NOT NULL GROUP BY delivery_state
),
chosen AS (FROM derived SEMI JOIN (FROM options WHERE is_default) USING (delivery_state))"""

STATE_OPTIONS = f"WITH {_STATE_OPTION_CTES} SELECT * FROM options"

STATE_SCORECARD = f"WITH {_STATE_OPTION_CTES} {_ranked_rates_sql('delivery_state', _RTO_PCT_ONE_DECIMAL, 'chosen')}"

TOP_STATES = f"""
WITH {LABELED_CTES}, ranked AS ({_ranked_rates_sql("delivery_state", _RTO_PCT_ONE_DECIMAL)})
SELECT rank, * EXCLUDE (rank),
       (SELECT string_agg(delivery_state, ', ' ORDER BY rank) FROM ranked WHERE rank <= 3)
           AS top_three
FROM ranked WHERE rank <= 15"""


def _panels_sql(source: str) -> str:
    return f"""
    SELECT panel, item, count(*) AS orders, sum(is_rto)::BIGINT AS returns,
           avg(is_rto) * 100 AS rto_pct, avg(final_price) AS avg_final_price
    FROM (
        SELECT is_rto, final_price,
               unnest(['overall', 'outcome', 'weekday', 'weekend', 'metro']) AS panel,
               unnest(['All', if(is_rto = 1, 'RTO', 'Delivered'), strftime(order_date, '%a'),
                       if(is_weekend = 1, 'Weekend', 'Weekday'),
                       if(is_metro = 1, 'Metro', 'Non-Metro')]) AS item
        FROM {source}
    )
    WHERE item IS NOT NULL GROUP BY ALL"""


DASHBOARD_PANELS = f"WITH {_STATE_OPTION_CTES} {_panels_sql('chosen')}"

ALL_STATE_PANELS = f"WITH {DERIVED_CTES} {_panels_sql('derived')}"

DASHBOARD_SUMMARY = f"""
WITH {DERIVED_CTES}
SELECT delivery_state, day_of_week, is_metro, is_rto, count(*) AS orders,
       count(final_price) AS priced_orders, coalesce(sum(final_price), 0) AS price_sum
FROM derived GROUP BY ALL"""
