"""DuckDB reference queries for :mod:`returnrisk.plans.preparation`."""

from returnrisk.plans.inputs_sql import FEATURE_VALUE_CTES, FEATURE_CTES, LABELED_CTES
from returnrisk.schemas import CATEGORY_INPUTS, MATRIX_FEATURES, NUMERIC_INPUTS

CATEGORY_CODES = f"""
WITH {FEATURE_CTES}
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
       count(*) AS orders
FROM (
    SELECT unnest(['price_category', 'state_clean']) AS feature,
           unnest([coalesce(price_category, 'nan'), coalesce(state_clean, 'nan')]) AS category
    FROM features
)
GROUP BY feature, category"""

MEDIANS = f"""
WITH {FEATURE_VALUE_CTES}
SELECT feature, median(value) AS median_value, count(is_rto) - count(value) AS missing_rows
FROM (SELECT unnest({list(NUMERIC_INPUTS)}) AS feature) LEFT JOIN feature_values USING (feature)
GROUP BY feature"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, median({name}) OVER (), 0)::DOUBLE AS {name}"
    for name in NUMERIC_INPUTS
)
_ENCODED_COLUMNS = ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1)::DOUBLE AS {name}_encoded"
    for name in CATEGORY_INPUTS
)
_SCALED_COLUMNS = ", ".join(
    f"if(min({name}) OVER () = max({name}) OVER (), 0, "
    f"({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"
    for name in MATRIX_FEATURES
)

FEATURE_MATRIX = f"WITH {FEATURE_CTES} SELECT sub_order_no, {_IMPUTED_COLUMNS}, {_ENCODED_COLUMNS}, is_rto FROM features"

STANDARDIZED_MATRIX = (
    f"SELECT sub_order_no, {_SCALED_COLUMNS}, is_rto FROM ({FEATURE_MATRIX})"
)

CLASS_WEIGHTS = f"""
WITH {LABELED_CTES}
SELECT is_rto, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (2 * count(*)) AS balanced_weight,
       if(is_rto = 1, 1.3, 1)::DOUBLE AS fixed_weight
FROM labeled GROUP BY is_rto"""

SPLIT_SIZES = f"""
WITH {LABELED_CTES},
sizes AS (
    SELECT count(*) AS total, sum(is_rto) AS returns, (total + 4) // 5 AS test_rows,
           (2 * test_rows * returns + total - 1) // (2 * nullif(total, 0)) AS test_returns
    FROM labeled
),
sets AS (
    SELECT unnest(['test', 'train']) AS split, unnest([test_rows, total - test_rows]) AS orders,
           unnest([test_returns, returns - test_returns])::BIGINT AS returned
    FROM sizes
)
SELECT split, orders, orders - returned AS delivered, returned, returned / orders AS rto_rate
FROM sets WHERE orders > 0"""
