"""DuckDB reference queries for :mod:`returnrisk.plans.courier`."""

from returnrisk.plans.inputs_sql import (
    DERIVED_CTES,
    clean_state_sql,
    parse_date_sql,
    pad_pin_sql,
)

_PARCEL_CTES = rf"""
parcels AS (
    SELECT *, {pad_pin_sql("receiver_pincode")} AS pin, {clean_state_sql("receiver_state")} AS state_clean,
           {parse_date_sql("receive_date")} - {parse_date_sql("sender_date")} AS days,
           regexp_matches(receiver_address, '\b\d+\b')::INT AS has_building,
           regexp_matches(receiver_address, '\b\d{{6}}\b')::INT AS has_pincode,
           regexp_matches(lower(receiver_address), 'road|rd|street|lane')::INT AS has_road,
           regexp_matches(lower(receiver_address), 'sector|colony|nagar')::INT AS has_area,
           regexp_matches(lower(receiver_address), 'near|opposite|beside')::INT AS has_landmark,
           if(receiver_address IS NULL, NULL, names_city::INT) AS has_city,
           (0.25 * (has_building + has_pincode) + 0.15 * (has_road + has_area)
               + 0.10 * (has_landmark + has_city))::DOUBLE AS completeness,
           length(receiver_address)::INT AS address_length
    FROM (
        SELECT *, EXISTS (
            FROM postal_districts WHERE contains(lower(receiver_address), lower(city))
        ) AS names_city
        FROM consignments
    )
),
by_state AS (
    SELECT state_clean, count(*) AS total_shipments, avg(failed::INT) AS failure_rate,
           avg(days) AS avg_delivery_days
    FROM parcels WHERE state_clean IS NOT NULL GROUP BY state_clean
),
by_pin AS (
    SELECT pin, count(*) AS total_shipments, count(*) FILTER (failed) AS failed_shipments,
           avg(failed::INT) AS failure_rate, avg(days) AS avg_delivery_days,
           1 - failure_rate AS success_rate, avg(completeness) AS avg_address_quality,
           avg(has_building) AS avg_has_building, avg(has_pincode) AS avg_has_pincode,
           avg(has_landmark) AS avg_has_landmark, avg(address_length) AS avg_address_length
    FROM parcels WHERE pin IS NOT NULL GROUP BY pin HAVING count(*) >= 3
)"""

ADDRESS_COMPLETENESS = f"""
WITH {_PARCEL_CTES}
SELECT consignment_no, COLUMNS('^has_'), completeness, address_length FROM parcels"""

FAILURES_BY_SCORE = f"""
WITH {_PARCEL_CTES}
SELECT coalesce(round(completeness * 100), -1)::INT AS score_points, count(*) AS total_shipments,
       count(*) FILTER (failed) AS failed_shipments, avg(failed::INT) AS failure_rate
FROM parcels GROUP BY ALL"""

STATE_ROLLUP = f"WITH {_PARCEL_CTES} SELECT * FROM by_state"

PIN_ROLLUP = f"WITH {_PARCEL_CTES} SELECT * FROM by_pin"

ENRICHED_ORDERS = f"""
WITH {DERIVED_CTES}, {_PARCEL_CTES}
SELECT sub_order_no, is_rto, pin, state_clean,
       by_pin.total_shipments AS courier_pin_shipments,
       by_pin.failure_rate AS courier_pin_failure_rate,
       by_pin.avg_delivery_days AS courier_pin_days,
       by_pin.avg_address_quality AS courier_address_quality,
       by_state.total_shipments AS courier_state_shipments,
       by_state.failure_rate AS courier_state_failure_rate,
       by_state.avg_delivery_days AS courier_state_days
FROM derived LEFT JOIN by_pin USING (pin) LEFT JOIN by_state USING (state_clean)"""
