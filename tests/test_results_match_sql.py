"""Tests that every deterministic job returns the same rows as its DuckDB reference query."""

import pytest

from returnrisk.plans import (
    courier,
    courier_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    labeling,
    labeling_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingestion.ingest_manifest: ingestion_sql.MANIFEST,
    ingestion.append_new_files: ingestion_sql.DAILY_GROWTH,
    ingestion.read_order_files: ingestion_sql.EXPORTED_ORDERS,
    ingestion.read_shipment_files: ingestion_sql.EXPORTED_SHIPMENTS,
    ingestion.rejected_export_records: ingestion_sql.REJECTED_RECORDS,
    ingestion.infer_feed_schemas: ingestion_sql.FEED_COLUMNS,
    ingestion.table_info: ingestion_sql.TABLE_COLUMNS,
    ingestion.table_preview: ingestion_sql.FIRST_CONSIGNMENTS,
    ingestion.status_distribution: ingestion_sql.STATUS_COUNTS,
    ingestion.adhoc_sql: ingestion.RETURNS_VS_COURIER_FAILURES,
    ingestion.clean_shipments: ingestion_sql.CLEAN_SHIPMENTS,
    ingestion.clean_consignments: ingestion_sql.CLEAN_CONSIGNMENTS,
    labeling.label_orders: labeling_sql.LABELED_ORDERS,
    labeling.label_audit: labeling_sql.LABEL_COUNTS,
    labeling.csv_round_trip: labeling_sql.LABELED_ORDERS_FROM_CSV,
    labeling.upsert_shipment_status: labeling_sql.CURRENT_STATUS,
    features.build_order_features: features_sql.ORDER_FEATURES,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.place_features: features_sql.PLACE_FEATURES,
    features.price_features: features_sql.PRICE_FEATURES,
    features.address_quality_features: features_sql.ADDRESS_FEATURES,
    features.product_features: features_sql.PRODUCT_FEATURES,
    features.history_tables: features_sql.HISTORIES,
    features.merge_history_tables: features_sql.MERGED_HISTORIES,
    features.prior_history_features: features_sql.PRIOR_HISTORY,
    features.history_leakage_audit: features_sql.HISTORY_LEAKAGE,
    features.featurize_new_orders: features_sql.NEW_ORDER_INPUTS,
    courier.address_completeness: courier_sql.ADDRESS_COMPLETENESS,
    courier.failure_by_address_score: courier_sql.FAILURES_BY_SCORE,
    courier.courier_state_rollup: courier_sql.STATE_ROLLUP,
    courier.courier_pin_rollup: courier_sql.PIN_ROLLUP,
    courier.courier_enriched_orders: courier_sql.ENRICHED_ORDERS,
    reports.explore_labeled_orders: reports_sql.OVERVIEW,
    reports.state_rates: reports_sql.STATE_RATES,
    reports.product_rates: reports_sql.PRODUCT_RATES,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.top_supported_products: reports_sql.TOP_SUPPORTED_PRODUCTS,
    reports.weekday_rates: reports_sql.WEEKDAY_RATES,
    reports.price_by_outcome: reports_sql.MEAN_PRICES,
    reports.price_spread: reports_sql.PRICE_BOXPLOT_STATS,
    reports.missing_profile: reports_sql.NULL_COUNTS,
    reports.duplicate_keys: reports_sql.DUPLICATE_ORDERS,
    reports.refresh_dashboard: reports_sql.DASHBOARD_PANELS,
    reports.dashboard_summary_table: reports_sql.DASHBOARD_SUMMARY,
    reports.dashboard_from_summary: reports_sql.ALL_STATE_PANELS,
    reports.state_options: reports_sql.STATE_OPTIONS,
    reports.state_scorecard: reports_sql.STATE_SCORECARD,
    reports.top_states: reports_sql.TOP_STATES,
    preparation.encode_categories: preparation_sql.CATEGORY_CODES,
    preparation.impute_medians: preparation_sql.MEDIANS,
    preparation.feature_matrix: preparation_sql.FEATURE_MATRIX,
    preparation.standardize_features: preparation_sql.STANDARDIZED_MATRIX,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.split_summary: preparation_sql.SPLIT_SIZES,
    evaluation.classification_metrics: evaluation_sql.DECISION_METRICS,
    evaluation.pr_curve: evaluation_sql.PRECISION_RECALL_POINTS,
    evaluation.curve_areas: evaluation_sql.CURVE_AREAS,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.best_model_confusion: evaluation_sql.BEST_MODEL_CONFUSION_MATRIX,
    evaluation.run_log: evaluation_sql.RUN_LOG,
    evaluation.top_features: evaluation_sql.TOP_FEATURES,
    scoring.score_request_batches: scoring_sql.PREDICTIONS,
    scoring.parse_requests: scoring_sql.REQUESTED_ORDERS,
    scoring.validate_requests: scoring_sql.FIELD_ERRORS,
    scoring.score_new_orders: scoring_sql.NEW_ORDER_SCORES,
    scoring.backtest_risk_bands: scoring_sql.RISK_BAND_OUTCOMES,
    streams.score_request_stream: streams_sql.TIMESTAMPED_PREDICTIONS,
    streams.risk_counts_stream: streams_sql.HOURLY_OUTCOMES,
    streams.ingest_files_stream: streams_sql.DISTINCT_FILE_TOTALS,
    streams.label_orders_stream: streams_sql.PAIRS_WITHIN_WINDOW,
    streams.pin_history_stream: streams_sql.PIN_HISTORY,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
class TestResult:
    def test_matches_sql_on_typical_data(self, spark, medium_data, job):
        assert_same_rows(job(spark, medium_data), run_sql(medium_data, SQL_BY_JOB[job]))

    @pytest.mark.usefixtures("many_partitions")
    def test_matches_sql_on_edge_cases(self, spark, awkward_data, job):
        assert_same_rows(
            job(spark, awkward_data), run_sql(awkward_data, SQL_BY_JOB[job])
        )

    @pytest.mark.usefixtures("every_key_hot")
    def test_matches_sql_when_all_keys_are_hot(self, spark, awkward_data, job):
        assert_same_rows(
            job(spark, awkward_data), run_sql(awkward_data, SQL_BY_JOB[job])
        )

    def test_matches_sql_on_empty_tables(self, spark, empty_data, job):
        assert_same_rows(job(spark, empty_data), run_sql(empty_data, SQL_BY_JOB[job]))
