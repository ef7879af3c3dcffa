"""Side outputs saved by jobs can be read back and are not reused when stale."""

import pytest

from returnrisk.modeling.preparation import CATEGORY_CODES_SCHEMA, Encoder, Scaler
from returnrisk.operators.joins import Lookup
from returnrisk.plans import (
    courier,
    evaluation,
    evaluation_sql,
    inputs,
    labeling,
    labeling_sql,
    preparation,
    reports,
    reports_sql,
)
from returnrisk.sources import storage
from returnrisk.sources.csv import read_written_csv
from tests.helpers import assert_same_rows, run_sql, patch_to_crash, to_sorted_tuples


def report(spark, settings, name):
    return spark.read.json(f"{settings.work_dir}/reports/{name}")


def test_saved_labels_are_reused_only_for_the_same_source_tables(
    spark, small_data, awkward_data, settings
):
    labeling.label_orders(spark, small_data, settings)
    (audit,) = run_sql(small_data, labeling_sql.LABEL_COUNTS).to_pylist()
    assert report(spark, settings, "label_audit").first().asDict() == pytest.approx(
        audit
    )
    with patch_to_crash(inputs, "label_counted"):
        reports.state_rates(spark, small_data, settings)
    recomputed = reports.state_rates(spark, awkward_data, settings)
    assert_same_rows(recomputed, run_sql(awkward_data, reports_sql.STATE_RATES))


def test_run_log_is_idempotent(spark, small_data, settings):
    for _ in range(2):
        log = evaluation.run_log(spark, small_data, settings)
    assert_same_rows(log, run_sql(small_data, evaluation_sql.RUN_LOG))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (courier.courier_state_rollup, "courier_states"),
        (courier.courier_pin_rollup, "courier_pins"),
    ],
)
def test_courier_exports_match_job_result(spark, medium_data, settings, job, name):
    result = job(spark, medium_data, settings)
    exported = read_written_csv(
        spark, f"{settings.work_dir}/exports/{name}", result.schema
    )
    assert_same_rows(exported, result)
    assert result.count() > 10


def test_validation_split_reports_split_sizes(spark, small_data, settings):
    df = preparation.validation_split(spark, small_data, settings)
    sizes = df.groupBy("split").agg({"*": "count", "is_rto": "sum"})
    reported = to_sorted_tuples(
        report(spark, settings, "split_sizes"), "split", "orders", "returned"
    )
    assert reported == to_sorted_tuples(sizes, "split", "count(1)", "sum(is_rto)")


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (preparation.smote_oversample, "oversampling"),
        (preparation.undersample_majority, "undersampling"),
    ],
)
def test_rebalancing_reports_class_counts_before_and_after(
    spark, small_data, settings, job, name
):
    after = job(spark, small_data, settings).groupBy("is_rto").count()
    before = preparation.class_weights(spark, small_data)
    saved = report(spark, settings, name)
    assert to_sorted_tuples(saved, "is_rto", "rows_before") == to_sorted_tuples(
        before, "is_rto", "orders"
    )
    assert to_sorted_tuples(saved, "is_rto", "rows_after") == to_sorted_tuples(after)


def test_saved_category_codes_and_scaler_reproduce_training_features(
    spark, small_data, settings
):
    preparation.encode_categories(spark, small_data, settings)
    standardized = preparation.standardize_features(spark, small_data, settings)
    job_inputs = inputs.JobInputs(spark, small_data, settings)
    medians = dict(
        to_sorted_tuples(
            preparation.impute_medians(spark, small_data), "feature", "median_value"
        )
    )
    encoder = Encoder(
        Lookup.of_stored(
            job_inputs.workspace.load("category_codes", CATEGORY_CODES_SCHEMA)
        ),
        medians,
    )
    scaler = Scaler(
        **storage.read_json(spark, job_inputs.workspace.path("scaler.json"))
    )
    prepared = scaler.apply(encoder.apply(job_inputs.training_features()))
    assert_same_rows(prepared.select(*standardized.columns), standardized)
