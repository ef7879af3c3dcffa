"""Tests that history features avoid target leakage and downstream jobs reuse saved features."""

import numpy as np
import pytest

from returnrisk.features.history import DIMENSIONS
from returnrisk.plans import (
    features,
    features_sql,
    inputs,
    labeling,
    reports,
    reports_sql,
)
from returnrisk.schemas import ORDER_FEATURES
from returnrisk.sources import storage
from returnrisk.sources.csv import read_written_csv
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    read_rows,
    run_sql,
    patch_to_crash,
    write_tables,
)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_out_of_fold_history_matches_brute_force(spark, request, data):
    history_pdf = features.out_of_fold_history(
        spark, request.getfixturevalue(data)
    ).toPandas()
    assert history_pdf.groupby("sub_order_no")["fold"].nunique().max() == 1
    for row in history_pdf.to_dict("records"):
        out_of_fold_pdf = history_pdf[history_pdf["fold"] != row["fold"]]
        for dim in DIMENSIONS:
            same_key_labels = out_of_fold_pdf.loc[
                out_of_fold_pdf[dim.key] == row[dim.key], "is_rto"
            ]
            assert row[dim.count] == len(same_key_labels)
            labels = (
                same_key_labels if len(same_key_labels) else out_of_fold_pdf["is_rto"]
            )
            assert row[dim.rate] == pytest.approx(labels.mean())


def test_out_of_fold_history_has_balanced_fold_sizes(spark, medium_data):
    history_pdf = features.out_of_fold_history(spark, medium_data).toPandas()
    fold_fractions = history_pdf.drop_duplicates("sub_order_no")["fold"].value_counts(
        normalize=True
    )
    assert sorted(fold_fractions.index) == list(range(5)) and np.allclose(
        fold_fractions, 0.2, atol=0.03
    )


def test_features_are_built_from_saved_labels_and_exported(spark, small_data, settings):
    labeled_df = labeling.label_orders(spark, small_data, settings)
    with patch_to_crash(inputs, "label"):
        features_df = features.build_order_features(spark, small_data, settings)
    assert_same_rows(features_df, run_sql(small_data, features_sql.ORDER_FEATURES))
    export_path = f"{settings.work_dir}/exports/order_features"
    assert_same_rows(read_written_csv(spark, export_path, ORDER_FEATURES), features_df)

    def read_report(name):
        return spark.read.json(f"{settings.work_dir}/reports/{name}")

    shape = read_report("feature_table").first()
    audit = read_report("label_audit").first()
    assert shape["input_rows"] == shape["output_rows"] == labeled_df.count()
    assert (shape["output_columns"], len(shape["added_columns"])) == (43, 24)
    assert audit.asDict() == labeling.label_audit(spark, small_data).first().asDict()
    assert (
        read_report("top_products").count() == 10
        and read_report("state_rates").count() > 10
    )


def test_jobs_reuse_saved_tables_until_orders_are_relabeled(
    spark, small_data, awkward_data, settings
):
    features.build_order_features(spark, small_data, settings)
    for data_dir in (small_data, awkward_data):
        for job, sql in (
            (features.place_features, features_sql.PLACE_FEATURES),
            (features.prior_history_features, features_sql.PRIOR_HISTORY),
            (features.history_tables, features_sql.HISTORIES),
            (reports.missing_profile, reports_sql.NULL_COUNTS),
            (reports.dashboard_from_summary, reports_sql.ALL_STATE_PANELS),
        ):
            with patch_to_crash(inputs, "label"), patch_to_crash(
                inputs, "label_counted"
            ):
                assert_same_rows(job(spark, data_dir, settings), run_sql(data_dir, sql))
        labeling.label_orders(spark, awkward_data, settings)


def test_incremental_merge_recovers_from_crash_and_is_idempotent(
    spark, small_data, settings, tmp_path
):
    tables = {
        name: read_rows(small_data, name) for name in ("order_lines", "shipments")
    }
    first_batch_files = read_rows(small_data, "csv_files")[::2]
    features.merge_history_tables(
        spark,
        write_tables(tmp_path / "early", csv_files=first_batch_files, **tables),
        settings,
    )
    with patch_to_crash(storage, "write_marker"), pytest.raises(SimulatedCrash):
        features.merge_history_tables(spark, small_data, settings)
    merged = features.merge_history_tables(spark, small_data, settings).toArrow()

    expected = run_sql(small_data, features_sql.MERGED_HISTORIES)
    assert_same_rows(
        merged.drop_columns("new_orders"), expected.drop_columns("new_orders")
    )
    assert_same_rows(features.merge_history_tables(spark, small_data, settings), merged)
