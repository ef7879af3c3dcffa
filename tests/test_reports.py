"""Tests for dashboard filters, sampling, and the error bounds of approximate metrics."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from returnrisk.config import Settings
from returnrisk.modeling import metrics
from returnrisk.operators.sketches import estimate_distinct, estimate_quantiles
from returnrisk.plans import evaluation, evaluation_sql, features_sql, reports
from returnrisk.reports.dashboard import SAMPLE_COLUMNS
from returnrisk.schemas import NUMERIC_INPUTS
from tests.helpers import order_line, run_sql, shipment, to_sorted_tuples, write_tables


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_state_filter_applies_to_all_dashboard_tables(spark, small_data, settings):
    filter_settings = replace(
        settings, states=["Korvath", "Ashvaren", "Atlantis"], sample_size=7
    )
    panels_df = reports.refresh_dashboard(spark, small_data, filter_settings)
    tables = {
        path.name: spark.read.json(str(path)).toPandas()
        for path in Path(settings.work_dir, "reports/dashboard").iterdir()
    }
    assert set(tables) >= {
        "panels",
        "scorecard",
        "top_states",
        "price_spread",
        "sample",
    }
    assert set(tables["scorecard"]["delivery_state"]) == {"Korvath", "Ashvaren"}
    assert set(tables["sample"]["delivery_state"]) <= {"Korvath", "Ashvaren"}
    assert len(tables["sample"]) == 7
    overall = panels_df.where("panel = 'overall'").first()
    assert overall["orders"] == tables["scorecard"]["orders"].sum()


def test_state_rates_counts_billions_of_join_matches_from_small_inputs(spark, tmp_path):
    num_copies = 60_000
    data_dir = write_tables(
        tmp_path,
        order_lines=[order_line("hot")] * num_copies + [order_line("other")],
        shipments=[shipment("hot"), shipment("hot", "rto")] * num_copies
        + [shipment("other")],
    )
    rates_df = reports.state_rates(spark, data_dir)
    assert to_sorted_tuples(rates_df, "orders", "returns") == [
        (2 * num_copies**2 + 1, num_copies**2)
    ]


def test_empty_state_filter_includes_all_states(spark, small_data):
    scorecard_df = reports.state_scorecard(spark, small_data, Settings(states=[]))
    columns = ("delivery_state", "orders", "returns")
    assert to_sorted_tuples(scorecard_df, *columns) == to_sorted_tuples(
        reports.state_rates(spark, small_data), *columns
    )


def test_sampled_orders_are_subset_of_feature_table(spark, data):
    feature_table = run_sql(data, features_sql.ORDER_FEATURES).select(SAMPLE_COLUMNS)
    sample = to_sorted_tuples(reports.sample_orders(spark, data))
    assert len(sample) == min(10, feature_table.num_rows)
    assert not Counter(sample) - Counter(
        tuple(row.values()) for row in feature_table.to_pylist()
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    labeled_pdf = run_sql(
        data, "WITH " + features_sql.DERIVED_CTES + " FROM labeled"
    ).to_pandas()
    estimates = reports.approx_distinct_counts(spark, data).collect()
    assert len(estimates) == 4
    for column, non_null_count, estimate in estimates:
        assert non_null_count == labeled_pdf[column].count()
        assert estimate == pytest.approx(labeled_pdf[column].nunique(), rel=0.05)


def test_approx_distinct_count_is_independent_of_duplicates_order_and_partitioning(
    spark,
):
    df = spark.range(0, 300_000, numPartitions=1).selectExpr("string(id) AS key")
    variants = (df, df.orderBy("key").coalesce(1), df.union(df).repartition(7))
    estimates = {
        estimate_distinct(variant_df, ["key"]).first()[-1] for variant_df in variants
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(300_000, rel=0.03)


def test_approx_quartiles_are_within_rank_error_bound(spark, data):
    pdf = run_sql(data, features_sql.ORDER_FEATURES).to_pandas()
    is_returned = pdf["is_rto"] == 1
    orders_by_outcome = {
        "all": pdf,
        "delivered": pdf[~is_returned],
        "returned": pdf[is_returned],
    }
    estimates = reports.approx_feature_quartiles(spark, data).collect()
    assert len(estimates) == (3 * len(NUMERIC_INPUTS) if len(pdf) else 0)
    for feature, outcome, count, *quartiles in estimates:
        values = orders_by_outcome[outcome][feature].dropna()
        assert count == len(values)
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_approx_quantiles_stay_accurate_after_sketch_compaction_and_merge(spark):
    num_rows = 3_000_000
    probabilities = [0.25, 0.5, 0.75]
    df = spark.range(0, num_rows, numPartitions=12).selectExpr("double(id) AS value")
    count, estimates = estimate_quantiles(df, "value", [], probabilities).first()
    assert count == num_rows
    assert np.allclose(
        np.array(estimates) / num_rows, probabilities, rtol=0, atol=0.001
    )


def assert_auc_close(estimated: pd.DataFrame, exact: pd.DataFrame) -> None:
    estimated, exact = (
        pdf.set_index("run_id").sort_index() for pdf in (estimated, exact)
    )
    assert (
        estimated["scored_rows"].to_dict()
        == (exact["returned"] + exact["delivered"]).to_dict()
    )
    assert np.allclose(
        estimated["roc_auc"], exact["roc_auc"], rtol=0, atol=0.0003, equal_nan=True
    )
    assert np.allclose(
        estimated["pr_auc"], exact["pr_auc"], rtol=0, atol=0.007, equal_nan=True
    )


def test_approx_auc_is_within_error_bounds(spark, data):
    exact_pdf = run_sql(data, evaluation_sql.CURVE_AREAS).to_pandas()
    assert_auc_close(evaluation.approx_curve_areas(spark, data).toPandas(), exact_pdf)


def test_approx_auc_is_within_error_bounds_on_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    risk, draws = rng.random((2, 150_000))
    runs = {
        "narrow": (draws < risk, 0.5 + risk * 1e-9),
        "tied": (draws < risk, np.where(risk < 0.7, risk.round(1), risk)),
        "rare returns": (draws < risk**400, risk),
        "rare deliveries": (draws > (1 - risk) ** 400, risk),
    }
    scores_df = spark.createDataFrame(
        pd.concat(
            pd.DataFrame(
                {
                    "run_id": name,
                    "is_rto": labels.astype("int32"),
                    "probability": scores,
                }
            )
            for name, (labels, scores) in runs.items()
        )
    )
    exact_df = metrics.compute_auc_from_counts(
        metrics.count_by_score(scores_df, ["run_id"]), ["run_id"]
    )
    assert_auc_close(
        metrics.estimate_auc(scores_df, ["run_id"]).toPandas(), exact_df.toPandas()
    )


def test_auc_matches_worked_example_with_tied_scores(spark):
    scores_df = spark.createDataFrame(
        [(0.9, 1), (0.9, 0), (0.5, 1), (0.1, 0)], "probability double, is_rto int"
    )
    metrics_row = metrics.evaluate(scores_df, []).first()
    assert (metrics_row["roc_auc"], metrics_row["pr_auc"]) == pytest.approx(
        (0.625, 2 / 3)
    )
    assert [metrics_row[cell] for cell in metrics.CONFUSION] == [1, 1, 1, 1]
