"""Models reach the expected optimum or holdout performance and are fully persisted."""

import json
import time
from dataclasses import replace
from pathlib import Path
from threading import Lock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from returnrisk.config import ModelSpec, Settings
from returnrisk.modeling import classifiers
from returnrisk.modeling.classifiers import TrainingSet
from returnrisk.modeling.preparation import Scaler
from returnrisk.plans import (
    preparation,
    preparation_sql,
    reports,
    scoring,
    training,
)
from returnrisk.plans.inputs import JobInputs
from returnrisk.schemas import MATRIX_FEATURES
from returnrisk.scoring.answers import score_orders
from returnrisk.scoring.requests import ORDER_BOUNDS
from tests.helpers import (
    read_rows,
    roc_auc,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

FEATURES = list(MATRIX_FEATURES)

# Small models for save and resume tests, where model quality does not matter.
QUICK_MODELS = (
    ModelSpec("logistic_regression", "logistic", {"maxIter": 20}, balanced=True),
    ModelSpec("random_forest", "forest", {"numTrees": 5, "maxDepth": 4}, balanced=True),
    ModelSpec("gradient_boosting", "boosted", {"maxIter": 3, "maxDepth": 3}),
)


class LogisticObjective:
    """NumPy reference for class-weighted, L2-regularized logistic loss on all standardized rows."""

    def __init__(self, data_dir: str) -> None:
        pdf = run_sql(data_dir, preparation_sql.STANDARDIZED_MATRIX).to_pandas()
        self.keys = pdf["sub_order_no"]
        self.labels = pdf["is_rto"].to_numpy()
        self.rows = np.column_stack([pdf[FEATURES], np.ones(len(pdf))])
        self.weights = len(pdf) / (2 * np.bincount(self.labels)[self.labels])
        self.penalty = np.array([1.0] * len(FEATURES) + [0.0])

    def probabilities(self, coefs: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.rows @ coefs))

    def objective(self, coefs: np.ndarray) -> float:
        z = self.rows @ coefs
        return (
            self.weights @ (np.logaddexp(0, z) - self.labels * z)
            + self.penalty @ coefs**2 / 2
        )

    def solve(self) -> np.ndarray:
        coefs = np.zeros(len(self.penalty))
        for _ in range(40):
            p = self.probabilities(coefs)
            gradient = (
                self.rows.T @ (self.weights * (p - self.labels)) + self.penalty * coefs
            )
            hessian = (self.rows.T * self.weights * p * (1 - p)) @ self.rows
            coefs -= np.linalg.solve(hessian + np.diag(self.penalty), gradient)
        return coefs


def single_feature_auc(data_dir: str, feature: str) -> float:
    table = run_sql(data_dir, preparation_sql.FEATURE_MATRIX)
    return roc_auc(table["is_rto"], table[feature])


def make_monotonic_matrix(spark):
    return spark.range(1000).select(
        F.col("id").cast("string").alias("sub_order_no"),
        *(F.col("id").cast("double").alias(name) for name in FEATURES),
        (F.col("id") < 300).cast("int").alias("is_rto"),
    )


def write_tables_with_statuses(data_dir: str, out_dir: Path, status_fn) -> str:
    shipments = [
        row | {"order_status": status_fn(row)}
        for row in read_rows(data_dir, "shipments")
    ]
    return write_tables(
        out_dir, order_lines=read_rows(data_dir, "order_lines"), shipments=shipments
    )


@pytest.mark.parametrize("data", ["small_data", "medium_data", "awkward_data"])
def test_logistic_fit_converges_to_newton_optimum(spark, request, data):
    data = request.getfixturevalue(data)
    reference = LogisticObjective(data)
    fitted = training.train_logistic(spark, data).toPandas().set_index("term")
    coefs = fitted.loc[[*FEATURES, "intercept"], "coefficient"].to_numpy()
    assert np.allclose(fitted["objective"], reference.objective(coefs), rtol=1e-9)
    assert reference.objective(coefs) <= reference.objective(reference.solve()) * (
        1 + 1e-5
    )


def test_constant_feature_has_zero_importance(spark, small_data, tmp_path):
    lines = [row | {"quantity": 3} for row in read_rows(small_data, "order_lines")]
    data = write_tables(
        tmp_path, order_lines=lines, shipments=read_rows(small_data, "shipments")
    )
    importances = training.feature_importance(
        spark, data, Settings(models=QUICK_MODELS)
    )
    assert (
        to_sorted_tuples(importances.where("feature = 'quantity'"), "importance")
        == [(0.0,)] * 3
    )


def test_constant_feature_scales_to_zero_despite_rounding_error(spark):
    skewed_df = spark.range(0, 100_000, numPartitions=23).where("id % 97 < id / 1100")
    matrix = skewed_df.select(*(F.lit(449.99).alias(name) for name in FEATURES))
    scaler = Scaler.fit(matrix)
    assert set(scaler.deviations.values()) == {1.0}
    assert scaler.apply(matrix).distinct().collect() == [(0.0,) * len(FEATURES)]


def test_training_handles_single_class_and_empty_input(
    spark, small_data, empty_data, tmp_path
):
    single_class_data = write_tables_with_statuses(
        small_data, tmp_path, lambda row: "Delivered"
    )
    for data in (single_class_data, empty_data):
        assert training.train_logistic(spark, data).isEmpty()
        assert training.train_forest(spark, data).where("predicted_rto = 1").isEmpty()
        assert (
            to_sorted_tuples(training.train_and_select_model(spark, data), "roc_auc")
            == [(None,)] * 5
        )


def test_reloaded_bundle_matches_fitted_and_reference_scores(
    spark, small_data, settings
):
    scores = training.model_bundle_reload(spark, small_data, settings).toPandas()
    assert np.allclose(
        scores["fitted_probability"], scores["reloaded_probability"], 0, 1e-12
    )
    reference = LogisticObjective(small_data)
    expected = sorted(
        zip(reference.keys, reference.probabilities(reference.solve()), strict=True)
    )
    actual = scores.sort_values(["sub_order_no", "reloaded_probability"])[
        "reloaded_probability"
    ]
    assert np.allclose(actual, [probability for _, probability in expected], atol=0.005)


def test_cross_validation_is_consistent_with_full_data_fit(spark, medium_data):
    reference = LogisticObjective(medium_data)
    scores = (
        training.cross_validate_model(spark, medium_data).toPandas().set_index("metric")
    )
    folds = scores[[f"fold_{fold}" for fold in range(5)]]
    assert set(scores.index) == {"accuracy", "precision", "recall", "f1", "roc_auc"}
    assert (scores["rows_judged"] == len(reference.labels)).all()
    assert np.allclose(scores["mean_score"], folds.mean(axis=1))
    assert np.allclose(scores["std_score"], folds.std(axis=1, ddof=0))
    assert np.allclose(
        scores["max_score"] - scores["min_score"], np.ptp(folds.to_numpy(), axis=1)
    )
    in_sample_auc = roc_auc(
        reference.labels, reference.probabilities(reference.solve())
    )
    assert scores.loc["roc_auc", "mean_score"] == pytest.approx(in_sample_auc, abs=0.02)


def test_leakage_free_probabilities_ignore_flipped_test_labels(
    spark, medium_data, tmp_path
):
    def train_and_score(data_dir):
        pdf = training.train_without_leakage(spark, data_dir).toPandas()
        return pdf.sort_values(["sub_order_no", "rto_probability"], ignore_index=True)

    before = train_and_score(medium_data)
    test = before[before["split"] == "test"]
    assert before.groupby("sub_order_no")["split"].nunique().max() == 1
    auc = roc_auc(test["is_rto"], test["rto_probability"])
    assert single_feature_auc(medium_data, "state_rto_rate") - 0.01 <= auc
    assert auc < single_feature_auc(medium_data, "pin_rto_rate")

    opposite = {"delivered": "rto", "shipped": "rto"}
    opposite |= dict.fromkeys(("return", "rto", "cancelled"), "delivered")
    test_keys = set(test["sub_order_no"])

    def flip_test_status(row):
        status = row["order_status"]
        return (
            opposite.get((status or "").lower())
            if row["sub_order_num"] in test_keys
            else status
        )

    after = train_and_score(
        write_tables_with_statuses(medium_data, tmp_path, flip_test_status)
    )
    assert after.loc[test.index, "is_rto"].sum() == len(test) - test["is_rto"].sum()
    assert np.allclose(
        before["rto_probability"], after["rto_probability"], rtol=0, atol=1e-9
    )


def test_rebalancing_strategies_change_only_the_training_rows(spark, medium_data):
    pdf = (
        training.compare_rebalancing(spark, medium_data)
        .toPandas()
        .set_index("strategy")
    )
    sizes = pdf[["train_delivered", "train_returned"]].apply(tuple, axis=1).to_dict()
    delivered, returned = sizes["none"]
    assert sizes == {
        "none": (delivered, returned),
        "class_weight": (delivered, returned),
        "undersample": (returned, returned),
        "smote": (delivered, delivered // 2),
    }
    assert (pdf["tp"] + pdf["fn"]).nunique() == pdf["test_rows"].nunique() == 1
    assert pdf.loc["class_weight", "recall"] > pdf.loc["none", "recall"]
    assert (
        pdf["roc_auc"].min() >= single_feature_auc(medium_data, "pin_rto_rate") - 0.05
    )


def test_seeded_forest_is_reproducible_regardless_of_input_order(
    spark, small_data, tmp_path
):
    tables = {
        name: read_rows(small_data, name)[::-1] for name in ("order_lines", "shipments")
    }
    original_scores, reversed_scores = (
        to_sorted_tuples(
            training.train_forest(spark, data, Settings(models=QUICK_MODELS)),
            "rto_probability",
        )
        for data in (small_data, write_tables(tmp_path, **tables))
    )
    assert np.allclose(original_scores, reversed_scores)


def test_forest_is_independent_of_other_fits_and_parallelism(
    spark, medium_data, monkeypatch
):
    fitted = []
    fit = TrainingSet.fit
    settings = Settings(models=QUICK_MODELS)
    monkeypatch.setattr(
        TrainingSet, "fit", lambda *args: fitted.append(fit(*args)) or fitted[-1]
    )
    training.train_forest(spark, medium_data, settings)
    monkeypatch.undo()
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    df = training.feature_importance(spark, medium_data, settings)
    reported = to_sorted_tuples(
        df.where("model_name = 'random_forest'"), "feature_index", "importance"
    )
    assert [value for _, value in reported] == pytest.approx(
        fitted[0].importances(), abs=1e-12
    )


def test_tree_models_train_on_capped_stratified_sample(spark):
    matrix = spark.range(1000).select(
        F.col("id").cast("string").alias("sub_order_no"),
        *(F.col("id").cast("double").alias(name) for name in FEATURES),
        (F.col("id") < 300).cast("int").alias("is_rto"),
    )
    train_set = TrainingSet.of(matrix, QUICK_MODELS, Settings(max_tree_rows=100))
    assert to_sorted_tuples(
        train_set.vectors.where("taken").groupBy("is_rto").count()
    ) == [(0, 70), (1, 30)]
    scored = train_set.fit(QUICK_MODELS[2]).score(matrix).toPandas()
    assert train_set.sizes == {0: 700, 1: 300}
    assert roc_auc(scored["is_rto"], scored["rto_probability"]) > 0.95


def test_forest_disables_node_id_cache_and_lowers_max_memory_for_large_input(
    spark, monkeypatch
):
    train_set = TrainingSet.of(make_monotonic_matrix(spark), QUICK_MODELS, Settings())
    small_model = train_set.fit(QUICK_MODELS[1]).model
    cached_spec = replace(
        QUICK_MODELS[1], params=QUICK_MODELS[1].params | {"cacheNodeIds": True}
    )
    assert not small_model.getCacheNodeIds()
    assert (
        small_model.featureImportances
        == train_set.fit(cached_spec).model.featureImportances
    )

    monkeypatch.setattr("returnrisk.modeling.classifiers.LARGE_FOREST_ROWS", 1000)
    large_forest = train_set.fit(QUICK_MODELS[1])
    assert large_forest.model.getMaxMemoryInMB() < small_model.getMaxMemoryInMB()
    assert (large_forest.model.getNumTrees, large_forest.model.getMaxDepth()) == (5, 4)
    scored = large_forest.score(make_monotonic_matrix(spark)).toPandas()
    assert roc_auc(scored["is_rto"], scored["rto_probability"]) > 0.95


def test_fits_run_concurrently_only_within_memory_budget(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    batches = []

    def record_batch(_, actions):
        batches.append([action() for action in actions])
        return batches[-1]

    def get_batch_sizes(rows_per_core):
        batches.clear()
        train_set = TrainingSet(spark.range(1), {0: rows_per_core * cores}, 42, 1)
        fits = [(train_set, spec) for spec in Settings().models]
        assert classifiers.run_fits(fits, lambda _, spec: spec) == list(
            Settings().models
        )
        return list(map(len, batches))

    monkeypatch.setattr(classifiers, "run_together", record_batch)
    assert get_batch_sizes(10_000) == [5]
    assert get_batch_sizes(950_000) == [1, 1, 2, 1]
    assert get_batch_sizes(10_000_000) == [1] * 5


@pytest.fixture
def room_for_one_fit(monkeypatch):
    """Shrink the cache budget to force sequential fits, and fail if any run concurrently."""
    lock = Lock()

    def fake_fit(*_):
        assert lock.acquire(blocking=False)
        time.sleep(0.1)
        lock.release()
        return classifiers.LinearClassifier([0.0] * len(FEATURES), 0.0)

    monkeypatch.setattr(classifiers, "CACHE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(TrainingSet, "fit", fake_fit)


def test_forest_scoring_works_after_session_uses_observation(spark, small_data):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scored = training.train_forest(spark, small_data, Settings(models=QUICK_MODELS))
    assert 0 < scored.agg(F.avg("rto_probability")).first()[0] < 1


def test_deployed_model_is_retained_without_new_orders(spark, empty_data):
    comparison = scoring.compare_models_on_new_orders(spark, empty_data)
    empty_metrics = (0,) * 6 + (None,) * 6
    assert to_sorted_tuples(comparison) == [
        ("deployed", *empty_metrics, True),
        ("retrained", *empty_metrics, False),
    ]


@pytest.mark.slow
@pytest.mark.parametrize(
    ("job", "return_weight", "tolerance"),
    [
        (training.train_forest, "balanced", 0.05),
        (training.train_boosted, 1.0, 0.02),
        (training.train_boosted_weighted, 1.3, 0.02),
        (training.train_boosted_balanced, "balanced", 0.02),
    ],
    ids=["forest", "boosted", "weighted", "balanced"],
)
def test_tree_models_meet_holdout_auc_baseline_and_are_calibrated(
    spark, medium_data, job, return_weight, tolerance
):
    scored = job(spark, medium_data)
    split = preparation.stratified_split(spark, medium_data)
    assert to_sorted_tuples(scored, *split.columns) == to_sorted_tuples(split)

    pdf = scored.toPandas()
    train, test = (pdf[pdf["split"] == name] for name in ("train", "test"))
    auc = roc_auc(test["is_rto"], test["rto_probability"])
    assert auc >= single_feature_auc(medium_data, "pin_rto_rate") - 0.03
    assert (pdf["predicted_rto"] == (pdf["rto_probability"] > 0.5)).all()

    if return_weight == "balanced":
        return_weight = 1 / train["is_rto"].mean() - 1
    weights = np.where(train["is_rto"] == 1, return_weight, 1.0)
    assert (
        abs(np.average(train["rto_probability"] - train["is_rto"], weights=weights))
        <= tolerance
    )


@pytest.mark.slow
def test_model_selection_evaluates_five_models_on_same_test_set(spark, medium_data):
    results = training.train_and_select_model(spark, medium_data).toPandas()
    split = preparation.stratified_split(spark, medium_data).toPandas()
    sizes = split.value_counts(["split", "is_rto"])
    assert results["declared_order"].tolist() == [1, 2, 3, 4, 5]
    assert (results["train_rows"] == 2 * sizes["train", 0]).all()
    assert (results["tn"] + results["fp"] == sizes["test", 0]).all()
    assert (results["fn"] + results["tp"] == sizes["test", 1]).all()
    assert results.index[results["is_best"]].tolist() == [results["f1_score"].idxmax()]
    assert (
        results["roc_auc"].min()
        >= single_feature_auc(medium_data, "pin_rto_rate") - 0.05
    )


@pytest.mark.slow
def test_pin_rto_rate_is_top_feature_for_every_model(spark, small_data):
    pdf = training.feature_importance(spark, small_data).toPandas()
    assert len(pdf) == 81
    assert set(pdf.loc[pdf["rank"] == 1, "feature"]) == {"pin_rto_rate"}
    tree_importances = pdf[pdf["model_name"] != "logistic_regression"]
    assert tree_importances["importance"].min() >= 0
    assert np.allclose(tree_importances.groupby("model_name")["importance"].sum(), 1)
