"""Tests for block-based random forest parity with MLlib and concurrent fits on shared data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier

from returnrisk.config import Settings
from returnrisk.modeling import classifiers
from returnrisk.modeling.classifiers import TrainingSet, load_classifier
from returnrisk.schemas import MATRIX_FEATURES
from tests.helpers import patch_to_crash
from tests.test_boosting import probabilities


@pytest.fixture(scope="module")
def matrix(spark):
    """Return synthetic orders with constant, binary, integer and continuous features."""
    rng = np.random.default_rng(11)
    values = rng.normal(size=(9000, len(MATRIX_FEATURES)))
    values[:, 0], values[:, 1], values[:, 2] = 3, values[:, 1] > 0, values[:, 2].round()
    risk = values[:, 1] + values[:, 2] - values[:, -1] + rng.logistic(size=9000)
    orders_pdf = pd.DataFrame(values, columns=list(MATRIX_FEATURES))
    orders_pdf = orders_pdf.assign(
        sub_order_no=orders_pdf.index.astype(str), is_rto=(risk > 1.5).astype("int32")
    )
    return spark.createDataFrame(orders_pdf).cache()


@pytest.fixture(scope="module")
def rows(matrix):
    return TrainingSet.of(matrix, Settings().models, Settings())


def make_forest_spec(**params):
    spec = Settings().model("random_forest")
    return replace(spec, params=spec.params | params)


def fit_forest_in_blocks(training_set, spec):
    with pytest.MonkeyPatch.context() as patch, patch_to_crash(
        RandomForestClassifier, "fit"
    ):
        patch.setattr(classifiers, "FOREST_IN_BLOCKS_ROWS", 1000)
        patch.setattr(classifiers, "LARGE_BOOSTED_ROWS", 1000)
        return training_set.fit(spec)


def test_block_forest_matches_mllib_without_sampling(spark, rows, matrix, tmp_path):
    deterministic_params = {"bootstrap": False, "featureSubsetStrategy": "all"}
    spec = make_forest_spec(
        numTrees=2, maxDepth=6, minInstancesPerNode=150, **deterministic_params
    )
    expected = rows.fit(spec)
    actual = fit_forest_in_blocks(rows, spec)
    assert actual.model.totalNumNodes == expected.model.totalNumNodes
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-9)
    actual.save(spark, str(tmp_path))
    reloaded = load_classifier(spark, str(tmp_path))
    assert np.allclose(
        probabilities(reloaded, matrix), probabilities(expected, matrix), 0, 1e-9
    )


def test_block_forest_bootstraps_rows_and_samples_features_like_mllib(rows, matrix):
    spec = make_forest_spec(maxDepth=4)
    expected = rows.fit(spec)
    actual = fit_forest_in_blocks(rows, spec)
    assert (
        np.corrcoef(probabilities(actual, matrix), probabilities(expected, matrix))[
            0, 1
        ]
        > 0.98
    )
    roots = [tree._java_obj.rootNode() for tree in actual.model.trees]
    bootstrap_sizes = [root.impurityStats().rawCount() for root in roots]
    assert len(bootstrap_sizes) == 100
    assert np.mean(bootstrap_sizes) == pytest.approx(9000, abs=40)
    assert np.std(bootstrap_sizes) == pytest.approx(9000**0.5, rel=0.25)
    assert (
        len({root.split().featureIndex() for root in roots if root.numDescendants()})
        > 10
    )


@pytest.mark.parametrize(
    ("rows_per_core", "expected"), [(950_000, [5]), (10_000_000, [1] * 5)]
)
def test_models_train_concurrently_when_blocks_fit_in_memory(
    spark, monkeypatch, rows_per_core, expected
):
    batch_sizes = []
    rows_per_class = rows_per_core * spark.sparkContext.defaultParallelism // 2
    monkeypatch.setattr(
        classifiers,
        "run_together",
        lambda _, batch: batch_sizes.append(len(batch)) or [],
    )
    training_set = TrainingSet(
        spark.range(1), {0: rows_per_class, 1: rows_per_class}, 42, 1
    )
    classifiers.run_fits(
        [(training_set, spec) for spec in Settings().models], TrainingSet.fit
    )
    assert batch_sizes == expected
