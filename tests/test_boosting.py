"""Tests for block-based gradient boosting's compatibility with MLlib's row-based training."""

import gc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier

from returnrisk.config import Settings
from returnrisk.modeling import classifiers
from returnrisk.modeling.classifiers import TrainingSet
from returnrisk.schemas import MATRIX_FEATURES
from tests.helpers import SimulatedCrash, patch_to_crash


@pytest.fixture(scope="module")
def matrix(spark):
    """Return synthetic orders with constant, binary, integer and continuous features."""
    rng = np.random.default_rng(7)
    values = rng.normal(size=(9000, len(MATRIX_FEATURES)))
    values[:, 0], values[:, 1], values[:, 2] = 3, values[:, 1] > 0, values[:, 2].round()
    risk = (
        values[:, 1]
        + values[:, 2] * values[:, 3]
        - values[:, 4]
        + rng.logistic(size=9000)
    )
    orders_pdf = pd.DataFrame(values, columns=list(MATRIX_FEATURES))
    orders_pdf = orders_pdf.assign(
        sub_order_no=orders_pdf.index.astype(str), is_rto=(risk > 1.5).astype("int32")
    )
    return spark.createDataFrame(orders_pdf).cache()


@pytest.fixture(scope="module")
def rows(matrix):
    return TrainingSet.of(matrix, Settings().models, Settings())


def make_quick_spec(name, **params):
    spec = Settings().model(name)
    return replace(spec, params=spec.params | {"maxIter": 4} | params)


def probabilities(classifier, matrix):
    scored_pdf = (
        classifier.score(matrix).select("sub_order_no", "rto_probability").toPandas()
    )
    return scored_pdf.sort_values("sub_order_no")["rto_probability"].to_numpy()


@pytest.mark.parametrize(
    "params", [{"subsamplingRate": 0.5}, {"maxBins": 300}, {"maxDepth": 12}]
)
def test_block_training_falls_back_to_mllib_for_unsupported_params(
    rows, monkeypatch, params
):
    monkeypatch.setattr(classifiers, "LARGE_BOOSTED_ROWS", 1000)
    with patch_to_crash(GBTClassifier, "fit"), pytest.raises(SimulatedCrash):
        rows.fit(make_quick_spec("boosted_balanced", **params))
