"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.batches import apply_in_chunks
from returnrisk.llm.corpus import sanitized_text
from returnrisk.llm.toxicity_features import (
    FEATURES,
    FOLDS,
    Lexicon,
    compute_dense_features,
)
from returnrisk.operators.staging import checkpoint, stage

MIN_TOXIC_SCORE = 0.7
MAX_TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 3
STEP_SIZE = 0.2
FEATURE_SHARE = 0.5
# This fold is held out for calibration if both splits have enough rows of each class.
CALIBRATION_FOLD, MIN_CALIBRATION_ROWS = 0, 30
# Isotonic calibration is a step function. Blend in this much of the raw probability to break ties.
TIE_BREAK = 1e-3
ROWS_PER_PARTITION = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated GBT classifier. Predicts the base rate if fitted on fewer than two classes."""

    base_rate: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityModel:
        """Fit on at most ``max_training_rows`` labeled documents, sampled by a hash of their ID.

        ``labels`` has ``doc_id`` and ``toxic``. Null IDs and labels other than 0 and 1 are ignored.
        An ID with conflicting labels counts as toxic, and one with several texts uses the text that
        sorts last. If there are too few rows for a holdout set, calibration uses the training rows.
        """
        examples = stage(_build_training_examples(docs, labels, max_training_rows))
        is_holdout = F.col("fold") == CALIBRATION_FOLD
        groups = examples.groupBy(is_holdout, "toxic").count().collect()
        num_rows = sum(group["count"] for group in groups)
        base_rate = sum(group["count"] * group["toxic"] for group in groups) / max(
            num_rows, 1
        )
        if base_rate in (0, 1):
            return cls(base_rate)

        lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon.learn(examples))
        features = _feature_vector(lexicon, F.col("text"), F.col("fold"))
        # Tree fitting depends on partitioning and row order, so make both deterministic.
        vectors = checkpoint(
            examples.select("doc_id", "toxic", "fold", features)
            .repartition(math.ceil(num_rows / ROWS_PER_PARTITION), "doc_id")
            .sortWithinPartitions("doc_id")
        ).coalesce(math.ceil(num_rows / ROWS_PER_PARTITION))
        train_df, calibration_df = vectors, vectors
        if sum(group["count"] >= MIN_CALIBRATION_ROWS for group in groups) == 4:
            train_df = vectors.filter(~is_holdout)
            calibration_df = vectors.filter(is_holdout)
        trees = GBTClassifier(
            labelCol="toxic",
            maxIter=TREES,
            maxDepth=DEPTH,
            stepSize=STEP_SIZE,
            featureSubsetStrategy=str(FEATURE_SHARE),
            maxBins=256,
            seed=0,
        ).fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="margin", labelCol="toxic", predictionCol="score"
        )
        return cls(
            base_rate, lexicon, trees, isotonic.fit(_with_margin(trees, calibration_df))
        )

    def score(self, docs: DataFrame, min_score: float = MIN_TOXIC_SCORE) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` per row, keeping duplicates.

        A score depends only on the full text. Empty and null texts are scored as texts with no
        words. ``predicted`` is 1 when the score is at least ``min_score``.
        """
        scored = self._scored(docs, F.col("doc_id"))
        predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
        return scored.select(F.col("carried").alias("doc_id"), "score", predicted)

    def drop_toxic(
        self, docs: DataFrame, min_score: float = MIN_TOXIC_SCORE
    ) -> DataFrame:
        """Return the rows that score below ``min_score``, with all columns unchanged."""
        scored = self._scored(docs, F.struct("*"))
        return scored.filter(F.col("score") < min_score).select("carried.*")

    def _scored(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        passthrough = passthrough.alias("carried")
        if self.trees is None:
            return docs.select(passthrough, F.lit(float(self.base_rate)).alias("score"))
        vectors = docs.select(
            passthrough, _feature_vector(self.lexicon, sanitized_text(), F.lit(FOLDS))
        )
        calibrated = self.calibration.transform(_with_margin(self.trees, vectors))
        raw_prob = (1 + F.tanh("margin")) / 2
        return calibrated.withColumn(
            "score", F.col("score") + TIE_BREAK * (raw_prob - F.col("score"))
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labeled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = labeled.groupBy("doc_id", "toxic").agg(
        F.max(sanitized_text()).alias("text")
    )
    # Assign duplicate texts to the same fold to prevent label leakage.
    return examples.withColumn("fold", F.pmod(F.hash("text"), F.lit(FOLDS)))


def _feature_vector(lexicon: Broadcast, text: Column, fold: Column) -> Column:
    def compute_features(rows: pa.Array) -> pa.Array:
        matrix = compute_dense_features(
            lexicon.value, rows.field("text"), rows.field("fold").to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(FEATURES), matrix.ravel()
        )

    inputs = F.struct(text.alias("text"), fold.alias("fold"))
    return array_to_vector(
        apply_in_chunks(compute_features, inputs, "array<double>")
    ).alias("features")


def _with_margin(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    return trees.transform(vectors).withColumn(
        "margin", vector_to_array("rawPrediction")[1]
    )
