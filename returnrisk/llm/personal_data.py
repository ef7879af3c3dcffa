"""Finding personal data by weak supervision, with built-in functions alone.

Regex, gazetteer and context labelers vote on each candidate span. Spark counts every combination of
votes and traits in the corpus; that table's size does not depend on the corpus. From it,
expectation-maximisation estimates how reliable each labeler is (Dawid and Skene, 1979), and the
resulting soft labels train a logistic classifier, which Spark applies as an expression.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.arrays import let
from returnrisk.llm import spans
from returnrisk.llm.corpus import sanitized_text
from returnrisk.llm.personal_labelers import (
    DEFAULT_DETECTORS,
    LABELERS,
    SPAN_FEATURE_PATTERNS,
    SpanDetector,
)
from returnrisk.operators.staging import stage

BASE_KINDS = tuple(
    detector.base_kind for detector in DEFAULT_DETECTORS if detector.base_kind
)
MIN_PROBABILITY = 0.6
# Weight of a labeler's prior accuracy: a fixed pseudo-count plus a fraction of the votes it cast.
PRIOR_VOTES, PRIOR_SHARE = 20, 0.05
EM_STEPS, NEWTON_STEPS = 200, 25


class SpanModel(NamedTuple):
    """Estimated labeler accuracies and weights of votes and pattern features for one span kind."""

    reliabilities: dict[str, float]
    weights: list[float]


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[SpanDetector] = DEFAULT_DETECTORS,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data for every row, repeated ones included.

    Spans have a ``probability`` and go by start, then as the finders are listed, with base kinds
    first. Valid emails, addresses on the internet, cards and international phone numbers are always
    reported; other candidates if the classifier accepts them and they lie in no other span. Texts
    are read whole, and empty and null ones have no spans.
    """
    candidates_df = stage(
        docs.select(
            "doc_id", _candidates(sanitized_text(), detectors).alias("candidates")
        )
    )
    accepted = _select_accepted_spans(
        F.col("candidates"),
        detectors,
        _fit_from_candidates(candidates_df, detectors),
        min_probability,
    )
    return candidates_df.select("doc_id", accepted.alias("spans"))


def fit_span_models(
    docs: DataFrame, detectors: Sequence[SpanDetector] = DEFAULT_DETECTORS
) -> dict[str, SpanModel]:
    """Fit one model per span kind from the votes on all documents, or use the prior if none exist."""
    return _fit_from_candidates(
        docs.select(_candidates(sanitized_text(), detectors).alias("candidates")),
        detectors,
    )


def redact_personal_data(
    docs: DataFrame,
    models: Mapping[str, SpanModel],
    detectors: Sequence[SpanDetector] = DEFAULT_DETECTORS,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """The same rows and columns with ``<kind>`` in place of personal data. Null text stays null."""
    accepted = _select_accepted_spans(
        _candidates(sanitized_text(), detectors), detectors, models, min_probability
    )
    return docs.withColumn("text", spans.redact_spans(F.col("text"), accepted))


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from vote pattern counts, without ground-truth labels.

    Accuracies are clamped to at least 0.5 because votes alone cannot distinguish all labelers being
    right from all being wrong.
    """
    prior = np.array([labeler.prior_accuracy for labeler in LABELERS])
    total_votes = counts @ np.abs(votes)
    prior_votes = PRIOR_VOTES + PRIOR_SHARE * total_votes
    accuracies = prior
    for _ in range(EM_STEPS):
        posterior = _sigmoid(votes @ _logit(accuracies))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        accuracies = np.maximum(
            (expected_correct + prior_votes * prior) / (total_votes + prior_votes), 0.5
        )
    return accuracies


def _fit_from_candidates(
    candidates_df: DataFrame, detectors: Sequence[SpanDetector]
) -> dict[str, SpanModel]:
    feature_counts = (
        candidates_df.select(F.inline("candidates"))
        .groupBy("finder", "features")
        .count()
    )
    feature_counts = sorted(feature_counts.collect())
    models = {}
    for index, detector in enumerate(detectors):
        detector_rows = [row for row in feature_counts if row["finder"] == index]
        features = np.array([row["features"] for row in detector_rows], float)
        features = features.reshape(-1, len(LABELERS) + len(SPAN_FEATURE_PATTERNS))
        models[detector.kind] = _train_span_model(
            features, np.array([row["count"] for row in detector_rows], float)
        )
    return models


def _train_span_model(features: np.ndarray, counts: np.ndarray) -> SpanModel:
    """Fit the classifier to the soft labels. Weights unconstrained by the data keep their prior."""
    votes = features[:, : len(LABELERS)]
    accuracies = estimate_labeler_accuracies(votes, counts)
    soft_labels = _sigmoid(votes @ _logit(accuracies))

    prior = _logit(
        np.array(
            [labeler.prior_accuracy for labeler in LABELERS]
            + [0.5] * len(SPAN_FEATURE_PATTERNS)
        )
    )
    weights = np.zeros(len(prior))
    for _ in range(NEWTON_STEPS):
        predictions = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predictions - soft_labels)) + weights - prior
        hessian = features.T * (
            counts * predictions * (1 - predictions)
        ) @ features + np.eye(len(prior))
        weights -= np.linalg.solve(hessian, gradient)
    names = [labeler.name for labeler in LABELERS]
    return SpanModel(
        dict(zip(names, accuracies.tolist(), strict=True)), weights.tolist()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _candidates(text: Column, detectors: Sequence[SpanDetector]) -> Column:
    """Return all detector matches with their votes and pattern features, in final span order."""
    prefilters = list(dict.fromkeys(detector.needs for detector in detectors))

    def run_detector(
        index: int, detector: SpanDetector, prefilter_hits: Column
    ) -> Column:
        def is_base(match: Column) -> Column:
            return (
                detector.is_base(match["value"]) if detector.is_base else F.lit(False)
            )

        def to_candidate(match: Column) -> Column:
            votes = [labeler.vote(detector, match) for labeler in LABELERS]
            pattern_features = [
                match[field].rlike(pattern).cast("int")
                for field, pattern in SPAN_FEATURE_PATTERNS
            ]
            return F.struct(
                match["start"].alias("start"),
                (~is_base(match)).alias("is_added"),
                F.lit(index).alias("finder"),
                match["end"].alias("end"),
                F.array(*votes, *pattern_features).alias("features"),
            )

        search_text = F.when(
            prefilter_hits[prefilters.index(detector.needs)], text
        ).otherwise("")
        plausible_matches = F.filter(
            spans.find_matches(search_text, detector.pattern),
            lambda match: match["value"].rlike(detector.worth_a_vote) | is_base(match),
        )
        return F.transform(plausible_matches, to_candidate)

    def run_all_detectors(prefilter_hits: Column) -> Column:
        per_detector = (
            run_detector(index, detector, prefilter_hits)
            for index, detector in enumerate(detectors)
        )
        return F.sort_array(F.concat(*per_detector))

    return let(
        F.array(*(text.rlike(pattern) for pattern in prefilters)), run_all_detectors
    )


def _select_accepted_spans(
    candidates: Column,
    detectors: Sequence[SpanDetector],
    models: Mapping[str, SpanModel],
    min_probability: float,
) -> Column:
    weights = F.array(*(F.lit(models[detector.kind].weights) for detector in detectors))
    added_kinds = F.lit([detector.kind for detector in detectors])
    base_kinds = F.lit([detector.base_kind or detector.kind for detector in detectors])

    def predict_probability(candidate: Column) -> Column:
        terms = F.zip_with(
            candidate["features"], weights[candidate["finder"]], lambda x, w: x * w
        )
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)))

    def drop_nested_spans(accepted: Column) -> Column:
        return let(
            spans.running_max_ends(accepted),
            lambda max_ends: F.filter(
                accepted,
                lambda span, i: ~span["is_added"] | (span["end"] > max_ends[i]),
            ),
        )

    def to_span(candidate: Column) -> Column:
        kinds = F.when(candidate["is_added"], added_kinds).otherwise(base_kinds)
        return F.struct(
            kinds[candidate["finder"]].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            predict_probability(candidate).alias("probability"),
        )

    accepted = F.filter(
        candidates,
        lambda span: ~span["is_added"] | (predict_probability(span) >= min_probability),
    )
    return F.transform(let(accepted, drop_nested_spans), to_span)
