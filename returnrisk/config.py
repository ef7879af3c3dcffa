"""Job configuration, with defaults that can be overridden from a YAML file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

import yaml

MISSING_VALUE_STRATEGIES = ("drop", "unknown", "median")
MODEL_FAMILIES = ("logistic", "forest", "boosted")
REBALANCING_STRATEGIES = ("none", "class_weight", "undersample", "smote")

# Weight of a returned order when using fixed class weights.
FIXED_RETURN_WEIGHT = 1.3


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CleaningPolicy:
    """Date and PIN columns to normalize, and the missing-value strategy for each column.

    One policy applies to all tables; columns that a table does not have are skipped.
    """

    gaps: Mapping[str, str] = field(
        default_factory=lambda: {
            "order_date": "drop",
            "pin": "drop",
            "payment_mode": "unknown",
            "price": "median",
        }
    )
    date_columns: Sequence[str] = ("order_date", "date", "sender_date", "receive_date")
    pin_columns: Sequence[str] = ("pin", "sender_pincode", "receiver_pincode")

    def __post_init__(self) -> None:
        for column, strategy in self.gaps.items():
            _require(
                strategy in MISSING_VALUE_STRATEGIES,
                f"gaps of {column}: choose one of {MISSING_VALUE_STRATEGIES}",
            )


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration for a classifier.

    ``params`` are passed to the family's MLlib estimator. ``balanced`` gives both classes the same
    total weight, and ``return_weight`` multiplies the weight of returned orders.
    """

    name: str
    family: str
    params: Mapping[str, Any] = field(default_factory=dict)
    balanced: bool = False
    return_weight: float = 1.0

    def __post_init__(self) -> None:
        _require(
            self.family in MODEL_FAMILIES,
            f"{self.name}: choose one of {MODEL_FAMILIES}",
        )
        _require(self.return_weight > 0, f"{self.name}: return_weight must be above 0")


_BOOSTING_PARAMS = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1}

CANDIDATE_MODELS = (
    ModelSpec("logistic_regression", "logistic", {"maxIter": 1000}, balanced=True),
    ModelSpec(
        "random_forest", "forest", {"numTrees": 100, "maxDepth": 10}, balanced=True
    ),
    ModelSpec("gradient_boosting", "boosted", _BOOSTING_PARAMS),
    ModelSpec(
        "boosted_weighted",
        "boosted",
        _BOOSTING_PARAMS,
        return_weight=FIXED_RETURN_WEIGHT,
    ),
    ModelSpec(
        "boosted_balanced",
        "boosted",
        _BOOSTING_PARAMS | {"minInstancesPerNode": 20},
        balanced=True,
    ),
)


@dataclass(frozen=True)
class Settings:
    """All job settings except the location of the source tables.

    Attributes:
        work_dir: Directory for saved tables, models, reports and streaming checkpoints. Jobs that
            share it reuse each other's output. If unset, each job uses its own scratch directory.
        exports_dir: Directory of CSV exports with one subdirectory per feed. If unset, the
            exports are read from the ``content`` column of the ``csv_files`` table.
        model_dir: Directory of a trained model bundle to use instead of ``deployed_model``.
        seed: Random seed for all splits, samples and models.
        test_share: Fraction of rows held out for testing.
        validation_share: Fraction of rows held out for validation in the three-way split.
        folds: Number of folds for cross-validation and out-of-fold history features.
        rebalancing: Class imbalance strategy for the training data during model selection.
        smote_ratio: Target ratio of minority to majority class size after oversampling.
        models: Candidate classifiers; ties go to the one listed first.
        max_tree_rows: Maximum training rows for tree models, which scan the data hundreds of
            times. Logistic models, preprocessing and evaluation use all rows.
        cleaning: Policy applied by the cleaning jobs.
        states: Dashboard state filter. ``None`` selects the default states; empty selects all.
        sample_size: Number of orders the dashboard displays.
        files_per_batch: Maximum files per micro-batch; ``None`` reads all available files.
        stream_interval: Streaming trigger interval, such as ``1 minute``. If unset, the stream
            processes the available data and stops.
    """

    work_dir: str | None = None
    exports_dir: str | None = None
    model_dir: str | None = None
    seed: int = 42
    test_share: float = 0.2
    validation_share: float = 0.1
    folds: int = 5
    rebalancing: str = "smote"
    smote_ratio: float = 1.0
    models: Sequence[ModelSpec] = CANDIDATE_MODELS
    max_tree_rows: int = 10_000_000
    cleaning: CleaningPolicy = field(default_factory=CleaningPolicy)
    states: Sequence[str] | None = None
    sample_size: int = 10
    files_per_batch: int | None = None
    stream_interval: str | None = None

    def __post_init__(self) -> None:
        names = [spec.name for spec in self.models]
        _require(
            0 < len(names) == len(set(names)),
            "models need different names, and one at least",
        )
        _require(0 < self.test_share < 1, "test_share must lie between 0 and 1")
        _require(
            0 <= self.validation_share < 1 - self.test_share,
            "no share is left for training",
        )
        _require(self.folds >= 2, "folds must be 2 or more")
        _require(self.max_tree_rows >= 1, "max_tree_rows must be 1 or more")
        _require(0 < self.smote_ratio <= 1, "smote_ratio must be above 0 and at most 1")
        _require(5 <= self.sample_size <= 20, "sample_size must be from 5 to 20")
        _require(
            self.rebalancing in REBALANCING_STRATEGIES,
            f"rebalancing: choose one of {REBALANCING_STRATEGIES}",
        )

    def model(self, name: str) -> ModelSpec:
        """Look up a configured model spec by name, falling back to the built-in specs."""
        return {spec.name: spec for spec in (*CANDIDATE_MODELS, *self.models)}[name]

    @classmethod
    def from_yaml(cls, path: str) -> Settings:
        """Load settings from a YAML file keyed by attribute name; unknown keys raise an error."""
        config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        if "models" in config:
            config["models"] = tuple(ModelSpec(**spec) for spec in config["models"])
        if "cleaning" in config:
            config["cleaning"] = CleaningPolicy(**config["cleaning"])
        return cls(**config)


DEFAULTS = Settings()
