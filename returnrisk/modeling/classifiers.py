"""Fitting, applying and saving the logistic, forest and boosted classifiers with MLlib."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from threading import Lock

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import ModelSpec, Settings
from returnrisk.functions.numbers import sql_double
from returnrisk.modeling import boosting, forest
from returnrisk.modeling.binning import BinnedRows, TreeEstimator
from returnrisk.modeling.metrics import DECISION_THRESHOLD
from returnrisk.modeling.preparation import Scaler
from returnrisk.modeling.rebalancing import balanced_weights
from returnrisk.modeling.splitting import (
    allocate_proportionally,
    count_by_class,
    shuffle_within_classes,
    mark_systematic_sample,
)
from returnrisk.operators.concurrency import Result, run_together
from returnrisk.operators.ordering import POSITION
from returnrisk.operators.staging import checkpoint
from returnrisk.schemas import LABEL, MATRIX_FEATURES, ORDER_KEY
from returnrisk.sources import storage

log = logging.getLogger(__name__)

PROBABILITY = "rto_probability"

# A fit runs hundreds of short jobs, so tasks need enough rows to amortize their startup overhead.
# Above the minimum, task count and rows per task grow together until tasks reach the maximum size.
MIN_ROWS_PER_TASK = 7_500
MAX_ROWS_PER_TASK = 1_000_000

# Each row updates one node per tree in a pass. At or above this row count, many passes over nodes
# that fit in the CPU cache are cheaper than a few passes over all nodes.
LARGE_FOREST_ROWS = 250_000
LARGE_FOREST_PASS_MB = 2

# At or above this row count, block-based training is worth the startup overhead of Python tasks.
LARGE_BOOSTED_ROWS = FOREST_IN_BLOCKS_ROWS = 500_000

# Approximate bytes MLlib caches per training row, and the cache budget shared by concurrent fits.
CACHED_BYTES_PER_ROW = {"logistic": 250, "forest": 600, "boosted": 340}
CACHE_BYTES_PER_CORE = 640 << 20
# Bytes cached per row in block-based training. Boosting retains the blocks of two iterations.
BLOCK_BYTES_PER_ROW = {"forest": 32, "boosted": 72}

LOGISTIC_TOLERANCE = 1e-8

# Log-odds that saturate the probability, used when the training data has only one class.
_SATURATED_LOGIT = 40.0


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def predicted_class(probability: Column) -> Column:
    """Return 1 above the decision threshold and 0 otherwise, preserving nulls."""
    return (probability > DECISION_THRESHOLD).cast("int")


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic coefficients in ``MATRIX_FEATURES`` order, applied as a SQL expression."""

    coefficients: Sequence[float]
    intercept: float

    def margin(self) -> Column:
        """Compute the log-odds that an order is returned."""
        weights = zip(self.coefficients, MATRIX_FEATURES, strict=True)
        terms = [f"{sql_double(weight)} * {name}" for weight, name in weights]
        return F.expr(" + ".join([sql_double(self.intercept), *terms]))

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add ``rto_probability`` to the feature matrix."""
        return matrix.withColumn(PROBABILITY, logistic(self.margin()))

    def importances(self) -> list[float]:
        """Return the signed coefficients."""
        return list(self.coefficients)

    def objective(self, matrix: DataFrame, weights: Mapping[int, float]) -> float:
        """Compute the objective: weighted log loss plus half the sum of squared coefficients."""
        z = F.col("z")
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col(LABEL) * z
        margins = matrix.select(LABEL, self.margin().alias("z"))
        total_loss = margins.agg(F.sum(_weight_column(weights) * loss)).first()[0]
        return total_loss + sum(weight**2 for weight in self.coefficients) / 2

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier for :func:`load_classifier`."""
        storage.write_json(
            spark, f"{path}/classifier.json", {"kind": "linear", **asdict(self)}
        )


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted random forest or gradient-boosted tree ensemble."""

    kind: str
    model: RandomForestClassificationModel | GBTClassificationModel

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add ``rto_probability`` to the feature matrix."""
        scored = self.model.transform(matrix.withColumn("features", _feature_vector()))
        return scored.select(
            *matrix.columns, vector_to_array("probability")[1].alias(PROBABILITY)
        )

    def importances(self) -> list[float]:
        """Return the normalized impurity-based feature importances."""
        return self.model.featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier for :func:`load_classifier`."""
        self.model.write().overwrite().save(f"{path}/trees")
        storage.write_json(spark, f"{path}/classifier.json", {"kind": self.kind})


Classifier = LinearClassifier | TreeClassifier


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Read a saved classifier of any kind."""
    metadata = storage.read_json(spark, f"{path}/classifier.json")
    if metadata["kind"] == "linear":
        return LinearClassifier(metadata["coefficients"], metadata["intercept"])
    model_classes = {
        "forest": RandomForestClassificationModel,
        "boosted": GBTClassificationModel,
    }
    return TreeClassifier(
        metadata["kind"], model_classes[metadata["kind"]].load(f"{path}/trees")
    )


def get_class_weights(spec: ModelSpec, sizes: Mapping[int, int]) -> dict[int, float]:
    """Return the sample weight of each class for a model spec."""
    base_weights = (
        balanced_weights(sizes) if spec.balanced else dict.fromkeys(sizes, 1.0)
    )
    factors = {0: 1.0, 1: spec.return_weight}
    return {label: weight * factors[label] for label, weight in base_weights.items()}


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors and class counts, materialized once and shared across models."""

    vectors: DataFrame
    sizes: Mapping[int, int]
    seed: int
    tasks: int
    _binned: dict[tuple, BinnedRows | None] = field(
        default_factory=dict, init=False, compare=False
    )
    _binning: Lock = field(default_factory=Lock, init=False, compare=False)

    @classmethod
    def of(
        cls,
        matrix: DataFrame,
        specs: Sequence[ModelSpec],
        settings: Settings,
        scaler: Scaler | None = None,
    ) -> TrainingSet:
        """Build a training set for ``specs`` from a materialized feature matrix, optionally scaled.

        MLlib's tree sampling depends on partitioning and row order. For tree models, both are
        derived only from the data, so a seeded fit is reproducible on any cluster and alongside any
        other models. Trees train on a stratified sample of at most ``max_tree_rows`` rows.
        """
        rows = matrix.select(
            ORDER_KEY, *MATRIX_FEATURES, LABEL, *{"fold"} & set(matrix.columns)
        )
        if all(spec.family == "logistic" for spec in specs):
            sizes = count_by_class(rows)
            num_tasks = _task_count(sum(sizes.values()))
        else:
            shuffled = shuffle_within_classes(rows, settings.seed, "training")
            sizes = shuffled.sizes
            total = sum(shuffled.sizes.values())
            num_tasks = _task_count(total)
            quotas = allocate_proportionally(min(total, settings.max_tree_rows), sizes)
            indexed = replace(
                shuffled, rows=shuffled.rows.withColumn("place", F.col(POSITION))
            )
            rows = mark_systematic_sample(indexed, quotas).rows.repartition(
                num_tasks, "place"
            )
            rows = rows.sortWithinPartitions("place", LABEL).drop("place", POSITION)
        scaled = (scaler.apply(rows) if scaler else rows).withColumn(
            "features", _feature_vector()
        )
        vectors = checkpoint(scaled.drop(ORDER_KEY, *MATRIX_FEATURES))
        return cls(vectors, sizes, settings.seed, num_tasks)

    def without_each_fold(self, num_folds: int) -> list[TrainingSet]:
        """Return one training set per fold, with that fold held out. Requires a ``fold`` column."""
        counts = self.vectors.groupBy("fold", LABEL).count().collect()

        def exclude_fold(fold: int) -> TrainingSet:
            sizes = Counter(self.sizes) - Counter(
                {label: n for k, label, n in counts if k == fold}
            )
            return replace(
                self, vectors=self.vectors.filter(F.col("fold") != fold), sizes=sizes
            )

        return [exclude_fold(fold) for fold in range(num_folds)]

    def grows_in_blocks(self, spec: ModelSpec) -> bool:
        """Return whether the model supports block-based training and has enough rows to use it."""
        if spec.family == "logistic" or len(self.sizes) < 2:
            return False
        num_rows = sum(self.sizes.values())
        if spec.family == "forest":
            return num_rows >= FOREST_IN_BLOCKS_ROWS and forest.supports(spec.params)
        return num_rows >= LARGE_BOOSTED_ROWS and boosting.supports(spec.params)

    def fit(self, spec: ModelSpec) -> Classifier:
        """Fit one model, falling back to a constant classifier if a class is missing."""
        if len(self.sizes) < 2:
            log.warning(
                "%s: the training rows lack a class, so it predicts one value",
                spec.name,
            )
            intercept = _SATURATED_LOGIT if 1 in self.sizes else -_SATURATED_LOGIT
            return LinearClassifier([0.0] * len(MATRIX_FEATURES), intercept)

        weights = get_class_weights(spec, self.sizes)
        rows = self.vectors.withColumn("weight", _weight_column(weights))
        column_params = {"labelCol": LABEL, "weightCol": "weight"}
        if spec.family == "logistic":
            # MLlib averages the loss over the total weight, so the penalty is divided by it too.
            penalty = 1 / sum(
                weights[label] * size for label, size in self.sizes.items()
            )
            defaults = {
                "regParam": penalty,
                "standardization": False,
                "tol": LOGISTIC_TOLERANCE,
            }
            estimator = LogisticRegression(
                **{**defaults, **spec.params}, **column_params
            )
            model = estimator.fit(rows.coalesce(self.tasks))
            return LinearClassifier(
                model.coefficients.toArray().tolist(), model.intercept
            )
        rows = rows.filter("taken")
        if spec.family == "forest":
            # Caching node IDs stores one value per row and tree for each of three levels, which
            # takes more memory than the rows themselves and evicts them from the cache.
            defaults = {
                "featureSubsetStrategy": "sqrt",
                "cacheNodeIds": False,
                "seed": self.seed,
            }
            if sum(self.sizes.values()) >= LARGE_FOREST_ROWS:
                defaults["maxMemoryInMB"] = LARGE_FOREST_PASS_MB
            estimator = RandomForestClassifier(
                **{**defaults, **spec.params}, **column_params
            )
        else:
            estimator = GBTClassifier(
                **{"seed": self.seed, **spec.params}, **column_params
            )
        if self.grows_in_blocks(spec) and (
            binned := self._bin_once(estimator, rows, weights)
        ):
            trainer = forest if spec.family == "forest" else boosting
            return TreeClassifier(
                spec.family, trainer.fit_in_blocks(estimator, binned, weights)
            )
        model = estimator.fit(rows)
        if spec.family == "forest":
            # The training summary references the session, which would be shipped with the model to
            # every task and is not serializable once it has observed a query.
            model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
        return TreeClassifier(spec.family, model)

    def _bin_once(
        self, estimator: TreeEstimator, rows: DataFrame, weights: Mapping[int, float]
    ) -> BinnedRows | None:
        """Return the binned rows, cached across models that would use the same bin thresholds."""
        cache_key = weights[0], weights[1], estimator.getMaxBins(), estimator.getSeed()
        with self._binning:
            if cache_key not in self._binned:
                self._binned[cache_key] = BinnedRows.of(estimator, rows)
            return self._binned[cache_key]


def run_fits(
    fits: Sequence[tuple[TrainingSet, ModelSpec]],
    fit_fn: Callable[[TrainingSet, ModelSpec], Result],
) -> list[Result]:
    """Call ``fit_fn`` for each fit, in concurrent batches sized to the cache budget.

    Each fit caches its own copy of the rows and reads it hundreds of times, so concurrent fits that
    spill to disk are much slower than sequential ones. Results are returned in input order.
    """
    results, batch, batch_bytes = [], [], 0
    for training_set, spec in fits:
        spark = training_set.vectors.sparkSession
        row_bytes = (
            BLOCK_BYTES_PER_ROW
            if training_set.grows_in_blocks(spec)
            else CACHED_BYTES_PER_ROW
        )
        fit_bytes = row_bytes[spec.family] * sum(training_set.sizes.values())
        if (
            batch
            and batch_bytes + fit_bytes
            > CACHE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ):
            results += run_together(spark, batch)
            batch, batch_bytes = [], 0
        batch.append(partial(fit_fn, training_set, spec))
        batch_bytes += fit_bytes
    return results + run_together(spark, batch) if batch else results


def _task_count(rows: int) -> int:
    return math.ceil(
        max(math.sqrt(rows / MIN_ROWS_PER_TASK), rows / MAX_ROWS_PER_TASK, 1)
    )


def _feature_vector() -> Column:
    return array_to_vector(F.array(*MATRIX_FEATURES))


def _weight_column(weights: Mapping[int, float]) -> Column:
    return F.when(F.col(LABEL) == 1, weights[1]).otherwise(weights[0])
