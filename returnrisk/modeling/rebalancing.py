"""Class imbalance strategies: class weights, random undersampling and SMOTE oversampling."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import FIXED_RETURN_WEIGHT, ModelSpec
from returnrisk.functions.counting import count_class, count_rows
from returnrisk.functions.randomness import uniform_int, uniform_double
from returnrisk.modeling.splitting import (
    count_by_class,
    shuffle_within_classes,
    mark_systematic_sample,
)
from returnrisk.operators.joins import Lookup
from returnrisk.operators.neighbors import nearest_neighbors
from returnrisk.operators.ordering import POSITION
from returnrisk.operators.staging import checkpoint
from returnrisk.schemas import (
    CATEGORY_CODES,
    LABEL,
    MATRIX_FEATURES,
    ORDER_KEY,
    INTEGER_INPUTS,
)

log = logging.getLogger(__name__)

NEIGHBORS = 5
SYNTHETIC_ROWS_PER_TASK = 500_000

# Columns that record how an oversampled row was generated.
PROVENANCE_COLUMNS = ("is_synthetic", "neighbor_order_no", "step")


@dataclass(frozen=True)
class RebalanceResult:
    """Resampled rows, with the class counts before and after resampling."""

    rows: DataFrame
    before: Mapping[int, int]
    after: Mapping[int, int]


def balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return the per-row weights that give each class half of the total weight."""
    return {
        label: sum(class_counts.values()) / (2 * count)
        for label, count in class_counts.items()
    }


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Compute each class's row count, proportion, balanced weight and fixed weight."""
    count_structs = [
        F.struct(F.lit(label).alias(LABEL), count_class(df, label).alias("orders"))
        for label in (0, 1)
    ]
    counts = df.agg(
        count_rows(df).alias("total"), F.array(*count_structs).alias("classes")
    )
    classes_df = counts.select("total", F.inline("classes")).filter(F.col("orders") > 0)
    return classes_df.select(
        LABEL,
        "orders",
        (F.col("orders") / F.col("total")).alias("share"),
        (F.col("total") / (2 * F.col("orders"))).alias("balanced_weight"),
        F.when(F.col(LABEL) == 1, FIXED_RETURN_WEIGHT)
        .otherwise(1.0)
        .alias("fixed_weight"),
    )


def undersample(df: DataFrame, seed: int) -> RebalanceResult:
    """Randomly undersample the majority class to the size of the minority class."""
    shuffled = shuffle_within_classes(df, seed, "undersample")
    sample_sizes = dict.fromkeys(
        shuffled.sizes, min(shuffled.sizes.values(), default=0)
    )
    sampled_df = (
        mark_systematic_sample(shuffled, sample_sizes)
        .rows.filter("taken")
        .select(*df.columns)
    )
    return RebalanceResult(sampled_df, shuffled.sizes, sample_sizes)


def oversample(matrix: DataFrame, seed: int, ratio: float = 1.0) -> RebalanceResult:
    """Oversample the minority class to ``ratio`` times the majority class size.

    Uses SMOTE (Chawla et al., 2002): each synthetic row is a random interpolation between a random
    minority row and one of its five exact nearest neighbors in that class. The result includes
    :data:`PROVENANCE_COLUMNS`.
    """
    original_df = matrix.select(
        ORDER_KEY,
        F.lit(False).alias("is_synthetic"),
        F.lit(None).cast("string").alias("neighbor_order_no"),
        F.lit(None).cast("double").alias("step"),
        *MATRIX_FEATURES,
        LABEL,
    )
    class_counts = {0: 0, 1: 0} | count_by_class(matrix)
    minority, majority = sorted(class_counts, key=class_counts.get)
    num_synthetic = (
        int(class_counts[majority] * Fraction(str(ratio))) - class_counts[minority]
    )
    if num_synthetic <= 0:
        return RebalanceResult(original_df, class_counts, class_counts)
    if class_counts[minority] <= NEIGHBORS:
        log.warning(
            "a class of %d rows is too small to oversample", class_counts[minority]
        )
        return RebalanceResult(original_df, class_counts, class_counts)

    minority_df = matrix.filter(F.col(LABEL) == minority).select(
        ORDER_KEY, *MATRIX_FEATURES, LABEL
    )
    synthetic_df = _generate_synthetic_rows(
        minority_df, class_counts[minority], num_synthetic, seed
    )
    resampled_df = original_df.unionByName(
        synthetic_df.withColumn(LABEL, F.lit(minority))
    )
    return RebalanceResult(
        resampled_df,
        class_counts,
        class_counts | {minority: class_counts[minority] + num_synthetic},
    )


def rebalance(
    matrix: DataFrame, strategy: str, seed: int, smote_ratio: float = 1.0
) -> DataFrame:
    """Resample the training data. ``none`` and ``class_weight`` return it unchanged."""
    if strategy == "undersample":
        return undersample(matrix, seed).rows
    if strategy == "smote":
        return checkpoint(
            oversample(matrix, seed, smote_ratio).rows.drop(*PROVENANCE_COLUMNS)
        )
    return matrix


def apply_class_weighting(strategy: str, spec: ModelSpec) -> ModelSpec:
    """Return the model spec, forcing ``balanced=True`` for the ``class_weight`` strategy."""
    return replace(spec, balanced=True) if strategy == "class_weight" else spec


def _generate_synthetic_rows(
    minority_df: DataFrame, num_minority: int, num_synthetic: int, seed: int
) -> DataFrame:
    points = shuffle_within_classes(minority_df, seed, "smote").rows.select(
        F.col(POSITION).alias("id"), ORDER_KEY, F.array(*MATRIX_FEATURES).alias("point")
    )
    base_lookup = Lookup.of(
        _prefix_columns("x", nearest_neighbors(points, num_minority, NEIGHBORS))
    )
    pairs = base_lookup.join_to(
        _sample_smote_params(
            minority_df.sparkSession, num_minority, num_synthetic, seed
        ),
        ["x_id"],
    )
    pairs = pairs.withColumn("y_id", F.get("x_neighbors", "choice"))
    joined_df = Lookup(_prefix_columns("y", points), base_lookup.is_small).join_to(
        pairs, ["y_id"]
    )

    interpolated_point = F.zip_with(
        "x_point", "y_point", lambda x, y: x + F.col("step") * (y - x)
    )
    feature_exprs = [
        (
            f"double(bigint(get(point, {index}))) AS {name}"
            if name in INTEGER_INPUTS + CATEGORY_CODES
            else f"get(point, {index}) AS {name}"
        )
        for index, name in enumerate(MATRIX_FEATURES)
    ]
    return joined_df.withColumn("point", interpolated_point).selectExpr(
        f"x_{ORDER_KEY} AS {ORDER_KEY}",
        "true AS is_synthetic",
        f"y_{ORDER_KEY} AS neighbor_order_no",
        "step",
        *feature_exprs,
    )


def _prefix_columns(prefix: str, df: DataFrame) -> DataFrame:
    return df.toDF(*(f"{prefix}_{name}" for name in df.columns))


def _sample_smote_params(
    spark: SparkSession, num_minority: int, num_synthetic: int, seed: int
) -> DataFrame:
    """Sample a base row, neighbor index and interpolation factor for each synthetic row."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_synthetic // SYNTHETIC_ROWS_PER_TASK
    )
    return spark.range(0, num_synthetic, numPartitions=num_partitions).select(
        uniform_int(num_minority, seed, "base", "id").alias("x_id"),
        uniform_int(NEIGHBORS, seed, "neighbor", "id").cast("int").alias("choice"),
        uniform_double(seed, "step", "id").alias("step"),
    )
