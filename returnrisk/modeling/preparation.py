"""Preprocessing for the 27-column feature matrix: ordinal encoding, imputation and scaling.

Each step is fitted on training data and can then be applied to any other data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.numbers import sql_double
from returnrisk.operators.concurrency import run_together
from returnrisk.operators.joins import Lookup
from returnrisk.operators.ordering import POSITION, number_rows
from returnrisk.operators.quantiles import (
    medians,
    melt,
    compute_quantiles,
    value_counts,
)
from returnrisk.operators.staging import checkpoint
from returnrisk.schemas import (
    BIGINT,
    CATEGORY_CODES,
    CATEGORY_INPUTS,
    INT,
    MATRIX_FEATURES,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    TEXT,
    schema,
)

MISSING_CATEGORY = "nan"
UNSEEN_CODE = -1

CATEGORY_CODES_SCHEMA = schema(feature=TEXT, category=TEXT, code=INT, orders=BIGINT)


def category_codes(
    features: DataFrame, columns: Sequence[str] = CATEGORY_INPUTS
) -> DataFrame:
    """Index each column's categories from 0 in code point order, treating null as ``nan``."""
    filled_df = features.select(*columns).fillna(MISSING_CATEGORY)
    unpivoted_df = filled_df.unpivot([], list(columns), "feature", "category")
    counts = unpivoted_df.groupBy("feature", "category").agg(
        F.count("*").alias("orders")
    )
    indexed_df = number_rows(counts, ["category"], within="feature").rows
    return indexed_df.withColumn("code", F.col(POSITION).cast("int")).select(
        *CATEGORY_CODES_SCHEMA.names
    )


def compute_imputation_stats(
    features: DataFrame, columns: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Compute each column's exact median (null if it has no values) and its null count."""
    counts = checkpoint(value_counts(features, columns))
    medians_df = compute_quantiles(counts, ["measure"], {"median_value": 0.5})
    null_counts = counts.filter(F.col("value").isNull())
    feature_names_df = features.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("measure")
    )
    return (
        feature_names_df.join(medians_df, "measure", "left")
        .join(null_counts, "measure", "left")
        .select(
            F.col("measure").alias("feature"),
            "median_value",
            F.coalesce("n", F.lit(0)).alias("missing_rows"),
        )
    )


@dataclass(frozen=True)
class Encoder:
    """Ordinal encoder and median imputer.

    The codes stay in a lookup table because free-text state names have unbounded cardinality.
    """

    codes: Lookup
    medians: Mapping[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> Encoder:
        """Fit on materialized features. An all-null numeric feature is imputed with 0."""
        codes, feature_medians = run_together(
            features.sparkSession,
            [
                lambda: Lookup.of(category_codes(features)),
                lambda: medians(features, NUMERIC_INPUTS),
            ],
        )
        return cls(
            codes, {name: feature_medians.get(name, 0.0) for name in NUMERIC_INPUTS}
        )

    def apply(self, features: DataFrame) -> DataFrame:
        """Encode and impute the 27 inputs, keeping other columns. Unseen categories map to -1."""
        joined_df = filled_df = features.fillna(MISSING_CATEGORY, list(CATEGORY_INPUTS))
        for name, code in zip(CATEGORY_INPUTS, CATEGORY_CODES, strict=True):
            codes = self.codes.part(partial(_select_feature_codes, name, code))
            joined_df = codes.join_to(joined_df, [name], key_source=filled_df)
        return joined_df.selectExpr(
            *(f"`{name}`" for name in features.columns if name not in MODEL_INPUTS),
            *(
                f"coalesce(double({name}), {sql_double(self.medians[name])}) AS {name}"
                for name in NUMERIC_INPUTS
            ),
            *(
                f"double(coalesce({code}, {UNSEEN_CODE})) AS {code}"
                for code in CATEGORY_CODES
            ),
        )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler using the population standard deviation; MLlib's uses the sample one."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, matrix: DataFrame) -> Scaler:
        """Fit on a feature matrix. A constant feature is scaled to exactly 0."""
        by_feature = melt(matrix, MATRIX_FEATURES).groupBy("place")
        stats_df = by_feature.agg(
            F.avg("value"), F.stddev_pop("value"), F.min("value"), F.max("value")
        )
        means = dict.fromkeys(MATRIX_FEATURES, 0.0)
        stddevs = dict.fromkeys(MATRIX_FEATURES, 1.0)
        for index, mean, stddev, min_value, max_value in stats_df.collect():
            # Floating-point error makes the mean and stddev unreliable for detecting constants.
            name = MATRIX_FEATURES[index]
            has_variance = min_value < max_value and stddev > 0
            means[name], stddevs[name] = (
                (mean, stddev) if has_variance else (min_value, 1.0)
            )
        return cls(means, stddevs)

    def apply(self, matrix: DataFrame) -> DataFrame:
        """Center and scale the feature columns, leaving other columns unchanged."""
        # Multiply by the reciprocal to avoid a division-by-zero check. This keeps the generated
        # code short enough for the JVM to compile it.
        scaled_exprs = {}
        for name, mean in self.means.items():
            factor = sql_double(1 / self.deviations[name])
            scaled_exprs[name] = f"({name} - {sql_double(mean)}) * {factor} AS {name}"
        return matrix.selectExpr(
            *(scaled_exprs.get(name, f"`{name}`") for name in matrix.columns)
        )


def _select_feature_codes(name: str, code: str, codes: DataFrame) -> DataFrame:
    return (
        codes.filter(F.col("feature") == name)
        .select("category", "code")
        .toDF(name, code)
    )
