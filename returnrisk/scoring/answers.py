"""Score orders with a probability, predicted class and risk level, or flag them with an error."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.modeling.classifiers import PROBABILITY, predicted_class
from returnrisk.schemas import (
    DOUBLE,
    EARLY_INPUTS,
    INT,
    LABEL,
    LATE_INPUTS,
    MODEL_INPUTS,
    TEXT,
    schema,
)
from returnrisk.scoring.deployed import EARLY_MARGIN
from returnrisk.scoring.requests import (
    MALFORMED_INDEX,
    REQUEST_BOUNDS,
    Bounds,
    explode_orders,
    with_typed_fields,
    within_bounds_sql,
)

# Inclusive probability thresholds for the medium and high risk levels.
MEDIUM_RISK, HIGH_RISK = 0.3, 0.6

PREDICTION_SCHEMA = schema(
    rto_probability=DOUBLE,
    predicted_rto=INT,
    risk_level=TEXT,
    confidence=DOUBLE,
    error=TEXT,
)

_EARLY_VALID = "_early_valid"


class RiskModel(Protocol):
    """Scoring interface implemented by both the deployed model and trained model bundles."""

    def fold_early(self, features: DataFrame) -> DataFrame:
        """Reduce the early inputs to the columns that :meth:`score_known` needs."""

    def score_known(self, features: DataFrame) -> DataFrame:
        """Replace the 27 inputs with ``rto_probability``, which is null for unknown categories."""


def risk_level(probability: Column) -> Column:
    """Bucket a probability into Low, Medium or High, preserving nulls."""
    return (
        F.when(probability < MEDIUM_RISK, "Low")
        .when(probability < HIGH_RISK, "Medium")
        .when(probability >= HIGH_RISK, "High")
    )


def prescore_orders(orders: DataFrame, model: RiskModel, bounds: Bounds) -> DataFrame:
    """Validate and reduce the early inputs to keep rows narrow for the product history shuffle.

    Once the history is added, :func:`score_orders` gives the same results as for full rows.
    """
    is_valid = _all_checks_pass(
        [within_bounds_sql(name, bounds) for name in EARLY_INPUTS]
    )
    return model.fold_early(orders.withColumn(_EARLY_VALID, is_valid))


def score_orders(orders: DataFrame, model: RiskModel, bounds: Bounds) -> DataFrame:
    """Replace the 27 inputs with the prediction columns. Invalid orders get a row-level error."""
    if _EARLY_VALID in orders.columns:
        checks = [
            _EARLY_VALID,
            *(within_bounds_sql(name, bounds) for name in LATE_INPUTS),
        ]
    else:
        checks = [within_bounds_sql(name, bounds) for name in MODEL_INPUTS]
    scored = model.score_known(orders.withColumn("_valid", _all_checks_pass(checks)))
    scored = scored.withColumn(PROBABILITY, F.when(F.col("_valid"), F.col(PROBABILITY)))
    probability = F.col(PROBABILITY)
    error = F.when(~F.col("_valid"), "invalid").when(
        probability.isNull(), "unknown_category"
    )
    dropped_cols = (*MODEL_INPUTS, EARLY_MARGIN, _EARLY_VALID)
    return scored.select(
        *(name for name in orders.columns if name not in dropped_cols),
        probability,
        predicted_class(probability).alias("predicted_rto"),
        risk_level(probability).alias("risk_level"),
        (2 * F.abs(probability - 0.5)).alias("confidence"),
        error.alias("error"),
    )


def score_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Score deduplicated requests, returning one row per order and one per malformed request."""
    return _add_predictions(explode_orders(requests), model).drop("is_list")


def build_responses(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Build one JSON ``response`` per deduplicated request, along with its order counts.

    Each group holds the orders of a single request, so it is smaller than its source row.
    """
    predictions = _add_predictions(
        explode_orders(requests, keep_empty_lists=True), model
    )
    index = F.col("item_index")
    result = F.when(
        index.isNotNull(),
        F.struct(index, F.struct(*PREDICTION_SCHEMA.names).alias("answer")),
    )
    aggregated = predictions.groupBy("request_id", "is_list").agg(
        F.count_if(index >= 0).cast("int").alias("total"),
        F.count_if(F.col("error").isNull()).cast("int").alias("scored"),
        F.sort_array(F.collect_list(result))["answer"].alias("predictions"),
    )
    options = {"ignoreNullFields": "true"}
    response = F.when(
        F.col("is_list"), F.to_json(F.struct("predictions", "total"), options)
    )
    return aggregated.select(
        "request_id",
        "total",
        "scored",
        (F.col("total") - F.col("scored")).alias("failed"),
        response.otherwise(F.to_json(F.get("predictions", 0), options)).alias(
            "response"
        ),
    )


def backtest(scored_orders: DataFrame) -> DataFrame:
    """Compare predictions with actual outcomes by order month and risk level."""
    month = F.trunc("order_date", "month").alias("order_month")
    level = F.coalesce("risk_level", F.lit("Unscored")).alias("risk_level")
    return scored_orders.groupBy(month, level).agg(
        F.count("*").alias("orders"),
        F.sum(LABEL).alias("returns"),
        F.avg(LABEL).alias("rto_rate"),
        F.avg(PROBABILITY).alias("mean_probability"),
        F.sum((F.col("predicted_rto") == F.col(LABEL)).cast("int")).alias("correct"),
    )


def _all_checks_pass(checks: list[str]) -> Column:
    # ``forall`` also breaks whole-stage codegen here. A single generated method for the features,
    # checks and model would exceed the JVM's JIT size limit and run several times slower.
    return F.expr(f"forall(array({', '.join(checks)}), holds -> holds IS TRUE)")


def _add_predictions(orders: DataFrame, model: RiskModel) -> DataFrame:
    predictions = score_orders(
        with_typed_fields(orders).drop("fields"), model, REQUEST_BOUNDS
    )
    error = F.when(F.col("item_index") == MALFORMED_INDEX, "malformed").otherwise(
        F.col("error")
    )
    return predictions.withColumn("error", error)
