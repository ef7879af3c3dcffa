"""Evaluate multiple models on the same set of labeled orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.modeling.classifiers import PROBABILITY
from returnrisk.modeling.metrics import CONFUSION, METRICS, evaluate
from returnrisk.modeling.runs import PERFORMANCE
from returnrisk.operators.staging import stage
from returnrisk.schemas import BIGINT, BOOLEAN, LABEL, MODEL_INPUTS, TEXT, schema
from returnrisk.scoring.answers import RiskModel, score_orders
from returnrisk.scoring.requests import ORDER_BOUNDS
from returnrisk.sources.tables import create_literal_table

COMPARISON = schema(
    schema(model=TEXT, labeled_rows=BIGINT, judged_rows=BIGINT),
    PERFORMANCE,
    is_best=BOOLEAN,
)


def compare_models(orders: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Compute each model's confusion matrix and metrics on the orders that all models can score.

    The best model has the highest F1, with ties going to the first. Metrics are null if no order
    qualifies.
    """
    inputs = F.array(F.struct(*MODEL_INPUTS)).alias("inputs")
    df = orders.select(LABEL, inputs, F.array().cast("array<double>").alias("scores"))
    for model in models.values():
        predictions = score_orders(
            df.select("*", F.inline("inputs")), model, ORDER_BOUNDS
        )
        scores = F.array_append("scores", F.col(PROBABILITY)).alias("scores")
        df = predictions.select(LABEL, "inputs", scores)
    scored = stage(df.drop("inputs"))

    fully_scored = scored.filter(F.forall("scores", lambda score: score.isNotNull()))
    exploded = fully_scored.select(
        LABEL, F.posexplode("scores").alias("place", "probability")
    )
    empty_result = dict.fromkeys(CONFUSION, 0) | dict.fromkeys(METRICS)
    results = sorted(evaluate(exploded, ["place"]).collect()) or [empty_result] * len(
        models
    )
    results_by_model = dict(zip(models, results, strict=True))
    best_name = max(
        results_by_model, key=lambda name: results_by_model[name]["f1_score"] or 0
    )
    row_counts = scored.count(), sum(results[0][cell] for cell in CONFUSION)
    rows = [
        (
            name,
            *row_counts,
            *(result[metric] for metric in PERFORMANCE.names),
            name == best_name,
        )
        for name, result in results_by_model.items()
    ]
    return create_literal_table(orders.sparkSession, rows, COMPARISON)
