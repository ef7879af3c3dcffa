"""Binary classification metrics: confusion matrix, precision-recall curve, ROC AUC and PR AUC.

All functions take rows with ``is_rto`` and ``probability``, and evaluate each ``by`` group
separately. MLlib's evaluators are not used: they bin scores and evaluate one model at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.operators.joins import Lookup
from returnrisk.operators.ordering import add_running_totals
from returnrisk.operators.sketches import estimate_quantiles
from returnrisk.schemas import LABEL

# A return is predicted above this probability.
DECISION_THRESHOLD = 0.5

CONFUSION = ("tn", "fp", "fn", "tp")
DECISION_METRICS = ("accuracy", "precision", "recall", "f1_score")
AUC_METRICS = ("roc_auc", "pr_auc")
METRICS = DECISION_METRICS + AUC_METRICS

# Approximate AUC uses 2**11 - 1 bin edges.
EDGE_SEARCH_STEPS = 11

_CLASSES = ("returned", "delivered")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1]."""
    return scores.filter(
        F.col(LABEL).isin(0, 1) & F.col("probability").between(0.0, 1.0)
    )


def decision_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 (0 on division by zero)."""
    indicators_df = scores.withColumns(
        {"returned": F.col(LABEL), "delivered": 1 - F.col(LABEL)}
    )
    return _with_decision_metrics(indicators_df.groupBy(*by).agg(*_confusion_counts()))


def count_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``returned`` and ``delivered`` rows per probability. Ties are aggregated map-side."""
    return scores.groupBy(*by, "probability").agg(*_class_counts())


def compute_auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts and exact ROC AUC and PR AUC. The AUCs are null if a class is absent."""
    class_totals = [F.sum(name).alias(name) for name in _CLASSES]
    return (
        _cumulative_class_counts(counts, by)
        .groupBy(*by)
        .agg(*class_totals, *_auc_aggregates())
    )


def evaluate(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and all six metrics in one pass over the scores."""
    metrics_df = (
        _cumulative_class_counts(count_by_score(scores, by), by)
        .groupBy(*by)
        .agg(*_confusion_counts(), *_auc_aggregates())
    )
    return _with_decision_metrics(metrics_df).select(*by, *CONFUSION, *METRICS)


def precision_recall_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every threshold. Point 0 has no predicted positives."""
    counts = count_by_score(scores, by).withColumn("points", F.lit(1))
    cumulative_df = add_running_totals(
        counts, by, [F.desc("probability")], [*_CLASSES, "points"]
    )
    predicted_positives = F.col("returned_so_far") + F.col("delivered_so_far")

    def build_point(*values: Column) -> Column:
        names = ("point_index", "threshold", "flagged", "precision", "recall")
        return F.struct(
            *(value.alias(name) for value, name in zip(values, names, strict=True))
        )

    start_point = build_point(*map(F.lit, (0, None, 0, 1.0, 0.0)))
    current_point = build_point(
        F.col("points_so_far"),
        F.col("probability"),
        predicted_positives,
        F.col("returned_so_far") / predicted_positives,
        F.try_divide("returned_so_far", "returned_total"),
    )
    points = F.when(
        F.col("points_so_far") == 1, F.array(start_point, current_point)
    ).otherwise(F.array(current_point))
    return cumulative_df.select(*by, F.inline(points))


def estimate_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC and PR AUC in two scans that shuffle only sketches and bin counts.

    Bin edges are quantiles of the positive (returned) rows' scores, and a score equal to an edge
    gets its own bin. Heavily tied scores therefore stay exact, and any other bin holds under 0.0009
    of the positives, regardless of score range or class imbalance. This bounds the error by 0.0005
    for ROC AUC, and by 0.01 for PR AUC on up to a trillion rows.
    """
    num_bins = 2**EDGE_SEARCH_STEPS
    quantile_levels = [i / num_bins for i in range(1, num_bins)]
    edges = estimate_quantiles(
        scores.filter(F.col(LABEL) == 1), "probability", by, quantile_levels
    )
    edges = Lookup.of(edges.select(*by, F.col("quantiles").alias("edges")))
    df = edges.join_to(scores.select(*by, LABEL, "probability"), by)

    # Binary search for the number of edges below the score.
    df = df.withColumn("below", F.lit(0))
    for step in (2**power for power in reversed(range(EDGE_SEARCH_STEPS))):
        increment_sql = f"if(get(edges, below + {step - 1}) < probability, {step}, 0)"
        df = df.withColumn("below", F.expr(f"below + {increment_sql}"))
    bin_index = F.expr("2 * below + if(get(edges, below) = probability, 1, 0)").alias(
        "place"
    )
    counts = df.groupBy(*by, bin_index).agg(*_class_counts())

    # Each group has at most a few thousand bins, so a regular window is sufficient.
    window = Window.partitionBy(*by).orderBy(F.desc("place"))
    cumulative_df = counts.withColumns(
        {f"{name}_so_far": F.sum(name).over(window) for name in _CLASSES}
    )
    scored_rows = F.sum(F.col("returned") + F.col("delivered")).alias("scored_rows")
    return cumulative_df.groupBy(*by).agg(scored_rows, *_auc_aggregates())


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(LABEL) == 1).alias("returned"),
        F.count_if(F.col(LABEL) == 0).alias("delivered"),
    ]


def _cumulative_class_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return add_running_totals(counts, by, [F.desc("probability")], _CLASSES)


def _confusion_counts() -> list[Column]:
    is_predicted_positive = F.col("probability") > DECISION_THRESHOLD
    cells = {
        "tn": (~is_predicted_positive, "delivered"),
        "fp": (is_predicted_positive, "delivered"),
        "fn": (~is_predicted_positive, "returned"),
        "tp": (is_predicted_positive, "returned"),
    }
    return [
        F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in cells.items()
    ]


def _with_decision_metrics(confusion_df: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(F.col, CONFUSION)
    ratios = {
        "accuracy": (tp + tn, tn + fp + fn + tp),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    return confusion_df.withColumns(
        {
            name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
            for name, operands in ratios.items()
        }
    )


def _auc_aggregates() -> list[Column]:
    """Build trapezoidal-rule AUC aggregates over descending score thresholds.

    Pair counts are doubles because they can overflow a 64-bit integer.
    """
    positives, negatives = (F.col(name).cast("double") for name in _CLASSES)
    tp = F.col("returned_so_far")
    predicted_positives = tp + F.col("delivered_so_far")
    previous_precision = F.coalesce(
        F.try_divide(tp - positives, predicted_positives - positives - negatives),
        F.lit(1.0),
    )
    pair_count = F.sum(positives) * F.sum(negatives)
    roc_auc = F.try_divide(F.sum(negatives * (tp - positives / 2)), pair_count)
    pr_auc = F.try_divide(
        F.sum(positives * (previous_precision + tp / predicted_positives) / 2),
        F.sum(positives),
    )
    return [roc_auc.alias("roc_auc"), F.when(pair_count > 0, pr_auc).alias("pr_auc")]
