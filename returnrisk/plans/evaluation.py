"""Jobs that evaluate previous training runs on their holdout predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import DEFAULTS, Settings
from returnrisk.modeling import metrics
from returnrisk.modeling.bundle import describe_bundle
from returnrisk.modeling.runs import RunLog, leaderboard, winners_confusion
from returnrisk.plans.inputs import RUN_LOG_FOLDER, JobInputs
from returnrisk.plans.training import TOP_FEATURE_COUNT
from returnrisk.scoring.deployed import get_top_features

__all__ = [
    "classification_metrics",
    "pr_curve",
    "curve_areas",
    "approx_curve_areas",
    "model_leaderboard",
    "best_model_confusion",
    "run_log",
    "top_features",
]

RUN_KEYS = ["run_id"]


def classification_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each run's confusion matrix, accuracy, precision, recall and F1."""
    inputs = JobInputs(spark, data_dir, settings)
    return metrics.decision_metrics(_load_holdout_scores(inputs), RUN_KEYS)


def pr_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each run's precision and recall at every possible decision threshold."""
    inputs = JobInputs(spark, data_dir, settings)
    return metrics.precision_recall_points(_load_holdout_scores(inputs), RUN_KEYS)


def curve_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC of each run."""
    inputs = JobInputs(spark, data_dir, settings)
    return metrics.compute_auc_from_counts(
        metrics.count_by_score(_load_holdout_scores(inputs), RUN_KEYS), RUN_KEYS
    )


def approx_curve_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ROC AUC and PR AUC with error bounds, without sorting or shuffling the scores."""
    inputs = JobInputs(spark, data_dir, settings)
    return metrics.estimate_auc(_load_holdout_scores(inputs), RUN_KEYS)


def model_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the finished runs of each session on six metrics, and flag the best run."""
    inputs = JobInputs(spark, data_dir, settings)
    runs = inputs.table("training_runs")
    return leaderboard(runs, metrics.evaluate(_load_holdout_scores(inputs), RUN_KEYS))


def best_model_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the confusion matrix of each session's best model for the dashboard."""
    inputs = JobInputs(spark, data_dir, settings)
    runs = inputs.table("training_runs")
    return winners_confusion(runs, classification_metrics(spark, data_dir, settings))


def run_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the sessions that are not logged yet to the run log, and return the whole log."""
    inputs = JobInputs(spark, data_dir, settings)
    runs = inputs.table("training_runs")
    log = RunLog(spark, inputs.workspace.path(RUN_LOG_FOLDER))
    log.append(
        runs.join(
            metrics.evaluate(_load_holdout_scores(inputs), RUN_KEYS), RUN_KEYS, "left"
        )
    )
    return log.read()


def top_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the deployed model's top 15 features by signed importance.

    If ``settings.model_dir`` is set, use the trained model bundle in that directory instead.
    """
    if settings.model_dir:
        report = describe_bundle(spark, settings.model_dir, TOP_FEATURE_COUNT)
        features = report.filter(F.col("panel") == "feature").select(
            "position", "item", "value"
        )
        return features.toDF("rank", "feature", "importance")
    inputs = JobInputs(spark, data_dir, settings)
    return get_top_features(inputs.table("deployed_model"), TOP_FEATURE_COUNT)


def _load_holdout_scores(inputs: JobInputs) -> DataFrame:
    return metrics.filter_valid_scores(inputs.table("holdout_scores"))
