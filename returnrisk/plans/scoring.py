"""Return-risk scoring jobs for requests and raw orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import DEFAULTS, Settings
from returnrisk.features.history import PIN, PRODUCT, STATE, with_prior_history
from returnrisk.modeling.bundle import ModelBundle
from returnrisk.operators.concurrency import run_together
from returnrisk.operators.staging import stage
from returnrisk.plans.features import featurize_new_orders, build_new_order_features
from returnrisk.plans.inputs import JobInputs
from returnrisk.plans.training import load_or_train_model
from returnrisk.schemas import LABEL, MODEL_INPUTS
from returnrisk.scoring import answers, requests
from returnrisk.scoring.comparison import compare_models
from returnrisk.scoring.deployed import DeployedModel

__all__ = [
    "score_request_batches",
    "score_with_trained_model",
    "batch_responses",
    "parse_requests",
    "validate_requests",
    "score_new_orders",
    "compare_models_on_new_orders",
    "backtest_risk_bands",
]


def load_scoring_model(inputs: JobInputs) -> answers.RiskModel:
    """Load the model from ``model_dir`` if set, otherwise from the ``deployed_model`` table."""
    if inputs.settings.model_dir:
        return ModelBundle.load(inputs.spark, inputs.settings.model_dir)
    return DeployedModel.from_table(inputs.table("deployed_model"))


def score_request_batches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and score every requested order, and save the predictions and errors as JSON."""
    inputs = JobInputs(spark, data_dir, settings)
    model = load_scoring_model(inputs)
    predictions = answers.score_requests(_load_requests(inputs), model)
    return inputs.workspace.save_json("answers", predictions)


def score_with_trained_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the logged requests with the model trained in this workspace, before deployment."""
    inputs = JobInputs(spark, data_dir, settings)
    model = load_or_train_model(inputs)
    return answers.score_requests(_load_requests(inputs), model)


def batch_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save one JSON response per request, preserving the order of its items."""
    inputs = JobInputs(spark, data_dir, settings)
    model = load_scoring_model(inputs)
    responses = answers.build_responses(_load_requests(inputs), model)
    return inputs.workspace.save_json("responses", responses)


def parse_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse JSON requests (single orders or arrays) into one typed row per order."""
    inputs = JobInputs(spark, data_dir, settings)
    return _parse_requested_orders(inputs).select(
        "request_id", "item_index", *MODEL_INPUTS
    )


def validate_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every field in the requested orders that is missing, out of range or the wrong type."""
    inputs = JobInputs(spark, data_dir, settings)
    return requests.find_field_errors(_parse_requested_orders(inputs))


def score_new_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score newly exported orders using saved history features, and save the scores and errors."""
    inputs = JobInputs(spark, data_dir, settings)
    features = featurize_new_orders(spark, data_dir, settings)
    model = load_scoring_model(inputs)
    scores = answers.score_orders(features, model, requests.ORDER_BOUNDS)
    return inputs.workspace.save("order_scores", scores)


def compare_models_on_new_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the retrained and deployed models on newly exported orders to decide which to serve.

    The retrained model is loaded from the workspace, and is trained and saved first if missing. Its
    training data excludes the new exports. The deployed model is not modified.
    """
    inputs = JobInputs(spark, data_dir, settings)
    retrained_model, orders = run_together(
        spark,
        [lambda: load_or_train_model(inputs), lambda: build_new_order_features(inputs)],
    )
    models = {"deployed": load_scoring_model(inputs), "retrained": retrained_model}
    return compare_models(orders.dropna(subset=LABEL), models)


def backtest_risk_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest risk levels against actual returns by month, with point-in-time history features."""
    inputs = JobInputs(spark, data_dir, settings)
    orders = inputs.orders_awaiting_history(["order_date", LABEL, *MODEL_INPUTS])
    dated_orders = with_prior_history(
        orders.filter(F.col("order_date").isNotNull()), [PIN, STATE]
    )
    model = load_scoring_model(inputs)
    partially_scored = stage(
        answers.prescore_orders(dated_orders, model, requests.ORDER_BOUNDS)
    )
    features = with_prior_history(partially_scored, [PRODUCT])
    return answers.backtest(
        answers.score_orders(features, model, requests.ORDER_BOUNDS)
    )


def _load_requests(inputs: JobInputs) -> DataFrame:
    raw_requests = inputs.table("score_requests").select("request_id", "body")
    return requests.deduplicate_requests(raw_requests)


def _parse_requested_orders(inputs: JobInputs) -> DataFrame:
    orders = requests.explode_orders(_load_requests(inputs))
    return requests.with_typed_fields(
        orders.filter(F.col("item_index") != requests.MALFORMED_INDEX)
    )
