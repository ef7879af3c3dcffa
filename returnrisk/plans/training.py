"""Training, comparing, cross-validating and saving return-risk models."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnrisk.config import DEFAULTS, Settings
from returnrisk.features import history
from returnrisk.modeling import selection
from returnrisk.modeling.bundle import (
    ModelBundle,
    Recipe,
    describe_bundle,
    read_metadata,
)
from returnrisk.modeling.classifiers import (
    PROBABILITY,
    TrainingSet,
    predicted_class,
    get_class_weights,
    run_fits,
)
from returnrisk.modeling.metrics import CONFUSION
from returnrisk.modeling.preparation import Encoder, Scaler
from returnrisk.modeling.rebalancing import rebalance, apply_class_weighting
from returnrisk.modeling.runs import PERFORMANCE, RunLog
from returnrisk.modeling.splitting import (
    TEST,
    TRAIN,
    part,
    split_by_order,
    split_stratified,
    summarize_splits,
)
from returnrisk.operators.concurrency import run_together
from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import stage
from returnrisk.plans.inputs import (
    MODEL_FOLDER,
    RUN_LOG_FOLDER,
    TRAINING_COLUMNS,
    JobInputs,
)
from returnrisk.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    LABEL,
    MATRIX_FEATURES,
    MODEL_INPUTS,
    ORDER_KEY,
    TEXT,
    schema,
)
from returnrisk.sources.tables import create_literal_table

__all__ = [
    "train_and_select_model",
    "trained_model_report",
    "cross_validate_model",
    "train_logistic",
    "train_forest",
    "train_boosted",
    "train_boosted_weighted",
    "train_boosted_balanced",
    "train_without_leakage",
    "compare_rebalancing",
    "feature_importance",
    "model_bundle_reload",
]

log = logging.getLogger(__name__)

LOGISTIC = "logistic_regression"
TOP_FEATURE_COUNT = 15


def train_and_select_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the candidate models on the saved features, compare them, and save the best by F1.

    Every run is logged with its model. The history features include each order's own label, so
    target leakage inflates these metrics; use ``train_without_leakage`` for a realistic estimate.
    """
    inputs = JobInputs(spark, data_dir, settings)
    trials = _select_model_for_orders(inputs)
    best = selection.best_trial(trials)
    rows = [
        (trial.spec.name, position, sum(trial.train_sizes.values()), trial.test_rows)
        + tuple(trial.performance[name] for name in PERFORMANCE.names)
        + (trial is best,)
        for position, trial in enumerate(trials, start=1)
    ]
    base_schema = schema(
        model_name=TEXT, declared_order=INT, train_rows=BIGINT, test_rows=BIGINT
    )
    return create_literal_table(
        spark, rows, schema(base_schema, PERFORMANCE, is_best=BOOLEAN)
    )


def trained_model_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the best model's metrics, confusion matrix and top features for the dashboard.

    All values are read from the bundle in ``model_dir`` if set, otherwise from the workspace
    bundle. In the latter case, model selection runs first if no bundle exists for these orders.
    """
    inputs = JobInputs(spark, data_dir, settings)
    if not settings.model_dir and not inputs.is_saved(MODEL_FOLDER):
        _select_model_for_orders(inputs)
    path = settings.model_dir or inputs.workspace.path(MODEL_FOLDER)
    return describe_bundle(spark, path, TOP_FEATURE_COUNT)


def select_model(inputs: JobInputs, features: DataFrame) -> list[selection.Trial]:
    """Encode, split, rebalance, scale, fit and evaluate; log the runs and save the best model."""
    workspace = inputs.workspace
    settings = inputs.settings
    features = features.select(*TRAINING_COLUMNS)
    encoder = Encoder.fit(features)
    split_df = _split_train_test(encoder.apply(features), settings)
    workspace.report("split_sizes", summarize_splits(split_df))

    train = rebalance(
        part(split_df, TRAIN), settings.rebalancing, settings.seed, settings.smote_ratio
    )
    scaler = Scaler.fit(train)
    specs = [
        apply_class_weighting(settings.rebalancing, spec) for spec in settings.models
    ]
    trials = selection.run_trials(specs, train, part(split_df, TEST), scaler, settings)
    best = selection.best_trial(trials)
    log.info(
        "class sizes after rebalancing: %s; best model: %s",
        best.train_sizes,
        best.spec.name,
    )

    bundle = ModelBundle(best.spec, encoder, scaler, best.classifier, best.performance)
    run_log = RunLog(workspace.spark, workspace.path(RUN_LOG_FOLDER))
    run_together(
        workspace.spark,
        [
            partial(run_log.record, trials),
            partial(bundle.save, workspace.path(MODEL_FOLDER)),
        ],
    )
    return trials


def cross_validate_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-validate the saved model on stratified folds, and summarize five metrics across folds.

    Reuses the saved hyperparameters, encoder and scaler. If the workspace has no model, a logistic
    regression recipe is fitted and saved first.
    """
    inputs = JobInputs(spark, data_dir, settings)
    return validate_saved_model(inputs, inputs.saved_features())


def validate_saved_model(inputs: JobInputs, features: DataFrame) -> DataFrame:
    """Cross-validate the workspace's model on saved features."""
    features = features.select(*TRAINING_COLUMNS)
    path = inputs.workspace.path(MODEL_FOLDER)
    if read_metadata(inputs.spark, path) is None:
        Recipe.fit(inputs.settings.model(LOGISTIC), features).save(path)
    recipe = Recipe.load(inputs.spark, path)
    matrix = recipe.encoder.apply(features)
    return selection.cross_validate(recipe.spec, matrix, recipe.scaler, inputs.settings)


def train_logistic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the balanced, regularized logistic model on all rows, and report its coefficients."""
    inputs = JobInputs(spark, data_dir, settings)
    output_schema = schema(term=TEXT, coefficient=DOUBLE, objective=DOUBLE)
    spec = settings.model(LOGISTIC)
    matrix = inputs.training_matrix()
    scaler = Scaler.fit(matrix)
    training_set = TrainingSet.of(matrix, [spec], settings, scaler)
    if len(training_set.sizes) < 2:
        return create_literal_table(spark, [], output_schema)
    model = training_set.fit(spec)
    objective = model.objective(
        scaler.apply(matrix), get_class_weights(spec, training_set.sizes)
    )
    terms = [
        *zip(MATRIX_FEATURES, model.coefficients, strict=True),
        ("intercept", model.intercept),
    ]
    return create_literal_table(
        spark, [(*term, objective) for term in terms], output_schema
    )


def train_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the class-balanced random forest, and score train and test orders."""
    inputs = JobInputs(spark, data_dir, settings)
    return _fit_and_score(inputs, "random_forest")


def train_boosted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train unweighted gradient-boosted trees, and score train and test orders."""
    inputs = JobInputs(spark, data_dir, settings)
    return _fit_and_score(inputs, "gradient_boosting")


def train_boosted_weighted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train boosted trees with returned orders upweighted, and score train and test orders."""
    inputs = JobInputs(spark, data_dir, settings)
    return _fit_and_score(inputs, "boosted_weighted")


def train_boosted_balanced(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train boosted trees with balanced class weights, and score train and test orders."""
    inputs = JobInputs(spark, data_dir, settings)
    return _fit_and_score(inputs, "boosted_balanced")


def train_without_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the logistic model without target leakage, and score train and test orders.

    The data is split by sub-order first. Training rows get out-of-fold history features, and test
    rows get history from the full training set. The encoder, scaler and model are fitted on
    training rows only.
    """
    inputs = JobInputs(spark, data_dir, settings)
    orders = inputs.orders_awaiting_history(TRAINING_COLUMNS)
    orders = split_by_order(orders, settings.test_share, settings.seed)
    train, test = (orders.filter(F.col("split") == name) for name in (TRAIN, TEST))
    splits_with_history = run_together(
        spark,
        [
            lambda: history.with_out_of_fold_history(
                train, settings.folds, settings.seed
            ),
            lambda: history.with_history_or_defaults(
                test, Lookup.of(history.aggregate_history(train))
            ),
        ],
    )
    train, test = (df.select("split", *TRAINING_COLUMNS) for df in splits_with_history)
    features = stage(train.union(test))

    matrix = Encoder.fit(part(features, TRAIN)).apply(features)
    scaler = Scaler.fit(part(matrix, TRAIN))
    spec = settings.model(LOGISTIC)
    model = TrainingSet.of(part(matrix, TRAIN), [spec], settings, scaler).fit(spec)
    return _select_predictions(model.score(scaler.apply(matrix)))


def compare_rebalancing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the four class-imbalance strategies by the logistic model's test metrics."""
    inputs = JobInputs(spark, data_dir, settings)
    split_df = _split_train_test(inputs.training_matrix(), settings)
    trials = selection.try_strategies(
        settings.model(LOGISTIC), part(split_df, TRAIN), part(split_df, TEST), settings
    )
    results = [
        (
            strategy,
            trial.train_sizes.get(0, 0),
            trial.train_sizes.get(1, 0),
            trial.test_rows,
        )
        + tuple(trial.performance[name] for name in PERFORMANCE.names)
        for strategy, trial in trials.items()
    ]
    base_schema = schema(
        strategy=TEXT, train_delivered=BIGINT, train_returned=BIGINT, test_rows=BIGINT
    )
    return create_literal_table(
        spark, results, schema(base_schema, PERFORMANCE)
    ).select(
        *base_schema.names, *CONFUSION, "precision", "recall", "f1_score", "roc_auc"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by importance for the logistic, random forest and gradient-boosted models."""
    inputs = JobInputs(spark, data_dir, settings)
    matrix = inputs.training_matrix()
    logistic_spec = settings.model(LOGISTIC)
    tree_specs = [settings.model("random_forest"), settings.model("gradient_boosting")]
    full_set = TrainingSet.of(matrix, [logistic_spec], settings, Scaler.fit(matrix))
    training_set = TrainingSet.of(
        part(_split_train_test(matrix, settings), TRAIN), tree_specs, settings
    )
    fit_tasks = [
        (full_set, logistic_spec),
        *((training_set, spec) for spec in tree_specs),
    ]
    models = run_fits(fit_tasks, TrainingSet.fit)

    rows = [
        (spec.name, MATRIX_FEATURES[index], index, importance)
        for spec, model in zip([logistic_spec, *tree_specs], models, strict=True)
        for index, importance in enumerate(model.importances())
    ]
    output_schema = schema(
        model_name=TEXT, feature=TEXT, feature_index=INT, importance=DOUBLE
    )
    window = Window.partitionBy("model_name").orderBy(F.desc("importance"), "feature")
    return create_literal_table(spark, rows, output_schema).withColumn(
        "rank", F.row_number().over(window)
    )


def model_bundle_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save and reload the logistic model bundle, and score every order with both versions."""
    inputs = JobInputs(spark, data_dir, settings)
    features = inputs.training_features()
    path = inputs.workspace.path("logistic_model")
    bundle = _fit_logistic_bundle(features, settings)
    bundle.save(path)

    scored = bundle.score(
        features.withColumn("inputs", F.array(F.struct(*MODEL_INPUTS)))
    )
    fitted_probability = F.col(PROBABILITY).alias("fitted_probability")
    # ``inline`` keeps the two models in separate codegen methods; a fused method is not compiled.
    scored = scored.select(ORDER_KEY, LABEL, fitted_probability, F.inline("inputs"))
    rescored = ModelBundle.load(spark, path).score(scored)
    return rescored.withColumnRenamed(PROBABILITY, "reloaded_probability")


def load_or_train_model(inputs: JobInputs) -> ModelBundle:
    """Load the workspace's model, first fitting and saving a logistic model if none exists."""
    path = inputs.workspace.path(MODEL_FOLDER)
    if read_metadata(inputs.spark, path) is None:
        _fit_logistic_bundle(inputs.training_features(), inputs.settings).save(path)
    return ModelBundle.load(inputs.spark, path)


def _fit_logistic_bundle(features: DataFrame, settings: Settings) -> ModelBundle:
    """Fit a logistic model bundle on all rows. Its recorded metrics are in-sample."""
    recipe = Recipe.fit(settings.model(LOGISTIC), features)
    matrix = recipe.encoder.apply(features)
    scaler = recipe.scaler
    (trial,) = selection.run_trials([recipe.spec], matrix, matrix, scaler, settings)
    return ModelBundle(
        recipe.spec, recipe.encoder, scaler, trial.classifier, trial.performance
    )


def _select_model_for_orders(inputs: JobInputs) -> list[selection.Trial]:
    """Run model selection on the saved features, and record the source of the training orders."""
    inputs.workspace.record_source(MODEL_FOLDER, None)
    trials = select_model(inputs, inputs.saved_features())
    inputs.workspace.record_source(MODEL_FOLDER, inputs.order_source)
    return trials


def _split_train_test(matrix: DataFrame, settings: Settings) -> DataFrame:
    return split_stratified(matrix, {TEST: settings.test_share}, settings.seed)


def _fit_and_score(inputs: JobInputs, model_name: str) -> DataFrame:
    split_df = _split_train_test(inputs.training_matrix(), inputs.settings)
    spec = inputs.settings.model(model_name)
    model = TrainingSet.of(part(split_df, TRAIN), [spec], inputs.settings).fit(spec)
    return _select_predictions(model.score(split_df))


def _select_predictions(scored: DataFrame) -> DataFrame:
    prediction = predicted_class(F.col(PROBABILITY)).alias("predicted_rto")
    return scored.select(ORDER_KEY, LABEL, "split", PROBABILITY, prediction)
