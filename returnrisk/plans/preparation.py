"""Jobs that prepare training data: encoding, imputation, scaling, splitting and rebalancing."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from returnrisk.config import DEFAULTS, Settings
from returnrisk.modeling import rebalancing, splitting
from returnrisk.modeling.preparation import (
    Scaler,
    category_codes,
    compute_imputation_stats,
)
from returnrisk.plans.inputs import JobInputs
from returnrisk.schemas import (
    BIGINT,
    CATEGORY_INPUTS,
    INT,
    LABEL,
    MATRIX_FEATURES,
    NUMERIC_INPUTS,
    ORDER_KEY,
    schema,
)
from returnrisk.sources import storage
from returnrisk.sources.tables import create_literal_table
from returnrisk.sources.workspace import Workspace

__all__ = [
    "encode_categories",
    "impute_medians",
    "feature_matrix",
    "standardize_features",
    "class_weights",
    "stratified_split",
    "validation_split",
    "split_summary",
    "stratified_folds",
    "smote_oversample",
    "undersample_majority",
]


def encode_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save the integer encodings for price categories and normalized states."""
    inputs = JobInputs(spark, data_dir, settings)
    codes = category_codes(inputs.feature_columns(CATEGORY_INPUTS))
    return inputs.workspace.save("category_codes", codes)


def impute_medians(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each numeric feature's exact median and the number of missing values to impute."""
    inputs = JobInputs(spark, data_dir, settings)
    return compute_imputation_stats(inputs.feature_columns(NUMERIC_INPUTS))


def feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the training matrix: each order's key, 27 non-null numeric features and label."""
    inputs = JobInputs(spark, data_dir, settings)
    return inputs.training_matrix().select(ORDER_KEY, *MATRIX_FEATURES, LABEL)


def standardize_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize each matrix feature to zero mean and unit variance, and save the scaler."""
    inputs = JobInputs(spark, data_dir, settings)
    matrix = feature_matrix(spark, data_dir, settings)
    scaler = Scaler.fit(matrix)
    path = inputs.workspace.path("scaler.json")
    storage.write_json(spark, path, asdict(scaler))
    return scaler.apply(matrix)


def class_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the class distribution and the weights that correct for class imbalance."""
    inputs = JobInputs(spark, data_dir, settings)
    return rebalancing.compute_class_weights(inputs.counted_orders())


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split labeled orders into reproducible train and test sets with exact stratification."""
    inputs = JobInputs(spark, data_dir, settings)
    return _split_and_report(inputs, {splitting.TEST: settings.test_share})


def validation_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split labeled orders into train, validation and test sets with exact stratification."""
    inputs = JobInputs(spark, data_dir, settings)
    ratios = {
        splitting.TEST: settings.test_share,
        splitting.VALIDATION: settings.validation_share,
    }
    return _split_and_report(inputs, ratios)


def split_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the size, class counts and return rate of the train and test sets."""
    inputs = JobInputs(spark, data_dir, settings)
    return splitting.summarize_planned_split(
        inputs.counted_orders(), settings.test_share
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign labeled orders to shuffled, stratified folds."""
    inputs = JobInputs(spark, data_dir, settings)
    return splitting.assign_stratified_folds(
        _load_labels(inputs), settings.folds, settings.seed
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebalance the training matrix by oversampling the minority class with SMOTE."""
    inputs = JobInputs(spark, data_dir, settings)
    matrix = inputs.training_matrix()
    balanced = rebalancing.oversample(matrix, settings.seed, settings.smote_ratio)
    return _report_class_balance(inputs.workspace, "oversampling", balanced)


def undersample_majority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebalance labeled orders by randomly undersampling the majority class."""
    inputs = JobInputs(spark, data_dir, settings)
    balanced = rebalancing.undersample(_load_labels(inputs), settings.seed)
    return _report_class_balance(inputs.workspace, "undersampling", balanced)


def _load_labels(inputs: JobInputs) -> DataFrame:
    return inputs.labeled_orders().select(ORDER_KEY, LABEL)


def _split_and_report(inputs: JobInputs, ratios: dict[str, float]) -> DataFrame:
    split_df = splitting.split_stratified(
        _load_labels(inputs), ratios, inputs.settings.seed
    )
    inputs.workspace.report("split_sizes", splitting.summarize_splits(split_df))
    return split_df


def _report_class_balance(
    workspace: Workspace, name: str, result: rebalancing.RebalanceResult
) -> DataFrame:
    class_counts = [
        (label, count, result.after[label]) for label, count in result.before.items()
    ]
    report_schema = schema(is_rto=INT, rows_before=BIGINT, rows_after=BIGINT)
    workspace.report(
        name, create_literal_table(workspace.spark, class_counts, report_schema)
    )
    return result.rows
