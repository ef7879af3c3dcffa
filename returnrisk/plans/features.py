"""Jobs that build order features and return history tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from returnrisk import schemas
from returnrisk.config import DEFAULTS, Settings
from returnrisk.features import history
from returnrisk.features.history import (
    GROUP_COLUMNS,
    HISTORY_SCHEMA,
    HISTORY_FEATURES,
    PIN,
    PRODUCT,
    STATE,
)
from returnrisk.features.labels import label, join_orders_to_shipments
from returnrisk.features.orders import order_features, with_place, with_row_features
from returnrisk.modeling.leakage import audit_leakage
from returnrisk.operators.concurrency import run_together
from returnrisk.operators.joins import Lookup, broadcast_if_small
from returnrisk.operators.staging import checkpoint, stage
from returnrisk.plans.inputs import FEATURE_TABLE, JobInputs
from returnrisk.schemas import BIGINT, LABEL, MODEL_INPUTS, ORDER_KEY, schema
from returnrisk.sources.csv import write_csv
from returnrisk.sources.feeds import read_feed

__all__ = [
    "build_order_features",
    "calendar_features",
    "place_features",
    "price_features",
    "address_quality_features",
    "product_features",
    "history_tables",
    "merge_history_tables",
    "out_of_fold_history",
    "prior_history_features",
    "history_leakage_audit",
    "featurize_new_orders",
]

ORDER_FEEDS = ("orders", "shipments")


def build_order_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the 24 features to the saved labeled orders, and write the result as Parquet and CSV."""
    inputs = JobInputs(spark, data_dir, settings)
    labeled = inputs.saved_labeled_orders()
    features = inputs.save(FEATURE_TABLE, order_features(labeled))
    summary = features.agg(
        labeled.agg(F.count("*")).scalar().alias("input_rows"),
        F.lit(len(labeled.columns)).alias("input_columns"),
        F.count("*").alias("output_rows"),
        F.lit(len(features.columns)).alias("output_columns"),
        F.lit(schemas.DERIVED_FEATURES.names).alias("added_columns"),
    )
    run_together(
        spark,
        [
            lambda: write_csv(
                features, inputs.workspace.path(f"exports/{FEATURE_TABLE}")
            ),
            lambda: inputs.workspace.report("feature_table", summary),
        ],
    )
    return features


def calendar_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse order dates and derive weekday, day, month, and weekend and month start/end flags."""
    inputs = JobInputs(spark, data_dir, settings)
    return _select_feature_group(inputs, "order_date", schemas.CALENDAR_FEATURES)


def place_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize PIN codes and states, add their RTO rate and order count, and flag metro areas."""
    inputs = JobInputs(spark, data_dir, settings)
    return _select_feature_group(inputs, "pin", schemas.PLACE_FEATURES)


def price_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each order's unit price, discount, shipping ratio and price band."""
    inputs = JobInputs(spark, data_dir, settings)
    return _select_feature_group(inputs, "final_price", schemas.PRICE_FEATURES)


def address_quality_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each order's address quality from its PIN code and state."""
    inputs = JobInputs(spark, data_dir, settings)
    return _select_feature_group(inputs, "pin", schemas.ADDRESS_FEATURES)


def product_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each product's RTO rate, order count and name length to its orders."""
    inputs = JobInputs(spark, data_dir, settings)
    return _select_feature_group(inputs, "product_name", schemas.PRODUCT_FEATURES)


def history_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the RTO rate and order count per PIN code, state and product for scoring new orders."""
    inputs = JobInputs(spark, data_dir, settings)
    table = inputs.saved_histories(rebuild=True)
    return history.with_rto_rate(table.read())


def merge_history_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally merge labeled orders from new exports into the saved history tables.

    Merged file IDs are committed in the same load as the counts, and only order-shipment pairs that
    involve a new file are counted. ``new_orders`` is the count the latest merge added to a group.
    """
    inputs = JobInputs(spark, data_dir, settings)
    table = inputs.saved_histories()
    files = inputs.export_files().filter(
        F.col("feed").isin(*ORDER_FEEDS) & F.col("content").isNotNull()
    )
    merged_ids = table.folder.read("merged_files", schema(file_id=BIGINT))
    new_ids = checkpoint(files.select("file_id").subtract(merged_ids))
    if not new_ids.isEmpty():
        new_id_lookup = broadcast_if_small(new_ids)
        new_lines, new_shipments = _load_order_exports(
            files.join(new_id_lookup, "file_id", "left_semi")
        )
        orders = label(new_lines, new_shipments)
        if table.folder.loads_of("merged_files"):
            old_lines, old_shipments = _load_order_exports(
                files.join(new_id_lookup, "file_id", "left_anti")
            )
            orders = orders.union(label(new_lines, old_shipments)).union(
                label(old_lines, new_shipments)
            )
        increment = checkpoint(history.aggregate_history(with_place(orders)))
        load_name = f"exports-{table.folder.next_number()}"
        table.merge(load_name, increment, {"merged_files": new_ids, "added": increment})

    latest_increment = table.folder.read(
        "added", HISTORY_SCHEMA, table.folder.loads_of("added")[-1:]
    )
    new_orders = latest_increment.select(
        *GROUP_COLUMNS, F.col("orders").alias("new_orders")
    )
    return (
        history.with_rto_rate(table.read())
        .join(new_orders, list(GROUP_COLUMNS), "left")
        .fillna(0)
    )


def out_of_fold_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute out-of-fold PIN code, state and product history features for each order."""
    inputs = JobInputs(spark, data_dir, settings)
    orders = inputs.orders_awaiting_history([ORDER_KEY, LABEL])
    with_history = history.with_out_of_fold_history(
        orders, settings.folds, settings.seed
    )
    return with_history.select(*orders.columns, "fold", *HISTORY_FEATURES)


def prior_history_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each order's PIN code, state and product history from earlier order dates only."""
    inputs = JobInputs(spark, data_dir, settings)
    columns = (ORDER_KEY, "order_date", LABEL)
    orders = inputs.orders_awaiting_history(columns)
    # Add product history first so that the long product names are shuffled at most once.
    with_product = stage(
        history.with_prior_history(orders, [PRODUCT]).drop(PRODUCT.key)
    )
    with_history = history.with_prior_history(with_product, [PIN, STATE])
    return with_history.select(*columns, *HISTORY_FEATURES)


def history_leakage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much of each history feature's predictive power comes from target leakage."""
    inputs = JobInputs(spark, data_dir, settings)
    return audit_leakage(inputs.counted_history_keys())


def featurize_new_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 27 model inputs for newly exported orders using the saved history tables.

    An order's features do not depend on its own status or on any other new order.
    """
    return build_new_order_features(JobInputs(spark, data_dir, settings)).drop(LABEL)


def build_new_order_features(inputs: JobInputs) -> DataFrame:
    """Return the key, model inputs and label (if known) of each newly exported order."""
    history_lookup, (order_lines, shipments) = run_together(
        inputs.spark,
        [
            lambda: Lookup.of(inputs.saved_histories().read()),
            lambda: _load_order_exports(inputs.export_files()),
        ],
    )
    orders = with_row_features(join_orders_to_shipments(order_lines, shipments))
    return history.with_history_or_defaults(orders, history_lookup).select(
        ORDER_KEY, *MODEL_INPUTS, LABEL
    )


def _select_feature_group(
    inputs: JobInputs, source_col: str, feature_schema: StructType
) -> DataFrame:
    return inputs.feature_columns([ORDER_KEY, source_col, *feature_schema.names])


def _load_order_exports(files: DataFrame) -> list[DataFrame]:
    """Parse the exports once and return the staged order lines and shipments."""
    staging_tasks = [partial(stage, read_feed(files, feed)) for feed in ORDER_FEEDS]
    return run_together(files.sparkSession, staging_tasks)
