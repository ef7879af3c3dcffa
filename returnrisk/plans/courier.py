"""Jobs for address quality and courier delivery metrics by location."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.config import DEFAULTS, Settings
from returnrisk.features import courier
from returnrisk.features.addresses import (
    COMPONENT_POINTS,
    get_city_names,
    with_address_completeness,
)
from returnrisk.features.orders import with_place
from returnrisk.operators.staging import checkpoint, repartition_if_small
from returnrisk.plans.inputs import JobInputs
from returnrisk.schemas import LABEL, ORDER_KEY
from returnrisk.sources.csv import write_csv
from returnrisk.sources.workspace import Workspace

__all__ = [
    "address_completeness",
    "failure_by_address_score",
    "courier_state_rollup",
    "courier_pin_rollup",
    "courier_enriched_orders",
]


def address_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each parcel's free-text address by the components that it contains."""
    inputs = JobInputs(spark, data_dir, settings)
    parcels = _score_parcel_addresses(inputs)
    return parcels.select(
        "consignment_no", *COMPONENT_POINTS, "completeness", "address_length"
    )


def failure_by_address_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the delivery failure rate for each address completeness score."""
    inputs = JobInputs(spark, data_dir, settings)
    return courier.count_failures_by_score(_score_parcel_addresses(inputs))


def courier_state_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the courier's volume, failure rate and delivery time per state as CSV."""
    inputs = JobInputs(spark, data_dir, settings)
    state_metrics = courier.aggregate_by_state(inputs.table("consignments"))
    return _export_rollup(inputs.workspace, "courier_states", state_metrics)


def courier_pin_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export failures, delivery time and address quality for PIN codes with at least 3 parcels."""
    inputs = JobInputs(spark, data_dir, settings)
    pin_metrics = courier.aggregate_by_pin(_score_parcel_addresses(inputs))
    return _export_rollup(inputs.workspace, "courier_pins", pin_metrics)


def courier_enriched_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich labeled orders with the courier metrics for their PIN code and state."""
    inputs = JobInputs(spark, data_dir, settings)
    orders = with_place(inputs.labeled_orders())
    return courier.with_courier_metrics(
        orders.select(ORDER_KEY, LABEL, "pin", "state_clean"),
        courier.aggregate_by_pin(_score_parcel_addresses(inputs)),
        courier.aggregate_by_state(inputs.table("consignments")),
    )


def _score_parcel_addresses(inputs: JobInputs) -> DataFrame:
    cities = get_city_names(inputs.table("postal_districts"))
    parcels = repartition_if_small(inputs.table("consignments"))
    return with_address_completeness(parcels, "receiver_address", cities)


def _export_rollup(workspace: Workspace, name: str, rollup: DataFrame) -> DataFrame:
    rollup = checkpoint(rollup)
    write_csv(rollup, workspace.path(f"exports/{name}"))
    return rollup
