"""Jobs that label orders and maintain each sub-order's current shipment status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import DEFAULTS, Settings
from returnrisk.features import labels
from returnrisk.functions.counting import checksum
from returnrisk.operators.concurrency import run_together
from returnrisk.operators.staging import stage
from returnrisk.plans.inputs import LABELED_TABLE, JobInputs
from returnrisk.reports import rates
from returnrisk.schemas import LABEL, LABELED_ORDERS, SHIPMENT_KEY, TABLES, TIMESTAMP
from returnrisk.sources.csv import read_written_csv, write_csv
from returnrisk.sources.loads import CompactedTable, LoadFolder

__all__ = ["label_orders", "label_audit", "csv_round_trip", "upsert_shipment_status"]

LABELED_EXPORT = f"exports/{LABELED_TABLE}"


def label_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join order lines to shipments, label each row, and save the labeled orders.

    Writes Parquet for downstream jobs and CSV for external tools, plus reports of label counts,
    return rates by state and the ten riskiest products.
    """
    inputs = JobInputs(spark, data_dir, settings)
    joined_df = stage(labels.join_orders_with_status(*inputs.order_tables()))
    labeled_df = joined_df.filter(F.col(LABEL).isNotNull())
    report_builders = {
        "label_audit": lambda: labels.summarize_labels(joined_df),
        "state_rates": lambda: rates.rank_states(labeled_df),
        "top_products": lambda: rates.get_riskiest_products(labeled_df, 10),
    }
    saved_df, *_ = run_together(
        spark,
        [
            lambda: inputs.save(LABELED_TABLE, labeled_df),
            lambda: write_csv(labeled_df, inputs.workspace.path(LABELED_EXPORT)),
            lambda: inputs.workspace.report_all(report_builders),
        ],
    )
    return saved_df


def label_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count returned, delivered and unlabeled joined rows before unlabeled rows are dropped."""
    inputs = JobInputs(spark, data_dir, settings)
    return labels.count_labels(*inputs.order_tables())


def csv_round_trip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the labeled orders as CSV and read them back."""
    inputs = JobInputs(spark, data_dir, settings)
    path = inputs.workspace.path(LABELED_EXPORT)
    write_csv(inputs.labeled_orders(), path)
    return read_written_csv(spark, path, LABELED_ORDERS)


def upsert_shipment_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    months_per_load: int = 6,
) -> DataFrame:
    """Upsert shipment reports into the current-status table by sub-order, one period at a time.

    Each load name includes a content checksum, so a period is skipped only if identical data was
    already merged. An interrupted backfill resumes where it stopped, and changed periods are
    merged again.
    """
    inputs = JobInputs(spark, data_dir, settings)
    statuses = ShipmentStatuses(spark, inputs.workspace.path("shipment_status"))
    shipments = inputs.table("shipments")

    period = F.floor(
        (F.year("loaded_at") * 12 + F.month("loaded_at") - 1) / months_per_load
    )
    checksums = shipments.groupBy(period).agg(checksum(*shipments.columns))
    for period_index, period_checksum in sorted(checksums.collect()):
        start, end = (
            _month_start((period_index + offset) * months_per_load) for offset in (0, 1)
        )
        loaded_at = F.col("loaded_at")
        batch_df = shipments.filter(
            (loaded_at >= F.lit(start).cast(TIMESTAMP))
            & (loaded_at < F.lit(end).cast(TIMESTAMP))
        )
        statuses.merge(f"{start}-{period_checksum}", batch_df)
    return statuses.current.read()


class ShipmentStatuses:
    """Stores each sub-order's latest report in ``current`` and null-key reports in ``keyless``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = LoadFolder(spark, path)
        status_schema = labels.SHIPMENT_STATUS_SCHEMA
        deduplicate = labels.latest_reports
        self.current = CompactedTable(folder, "current", status_schema, deduplicate)
        self.keyless = CompactedTable(folder, "keyless", TABLES["shipments"])

    def merge(self, load_name: str, batch_df: DataFrame) -> None:
        """Merge one load idempotently: replayed reports have no effect, even with a null key."""
        has_key = F.col(SHIPMENT_KEY).isNotNull()
        quarantined = self.keyless.adding(
            batch_df.filter(~has_key).exceptAll(self.keyless.read())
        )
        self.current.merge(load_name, batch_df.filter(has_key), quarantined)


def _month_start(months_since_year_zero: int) -> date:
    year, month = divmod(months_since_year_zero, 12)
    return date(year, month + 1, 1)
