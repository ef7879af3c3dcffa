"""Streaming jobs over the source tables.

Each job processes the files that have arrived since its last run in the same ``work_dir``, and
returns a snapshot of its output table. If ``stream_interval`` is set, it keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.config import DEFAULTS, Settings
from returnrisk.plans.inputs import JobInputs
from returnrisk.plans.scoring import load_scoring_model
from returnrisk.streaming.exports import ExportStream
from returnrisk.streaming.orders import LabelStream, PinHistoryStream
from returnrisk.streaming.requests import AnswerStream, RiskCountStream

__all__ = [
    "score_request_stream",
    "risk_counts_stream",
    "ingest_files_stream",
    "label_orders_stream",
    "pin_history_stream",
]


def score_request_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the model once and score incoming requests, emitting one result per order."""
    inputs = JobInputs(spark, data_dir, settings)
    model = load_scoring_model(inputs)
    stream = AnswerStream(spark, inputs.workspace.path("streams/answers"), model)
    requests = inputs.arrivals("score_requests")
    stream.start(requests, settings.stream_interval).awaitTermination()
    return stream.read()


def risk_counts_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update hourly counts of risk levels and errors as requests arrive."""
    inputs = JobInputs(spark, data_dir, settings)
    model = load_scoring_model(inputs)
    stream = RiskCountStream(spark, inputs.workspace.path("streams/risk_counts"), model)
    requests = inputs.arrivals("score_requests")
    stream.start(requests, settings.stream_interval).awaitTermination()
    return stream.read()


def ingest_files_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest each incoming export file once, and report totals per feed."""
    inputs = JobInputs(spark, data_dir, settings)
    stream = ExportStream(spark, inputs.workspace.path("streams/exports"))
    interval = settings.stream_interval
    if settings.exports_dir is None:
        stream.start(inputs.arrivals("csv_files"), interval).awaitTermination()
    else:
        stream.follow(
            settings.exports_dir, settings.files_per_batch, interval
        ).awaitTermination()
    return stream.read()


def label_orders_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label orders by joining the order line and shipment streams, regardless of arrival order."""
    inputs = JobInputs(spark, data_dir, settings)
    stream = LabelStream(spark, inputs.workspace.path("streams/labels"))
    order_lines = inputs.arrivals("order_lines")
    shipments = inputs.arrivals("shipments")
    stream.start(order_lines, shipments, settings.stream_interval).awaitTermination()
    return stream.read()


def pin_history_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the return rate and order count per PIN code as shipment reports arrive."""
    inputs = JobInputs(spark, data_dir, settings)
    order_lines = inputs.table("order_lines")
    stream = PinHistoryStream(
        spark, inputs.workspace.path("streams/pin_history"), order_lines
    )
    shipments = inputs.arrivals("shipments")
    stream.start(shipments, settings.stream_interval).awaitTermination()
    return stream.read()
