"""Score streaming requests and aggregate the outcomes by hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnrisk.functions.dates import start_of_hour
from returnrisk.modeling.classifiers import PROBABILITY
from returnrisk.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, schema
from returnrisk.scoring.answers import PREDICTION_SCHEMA, RiskModel, score_requests
from returnrisk.scoring.requests import deduplicate_requests
from returnrisk.sources.loads import CompactedTable, LoadFolder
from returnrisk.streaming.runner import TimeSpan, start_batch_stream

ANSWERS = schema(
    schema(request_id=BIGINT, item_index=INT, received_at=TIMESTAMP), PREDICTION_SCHEMA
)
HOURLY_TOTALS = schema(
    hour_start=TIMESTAMP, outcome=TEXT, answers=BIGINT, probability_sum=DOUBLE
)

_HOUR_KEYS = ("hour_start", "outcome")


class AnswerStream:
    """Scores each request exactly once, no matter how late it or a duplicate arrives.

    A watermark would evict old request IDs, and streaming state without one would be unbounded, so
    processed IDs are persisted in a table instead. Duplicates share the same ``received_at``, so
    each load's name encodes its time span and a batch reads only the loads that overlap its own.
    """

    def __init__(self, spark: SparkSession, folder: str, model: RiskModel) -> None:
        self.folder = folder
        self.model = model
        self.tables = LoadFolder(spark, folder)
        self.answered = CompactedTable(
            self.tables, "answered", schema(request_id=BIGINT)
        )

    def start(
        self, requests_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring a stream of requests."""
        return start_batch_stream(
            requests_df, self.answer, self.folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return all predictions and errors written so far."""
        return self.tables.read("answers", ANSWERS)

    def answer(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        """Write and return predictions for a batch's new requests. Replays reuse stored results."""
        batch_span = TimeSpan.of(batch_df, "received_at")
        load = self.tables.find(batch_span.naming(batch_name))
        if load is None:
            processed_ids_df = self.answered.read(batch_span.overlaps)
            new_df = deduplicate_requests(batch_df).join(
                processed_ids_df, "request_id", "left_anti"
            )
            predictions_df = score_requests(new_df, self.model).select(*ANSWERS.names)
            output_tables = {"answers": predictions_df, **self.answered.adding(new_df)}
            load = self.tables.write(batch_span.naming(batch_name), output_tables)
        return self.tables.read("answers", ANSWERS, [load])


class RiskCountStream:
    """Maintains hourly counts of risk levels and errors. Each batch updates only affected hours."""

    def __init__(self, spark: SparkSession, folder: str, model: RiskModel) -> None:
        self.folder = folder
        self.answers = AnswerStream(spark, f"{folder}/answered", model)
        hourly_folder = LoadFolder(spark, f"{folder}/hourly")
        self.totals = CompactedTable(
            hourly_folder, "totals", HOURLY_TOTALS, _aggregate_hourly_totals
        )

    def start(
        self, requests_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start counting the outcomes of a stream of requests."""
        return start_batch_stream(
            requests_df, self.count, self.folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the current count and mean probability per hour and outcome."""
        mean_probability = (F.col("probability_sum") / F.col("answers")).alias(
            "mean_probability"
        )
        return self.totals.read().select(*_HOUR_KEYS, "answers", mean_probability)

    def count(self, batch_df: DataFrame, batch_name: str) -> None:
        """Score a batch's new requests and merge the outcomes into the totals by hour received."""
        outcomes_df = self.answers.answer(batch_df, batch_name).select(
            start_of_hour(F.col("received_at")).alias("hour_start"),
            F.coalesce("risk_level", "error").alias("outcome"),
            F.lit(1).alias("answers"),
            F.col(PROBABILITY).alias("probability_sum"),
        )
        self.totals.merge(batch_name, outcomes_df)


def _aggregate_hourly_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(col_name).alias(col_name) for col_name in ("answers", "probability_sum")
    ]
    return totals.groupBy(*_HOUR_KEYS).agg(*sum_exprs)
