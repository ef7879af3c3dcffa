"""Label orders and update per-PIN return history as shipment reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnrisk.features.labels import return_label
from returnrisk.functions.dates import micros_since_epoch
from returnrisk.functions.places import pad_pin
from returnrisk.operators.joins import (
    Lookup,
    broadcast_if_small,
    preaggregate_for_join,
    matching_join,
)
from returnrisk.operators.staging import checkpoint, stage
from returnrisk.schemas import (
    BIGINT,
    INT,
    LABEL,
    ORDER_KEY,
    SHIPMENT_KEY,
    TEXT,
    TIMESTAMP,
    schema,
)
from returnrisk.sources.loads import CompactedTable, LoadFolder
from returnrisk.streaming.runner import TimeSpan, start_batch_stream

MATCH_WINDOW_DAYS = 90
MATCH_WINDOW_MICROS = MATCH_WINDOW_DAYS * 86_400_000_000

# Rows with a label are shipment reports; rows with a null label are order lines.
ARRIVALS = schema(
    sub_order_no=TEXT,
    loaded_at=TIMESTAMP,
    product_name=TEXT,
    order_status=TEXT,
    pin=TEXT,
    state=TEXT,
    is_rto=INT,
)
LABELED_PAIRS = schema(
    sub_order_no=TEXT,
    product_name=TEXT,
    order_status=TEXT,
    pin=TEXT,
    delivery_state=TEXT,
    is_rto=INT,
    labeled_at=TIMESTAMP,
)
PIN_TOTALS = schema(
    pin=TEXT, pin_order_count=BIGINT, returns=BIGINT, last_loaded_at=TIMESTAMP
)


class LabelStream:
    """Joins order lines to shipment reports loaded at most 90 days before or after them.

    Rows may arrive out of order and arbitrarily late. A watermark would drop late rows, so join
    state is persisted in an arrivals table, and each batch reads the state within 90 days of its
    own rows. That state is filtered to the batch's keys before the join, and hot keys are salted
    per batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.tables = LoadFolder(spark, folder)
        self.arrivals = CompactedTable(self.tables, "arrivals", ARRIVALS)

    def start(
        self,
        order_lines: DataFrame,
        shipments: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start appending labeled pairs to the output table."""
        lines_df = order_lines.select(ORDER_KEY, "loaded_at", "product_name")
        reports_df = _labeled_reports(shipments).withColumnRenamed(
            SHIPMENT_KEY, ORDER_KEY
        )
        arrivals_df = lines_df.unionByName(reports_df, allowMissingColumns=True).dropna(
            subset=ORDER_KEY
        )
        return start_batch_stream(arrivals_df, self.pair, self.folder, trigger_interval)

    def pair(self, batch_df: DataFrame, batch_name: str) -> None:
        """Commit a batch's rows and newly matched pairs, unless the batch is already committed."""
        new_df = stage(batch_df)
        batch_span = TimeSpan.of(new_df, "loaded_at")
        if self.tables.find(batch_span.naming(batch_name)):
            return
        match_span = batch_span.widened(MATCH_WINDOW_MICROS)
        if any(map(match_span.overlaps, self.tables.loads())):
            candidates_df = self.arrivals.read(match_span.overlaps).filter(
                match_span.holds("loaded_at")
            )
            batch_keys = Lookup.of(new_df.select(ORDER_KEY).distinct())
            existing_df = stage(
                batch_keys.join_to(candidates_df, [ORDER_KEY], how="semi")
            )
            pairs_df = _join_within_label_window(
                new_df, existing_df.unionByName(new_df)
            ).union(_join_within_label_window(existing_df, new_df))
        else:
            pairs_df = _join_within_label_window(new_df, new_df)
        self.arrivals.merge(batch_span.naming(batch_name), new_df, {"pairs": pairs_df})

    def read(self) -> DataFrame:
        """Return all pairs labeled so far."""
        return self.tables.read("pairs", LABELED_PAIRS)


class PinHistoryStream:
    """Incrementally updates per-PIN totals from each batch of shipment reports.

    Hot keys are pre-aggregated on both sides, so the join multiplies counts instead of fanning out
    rows. All other rows are shuffled only by the join, and not at all if the batch is small enough
    to broadcast. Each file of line counts is sorted by key, so a batch can skip Parquet pages
    outside its key range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, order_lines: DataFrame
    ) -> None:
        self.folder = folder
        self.totals = CompactedTable(
            LoadFolder(spark, folder), "totals", PIN_TOTALS, _aggregate_pin_totals
        )
        keys_df = order_lines.select(F.col(ORDER_KEY).alias(SHIPMENT_KEY)).dropna()
        counts_df = preaggregate_for_join(keys_df, SHIPMENT_KEY, "lines")
        self.line_counts = stage(counts_df.sortWithinPartitions(SHIPMENT_KEY))

    def start(
        self, shipments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of shipment reports."""
        return start_batch_stream(shipments, self.add, self.folder, trigger_interval)

    def add(self, batch_df: DataFrame, batch_name: str) -> None:
        """Merge a batch into the totals, unless it is already committed."""
        labeled_df = checkpoint(
            _labeled_reports(batch_df)
            .dropna(subset=[SHIPMENT_KEY, "pin"])
            .select(
                SHIPMENT_KEY, "pin", LABEL, F.col("loaded_at").alias("last_loaded_at")
            )
        )
        report_counts_df = preaggregate_for_join(
            labeled_df, SHIPMENT_KEY, "reports", greatest=["last_loaded_at"]
        )
        pair_count = F.col("lines") * F.col("reports")
        min_key, max_key = labeled_df.agg(
            F.min(SHIPMENT_KEY), F.max(SHIPMENT_KEY)
        ).head()
        line_counts_df = self.line_counts.filter(
            F.col(SHIPMENT_KEY).between(min_key, max_key)
        )
        increments_df = line_counts_df.join(
            broadcast_if_small(report_counts_df), SHIPMENT_KEY
        ).select(
            pad_pin(F.col("pin")).alias("pin"),
            pair_count.alias("pin_order_count"),
            (pair_count * F.col(LABEL)).alias("returns"),
            "last_loaded_at",
        )
        self.totals.merge(batch_name, increments_df)

    def read(self) -> DataFrame:
        """Return the current order count, return count, RTO rate and latest report time per PIN."""
        rto_rate = (F.col("returns") / F.col("pin_order_count")).alias("pin_rto_rate")
        totals_df = self.totals.read()
        return totals_df.select(
            "pin", "pin_order_count", "returns", rto_rate, "last_loaded_at"
        )


def _join_within_label_window(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join order lines in ``left_df`` to reports in ``right_df`` within the match window."""
    is_order_line = F.col(LABEL).isNull()
    line_time = F.col("line_loaded_at")
    report_time = F.col("loaded_at")
    lines_df = left_df.filter(is_order_line).withColumnRenamed(
        "loaded_at", "line_loaded_at"
    )
    reports_df = right_df.filter(~is_order_line).drop("product_name")
    pairs_df = matching_join(
        lines_df.select(ORDER_KEY, "product_name", line_time), reports_df, ORDER_KEY
    )
    gap_micros = F.abs(micros_since_epoch(line_time) - micros_since_epoch(report_time))
    derived_cols = {
        "delivery_state": F.col("state"),
        "labeled_at": F.greatest(line_time, report_time),
    }
    return (
        pairs_df.filter(gap_micros <= MATCH_WINDOW_MICROS)
        .withColumns(derived_cols)
        .select(*LABELED_PAIRS.names)
    )


def _labeled_reports(shipments: DataFrame) -> DataFrame:
    label = return_label(F.col("order_status")).alias(LABEL)
    reports_df = shipments.select(
        SHIPMENT_KEY, "order_status", "pin", "state", "loaded_at", label
    )
    return reports_df.filter(F.col(LABEL).isNotNull())


def _aggregate_pin_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("pin").agg(
        F.sum("pin_order_count").alias("pin_order_count"),
        F.sum("returns").alias("returns"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
