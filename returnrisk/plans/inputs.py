"""Resolve job inputs from source tables, ingested feeds and saved workspace tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from returnrisk.config import Settings
from returnrisk.features import history
from returnrisk.features.labels import label, label_counted
from returnrisk.features.orders import order_features, with_place, with_row_features
from returnrisk.modeling.preparation import Encoder
from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import stage
from returnrisk.schemas import (
    TABLE_TO_FEED,
    LABEL,
    LABELED_ORDERS,
    MODEL_INPUTS,
    ORDER_FEATURES,
    ORDER_KEY,
    TABLES,
)
from returnrisk.sources import landing, storage
from returnrisk.sources.feeds import FeedTables
from returnrisk.sources.loads import CompactedTable, LoadFolder
from returnrisk.sources.tables import read_table, stream_table
from returnrisk.sources.workspace import Workspace

# Table and directory names within the workspace.
FEED_FOLDER = "ingested"
LABELED_TABLE = "labeled_orders"
FEATURE_TABLE = "order_features"
HISTORY_TABLE = "histories"
MODEL_FOLDER = "model"
RUN_LOG_FOLDER = "run_log"

TRAINING_COLUMNS = (ORDER_KEY, *MODEL_INPUTS, LABEL)


class JobInputs:
    """Provides the input tables for a job.

    Labeled orders and features are read from the workspace if an earlier job saved them from the
    same source files, so the expensive join runs only once. Otherwise, the ``saved_*`` methods
    build and save them, while other methods compute only the requested data from the sources.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.workspace = Workspace(spark, settings.work_dir)

    @cached_property
    def order_source(self) -> str:
        """Fingerprint of the source files for order lines and shipment reports."""
        if self.settings.work_dir is None:
            return "this run"
        feed_dir = self.workspace.path(FEED_FOLDER)
        names = ("order_lines", "shipments")
        paths = {
            feed_dir if self._feed_of(name) else self._source_path(name)
            for name in names
        }
        return storage.fingerprint_paths(self.spark, *paths)

    @cached_property
    def export_source(self) -> str:
        """Fingerprint of the CSV exports and their manifest."""
        paths = filter(
            None, [self.settings.exports_dir, self._source_path("csv_files")]
        )
        return storage.fingerprint_paths(self.spark, *paths)

    def is_saved(self, name: str) -> bool:
        """Return whether a saved output exists and matches the current source fingerprint."""
        fingerprint = self.workspace.source_of(name)
        return fingerprint is not None and fingerprint == self.order_source

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Save an order-derived table with its source fingerprint for reuse, and read it back."""
        fingerprint = self.order_source
        saved_df = self.workspace.save(name, rows)
        self.workspace.record_source(name, fingerprint)
        return saved_df

    def has(self, name: str) -> bool:
        """Return whether a table exists in the data directory or as an ingested feed."""
        return storage.exists(self.spark, self._source_path(name)) or bool(
            self._feed_of(name)
        )

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory, falling back to its ingested feed."""
        if name not in TABLES:
            return self.table_as_stored(name)
        if self._feed_of(name):
            return self.table_as_stored(name).select(*TABLES[name].names)
        return read_table(self.spark, self.data_dir, name)

    def table_as_stored(self, name: str) -> DataFrame:
        """Like :meth:`table`, but use the stored schema instead of the declared one."""
        if feed := self._feed_of(name):
            return self.feed_tables().table(feed)
        return self.spark.read.parquet(self._source_path(name))

    def feed_tables(self) -> FeedTables:
        """Return the target tables for export ingestion."""
        return FeedTables(self.spark, self.workspace.path(FEED_FOLDER))

    def arrivals(self, name: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return stream_table(
            self.spark, self.data_dir, name, self.settings.files_per_batch
        )

    def export_files(self) -> DataFrame:
        """Return the CSV export files with their content.

        The ``csv_files`` table is the manifest. Content is read from ``exports_dir`` if set,
        otherwise from the table. With a directory but no manifest, all of its files are included.
        """
        if self.settings.exports_dir is None:
            return self.table("csv_files")
        if not storage.exists(self.spark, self._source_path("csv_files")):
            return landing.scan_export_folder(self.spark, self.settings.exports_dir)
        return landing.read_listed_files(
            self.table("csv_files"), self.settings.exports_dir
        )

    def order_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the order lines and shipments tables."""
        return self.table("order_lines"), self.table("shipments")

    def labeled_orders(self) -> DataFrame:
        """Return order lines joined to their shipments and labeled."""
        if self.is_saved(LABELED_TABLE):
            return self.workspace.load(LABELED_TABLE, LABELED_ORDERS)
        return label(*self.order_tables())

    def counted_orders(self, *columns: str) -> DataFrame:
        """Return the order key, label and ``columns`` for reporting; rows may be pre-aggregated."""
        if self.is_saved(LABELED_TABLE):
            return self.labeled_orders()
        return label_counted(*self.order_tables(), columns)

    def counted_history_keys(self) -> DataFrame:
        """Return :meth:`counted_orders` with the zero-padded pin, normalized state and product."""
        return with_place(self.counted_orders("pin", "delivery_state", "product_name"))

    def orders_awaiting_history(
        self,
        columns: Sequence[str],
        dimensions: Sequence[history.Dimension] = history.DIMENSIONS,
    ) -> DataFrame:
        """Return the non-history features in ``columns``, plus the label and history join keys.

        History features need two passes, so the rows are materialized to avoid repeating the
        source join.
        """
        required_cols = dict.fromkeys(
            [*columns, LABEL, *(dim.key for dim in dimensions)]
        )
        base_cols = [
            name for name in required_cols if name not in history.HISTORY_FEATURES
        ]
        orders = with_row_features(self.labeled_orders()).select(*base_cols)
        return orders if self.is_saved(LABELED_TABLE) else stage(orders)

    def feature_columns(
        self, columns: Sequence[str], read_often: bool = False
    ) -> DataFrame:
        """Select feature columns, computing only the history features they require.

        With ``read_often``, materialize the result if each read would repeat a shuffle join.
        """
        if self.is_saved(FEATURE_TABLE):
            return self.saved_features().select(*columns)
        dims = [
            dim
            for dim in history.DIMENSIONS
            if dim.rate in columns or dim.count in columns
        ]
        if not dims:
            return with_row_features(self.labeled_orders()).select(*columns)
        orders = self.orders_awaiting_history(columns, dims)
        counts = Lookup.of(history.aggregate_history(orders, dims))
        features = history.with_history(orders, counts, dims).select(*columns)
        return stage(features) if read_often and not counts.is_small else features

    def training_features(self) -> DataFrame:
        """Return each order's key, model inputs and label, optimized for multi-pass training."""
        return self.feature_columns(TRAINING_COLUMNS, read_often=True)

    def training_matrix(self) -> DataFrame:
        """Return the key, label and 27 matrix columns, with the encoder fitted on all rows."""
        features = self.training_features()
        return Encoder.fit(features).apply(features)

    def saved_labeled_orders(self) -> DataFrame:
        """Load the saved labeled orders, building them first if missing or stale."""
        if not self.is_saved(LABELED_TABLE):
            self.save(LABELED_TABLE, label(*self.order_tables()))
        return self.workspace.load(LABELED_TABLE, LABELED_ORDERS)

    def saved_features(self) -> DataFrame:
        """Load the saved feature table, building it first if missing or stale."""
        if not self.is_saved(FEATURE_TABLE):
            self.save(FEATURE_TABLE, order_features(self.saved_labeled_orders()))
        return self.workspace.load(FEATURE_TABLE, ORDER_FEATURES)

    def saved_histories(self, rebuild: bool = False) -> CompactedTable:
        """Return the pin, state and product history table; build it if missing or on request."""
        folder = LoadFolder(self.spark, self.workspace.path(HISTORY_TABLE))
        table = CompactedTable(folder, "counts", history.HISTORY_SCHEMA, history.add_up)
        if rebuild or not folder.loads():
            table.replace(
                "labeled-orders", history.aggregate_history(self.counted_history_keys())
            )
        return table

    def _source_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _feed_of(self, name: str) -> str | None:
        """Return the ingested feed, if any, for a table missing from the data directory."""
        if storage.exists(self.spark, self._source_path(name)):
            return None
        feed = TABLE_TO_FEED.get(name, name)
        return feed if self.feed_tables().has(feed) else None
