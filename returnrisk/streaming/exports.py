"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnrisk.sources import landing
from returnrisk.sources.feeds import FILE_NAME_AND_DIGEST_KEYS, FeedTables
from returnrisk.streaming.runner import start_batch_stream


class ExportStream:
    """Appends each incoming file to its feed's table exactly once.

    Rows and their file metadata are committed in the same load, so a replayed batch skips files
    that were already ingested.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.tables = FeedTables(spark, folder)

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of export files."""
        return start_batch_stream(files_df, self.load, self.folder, trigger_interval)

    def follow(
        self,
        exports_dir: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start ingesting new files from ``exports_dir``. Large files are read in parts."""

        def load_paths(batch_df: DataFrame, batch_name: str) -> None:
            # Safe to collect: the batch contains only paths, which the driver has just listed.
            paths = [row["path"] for row in batch_df.collect()]
            self.load(
                landing.scan_export_folder(batch_df.sparkSession, exports_dir, paths),
                batch_name,
            )

        paths_df = landing.stream_export_paths(
            self.tables.folder.spark, exports_dir, files_per_batch
        )
        return start_batch_stream(paths_df, load_paths, self.folder, trigger_interval)

    def load(self, batch_df: DataFrame, batch_name: str) -> None:
        """Ingest a batch's new files. A known file name with different content counts as new."""
        self.tables.append(batch_name, batch_df, FILE_NAME_AND_DIGEST_KEYS)

    def read(self) -> DataFrame:
        """Return cumulative counts of files, loaded rows and rejected records per feed."""
        return (
            self.tables.files()
            .groupBy("feed")
            .agg(
                F.count("*").alias("files_loaded"),
                F.sum("rows_loaded").alias("table_rows"),
                F.sum("rows_rejected").alias("rows_rejected"),
            )
        )
