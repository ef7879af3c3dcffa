"""The output directory where jobs share tables, exports, models and reports."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from returnrisk.operators.concurrency import run_together
from returnrisk.operators.staging import create_scratch_dir
from returnrisk.sources import storage

log = logging.getLogger(__name__)

MAX_LOGGED_REPORT_ROWS = 25
SOURCE_FILE = "_source.json"


class Workspace:
    """Named outputs under one root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._root = root and root.rstrip("/")
        self._lock = Lock()

    @property
    def root(self) -> str:
        """The root output directory. The default scratch directory is created lazily."""
        with self._lock:
            self._root = self._root or create_scratch_dir(self.spark)
            return self._root

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def source_of(self, name: str) -> str | None:
        """Return an output's recorded source, or ``None`` if the output is missing or partial."""
        if not self._root:
            return None
        return storage.read_json(self.spark, self.path(f"{name}/{SOURCE_FILE}"))

    def record_source(self, name: str, source: str | None) -> None:
        """Record the source of a completed output in a sidecar file."""
        storage.write_json(self.spark, self.path(f"{name}/{SOURCE_FILE}"), source)

    def load(self, name: str, schema: StructType) -> DataFrame:
        """Read a saved Parquet table."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet, overwriting any existing output, and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.load(name, df.schema)

    def save_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as JSON Lines, overwriting any existing output, and read it back."""
        df.write.mode("overwrite").json(self.path(name))
        return self.spark.read.schema(df.schema).json(self.path(name))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Save the full report under ``reports/`` and log its first rows."""
        saved_df = self.save_json(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            preview_lines = [
                str(row.asDict()) for row in saved_df.take(MAX_LOGGED_REPORT_ROWS)
            ]
            log.info(
                "%s\n  %s", self.path(f"reports/{name}"), "\n  ".join(preview_lines)
            )
        return saved_df

    def report_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and save several reports concurrently."""

        def build_report(name: str) -> DataFrame:
            return self.report(name, builders[name]())

        saved_dfs = run_together(
            self.spark, [partial(build_report, name) for name in builders]
        )
        return dict(zip(builders, saved_dfs, strict=True))
