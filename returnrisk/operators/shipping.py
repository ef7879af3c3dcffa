"""Distribute this package so that a running application's Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from returnrisk.operators.staging import create_scratch_dir
from returnrisk.sources import storage

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per context, unless it was loaded from an archive."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = storage.qualify_path(spark, create_scratch_dir(spark))
    # Spark identifies added files by base name, so reuse the directory's unique name.
    archive_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    storage.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _shipped_contexts.add(spark.sparkContext)
