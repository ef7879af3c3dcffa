"""Spark session setup for the CLI. The jobs themselves can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A training job uses several hundred generated classes, and the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # HotSpot interprets longer methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for each expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session; master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    settings = {**RECOMMENDED_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("returnrisk").config(map=settings).getOrCreate()
