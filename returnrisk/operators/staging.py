"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from returnrisk.sources import storage

SMALL_BYTES_PER_CORE = 16 << 20


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made the context's checkpoint folder too.

    Only a local session may leave it unset, since a temporary folder is visible to one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = storage.create_temp_dir(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory on shared storage for the lifetime of the application."""
    return storage.create_temp_dir(spark, resolve_checkpoint_dir(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions. Use for results that are read in full."""
    resolve_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    Use for large results that benefit from column pruning or predicate pushdown.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file scan is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is so small that scanning it may leave some cores idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return estimate_size_in_bytes(rows) < cores * SMALL_BYTES_PER_CORE


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if is_small(rows) else rows
