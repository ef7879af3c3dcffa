"""Read source tables, each stored as a ``<name>.parquet`` file or directory in a data directory."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from returnrisk.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid schema inference."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a file stream."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    path_glob = f"{data_dir}/{{{table_name}.parquet}}"
    return create_file_stream_reader(
        spark, TABLES[table_name], files_per_batch
    ).parquet(path_glob)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes every new file, oldest first."""
    # By default, Spark ignores new files that are more than a week older than the latest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so its plans need no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns from left to right, nulls last."""
    # Exported column names may contain dots and quotes, so reference columns by position.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return (
        positional_df.orderBy(*map(F.asc_nulls_last, positional_df.columns))
        .limit(num_rows)
        .toDF(*df.columns)
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its index, its type, and its table's row and column counts."""
    return union_all(_describe(table_name, df) for table_name, df in tables.items())


def _describe(table_name: str, df: DataFrame) -> DataFrame:
    column_names, column_types = map(list, zip(*df.dtypes, strict=True))
    columns_df = df.agg(F.count("*").alias("row_count")).select(
        "row_count",
        F.posexplode(F.lit(column_names)).alias("column_index", "column_name"),
    )
    return columns_df.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "column_index",
        F.get(F.lit(column_types), "column_index").alias("column_type"),
        F.lit(len(column_names)).alias("column_count"),
        "row_count",
    )
