"""Read and write fixed-schema CSV files with Spark's built-in CSV data source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults trim values and escape quotes with a backslash; these options follow RFC 4180.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV files with headers, quoting all values so they can be read back."""
    df.write.mode(mode).options(**_DIALECT, lineSep="\n", quoteAll=True).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output. Empty strings become null; malformed records raise an error."""
    # An explicit line separator stops the parser from normalizing line breaks inside values.
    options = {"multiLine": True, "lineSep": "\n", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_DIALECT, **options).csv(path)
