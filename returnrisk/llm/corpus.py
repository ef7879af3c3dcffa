"""Corpus readers, and document keys for joining findings back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import repartition_if_small


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a single small file."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(docs) if len(docs.inputFiles()) == 1 else docs


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash of a value; 64 bits would collide across billions of documents."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a surrogate key.

    ``doc_id`` alone may be null or non-unique. Duplicate rows get the same key.
    """
    return digest(F.concat_ws("", "doc_id", F.lit(":"), "text"))


def corpus_sort_key(*tiebreak_cols: str) -> Column:
    """Build a sort key of ``doc_id`` (nulls last), then ``row_key``, then ``tiebreak_cols``."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", *tiebreak_cols
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``row_key`` and sanitized, non-null ``text``."""
    return docs.select(
        "doc_id", row_key().alias("row_key"), sanitized_text().alias("text")
    )


def nest_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct next to its ``row_key`` to avoid column name collisions."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("doc"))


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once. Keys are counted without shuffling full rows."""
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    return Lookup.of(duplicate_keys).join_to(df, [key], how="semi")
