"""Preprocessing pipeline that turns raw documents into token IDs for language model training.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm.byte_pairs import Tokenizer, encode_documents
from returnrisk.llm.corpus import read_corpus_table, read_documents
from returnrisk.llm.decontamination import drop_contaminated, with_line_fragments
from returnrisk.llm.line_duplicates import drop_duplicate_lines
from returnrisk.llm.near_duplicates import drop_near_duplicates
from returnrisk.llm.toxicity import ToxicityModel
from returnrisk.operators.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop every document it flags."""
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left."""
    deduped = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a fragment left by line deduplication."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, with_line_fragments(benchmark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and the SHA-256 of the decoded bytes."""
    return encode_documents(docs, Tokenizer(spark)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_duplicate_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_level_bpe", tokenize),
]


def run_corpus_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory.

    Null text is treated as empty, and empty documents are deduplicated to one like any other
    duplicate rows. Text is never truncated, ties are broken by lowest ID, extra columns pass
    through the first four stages, and empty input produces empty output.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
