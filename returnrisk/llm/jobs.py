"""Jobs that run the corpus operators on a data directory and return one result row per document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm import personal_data, secrets, spans
from returnrisk.llm.byte_pairs import Tokenizer, encode_documents
from returnrisk.llm.corpus import read_corpus_table, read_documents
from returnrisk.llm.decontamination import find_contamination
from returnrisk.llm.line_duplicates import find_duplicate_lines
from returnrisk.llm.near_duplicates import cluster_near_duplicates
from returnrisk.llm.quality import evaluate_quality
from returnrisk.llm.repeated_strings import remove_repeated_strings
from returnrisk.llm.toxicity import ToxicityModel


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and bytes."""
    tokenizer = Tokenizer(spark, ranks_path)
    return encode_documents(
        read_documents(spark, data_dir), tokenizer, packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 400-byte substrings, and hash the rest."""
    return remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics and whether it passes the quality rules."""
    return evaluate_quality(read_documents(spark, data_dir)).drop(
        "n_lines", "rejected_by"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    detections = personal_data.find_personal_data(read_documents(spark, data_dir))
    return spans.summarize_spans(detections, personal_data.BASE_KINDS)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document overlaps with."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the cluster representative."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from model training."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scores = ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and offsets of credentials in each document."""
    detections = secrets.scan_secrets(read_documents(spark, data_dir))
    return spans.summarize_spans(detections, list(secrets.BASE_PATTERNS))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within one edit of an earlier line."""
    return find_duplicate_lines(read_documents(spark, data_dir))
