"""Test job digests and counts against reference implementations run on the same tables."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from returnrisk.llm import jobs
from tests.llm import test_personal_data, test_secrets
from tests.llm.corpora import in_order
from tests.llm.test_byte_pairs import load_tiktoken_encoder, ranks_path
from tests.llm.test_near_duplicates import brute_force_near_duplicates, tokenize
from tests.llm.test_quality import expected_quality_metrics
from tests.llm.test_repeated_strings import brute_force_repeated_strings


def read_pairs(data_dir, table_name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def rows(small_data):
    return read_pairs(small_data, "documents", "doc_id", "text")


def test_token_round_trip(spark, small_data, rows):
    encode = load_tiktoken_encoder(ranks_path())
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(np.array(encode(text), "<u4")),
            sha256(text.encode()),
        )
        for doc_id, text in rows
    ]
    assert in_order(jobs.token_round_trip(spark, small_data).collect()) == in_order(
        expected
    )


def test_repeated_string_report(spark, small_data, rows):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force_repeated_strings(rows, 400)
    ]
    assert in_order(
        jobs.repeated_string_report(spark, small_data).collect()
    ) == in_order(expected)


def test_quality_report_matches_labels(spark, medium_data):
    texts = dict(read_pairs(medium_data, "documents", "doc_id", "text"))
    actual = {
        row["doc_id"]: row for row in jobs.quality_report(spark, medium_data).collect()
    }
    assert all(
        actual[doc_id][1:-1] == expected_quality_metrics(text)
        for doc_id, text in texts.items()
    )
    labels = read_pairs(medium_data, "labels", "doc_id", "quality")
    is_correct = [
        actual[n]["kept"] == label
        for n, label in labels
        if not actual[n]["base_failed"]
    ]
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize(
    ("job", "base_spans", "kinds"),
    [
        (
            jobs.personal_data_report,
            test_personal_data.base_spans,
            "email ip card phone".split(),
        ),
        (jobs.secret_report, test_secrets.base_spans, ("assign", "access", "hex")),
    ],
    ids=["personal data", "secrets"],
)
def test_span_reports(spark, medium_data, job, base_spans, kinds):
    report = job(spark, medium_data)
    assert report.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    actual = {row["doc_id"]: row for row in report.collect()}
    for doc_id, text in read_pairs(medium_data, "documents", "doc_id", "text"):
        spans = [":".join(map(str, span)) for span in base_spans(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in kinds]
        assert actual[doc_id][1:-1] == (*counts, sha256(",".join(spans).encode()))
        assert set(spans) <= set(actual[doc_id]["spans"].split(","))


def test_contamination_report(spark, medium_data):
    def read_normalized(table_name, id_column):
        rows = read_pairs(medium_data, table_name, id_column, "text")
        return {row_id: f" {' '.join(tokenize(text))} " for row_id, text in rows}

    items = read_normalized("benchmark", "item_id")
    texts = read_normalized("documents", "doc_id")
    expected = {
        n: [i for i in sorted(items) if items[i] in text] for n, text in texts.items()
    }
    actual = jobs.contamination_report(spark, medium_data).select("doc_id", "item_ids")
    assert dict(actual.collect()) == expected and any(expected.values())


def test_near_duplicate_report(spark, small_data, rows):
    actual = jobs.near_duplicate_report(spark, small_data).drop("kept").collect()
    assert in_order(actual) == in_order(brute_force_near_duplicates(rows))


def test_duplicate_line_report_removes_all_duplicates(spark, small_data, rows):
    actual = jobs.duplicate_line_report(spark, small_data).collect()
    output_lines = [
        line for row in actual for line in row["text"].split("\n") if line.strip()
    ]
    distinct_lines = {line for _, text in rows for line in text.split("\n")}
    assert 0.99 * len(distinct_lines) < len(output_lines) == len(set(output_lines))


def test_toxicity_report_is_accurate_despite_flipped_holdout_labels(
    spark, medium_data, tmp_path
):
    labels = dict(read_pairs(medium_data, "labels", "doc_id", "toxic"))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped = [toxic ^ (doc_id in held_out) for doc_id, toxic in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    actual = {
        row["doc_id"]: row
        for row in jobs.toxicity_report(spark, str(tmp_path)).collect()
    }
    assert {doc_id for doc_id in labels if actual[doc_id]["held_out"]} == held_out
    assert (
        np.mean([actual[doc_id]["predicted"] == labels[doc_id] for doc_id in held_out])
        > 0.93
    )
