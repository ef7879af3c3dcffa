"""Tests for WARC round trips and replica audits, using simulated file corruption."""

import gzip
import random
import re
import shutil
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from returnrisk.llm import fixity
from returnrisk.llm.fixity import audit_replicas
from returnrisk.llm.warc import (
    list_records,
    read_records,
    build_resource_record,
    write_archives,
)
from tests.llm.corpora import in_order, random_text

DATE = datetime(2025, 1, 1)
PAGES = [
    *(
        (n, f"http://example.com/{n}", f"<p>{random_text(n, 800)}</p>")
        for n in range(600)
    ),
    (None, None, None),
    (600, "http://example.com/é \r\nX: y", ""),
    (
        601,
        "http://example.com/nested",
        "\r\n\r\nWARC/1.1\r\nWARC-Target-URI: inner\r\n\r\n",
    ),
    *[(602, "http://example.com/long", random_text(602, 50_000))] * 2,
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit("own") for name in ("number", "archive", "date")}
    )


def read_warc_records(path):
    return list(read_records(pa.BufferReader(path.read_bytes())))


def overwrite(path, offset, content):
    with path.open("r+b") as file:
        file.seek(offset)
        file.write(content)


def run_replica_audit(spark, **replica_dirs):
    conflicting_columns = {
        name: F.lit("own") for name in ("replica", "shelf", "versions", "problem")
    }
    listings = {
        name: list_records(spark, str(replica_dir))
        for name, replica_dir in replica_dirs.items()
    }
    return audit_replicas(
        {name: df.withColumns(conflicting_columns) for name, df in listings.items()}
    )


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl 100% +é"
    manifest = write_archives(
        make_pages_df(spark, PAGES), str(archive_dir), 3, DATE
    ).collect()
    assert {row["archive"]: row["bytes"] for row in manifest} == {
        path.name: path.stat().st_size for path in archive_dir.iterdir()
    }
    return archive_dir


def test_pages_round_trip_through_reference_reader(original):
    payloads = []
    for path in original.iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            content_length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\n") == 7
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            payloads.append(remaining[:content_length].decode())
            remaining = remaining[content_length + 4 :]
    assert sorted(payloads) == sorted(html or "" for *_, html in set(PAGES))


def test_writes_are_deterministic_and_audit_compares_only_root_hashes(
    spark, original, tmp_path, monkeypatch
):
    write_archives(make_pages_df(spark, PAGES[::-1]), str(tmp_path), 3, DATE)
    monkeypatch.setattr(fixity, "Lookup", None)
    assert run_replica_audit(spark, a=original, b=tmp_path).collect() == []


def test_records_cover_every_byte_of_corrupted_archive(original):
    rng = random.Random(0)
    content = min(original.iterdir()).read_bytes()[:40_000]
    for _ in range(50):
        start = rng.randrange(len(content))
        noise = rng.choice([b"", b"\x1f\x8b\x08", rng.randbytes(20_000)])
        corrupted = content[:start] + noise + content[start + rng.randrange(1, 9) :]
        records = list(read_records(pa.BufferReader(corrupted)))
        end_offsets = [record.offset + record.length for record in records]
        assert [record.offset for record in records] + [len(corrupted)] == [
            0,
            *end_offsets,
        ]
        assert 1 <= sum(not record.intact for record in records) <= 2 < len(records)


def test_audit_locates_each_corruption_type_without_comparing_all_records(
    spark, original, tmp_path, monkeypatch
):
    replica_dir = shutil.copytree(original, tmp_path / "mirror")
    corrupt_path, truncated_path, altered_path = sorted(replica_dir.iterdir())
    corrupt_record, (truncated_record, missing_record), altered_record = (
        read_warc_records(corrupt_path)[50],
        read_warc_records(truncated_path)[-2:],
        read_warc_records(altered_path)[-1],
    )
    overwrite(corrupt_path, corrupt_record.offset + 100, b"rot")
    truncated_path.write_bytes(
        truncated_path.read_bytes()[: truncated_record.offset + 30]
    )
    replacement = gzip.compress(
        build_resource_record(1, "http://example.com/other", "x", DATE)
    )
    altered_path.write_bytes(
        altered_path.read_bytes()[: altered_record.offset] + replacement
    )

    compared_counts = []
    original_findings = fixity._findings
    monkeypatch.setattr(
        fixity,
        "_findings",
        lambda *args: compared_counts.append(args[0].count())
        or original_findings(*args),
    )
    actual = run_replica_audit(spark, a=original, b=replica_dir, c=original).collect()
    expected = [
        (corrupt_path, corrupt_record, "corrupt"),
        (truncated_path, truncated_record, "corrupt"),
        (truncated_path, missing_record, "missing"),
    ]
    assert in_order(actual) == in_order(
        ("b", path.name, record.offset, problem, record.length, *record[-2:], "a")
        for path, record, problem in [
            *expected,
            (altered_path, altered_record, "altered"),
        ]
    )
    assert compared_counts[0] < 3 * len(PAGES) / 4

    disputed_df = run_replica_audit(spark, a=original, b=replica_dir).filter(
        F.col("archive") == altered_path.name
    )
    disputed_rows = disputed_df.select("replica", "problem", "repair_from").collect()
    assert sorted(disputed_rows) == [("a", "disputed", None), ("b", "disputed", None)]


@pytest.mark.usefixtures("every_key_hot")
def test_audit_handles_missing_replica_and_duplicate_or_null_rows(
    spark, original, tmp_path
):
    listing_df = list_records(spark, str(original))
    null_row_df = spark.createDataFrame(
        [[None] * len(listing_df.columns)], listing_df.schema
    )
    missing_replica_df = list_records(spark, f"{tmp_path}/none")
    replicas = {
        "a": listing_df.union(listing_df).union(null_row_df),
        "b": missing_replica_df,
    }
    problem_counts = (
        audit_replicas(replicas).groupBy("replica", "problem").count().collect()
    )
    assert sorted(problem_counts) == [
        ("a", "corrupt", 1),
        ("b", "missing", len(set(PAGES))),
    ]


def test_empty_input_produces_no_archives_or_findings(spark, tmp_path):
    assert (
        write_archives(make_pages_df(spark, []), str(tmp_path), 2, DATE).collect() == []
    )
    assert run_replica_audit(spark, a=tmp_path, b=tmp_path).collect() == []
