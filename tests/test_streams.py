"""Streaming results do not depend on micro-batch size, arrival order, restarts or replays."""

import os
import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from returnrisk.plans import streams, streams_sql
from returnrisk.sources import storage
from returnrisk.sources.loads import LoadFolder
from returnrisk.sources.tables import create_literal_table
from returnrisk.streaming import orders
from returnrisk.streaming.exports import ExportStream
from returnrisk.streaming.orders import ARRIVALS, LabelStream
from tests.helpers import (
    LOADED_AT,
    assert_same_rows,
    order_line,
    read_rows,
    run_sql,
    shipment,
    patch_to_crash,
    to_sorted_tuples,
    write_export_folder,
    write_rows,
    write_tables,
)

PARTS = 4


class IncrementalSource:
    """A data directory with preloaded static tables and streamed tables that arrive in parts."""

    def __init__(
        self, source: str, data_dir: Path, streamed: list[str], in_order: bool
    ) -> None:
        self.folder = data_dir
        self.rows = {name: read_rows(source, name) for name in streamed}
        for rows in self.rows.values():
            random.Random(0).shuffle(rows)
            if in_order:
                rows.sort(key=lambda row: row["loaded_at"])
        for name in {"deployed_model", "order_lines"} - set(streamed):
            write_rows(data_dir / f"{name}.parquet", name, read_rows(source, name))

    def deliver(self, *parts: int) -> str:
        for name, rows in self.rows.items():
            for part in parts:
                path = self.folder / f"{name}.parquet" / f"part-{part}.parquet"
                start, end = (
                    len(rows) * boundary // PARTS for boundary in (part, part + 1)
                )
                write_rows(path, name, rows[start:end])
                os.utime(path, (part + 1, part + 1))
        return str(self.folder)


def delete_last_commit(work_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch output and commit."""
    (commits_dir,) = Path(work_dir).glob("streams/*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            streams.score_request_stream,
            "score_requests",
            streams_sql.TIMESTAMPED_PREDICTIONS,
        ),
        (streams.risk_counts_stream, "score_requests", streams_sql.HOURLY_OUTCOMES),
        (streams.ingest_files_stream, "csv_files", streams_sql.DISTINCT_FILE_TOTALS),
        (streams.pin_history_stream, "shipments", streams_sql.PIN_HISTORY),
    ],
    ids=["answers", "risk counts", "exports", "pin history"],
)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, awkward_data, settings, tmp_path, job, table, sql
):
    settings = replace(settings, files_per_batch=1)
    source = IncrementalSource(awkward_data, tmp_path / "data", [table], in_order=False)
    with patch_to_crash(storage, "write_marker", after_calls=1), pytest.raises(
        StreamingQueryException
    ):
        job(spark, source.deliver(0, 1), settings)
    job(spark, source.deliver(2), settings)
    delete_last_commit(settings.work_dir)
    job(spark, source.deliver(), settings)
    assert_same_rows(
        job(spark, source.deliver(3), settings), run_sql(awkward_data, sql)
    )


def test_pin_history_does_not_shuffle_non_skewed_rows_before_join(
    spark, small_data, monkeypatch, capsys
):
    captured_dfs = []

    def make_spy(func):
        return lambda df: captured_dfs.append(df) or func(df)

    for name in ("stage", "checkpoint", "broadcast_if_small"):
        monkeypatch.setattr(orders, name, make_spy(getattr(orders, name)))
    streams.pin_history_stream(spark, small_data)
    assert len(captured_dfs) == 3
    for df in captured_dfs:
        df.collect()
        df.explain()
        executed_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
        assert "partitioning" not in executed_plan


def test_pin_history_counts_join_fanout_for_hot_and_rare_keys_and_skips_nulls(
    spark, tmp_path
):
    next_day = LOADED_AT + timedelta(days=1)
    lines = (
        [order_line("hot")] * 100_000
        + [order_line("rare")] * 3
        + [order_line(None)] * 500
    )
    shipments = [
        *[shipment("hot", pin="1234")] * 100_000,
        shipment("hot", pin="1234", loaded_at=next_day),
        shipment("hot", "rto", pin="001234"),
        shipment("hot", "rto", pin=None),
        *[shipment("rare", "rto")] * 2,
        shipment("rare", "Exchange", loaded_at=next_day),
        shipment("unordered", loaded_at=next_day),
        shipment("", pin=""),
        *[shipment(None)] * 500,
    ]
    data = write_tables(
        tmp_path, order_lines=[*lines, order_line("")], shipments=shipments
    )
    assert to_sorted_tuples(streams.pin_history_stream(spark, data)) == [
        ("000000", 1, 0, 0.0, LOADED_AT),
        ("001234", 100_000 * 100_002, 100_000, 1 / 100_002, next_day),
        ("110001", 6, 6, 1.0, LOADED_AT),
    ]


def test_landing_directory_files_are_ingested_exactly_once(
    spark, awkward_data, settings, tmp_path
):
    settings = replace(
        settings, exports_dir=write_export_folder(awkward_data, tmp_path / "in")
    )
    # The stream treats a zero-byte file as not having arrived yet.
    next(tmp_path.glob("in/*/*empty.csv")).write_text("\n")
    for _ in range(2):
        totals = streams.ingest_files_stream(
            spark, "unused", replace(settings, files_per_batch=5)
        )
    assert_same_rows(totals, run_sql(awkward_data, streams_sql.DISTINCT_FILE_TOTALS))


def test_streamed_feed_table_counts_match_reported_totals(
    spark, awkward_data, settings
):
    totals = streams.ingest_files_stream(spark, awkward_data, settings).collect()
    tables = ExportStream(spark, f"{settings.work_dir}/streams/exports").tables
    assert all(tables.table(row["feed"]).count() == row["table_rows"] for row in totals)
    assert tables.rejected().count() == sum(row["rows_rejected"] for row in totals) > 0


@pytest.mark.parametrize(("in_order", "salted"), [(False, False), (True, True)])
def test_pairs_are_labeled_exactly_once_across_restarts(
    spark, request, small_data, settings, tmp_path, in_order, salted
):
    if salted:
        request.getfixturevalue("every_key_hot")
    settings = replace(settings, files_per_batch=1)
    source = IncrementalSource(
        small_data, tmp_path / "data", ["order_lines", "shipments"], in_order
    )
    streams.label_orders_stream(spark, source.deliver(0, 1), settings)
    delete_last_commit(settings.work_dir)
    streams.label_orders_stream(spark, source.deliver(), settings)
    labeled = streams.label_orders_stream(spark, source.deliver(2, 3), settings)
    assert_same_rows(labeled, run_sql(small_data, streams_sql.PAIRS_WITHIN_WINDOW))


def test_micro_batch_limits_reads_of_earlier_batch_directories(
    spark, tmp_path, monkeypatch
):
    stream = LabelStream(spark, str(tmp_path))
    read_counts = []
    original_read = LoadFolder.read

    def spy_read(folder, table, columns=None, loads=None):
        read_counts[-1] += len(loads or ())
        return original_read(folder, table, columns, loads)

    monkeypatch.setattr(LoadFolder, "read", spy_read)
    for batch_id, day in enumerate((0, 1, 2, 3, 4, 400)):
        timestamp = datetime(2024, 1, 1) + timedelta(days=day)
        label = 1 if batch_id % 2 else None
        read_counts.append(0)
        batch = create_literal_table(
            spark, [("A", timestamp, None, None, None, None, label)], ARRIVALS
        )
        stream.pair(batch, f"batch-{batch_id}")
    # The fourth batch also compacts the first three; the last batch is outside their join window.
    assert read_counts == [0, 1, 2, 6, 1, 0]
    assert stream.read().count() == 3 * 2
