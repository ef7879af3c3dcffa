"""Tests that exports are ingested into feed tables exactly once and without data loss."""

import csv
import io
import random
import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from returnrisk.config import CleaningPolicy, Settings
from returnrisk.plans import ingestion, ingestion_sql, labeling, streams
from returnrisk.plans.inputs import FEED_FOLDER
from returnrisk.plans.inputs_sql import NEW_ORDER_CTES
from returnrisk.schemas import TEXT, schema
from returnrisk.sources import feeds, landing, storage
from returnrisk.sources.exports import parse_exports
from returnrisk.sources.feeds import FeedTables
from returnrisk.sources.tables import create_literal_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    read_rows,
    run_sql,
    patch_to_crash,
    to_sorted_tuples,
    write_export_folder,
    write_tables,
)


@pytest.fixture
def files_in_parts(spark, monkeypatch):
    """Lower the size thresholds so small files count as large and span several input splits."""
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 60)
    monkeypatch.setattr(landing, "LINES_PER_PART", 2)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.maxPartitionNum", "8")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.maxPartitionNum")


def feed_tables(spark, settings) -> FeedTables:
    return FeedTables(spark, f"{settings.work_dir}/{FEED_FOLDER}")


def write_exports(folder: Path, contents: dict[str, str]) -> str:
    for relative_path, content in contents.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content.encode())
    return str(folder)


def write_listing(folder: Path, relative_paths: list[str]) -> str:
    path_parts = (relative_path.split("/", 1) for relative_path in relative_paths)
    rows = [
        {
            "file_id": file_id,
            "feed": feed,
            "file_name": name,
            "listed_at": datetime(2025, 2, 1),
        }
        for file_id, (feed, name) in enumerate(path_parts)
    ]
    return write_tables(folder, csv_files=rows)


def parse_values(spark, content: str) -> list[list[str]]:
    records_df = parse_exports(
        create_literal_table(spark, [(content,)], schema(content=TEXT))
    )
    return [row["values"] for row in records_df.collect()]


@hypothesis_settings(max_examples=30, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('a ,"\r\n\\é🙂'), min_size=1), min_size=1),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parser_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert parse_values(spark, buffer.getvalue()) == records


def test_parses_large_field_and_unescaped_quote(spark):
    # The unescaped quote is synthetic test data.
    content = 'a,b\n12" pipe,x\n"' + 'y"",\n' * 100_000 + '",z\n'
    assert parse_values(spark, content)[1:] == [
        ['12" pipe', "x"],
        ['y",\n' * 100_000, "z"],
    ]


def test_ingest_manifest_writes_typed_tables_and_overwrites_on_rerun(
    spark, awkward_data, settings, caplog
):
    for _ in range(2):
        manifest_df = ingestion.ingest_manifest(spark, awkward_data, settings)
    tables = feed_tables(spark, settings)
    row_counts = dict(to_sorted_tuples(manifest_df, "feed", "table_rows"))
    for feed in ("orders", "shipments", "trips"):
        assert tables.table(feed).count() == row_counts[feed] > 0
    assert dict(tables.table("trips").dtypes) == {
        "file_id": "bigint",
        "loaded_at": "timestamp_ntz",
        "big": "double",
        "km.": "double",
        "late": "boolean",
        "mixed": "string",
        "note": "double",
        "trip__no": "bigint",
    }
    assert to_sorted_tuples(tables.table("trips"), "trip__no", "`km.`", "late") == [
        (-7, 25.0, False),
        (1, 2.0, True),
        (8, 3.0, None),
    ]
    rejected = to_sorted_tuples(tables.rejected(), "file_id", "text")
    assert (99, "n3,1,Mug,2025-01-06,1e3,no,surplus") in rejected
    assert "file 100 of feed orders never came" in caplog.text
    report_df = spark.read.json(f"{settings.work_dir}/reports/feed_tables")
    assert ("trips", "late", "boolean", 3) in to_sorted_tuples(
        report_df, "table_name", "column_name", "column_type", "row_count"
    )


def test_folder_ingestion_matches_table_ingestion(
    spark, awkward_data, settings, tmp_path
):
    folder_settings = replace(
        settings, exports_dir=write_export_folder(awkward_data, tmp_path / "in")
    )
    manifest_df = ingestion.ingest_manifest(spark, awkward_data, folder_settings)
    assert_same_rows(manifest_df, run_sql(awkward_data, ingestion_sql.MANIFEST))

    orders_df = ingestion.read_order_files(
        spark, str(tmp_path / "no tables"), folder_settings
    )
    assert_same_rows(orders_df, run_sql(awkward_data, ingestion_sql.EXPORTED_ORDERS))
    rejected_df = spark.read.parquet(f"{settings.work_dir}/rejected/orders")
    assert to_sorted_tuples(rejected_df, "file_id") == [(98,), (98,), (99,), (99,)]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_splitting_large_files_preserves_results(
    spark, request, settings, tmp_path, files_in_parts, data
):
    data = request.getfixturevalue(data)
    settings = replace(settings, exports_dir=write_export_folder(data, tmp_path / "in"))
    for job, sql in (
        (ingestion.ingest_manifest, ingestion_sql.MANIFEST),
        (ingestion.read_order_files, ingestion_sql.EXPORTED_ORDERS),
        (ingestion.infer_feed_schemas, ingestion_sql.FEED_COLUMNS),
    ):
        assert_same_rows(job(spark, data, settings), run_sql(data, sql))


def test_multiline_field_can_span_parts_and_input_splits(
    spark, tmp_path, files_in_parts
):
    records = [
        [str(n), 'a "quoted"\r\n\nline,' * (n % 3) + "plain\n" * (n % 7) ** 3]
        for n in range(40)
    ]
    path = tmp_path / "my feed" / "2025_a+b 100%.csv"
    path.parent.mkdir()
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([["n", "text"], *records])

    parts_df = landing.scan_export_folder(spark, str(tmp_path))
    assert parts_df.count() > 10
    assert set(to_sorted_tuples(parts_df, "feed", "file_name")) == {
        ("my feed", path.name)
    }
    loaded_df = parse_exports(parts_df).where("kind = 'loaded'")
    assert sorted(row["values"] for row in loaded_df.collect()) == sorted(records)


def test_split_and_whole_file_parsing_match_for_arbitrary_quoting(
    spark, tmp_path, files_in_parts
):
    # The malformed quoting is synthetic test data.
    rng = random.Random(0)
    tokens = ['"', '""', ",", ",", "\n", "\n", "\r\n", "a", '12" pipe']
    contents = {
        f"feed/{n}.csv": '\n"two\nlines",b,c\n'
        + "".join(rng.choices(tokens, k=150))
        + "\n"
        for n in range(40)
    }
    parts_df = landing.scan_export_folder(spark, write_exports(tmp_path, contents))
    file_rows = [(path.removeprefix("feed/"), text) for path, text in contents.items()]
    whole_files_df = create_literal_table(
        spark, file_rows, schema(file_name=TEXT, content=TEXT)
    )
    actual, expected = (
        to_sorted_tuples(
            parse_exports(df).where("kind != 'header'"), "file_name", "header", "values"
        )
        for df in (parts_df, whole_files_df)
    )
    assert actual == expected and parts_df.count() > 10 * len(contents)


def test_unbalanced_quotes_do_not_prevent_file_splitting_in_batch_or_streaming(
    spark, settings, tmp_path, files_in_parts
):
    content = (
        'a,b\n12" pipe,x\n'
        + '"one\ntwo",y\n' * 30
        + '"never closed,z\n'
        + "plain,w\n" * 60
    )
    folder = write_exports(
        tmp_path / "in", {"trips/1__[a]": content, "trips/2__[a]": content}
    )
    parts = landing.scan_export_folder(spark, folder).collect()
    assert max(len(part["content"]) for part in parts) < 60
    totals_df = streams.ingest_files_stream(
        spark, "unused", replace(settings, exports_dir=folder)
    )
    assert to_sorted_tuples(totals_df) == [("trips", 1, 92, 0)]


def test_loads_files_by_listed_name_including_empty_files(spark, settings, tmp_path):
    contents = {
        "trips/Jan 1+2 100%.txt": "km\n1\n2\n",
        "trips/empty.csv": "",
        "trips/4__looks like an id": "km\n3\n",
        "trips/2025/in a folder.csv": "km\n4\n",
    }
    data_dir = write_listing(
        tmp_path / "data", [*contents, "trips/absent.csv", "orders/empty.csv"]
    )
    settings = replace(
        settings, exports_dir=write_exports(tmp_path / "in box", contents)
    )
    manifest_df = ingestion.ingest_manifest(spark, data_dir, settings)
    results = [
        row[1:]
        for row in to_sorted_tuples(manifest_df, "file_id", "status", "rows_loaded")
    ]
    assert results == [
        *(("loaded", count) for count in (2, 0, 1, 1)),
        *[("missing", 0)] * 2,
    ]
    missing_files_df = spark.read.json(f"{settings.work_dir}/reports/missing_files")
    assert to_sorted_tuples(missing_files_df, "file_id") == [(4,), (5,)]


def test_headerless_file_does_not_block_ingestion(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "MAX_FEED_COLUMNS", 2)
    contents = {f"trips/good{n}": f"hub,km\nNorth,{n}\n" for n in range(2)}
    contents |= {"trips/bad": "South,7\nEast,8\n", "orders/fine": "sub_order_no\nA\n"}
    settings = replace(settings, exports_dir=write_exports(tmp_path / "in", contents))
    ingestion.ingest_manifest(spark, "no tables", settings)
    trips = feed_tables(spark, settings).table("trips").orderBy("km").collect()
    assert [(row["km"], row[feeds.EXTRA_VALUES_COLUMN]) for row in trips] == [
        (None, [("south", "East"), ("7", "8")]),
        (0, []),
        (1, []),
    ]
    assert feed_tables(spark, settings).table("orders").count() == 1


def test_feed_previews_match_source_files(spark, settings, tmp_path):
    contents = {
        "trips/a.txt": "Late,Km.,File Id\ntrue,2.5, x\nFALSE,,y\n,1,y\n",
        "orders/b": "Quantity,\n",
        "shipments/c": "",
    }
    data_dir = write_listing(
        tmp_path / "data", [*contents, "trips/a.txt", "trips/absent"]
    )
    settings = replace(settings, exports_dir=write_exports(tmp_path / "in", contents))
    records = (
        [(" x", 2.5, "true")] * 2 + [("y", 1.0, None)] * 2 + [("y", None, "false")]
    )
    expected = {
        ("orders", name, 0, "double", 2, 0, None, None) for name in ("", "quantity")
    }
    for row_number, (file_id, km, late) in enumerate(records, start=1):
        expected.add(("trips", "file_id", row_number, "string", 3, 6, None, file_id))
        expected.add(("trips", "km.", row_number, "double", 3, 6, km, None))
        expected.add(("trips", "late", row_number, "boolean", 3, 6, None, late))
    preview_df = ingestion.explore_loaded_feeds(spark, data_dir, settings)
    assert_same_rows(
        preview_df, create_literal_table(spark, expected, ingestion.FEED_PREVIEW)
    )
    total_df = ingestion.explore_loaded_feeds(
        spark, data_dir, settings, "SELECT sum(`km.`) FROM trips"
    )
    assert total_df.first()[0] == 7.0


def test_adhoc_sql_table_info_and_preview_support_ingested_feeds(
    spark, awkward_data, settings
):
    ingestion.ingest_manifest(spark, awkward_data, settings)
    args = spark, awkward_data, settings
    assert (
        ingestion.adhoc_sql(*args, sql="SELECT max(trip__no) FROM trips").first()[0]
        == 8
    )
    assert set(
        to_sorted_tuples(ingestion.table_info(*args, tables=["trips"]), "row_count")
    ) == {(3,)}
    assert ingestion.table_preview(*args, table="trips").count() == 3


def test_daily_appends_match_single_run_after_crash_and_reruns(
    spark, awkward_data, settings
):
    with patch_to_crash(storage, "write_marker"), pytest.raises(SimulatedCrash):
        ingestion.append_new_files(spark, awkward_data, settings)
    for day_range in ((1, 1), (2, 2), (2, 2), (3, 5), (1, 5)):
        start_date, end_date = (date(2025, 2, day) for day in day_range)
        growth_df = ingestion.append_new_files(
            spark, awkward_data, settings, start_date, end_date
        )
    assert_same_rows(growth_df, run_sql(awkward_data, ingestion_sql.DAILY_GROWTH))
    row_counts = dict(to_sorted_tuples(growth_df, "feed", "table_rows"))
    for feed in ("orders", "shipments", "trips"):
        assert feed_tables(spark, settings).table(feed).count() == row_counts[feed]


def test_append_widens_types_inferred_by_full_load(spark, settings, tmp_path):
    folder = tmp_path / "in" / "trips"
    folder.mkdir(parents=True)
    settings = replace(settings, exports_dir=str(folder.parent))
    (folder / "first.csv").write_text("Trip No.,Km\n1,2.5\n")
    ingestion.ingest_manifest(spark, "no tables", settings)
    (folder / "second.csv").write_text("Trip No.,Hub\nT-2,North\n")
    ingestion.append_new_files(spark, "no tables", settings)
    trips_df = feed_tables(spark, settings).table("trips")
    assert to_sorted_tuples(trips_df, "`trip_no.`", "km", "hub") == [
        ("1", 2.5, None),
        ("T-2", None, "North"),
    ]


def test_export_writes_standard_csv_and_is_idempotent(spark, awkward_data, settings):
    for _ in range(2):
        round_trip_df = labeling.csv_round_trip(spark, awkward_data, settings)
    names = []
    for path in Path(settings.work_dir, labeling.LABELED_EXPORT).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            names += [row["product_name"] for row in csv.DictReader(file)]
    assert sorted(names) == sorted(
        name or "" for (name,) in to_sorted_tuples(round_trip_df, "product_name")
    )


def test_missing_source_tables_fall_back_to_ingested_feeds(
    spark, small_data, settings, tmp_path
):
    settings = replace(
        settings, exports_dir=write_export_folder(small_data, tmp_path / "in")
    )
    missing_dir = str(tmp_path / "no tables")
    ingestion.ingest_manifest(spark, missing_dir, settings)
    expected = run_sql(
        small_data, f"WITH {NEW_ORDER_CTES} FROM new_pairs WHERE is_rto IS NOT NULL"
    )
    assert_same_rows(labeling.label_orders(spark, missing_dir, settings), expected)
    status_df = labeling.upsert_shipment_status(spark, missing_dir, settings)
    assert set(expected["sub_order_no"].to_pylist()) <= {
        row[0] for row in status_df.collect()
    }


def test_adhoc_sql_resolves_tables_by_name(spark, small_data):
    result_df = ingestion.adhoc_sql(
        spark, small_data, sql="SELECT count(*) FROM consignments"
    )
    assert result_df.first()[0] == len(read_rows(small_data, "consignments"))


def test_cleaning_follows_the_configured_policy(spark, awkward_data):
    policy = CleaningPolicy({"state": "unknown", "list_price": "median"}, (), ())
    cleaned_pdf = ingestion.clean_shipments(
        spark, awkward_data, Settings(cleaning=policy)
    ).toPandas()
    assert len(cleaned_pdf) == len(read_rows(awkward_data, "shipments"))
    assert "unknown" in set(cleaned_pdf["state"]) and "1234" in set(cleaned_pdf["pin"])
    assert set(cleaned_pdf.loc[cleaned_pdf["list_price_missing"], "list_price"]) == {
        300.0
    }


def test_load_sorts_files_but_not_parsed_records(spark, tmp_path, monkeypatch):
    files_df = spark.range(0, 40, numPartitions=2).selectExpr(
        "id AS file_id",
        "string(id) AS file_name",
        "if(id % 2 = 0, 'trips', 'visits') AS feed",
        "timestamp_ntz '2025-01-01' AS listed_at",
        "concat('a,b\n', repeat(concat(id, ',x\n'), 50)) AS content",
    )
    writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        writes.append(
            (writer._df._jdf.queryExecution().executedPlan().toString(), options)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    tables = FeedTables(spark, str(tmp_path))
    tables.replace(files_df)
    assert [tables.table(feed).count() for feed in ("trips", "visits")] == [1000] * 2
    assert (
        to_sorted_tuples(tables.files(), "rows_loaded", "rows_rejected")
        == [(50, 0)] * 40
    )
    assert len(writes) == 5
    for plan, options in writes:
        assert not options.get("partitionBy")
        operators = " ".join(
            re.findall(r"\b(Sort|HashAggregate|Generate|FileScan)\b", plan)
        )
        assert "Sort Generate" not in operators and "Sort FileScan" not in operators


def test_largest_files_are_distributed_across_partitions(spark, tmp_path, monkeypatch):
    contents = {
        f"{n}.csv": "a,b\n" + "1,x\n" * (5000 if n < 320 else n % 40)
        for n in range(3200)
    }
    (tmp_path / "trips").mkdir()
    for name, content in contents.items():
        (tmp_path / "trips" / name).write_text(content)
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 1 << 20)
    files_df = landing.scan_export_folder(spark, str(tmp_path))
    pdf = files_df.selectExpr(
        "file_name", "content", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(map(tuple, pdf[["file_name", "content"]].values)) == sorted(
        contents.items()
    )
    assert pdf["content"].str.len().groupby(pdf["task"]).sum().max() < 2 << 20
