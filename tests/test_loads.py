"""Tests that incremental loads are atomic and idempotent."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from returnrisk.plans import labeling, labeling_sql
from returnrisk.schemas import BIGINT, SHIPMENT_KEY, TEXT, schema
from returnrisk.sources import storage
from returnrisk.sources.loads import CompactedTable, LoadFolder
from returnrisk.sources.tables import create_literal_table, read_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    run_sql,
    shipment,
    patch_to_crash,
    to_sorted_tuples,
    write_tables,
)

COUNTS = schema(key=TEXT, n=BIGINT)


def counts(spark, **values):
    return create_literal_table(spark, values.items(), COUNTS)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_uncommitted_load_is_not_visible_in_any_table(spark, tmp_path):
    folder = LoadFolder(spark, str(tmp_path))
    with patch_to_crash(storage, "write_marker"), pytest.raises(SimulatedCrash):
        folder.write("first", {"a": counts(spark, x=1), "b": counts(spark, y=1)})
    folder.write("first", {"a": counts(spark, x=2)})
    assert to_sorted_tuples(folder.read("a", COUNTS)) == [("x", 2)]
    assert to_sorted_tuples(folder.read("b", COUNTS)) == []


def test_load_name_cannot_cause_path_traversal(spark, tmp_path):
    folder = LoadFolder(spark, str(tmp_path / "table"))
    folder.write("../../a-b: c", {"a": counts(spark, x=1)})
    assert folder.find("../../a-b: c") is not None
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_merge_is_idempotent_and_compaction_limits_folders_read(spark, tmp_path):
    table = CompactedTable(LoadFolder(spark, str(tmp_path)), "counts", COUNTS, add_up)
    folder_counts = []
    for load_id in (0, 1, 1, 2, 3, 0, *range(4, 17)):
        table.merge(
            f"load {load_id}", counts(spark, shared=1, **{f"own{load_id:02}": load_id})
        )
        folder_counts.append(
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        )
    expected = [
        *((f"own{load_id:02}", load_id) for load_id in range(17)),
        ("shared", 17),
    ]
    reader = CompactedTable(LoadFolder(spark, str(tmp_path)), "counts", COUNTS, add_up)
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(reader.read()) == expected
    assert max(folder_counts) == 6 and folder_counts[-1] == 2


def test_writer_does_not_list_commit_markers_after_first_merge(spark, tmp_path):
    table = CompactedTable(LoadFolder(spark, str(tmp_path)), "counts", COUNTS, add_up)
    table.merge("first", counts(spark, a=1))
    with patch_to_crash(storage, "list_names"):
        table.merge("second", counts(spark, a=1))
        assert to_sorted_tuples(table.read()) == [("a", 2)]


def test_replace_clears_rows_and_load_history(spark, tmp_path):
    table = CompactedTable(LoadFolder(spark, str(tmp_path)), "counts", COUNTS, add_up)
    table.merge("load", counts(spark, a=1, b=1))
    table.replace("anew", counts(spark, a=10))
    table.merge("load", counts(spark, a=1))
    assert to_sorted_tuples(table.read()) == [("a", 11)]


def test_current_status_is_independent_of_batching_and_arrival_order(
    spark, awkward_data, tmp_path
):
    statuses = labeling.ShipmentStatuses(spark, str(tmp_path))
    shipments_df = read_table(spark, awkward_data, "shipments")
    for load_name, bucket in (
        ("c", 2),
        ("a", 0),
        ("b", 1),
        ("a again", 0),
        ("b again", 1),
    ):
        batch_df = shipments_df.filter(
            F.pmod(F.hash(*shipments_df.columns), F.lit(3)) == bucket
        )
        statuses.merge(load_name, batch_df)
    assert_same_rows(
        statuses.current.read(), run_sql(awkward_data, labeling_sql.CURRENT_STATUS)
    )
    assert_same_rows(
        statuses.keyless.read(), shipments_df.filter(F.col(SHIPMENT_KEY).isNull())
    )


def test_upsert_applies_distinct_loads_with_same_size_and_period(
    spark, settings, tmp_path
):
    later = {"loaded_at": datetime(2024, 3, 9)}
    loads = {
        "first": [shipment("A", "Shipped"), shipment("C"), shipment(None)],
        "second": [
            shipment("A", "rto", **later),
            shipment("B", **later),
            shipment(None),
        ],
    }
    for load_name in ("first", "second", "first", "second"):
        data_dir = write_tables(tmp_path / load_name, shipments=loads[load_name])
        status_df = labeling.upsert_shipment_status(spark, data_dir, settings)
    assert to_sorted_tuples(status_df, SHIPMENT_KEY, "is_rto") == [
        ("A", 1),
        ("B", 0),
        ("C", 0),
    ]
    statuses = labeling.ShipmentStatuses(spark, f"{settings.work_dir}/shipment_status")
    assert statuses.keyless.read().count() == 1
    assert len(statuses.current.folder.loads()) == 2
