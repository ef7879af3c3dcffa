"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from returnrisk.schemas import TABLES

LOADED_AT = datetime(2024, 3, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def patch_to_crash(target: object, name: str, after_calls: int = 0):
    """Return a patch that makes a function raise SimulatedCrash after `after_calls` calls."""
    original = getattr(target, name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return patch.object(target, name, wrapper)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write source table rows to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a source table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_export_folder(data_dir: str, export_dir: Path) -> str:
    """Write each `csv_files` row with non-null content to its own file under `export_dir`."""
    for file in read_rows(data_dir, "csv_files"):
        if file["content"] is not None:
            path = export_dir / file["feed"] / f"{file['file_id']}__{file['file_name']}"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["content"].encode())
    return str(export_dir)


def order_line(key: str | None, **values) -> dict:
    """Build a default order line, applying the given field overrides."""
    defaults = {"order_date": "2024-02-28", "product_name": "Mug", "quantity": 1}
    return {"sub_order_no": key, "loaded_at": LOADED_AT, **defaults, **values}


def shipment(key: str | None, status: str | None = "Delivered", **values) -> dict:
    """Build a default shipment report, applying the given field overrides."""
    order_fields = {"order_date": "2024-02-28", "state": "Korvath", "pin": "110001"}
    prices = {"list_price": 400.0, "shipping_charges_total": 50.0, "price": 450.0}
    base_fields = {"sub_order_num": key, "order_status": status, "loaded_at": LOADED_AT}
    return {**base_fields, **order_fields, **prices, **values}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
