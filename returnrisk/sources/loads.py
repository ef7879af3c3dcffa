"""Append-only Parquet tables written in atomic loads.

A load writes to new directories and then creates an empty commit marker. Readers see only
committed loads, so a failed job exposes no partial data, and a rerun can detect an earlier commit
by its marker. Files are never overwritten or deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from returnrisk.operators.concurrency import run_together
from returnrisk.sources import storage
from returnrisk.sources.tables import create_literal_table

COMPACTION_FACTOR = 4


def to_path_segment(name: str) -> str:
    """Percent-encode an untrusted name so it is safe to use as a single path segment."""
    return quote(name, safe="").replace(".", "%2E") or "%00"


class Load(NamedTuple):
    """Metadata for a committed load, as encoded in the file name of its commit marker."""

    number: int
    attempt: str
    mode: str
    name: str

    @classmethod
    def from_marker(cls, marker: str) -> Load:
        number, attempt, mode, name = marker.split("-", 3)
        return cls(int(number), attempt, mode, name)

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.attempt}"

    @property
    def marker(self) -> str:
        return f"{self.folder}-{self.mode}-{self.name}"


class LoadFolder:
    """A set of append-only tables whose writes are committed together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        # Loads cached after a write. As the only writer, this instance need not relist the markers.
        self._own_view: list[Load] | None = None

    def loads(self) -> list[Load]:
        """Return the committed loads from the latest replace onward, oldest first."""
        if self._own_view is not None:
            return self._own_view
        markers = storage.list_names(self.spark, f"{self.path}/_loads")
        loads = [Load.from_marker(marker) for marker in markers]
        start = max(
            (i for i, load in enumerate(loads) if load.mode == "replace"), default=0
        )
        return loads[start:]

    def find(self, load_name: str) -> Load | None:
        """Return the committed load with the given name, or ``None``."""
        load_name = to_path_segment(load_name)
        return next((load for load in self.loads() if load.name == load_name), None)

    def next_number(self) -> int:
        """Return the sequence number for the next load."""
        return max((load.number for load in self.loads()), default=0) + 1

    def write(
        self, load_name: str, tables: Mapping[str, DataFrame], replace: bool = False
    ) -> Load:
        """Atomically append to several tables, or supersede all earlier loads if ``replace``."""
        mode = "replace" if replace else "append"
        load = Load(
            self.next_number(), uuid.uuid4().hex[:12], mode, to_path_segment(load_name)
        )
        loads = [load] if replace else [*self.loads(), load]
        self._own_view = None
        run_together(
            self.spark,
            [
                partial(df.write.parquet, f"{self.path}/{table_name}/{load.folder}")
                for table_name, df in tables.items()
            ],
        )
        storage.write_marker(self.spark, f"{self.path}/_loads/{load.marker}")
        self._own_view = loads
        return load

    def loads_of(self, table_name: str) -> list[Load]:
        """Return the committed loads that wrote to the given table."""
        load_dirs = set(storage.list_names(self.spark, f"{self.path}/{table_name}"))
        return [load for load in self.loads() if load.folder in load_dirs]

    def read(
        self,
        table_name: str,
        schema: StructType | None = None,
        loads: Sequence[Load] | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to ``loads``. Merge schemas if ``schema`` is omitted."""
        loads = self.loads_of(table_name) if loads is None else loads
        paths = [f"{self.path}/{table_name}/{load.folder}" for load in loads]
        if schema is None:
            return self.spark.read.option("mergeSchema", True).parquet(*paths)
        if not paths:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class CompactedTable:
    """A table written by every load of a ``LoadFolder``, with tiered compaction for cheap reads.

    Every fourth load also contains the rows of the previous three, every sixteenth those of the
    previous fifteen, and so on. After a million loads, a read opens at most 30 directories and a
    row has been written ten times. ``combine`` may aggregate to one row per key; it must be
    commutative and associative.
    """

    folder: LoadFolder
    name: str
    columns: StructType
    combine: Callable[[DataFrame], DataFrame] | None = None

    def read(self, load_filter: Callable[[Load], bool] = bool) -> DataFrame:
        """Read the table, pruned by ``load_filter``. Rows from other loads may still appear."""
        compacted_loads = [
            run[-1]
            for run in _split_into_compaction_runs(self.folder.loads())
            if any(map(load_filter, run))
        ]
        df = self.folder.read(self.name, self.columns, compacted_loads)
        return self._combined(df) if len(compacted_loads) > 1 else df

    def adding(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Return the data the next load must write to append ``rows``, compacting when due."""
        loads = self.folder.loads()
        rows = self._combined(rows)
        if loads_to_compact := loads[
            len(loads) + 1 - _compaction_run_length(len(loads) + 1) :
        ]:
            compacted_loads = [
                run[-1] for run in _split_into_compaction_runs(loads_to_compact)
            ]
            existing_df = self.folder.read(self.name, self.columns, compacted_loads)
            rows = self._combined(rows.unionByName(existing_df))
        return {self.name: rows}

    def merge(
        self,
        load_name: str,
        rows: DataFrame,
        extra_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append ``rows`` and any ``extra_tables``, unless ``load_name`` is already committed."""
        if self.folder.find(load_name) is None:
            self.folder.write(load_name, {**self.adding(rows), **(extra_tables or {})})

    def replace(self, load_name: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which must already be combined."""
        self.folder.write(
            load_name, {self.name: rows.select(*self.columns.names)}, replace=True
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        return (self.combine(rows) if self.combine else rows).select(
            *self.columns.names
        )


def _compaction_run_length(position: int) -> int:
    """Return how many loads the load at this 1-based position covers, including itself."""
    return (
        1
        if position % COMPACTION_FACTOR
        else COMPACTION_FACTOR * _compaction_run_length(position // COMPACTION_FACTOR)
    )


def _split_into_compaction_runs(loads: Sequence[Load]) -> list[Sequence[Load]]:
    """Split loads into runs, where the last load of each run contains all of that run's rows."""
    if not loads:
        return []
    start = len(loads) - _compaction_run_length(len(loads))
    return [*_split_into_compaction_runs(loads[:start]), loads[start:]]
