"""Start streaming queries that store their checkpoints alongside their output."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnrisk.functions.dates import micros_since_epoch
from returnrisk.sources.loads import Load


def start_batch_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its name, which is stable across replays.

    The query resumes from ``<folder>/checkpoint``. With a ``trigger_interval`` such as
    ``"1 minute"``, it runs until stopped. Otherwise it processes all available data and terminates.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


class TimeSpan(NamedTuple):
    """A batch's inclusive time range in epoch microseconds, encoded in load names for pruning."""

    first: int
    last: int

    @classmethod
    def of(cls, batch_df: DataFrame, timestamp_col: str) -> TimeSpan:
        """Return the span from the minimum to the maximum of a timestamp column."""
        micros = micros_since_epoch(F.col(timestamp_col))
        return cls(
            *batch_df.agg(
                F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
            ).head()
        )

    def naming(self, batch_name: str) -> str:
        """Build a load name from the batch name and this span's bounds."""
        return f"{batch_name}_{self.first}_{self.last}"

    def widened(self, micros: int) -> TimeSpan:
        """Return this span extended by ``micros`` microseconds at both ends."""
        return TimeSpan(self.first - micros, self.last + micros)

    def holds(self, timestamp_col: str) -> Column:
        """Return a range predicate for this span that can be pushed down to skip row groups."""
        bounds = (
            f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL {micros} MICROSECONDS"
            for micros in self
        )
        return F.col(timestamp_col).between(*map(F.expr, bounds))

    def overlaps(self, load: Load) -> bool:
        """Return whether the span encoded in the load's name overlaps this span."""
        load_start, load_end = map(int, load.name.split("_")[-2:])
        return load_start <= self.last and self.first <= load_end
