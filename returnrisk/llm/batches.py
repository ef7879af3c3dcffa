"""Utilities for running NumPy code over Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from returnrisk.operators.shipping import ship_package

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

CHUNK_BYTES, CHUNK_ROWS = 512 << 10, 512

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def apply_in_chunks(
    func: Callable[[pa.Array], Any], column: Column, return_type: str, scale: int = 1
) -> Column:
    """Apply a function to a column as an Arrow UDF, in chunks of ``scale`` times the default size.

    ``func`` must return one result per input value, as an array, a list or a dict of columns.
    """
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, scale):
                result = func(chunk)
                result = (
                    to_struct_array(**result) if isinstance(result, dict) else result
                )
                yield (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )

    # Mark the UDF nondeterministic so the optimizer won't duplicate it in filters and projections.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def iter_chunks(batch: Batch, scale: int = 1) -> Iterator[Batch]:
    """Yield slices of a batch whose working arrays fit in the CPU cache. Rows are never split."""
    if (
        len(batch) > 1
        and max(len(batch) / CHUNK_ROWS, batch.nbytes / CHUNK_BYTES) > scale
    ):
        yield from iter_chunks(batch[: len(batch) // 2], scale)
        yield from iter_chunks(batch[len(batch) // 2 :], scale)
    elif len(batch):
        yield batch


def to_struct_array(**columns: Any) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, columns.values())), list(columns)
    )


def to_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), values
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, padded with eight zeros, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each slice of a :func:`flatten_bytes` buffer to 64 bits, eight bytes at a time."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(masked + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    indices, positions = expand_runs((lengths[long_slices] - 1) // 8)
    indices = long_slices[indices]
    block_offsets = 8 * positions + 8
    np.add.at(
        hashes,
        indices,
        hash_blocks(starts[indices] + block_offsets, lengths[indices] - block_offsets),
    )
    return hashes
