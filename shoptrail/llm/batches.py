"""Helpers for processing Arrow batches in bounded-size slices within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.workspace import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]
GroupMapper = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` ranges that exceed ``budget`` by at most one row."""
    return pairwise(find_run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist())


def unpack_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and each list's offset into them."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def build_list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one row of raw bytes per slice of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches to about ``max_bytes`` of ``column`` each, keeping oversized rows intact."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_by_budget(sizes, max_bytes):
            yield batch[start:stop]


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: GroupMapper,
    schema: str,
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups, delimited by ``offsets``.

    Intended for large numbers of small groups, where per-group serialization overhead would
    dominate ``applyInArrow``. The caller must bound the group size; keys must be non-null integers.
    """

    def map_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = find_run_offsets(*(batch[name].to_numpy() for name in key_cols))
            pending = [batch[offsets[-2] :]]
            if len(offsets) > 2:
                yield from func(batch[: offsets[-2]], offsets[:-1])
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    # An explicit partition count stops AQE from coalescing small but expensive partitions.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *key_cols)
    return partitioned_df.sortWithinPartitions(*key_cols, *sort_cols).mapInArrow(
        map_partition, schema
    )
