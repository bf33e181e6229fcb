"""Small numpy and Arrow helpers for work inside tasks. A ragged array is flat values plus the offsets of its rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with every bit made to depend on all others."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def nth_hash(seeds: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The hash at position ``number`` of the endless random stream that each seed starts."""
    return mix64(seeds + (numbers.astype(np.uint64) + 1) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for every start and count, concatenated."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def take_rows(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array, in that order."""
    starts = offsets[rows]
    counts = offsets[rows + 1] - starts
    return values[concat_ranges(starts, counts)], counts_to_offsets(counts)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as one byte string per row."""
    ends = pa.array(offsets * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, ends.buffers()[1], data]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that :func:`to_binary` stored."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), dtype)
    return (
        values,
        counts_to_offsets(np.fromiter(map(len, rows), np.int64)) // values.itemsize,
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_from_binary(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    return from_binary(column, dtype)[0].reshape(len(column), -1)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches of a task, cut anew into tables of exactly ``rows`` rows and one shorter rest."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += len(batch)
        while count >= rows:
            table = pa.Table.from_batches(waiting)
            yield table.slice(0, rows)
            waiting = table.slice(rows).to_batches()
            count = count - rows
    if count:
        yield pa.Table.from_batches(waiting)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Batches sorted by ``key``, cut anew so that no group is torn; each table comes with the slices of its groups.

    Unlike a grouped map, this pays the cost of crossing into Python once per batch, not once per tiny group.
    """
    rest = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*(rest.to_batches() if rest else []), batch])
        keys = table[key].to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        rest = table.slice(starts[-1])
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), list(map(slice, starts, starts[1:]))
    if rest:
        yield rest, [slice(0, len(rest))]
