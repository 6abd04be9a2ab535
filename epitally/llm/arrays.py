"""NumPy and Arrow helpers that run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd multipliers with well-distributed bits: 2**64 / golden ratio, and a SplitMix64 constant.
_HASH_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned values."""
    hashes = first * _HASH_COMBINE_MULTIPLIER
    hashes += second
    hashes *= _HASH_MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_reduce(merge, values: np.ndarray, window_size: int) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the span on each pass.

    The last pass can merge overlapping ranges, so this works for a minimum or hash but not a sum.
    """
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = merge(values[:-step], values[step:])
        span += step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary column's data buffer and the value offsets into it."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``target_bytes`` of a text column."""
    for batch in filter(len, batches):
        _, offsets = bytes_and_offsets(batch[column])
        split_points = np.flatnonzero(run_start_mask(offsets[:-1] // target_bytes))
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch[start:end]


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield _concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield _concat_batches(pending)


def iter_tuple_lists(column: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each list of structs as a list of tuples. Null lists become empty lists."""
    fields = [field.to_numpy(zero_copy_only=False) for field in column.values.flatten()]
    for start, end in pairwise(column.offsets.to_pylist()):
        yield list(zip(*(field[start:end].tolist() for field in fields), strict=True))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose values are in schema field order."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(*data_and_type) for data_and_type in zip(columns, schema.types)],
        schema=schema,
    )


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
