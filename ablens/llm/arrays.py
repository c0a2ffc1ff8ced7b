"""Shared NumPy and Arrow helpers that operators use inside Spark tasks.

A batch of lists is stored as flat ``values`` and ``offsets``: list i is ``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of this size to bound task memory regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive lists with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: float = 0.0
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (e.g. sum or maximum) as floats, using ``empty`` for empty lists."""
    non_empty = np.diff(offsets) > 0
    result = np.full((len(non_empty), *values.shape[1:]), empty, dtype=np.float64)
    if non_empty.any():
        result[non_empty] = ufunc.reduceat(
            values, offsets[:-1][non_empty], dtype=np.float64
        )
    return result


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, nulls: pa.Array | None = None
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=nulls)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_bounds(
        lengths
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(batches: Iterable, max_bytes: int = CHUNK_BYTES) -> Iterator:
    """Split text arrays, or record batches with a ``text`` column, into chunks at row boundaries."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for row_slice in chunk_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def iter_task_chunks(batches: Iterable, max_bytes: int = CHUNK_BYTES) -> Iterator:
    """Apply ``iter_text_chunks`` to a task's entire input, calling ``release_memory`` before and after."""
    release_memory()
    yield from iter_text_chunks(batches, max_bytes)
    release_memory()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with equal integer ``keys``, across batch boundaries."""

    def iter_key_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:stop]

    for _, runs in groupby(iter_key_runs(), itemgetter(0)):
        yield pa.Table.from_batches([run for _, run in runs])


def coalesce_batches(
    tables: Iterable[pa.Table], least_rows: int = 4_096
) -> Iterator[pa.RecordBatch]:
    """Combine small tables into larger batches to reduce Spark's per-batch overhead."""
    pending, row_count = [], 0
    for table in filter(len, tables):
        pending.append(table)
        row_count += len(table)
        if row_count >= least_rows:
            yield from pa.concat_tables(pending).combine_chunks().to_batches()
            pending, row_count = [], 0
    if pending:
        yield from pa.concat_tables(pending).combine_chunks().to_batches()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
