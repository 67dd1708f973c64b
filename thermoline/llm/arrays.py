"""Moving between Arrow and numpy inside tasks. Ragged data is a flat array plus the offsets of its rows."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Return freed memory to the system. Arrow and the C library each keep theirs, and cannot use the other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing_memory(task: _BatchTransform) -> _BatchTransform:
    """Workers are reused, so this keeps what a task has freed from adding to what its neighbours in time need."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return run


def slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about `limit` bytes of `text`, which bounds working memory. No text is cut."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for first, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(starts // limit)), batch.num_rows]
        ):
            yield batch.slice(first, stop - first)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the rows starts if they are laid end to end, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of the given ranges, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the elements that differ from their predecessor."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For integers this is several times faster than `np.unique`."""
    ordered = np.sort(values, axis=None)
    return ordered[mark_run_starts(ordered)]


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries, none of which is null."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binaries that `offsets` cut `data` into, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and offsets of lists that hold no nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]
