"""Moving between Arrow and NumPy inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings, end to end, and the offsets at which they begin and the last one ends."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte ``offsets``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(parts: Sequence[np.ndarray], dtype: type) -> pa.Array:
    """One Arrow list for each of ``parts``."""
    values = (
        np.concatenate(parts).astype(dtype, copy=False)
        if len(parts)
        else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(part) for part in parts]).astype(np.int32), values
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these ``lengths`` begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive runs of these ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive slices of non-null strings, each of at most ``limit`` bytes or else of a single string."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    first = 0
    while first < len(values):
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, last)
        first = last


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut or gathered into batches with up to ``limit`` bytes in ``column``, or else a single row."""
    waiting, size = [], 0
    for part in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], limit)
    ):
        if waiting and size + part[column].nbytes > limit:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
        waiting.append(part)
        size += part[column].nbytes
    if waiting:
        yield pa.concat_batches(waiting)


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Fixed random 64-bit multipliers, for combining hashes."""
    return np.random.PCG64(seed).random_raw(count) | np.uint64(1)
