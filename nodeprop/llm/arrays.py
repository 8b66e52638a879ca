"""NumPy and Arrow helpers for processing record batches within a task."""

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - 1


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def concatenate_runs(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists offsets[i] .. offsets[i + 1] - 1 into output list i."""
    return list_array(list_offsets(lists)[offsets], lists.flatten())


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a well-mixed bijective hash of 64-bit integers."""
    state = values.astype(np.uint64)
    state ^= state >> 30
    state *= 0xBF58476D1CE4E5B9
    state ^= state >> 27
    state *= 0x94D049BB133111EB
    state ^= state >> 31
    return state


def pack_arrays(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(packed)) as arrays:
        return dict(arrays)


def compress(values: np.ndarray, dtype=np.int32) -> bytes:
    """Compress small integers as byte planes: all first bytes, then all second bytes, and so on."""
    planes = (
        np.asarray(values, dtype).view(np.uint8).reshape(-1, np.dtype(dtype).itemsize).T
    )
    return zstandard.compress(planes.tobytes(), 1)


def expand(compressed: bytes, dtype=np.int32) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).ravel().view(dtype)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    n_bytes: int = 2**21,
    n_rows: int = 2**16,
    column: str = "text",
) -> Batches:
    """Rebatch rows, emitting a batch once it reaches `n_bytes` of `column` or `n_rows` rows."""
    buffered = []
    bytes_left = n_bytes
    rows_left = n_rows
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            byte_limit_stop = int(np.searchsorted(offsets, offsets[start] + bytes_left))
            stop = min(byte_limit_stop, start + rows_left, batch.num_rows)
            buffered.append(batch.slice(start, stop - start))
            bytes_left -= offsets[stop] - offsets[start]
            rows_left -= stop - start
            start = stop
            if bytes_left <= 0 or rows_left == 0:
                yield pa.concat_batches(buffered)
                buffered = []
                bytes_left = n_bytes
                rows_left = n_rows
    if buffered:
        yield pa.concat_batches(buffered)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array without nulls."""
    _, offsets, data = strings.cast(pa.binary()).buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from offsets and bytes. The inverse of `get_string_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
