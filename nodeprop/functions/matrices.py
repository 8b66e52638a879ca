"""Conversions between Arrow columns of fixed-length vectors and NumPy matrices.

Outputs store vectors as arrays. Between stages, vectors are packed into binary values, which Spark
copies in bulk instead of element by element.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ArrowColumn = pa.Array | pa.ChunkedArray

# Number of matrix elements sampled to decide whether dictionary encoding is worth trying.
_CARDINALITY_SAMPLE_SIZE = 2048


def list_array_to_matrix(column: ArrowColumn, dtype=np.float64) -> np.ndarray:
    """Convert an array column without nulls to a matrix with one row per value."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.flatten().to_numpy().astype(dtype, copy=False).reshape(len(column), -1)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value."""
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int64) * matrix.shape[1] * matrix.itemsize
    )
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(matrix.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def _get_chunk_buffers(column: ArrowColumn, dtype) -> list[np.ndarray]:
    """Return the data buffer of each chunk of a binary column, skipping chunks with no data."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    buffers = []
    for chunk in chunks:
        _, offsets, data = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int32)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        if end > start:
            buffers.append(np.frombuffer(data[start:end], dtype))
    return buffers


def unpack_matrix(column: ArrowColumn, dtype=np.float64) -> np.ndarray:
    """Unpack each binary value into one matrix row, skipping nulls."""
    buffers = _get_chunk_buffers(column, dtype)
    n_rows = len(column) - column.null_count
    if not buffers:
        return np.empty((n_rows, 0), dtype)
    return (buffers[0] if len(buffers) == 1 else np.concatenate(buffers)).reshape(
        n_rows, -1
    )


def to_byte_planes(matrix: np.ndarray) -> bytes:
    """Serialize a matrix as byte planes: the first byte of every row, then the second, and so on.

    Bytes that vary little between rows form runs, which Spark's shuffle compresses well.
    """
    return np.ascontiguousarray(matrix).view(np.uint8).tobytes("F")


def from_byte_planes(
    planes: bytes | pa.Buffer, n_rows: int, dtype=np.float64
) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(-1, n_rows).T.copy().view(dtype)


def _has_low_cardinality(bits: np.ndarray) -> bool:
    sample = bits[:: (len(bits) // _CARDINALITY_SAMPLE_SIZE) | 1]
    return 2 * len(pd.unique(sample)) < len(sample)


def compress(matrix: np.ndarray) -> bytes:
    """Losslessly compress a matrix as byte planes, dictionary-encoded if cardinality is low."""
    bits = np.ascontiguousarray(matrix).view(f"i{matrix.itemsize}")
    dictionary = bits.ravel()[:0]
    if _has_low_cardinality(bits.ravel()):
        codes, uniques = pd.factorize(bits.ravel())
        if 4 * len(uniques) <= len(codes):
            bits = codes.astype(np.min_scalar_type(len(uniques))).reshape(bits.shape)
            dictionary = uniques
    payload = dictionary.tobytes() + to_byte_planes(bits)
    header = np.array([*matrix.shape, len(dictionary), len(payload)], np.int64)
    return header.tobytes() + pa.compress(payload, "zstd", asbytes=True)


def decompress(compressed: bytes | pa.Buffer, dtype=np.float64) -> np.ndarray:
    header = np.frombuffer(compressed, np.int64, 4)
    n_rows, width, n_distinct, n_bytes = header.tolist()
    if not n_bytes:
        return np.empty((n_rows, width), dtype)
    payload = pa.decompress(compressed[header.nbytes :], n_bytes, "zstd")
    if not n_distinct:
        return from_byte_planes(payload, n_rows, dtype)
    dictionary = np.frombuffer(payload, dtype, n_distinct)
    return dictionary[
        from_byte_planes(
            payload[dictionary.nbytes :], n_rows, np.min_scalar_type(n_distinct)
        )
    ]


def pack_records(records: np.ndarray, run_starts: np.ndarray) -> pa.Array:
    """Split contiguous `records` at `run_starts`, and pack each run into one binary value."""
    offsets = np.append(run_starts, len(records)) * records.itemsize
    data = pa.py_buffer(records.view(np.uint8))
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], data]
    return pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)


def unpack_records(column: ArrowColumn, record_dtype: np.dtype) -> np.ndarray:
    """Unpack all binary values into one concatenated array of records."""
    buffers = _get_chunk_buffers(column, np.uint8) or [np.empty(0, np.uint8)]
    return (buffers[0] if len(buffers) == 1 else np.concatenate(buffers)).view(
        record_dtype
    )


def map_vectors(
    vector: Column, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a row-wise matrix function to an array column, one Arrow batch at a time."""

    @arrow_udf("array<double>")
    def transform_vectors(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(transform(list_array_to_matrix(batch)))

    return transform_vectors(vector)


def pack_vector_column(vector: Column, dtype=np.float64) -> Column:
    """Pack an array column into binary values with elements of type `dtype`."""

    @arrow_udf("binary")
    def pack_vectors(batch: pa.Array) -> pa.Array:
        return pack_matrix(list_array_to_matrix(batch, dtype))

    return pack_vectors(vector)
