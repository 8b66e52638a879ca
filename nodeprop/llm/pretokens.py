"""Split texts at positions where a byte-level tokenizer is guaranteed to start a new pre-token.

The resulting chunks repeat much like words, so the expensive split regex or tokenizer only needs to
run once per distinct chunk.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nodeprop.llm.arrays import binary_array, concatenate_runs, get_string_buffers

# Pre-tokenization regex used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_CHUNKS = 2**21
_BYTES_PER_BATCH = 2**16


def _byte_lookup_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTERS = _byte_lookup_table(string.ascii_letters.encode())
_PUNCTUATION = _byte_lookup_table(string.punctuation.encode())
_SPACES = _byte_lookup_table(string.whitespace.encode())
# UTF-8 lead bytes that never start whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE = _byte_lookup_table(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the chunks of all texts in order, and the index of each text's first chunk.

    Splitting each chunk by SPLIT_PATTERN gives the same pre-tokens as splitting the whole text.
    """
    data, offsets = get_string_buffers(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    for batch_start in range(0, len(data), _BYTES_PER_BATCH):
        window = slice(batch_start, min(batch_start + _BYTES_PER_BATCH + 1, len(data)))
        _mark_chunk_starts(data[window], is_start[window])
    boundaries = np.flatnonzero(is_start).astype(np.int32)
    return binary_array(boundaries, data).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _mark_chunk_starts(data: np.ndarray, is_start: np.ndarray) -> None:
    def is_in(lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    is_start[1:] |= is_in(_LETTERS)[:-1] & is_in(_PUNCTUATION)[1:]
    # The last byte of a whitespace run starts the next chunk if it is a space, else is its own chunk.
    is_last_whitespace = is_in(_SPACES)[:-1] & is_in(_VISIBLE)[1:]
    is_start[:-1] |= is_last_whitespace
    is_start[1:] |= is_last_whitespace & (data[:-1] != ord(" "))


class ChunkCache:
    """Per-task cache of token ids by chunk, limited to about MAX_CACHED_CHUNKS entries."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        chunks: pa.DictionaryArray,
        chunk_offsets: np.ndarray,
        encode_uncached: Callable[[pa.BinaryArray], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token ids of each text. Only cache misses are passed to `encode_uncached`."""
        if len(self._chunks) > MAX_CACHED_CHUNKS:
            self._forget()
        cache_indices = (
            pc.index_in(chunks.dictionary, self._chunks).fill_null(-1).to_numpy().copy()
        )
        misses = chunks.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._ids = pa.concat_arrays([self._ids, encode_uncached(misses)])
        return concatenate_runs(
            self._ids.take(cache_indices).take(chunks.indices), chunk_offsets
        )
