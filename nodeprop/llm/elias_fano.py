"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each."""

import struct
from dataclasses import dataclass

import numpy as np

# The select index stores the position of every SAMPLE_INTERVAL-th set bit.
SAMPLE_INTERVAL = 128
_HEADER_FORMAT = "<IB"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Value i stores its low bits as is and sets `highs` bit (high + i)."""

    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError("Elias-Fano needs ascending integers from 0 up")
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        set_bits = (values >> low_bits) + np.arange(len(values))
        highs = np.zeros(set_bits[-1] + 1, bool)
        highs[set_bits] = True
        samples = set_bits[::SAMPLE_INTERVAL].astype("<u4")
        return cls(
            len(values), low_bits, samples, np.packbits(lows), np.packbits(highs)
        )

    def to_bytes(self) -> bytes:
        buffers = (array.tobytes() for array in (self.samples, self.lows, self.highs))
        return b"".join(
            [struct.pack(_HEADER_FORMAT, self.count, self.low_bits), *buffers]
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "EliasFano":
        count, low_bits = struct.unpack_from(_HEADER_FORMAT, packed)
        section_sizes = 4 * -(-count // SAMPLE_INTERVAL), -(-count * low_bits // 8)
        body = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        samples, lows, highs = np.split(body, np.cumsum(section_sizes))
        return cls(count, low_bits, samples.view("<u4"), lows, highs)

    def select(self, first: int, stop: int) -> np.ndarray:
        """Decode values first .. stop - 1, scanning only between the two enclosing samples."""
        if not 0 <= first < stop <= self.count:
            raise IndexError(f"{first}:{stop} is not within {self.count} values")
        start_sample, n_skipped = divmod(first, SAMPLE_INTERVAL)
        end_sample = -(-stop // SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            self.samples[end_sample]
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bits = start_bit + np.flatnonzero(
            _unpack_bit_range(self.highs, start_bit, int(end_bit))
        )
        highs = set_bits[n_skipped : n_skipped + stop - first] - np.arange(first, stop)
        lows = _unpack_bit_range(self.lows, first * self.low_bits, stop * self.low_bits)
        bit_weights = 1 << np.arange(self.low_bits)
        return (highs << self.low_bits) | lows.reshape(
            stop - first, self.low_bits
        ) @ bit_weights


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)])[start % 8 :][
        : stop - start
    ]
