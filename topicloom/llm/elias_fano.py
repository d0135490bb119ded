"""Elias-Fano coding of a non-decreasing sequence, with a select structure for random access.

n values up to u take about 2 + log2(u / n) bits each (Elias 1974; Vigna 2013). The low bits of
each value are stored verbatim. Value i sets bit ``(value >> low_bits) + i`` of a bit vector,
so its high part is the position of the i-th set bit, minus i.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Set-bit positions are sampled at this interval, so a lookup only scans from the preceding sample.
_SAMPLE_INTERVAL = 256
# Header fields: value count, low bits per value and bit vector size in bytes.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of fewer than 2**30 values."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode one or more non-negative values in non-decreasing order."""
        values = np.asarray(values, np.int64)
        if not 0 < len(values) < 2**30 or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                "expected some non-negative values in non-decreasing order"
            )
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits) & 1).astype(bool)
        positions = (values >> low_bits) + np.arange(len(values))
        highs = np.zeros(positions[-1] + 1, bool)
        highs[positions] = True
        lows, highs = (np.packbits(bits, bitorder="little") for bits in (lows, highs))
        return cls(
            len(values),
            low_bits,
            lows,
            highs,
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, select samples, bit vector and low bits, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return (
            header + self.samples.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize a sequence written by ``to_bytes``."""
        count, low_bits, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        body = data[struct.calcsize(_HEADER_FORMAT) :]
        samples = np.frombuffer(body, "<u4", -(-count // _SAMPLE_INTERVAL))
        bits = np.frombuffer(body, np.uint8, offset=samples.nbytes)
        return cls(count, low_bits, bits[high_bytes:], bits[:high_bytes], samples)

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at indices ``[start, stop)``."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values from {start} to {stop} among {self.count}")
        indices = np.arange(start, stop)
        shifts = np.arange(self.low_bits)
        bit_offsets = indices[:, None] * self.low_bits + shifts
        lows = ((self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1) << shifts).sum(
            axis=1
        )
        return (self._select(start, stop) - indices) << self.low_bits | lows

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in ``[start, stop)``."""
        start_sample = start // _SAMPLE_INTERVAL
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        end_byte = (
            int(self.samples[stop_sample]) // 8 + 1
            if stop_sample < len(self.samples)
            else None
        )
        bits = np.unpackbits(self.highs[start_bit // 8 : end_byte], bitorder="little")[
            start_bit % 8 :
        ]
        base_rank = start_sample * _SAMPLE_INTERVAL
        return start_bit + np.flatnonzero(bits)[start - base_rank : stop - base_rank]
