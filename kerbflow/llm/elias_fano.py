"""Elias-Fano encoding: stores n sorted integers up to u in about n * (2 + log2(u / n)) bits."""

import struct

import numpy as np

_HEADER = struct.Struct("<IIB")
_BLOCK_BYTES = 64


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers.

    The header stores the value count, the number of 512-bit blocks and the low-part bit width. It
    is followed by the rank index (the number of set bits before each block, as 32-bit integers),
    the blocks, and the packed low parts. In the blocks, the value at index i sets the bit at i
    plus its high part. All fields are little-endian.
    """
    values = np.asarray(values, "<u8")
    if np.any(values[1:] < values[:-1]):
        raise ValueError("values must not fall")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    num_blocks = (count + (max_value >> low_width)) // (8 * _BLOCK_BYTES) + 1

    high = np.zeros((num_blocks, 8 * _BLOCK_BYTES), bool)
    high.flat[(values >> low_width).astype(np.int64) + np.arange(count)] = True
    ranks = np.cumsum(high.sum(axis=1)) - high.sum(axis=1)
    low = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )
    packed = [
        np.packbits(bits, bitorder="little") for bits in (high, low[:, :low_width])
    ]
    return b"".join(
        [_HEADER.pack(count, num_blocks, low_width), ranks.astype("<u4"), *packed]
    )


class EliasFano:
    """Random-access reader for :func:`encode` output that decodes only the requested values."""

    def __init__(self, encoded: bytes):
        self._count, num_blocks, self._width = _HEADER.unpack_from(encoded)
        self._ranks = np.frombuffer(encoded, "<u4", num_blocks, _HEADER.size)
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER.size + self._ranks.nbytes
        )
        self._high = bits[: num_blocks * _BLOCK_BYTES].reshape(num_blocks, _BLOCK_BYTES)
        self._low = bits[num_blocks * _BLOCK_BYTES :]

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, each using one rank index search and one block read."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"there are {self._count} values")
        block = np.searchsorted(self._ranks, indices, "right") - 1
        byte, rank = _locate_ranks(
            np.bitwise_count(self._high[block]), indices - self._ranks[block]
        )
        bits = np.unpackbits(
            self._high[block, byte][:, None], axis=1, bitorder="little"
        )
        position = 8 * (block * _BLOCK_BYTES + byte) + _locate_ranks(bits, rank)[0]

        bit_offsets = indices[:, None] * self._width + np.arange(self._width)
        low = ((self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & 1) << np.arange(
            self._width
        )
        high = (position - indices).astype(np.uint64)
        return (high << self._width) | low.sum(axis=1).astype(np.uint64)


def _locate_ranks(
    bit_counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column holding the set bit of the given rank, and its local rank."""
    is_before = np.cumsum(bit_counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (bit_counts * is_before).sum(
        axis=1, dtype=np.int64
    )
