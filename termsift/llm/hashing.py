"""Vectorised hashes of substrings and words of UTF-8 texts held as numpy byte arrays."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse for at least ``n`` positions."""
    if not _powers or len(_powers[0][0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        _powers[0] = tuple(
            np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(size - 1, base))))
            for base in (_MULTIPLIER, _INVERSE))
    return _powers[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class Prefixes:
    """Hashes of any substrings of one byte array in constant time each."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """One hash per ``[start, end)``: equal for equal bytes, whatever their place."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not ASCII white space."""
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word."""
    starts, ends = words(data)
    return Prefixes(data).hashes(starts, ends)
