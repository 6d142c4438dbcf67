"""Words of many texts at once as numbers: where they stand and a 64-bit hash of each.

Hashes are polynomials modulo 2^64 over random values for bytes and words, so the
hash of any run of words follows from two running sums. Equal runs have equal
hashes in every process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(50)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base to the 0, 1, 2, ... modulo 2^64; the longest list so far is kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with their bits well spread, in a new array."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def alphabet(separators: bytes, lower: bool) -> np.ndarray:
    """The hash value of each byte: 0 for separators, and with ``lower`` the same for a and A."""
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


WHITE_SPACE = b" \t\n\x0b\x0c\r"


@dataclass
class Words:
    """Words in reading order, all texts end to end: the joined bytes, each word's
    first and last (exclusive) byte, its text's position in the batch, and its hash."""

    data: bytes
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    value: np.ndarray

    def spell(self, which: np.ndarray) -> list[bytes]:
        return [self.data[b:e] for b, e in zip(self.begin[which].tolist(), self.end[which].tolist(), strict=True)]


def find_words(texts: pa.Array, values: np.ndarray) -> Words:
    """The words of texts (null has none), where ``values`` comes from alphabet()."""
    parts = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    data = b"\n".join(parts) + b"\n"
    eight = np.frombuffer(data, dtype=np.uint8)
    hashed = values[eight]
    inside = np.zeros(len(eight) + 1, dtype=bool)
    np.not_equal(hashed, 0, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return Words(data, begin, end, begin, np.zeros(0, np.uint64))
    hashed *= _powers(_BASE, len(eight))
    value = np.add.reduceat(hashed, begin) * _powers(_INVERSE, len(eight))[begin]
    ends = np.cumsum(np.array([len(p) + 1 for p in parts], dtype=np.int64))
    return Words(data, begin, end, np.searchsorted(ends, begin, side="right"), mixed(value))


class Runs:
    """Hashes of runs of consecutive words."""

    def __init__(self, value: np.ndarray):
        self._inverse = _powers(_INVERSE, len(value) + 1)
        self._sums = np.zeros(len(value) + 1, dtype=np.uint64)
        np.cumsum(value * _powers(_BASE, len(value)), out=self._sums[1:])

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the words from ``begin`` on, before ``end``."""
        return mixed((self._sums[end] - self._sums[begin]) * self._inverse[begin])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` words."""
        if len(self._sums) <= length:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:-length]) * self._inverse[: len(self._sums) - length])
