"""Small numpy helpers for variable-length values stored end to end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8_000_000


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """An Arrow text array in slices of about ``most`` bytes, so that working
    memory doesn't follow the batch; a longer text is a slice of its own."""
    size = np.cumsum(texts.cast(pa.large_binary()).fill_null(b"").to_pandas().map(len).to_numpy(dtype=np.int64))
    begin = 0
    while begin < len(texts):
        done = size[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(size, done + most, side="right")))
        yield texts.slice(begin, end - begin)
        begin = end
