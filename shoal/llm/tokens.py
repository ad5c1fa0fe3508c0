"""Words of many texts as numbers, for operators that compare words in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows of about so much text; a longer text is a range of its own."""
    ends = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts])
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, end
        start = end


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges that begin at ``starts`` and have ``sizes``."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
