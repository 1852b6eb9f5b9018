"""Working on texts as Arrow arrays of UTF-8 bytes, some megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes(texts: pa.Array) -> np.ndarray:
    """The bytes of each text; a null has none."""
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Rows that follow each other and hold about ``size`` bytes of text together, one row at least."""
    part = np.cumsum(sizes(texts)) // size
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    yield from (slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b)


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of binary ``texts`` in one array, and where each text begins, with the end as last entry."""
    ends = np.concatenate([[0], np.cumsum(sizes(texts))])
    if not ends[-1]:
        return np.empty(0, dtype=np.uint8), ends
    first = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first : first + ends[-1]], ends
