"""Packing of number arrays into binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matchflow.llm.words import utf8


def squeezed(values: np.ndarray) -> bytes:
    """32-bit numbers, mostly small ones, in few bytes: all first bytes, all second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes, "zstd", asbytes=True)


def restored(packed: pa.Buffer, n: int) -> np.ndarray:
    """The ``n`` numbers that ``squeezed`` packed."""
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def flat(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The values of all rows of a binary column, one after the other."""
    return utf8(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)[0].view(kind)
