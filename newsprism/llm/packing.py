"""Arrays packed into binary columns, so that a shuffle moves a few rows rather than one per value."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard


def split_by_part(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows (part, packed columns) with each column's values of the part."""
    order = np.argsort(part, kind="stable")
    ranked = part[order]
    edges = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(part) else []
    for lo, hi in zip(edges, [*edges[1:], len(part)]):
        yield int(ranked[lo]), *[c[order[lo:hi]].tobytes() for c in columns]


def packed(values: np.ndarray, kind=np.int32) -> bytes:
    """Integers that mostly rise in small steps, in few bytes."""
    return zstandard.compress(np.diff(values.astype(kind), prepend=kind(0)).tobytes(), 1)


def unpacked(data: bytes, kind=np.int32) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), kind), dtype=np.int64)


def joined_arrays(values: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)
