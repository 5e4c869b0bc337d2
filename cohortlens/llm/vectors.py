"""What the vector operators share: which vectors count, and columns of equal-length vectors as matrices."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for a vector that is not null or empty and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrices(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch as (row numbers, matrix of doubles), one pair for each length that occurs."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(sizes) and (sizes == sizes[0]).all():
        return [(np.arange(len(sizes)), flat.reshape(-1, sizes[0]))]
    starts = np.cumsum(sizes) - sizes
    out = []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        out.append((rows, flat[starts[rows, None] + np.arange(size)]))
    return out


@cache
def rotations(size: int, count: int, seed: int) -> np.ndarray:
    """``count`` random orthogonal matrices of ``size`` rows, the same in every process."""
    random = np.random.default_rng([seed, size])
    return np.stack([np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(count)])
