"""Vectors as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components whose squares still add up within 64 bits.
LARGEST = 1 << 28


def complete(vector_col: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def whole(vector_col: str, factor: int) -> Column:
    """Each component times ``factor``, rounded down."""
    return F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * factor))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of lists of whole numbers as rows of ``width``, filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"vectors hold components of {LARGEST} or more once scaled")
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out
