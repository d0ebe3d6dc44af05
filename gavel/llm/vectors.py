"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of an array column, as doubles, and the rows they stand in.

    Usable is a vector of exactly ``size`` components, none of them NULL or non-finite.
    """
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64())
    # A NULL component reads as NaN.
    values = values.to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    begins = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))])[rows]
    found = values[begins[:, None] + np.arange(size)] if len(rows) else np.zeros((0, size))
    whole = np.isfinite(found).all(axis=1)
    return found[whole], rows[whole]
