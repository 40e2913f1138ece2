"""Moving columns of equally long arrays between Arrow and NumPy inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per array; there must be at least one, and none may be null."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """One array per row of the matrix."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(height + 1) * width, matrix.ravel())
