"""Vectors in blocks: a row holds many vectors, so tasks compare blocks as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def vector_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All components of a column of vectors end to end, where each vector begins (and
    the end), and which vectors are whole: not null, not empty, every component finite."""
    at = np.append(0, np.cumsum(np.array([0 if v is None else v for v in pc.list_value_length(column).to_pylist()], np.int64)))
    values = column.flatten()
    flat = values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    bad = np.append(0, np.cumsum(~np.isfinite(flat)))
    return flat, at, (np.diff(at) > 0) & (bad[at[1:]] == bad[at[:-1]])
