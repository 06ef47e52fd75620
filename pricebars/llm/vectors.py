"""Columns of vectors as matrices of whole numbers, on which scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Beyond any score or squared distance. Up to here, whole numbers are exact in double precision.
UNBOUNDED = 1 << 53


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """One row per vector with ``floor(scale * x)`` for each component; shorter vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and 4 * np.abs(values).max() ** 2 * lengths.max() >= UNBOUNDED:
        raise ValueError("the vectors' components are too large for exact scores and distances")
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out
