"""NumPy helpers for dense linear algebra on arrays of doubles, which Spark SQL doesn't support."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def map_matrix(
    column: str, func: Callable[[np.ndarray], np.ndarray], return_type: str = "double"
) -> Column:
    """Apply ``func`` to each Arrow batch of an array column. It must return one value per row."""

    @arrow_udf(return_type)
    def apply_to_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(vectors)))

    return apply_to_batch(column)


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid ``1 / (1 + exp(-values))`` without overflow."""
    return (1 + np.tanh(values / 2)) / 2
