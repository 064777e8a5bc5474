"""Quantize embeddings to integer vectors so that distances and inner products are exact on every machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, forall, transform

from reelgap.functions.numeric import is_finite


def quantize(embeddings_df: DataFrame, scale: int) -> DataFrame:
    """Convert ``vec_id, embedding`` rows to ``vec_id, vector``, mapping each component ``x`` to ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite component are filtered out. Other columns are dropped.
    """
    is_valid = forall("embedding", lambda x: x.isNotNull() & is_finite(x))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings_df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding vectors shorter than ``dimension``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension), np.int64)
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def slice_rows(n_rows: int, n_cols: int, n_cells: int = 1 << 20) -> list[slice]:
    """Split rows into slices that limit an intermediate array with ``n_cols`` columns to about ``n_cells`` elements."""
    step = max(n_cells // max(n_cols, 1), 1)
    return [slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step)]
