"""Utilities for working with embeddings as DataFrames and NumPy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimensions`` for valid vectors with a non-null ID.

    Vectors that are null, empty or all zeros, or contain a null or non-finite component, are dropped. The remaining
    rows are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    grouped = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.min("embedding").alias("embedding")).withColumn(
        "dimensions", F.size("embedding")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def apply_by_dimension(
    vectors: pa.Array, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to one matrix per vector length and return the rows in input order. Input must be non-empty."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.concatenate(
        [
            func(as_matrix(vectors.filter(lengths == length)))
            for length in np.unique(lengths)
        ]
    )
    return rows[lengths.argsort(kind="stable").argsort()]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit L2 norm."""
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially so that equal vectors give bit-identical results."""
    return np.cumsum(left * right, axis=1)[:, -1]
