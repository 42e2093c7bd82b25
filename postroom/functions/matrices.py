"""Helpers for working with Arrow vector columns as NumPy matrices in executor-side kernels."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def vector_widths(vectors: pa.Array) -> np.ndarray:
    """Return the dimension of each vector, or 0 for null."""
    return np.asarray(pc.list_value_length(vectors).fill_null(0))


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector. Missing and non-finite values become 0."""
    widths = vector_widths(vectors)
    matrix = np.zeros((len(vectors), widths.max(initial=0) if width is None else width))
    values = np.asarray(pc.list_flatten(vectors))
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = np.where(
        np.isfinite(values), values, 0
    )
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Identical rows give identical results, which matmul does not guarantee."""
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(rowwise_dot(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]
