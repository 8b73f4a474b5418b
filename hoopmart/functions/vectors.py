"""Checks and arithmetic on ``array<float>`` columns, and their NumPy form inside tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER_LIST = (
    rf"^\s*+\[\s*+(?:{_JSON_NUMBER}\s*+(?:,\s*+{_JSON_NUMBER}\s*+)*+)?\]\s*+\z"
)


def all_finite(vector: str) -> str:
    """Check that the vector is non-null and contains no null, NaN or infinite elements."""
    # NaN sorts above infinity, and array_contains returns null if there is no match but the array
    # contains a null.
    below_infinity = f"coalesce(array_max({vector}), 0) < float('inf')"
    return f"coalesce({below_infinity} and not array_contains({vector}, float('-inf')), false)"


def is_valid_vector(vector: str, size: int) -> str:
    """Check that the vector has exactly ``size`` elements, all finite."""
    return f"({all_finite(vector)} and size({vector}) = {size})"


def is_valid_nonzero_vector(vector: str, size: int) -> str:
    """Check that the vector is valid and is not the zero vector, which has no direction."""
    not_all_zero = f"(array_max({vector}) != 0 or array_min({vector}) != 0)"
    return f"({is_valid_vector(vector, size)} and {not_all_zero})"


def parse_vector(text: str) -> str:
    """Parse ``[0.1, -2e-3]`` as ``array<float>``; null unless it is a JSON array of numbers."""
    elements = f"regexp_extract_all({text}, r'{_JSON_NUMBER}', 0)"
    return f"if({text} rlike r'{_NUMBER_LIST}', cast({elements} as array<float>), null)"


def dot_product(left: str, right: str) -> str:
    """Compute the dot product of two equal-length vectors in double precision."""
    return _array_sum(f"zip_with({left}, {right}, (x, y) -> double(x) * y)")


def cosine_similarity(vector: str, query_vector: Sequence[float]) -> str:
    """Compute cosine similarity to a constant vector; null if sizes differ or a norm is zero."""
    literals = ", ".join(f"{float(value)!r}D" for value in query_vector)
    norm_product = (
        f"sqrt({dot_product(vector, vector)}) * {math.hypot(*query_vector)!r}D"
    )
    return f"try_divide({dot_product(vector, f'array({literals})')}, {norm_product})"


def distance(left: str, right: str) -> str:
    """Compute the Euclidean distance between two equal-length vectors."""
    squared_diffs = (
        f"zip_with({left}, {right}, (x, y) -> (double(x) - y) * (double(x) - y))"
    )
    return f"sqrt({_array_sum(squared_diffs)})"


def unit_vector(vector: str) -> str:
    """L2-normalize a valid nonzero vector, returning an array of doubles."""
    return (
        f"aggregate({vector}, 0D, (squares, x) -> squares + double(x) * x,"
        f" squares -> transform({vector}, x -> x / sqrt(squares)))"
    )


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, x) -> total + x)"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, size = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * size, matrix.ravel()
    )


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise cosine similarity between the rows of ``left`` and ``right``."""
    scores = left @ right.T
    scores /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return scores
