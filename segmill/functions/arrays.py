"""NumPy helpers for the Arrow batches that Spark passes to a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Up to this many dimensions, distances are computed from coordinate differences, which keeps
# ties exact. Higher-dimensional vectors use a matrix product.
_MAX_LOW_DIMS = 4

_CHUNK_ELEMENTS = 32_768


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to an (n, dims) matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def points_and_weights(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``features`` and ``weight`` columns as NumPy arrays."""
    return vectors_to_matrix(rows["features"]), rows["weight"].to_numpy().astype(float)


def reading_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort points lexicographically by their coordinates.

    Coordinates are compared at float32 precision first, so rounding noise only breaks ties.
    """
    return np.lexsort(np.vstack([points.T[::-1], points.T[::-1].astype(np.float32)]))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances from (..., m, dims) to (n, dims) points, as (..., m, n)."""
    if right.shape[1] <= _MAX_LOW_DIMS:
        return _sum_coordinate_differences(left, right, np.square)
    result = np.matmul(*_distance_factors(left, right))
    return np.maximum(result, 0, out=result)


def iter_squared_distance_chunks(
    left: np.ndarray, right: np.ndarray, exact_ties: bool = False
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, squared distances) in chunks small enough to stay in the CPU cache.

    With ``exact_ties``, high-dimensional vectors also use coordinate differences, which is slower.
    """
    use_diffs = exact_ties or right.shape[1] <= _MAX_LOW_DIMS
    chunk_size = max(_CHUNK_ELEMENTS // len(right), 4 if use_diffs else 64)
    left, right = (
        (left, np.asfortranarray(right))
        if use_diffs
        else _distance_factors(left, right)
    )
    for start in range(0, len(left), chunk_size):
        rows = slice(start, start + chunk_size)
        chunk = (
            _sum_coordinate_differences(left[rows], right, np.square)
            if use_diffs
            else left[rows] @ right
        )
        yield rows, chunk if use_diffs else np.maximum(chunk, 0, out=chunk)


def pairwise_distances(
    left: np.ndarray, right: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    """Compute Euclidean, Manhattan or cosine distances from (m, dims) to (n, dims) points."""
    if metric == "manhattan":
        return _sum_coordinate_differences(left, right, np.abs)
    if metric == "cosine":
        similarity = l2_normalize(left) @ l2_normalize(right).T
        return np.subtract(1, similarity, out=similarity)
    squared = squared_distances(left, right)
    return np.sqrt(squared, out=squared)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component.

    The graph has nodes 0..num_nodes-1 and undirected edges (src, dst).
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product gives the squared distances: |a|^2 - 2 a.b + |b|^2."""
    origin = right.mean(axis=0)
    left, right = left - origin, right - origin
    a_sq, b_sq = (
        np.square(points).sum(axis=-1, keepdims=True) for points in (left, right)
    )
    return (
        np.concatenate([-2 * left, a_sq, np.ones_like(a_sq)], axis=-1),
        np.hstack([right, np.ones_like(b_sq), b_sq]).T,
    )


def _sum_coordinate_differences(
    left: np.ndarray, right: np.ndarray, ufunc: np.ufunc
) -> np.ndarray:
    total = None
    for dim, coordinates in enumerate(np.ascontiguousarray(right.T)):
        diff = left[..., dim, None] - coordinates
        ufunc(diff, out=diff)
        total = diff if total is None else np.add(total, diff, out=total)
    return total
