"""Synthetic point clouds that stress grid indexing, distance bounds and tie-breaking."""

import numpy as np
import pyarrow as pa

from segmill.functions.arrays import matrix_to_vectors


def make_blobs(n: int, dims: int = 2, centers: int = 4, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 1.2, (centers, dims))
    return centroids[rng.integers(centers, size=n)] + rng.normal(0, 0.3, (n, dims))


def crowded(n: int, seed: int = 1) -> np.ndarray:
    """Generate blobs, distant outliers and a dense cluster of distinct points; a third of all rows are identical."""
    rng = np.random.default_rng(seed)
    dense_cluster = rng.normal((2.0, 2.0), 1e-4, (n // 6, 2))
    parts = [
        make_blobs(n // 2 - 4, seed=seed),
        rng.normal(0, 30, (4, 2)),
        dense_cluster,
        np.full((n // 3, 2), 0.25),
    ]
    return rng.permutation(np.vstack(parts))


def rings(n: int, radii=(0.05, 0.55, 1.0501), seed: int = 2) -> np.ndarray:
    """Generate points on concentric circles, with many nearly tied distances between circles."""
    rng = np.random.default_rng(seed)
    angles = rng.uniform(0, 2 * np.pi, n)
    radius = rng.choice(radii, n)
    return np.column_stack([np.cos(angles), np.sin(angles)]) * radius[:, None] + 0.17


def uniform(n: int, seed: int = 3) -> np.ndarray:
    return np.random.default_rng(seed).uniform(-2, 2, (n, 2))


def points_to_df(spark, points: np.ndarray, **columns):
    """Convert points to a DataFrame of feature vectors with sequential customer IDs."""
    table = pa.table(
        {
            "customer_id": np.arange(len(points)),
            "features": matrix_to_vectors(points),
            **columns,
        }
    )
    return spark.createDataFrame(table)
