"""Brute-force, in-memory reference implementations of the clustering algorithms and metrics."""

from collections import Counter
from math import comb

import numpy as np

from tests.comparing import query_duckdb


def standardize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return standardized points, means and scales after median imputation; all-NaN columns become 0."""
    medians = [
        np.median(observed) if len(observed := column[~np.isnan(column)]) else 0
        for column in values.T
    ]
    imputed = np.where(np.isnan(values), medians, values)
    means = imputed.mean(axis=0)
    scales = np.where(np.ptp(imputed, axis=0) > 0, imputed.std(axis=0), 1)
    return (imputed - means) / scales, means, scales


def load_customers(data_dir: str) -> list[dict]:
    return query_duckdb(
        data_dir, "SELECT DISTINCT * EXCLUDE (notes) FROM shoppers ORDER BY customer_id"
    )


def matrix(rows: list[dict], *names: str) -> np.ndarray:
    return np.array([[row[name] for name in names] for row in rows], dtype=float)


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def standardize_income_and_spending(
    customers: list[dict],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return standardize(matrix(customers, "annual_income", "spending_score"))


def load_points(data_dir: str) -> np.ndarray:
    return standardize_income_and_spending(load_customers(data_dir))[0]


def load_finite_embeddings(data_dir: str) -> list[dict]:
    rows = query_duckdb(
        data_dir, "SELECT * FROM embeddings WHERE len(embedding) = 64 ORDER BY vec_id"
    )
    return [
        row
        for row in rows
        if np.isfinite(np.array(row["embedding"], dtype=float)).all()
    ]


def pairwise_distances(
    left: np.ndarray, right: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    if metric == "cosine":
        return 1 - left @ right.T / np.outer(
            np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
        )
    norm_order = 1 if metric == "manhattan" else 2
    return np.stack(
        [np.linalg.norm(left - point, norm_order, axis=1) for point in right], axis=1
    )


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_ss(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def lloyd(
    points: np.ndarray, centers: np.ndarray, tolerance: float = 1e-10
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centers).argmin(axis=1)
        new_centers = centers.copy()
        new_centers[np.unique(labels)] = compute_centroids(points, labels)
        center_shift = np.square(new_centers - centers).sum()
        centers = new_centers
        if center_shift <= tolerance:
            return centers, iteration
    return centers, 300


def inertia(points: np.ndarray, centers: np.ndarray) -> float:
    return np.square(pairwise_distances(points, centers).min(axis=1)).sum()


def fit_best_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run k-means from ten k-means++ initializations and return the centers with the lowest inertia."""
    rng = np.random.default_rng(2024)
    fits = []
    for _ in range(10):
        centers = rng.choice(points, 1)
        while len(centers) < k:
            sq_distances = np.square(pairwise_distances(points, centers).min(axis=1))
            centers = np.vstack(
                [centers, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        fits.append(lloyd(points, centers)[0])
    return min(fits, key=lambda centers: inertia(points, centers))


def best_inertia(points: np.ndarray, k: int) -> float:
    return inertia(points, fit_best_kmeans(points, k))


def log_joint(points, weights, means, covariances) -> np.ndarray:
    columns = []
    for weight, mean, covariance in zip(weights, means, covariances, strict=True):
        sq_mahalanobis = (
            (points - mean) @ np.linalg.inv(covariance) * (points - mean)
        ).sum(axis=1)
        columns.append(
            np.log(weight)
            - (sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    return np.column_stack(columns)


def log_density(points, *mixture) -> np.ndarray:
    return np.logaddexp.reduce(log_joint(points, *mixture), axis=1)


def compute_responsibilities(points, *mixture) -> np.ndarray:
    return np.exp(log_joint(points, *mixture) - log_density(points, *mixture)[:, None])


def estimate_mixture_params(
    points: np.ndarray, responsibilities: np.ndarray, covariance_type: str
) -> tuple:
    weights = responsibilities.mean(axis=0)
    identity = np.eye(points.shape[1])
    means = [np.average(points, axis=0, weights=resp) for resp in responsibilities.T]
    full_covs = [
        np.cov(points.T, aweights=resp, bias=True) for resp in responsibilities.T
    ]
    covariances = {
        "full": full_covs,
        "tied": [np.average(full_covs, axis=0, weights=weights)] * len(full_covs),
        "diag": [cov * identity for cov in full_covs],
        "spherical": [np.diag(cov).mean() * identity for cov in full_covs],
    }[covariance_type]
    return weights, means, np.array(covariances) + 1e-6 * identity


def dbscan(
    points, eps, min_samples, metric="euclidean"
) -> tuple[list[int], list[bool]]:
    is_neighbor = pairwise_distances(points, points, metric) <= eps
    is_core = is_neighbor.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for core_idx in np.flatnonzero(is_core):
        if labels[core_idx] == -1:
            label = labels.max() + 1
            frontier = is_neighbor[core_idx] & (labels == -1)
            while frontier.any():
                labels[frontier] = label
                frontier = is_neighbor[frontier & is_core].any(axis=0) & (labels == -1)
    return labels.tolist(), is_core.tolist()


def agglomerate(
    points, k, linkage, metric="euclidean", initial_labels=None
) -> np.ndarray:
    distances = pairwise_distances(points, points, metric)

    def merge_cost(a, b):
        if linkage == "ward":
            sq_distance = np.square(
                points[a].mean(axis=0) - points[b].mean(axis=0)
            ).sum()
            return sq_distance * len(a) * len(b) / (len(a) + len(b))
        return {"single": np.min, "complete": np.max, "average": np.mean}[linkage](
            distances[np.ix_(a, b)]
        )

    clusters = {}
    for idx, cluster_id in enumerate(
        range(len(points)) if initial_labels is None else initial_labels
    ):
        clusters.setdefault(cluster_id, []).append(idx)
    costs = {
        (a, b): merge_cost(clusters[a], clusters[b])
        for a in clusters
        for b in clusters
        if a < b
    }
    while len(clusters) > k:
        a, b = min(costs, key=costs.get)
        clusters[a] += clusters.pop(b)
        costs = {
            pair: merge_cost(*map(clusters.get, pair)) if a in pair else old_cost
            for pair, old_cost in costs.items()
            if b not in pair
        }
    labels = np.empty(len(points), dtype=int)
    for label, members in enumerate(clusters.values()):
        labels[members] = label
    return labels


def mst_edge_lengths(points: np.ndarray) -> np.ndarray:
    unvisited, lengths = np.unique(points, axis=0), []
    min_dist = np.append(0, np.full(len(unvisited) - 1, np.inf))
    while len(unvisited):
        nearest = min_dist.argmin()
        lengths.append(min_dist[nearest])
        min_dist = np.delete(
            np.minimum(
                min_dist, np.linalg.norm(unvisited - unvisited[nearest], axis=1)
            ),
            nearest,
        )
        unvisited = np.delete(unvisited, nearest, axis=0)
    return np.sort(lengths)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette coefficient of each point."""
    unique_labels, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = []
    for point, cluster in zip(points, cluster_indices, strict=True):
        distance_sums = np.bincount(
            cluster_indices, np.linalg.norm(points - point, axis=1), len(unique_labels)
        )
        a = distance_sums[cluster] / max(sizes[cluster] - 1, 1)
        b = np.delete(distance_sums / sizes, cluster).min()
        scores.append((b - a) / max(a, b) if sizes[cluster] > 1 and max(a, b) else 0)
    return np.array(scores)


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    n = len(points)
    k = len(set(labels))
    wcss = within_ss(points, labels)
    bcss = n * points.var(axis=0).sum() - wcss
    return bcss * (n - k) / (wcss * (k - 1)) if wcss > 1e-20 else 1.0


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    centers = compute_centroids(points, labels)
    cluster_idx = np.unique(labels, return_inverse=True)[1]
    scatter = np.bincount(
        cluster_idx, np.linalg.norm(points - centers[cluster_idx], axis=1)
    ) / np.bincount(cluster_idx)
    separation = pairwise_distances(centers, centers)
    return (
        ((scatter[:, None] + scatter) / np.where(separation > 0, separation, np.inf))
        .max(axis=1)
        .mean()
    )


def adjusted_rand_index(labels_a, labels_b) -> float:
    def count_pairs(labels):
        return sum(comb(count, 2) for count in Counter(labels).values())

    a = count_pairs(labels_a)
    b = count_pairs(labels_b)
    shared = count_pairs(zip(labels_a, labels_b, strict=True))
    expected = a * b / comb(len(labels_a), 2)
    return (shared - expected) / ((a + b) / 2 - expected)
