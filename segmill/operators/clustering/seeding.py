"""K-means initialization using restarts and local search on a bounded summary of the points."""

import numpy as np

from segmill.functions.arrays import reading_order, squared_distances

MAX_ITERATIONS = 300

# Solutions whose inertia differs by less than this relative tolerance are treated as equal.
INERTIA_TOLERANCE = 1e-4

# Stop the local search after this many consecutive rounds without improvement.
_PATIENCE = 2


def find_ranked_starts(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, random_state: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return converged centers of shape (solutions, k, dims) and their inertia, best first.

    The first round runs ``restarts`` k-means++ initializations. Each later round tries the same number of
    variants of the best solution so far, each with one center resampled (Lattanzi and Sohler, 2019).
    """
    rng = np.random.default_rng(random_state)
    initial_centers = np.empty((restarts, 0, points.shape[1]))
    for _ in range(k):
        initial_centers = _add_sampled_center(points, weights, initial_centers, rng)
    centers, inertia = run_lloyd(points, weights, initial_centers)
    stalled_rounds = 0
    while stalled_rounds < _PATIENCE:
        best = _argsort_by_inertia(inertia)[0]
        drop_indices = np.resize(rng.permutation(k), restarts)
        variants = np.stack(
            [np.delete(centers[best], index, axis=0) for index in drop_indices]
        )
        new_centers, new_inertia = run_lloyd(
            points, weights, _add_sampled_center(points, weights, variants, rng)
        )
        stalled_rounds = (
            0
            if new_inertia.min() < inertia[best] * (1 - 10 * INERTIA_TOLERANCE)
            else stalled_rounds + 1
        )
        centers, inertia = np.concatenate([centers, new_centers]), np.concatenate(
            [inertia, new_inertia]
        )
    order = _argsort_by_inertia(inertia)
    return centers[order], inertia[order]


def different_starts(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, random_state: int
) -> np.ndarray:
    """Return the best ``restarts`` solutions from ``find_ranked_starts``, deduplicated by inertia."""
    solutions, inertia = find_ranked_starts(points, weights, k, restarts, random_state)
    is_distinct = np.append(True, inertia[1:] > inertia[:-1] * (1 + INERTIA_TOLERANCE))
    return np.stack(
        [sort_centers(centers) for centers in solutions[is_distinct][:restarts]]
    )


def sort_centers(centers: np.ndarray) -> np.ndarray:
    """Sort centers by their coordinates so that equal solutions get the same segment ids."""
    return centers[reading_order(centers)]


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, initial_centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on a batch of initializations until the inertia of each stops decreasing."""
    centers = initial_centers.copy()
    inertia = np.full(len(centers), np.inf)
    active = np.arange(len(centers))
    cluster_ids = np.arange(centers.shape[1])[:, None]
    weighted_points = np.column_stack([weights, points * weights[:, None]])
    for _ in range(MAX_ITERATIONS):
        active_centers = centers[active]
        previous_inertia = inertia[active]
        sq_distances = squared_distances(active_centers, points)
        inertia[active] = sq_distances.min(axis=1) @ weights
        sums = (sq_distances.argmin(axis=1)[:, None] == cluster_ids) @ weighted_points
        cluster_weights = sums[..., :1]
        centers[active] = np.divide(
            sums[..., 1:],
            cluster_weights,
            out=active_centers,
            where=cluster_weights > 0,
        )
        active = active[
            inertia[active] < previous_inertia * (1 - INERTIA_TOLERANCE / 10)
        ]
        if not len(active):
            break
    return centers, inertia


def _add_sampled_center(
    points: np.ndarray,
    weights: np.ndarray,
    centers: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Append a center to each solution, sampled in proportion to weighted squared distance from its nearest center."""
    n_solutions, n_centers, _ = centers.shape
    min_sq_distances = (
        squared_distances(centers, points).min(axis=1)
        if n_centers
        else np.ones((n_solutions, 1))
    )
    cumulative = (min_sq_distances * weights).cumsum(axis=1)
    sampled_indices = (
        cumulative[:, :-1] <= rng.random((n_solutions, 1)) * cumulative[:, -1:]
    ).sum(axis=1)
    return np.concatenate([centers, points[sampled_indices, None]], axis=1)


def _argsort_by_inertia(inertia: np.ndarray) -> np.ndarray:
    """Return indices by ascending inertia, compared as float32 so that rounding error does not break ties."""
    return np.argsort(inertia.astype(np.float32), kind="stable")
