"""Distributed k-means that fits multiple models in shared passes over the data.

Restarts dominate the cost of k-means, so they first run to convergence on a bounded sample, one task per
model. They then continue on the full dataset, where the one with the lowest inertia is selected. Each pass
updates all restarts of all models and returns only per-center sums, so restarts and parameter sweeps need
no more scans than a single fit.
"""

import logging
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, sqrt

from segmill.errors import ConvergenceWarning
from segmill.functions.arrays import squared_distances
from segmill.functions.geometry import nearest_center
from segmill.operators.clustering.points import PointSet
from segmill.operators.clustering.seeding import MAX_ITERATIONS, different_starts
from segmill.operators.clustering.settings import Settings
from segmill.runtime import compute_in_tasks
from segmill.schema import SEGMENT

log = logging.getLogger(__name__)

RESTARTS = 10

# A fit has converged when no center's squared shift exceeds TOLERANCE times the mean feature
# variance, and the shifts would reduce the inertia by a fraction of at most SAVING_TOLERANCE.
TOLERANCE = 1e-4
SAVING_TOLERANCE = 1e-3

# A fit that needs more than _PLAIN_PASSES passes is converging slowly on a plateau. Later updates
# add _MOMENTUM times the previous shift, which avoids most of the remaining passes.
_PLAIN_PASSES = 3
_MOMENTUM = 0.8

# Prune a restart if it would still trail the best one after this many passes at its current rate of improvement.
_PASSES_TO_CATCH_UP = 20


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centers with the exact point count, coordinate sums and inertia of each cluster."""

    centers: np.ndarray
    members: np.ndarray
    sums: np.ndarray
    inertias: np.ndarray

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all points to their nearest center."""
        return float(self.inertias.sum())

    @property
    def means(self) -> np.ndarray:
        """The cluster means, used as the next centers; an empty cluster keeps its current center."""
        counts = self.members[:, None]
        return np.divide(self.sums, counts, out=self.centers.copy(), where=counts > 0)

    @property
    def movement(self) -> float:
        """The sum of squared shifts from the centers to the cluster means."""
        return float(np.square(self.means - self.centers).sum())

    @property
    def saving(self) -> float:
        """A lower bound on the inertia reduction from moving the centers to the cluster means."""
        return float(self.members @ np.square(self.means - self.centers).sum(axis=1))

    @property
    def converged(self) -> bool:
        """Whether all clusters are non-empty and the center shifts are within tolerance."""
        n_points = self.members.sum()
        between_ss = self.members @ np.square(
            self.means - self.sums.sum(axis=0) / n_points
        ).sum(axis=1)
        variance = (self.inertia + between_ss) / (n_points * self.centers.shape[1])
        squared_shifts = np.square(self.means - self.centers).sum(axis=1)
        within_tolerance = (
            squared_shifts.max() <= TOLERANCE * variance
            and self.saving <= SAVING_TOLERANCE * self.inertia
        )
        is_fixed_point = np.allclose(self.means, self.centers, rtol=1e-12, atol=0)
        return bool(self.members.all() and (within_tolerance or is_fixed_point))

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``segment`` and its ``distance`` to that segment's center."""
        return assign_clusters(rows, self.centers)


def assign_clusters(rows: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the ``segment`` of the center nearest to ``features``, and the ``distance`` to it."""
    assigned = rows.withColumn("_nearest", nearest_center("features", centers))
    output_columns = {
        SEGMENT: col("_nearest.segment"),
        "distance": sqrt("_nearest.squared"),
    }
    return assigned.withColumns(output_columns).drop("_nearest")


def fit_kmeans(points: PointSet, settings: Settings = Settings()) -> KMeansFit:
    """Fit k-means and return the best of ``settings.n_init`` restarts."""
    (fit,) = fit_kmeans_models(points, [settings])
    log.info(
        "%s has inertia %g at the centers %s.",
        settings.label,
        fit.inertia,
        fit.centers.tolist(),
    )
    return fit


def fit_kmeans_models(
    points: PointSet, model_settings: Sequence[Settings]
) -> list[KMeansFit]:
    """Fit several independent k-means models, sharing the passes over the points."""
    for settings in model_settings:
        settings.check(points.total)
        points.require_distinct(settings.n_clusters)
    summary = points.summary

    def initialize_centers(settings):
        return different_starts(
            *summary,
            settings.n_clusters,
            settings.n_init or RESTARTS,
            settings.random_state,
        )

    flat_starts = compute_in_tasks(
        points.df.sparkSession, initialize_centers, model_settings
    )
    starts = [
        flat.reshape(-1, settings.n_clusters, points.dims)
        for flat, settings in zip(flat_starts, model_settings, strict=True)
    ]
    fits = _fit_until_converged(points, starts)
    for settings, fit in zip(model_settings, fits, strict=True):
        if not fit.converged:
            warnings.warn(
                f"{settings.label} has not converged.", ConvergenceWarning, stacklevel=2
            )
    return fits


def refine_centers(
    points: PointSet, centers: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> tuple[KMeansFit, int]:
    """Run standard Lloyd's iterations from the given centers, preserving their order.

    Stops after the first iteration whose squared center shifts sum to at most ``TOLERANCE``.
    Returns the fit at the final centers and the number of iterations run.
    """
    (fit,) = evaluate_centers(points, [centers])
    iterations, center_shift = 0, np.inf
    while iterations < max_iterations and center_shift > TOLERANCE:
        iterations = iterations + 1
        center_shift = fit.movement
        (fit,) = evaluate_centers(points, [fit.means])
    return fit, iterations


def evaluate_centers(
    points: PointSet, center_sets: Sequence[np.ndarray]
) -> list[KMeansFit]:
    """Compute cluster statistics for each set of centers in a single pass over the points."""

    def aggregate_batch(batch, weights):
        weighted = np.column_stack([weights, batch * weights[:, None]])
        batch_stats = []
        for centers in center_sets:
            sq_distances = squared_distances(centers, batch)
            one_hot = (
                sq_distances.argmin(axis=0) == np.arange(len(centers))[:, None]
            ).astype(float)
            batch_stats.append(
                np.column_stack(
                    [one_hot @ weighted, one_hot @ (sq_distances.min(axis=0) * weights)]
                )
            )
        return np.concatenate(batch_stats).ravel()

    dims = center_sets[0].shape[1]
    sums = (
        points.sum_over(aggregate_batch)
        if points.total
        else aggregate_batch(np.empty((0, dims)), np.empty(0))
    )
    cluster_stats = sums.reshape(-1, dims + 2)
    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    return [
        KMeansFit(
            centers, stats[:, 0].round().astype(np.int64), stats[:, 1:-1], stats[:, -1]
        )
        for centers, stats in zip(
            center_sets, np.split(cluster_stats, end_offsets[:-1]), strict=True
        )
    ]


def _fit_until_converged(
    points: PointSet, starts: Sequence[np.ndarray]
) -> list[KMeansFit]:
    """Iterate from each model's sets of initial centers and return the best fit per model."""
    initial_fits = iter(
        evaluate_centers(
            points, [centers for model_starts in starts for centers in model_starts]
        )
    )
    model_histories = [
        [[next(initial_fits)] for _ in model_starts] for model_starts in starts
    ]
    for _ in range(MAX_ITERATIONS):
        model_histories = list(map(_prune_starts, model_histories))
        unconverged = [
            history
            for histories in model_histories
            for history in histories
            if not history[-1].converged
        ]
        if not unconverged:
            break
        updated_fits = evaluate_centers(
            points, [_next_centers(points, history) for history in unconverged]
        )
        for history, fit in zip(unconverged, updated_fits, strict=True):
            history.append(fit)
    return [
        min(
            (history[-1] for history in histories),
            key=lambda fit: np.float32(fit.inertia),
        )
        for histories in model_histories
    ]


def _prune_starts(histories: list[list[KMeansFit]]) -> list[list[KMeansFit]]:
    """Drop a model's restarts that are unlikely to become the best. Those with an empty cluster are always kept."""
    best_inertia = min(history[-1].inertia for history in histories)

    def should_keep(fit):
        return (
            fit.inertia - _PASSES_TO_CATCH_UP * fit.saving <= best_inertia * (1 + 1e-9)
            or not fit.members.all()
        )

    return [history for history in histories if should_keep(history[-1])]


def _next_centers(points: PointSet, history: Sequence[KMeansFit]) -> np.ndarray:
    """Return the cluster means, reseeding an empty cluster at the farthest point or adding momentum if needed."""
    fit = history[-1]
    centers = fit.means
    if not fit.members.all():
        assigned = assign_clusters(points.df, centers[fit.members > 0])
        centers[fit.members.argmin()] = (
            assigned.orderBy(desc("distance"), "features").first().features
        )
    elif (
        len(history) > _PLAIN_PASSES
        and history[-2].members.all()
        and fit.inertia < history[-2].inertia
    ):
        centers += _MOMENTUM * (centers - history[-2].means)
    return centers
