"""Gaussian mixtures with full, tied, diagonal or spherical covariances.

Expectation-maximization (EM) is initialized from k-means clusters and warm-started on a bounded summary,
which avoids most passes over the full dataset. Each pass returns only the weighted moments of each
component, for all mixtures that have not yet converged.
"""

import math
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from segmill.errors import ConvergenceWarning
from segmill.functions.arrays import (
    vectors_to_matrix,
    matrix_to_vectors,
    squared_distances,
)
from segmill.operators.clustering.kmeans import fit_kmeans_models
from segmill.operators.clustering.points import PointSet, PointSummary
from segmill.operators.clustering.settings import Settings
from segmill.runtime import create_small_df

# Regularization added to every variance, so a component that collapses to one point has a finite density.
VARIANCE_FLOOR = 1e-6

# A mixture has converged when an iteration improves the mean log likelihood by less than this.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters and, once fitted, the log likelihood over ``n_points`` points."""

    covariance_type: str
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf
    n_points: int = 0
    converged: bool = True

    @property
    def n_parameters(self) -> int:
        """The number of free parameters in the weights, means and covariances."""
        k, dims = self.means.shape
        params_per_matrix = dims * (dims + 1) // 2
        covariance_params = {
            "full": k * params_per_matrix,
            "tied": params_per_matrix,
            "diag": k * dims,
            "spherical": k,
        }
        return k - 1 + k * dims + covariance_params[self.covariance_type]

    @property
    def bic(self) -> float:
        """The Bayesian information criterion; lower is better."""
        return self.n_parameters * math.log(self.n_points) - 2 * self.log_likelihood

    @property
    def aic(self) -> float:
        """The Akaike information criterion; lower is better."""
        return 2 * self.n_parameters - 2 * self.log_likelihood

    def posterior(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (k, n) membership probabilities and the log density of each point."""
        cholesky_factors = np.linalg.cholesky(self.covariances)
        whitened = np.linalg.inv(cholesky_factors) @ (points.T - self.means[..., None])
        log_scales = np.log(
            np.diagonal(cholesky_factors, axis1=1, axis2=2) * math.sqrt(2 * math.pi)
        )
        log_coefficients = np.log(self.weights) - log_scales.sum(axis=1)
        log_joint = log_coefficients[:, None] - np.square(whitened).sum(axis=1) / 2
        max_log_joint = log_joint.max(axis=0)
        joint = np.exp(log_joint - max_log_joint)
        density = joint.sum(axis=0)
        return joint / density, max_log_joint + np.log(density)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``probabilities``, most likely ``segment`` and ``log_density``."""
        field_names = ["segment", "probabilities", "log_density"]

        @arrow_udf("segment int, probabilities array<double>, log_density double")
        def predict_membership(vectors: pa.Array) -> pa.Array:
            probabilities, log_density = self.posterior(vectors_to_matrix(vectors))
            labels = probabilities.argmax(axis=0).astype(np.int32)
            return pa.StructArray.from_arrays(
                [labels, matrix_to_vectors(probabilities.T), log_density], field_names
            )

        scored = rows.withColumn("_membership", predict_membership("features"))
        return scored.select("*", "_membership.*").drop("_membership")


def fit_mixture(points: PointSet, settings: Settings = Settings("gmm")) -> Mixture:
    """Fit the mixture with the highest likelihood over ``settings.n_init`` initializations (default 1)."""
    return fit_mixtures(points, [settings])[0]


def fit_mixtures(points: PointSet, model_settings: Sequence[Settings]) -> list[Mixture]:
    """Fit several independent mixtures, sharing the passes over the points."""
    for settings in model_settings:
        settings.check(points.total)
    runs = [
        (
            settings,
            Settings(
                n_clusters=settings.n_clusters, random_state=settings.random_state + i
            ),
        )
        for settings in model_settings
        for i in range(settings.n_init or 1)
    ]
    kmeans_settings = list(dict.fromkeys(init_settings for _, init_settings in runs))
    kmeans_fits = fit_kmeans_models(points, kmeans_settings)
    moments = dict(
        zip(
            kmeans_settings,
            _compute_moments(
                points, [_hard_assignment_step(fit.centers) for fit in kmeans_fits]
            ),
            strict=True,
        )
    )
    starts = [
        _m_step(settings.covariance_type, moments[init_settings])
        for settings, init_settings in runs
    ]
    warm_starts = _run_em(points.summary, [[start] for start in starts])
    fitted = iter(_run_em(points, list(zip(starts, warm_starts, strict=True))))
    mixtures = [
        max(
            (next(fitted) for _ in range(settings.n_init or 1)),
            key=lambda m: m.log_likelihood,
        )
        for settings in model_settings
    ]
    for settings, mixture in zip(model_settings, mixtures, strict=True):
        if not mixture.converged:
            warnings.warn(
                f"{settings.label} has not converged.", ConvergenceWarning, stacklevel=2
            )
    return mixtures


def mixtures_to_df(spark: SparkSession, mixtures: Sequence[Mixture]) -> DataFrame:
    """Return one row per mixture, storing each covariance matrix as its upper triangle in row-major order.

    ``is_best`` marks the first mixture with the lowest BIC.
    """
    best = min(mixtures, key=lambda mixture: mixture.bic)
    row_indices, column_indices = np.triu_indices(best.means.shape[1])
    records = [
        (
            len(mixture.weights),
            mixture.covariance_type,
            mixture.weights.tolist(),
            mixture.means.tolist(),
            mixture.covariances[:, row_indices, column_indices].tolist(),
            mixture.log_likelihood,
            mixture.n_parameters,
            mixture.bic,
            mixture.aic,
            mixture is best,
        )
        for mixture in mixtures
    ]
    schema = (
        "k int, covariance_type string, weights array<double>, means array<array<double>>, "
        "covariances array<array<double>>, log_likelihood double, n_parameters int, "
        "bic double, aic double, is_best boolean"
    )
    return create_small_df(spark, records, schema)


@dataclass(frozen=True)
class _EStep:
    """An expectation step: the posterior function and the origins about which moments are computed."""

    origins: np.ndarray
    posterior: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Moments:
    """Sufficient statistics per component: the weighted sum of v v' with v = (1, point - origin)."""

    origins: np.ndarray
    products: np.ndarray
    log_likelihood: float


def _hard_assignment_step(centers: np.ndarray) -> _EStep:
    def posterior(points):
        labels = squared_distances(centers, points).argmin(axis=0)
        return labels == np.arange(len(centers))[:, None], np.zeros(len(points))

    return _EStep(centers, posterior)


def _compute_moments(
    points: PointSet | PointSummary, steps: Sequence[_EStep]
) -> list[_Moments]:
    def aggregate_batch(batch, weights):
        batch_stats = []
        for step in steps:
            responsibilities, log_density = step.posterior(batch)
            augmented = np.insert(batch.T - step.origins[..., None], 0, 1, axis=1)
            products = (
                augmented * (responsibilities * weights)[:, None]
            ) @ augmented.transpose(0, 2, 1)
            batch_stats.append(np.append(products, log_density @ weights))
        return np.concatenate(batch_stats)

    matrix_size = steps[0].origins.shape[1] + 1
    end_offsets = np.cumsum([len(step.origins) * matrix_size**2 + 1 for step in steps])
    return [
        _Moments(
            step.origins,
            stats[:-1].reshape(-1, matrix_size, matrix_size),
            float(stats[-1]),
        )
        for step, stats in zip(
            steps,
            np.split(points.sum_over(aggregate_batch), end_offsets[:-1]),
            strict=True,
        )
    ]


def _m_step(covariance_type: str, moments: _Moments) -> Mixture:
    effective_counts = moments.products[:, 0, 0] + np.finfo(float).eps
    normalized_moments = moments.products / effective_counts[:, None, None]
    shifts = normalized_moments[:, 0, 1:]
    covariances = (
        normalized_moments[:, 1:, 1:] - shifts[:, :, None] * shifts[:, None, :]
    )
    weights = effective_counts / effective_counts.sum()
    identity = np.eye(shifts.shape[1])
    if covariance_type == "tied":
        covariances = np.broadcast_to(
            np.tensordot(weights, covariances, 1), covariances.shape
        )
    elif covariance_type == "diag":
        covariances = covariances * identity
    elif covariance_type == "spherical":
        covariances = np.einsum("kii,ab->kab", covariances, identity) / len(identity)
    return Mixture(
        covariance_type,
        weights,
        moments.origins + shifts,
        covariances + VARIANCE_FLOOR * identity,
    )


def _run_em(
    points: PointSet | PointSummary, starts: Sequence[Sequence[Mixture]]
) -> list[Mixture]:
    """Run EM from the highest-likelihood mixture in each list of starts until the gain is below tolerance."""
    best_mixtures = [
        replace(candidates[0], log_likelihood=-math.inf) for candidates in starts
    ]
    active_runs = dict(enumerate(starts))
    for _ in range(MAX_ITERATIONS):
        steps = [
            _EStep(candidate.means, candidate.posterior)
            for candidates in active_runs.values()
            for candidate in candidates
        ]
        moments_iter = iter(_compute_moments(points, steps))
        improving_runs = {}
        for index, candidates in active_runs.items():
            results = [(candidate, next(moments_iter)) for candidate in candidates]
            candidate, moments = max(
                results, key=lambda result: result[1].log_likelihood
            )
            n_points = round(moments.products[:, 0, 0].sum())
            if (
                moments.log_likelihood - best_mixtures[index].log_likelihood
                >= TOLERANCE * n_points
            ):
                best_mixtures[index] = replace(
                    candidate, log_likelihood=moments.log_likelihood, n_points=n_points
                )
                improving_runs[index] = [_m_step(candidate.covariance_type, moments)]
        active_runs = improving_runs
        if not active_runs:
            break
    return [
        replace(mixture, converged=index not in active_runs)
        for index, mixture in enumerate(best_mixtures)
    ]
