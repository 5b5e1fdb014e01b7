"""Common entry point and result type for the four clustering algorithms."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from segmill.functions.geometry import weighted_mean
from segmill.operators.clustering.agglomerative import build_hierarchy
from segmill.operators.clustering.dbscan import dbscan
from segmill.operators.clustering.kmeans import KMeansFit, fit_kmeans
from segmill.operators.clustering.mixture import fit_mixture
from segmill.operators.clustering.points import (
    PointLabels,
    PointSet,
    aggregate_by_features,
    lookup_points,
)
from segmill.operators.clustering.settings import (
    COSINE,
    SETTINGS_BY_ALGORITHM,
    Settings,
)
from segmill.operators.clustering.single_linkage import single_linkage
from segmill.operators.relational.joins import lookup_join
from segmill.operators.relational.running import with_running_totals
from segmill.runtime import create_small_df, materialize
from segmill.schema import NOISE, SEGMENT

# Unit vectors are rounded to this many decimals so that parallel vectors deduplicate to one point.
_DIRECTION_DECIMALS = 13

Labeler = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Clustering:
    """The result of fitting a clustering algorithm.

    ``label`` adds a ``segment`` column to rows from the training data. ``points`` has each distinct
    (``segment``, ``features``) pair with its ``weight``. ``centers`` has ``segment`` and ``center``, excluding
    noise: component means for a Gaussian mixture, otherwise cluster centroids. Metrics that do not apply to the
    algorithm are None.
    """

    settings: Settings
    n_clusters: int
    label: Labeler
    points: DataFrame
    centers: DataFrame
    noise_points: int = 0
    inertia: float | None = None
    bic: float | None = None
    aic: float | None = None
    converged: bool = True

    @classmethod
    def of_kmeans(
        cls, points: PointSet, settings: Settings, fit: KMeansFit
    ) -> "Clustering":
        """Wrap an existing k-means fit, such as one from a parameter sweep."""
        return _clustering_from_labeler(
            points,
            settings,
            fit.label,
            fit.centers,
            inertia=fit.inertia,
            converged=fit.converged,
        )


def cluster(points: PointSet, settings: Settings = Settings()) -> Clustering:
    """Validate the settings and fit the configured algorithm.

    If there are fewer distinct points than segments, duplicate points are split by id. Under the cosine
    metric, zero vectors have no direction and are labeled as noise.
    """
    settings.check(points.total)
    if "metric" in SETTINGS_BY_ALGORITHM[settings.family] and settings.metric == COSINE:
        return _fit_normalized(points, settings)
    return _dispatch_fit(points, settings)


def _dispatch_fit(points: PointSet, settings: Settings) -> Clustering:
    if settings.family != "dbscan" and points.distinct < settings.n_clusters:
        return _split_duplicate_points(points, settings)
    return _ALGORITHMS[settings.family](points, settings)


def _fit_kmeans_clustering(points: PointSet, settings: Settings) -> Clustering:
    return Clustering.of_kmeans(points, settings, fit_kmeans(points, settings))


def _fit_mixture_clustering(points: PointSet, settings: Settings) -> Clustering:
    fit = fit_mixture(points, settings)
    return _clustering_from_labeler(
        points,
        settings,
        fit.label,
        fit.means,
        bic=fit.bic,
        aic=fit.aic,
        converged=fit.converged,
    )


def _fit_agglomerative_clustering(points: PointSet, settings: Settings) -> Clustering:
    if settings.linkage == "single":
        return _clustering_from_labels(settings, single_linkage(points, settings))
    hierarchy = build_hierarchy(points, settings)
    k = settings.n_clusters
    segments = hierarchy.cut(k)
    return _clustering_from_labeler(
        points,
        settings,
        lambda df: hierarchy.attach(df, segment=segments),
        hierarchy.centers(k),
    )


def _fit_dbscan_clustering(points: PointSet, settings: Settings) -> Clustering:
    return _clustering_from_labels(settings, dbscan(points, settings))


def _fit_normalized(points: PointSet, settings: Settings) -> Clustering:
    """Fit on L2-normalized points. Centers are computed from the original, unnormalized features."""
    norm_sql = "sqrt(aggregate(features, 0D, (total, value) -> total + value * value))"
    unit_vector = expr(
        f"transform(features, value -> bround(try_divide(value, _length), {_DIRECTION_DECIMALS}))"
    )

    def normalize(df):
        nonzero_df = df.selectExpr("*", f"{norm_sql} AS _length").filter("_length > 0")
        return nonzero_df.withColumns(
            {"_original": col("features"), "features": unit_vector}
        )

    def assign_labels(df):
        assigned = (
            fit.label(normalize(df))
            .withColumn("features", col("_original"))
            .drop("_original", "_length")
        )
        noise = df.filter(f"{norm_sql} = 0").withColumn(SEGMENT, lit(NOISE))
        return assigned.unionByName(noise, allowMissingColumns=True)

    normalized_points = PointSet.of(
        normalize(points.rows), points.rows.columns[0], points.dims
    )
    settings.check(normalized_points.total)
    fit = _dispatch_fit(normalized_points, settings)
    labeled = _to_weighted_points(assign_labels(points.rows), points.dims)
    by_segment = labeled.filter(col(SEGMENT) != NOISE).groupBy(SEGMENT)
    centers = by_segment.agg(
        weighted_mean("features", "weight", points.dims).alias("center")
    )
    noise_points = fit.noise_points + points.total - normalized_points.total
    return replace(
        fit,
        label=assign_labels,
        points=labeled,
        centers=centers,
        noise_points=noise_points,
    )


def _split_duplicate_points(points: PointSet, settings: Settings) -> Clustering:
    """Create one segment per distinct point, then add singleton segments for the duplicates with the lowest ids.

    Segments are numbered in order of their smallest id, which is also their ``start_group``.
    """
    id_column = points.rows.columns[0]
    candidates = points.rows.selectExpr(
        f"bigint({id_column}) AS first_id", "features", "true AS _alone"
    )
    duplicates = candidates.join(points.df, "first_id", "left_anti").distinct()
    singletons = duplicates.orderBy("first_id").limit(
        settings.n_clusters - points.distinct
    )
    seeds = points.df.selectExpr("first_id", "features", "false AS _alone").unionByName(
        singletons
    )
    numbering_input = materialize(seeds.selectExpr("*", "0 AS fit", "1 AS one"))
    numbered = with_running_totals(numbering_input, ["fit"], ["first_id"], ["one"])
    label_expr = (
        f"struct(int(one_before) AS {SEGMENT}, first_id AS start_group) AS _label"
    )
    segments = materialize(numbered.selectExpr(*seeds.columns, label_expr))
    labels_by_features = segments.derive(
        segments.df.filter("NOT _alone").selectExpr("features", "_label")
    )
    labels_by_id = segments.derive(
        segments.df.selectExpr(f"first_id AS {id_column}", "_label AS _own")
    )

    def assign_labels(df):
        joined = lookup_join(
            lookup_points(df, labels_by_features, [], points.dims),
            labels_by_id,
            [id_column],
            "left",
        )
        return joined.withColumn("_label", coalesce("_own", "_label")).select(
            *df.columns, "_label.*"
        )

    centers = segments.df.selectExpr(f"_label.{SEGMENT}", "features AS center")
    inertia = 0.0 if settings.family == "kmeans" else None
    labeled = _to_weighted_points(assign_labels(points.rows), points.dims)
    return Clustering(
        settings, segments.rows, assign_labels, labeled, centers, inertia=inertia
    )


def _clustering_from_labeler(
    points: PointSet,
    settings: Settings,
    labeler: Labeler,
    centers: np.ndarray,
    **metrics,
) -> Clustering:
    """Build the result for a model whose labels depend only on the features."""
    labeled = labeler(points.table.compact).select(SEGMENT, "features", "weight")
    centers_df = create_small_df(
        labeled.sparkSession,
        enumerate(centers.tolist()),
        "segment int, center array<double>",
    )
    return Clustering(settings, len(centers), labeler, labeled, centers_df, **metrics)


def _clustering_from_labels(settings: Settings, labels: PointLabels) -> Clustering:
    labeled = labels.table.compact.select(SEGMENT, "features", "weight")
    return Clustering(
        settings,
        labels.n_clusters,
        labels.label,
        labeled,
        labels.centers,
        labels.noise_points,
    )


def _to_weighted_points(labeled: DataFrame, dims: int) -> DataFrame:
    return aggregate_by_features(labeled, [SEGMENT], dims, count("*").alias("weight"))


_ALGORITHMS = {
    "kmeans": _fit_kmeans_clustering,
    "agglomerative": _fit_agglomerative_clustering,
    "dbscan": _fit_dbscan_clustering,
    "gmm": _fit_mixture_clustering,
}
