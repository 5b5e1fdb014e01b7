"""Select the number of k-means segments and evaluate their stability across random seeds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from segmill.errors import SettingsError
from segmill.functions.arrays import (
    vectors_to_matrix,
    matrix_to_vectors,
    squared_distances,
)
from segmill.functions.grades import stability_sentence
from segmill.operators.clustering.dispatch import Clustering
from segmill.operators.clustering.kmeans import KMeansFit, fit_kmeans_models
from segmill.operators.clustering.points import PointSet
from segmill.operators.clustering.settings import Settings
from segmill.operators.metrics.agreement import adjusted_rand_index, stability
from segmill.operators.metrics.dispersion import LabeledPoints
from segmill.operators.metrics.silhouette import Accuracy, mean_silhouette_by_run
from segmill.runtime import create_small_df, materialize, ensure_min_partitions
from segmill.schema import RUN, SEGMENT


@dataclass(frozen=True)
class SweepResult:
    """Result of a sweep: ``scores`` per k, and the ``best`` clustering with its ``silhouette`` and error tolerance."""

    scores: DataFrame
    best: Clustering
    silhouette: float
    silhouette_error: float


def sweep_k(
    points: PointSet,
    k_min: int = 2,
    k_max: int = 10,
    settings: Settings = Settings(),
    accuracy: Accuracy = Accuracy(),
) -> SweepResult:
    """Fit k-means for every k in the range and select the highest silhouette, breaking ties by smallest k."""
    if not 2 <= k_min <= k_max < points.total:
        raise SettingsError(
            f"The range of k must satisfy 2 <= {k_min} <= {k_max} < {points.total} points."
        )
    spark = points.df.sparkSession
    model_settings = [replace(settings, n_clusters=k) for k in range(k_min, k_max + 1)]
    fits = fit_kmeans_models(points, model_settings)
    labels_df = _with_segments(points, fits).selectExpr(
        "*", f"posexplode(segments) AS (fit, {SEGMENT})"
    )
    members_df = labels_df.selectExpr(
        f"string(fit) AS {RUN}", SEGMENT, "features", "weight"
    )
    labeled = LabeledPoints.of_points(members_df, points.dims)
    silhouette_by_run = dict(
        mean_silhouette_by_run(accuracy.silhouettes(labeled)).collect()
    )
    silhouettes = [silhouette_by_run[str(index)] for index in range(len(fits))]
    best_index = silhouettes.index(max(silhouettes))
    rows = [
        (
            len(fit.centers),
            fit.centers.tolist(),
            fit.inertia,
            silhouettes[index],
            index == best_index,
        )
        for index, fit in enumerate(fits)
    ]
    schema = "k int, centers array<array<double>>, inertia double, silhouette double, is_optimal boolean"
    best_clustering = Clustering.of_kmeans(
        points, model_settings[best_index], fits[best_index]
    )
    return SweepResult(
        create_small_df(spark, rows, schema),
        best_clustering,
        silhouettes[best_index],
        accuracy.error,
    )


def kmeans_stability(
    points: PointSet, n_clusters: int = 5, random_states: Sequence[int] = range(10)
) -> DataFrame:
    """Return one row per seeded fit, each with the overall pairwise ARI statistics and a text summary, ``reading``."""
    if not random_states:
        raise SettingsError("Stability needs at least one random state.")
    model_settings = [
        Settings(n_clusters=n_clusters, random_state=seed) for seed in random_states
    ]
    fits = fit_kmeans_models(points, model_settings)
    label_counts_df = (
        _with_segments(points, fits)
        .groupBy("segments")
        .agg(F.sum("weight").alias("weight"))
    )
    pattern_sql = f"transform(segments, ({SEGMENT}, fit) -> struct(string(fit) AS {RUN}, {SEGMENT})) AS pattern"
    patterns_df = label_counts_df.selectExpr(pattern_sql, "weight")
    ari_summary = (
        stability(adjusted_rand_index(materialize(patterns_df).compact))
        .drop("pairs")
        .first()
    )
    rows = [
        (seed, fit.centers.tolist(), fit.inertia)
        for seed, fit in zip(random_states, fits, strict=True)
    ]
    schema = "random_state int, centers array<array<double>>, inertia double"
    summary_cols = {name: lit(value) for name, value in ari_summary.asDict().items()}
    summary_cols["reading"] = stability_sentence(summary_cols["mean_ari"])
    return create_small_df(points.df.sparkSession, rows, schema).withColumns(
        summary_cols
    )


def _with_segments(points: PointSet, fits: Sequence[KMeansFit]) -> DataFrame:
    """Add a ``segments`` array with each point's label under every fit; the array index serves as the run key."""
    centers_per_fit = [fit.centers for fit in fits]

    @arrow_udf("array<int>")
    def assign_segments(vectors: pa.Array) -> pa.Array:
        labels = [
            squared_distances(centers, vectors_to_matrix(vectors)).argmin(axis=0)
            for centers in centers_per_fit
        ]
        return matrix_to_vectors(np.column_stack(labels).astype(np.int32))

    return ensure_min_partitions(points.df).withColumn(
        "segments", assign_segments("features")
    )
