"""DBSCAN: dense regions become segments and the rest is noise. All variants are exact.

A point is core if at least ``min_samples`` rows, its own included, lie within ``eps`` of it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from segmill.errors import SettingsError
from segmill.operators.clustering.dbscan_planar import planar_dbscan
from segmill.operators.clustering.dbscan_wide import high_dim_dbscan
from segmill.operators.clustering.points import (
    PointLabels,
    PointSet,
    first_id,
    aggregate_by_features,
    lookup_points,
)
from segmill.operators.clustering.settings import METRICS, Settings
from segmill.runtime import materialize, ensure_min_partitions
from segmill.schema import CUSTOMER_ID, NOISE

# Beyond this many cells across, rounding could put a point into the wrong cell of the planar grid.
_MAX_CELLS_PER_AXIS = 1e6


def dbscan(points: PointSet, settings: Settings = Settings("dbscan")) -> PointLabels:
    """Cluster all points, on a grid where one serves and otherwise by regions around pivots."""
    eps = settings.eps
    min_samples = settings.min_samples
    metric = settings.metric
    settings.check(points.total)
    if (
        points.dims != 2
        or metric == "cosine"
        or points.reach > eps * _MAX_CELLS_PER_AXIS
    ):
        return PointLabels.of(
            high_dim_dbscan(points.table, eps, min_samples, metric), points.dims
        )
    one_group = points.table.compact.selectExpr("*", "0L AS group")
    labeled = planar_dbscan(one_group, lit(float(eps)), lit(min_samples), metric)
    return PointLabels.of(labeled.drop("group"), points.dims)


def dbscan_sweep(
    points: PointSet, grid: Sequence[tuple[float, int]], metric: str = "euclidean"
) -> DataFrame:
    """Count clusters, core points and noise for each (eps, min_samples), all in the same stages."""
    _validate_planar_metric(metric)
    for eps, min_samples in grid:
        Settings("dbscan", eps=eps, min_samples=min_samples, metric=metric).check(
            points.total
        )
    setting = col("group").cast("int")
    eps = lit([float(eps) for eps, _ in grid])[setting].alias("eps")
    min_samples = lit([min_samples for _, min_samples in grid])[setting].alias(
        "min_samples"
    )
    groups = explode(expr(f"sequence(0L, {len(grid) - 1})"))
    copies = ensure_min_partitions(points.df).withColumn("group", groups)
    segments = (
        planar_dbscan(copies, eps, min_samples, metric)
        .groupBy(eps, min_samples, "segment")
        .agg(
            expr("sum(weight) AS members"), expr("sum(if(is_core, weight, 0)) AS cores")
        )
    )
    return segments.groupBy("eps", "min_samples").agg(
        expr(f"count_if(segment != {NOISE}) AS n_clusters"),
        expr("sum(cores) AS core_points"),
        expr(f"sum(if(segment = {NOISE}, members, 0)) AS noise_points"),
        expr(f"max(if(segment = {NOISE}, 0, members)) AS largest_cluster"),
    )


def dbscan_per_group(
    rows: DataFrame,
    key: str,
    settings: Settings = Settings("dbscan"),
    id_column: str = CUSTOMER_ID,
) -> DataFrame:
    """Add ``is_core`` and ``segment`` to planar rows, clustering each bigint ``key`` on its own."""
    settings.check(n_points=0)
    _validate_planar_metric(settings.metric)
    points = materialize(
        aggregate_by_features(
            rows, [key], 2, expr("count(1) AS weight"), first_id(id_column)
        )
    )
    eps = lit(float(settings.eps))
    min_samples = lit(settings.min_samples)
    labeled = planar_dbscan(
        points.df.withColumnRenamed(key, "group"), eps, min_samples, settings.metric
    )
    labels = labeled.select(col("group").alias(key), "features", "is_core", "segment")
    return lookup_points(rows, points.derive(labels), [key], 2)


def _validate_planar_metric(metric: str) -> None:
    if metric not in METRICS:
        raise SettingsError(
            f"Sweeps and groups take the metrics {' and '.join(METRICS)} only."
        )
