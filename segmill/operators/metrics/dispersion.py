"""Clustering quality metrics based on segment centers and within-segment dispersion.

Every metric supports multiple runs at once. Noise is treated as a separate segment; filter it
out beforehand to score only the clustered points.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from segmill.functions.arrays import vectors_to_matrix, iter_squared_distance_chunks
from segmill.functions.geometry import exact_mean, squared_distance_sql, weighted_mean
from segmill.operators.clustering.points import aggregate_by_features
from segmill.operators.metrics.matching import measure_targets_by_run
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, materialize
from segmill.schema import NOISE, RUN, RUN_SEGMENT, SEGMENT

# Relative tolerance for floating-point error: centers or costs this close are treated as equal.
_ROUNDING_TOLERANCE = 1e-12

_BEST_CENTER_SCHEMA = "struct<cost: double, segment: int>"


@dataclass(frozen=True)
class LabeledPoints:
    """Distinct points per run and segment, with summary statistics for each segment.

    ``points`` has run, segment, ``features`` and ``weight``. ``segments`` has the ``members`` count,
    the distinct point count (``different``), the ``center``, the mean distance to the center
    (``scatter``) and the within-segment sum of squares (``within_ss``).
    """

    points: Sized
    segments: Sized
    dims: int

    @classmethod
    def of(cls, members: DataFrame, dims: int) -> "LabeledPoints":
        """Build from one row per member, with its run, segment and ``features``."""
        return cls.of_points(
            aggregate_by_features(
                members, RUN_SEGMENT, dims, count("*").alias("weight")
            ),
            dims,
        )

    @classmethod
    def of_points(cls, weighted_points: DataFrame, dims: int) -> "LabeledPoints":
        """Build from one row per run, segment and distinct point, with its ``weight``."""
        points = materialize(weighted_points)
        centers = points.compact.groupBy(*RUN_SEGMENT).agg(
            expr("sum(weight) AS members"),
            expr("count(1) AS different"),
            weighted_mean("features", "weight", dims).alias("center"),
        )
        centers = materialize(centers)
        sq_distance_sql = (
            f"if(different = 1, 0, {squared_distance_sql('features', 'center', dims)})"
        )
        dispersion = (
            lookup_join(points.compact, centers, RUN_SEGMENT, width=dims + 8)
            .selectExpr(*RUN_SEGMENT, "weight", f"{sq_distance_sql} AS squared")
            .groupBy(*RUN_SEGMENT)
            .agg(
                expr("sum(weight * sqrt(squared)) / sum(weight) AS scatter"),
                expr("sum(weight * squared) AS within_ss"),
            )
        )
        return cls(
            points,
            materialize(lookup_join(dispersion, centers, RUN_SEGMENT, width=dims + 8)),
            dims,
        )

    def with_shape(self, df: DataFrame) -> DataFrame:
        """Join each row with its segment's summary statistics."""
        return lookup_join(df, self.segments, RUN_SEGMENT, width=self.dims + 8)


def is_comparable_sql(over_clause: str = "") -> str:
    """Return a SQL predicate checking that a run has at least two clusters and more members than segments.

    Indices that compare segments are undefined otherwise. The predicate aggregates over a run's
    segments; pass ``over_clause`` to evaluate it as a window expression.
    """
    return f"count_if(segment != {NOISE}) {over_clause} >= 2 AND max(members) {over_clause} > 1"


def segment_dispersion(members: DataFrame, dims: int) -> DataFrame:
    """Compute each segment's ``members``, ``center`` and ``within_ss`` in a single aggregation."""
    coords = [f"features[{axis}]" for axis in range(dims)]
    variance_sql = " + ".join(
        f"if(min({coord}) < max({coord}), var_pop({coord}), 0)" for coord in coords
    )
    return members.groupBy(*RUN_SEGMENT).agg(
        count("*").alias("members"),
        exact_mean("features", dims).alias("center"),
        expr(f"count(1) * ({variance_sql}) AS within_ss"),
    )


def calinski_harabasz(dispersion: DataFrame) -> DataFrame:
    """Compute the Calinski-Harabasz index per run; higher is better.

    ``dispersion`` has the schema returned by ``segment_dispersion``. The result also includes the
    within- and between-segment sums of squares and the number of members (``n``), segments (``k``)
    and non-noise segments (``clusters``).
    """
    axis_window = f"OVER (PARTITION BY {RUN}, pos)"
    segments = (
        dispersion.selectExpr("*", "posexplode(center)")
        .selectExpr(
            "*",
            f"sum(members * col) {axis_window} / sum(members) {axis_window} AS overall",
        )
        .groupBy(*RUN_SEGMENT, "members", "within_ss")
        .agg(expr("sum(members * pow(col - overall, 2)) AS between_ss"))
    )
    runs = segments.groupBy(RUN).agg(
        expr("sum(members) AS n"),
        expr("int(count(1)) AS k"),
        expr(f"int(count_if(segment != {NOISE})) AS clusters"),
        expr("sum(within_ss) AS within_ss"),
        expr("if(count(1) = 1, 0, sum(between_ss)) AS between_ss"),
        expr(f"{is_comparable_sql()} AS comparable"),
    )
    score_sql = "if(within_ss = 0, 1, between_ss * (n - k) / (within_ss * (k - 1)))"
    return runs.selectExpr(
        "* EXCEPT (comparable)",
        f"if(comparable, {score_sql}, NULL) AS calinski_harabasz",
    )


def davies_bouldin(labeled_points: LabeledPoints) -> DataFrame:
    """Return each segment's most similar segment and its run's Davies-Bouldin index; lower is better.

    Runs that do not satisfy ``is_comparable_sql`` are omitted.
    """
    most_similar = measure_targets_by_run(
        labeled_points.segments,
        labeled_points.segments,
        labeled_points.dims,
        _most_similar_segments,
        identity=[*RUN_SEGMENT, "members", "scatter"],
        figures=f"rival {_BEST_CENTER_SCHEMA}",
    )
    run_window = f"OVER (PARTITION BY {RUN})"
    scores = most_similar.selectExpr(
        *RUN_SEGMENT,
        "scatter",
        "rival.segment AS rival_segment",
        "abs(rival.cost) AS worst_ratio",
        f"avg(abs(rival.cost)) {run_window} AS davies_bouldin",
        f"{is_comparable_sql(run_window)} AS comparable",
    )
    return scores.filter("comparable").drop("comparable")


def simplified_silhouette(members: DataFrame, id_column: str, dims: int) -> DataFrame:
    """Compute each member's simplified silhouette score, from -1 to 1, excluding noise.

    Uses the distances to the member's own center and the nearest other center in place of the
    pairwise distances to all other members.
    """
    key_cols = [id_column, *RUN_SEGMENT]
    clustered = materialize(
        members.filter(col(SEGMENT) != NOISE).select(*key_cols, "features")
    )
    center = exact_mean("features", dims).alias("center")
    centers = materialize(clustered.compact.groupBy(*RUN_SEGMENT).agg(center))
    metrics_schema = f"own_distance double, next {_BEST_CENTER_SCHEMA}"
    max_distance_sql = "greatest(next.cost, own_distance)"
    return measure_targets_by_run(
        clustered, centers, dims, _center_distances, key_cols, metrics_schema
    ).selectExpr(
        *key_cols,
        "own_distance",
        "next.segment AS next_segment",
        "next.cost AS next_distance",
        f"(next.cost - own_distance) / if({max_distance_sql} = 0, 1, {max_distance_sql}) AS fit",
    )


def _most_similar_segments(segments: pa.Table, others: pa.Table) -> list[pa.Array]:
    """Find the other segment with the highest ratio of summed scatter to distance; cost is the negated ratio."""
    scatter = segments["scatter"].to_numpy()
    other_scatter = others["scatter"].to_numpy()

    def negated_ratio(row_slice, distances):
        scatter_sum = scatter[row_slice, None] + other_scatter
        return -np.divide(
            scatter_sum,
            distances,
            out=np.zeros_like(distances),
            where=distances > _ROUNDING_TOLERANCE * scatter_sum,
        )

    return _compute_center_costs(segments, "center", others, negated_ratio)[1:]


def _center_distances(members: pa.Table, centers: pa.Table) -> list[pa.Array]:
    return _compute_center_costs(
        members, "features", centers, lambda row_slice, distances: distances
    )


def _compute_center_costs(
    rows: pa.Table,
    vector_col: str,
    centers: pa.Table,
    cost_fn: Callable[[slice, np.ndarray], np.ndarray],
) -> list[pa.Array]:
    """Return the cost of each row's own center, and its lowest-cost other center.

    ``cost_fn`` maps a row slice and the distances from those rows to all centers to a cost matrix.
    Ties go to the lowest segment ID.
    """
    labels = rows[SEGMENT].to_numpy()
    segments = centers[SEGMENT].to_numpy()
    own_costs = np.empty(len(labels))
    min_costs = np.empty(len(labels))
    best_segments = np.empty_like(labels)
    chunks = iter_squared_distance_chunks(
        vectors_to_matrix(rows[vector_col]),
        vectors_to_matrix(centers["center"]),
        exact_ties=True,
    )
    for row_slice, sq_distances in chunks:
        costs = cost_fn(row_slice, np.sqrt(sq_distances))
        is_own = labels[row_slice, None] == segments
        own_costs[row_slice] = costs.min(axis=1, where=is_own, initial=np.inf)
        costs[is_own] = np.inf
        min_costs[row_slice] = costs.min(axis=1)
        is_tied = (
            costs
            <= (
                min_costs[row_slice]
                + _ROUNDING_TOLERANCE * np.abs(min_costs[row_slice])
            )[:, None]
        )
        best_segments[row_slice] = segments[is_tied.argmax(axis=1)]
    best_centers = pa.StructArray.from_arrays(
        [min_costs, best_segments],
        ["cost", SEGMENT],
        mask=pa.array(np.isinf(min_costs)),
    )
    return [pa.array(own_costs, mask=np.isinf(own_costs)), best_centers]
