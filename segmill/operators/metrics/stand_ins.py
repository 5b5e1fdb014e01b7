"""Estimate mean point-to-segment distances from a bounded number of representative points per segment."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from segmill.functions.arrays import (
    vectors_to_matrix,
    matrix_to_vectors,
    points_and_weights,
    iter_squared_distance_chunks,
)
from segmill.functions.geometry import (
    squared_distance_sql,
    nonuniform_grid_cell,
    weighted_mean,
)
from segmill.operators.clustering.points import uniform_hash
from segmill.operators.metrics.dispersion import LabeledPoints
from segmill.operators.metrics.matching import measure_targets_by_run
from segmill.runtime import materialize
from segmill.schema import RUN, RUN_SEGMENT

# The silhouette error stays below _GRID_ERROR_FACTOR / (cells per segment) for grids, and below
# _SAMPLING_ERROR_FACTOR / sqrt(sample size) for samples. Both factors were measured on skewed, overlapping
# segments with extreme outliers and include a safety margin; they are not proven bounds.
_GRID_ERROR_FACTOR = 1.28
_SAMPLING_ERROR_FACTOR = 0.16


def estimate_mean_distances(labeled: LabeledPoints, max_error: float) -> DataFrame:
    """Return weighted points with their mean distance to their ``own`` segment and the ``nearest`` other one.

    In 2D, both targets and representatives are grid cells. Otherwise, each point is compared with a
    sample from every segment. The number of representatives is derived from ``max_error``; a segment with
    at most that many distinct points is used in full.
    """
    if labeled.dims == 2:
        representatives = materialize(
            _aggregate_to_grid(labeled, math.ceil(_GRID_ERROR_FACTOR / max_error))
        )
        targets = representatives
    else:
        sample_size = math.ceil((_SAMPLING_ERROR_FACTOR / max_error) ** 2)
        representatives = materialize(
            _draw_moment_matched_samples(labeled, sample_size).withColumn(
                "blur", lit(0.0)
            )
        )
        targets = labeled.points.derive(labeled.points.df.withColumn("blur", lit(0.0)))
    return measure_targets_by_run(
        targets.derive(targets.df.withColumn("point", xxhash64("features"))),
        representatives,
        labeled.dims,
        _mean_distances,
        identity=[*RUN_SEGMENT, "point", "weight"],
        figures="own double, nearest double",
    )


def _aggregate_to_grid(labeled: LabeledPoints, count: int) -> DataFrame:
    """Aggregate each segment's points into approximately ``count`` grid cells.

    Points are binned on a fine grid scaled by the segment's scatter, which is then coarsened
    according to the number of occupied cells. ``blur`` is the within-cell variance: the mean squared
    distance of a cell's points from their centroid.
    """

    def fine_cell_index(axis):
        scaled_offset = expr(f"try_divide(features[{axis}] - center[{axis}], scatter)")
        cell_index = nonuniform_grid_cell(scaled_offset, 0.5 / math.sqrt(count))
        return when(col("different") <= count, col("features")[axis]).otherwise(
            cell_index
        )

    points_df = labeled.with_shape(labeled.points.compact).selectExpr(
        "*", "0D AS blur", "center[0] AS center_x", "center[1] AS center_y"
    )
    factor_sql = f"greatest(1, sqrt(count(1) OVER (PARTITION BY {RUN}, segment) / {count})) AS factor"
    coarse_indices = [
        expr(f"if(factor = 1, {index}, floor({index} / factor))")
        for index in ("cx", "cy")
    ]
    cells_df = _merged(
        _merged(points_df, fine_cell_index(0), fine_cell_index(1)).selectExpr(
            "*", factor_sql
        ),
        *coarse_indices,
    )
    return cells_df.select(*RUN_SEGMENT, "features", "weight", "blur")


def _merged(points_df: DataFrame, cell_x: Column, cell_y: Column) -> DataFrame:
    """Merge points into one weighted centroid per segment and cell. Single-point cells keep their exact values."""
    single_point = expr("array(max(features[0]), max(features[1]))")
    sq_distance_sql = squared_distance_sql("features", "array(center_x, center_y)", 2)
    cells_df = points_df.groupBy(
        *RUN_SEGMENT, "center_x", "center_y", cell_x.alias("cx"), cell_y.alias("cy")
    ).agg(
        when(F.count("*") == 1, single_point)
        .otherwise(weighted_mean("features", "weight", 2))
        .alias("features"),
        F.sum("weight").alias("weight"),
        expr(
            f"sum(weight * (blur + {sq_distance_sql})) / sum(weight) AS around_center"
        ),
        expr("if(count(1) = 1, max(blur), NULL) AS blur"),
    )
    return cells_df.withColumn(
        "blur", expr(f"nvl(blur, greatest(0, around_center - {sq_distance_sql}))")
    )


def _draw_moment_matched_samples(labeled: LabeledPoints, sample_size: int) -> DataFrame:
    """Sample each segment, then shift and rescale the sample to match the segment's center and scatter.

    Uses importance sampling: distant points contribute most to mean distances, so they are oversampled and down-weighted.
    """
    scaled_distance_sql = f"try_divide(sqrt({squared_distance_sql('features', 'center', labeled.dims)}), scatter)"
    probability_sql = f"least(1, {sample_size} * weight / members * (1 + nvl({scaled_distance_sql}, 1)) / 2)"
    sampled_df = (
        labeled.with_shape(labeled.points.df)
        .selectExpr(
            "*", f"if(different <= {sample_size}, 1, {probability_sql}) AS chance"
        )
        .filter(uniform_hash("features") <= col("chance"))
        .selectExpr(
            *RUN_SEGMENT, "features", "weight / chance AS weight", "center", "scatter"
        )
    )

    def match_moments(sample):
        points, weights = points_and_weights(sample)
        offsets = points - np.average(points, axis=0, weights=weights)
        sample_scatter = np.average(np.linalg.norm(offsets, axis=1), weights=weights)
        if len(points) > 1:
            scale_factor = sample["scatter"][0].as_py() / sample_scatter
            points = np.array(sample["center"][0].as_py()) + offsets * scale_factor
        return sample.select([*RUN_SEGMENT, "weight"]).append_column(
            "features", matrix_to_vectors(points)
        )

    schema = f"{RUN} string, segment int, weight double, features array<double>"
    return sampled_df.groupBy(*RUN_SEGMENT).applyInArrow(match_moments, schema)


def _mean_distances(targets: pa.Table, stand_ins: pa.Table) -> list[pa.Array]:
    """Return each target's mean distance to its own and the nearest other segment; null if absent from ``stand_ins``."""
    representatives, weights = points_and_weights(stand_ins)
    segments, start_indices = np.unique(
        stand_ins["segment"].to_numpy(), return_index=True
    )
    segment_weights = np.add.reduceat(weights, start_indices)
    # To second order, only the half of the variance (``blur``) perpendicular to the line between two points adds distance.
    target_correction, representative_correction = (
        table["blur"].to_numpy() / 2 for table in (targets, stand_ins)
    )
    labels = targets["segment"].to_numpy()
    own, nearest = np.empty((2, len(labels)))
    for row_slice, chunk in iter_squared_distance_chunks(
        vectors_to_matrix(targets["features"]), representatives
    ):
        chunk += target_correction[row_slice, None]
        chunk += representative_correction
        np.multiply(np.sqrt(chunk, out=chunk), weights, out=chunk)
        mean_distances = np.add.reduceat(chunk, start_indices, axis=1) / segment_weights
        is_own_segment = labels[row_slice, None] == segments
        own[row_slice] = mean_distances.min(
            axis=1, where=is_own_segment, initial=np.inf
        )
        nearest[row_slice] = mean_distances.min(
            axis=1, where=~is_own_segment, initial=np.inf
        )
    return [
        pa.array(distances, mask=np.isinf(distances)) for distances in (own, nearest)
    ]
