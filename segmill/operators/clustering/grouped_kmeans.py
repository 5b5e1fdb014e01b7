"""Fit one k-means model per group, for any number of groups of any size.

Each group's restarts run in a single task on a bounded sample and are then evaluated on all of the group's
points. Lloyd's iterations from the best restart use joins and aggregations, so large groups are distributed
across tasks, and only unconverged groups enter the next iteration. Models are never collected to the driver.
"""

import warnings

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from segmill.errors import ConvergenceWarning
from segmill.functions.geometry import (
    nearest_center_from_array,
    squared_distance_sql,
    weighted_mean,
)
from segmill.operators.clustering.kmeans import RESTARTS, SAVING_TOLERANCE, TOLERANCE
from segmill.operators.clustering.points import sample_coreset, collect_sorted_points
from segmill.operators.clustering.seeding import MAX_ITERATIONS, different_starts
from segmill.operators.clustering.settings import RANDOM_STATE
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, spread, materialize, union_all

# Inertia reductions up to this size, in squared standardized units, are treated as rounding error.
_ROUNDING = 1e-18


def fit_per_group(
    points: DataFrame,
    groups: Sized,
    key: str,
    max_clusters: int,
    random_state: int = RANDOM_STATE,
) -> Sized:
    """Fit k-means within each group of standardized 2D points.

    ``points`` has ``key``, distinct ``features`` and their ``weight``. ``groups`` lists the
    groups to fit, with their ``k`` (at most ``max_clusters``) and ``total`` weight. The result has
    one row per group, with ``centers``, ``segments`` (member count and inertia per cluster, in the same
    order) and a ``converged`` flag.
    """
    models = materialize(
        _select_best_starts(
            points,
            materialize(_generate_initial_centers(points, groups, key, random_state)),
            key,
            max_clusters,
        )
    )
    converged_dfs = []
    for iteration in range(MAX_ITERATIONS):
        assigned = assign_within_groups(points, models, key, max_clusters)
        stats = materialize(
            _compute_cluster_stats(assigned, models, key),
            moving=expr("count_if(NOT converged)"),
        )
        if not stats.figures["moving"] or iteration == MAX_ITERATIONS - 1:
            break
        converged_dfs.append(stats.df.filter("converged"))
        models = Sized(
            _update_centers(stats.df.filter("NOT converged"), key),
            stats.figures["moving"],
        )
    if n_unconverged := stats.figures["moving"]:
        warnings.warn(
            f"K-means has not converged in {n_unconverged} groups.",
            ConvergenceWarning,
            stacklevel=2,
        )
    return groups.derive(
        union_all([*converged_dfs, stats.df]).select(
            key, "centers", "segments", "converged"
        )
    )


def assign_within_groups(
    rows: DataFrame, models: Sized, key: str, max_clusters: int
) -> DataFrame:
    """Add the ``segment`` of the nearest center in each row's group and the ``squared`` distance to it."""
    centers = models.derive(
        models.df.selectExpr(key, "flatten(centers) AS coordinates")
    )
    joined = lookup_join(rows, centers, [key], width=2 * max_clusters + 2)
    assigned = joined.withColumn(
        "nearest", nearest_center_from_array("features", "coordinates", 2, max_clusters)
    )
    return assigned.select(*rows.columns, "nearest.*")


def _generate_initial_centers(
    points: DataFrame, groups: Sized, key: str, random_state: int
) -> DataFrame:
    """Generate distinct sets of initial centers for each group, indexed by ``start``."""
    mean_squared_deviation = expr("(pow(features[0], 2) + pow(features[1], 2)) / 2")
    joined = lookup_join(
        points, groups.derive(groups.df.select(key, "k", "total")), [key]
    )
    samples = sample_coreset(joined, mean_squared_deviation, col("total"))

    def initialize_group(sample):
        starts = different_starts(
            *collect_sorted_points(sample),
            sample["k"][0].as_py(),
            RESTARTS,
            random_state,
        )
        group_rows = sample.select([key, "k"]).take([0] * len(starts))
        indexed = group_rows.append_column("start", pa.array(range(len(starts))))
        return indexed.append_column("centers", pa.array(starts.tolist()))

    schema = f"{key} {dict(points.dtypes)[key]}, k int, start long, centers array<array<double>>"
    return spread(samples, key).groupBy(key).applyInArrow(initialize_group, schema)


def _select_best_starts(
    points: DataFrame, starts: Sized, key: str, max_clusters: int
) -> DataFrame:
    """Select the initial centers with the lowest inertia over all points in each group."""
    flat_centers = starts.derive(
        starts.df.selectExpr(key, "start", "flatten(centers) AS coordinates")
    )
    squared_distance = nearest_center_from_array(
        "features", "coordinates", 2, max_clusters
    )["squared"]
    grouped = lookup_join(
        points, flat_centers, [key], width=2 * max_clusters + 4
    ).groupBy(key, "start")
    inertias = grouped.agg(
        F.sum(col("weight") * squared_distance).cast("float").alias("inertia")
    )
    best_starts = inertias.groupBy(key).agg(
        F.min(struct("inertia", "start"))["start"].alias("start")
    )
    return starts.compact.join(best_starts, [key, "start"]).drop("start")


def _compute_cluster_stats(assigned: DataFrame, models: Sized, key: str) -> DataFrame:
    farthest_sql = "array(max_by(features[0], squared), max_by(features[1], squared))"
    cluster_stats = assigned.groupBy(key, "segment").agg(
        expr("sum(weight) AS members"),
        expr("sum(weight * squared) AS inertia"),
        weighted_mean("features", "weight", 2).alias("mean"),
        expr(
            f"struct(max(squared) AS squared, {farthest_sql} AS features) AS farthest"
        ),
    )
    stats_array = expr(
        "sort_array(collect_list(struct(segment, members, inertia, mean, farthest)))"
    )
    shift_sql = squared_distance_sql("each.mean", "centers[each.segment]", 2)
    total_shift_sql = f"aggregate(segments, 0D, (total, each) -> total + {shift_sql})"
    excess_reduction_sql = (
        f"each.members * {shift_sql} - {SAVING_TOLERANCE}D * each.inertia"
    )
    inertia_stable_sql = f"aggregate(segments, 0D, (total, each) -> total + {excess_reduction_sql}) <= {_ROUNDING}D"
    converged_sql = f"size(segments) = k AND {total_shift_sql} <= {TOLERANCE}D AND {inertia_stable_sql}"
    group_stats = (
        cluster_stats.groupBy(key)
        .agg(stats_array.alias("segments"))
        .join(models.df, key)
    )
    return group_stats.withColumn("converged", expr(converged_sql))


def _update_centers(group_stats: DataFrame, key: str) -> DataFrame:
    """Set centers to the cluster means, reseeding an empty cluster with the point farthest from its center."""
    farthest_sql = "array_max(segments.farthest).features"
    return group_stats.selectExpr(
        key, "k", f"slice(array_append(segments.mean, {farthest_sql}), 1, k) AS centers"
    )
