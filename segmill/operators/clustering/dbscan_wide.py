"""Exact DBSCAN for vectors of any dimension, under Euclidean, Manhattan or cosine distance.

Blocks of vectors are compared by matrix multiplication, and each block pair emits at most one row per vector.
The neighbor search expands in steps: a few blocks of the vector's own region, then a few blocks of every region
within eps, then all blocks of those regions. On dense data, the early steps identify and connect most core
points, and only unresolved vectors continue to the next step.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, struct

from segmill import limits
from segmill.functions.arrays import (
    vectors_to_matrix,
    component_roots,
    pairwise_distances,
)
from segmill.operators.clustering.regions import Regions
from segmill.operators.relational.graphs import connected_components, label_components
from segmill.runtime import Sized, materialize
from segmill.schema import NOISE

# Number of blocks per region that a vector is compared against in the early steps.
_INITIAL_BLOCKS = 4

# A function that routes query vectors to regions, and the number of blocks to search per region (None for all).
Step = tuple[Callable[[Sized], Sized], int | None]


def high_dim_dbscan(
    points: Sized, eps: float, min_samples: int, metric: str
) -> DataFrame:
    """Add ``is_core`` and ``segment`` to points with ``features``, ``weight`` and ``first_id``."""

    def neighbor_mask(left, right):
        within_eps = (
            pairwise_distances(
                vectors_to_matrix(left["features"]),
                vectors_to_matrix(right["features"]),
                metric,
            )
            <= eps
        )
        return within_eps | (
            left["first_id"].to_numpy()[:, None] == right["first_id"].to_numpy()
        )

    def find_min_segment(left, right):
        right = right.sort_by("segment")
        is_neighbor = neighbor_mask(left, right)
        min_segment = right["segment"].take(is_neighbor.argmax(axis=1))
        return pa.table({"first_id": left["first_id"], "segment": min_segment}).filter(
            is_neighbor.any(axis=1)
        )

    def route_within_eps(queries):
        return regions.within(queries, lit(float(eps)))

    regions = Regions.of(points, metric)
    steps = [(regions.at_home, _INITIAL_BLOCKS)] if regions.is_divided else []
    if (
        regions.is_divided
        and regions.sizes.max() > 2 * _INITIAL_BLOCKS * limits.BLOCK_POINTS
    ):
        steps.append((route_within_eps, _INITIAL_BLOCKS))
    steps.append((route_within_eps, None))

    cores, non_cores = _split_core_points(regions, steps, neighbor_mask, min_samples)
    cores = materialize(
        cores.df.join(
            _label_core_points(regions, cores, steps, neighbor_mask), "first_id"
        )
    )
    candidate_labels = regions.compare(
        route_within_eps(non_cores),
        cores,
        find_min_segment,
        "first_id long, segment int",
    )
    border_labels = candidate_labels.groupBy("first_id").agg(
        F.min("segment").alias("segment")
    )
    border_and_noise = non_cores.df.join(border_labels, "first_id", "left").fillna(
        NOISE, "segment"
    )
    labeled = cores.df.selectExpr("*", "true AS is_core").unionByName(
        border_and_noise.selectExpr("*", "false AS is_core")
    )
    return labeled.drop("home")


def _split_core_points(
    regions: Regions, steps: list[Step], neighbor_mask, min_samples: int
) -> tuple[Sized, Sized]:
    """Split the points into core and non-core points."""

    def count_neighbors(left, right):
        weighted_counts = neighbor_mask(left, right) @ right[
            "weight"
        ].to_numpy().astype(float)
        return pa.table(
            {"first_id": left["first_id"], "found": weighted_counts}
        ).filter(weighted_counts > 0)

    unresolved = regions.points
    cores = regions.points.df.limit(0)
    for route, max_blocks in steps:
        counts = regions.compare(
            route(unresolved),
            regions.points,
            count_neighbors,
            "first_id long, found double",
            max_blocks,
        )
        core_flags = counts.groupBy("first_id").agg(
            (F.sum("found") >= min_samples).alias("is_core")
        )
        flagged = materialize(
            unresolved.df.join(core_flags, "first_id", "left"),
            cores=count_if("is_core"),
        )
        cores = cores.unionByName(flagged.df.filter("is_core").drop("is_core"))
        remaining_df = flagged.df.filter("is_core IS NOT TRUE").drop("is_core")
        unresolved = Sized(remaining_df, flagged.rows - flagged.figures["cores"])
        if not unresolved.rows:
            break
    return Sized(cores, regions.points.rows - unresolved.rows), unresolved


def _label_core_points(
    regions: Regions, cores: Sized, steps: list[Step], neighbor_mask
) -> DataFrame:
    def build_spanning_forest(left, right):
        ids = np.concatenate(
            [left["first_id"].to_numpy(), right["first_id"].to_numpy()]
        )
        a, b = np.nonzero(neighbor_mask(left, right))
        roots = component_roots(len(ids), a, b + left.num_rows)
        is_non_root = roots != np.arange(len(ids))
        return pa.table({"a": ids[is_non_root], "b": ids[roots[is_non_root]]})

    components = cores.df.selectExpr(
        "0L AS group", "first_id AS node", "first_id AS component"
    )
    for step_index, (route, max_blocks) in enumerate(steps):
        queries = (
            _prune_redundant_visits(route(cores), components, len(regions.pivots))
            if step_index
            else route(cores)
        )
        new_edges = regions.compare(
            queries, cores, build_spanning_forest, "a long, b long", max_blocks
        )
        edges = materialize(
            new_edges.selectExpr("0L AS group", "a", "b").union(components)
        )
        if max_blocks:
            components = materialize(connected_components(edges)).df
    return label_components(edges).selectExpr("node AS first_id", "segment")


def _prune_redundant_visits(
    queries: Sized, components: DataFrame, n_regions: int
) -> Sized:
    """Drop the entries of ``visits`` that are not needed to merge components.

    A point in its home region's largest component can skip any region with the same largest component. Points
    of other components in that region keep all their visits, so those edges are still found from the other side.
    """
    members = queries.df.join(
        components.selectExpr("node AS first_id", "component"), "first_id"
    )
    component_sizes = members.groupBy("home", "component").count()
    largest_by_region = dict(
        component_sizes.groupBy("home")
        .agg(F.max(struct("count", "component"))["component"])
        .collect()
    )
    largest_sql = f"array({', '.join(f'{largest_by_region.get(region, 0)}L' for region in range(n_regions))})"
    filter_sql = f"filter(visits, region -> component != {largest_sql}[home] OR component != {largest_sql}[region])"
    return materialize(
        members.withColumn("visits", expr(filter_sql))
        .filter("size(visits) > 0")
        .drop("component")
    )
