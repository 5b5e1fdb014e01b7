"""Exact 2D DBSCAN over many independent groups at once.

Points are binned into a grid fine enough that all points in a cell are neighbors (Gan and Tao, 2015).
If a cell holds at least ``min_samples``, its points are therefore core points without any distance
computation, and clusters are connected components of cells rather than of points. Neighbor queries
only run for points in sparse cells, each of which holds fewer than ``min_samples``, so the cost is
linear in the number of points regardless of density.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from segmill.functions.geometry import planar_distance_sql
from segmill.operators.clustering.gaps import (
    LINK_KEYS,
    closest_distances,
    extreme_points,
    with_distance_bounds,
)
from segmill.operators.clustering.grid import with_grid_cell, explode_cell_offsets
from segmill.operators.relational.graphs import (
    between_components,
    connected_components,
    label_components,
)
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, checkpoint, materialize
from segmill.schema import NOISE

_CELL_KEYS = ["group", "cx", "cy"]
_POINT_KEYS = ["group", "first_id"]

# Cell side length as a fraction of eps. The diagonal stays just below eps even with floating-point error.
_CELL_SIDE_FACTORS = {
    "euclidean": (1 - 1e-9) / math.sqrt(2),
    "manhattan": (1 - 1e-9) / 2,
}


def planar_dbscan(
    points: DataFrame, eps: Column, min_samples: Column, metric: str
) -> DataFrame:
    """Add ``is_core`` and ``segment`` to weighted points, clustering each ``group`` independently.

    ``points`` has ``group`` (bigint), ``features``, ``weight`` and a ``first_id`` that is unique
    within the group. ``eps`` and ``min_samples`` may vary by group. Clusters are numbered in order of
    their smallest core point id, and a border point is assigned to the lowest-numbered adjacent cluster.
    """
    binned = points.withColumns({"eps": eps, "min_samples": min_samples})
    binned = with_grid_cell(binned, col("eps") * _CELL_SIDE_FACTORS[metric])
    flagged = materialize(_with_core_flag(binned, metric), cores=count_if("is_core"))
    output_columns = [*points.columns, "is_core", "segment"]
    if not flagged.figures["cores"]:
        return flagged.df.withColumn("segment", lit(NOISE)).select(output_columns)

    cell_segments = _label_core_cells(flagged.compact.filter("is_core"), metric)
    cores = lookup_join(flagged.df.filter("is_core"), cell_segments, _CELL_KEYS)
    if flagged.figures["cores"] == flagged.rows:
        return cores.select(output_columns)
    non_cores = Sized(
        flagged.df.filter("NOT is_core"), flagged.rows - flagged.figures["cores"]
    )
    border_labels = _aggregate_neighbors(
        non_cores, cores, F.min("segment").alias("segment"), metric
    )
    border_and_noise = lookup_join(
        non_cores.df, non_cores.derive(border_labels), _POINT_KEYS, "left"
    ).fillna(NOISE, "segment")
    return cores.select(output_columns).unionByName(
        border_and_noise.select(output_columns)
    )


def _neighbor_cell_offsets(metric: str) -> list[tuple[int, int]]:
    """Return the offsets of all cells that can contain a neighbor, including (0, 0)."""

    def min_distance(dx, dy):
        gap_x = max(abs(dx) - 1, 0)
        gap_y = max(abs(dy) - 1, 0)
        return gap_x + gap_y if metric == "manhattan" else math.hypot(gap_x, gap_y)

    return [
        offset
        for offset in product(range(-3, 4), repeat=2)
        if min_distance(*offset) * _CELL_SIDE_FACTORS[metric] <= 1
    ]


def _with_core_flag(binned: DataFrame, metric: str) -> DataFrame:
    """Add ``is_core`` from cell-level counts where possible, counting neighbors only for unresolved points."""
    cell_weights = binned.groupBy(*_CELL_KEYS, "min_samples").agg(
        F.sum("weight").alias("weight")
    )
    totals = (
        explode_cell_offsets(cell_weights, _neighbor_cell_offsets(metric))
        .groupBy(*_CELL_KEYS, "min_samples")
        .agg(
            expr("sum(if(dx = 0 AND dy = 0, weight, NULL)) AS inside"),
            expr("sum(weight) AS nearby"),
        )
        .filter("inside IS NOT NULL")
    )
    flag_exprs = [
        "inside >= min_samples AS dense",
        "min_samples BETWEEN inside + 1 AND nearby AS doubt",
    ]
    cells = materialize(
        totals.selectExpr(*_CELL_KEYS, "inside", *flag_exprs),
        doubts=expr("sum(if(doubt, inside, 0))"),
    )
    joined = lookup_join(binned, cells, _CELL_KEYS)
    if not cells.figures["doubts"]:
        return joined.selectExpr(*binned.columns, "dense AS is_core")
    unresolved = Sized(joined.filter("doubt"), cells.figures["doubts"])
    neighbor_counts = _aggregate_neighbors(
        unresolved, binned, F.sum("weight").alias("found"), metric
    )
    with_counts = lookup_join(
        joined, unresolved.derive(neighbor_counts), _POINT_KEYS, "left"
    )
    return with_counts.selectExpr(
        *binned.columns, "dense OR nvl(found, 0) >= min_samples AS is_core"
    )


def _aggregate_neighbors(
    queries: Sized, points: DataFrame, agg_expr: Column, metric: str
) -> DataFrame:
    """Aggregate the points within eps of each query point. Query points are expected to lie in sparse cells."""
    offsets = _neighbor_cell_offsets(metric)
    side_factor = f"{_CELL_SIDE_FACTORS[metric]!r}D"
    # Only probe cells whose boundary is within eps of the query point, with a margin for floating-point error.
    axis_gaps = [
        f"greatest(0, abs({axis} / eps - (c{axis} + 0.5D) * {side_factor}) - 0.51D * {side_factor})"
        for axis in "xy"
    ]
    probes = explode_cell_offsets(queries.df, offsets).filter(
        f"{planar_distance_sql(*axis_gaps, metric)} <= 1"
    )
    probes = queries.derive(
        probes.selectExpr(*_CELL_KEYS, "first_id AS asker", "x AS ax", "y AS ay"),
        len(offsets),
    )
    distance = planar_distance_sql("x - ax", "y - ay", metric)
    neighbors = lookup_join(points, probes, _CELL_KEYS).filter(f"{distance} <= eps")
    return neighbors.groupBy("group", col("asker").alias("first_id")).agg(agg_expr)


def _label_core_cells(cores: DataFrame, metric: str) -> Sized:
    """Return the cluster label of every cell that contains a core point."""
    cells = materialize(
        cores.groupBy(*_CELL_KEYS, "eps").agg(
            F.min("first_id").alias("id"), extreme_points()
        )
    )
    node_expr = "array(group, cx, cy)"

    def join_side_columns(side):
        return [
            *_CELL_KEYS,
            f"id AS {side}",
            f"{node_expr} AS node_{side}",
            f"rim AS rim_{side}",
        ]

    forward_offsets = [
        offset for offset in _neighbor_cell_offsets(metric) if offset > (0, 0)
    ]
    source_cells = cells.compact.selectExpr(
        *join_side_columns("a"), "eps AS horizon", "eps AS enough"
    )
    pairs = explode_cell_offsets(source_cells, forward_offsets).join(
        cells.compact.selectExpr(*join_side_columns("b")), _CELL_KEYS
    )
    bounded = with_distance_bounds(pairs, metric)
    self_loops = cells.df.selectExpr("group", "id AS a", "id AS b")
    edges = Sized(
        bounded.df.filter("upper <= horizon").select(LINK_KEYS).union(self_loops),
        bounded.rows + cells.rows,
    )
    if bounded.figures["uncertain"]:
        # Most cell pairs with inconclusive bounds are already in the same component and need no exact distance.
        components = cells.derive(checkpoint(connected_components(edges)))
        unresolved_pairs = between_components(
            bounded.compact.filter("uncertain"), components
        )
        verified_edges = closest_distances(
            unresolved_pairs, cores.selectExpr("x", "y", f"{node_expr} AS node"), metric
        )
        edges = Sized(
            verified_edges.select(LINK_KEYS).union(components.df),
            cells.rows + bounded.figures["uncertain"],
        )
    labels = label_components(edges).withColumnRenamed("node", "id")
    return materialize(
        lookup_join(cells.df, cells.derive(labels), ["group", "id"]).select(
            *_CELL_KEYS, "segment"
        )
    )
