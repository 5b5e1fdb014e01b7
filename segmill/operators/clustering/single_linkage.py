"""Exact single-linkage clustering by cutting the longest edges of the minimum spanning tree.

Only the top of the hierarchy is needed. In 2D, grids at multiple resolutions find the scale at which
the points split into enough connected components. Adjacent cells of a somewhat finer grid can then
never be separated, so exact distances are needed only between that grid's components (``island``).
In higher dimensions, a cheap approximate spanning tree is built first, and its edge lengths bound
the search radius for the exact one.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit, struct

from segmill.functions.arrays import vectors_to_matrix, pairwise_distances
from segmill.operators.clustering.gaps import closest_distances, extreme_points
from segmill.operators.clustering.grid import with_grid_cell, explode_cell_offsets
from segmill.operators.clustering.points import PointLabels, PointSet
from segmill.operators.clustering.regions import Regions
from segmill.operators.clustering.settings import Settings
from segmill.operators.relational.graphs import (
    connected_components,
    label_components,
    single_linkage_edges,
)
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, materialize

# Number of grid levels tried in the first pass and added by each later pass. Each level halves the cell size.
_INITIAL_LEVELS = 10
_ADDITIONAL_LEVELS = 2

# Cell indices must fit in a bigint; points that need a finer grid fall back to blockwise comparison.
_MAX_CELLS_PER_AXIS = 2.0**60

_ADJACENT_OFFSETS = list(product((-1, 0, 1), repeat=2))
_FORWARD_OFFSETS = [offset for offset in _ADJACENT_OFFSETS if offset >= (0, 0)]


def single_linkage(points: PointSet, settings: Settings) -> PointLabels:
    """Cluster the points into ``settings.n_clusters`` segments, numbered in order of their minimum id.

    The cosine metric requires unit vectors, for which cosine and Euclidean distances have the same ordering.
    """
    settings.check(points.total)
    k = settings.n_clusters
    metric = "euclidean" if settings.metric == "cosine" else settings.metric
    points.require_distinct(k)
    coarse_components = _find_coarse_components(points, k) if points.dims == 2 else None
    if coarse_components:
        assigned, n_components, scale = coarse_components
        edges = _compute_component_distances(assigned, scale, metric)
    else:
        assigned = points.df.selectExpr("*", "first_id AS island")
        n_components = points.distinct
        edges = _build_block_spanning_trees(points, k, metric)

    self_loops = assigned.filter("first_id = island").selectExpr(
        "island AS a", "island AS b"
    )
    merge_edges = single_linkage_edges(edges, merges=n_components - k).union(self_loops)
    segments = label_components(
        materialize(merge_edges.selectExpr("0L AS group", "a", "b"))
    )
    labeled = lookup_join(
        assigned,
        Sized(segments.selectExpr("node AS island", "segment"), n_components),
        ["island"],
    )
    return PointLabels.of(labeled.select(*points.df.columns, "segment"), points.dims)


def _find_coarse_components(
    points: PointSet, k: int
) -> tuple[DataFrame, int, float] | None:
    """Return the points with their component id (``island``), the component count and the cut scale.

    The scale is the largest cell size at which adjacent cells form at least ``k`` components, so
    every cut edge is longer. The returned components use a quarter of that cell size, where points
    in adjacent cells are closer than the scale under either metric. Returns None if no grid is fine enough.
    """
    n_levels = _INITIAL_LEVELS
    cell_size = 2.0 ** (math.frexp(points.reach)[1] - n_levels + 1)
    while points.reach / cell_size < _MAX_CELLS_PER_AXIS:
        cells, component_counts = _label_adjacent_cells(points, cell_size, n_levels)
        level = (
            max((i for i in range(n_levels) if component_counts[i] >= k), default=0) - 2
        )
        if level >= 0:
            components = cells.df.filter(col("group") == level).selectExpr(
                "cx", "cy", "component AS island"
            )
            assigned = lookup_join(
                with_grid_cell(points.df, cell_size * 2**level),
                cells.derive(components),
                ["cx", "cy"],
            )
            return (
                materialize(assigned).compact,
                component_counts[level],
                cell_size * 2 ** (level + 2),
            )
        n_levels, cell_size = _ADDITIONAL_LEVELS + 2, cell_size / 2**_ADDITIONAL_LEVELS
    return None


def _label_adjacent_cells(
    points: PointSet, cell_size: float, n_levels: int
) -> tuple[Sized, list[int]]:
    """Return the occupied cells with their ``component``, and the component count at each grid level.

    The ``group`` column is the grid level, whose cells have size ``cell_size * 2**group``.
    """
    finest_cells = (
        with_grid_cell(points.table.compact, cell_size)
        .groupBy("cx", "cy")
        .agg(F.min("first_id").alias("node"))
    )
    exploded = finest_cells.selectExpr(
        "*", f"explode(sequence(0L, {n_levels - 1})) AS group"
    )
    coarse_indices = [
        expr(f"shiftright({axis}, int(group)) AS {axis}") for axis in ("cx", "cy")
    ]
    cells = materialize(
        exploded.groupBy("group", *coarse_indices).agg(F.min("node").alias("node"))
    )
    forward_neighbors = explode_cell_offsets(
        cells.compact.withColumnRenamed("node", "a"), _FORWARD_OFFSETS
    )
    edges = forward_neighbors.join(
        cells.compact.withColumnRenamed("node", "b"), ["group", "cx", "cy"]
    )
    counts = array(
        *(expr(f"count_if(group = {i} AND node = component)") for i in range(n_levels))
    )
    components = materialize(
        connected_components(cells.derive(edges, len(_FORWARD_OFFSETS))), counts=counts
    )
    labeled = components.compact.join(cells.compact, ["group", "node"])
    return cells.derive(labeled), components.figures["counts"]


def _compute_component_distances(
    assigned: DataFrame, scale: float, metric: str
) -> DataFrame:
    """Compute the distances between components that are close enough to be merged.

    At twice the scale too few components remain, so no merge spans more than two adjacent cells
    of that size.
    """
    max_distance = scale * (8 if metric == "manhattan" else 6)
    points = with_grid_cell(assigned, scale).selectExpr(
        "x", "y", "array(island, cx, cy) AS node"
    )
    cells_per_tile = round(max_distance / scale)
    cell_extremes = materialize(points.groupBy("node").agg(extreme_points())).df

    def join_side(name):
        tile_keys = [
            f"floor(node[1] / {cells_per_tile}) AS cx",
            f"floor(node[2] / {cells_per_tile}) AS cy",
        ]
        return cell_extremes.selectExpr(
            *tile_keys,
            f"node[0] AS {name}",
            f"node AS node_{name}",
            f"rim AS rim_{name}",
        )

    pairs = (
        explode_cell_offsets(join_side("a"), _ADJACENT_OFFSETS)
        .join(join_side("b"), ["cx", "cy"])
        .filter("a < b")
    )
    pairs = pairs.selectExpr(
        "*", "0L AS group", f"{max_distance!r}D AS horizon", "0D AS enough"
    )
    return closest_distances(pairs, points, metric)


def _build_block_spanning_trees(points: PointSet, k: int, metric: str) -> DataFrame:
    """Return the minimum spanning tree edges of nearby block pairs, which cover every merge down to ``k`` clusters."""

    def minimum_spanning_tree(left, right):
        combined = pa.concat_tables(
            [block.select(["first_id", "features"]) for block in (left, right)]
        )
        ids, indices = np.unique(combined["first_id"].to_numpy(), return_index=True)
        vectors = vectors_to_matrix(combined["features"])[indices]
        distances = pairwise_distances(vectors, vectors, metric)
        unvisited = np.ones(len(ids), dtype=bool)
        min_distances = np.full(len(ids), np.inf)
        parents = np.zeros(len(ids), dtype=int)
        current = 0
        for _ in range(len(ids) - 1):
            unvisited[current] = False
            is_closer = unvisited & (distances[current] < min_distances)
            min_distances[is_closer], parents[is_closer] = (
                distances[current, is_closer],
                current,
            )
            current = np.where(unvisited, min_distances, np.inf).argmin()
        endpoints = np.sort([ids[1:], ids[parents[1:]]], axis=0)
        return pa.table(
            {"a": endpoints[0], "b": endpoints[1], "distance": min_distances[1:]}
        )

    def build_trees(index, queries, band_width=None):
        return index.compare(
            queries,
            index.points,
            minimum_spanning_tree,
            "a long, b long, distance double",
            band_width,
        )

    regions = Regions.of(points.table, metric)
    search_radius = math.inf
    if regions.is_divided:
        # Connect each region's blocks in a ring, then connect the regions through one representative point each.
        first_points = regions.points.df.groupBy("home").agg(
            F.min(struct("first_id", "features")).alias("first")
        )
        representatives = Regions.undivided(
            Sized(first_points.select("first.*"), len(regions.pivots)), metric
        )
        ring_edges = build_trees(regions, regions.at_home(regions.points), band_width=2)
        longest_edges = ring_edges.union(
            build_trees(
                representatives, representatives.at_home(representatives.points)
            )
        ).orderBy(desc("distance"))
        search_radius = longest_edges.limit(k).agg(F.min("distance")).first()[0] * (
            1 + 1e-6
        )
    edges = build_trees(
        regions, regions.within(regions.points, lit(search_radius))
    ).filter(col("distance") <= search_radius)
    return edges.groupBy("a", "b").agg(F.min("distance").alias("distance"))
