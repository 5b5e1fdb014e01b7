"""Agglomerative hierarchical clustering with Ward, complete or average linkage.

The initial clusters are grid cells whose diameter is at most the resolution, regardless of the number of points
and features. A resolution below the smallest pairwise distance gives the exact hierarchy.
Cells and merges stay in DataFrames; only the top of the dendrogram is collected to the driver.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, rint, struct, when

from segmill.errors import SettingsError
from segmill.functions.arrays import (
    matrix_to_vectors,
    component_roots,
    points_and_weights,
    reading_order,
)
from segmill.functions.geometry import weighted_mean
from segmill.operators.clustering.merging import compute_merges
from segmill.operators.clustering.points import PointSet
from segmill.operators.clustering.settings import Settings
from segmill.operators.relational.graphs import connected_components
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, materialize

# Default resolution per linkage. Ward merge costs are exact for any cell size; complete and average linkage
# approximate each cell as a single point.
RESOLUTIONS = {"ward": 0.2, "complete": 0.1, "average": 0.1}
COSINE_RESOLUTION = 0.005

# The grid is refined until it has this many cells per requested segment.
_CELLS_PER_SEGMENT = 10

# Cell means are rounded and jittered at this fraction of the cell size.
_JITTER_SCALE = 1e-6


@dataclass(frozen=True)
class Hierarchy:
    """A truncated dendrogram: its ``branches`` (the segments of the finest cut) and the merges between them.

    ``cell`` holds the expressions for a point's cell keys. ``cells`` maps each cell to its ``branch`` and
    ``start_group`` (the lowest row id in the cell). ``pairs`` and ``heights`` have one entry per merge of two
    branches, in ascending order of height; the other arrays have one entry per branch.
    """

    cell: Mapping[str, Column]
    cells: Sized
    branches: np.ndarray
    means: np.ndarray
    weights: np.ndarray
    inner_heights: np.ndarray
    pairs: np.ndarray
    heights: np.ndarray

    def cut(self, k: int) -> np.ndarray:
        """Return each branch's segment when the dendrogram is cut into ``k`` segments."""
        n_branches = len(self.branches)
        if not 1 <= k <= n_branches:
            raise SettingsError(
                f"This hierarchy can be cut into 1 to {n_branches} segments."
            )
        roots = component_roots(n_branches, *self.pairs[: n_branches - k].T)
        return np.unique(roots, return_inverse=True)[1].astype(np.int32)

    def centers(self, k: int) -> np.ndarray:
        """Return the centroid of each of the ``k`` segments."""
        sums = np.zeros((k, self.means.shape[1]))
        segments = self.cut(k)
        np.add.at(sums, segments, self.means * self.weights[:, None])
        return sums / np.bincount(segments, self.weights)[:, None]

    def top_heights(self, k: int) -> np.ndarray:
        """Return the height of each segment's last merge, which is its diameter under complete linkage."""
        n_merges = len(self.branches) - k
        max_heights = np.zeros(k)
        segments = self.cut(k)
        np.maximum.at(max_heights, segments, self.inner_heights)
        np.maximum.at(
            max_heights, segments[self.pairs[:n_merges, 0]], self.heights[:n_merges]
        )
        return max_heights

    def attach(self, df: DataFrame, **values: np.ndarray) -> DataFrame:
        """Add ``start_group`` and the per-branch ``values`` to each row as columns."""
        columns = {
            name: matrix_to_vectors(column) if column.ndim > 1 else column
            for name, column in values.items()
        }
        branch_df = df.sparkSession.createDataFrame(
            pa.table({"branch": self.branches, **columns})
        )
        joined = lookup_join(
            df.withColumns(self.cell),
            self.cells,
            list(self.cell),
            width=len(self.cell) + 4,
        )
        width = 2 + sum(column[0].size for column in values.values())
        return lookup_join(
            joined, Sized(branch_df, len(self.branches)), ["branch"], width=width
        ).drop("branch", *self.cell)


def build_hierarchy(
    points: PointSet, settings: Settings = Settings("agglomerative")
) -> Hierarchy:
    """Build a hierarchy over all points that can be cut into at most ``settings.n_clusters`` segments.

    The cosine metric requires points normalized to unit length.
    """
    settings.check(points.total)
    points.require_distinct(settings.n_clusters)
    if settings.linkage == "single":
        raise SettingsError("Single linkage needs no grid; use single_linkage instead.")
    cell_size, cell_keys, cells = _build_initial_clusters(points, settings)
    jittered_cells = cells.derive(
        cells.df.withColumn("features", _jittered_mean(cell_size))
    )
    merges = materialize(compute_merges(jittered_cells, points.dims, settings))

    sort_key = struct("height", "a", "b")
    top_merges = merges.df.orderBy(sort_key.desc()).take(settings.n_clusters - 1)[::-1]
    cutoff = struct(
        *(lit(top_merges[0][name]).alias(name) for name in ("height", "a", "b"))
    )
    cells = _assign_branches(cells, merges.derive(merges.df.filter(sort_key < cutoff)))

    endpoints = {node for merge in top_merges for node in (merge.a, merge.b)}
    branches = cells.compact.groupBy("branch").agg(
        weighted_mean("features", "weight", points.dims).alias("features"),
        F.sum("weight").alias("weight"),
        expr("nvl(max(height), 0) AS height"),
        collect_list(when(col("first_id").isin(endpoints), col("first_id"))).alias(
            "ends"
        ),
    )
    branches = branches.toArrow().sort_by("branch")
    branches = branches.take(reading_order(points_and_weights(branches)[0]))
    branch_index = {
        node: index
        for index, nodes in enumerate(branches["ends"].to_pylist())
        for node in nodes
    }
    return Hierarchy(
        cell_keys,
        cells.derive(
            cells.df.selectExpr(*cell_keys, "first_id AS start_group", "branch")
        ),
        branches["branch"].to_numpy(),
        *points_and_weights(branches),
        branches["height"].to_numpy(),
        np.array(
            [(branch_index[merge.a], branch_index[merge.b]) for merge in top_merges]
        ),
        np.array([merge.height for merge in top_merges]),
    )


def _assign_branches(cells: Sized, merges: Sized) -> Sized:
    """Add each cell's ``branch`` after applying ``merges``, and the ``height`` of the merge in which it is ``b``."""
    edges = merges.df.select("a", "b").union(cells.df.select("first_id", "first_id"))
    components = connected_components(
        cells.derive(edges.selectExpr("0L AS group", "a", "b"), 2)
    )
    branches = components.selectExpr("node AS first_id", "component AS branch")
    heights = merges.derive(merges.df.selectExpr("b AS first_id", "height"))
    return materialize(
        lookup_join(
            lookup_join(cells.df, cells.derive(branches), ["first_id"]),
            heights,
            ["first_id"],
            "left",
        )
    )


def _build_initial_clusters(
    points: PointSet, settings: Settings
) -> tuple[float, dict[str, Column], Sized]:
    """Return the cell size, the cell key expressions, and each cell's mean, weight and ``first_id``."""
    if settings.metric == "cosine":
        cell_size = math.sqrt(
            2 * (settings.resolution or COSINE_RESOLUTION) / points.dims
        )
    else:
        diagonal = (
            points.dims if settings.metric == "manhattan" else math.sqrt(points.dims)
        )
        cell_size = (settings.resolution or RESOLUTIONS[settings.linkage]) / diagonal
    agg_exprs = [
        weighted_mean("features", "weight", points.dims).alias("features"),
        F.sum("weight").alias("weight"),
        F.min("first_id").alias("first_id"),
    ]
    while True:
        cell_keys = {
            f"_cell{axis}": rint(col("features")[axis] / cell_size)
            for axis in range(points.dims)
        }
        cells = materialize(
            points.table.compact.withColumns(cell_keys)
            .groupBy(*cell_keys)
            .agg(*agg_exprs)
        )
        if cells.rows >= min(points.distinct, _CELLS_PER_SEGMENT * settings.n_clusters):
            return cell_size, cell_keys, cells
        cell_size /= 8


def _jittered_mean(cell_size: float) -> Column:
    """Round a cell's mean to remove floating-point noise, then add a small deterministic jitter.

    This breaks ties between linkage distances, so the hierarchy is independent of summation and merge order.
    """
    precision = f"{cell_size * _JITTER_SCALE!r}D"
    jitter = f"xxhash64(first_id, axis) / {2**64}D"
    return expr(
        f"transform(features, (value, axis) -> (rint(value / {precision}) + {jitter}) * {precision})"
    )
