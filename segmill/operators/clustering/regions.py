"""Neighbor search over vectors of any dimension, pruned with pivots and the triangle inequality.

Each point is assigned to the region of its nearest pivot, and a query searches only the regions that may
contain a point within its search radius. Within a region, query and reference points are compared tile by
tile, so row pairs are never materialized. If the search radius spans most of the data, nothing can be
pruned and all pairs of tiles are compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    sqrt,
    xxhash64,
)

from segmill import limits
from segmill.functions.arrays import vectors_to_matrix, pairwise_distances, l2_normalize
from segmill.operators.relational.joins import map_block_pairs
from segmill.runtime import Sized, checkpoint, target_parallelism

# Tables of up to this many blocks use a single region, since choosing pivots would cost more than it saves.
_MAX_UNPARTITIONED_BLOCKS = 8

_SAMPLES_PER_PIVOT = 8

# Maximum number of blocks per tile. A vector is shuffled once for each tile it is compared with.
_TILE_BLOCKS = 16

# Relative tolerance for floating-point error in distances to pivots.
_DISTANCE_TOLERANCE = 1e-6

Kernel = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class Regions:
    """Points partitioned into regions (the ``home`` column), with each region's pivot, radius and size.

    An optional ``load`` column lets a row represent several points; the table's ``rows`` is then an upper
    bound on the total load.
    """

    points: Sized
    metric: str
    pivots: np.ndarray | None = None
    radii: np.ndarray | None = None
    sizes: np.ndarray | None = None

    @classmethod
    def undivided(cls, points: Sized, metric: str) -> "Regions":
        """Assign all points to a single region."""
        return cls(points.derive(points.df.withColumn("home", lit(0))), metric)

    @classmethod
    def of(cls, points: Sized, metric: str) -> "Regions":
        """Partition a materialized table of ``features`` with a unique ``first_id`` into regions."""
        n_blocks = _block_count(points)
        if n_blocks <= _MAX_UNPARTITIONED_BLOCKS:
            return cls.undivided(points, metric)
        pivots = _choose_pivots(
            points.df, min(n_blocks, 4 * math.isqrt(n_blocks), limits.PIVOTS), metric
        )

        @arrow_udf("home int, distance double")
        def nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = _distances_to_pivots(vectors_to_matrix(vectors), pivots, metric)
            fields = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
            return pa.StructArray.from_arrays(fields, ["home", "distance"])

        assigned = checkpoint(points.df.withColumn("_pivot", nearest_pivot("features")))
        radii = np.full(len(pivots), -np.inf)
        sizes = np.zeros(len(pivots), np.int64)
        for region, radius, size in (
            assigned.groupBy("_pivot.home")
            .agg(F.max("_pivot.distance"), F.count("*"))
            .collect()
        ):
            radii[region], sizes[region] = radius, size
        return cls(
            points.derive(assigned.select(*points.df.columns, "_pivot.home")),
            metric,
            pivots,
            radii,
            sizes,
        )

    @property
    def is_divided(self) -> bool:
        return self.pivots is not None

    def at_home(self, queries: Sized) -> Sized:
        """Add a ``visits`` column containing only each query point's own region."""
        return queries.derive(queries.df.withColumn("visits", array("home")))

    def within(self, queries: Sized, search_radius: Column) -> Sized:
        """Add a ``visits`` column listing every region that may contain a point within ``search_radius``."""
        if not self.is_divided:
            return self.at_home(queries)
        pivots = self.pivots
        radii = self.radii
        metric = self.metric

        @arrow_udf("array<int>")
        def candidate_regions(vectors: pa.Array, search_radii: pa.Array) -> pa.Array:
            distances = _distances_to_pivots(vectors_to_matrix(vectors), pivots, metric)
            # Every point in a region is within the radius of its pivot, and no closer to any other pivot.
            lower_bounds = np.maximum(
                distances - radii,
                (distances - distances.min(axis=1, keepdims=True)) / 2,
            )
            rows, region_ids = np.nonzero(
                lower_bounds
                <= (
                    search_radii.to_numpy()
                    + _DISTANCE_TOLERANCE * distances.max(axis=1)
                )[:, None]
            )
            offsets = np.searchsorted(rows, np.arange(len(vectors) + 1))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), region_ids.astype(np.int32)
            )

        metric_radius = sqrt(2 * search_radius) if metric == "cosine" else search_radius
        return queries.derive(
            checkpoint(
                queries.df.withColumn(
                    "visits", candidate_regions("features", metric_radius)
                )
            )
        )

    def compare(
        self,
        queries: Sized,
        references: Sized,
        kernel: Kernel,
        schema: str,
        band_width: int | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each pair of query and reference blocks within a region.

        If ``band_width`` is set, a query is compared with only that many blocks of each region it searches.
        """
        block_size = limits.BLOCK_POINTS
        n_tasks = target_parallelism(queries.df.sparkSession)
        tile_size = (
            block_size
            if band_width
            else block_size
            * min(_TILE_BLOCKS, max(1, _block_count(references) // n_tasks))
        )
        query_rows = queries.derive(
            queries.df.withColumn("region", explode("visits")).drop("visits")
        )
        ref_rows = references.derive(references.df.withColumn("region", col("home")))
        tile_counts = {
            "guest_tiles": self._tiles(query_rows, tile_size),
            "host_tiles": self._tiles(ref_rows, tile_size),
        }

        def assign_tiles(table, count_column, partners_sql):
            tiled = table.df.withColumns(tile_counts).selectExpr(
                "*", f"pmod(xxhash64(first_id), {count_column}) AS block"
            )
            return tiled.selectExpr("*", f"{partners_sql} AS partners").drop(
                *tile_counts
            )

        def apply_blockwise(left, right):
            offsets = (
                (a, b)
                for a in range(0, len(left), block_size)
                for b in range(0, len(right), block_size)
            )
            return pa.concat_tables(
                kernel(left.slice(a, block_size), right.slice(b, block_size))
                for a, b in offsets
            )

        ref_tiles_sql = "sequence(0, host_tiles - 1)"
        query_tiles_sql = "sequence(0, guest_tiles - 1)"
        if band_width:
            offsets_sql = f"sequence(0, least({band_width}, host_tiles) - 1)"
            ref_tiles_sql = (
                f"transform({offsets_sql}, i -> pmod(block + i, host_tiles))"
            )
            candidates_sql = "sequence(pmod(block - i, host_tiles), guest_tiles + host_tiles, host_tiles)"
            query_tiles_sql = f"filter(flatten(transform({offsets_sql}, i -> {candidates_sql})), sender -> sender < guest_tiles)"
        left = assign_tiles(query_rows, "guest_tiles", ref_tiles_sql)
        right = assign_tiles(ref_rows, "host_tiles", query_tiles_sql)
        return map_block_pairs(left, right, apply_blockwise, schema, ["region"])

    def _tiles(self, table: Sized, tile_size: int) -> Column:
        """Return the number of tiles that each row's region is hash-partitioned into."""
        load_by_region = {0: table.rows}
        if self.is_divided:
            load = F.sum("load") if "load" in table.df.columns else F.count("*")
            load_by_region = dict(table.df.groupBy("region").agg(load).collect())
        region_ids = range(len(self.pivots) if self.is_divided else 1)
        counts_sql = ", ".join(
            f"{max(1, math.ceil(load_by_region.get(region, 0) / tile_size))}L"
            for region in region_ids
        )
        return expr(f"array({counts_sql})[region]")


def _block_count(points: Sized) -> int:
    return max(1, math.ceil(points.rows / limits.BLOCK_POINTS))


def _choose_pivots(points: DataFrame, count: int, metric: str) -> np.ndarray:
    """Pick pivots by farthest-first traversal of a bounded sample, then move each to the mean of its samples."""
    sample_df = (
        points.orderBy(xxhash64("first_id"))
        .select("features")
        .limit(count * _SAMPLES_PER_PIVOT)
    )
    sample = vectors_to_matrix(sample_df.toArrow()["features"])
    sample = l2_normalize(sample) if metric == "cosine" else sample
    min_distances = np.full(len(sample), np.inf)
    assignments = np.zeros(len(sample), np.int64)
    for pivot in range(count):
        distances = _distances_to_pivots(
            sample, sample[[min_distances.argmax()]], metric
        )[:, 0]
        assignments[distances < min_distances] = pivot
        min_distances = np.minimum(min_distances, distances)
    return np.stack(
        [sample[assignments == pivot].mean(axis=0) for pivot in np.unique(assignments)]
    )


def _distances_to_pivots(
    vectors: np.ndarray, pivots: np.ndarray, metric: str
) -> np.ndarray:
    """Compute distances to the pivots, using chord distance for cosine, which violates the triangle inequality."""
    return (
        pairwise_distances(l2_normalize(vectors), pivots)
        if metric == "cosine"
        else pairwise_distances(vectors, pivots, metric)
    )
