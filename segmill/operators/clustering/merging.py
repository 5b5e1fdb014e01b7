"""Agglomerative clustering of weighted points with Ward, complete or average linkage.

While there are too many groups for one linkage matrix, each round finds every group's nearest neighbor and
merges all mutual pairs at once. These linkages are reducible (a merge never brings a third group closer), so
the hierarchy is the same as when merging one pair at a time.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    flatten,
    greatest,
    least,
    min_by,
)

from segmill import limits
from segmill.functions.arrays import (
    vectors_to_matrix,
    matrix_to_vectors,
    pairwise_distances,
    points_and_weights,
    squared_distances,
)
from segmill.functions.geometry import weighted_mean
from segmill.operators.clustering.regions import Regions
from segmill.operators.clustering.settings import Settings
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, checkpoint, materialize, union_all

# Number of pairwise member distances to compute per chunk.
_CHUNK_ELEMENTS = 65_536

_MERGES_SCHEMA = "a long, b long, height double"


def compute_merges(points: Sized, dims: int, settings: Settings) -> DataFrame:
    """Return one row per merge, with its ``height`` and the ``first_id`` of a point on each side (``a``, ``b``).

    With the cosine metric, the input points are means of unit vectors.
    """
    groups_df = points.df.selectExpr("first_id", "features", "weight", "1L AS load")
    if needs_members := not _is_centroid_based_linkage(settings):
        groups_df = groups_df.selectExpr(
            "*", "array(array_append(features, double(weight))) AS members"
        )
    groups = points.derive(groups_df)
    count = points.rows
    merges = []
    while count > limits.MATRIX_GROUPS:
        pairs = _find_mutual_nearest_pairs(groups, settings)
        merges.append(pairs.df)
        count -= pairs.rows
        groups = Sized(
            checkpoint(_merged(groups.df, pairs, dims)),
            points.rows if needs_members else count,
        )
    return union_all([*merges, _merge_remaining_groups(groups, count, settings)])


def _is_centroid_based_linkage(settings: Settings) -> bool:
    return settings.linkage == "ward" or (settings.linkage, settings.metric) == (
        "average",
        "cosine",
    )


def _find_mutual_nearest_pairs(groups: Sized, settings: Settings) -> Sized:
    """Find the pairs of groups that are mutual nearest neighbors."""

    def find_nearest_in_block(left, right):
        heights = _compute_linkage_matrix(left, right, settings)
        neighbor_ids = right["first_id"].take(heights.argmin(axis=1))
        return pa.table(
            {
                "first_id": left["first_id"],
                "other": neighbor_ids,
                "height": heights.min(axis=1),
            }
        )

    def find_nearest_neighbors(queries):
        candidates = regions.compare(
            queries,
            regions.points,
            find_nearest_in_block,
            "first_id long, other long, height double",
        )
        aggregations = min_by("other", "height").alias("other"), F.min("height").alias(
            "height"
        )
        return candidates.groupBy("first_id").agg(*aggregations)

    regions = Regions.of(
        groups, "manhattan" if settings.metric == "manhattan" else "euclidean"
    )
    neighbors = find_nearest_neighbors(regions.at_home(regions.points))
    if regions.is_divided:
        # A group whose centroid is outside this radius cannot be closer than the nearest neighbor in the same region.
        radius_sql = (
            "sqrt(2 * abs(height))"
            if settings.linkage == "ward" or settings.metric == "cosine"
            else "height"
        )
        neighbors = find_nearest_neighbors(
            regions.within(
                groups.derive(regions.points.df.join(neighbors, "first_id")),
                expr(radius_sql),
            )
        )
    pair_keys = least("first_id", "other").alias("a"), greatest(
        "first_id", "other"
    ).alias("b")
    pairs = neighbors.groupBy(*pair_keys).agg(
        F.min("height").alias("height"), F.count("*").alias("votes")
    )
    mutual_pairs = materialize(pairs.filter("votes = 2").drop("votes"))
    # Exact ties can leave no mutual pairs, but the pair with the lowest height is always safe to merge.
    return (
        mutual_pairs
        if mutual_pairs.rows
        else materialize(pairs.drop("votes").orderBy("height", "a", "b").limit(1))
    )


def _merged(groups: DataFrame, pairs: Sized, dims: int) -> DataFrame:
    id_mapping = pairs.derive(pairs.df.selectExpr("b AS first_id", "a AS target"))
    aggregations = [
        weighted_mean("features", "weight", dims).alias("features"),
        F.sum("weight").alias("weight"),
    ]
    if "members" in groups.columns:
        aggregations += [
            F.sum("load").alias("load"),
            flatten(collect_list("members")).alias("members"),
        ]
    else:
        aggregations.append(F.max("load").alias("load"))
    joined = lookup_join(groups, id_mapping, ["first_id"], "left", width=2)
    return joined.groupBy(coalesce("target", "first_id").alias("first_id")).agg(
        *aggregations
    )


def _merge_remaining_groups(groups: Sized, count: int, settings: Settings) -> DataFrame:
    """Merge a bounded number of groups in one task, computing the matrix in parallel if they have many members."""

    def compute_matrix_block(left, right):
        other_ids = np.tile(right["first_id"].to_numpy(), (len(left), 1))
        columns = {
            "others": matrix_to_vectors(other_ids),
            "heights": matrix_to_vectors(
                _compute_linkage_matrix(left, right, settings)
            ),
        }
        return pa.table(
            {"first_id": left["first_id"], "weight": left["weight"], **columns}
        )

    def merge_from_groups(batches):
        table = pa.Table.from_batches(list(batches))
        return merge_from_blocks([compute_matrix_block(table, table)])

    merge_from_blocks = partial(
        _assemble_and_merge, count=count, linkage=settings.linkage
    )
    if groups.rows <= limits.MATRIX_GROUPS:
        return groups.df.coalesce(1).mapInArrow(merge_from_groups, _MERGES_SCHEMA)
    single_region = Regions.undivided(groups, settings.metric)
    schema = "first_id long, weight long, others array<long>, heights array<double>"
    blocks = single_region.compare(
        single_region.at_home(single_region.points),
        single_region.points,
        compute_matrix_block,
        schema,
    )
    return blocks.repartition(1).mapInArrow(merge_from_blocks, _MERGES_SCHEMA)


def _compute_linkage_matrix(
    left: pa.Table, right: pa.Table, settings: Settings
) -> np.ndarray:
    """Compute linkage distances between all left and right groups, with self-distances set to infinity."""
    (left_means, left_sizes), (right_means, right_sizes) = map(
        points_and_weights, (left, right)
    )
    if settings.linkage == "ward":
        heights = squared_distances(left_means, right_means) / (
            1 / left_sizes[:, None] + 1 / right_sizes
        )
    elif _is_centroid_based_linkage(settings):
        heights = _centroid_distances(left_means, right_means, settings.metric)
    elif settings.linkage == "average":
        heights = _aggregate_member_distances(
            left, right, settings.metric, np.add
        ) / np.outer(left_sizes, right_sizes)
    else:
        heights = _aggregate_member_distances(left, right, settings.metric, np.maximum)
    heights[left["first_id"].to_numpy()[:, None] == right["first_id"].to_numpy()] = (
        np.inf
    )
    return heights


def _centroid_distances(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Compute pairwise distances. For means of unit vectors, 1 - dot product is the exact mean cosine distance."""
    return (
        1 - left @ right.T
        if metric == "cosine"
        else pairwise_distances(left, right, metric)
    )


def _aggregate_member_distances(
    left: pa.Table, right: pa.Table, metric: str, reducer: np.ufunc
) -> np.ndarray:
    """Compute the maximum or weighted sum of member distances for each pair of groups."""
    member_lists = [side["members"].combine_chunks() for side in (left, right)]
    left_members, right_members = (
        vectors_to_matrix(members.flatten()) for members in member_lists
    )
    left_group_indices, right_group_indices = (
        members.value_parent_indices().to_numpy() for members in member_lists
    )
    column_offsets = np.unique(right_group_indices, return_index=True)[1]
    result = np.zeros((len(left), len(right)))
    chunk_size = max(1, _CHUNK_ELEMENTS // len(right_members))
    for start in range(0, len(left_members), chunk_size):
        chunk = left_members[start : start + chunk_size]
        distances = _centroid_distances(chunk[:, :-1], right_members[:, :-1], metric)
        if reducer is np.add:
            distances *= chunk[:, -1:] * right_members[:, -1]
        groups, row_offsets = np.unique(
            left_group_indices[start : start + chunk_size], return_index=True
        )
        distances = (
            reducer.reduceat(distances, column_offsets, axis=1)
            if len(right_members) > len(right)
            else distances
        )
        distances = (
            reducer.reduceat(distances, row_offsets, axis=0)
            if len(chunk) > len(groups)
            else distances
        )
        result[groups] = reducer(result[groups], distances)
    return result


def _assemble_and_merge(
    parts: Iterable, count: int, linkage: str
) -> Iterator[pa.RecordBatch]:
    """Assemble the linkage matrix of ``count`` groups from partial rows and compute all merges."""
    parts = [pa.table(part) for part in parts]
    ids = np.unique(np.concatenate([part["first_id"].to_numpy() for part in parts]))
    matrix = np.empty((count, count))
    sizes = np.empty(count)
    for part in parts:
        row_indices = np.searchsorted(ids, part["first_id"].to_numpy())
        sizes[row_indices] = part["weight"].to_numpy()
        for row_index, other_ids, heights in zip(
            row_indices, part["others"], part["heights"], strict=True
        ):
            matrix[row_index, np.searchsorted(ids, other_ids.values.to_numpy())] = (
                heights.values.to_numpy()
            )
    a, b, heights = map(
        np.array, zip(*_nearest_neighbor_chain(matrix, sizes, linkage), strict=True)
    )
    yield pa.record_batch({"a": ids[a], "b": ids[b], "height": heights})


def _nearest_neighbor_chain(
    matrix: np.ndarray, sizes: np.ndarray, linkage: str
) -> Iterator[tuple]:
    """Yield merges using the nearest-neighbor chain algorithm with Lance-Williams distance updates."""
    chain, inactive_mask = [], np.zeros(len(matrix))
    for _ in range(len(matrix) - 1):
        chain = chain or [0]
        while True:
            distances = matrix[chain[-1]] + inactive_mask
            nearest = distances.argmin()
            if len(chain) > 1 and distances[chain[-2]] <= distances[nearest]:
                break
            chain.append(nearest)
        a, b = sorted([chain.pop(), chain.pop()])
        height = matrix[a, b]
        merged_size = sizes[a] + sizes[b]
        if linkage == "ward":
            merged_distances = (sizes + sizes[a]) * matrix[a] + (
                sizes + sizes[b]
            ) * matrix[b]
            merged_distances = (merged_distances - sizes * height) / (
                sizes + merged_size
            )
        elif linkage == "average":
            merged_distances = (
                sizes[a] * matrix[a] + sizes[b] * matrix[b]
            ) / merged_size
        else:
            merged_distances = np.maximum(matrix[a], matrix[b])
        matrix[a] = matrix[:, a] = merged_distances
        sizes[a], inactive_mask[b] = merged_size, np.inf
        yield a, b, height
