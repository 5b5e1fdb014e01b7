"""Weighted sums of pairwise distances between 2D points, computed in near-linear time.

Points are partitioned into a quadtree with bounded leaf size. Near-field distances, to adjacent
leaves, are computed directly. In the far field, distance is a smooth function over a cell, so the
cell's points can be replaced by weights on a fixed grid of Chebyshev nodes (Fong and Darve, 2009).
At the interpolation order used here, the sums match a brute-force computation to about twelve
digits, while each leaf interacts with a few hundred cells instead of all other points.
"""

import math
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from segmill import limits
from segmill.functions.arrays import matrix_to_vectors, iter_squared_distance_chunks
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, spread, materialize

# Number of Chebyshev nodes per axis, their coordinates in [-1, 1]^2, and their Lagrange basis coefficients.
_CHEBYSHEV_ORDER = 13
_CHEBYSHEV_ROOTS = chebyshev.chebpts1(_CHEBYSHEV_ORDER)
_CHEBYSHEV_NODES = np.array(list(product(_CHEBYSHEV_ROOTS, repeat=2)))
_INVERSE_VANDERMONDE = np.linalg.inv(
    chebyshev.chebvander(_CHEBYSHEV_ROOTS, _CHEBYSHEV_ORDER - 1)
)

_CELL_INDEX_COLUMNS = ["level", "cx", "cy"]
_CELL_KEY = ["sheet", *_CELL_INDEX_COLUMNS]
_CELL_INDEX_STRUCT = "struct(level, cx, cy)"

# Beyond this depth, cell width is comparable to the floating-point error of the coordinates.
_MAX_DEPTH = 48

# Leaves more than this many levels below a target are handled in separate tasks.
_SHARED_LEVELS = 3

CellIndex = tuple[int, int, int]


def compute_distance_sums(entries: DataFrame, num_columns: int) -> DataFrame:
    """Sum the ``share``-weighted distances from each distinct point to all others, per ``column``.

    ``entries`` has ``sheet``, ``x``, ``y``, a ``column`` index less than ``num_columns`` and a
    ``share`` weight. Each ``sheet`` is an independent point set. The result has ``sheet``, ``x``,
    ``y`` and ``sums``, an array of length ``num_columns``.
    """
    entries = materialize(entries, reach=expr("max(greatest(abs(x), abs(y)))"))
    radius = 2.0 ** math.frexp(entries.figures["reach"] or 1.0)[1]
    leaves = _build_leaves(entries, radius)
    leaf_row_width = 4 * entries.rows // max(leaves.rows, 1) + 1
    leaf_keys = materialize(leaves.df.select(*_CELL_KEY)).compact

    neighbor_cells = _neighborhood_cells(leaf_keys)
    node_weights = _node_weights(leaves, radius)
    far_field = lookup_join(
        neighbor_cells.filter("NOT touches"),
        node_weights,
        _CELL_KEY,
        width=len(_CHEBYSHEV_NODES) * num_columns,
    )
    near_field = materialize(
        _near_field_leaves(leaf_keys, neighbor_cells.filter("touches"))
    ).compact
    sources = lookup_join(
        near_field, leaves, _CELL_KEY, width=leaf_row_width
    ).unionByName(far_field.withColumn("task", col("target")), allowMissingColumns=True)
    tasks = (
        near_field.select("sheet", "target", "task")
        .distinct()
        .selectExpr("*", "target.*")
    )
    targets = lookup_join(tasks, leaves, _CELL_KEY, width=leaf_row_width)

    def group_by_task(df):
        keyed = df.withColumn(
            "task", expr("to_json(struct(sheet, target, task))")
        ).drop("target")
        return spread(keyed.toDF(*keyed.columns), "task").groupBy("task")

    schema = "sheet long, x double, y double, sums array<double>"
    cogrouped = group_by_task(targets).cogroup(group_by_task(sources))
    partial_sums = cogrouped.applyInArrow(
        lambda target, cells: _sum_distances(target, cells, radius, num_columns), schema
    )
    totals_sql = ", ".join(f"sum(sums[{column}])" for column in range(num_columns))
    return partial_sums.groupBy("sheet", "x", "y").agg(
        expr(f"array({totals_sql}) AS sums")
    )


def _explode_ancestors(cells: DataFrame) -> DataFrame:
    """Explode each row into one row for its own cell and one for each ancestor cell."""
    exploded = cells.selectExpr("*", "explode(sequence(0, level)) AS up")
    ancestor_exprs = {
        "level": "level - up",
        "cx": "shiftright(cx, up)",
        "cy": "shiftright(cy, up)",
    }
    return exploded.withColumns(
        {name: expr(sql) for name, sql in ancestor_exprs.items()}
    ).drop("up")


def _build_leaves(entries: Sized, radius: float) -> Sized:
    """Return the largest cells with at most ``BLOCK_POINTS`` distinct points, with their packed ``entries``."""
    depth = int(math.log(max(entries.rows / limits.BLOCK_POINTS, 1), 4))
    has_oversized_cells = True
    while has_oversized_cells and depth < _MAX_DEPTH:
        depth = min(depth + 5, _MAX_DEPTH)
        cell_width = 2 * radius / 2**depth
        index_exprs = [
            f"floor({axis} / {cell_width!r}D) + {2 ** (depth - 1)} AS c{axis}"
            for axis in "xy"
        ]
        indexed_entries = entries.df.selectExpr("*", f"{depth} AS level", *index_exprs)
        finest_counts = (
            indexed_entries.select(*_CELL_KEY, "x", "y")
            .distinct()
            .groupBy(*_CELL_KEY)
            .count()
        )
        cell_sizes = (
            _explode_ancestors(finest_counts)
            .groupBy(*_CELL_KEY)
            .agg(F.sum("count").alias("size"))
        )
        cells = materialize(
            cell_sizes, fullest=expr(f"nvl(max(if(level = {depth}, size, 0)), 0)")
        )
        has_oversized_cells = cells.figures["fullest"] > limits.BLOCK_POINTS

    sibling_window = "PARTITION BY sheet, level, shiftright(cx, 1), shiftright(cy, 1)"
    leaves = cells.compact.selectExpr(
        "*", f"sum(size) OVER ({sibling_window}) AS parent_size"
    ).filter(
        f"(size <= {limits.BLOCK_POINTS} OR level = {depth}) "
        f"AND (parent_size > {limits.BLOCK_POINTS} OR level = 0)"
    )
    leaf_entries = lookup_join(
        _explode_ancestors(indexed_entries),
        cells.derive(leaves.select(*_CELL_KEY)),
        _CELL_KEY,
    )
    packed_entries = expr(
        "flatten(collect_list(array(x, y, column, share))) AS entries"
    )
    return materialize(
        spread(leaf_entries, *_CELL_KEY).groupBy(*_CELL_KEY).agg(packed_entries)
    )


def _neighborhood_cells(leaves: DataFrame) -> DataFrame:
    """For each ``target`` leaf and level, list the up to 36 cells whose parents touch its ancestor's parent.

    Cells not adjacent to that ancestor are far enough away to be approximated. The remaining points
    lie in adjacent cells and are handled at a deeper level.
    """
    ancestors = _explode_ancestors(
        leaves.selectExpr("*", f"{_CELL_INDEX_STRUCT} AS target")
    )
    for axis in "xy":
        first_sibling_sql = f"2 * shiftright(c{axis}, 1)"
        range_sql = f"sequence(greatest({first_sibling_sql} - 2, 0), least({first_sibling_sql} + 3, shiftleft(1L, level) - 1))"
        ancestors = ancestors.selectExpr("*", f"explode({range_sql}) AS other_{axis}")
    is_adjacent_sql = "abs(other_x - cx) <= 1 AND abs(other_y - cy) <= 1 AS touches"
    return ancestors.selectExpr(
        "sheet", "level", "target", is_adjacent_sql, "other_x AS cx", "other_y AS cy"
    )


def _near_field_leaves(leaves: DataFrame, adjacent_cells: DataFrame) -> DataFrame:
    """Return each target's near-field leaves, whose distances are computed directly, with their ``task`` key."""
    coarser_leaves = adjacent_cells.join(leaves, _CELL_KEY).select(*_CELL_KEY, "target")
    ancestors = _explode_ancestors(
        leaves.selectExpr("*", f"{_CELL_INDEX_STRUCT} AS source")
    )
    finer_leaves = ancestors.filter("level < source.level").join(
        adjacent_cells.filter("level = target.level"), _CELL_KEY
    )
    ancestor_index_sql = ", ".join(
        f"shiftright({axis}, {_SHARED_LEVELS}) AS {axis}" for axis in ("cx", "cy")
    )
    task_sql = f"if(level > target.level + {_SHARED_LEVELS}, struct(level, {ancestor_index_sql}), target) AS task"
    return coarser_leaves.union(
        finer_leaves.select("sheet", "source.*", "target")
    ).selectExpr("*", task_sql)


def _node_weights(leaves: Sized, radius: float) -> Sized:
    """Return the ``columns`` present in each cell and their ``weights`` at the cell's Chebyshev nodes."""
    schema = (
        "sheet long, level long, cx long, cy long, column long, weights array<double>"
    )
    partial_weights = leaves.df.mapInArrow(
        partial(_project_onto_nodes, radius=radius), schema
    )
    nodes = partial_weights.selectExpr(
        "sheet", "int(level) AS level", "cx", "cy", "column", "posexplode(weights)"
    )
    node_totals = nodes.groupBy(*_CELL_KEY, "column", "pos").agg(
        F.sum("col").alias("weight")
    )
    columns = expr("sort_array(collect_set(column)) AS columns")
    weights = expr(
        "sort_array(collect_list(struct(pos, column, weight))).weight AS weights"
    )
    return materialize(node_totals.groupBy(*_CELL_KEY).agg(columns, weights))


def _project_onto_nodes(batches, radius: float):
    """Project each leaf's point weights onto its own and its ancestors' nodes, pre-aggregating per batch."""
    for batch in batches:
        totals = {}
        for leaf, packed_entries in zip(
            batch.select(_CELL_KEY).to_pylist(), batch["entries"], strict=True
        ):
            points, columns, point_weights = _unpack_leaf(packed_entries)
            for levels_up in range(leaf["level"] - 1):
                cell_index = (
                    leaf["level"] - levels_up,
                    leaf["cx"] >> levels_up,
                    leaf["cy"] >> levels_up,
                )
                projected = point_weights.T @ _interpolation_weights(
                    points, cell_index, radius
                )
                for column, weights in zip(columns, projected, strict=True):
                    key = (leaf["sheet"], *cell_index, column)
                    totals[key] = totals.get(key, 0) + weights
        if totals:
            keys = np.array(list(totals)).T
            weights = matrix_to_vectors(np.stack(list(totals.values())))
            yield pa.record_batch([*keys, weights], [*_CELL_KEY, "column", "weights"])


def _sum_distances(
    target: pa.Table, sources: pa.Table, radius: float, num_columns: int
) -> pa.Table:
    """Compute partial distance sums for one target leaf from the given near-field leaves and far-field cells."""
    points, _, _ = _unpack_leaf(target["entries"][0])
    (target_index,) = _cell_indices(target)
    target_nodes = _node_points(target_index, radius)
    near_sums = np.zeros((len(points), num_columns))
    far_sums = np.zeros((len(_CHEBYSHEV_NODES), num_columns))
    for row, source_index in enumerate(_cell_indices(sources)):
        if sources["entries"][row].is_valid:
            _accumulate_distances(
                near_sums, points, *_unpack_leaf(sources["entries"][row])
            )
        else:
            columns, weights = (
                sources[name][row].values.to_numpy() for name in ("columns", "weights")
            )
            node_weights = weights.reshape(len(_CHEBYSHEV_NODES), -1)
            _accumulate_distances(
                far_sums,
                target_nodes,
                _node_points(source_index, radius),
                columns,
                node_weights,
            )
    sums = near_sums + _interpolation_weights(points, target_index, radius) @ far_sums
    sheet_ids = pa.repeat(target["sheet"][0], len(points))
    return pa.table(
        {
            "sheet": sheet_ids,
            "x": points[:, 0],
            "y": points[:, 1],
            "sums": matrix_to_vectors(sums),
        }
    )


def _accumulate_distances(
    sums: np.ndarray,
    target_points: np.ndarray,
    source_points: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
) -> None:
    chunks = iter_squared_distance_chunks(target_points, source_points)
    sums[:, columns] += np.concatenate(
        [np.sqrt(chunk, out=chunk) @ weights for _, chunk in chunks]
    )


def _unpack_leaf(
    packed_entries: pa.ListScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a leaf into its distinct points, its distinct columns and a (points, columns) weight matrix."""
    x, y, column, share = packed_entries.values.to_numpy().reshape(-1, 4).T
    points, point_indices = np.unique(x + 1j * y, return_inverse=True)
    columns, column_indices = np.unique(column.astype(np.int64), return_inverse=True)
    weights = np.bincount(
        point_indices * len(columns) + column_indices, share, len(points) * len(columns)
    )
    return (
        np.column_stack([points.real, points.imag]),
        columns,
        weights.reshape(len(points), -1),
    )


def _cell_indices(cells: pa.Table) -> list[CellIndex]:
    return list(
        zip(*(cells[name].to_pylist() for name in _CELL_INDEX_COLUMNS), strict=True)
    )


def _cell_geometry(cell_index: CellIndex, radius: float) -> tuple[np.ndarray, float]:
    """Return a cell's center and half-width."""
    level, *grid_coords = cell_index
    half_width = radius / 2**level
    return (2 * np.array(grid_coords) + 1 - 2**level) * half_width, half_width


def _node_points(cell_index: CellIndex, radius: float) -> np.ndarray:
    center, half_width = _cell_geometry(cell_index, radius)
    return center + half_width * _CHEBYSHEV_NODES


def _interpolation_weights(
    points: np.ndarray, cell_index: CellIndex, radius: float
) -> np.ndarray:
    """Return the (points, nodes) weight matrix that interpolates a smooth function from the cell's nodes."""
    center, half_width = _cell_geometry(cell_index, radius)
    x_basis, y_basis = (
        chebyshev.chebvander((points - center).T / half_width, _CHEBYSHEV_ORDER - 1)
        @ _INVERSE_VANDERMONDE
    )
    return (x_basis[:, :, None] * y_basis[:, None, :]).reshape(len(points), -1)
