"""Column expressions for distances and grid cells."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    rint,
)

from segmill import limits
from segmill.functions.arrays import vectors_to_matrix, squared_distances

# Expressions with up to this many terms, or this many array lookups, are inlined because Spark
# has no codegen for higher-order functions.
_MAX_INLINE_TERMS = 64
_MAX_INLINE_LOOKUPS = 20

# Vectors up to this length use one grouping or join key per coordinate.
_MAX_KEY_DIMS = 32

# Bound of the non-uniform grid on either side of zero, equal to about 1e22 standard deviations.
_GRID_HALF_WIDTH = 7.9


def planar_distance_sql(dx: str, dy: str, metric: str) -> str:
    """Build the SQL expression for the Euclidean or Manhattan length of the offset (dx, dy)."""
    if metric == "manhattan":
        return f"(abs({dx}) + abs({dy}))"
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


def squared_distance_sql(a: str, b: str, dims: int) -> str:
    """Build the SQL expression for the squared Euclidean distance between two vectors."""
    if dims > _MAX_INLINE_TERMS:
        return f"aggregate(zip_with({a}, {b}, (p, q) -> pow(p - q, 2)), 0D, (s, t) -> s + t)"
    return "(" + " + ".join(f"pow({a}[{i}] - {b}[{i}], 2)" for i in range(dims)) + ")"


def vector_key_columns(vector_col: str, dims: int | None) -> dict[str, Column]:
    """Return the grouping or join keys for a vector column, as a mapping of name to column.

    Spark has no codegen for keys that are arrays of doubles, so short vectors are split into scalar columns.
    """
    if dims is None or dims > _MAX_KEY_DIMS:
        return {"_key": col(vector_col)}
    return {f"_key{axis}": expr(f"{vector_col}[{axis}]") for axis in range(dims)}


def weighted_mean(vector_col: str, weight_col: str, dims: int) -> Column:
    """Aggregate a vector column to its element-wise mean, weighted by ``weight_col``."""
    means = ", ".join(
        f"sum({weight_col} * {vector_col}[{i}]) / sum({weight_col})"
        for i in range(dims)
    )
    return expr(f"array({means})")


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp a value to [low, high]. Clamping a mean to its input range keeps it exact for constant inputs."""
    return least(greatest(value, low), high)


def exact_mean(vector_col: str, dims: int) -> Column:
    """Aggregate a vector column to its element-wise mean; constant coordinates keep their exact value."""
    coords = [col(vector_col)[axis] for axis in range(dims)]
    return array(*(clamp(avg(coord), F.min(coord), F.max(coord)) for coord in coords))


def nonuniform_grid_cell(z_score: Column, step: float) -> Column:
    """Bin a standardized coordinate on a non-uniform grid of at most ``16 / step`` cells.

    Cells are ``step`` wide near zero and grow increasingly wide further out. This gives fine resolution
    for the bulk of a distribution while keeping the cell count bounded for heavy tails.
    """
    transformed = 2 * asinh(asinh(z_score) / 2)
    return rint(
        greatest(least(transformed, lit(_GRID_HALF_WIDTH)), lit(-_GRID_HALF_WIDTH))
        / step
    )


def nearest_center(
    vector_sql: str, centers: np.ndarray, segment_ids: Sequence[int] = ()
) -> Column:
    """Return a struct of the ``squared`` distance to the nearest center and that center's ``segment``.

    ``vector_sql`` is a SQL expression for the point. ``segment_ids`` holds the id of each center in
    ascending order and defaults to 0, 1, and so on. Ties resolve to the lowest id.
    """
    segment_ids = list(segment_ids) or list(range(len(centers)))
    if centers.size > _MAX_INLINE_TERMS:
        return _make_nearest_center_udf(centers, np.array(segment_ids, dtype=np.int32))(
            expr(vector_sql)
        )
    candidates = []
    for segment_id, center in zip(segment_ids, centers.tolist(), strict=True):
        terms = " + ".join(
            f"pow({vector_sql}[{i}] - {value!r}D, 2)" for i, value in enumerate(center)
        )
        candidates.append(f"named_struct('squared', {terms}, 'segment', {segment_id})")
    return expr(
        f"least({', '.join(candidates)})" if len(candidates) > 1 else candidates[0]
    )


def nearest_center_from_array(
    vector_sql: str, centers_col: str, dims: int, max_centers: int
) -> Column:
    """Like ``nearest_center``, but read the centers from a flattened, row-major array column.

    A center's index is its segment id. Centers with a null coordinate are skipped.
    """

    def center_distance_sql(index):
        terms = (
            f"pow({vector_sql}[{i}] - get({centers_col}, {index} * {dims} + {i}), 2)"
            for i in range(dims)
        )
        return " + ".join(terms)

    if 0 < max_centers * dims <= _MAX_INLINE_LOOKUPS:
        distances = f"array({', '.join(map(center_distance_sql, range(max_centers)))})"
    else:
        distances = f"transform(sequence(0, {max_centers}), place -> {center_distance_sql('place')})"
    min_distance = f"array_min({distances})"
    return expr(
        f"struct({min_distance} AS squared, int(array_position({distances}, {min_distance}) - 1) AS segment)"
    )


def _make_nearest_center_udf(centers: np.ndarray, segment_ids: np.ndarray):
    @arrow_udf("squared double, segment int")
    def nearest_center_udf(vectors: pa.Array) -> pa.Array:
        points = vectors_to_matrix(vectors)
        min_distances, nearest_indices = [], []
        for start in range(0, len(points), limits.BLOCK_POINTS):
            distances = squared_distances(
                points[start : start + limits.BLOCK_POINTS], centers
            )
            min_distances.append(distances.min(axis=1))
            nearest_indices.append(distances.argmin(axis=1))
        columns = [
            np.concatenate(min_distances),
            segment_ids[np.concatenate(nearest_indices)],
        ]
        return pa.StructArray.from_arrays(columns, ["squared", "segment"])

    return nearest_center_udf
