"""Compute exact minimum distances between 2D point sets without comparing all point pairs.

Each set is summarized by its extreme points in eight directions. For two sets, the bounding boxes
give a lower bound on the distance and the opposing extreme points give an upper bound. Unresolved
pairs are split into subcells, and subcell pairs that cannot hold the minimum are pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from segmill.functions.geometry import planar_distance_sql
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, materialize, union_all

LINK_KEYS = ["group", "a", "b"]
_SET_PAIR_COLUMNS = ["node_a", "rim_a", "node_b", "rim_b"]

# Extreme point directions, counterclockwise from east; opposite directions are four indices apart.
_DIRECTIONS = ("x", "x + y", "y", "y - x", "-x", "-x - y", "-y", "x - y")
_EAST, _NORTH, _WEST, _SOUTH = 0, 2, 4, 6
_AXES = {"x": (_WEST, _EAST), "y": (_SOUTH, _NORTH)}

# Number of subcells per axis when splitting an unresolved bounding box.
_SPLITS_PER_AXIS = 8


def extreme_points() -> Column:
    """Aggregate the ``x`` and ``y`` columns into ``rim``, the extreme point in each direction."""
    # Both max_by calls see the same rows in the same order, so ties resolve to the same point.
    # Aggregating each coordinate separately keeps this a hash aggregation.
    extremes = ", ".join(
        f"struct(max_by(x, {direction}) AS x, max_by(y, {direction}) AS y)"
        for direction in _DIRECTIONS
    )
    return expr(f"array({extremes}) AS rim")


def with_distance_bounds(pairs: DataFrame, metric: str) -> Sized:
    """Add ``lower`` and ``upper`` distance bounds and materialize the pairs that may be within ``horizon``.

    The point set columns are nulled unless a pair is still ``uncertain``. The number of such pairs
    is recorded in ``figures["uncertain"]``.
    """
    bounded = pairs.selectExpr(
        *LINK_KEYS,
        "horizon",
        "enough",
        *_SET_PAIR_COLUMNS,
        *_distance_bounds_sql(metric),
    ).filter("lower <= horizon")
    flagged = bounded.withColumn("uncertain", expr("lower < upper AND upper > enough"))
    trimmed = flagged.withColumns(
        {name: expr(f"if(uncertain, {name}, NULL)") for name in _SET_PAIR_COLUMNS}
    )
    return materialize(trimmed, uncertain=count_if("uncertain"))


def closest_distances(pairs: DataFrame, points: DataFrame, metric: str) -> DataFrame:
    """Return the minimum ``distance`` for each link that has two points within its ``horizon``.

    ``points`` has ``x``, ``y`` and the point set ID ``node``, an array of bigint. Each row of
    ``pairs`` has a link key (``group``, ``a``, ``b``) and two candidate point sets, given by
    ``node_a``, ``rim_a``, ``node_b`` and ``rim_b``. Distances above ``horizon`` are ignored,
    and the search for a link stops early once it finds a distance of at most ``enough``.
    """
    upper_bounds = []
    while True:
        bounded = with_distance_bounds(pairs, metric)
        upper_bounds.append(
            bounded.derive(
                bounded.df.filter("upper <= horizon").select(*LINK_KEYS, "upper")
            )
        )
        if not bounded.figures["uncertain"]:
            break
        best_bounds = bounded.compact.groupBy(*LINK_KEYS).agg(
            F.min("upper").alias("best")
        )
        unresolved = materialize(
            bounded.compact.join(best_bounds, LINK_KEYS).filter(
                "lower < best AND best > enough"
            )
        )
        if not unresolved.rows:
            break
        sides_sql = "array(struct(node_a AS node, rim_a AS rim), struct(node_b AS node, rim_b AS rim))"
        parents = unresolved.derive(
            unresolved.compact.selectExpr(f"inline({sides_sql})").distinct(), 2
        )
        subcell_points = materialize(
            lookup_join(points, parents, ["node"], width=32).selectExpr(
                "x", "y", _subcell_id_sql()
            )
        )
        points = subcell_points.df
        pairs = _expand_to_subcell_pairs(
            unresolved.compact,
            subcell_points.compact.groupBy("node").agg(extreme_points()),
        )
    candidates = Sized(
        union_all(bounds.df for bounds in upper_bounds),
        sum(bounds.rows for bounds in upper_bounds),
    )
    return candidates.compact.groupBy(*LINK_KEYS).agg(F.min("upper").alias("distance"))


def _distance_bounds_sql(metric: str) -> list[str]:
    axis_gaps = [
        f"greatest(0D, rim_a[{low}].{axis} - rim_b[{high}].{axis}, "
        f"rim_b[{low}].{axis} - rim_a[{high}].{axis})"
        for axis, (low, high) in _AXES.items()
    ]
    extreme_distances = [
        planar_distance_sql(
            *(f"rim_a[{i}].{axis} - rim_b[{(i + 4) % 8}].{axis}" for axis in _AXES),
            metric,
        )
        for i in range(len(_DIRECTIONS))
    ]
    return [
        f"{planar_distance_sql(*axis_gaps, metric)} AS lower",
        f"least({', '.join(extreme_distances)}) AS upper",
    ]


def _subcell_id_sql() -> str:
    """Build the SQL expression for a point's subcell ID within its set's bounding box."""
    axis_indices = [
        f"nvl(floor(try_divide({axis} - rim[{low}].{axis}, rim[{high}].{axis} - rim[{low}].{axis})"
        f" * {_SPLITS_PER_AXIS}), 0)"
        for axis, (low, high) in _AXES.items()
    ]
    return f"array_append(node, {axis_indices[0]} * {_SPLITS_PER_AXIS + 1} + {axis_indices[1]}) AS node"


def _expand_to_subcell_pairs(unresolved: DataFrame, subcells: DataFrame) -> DataFrame:
    pairs = unresolved.selectExpr(
        *LINK_KEYS,
        "least(horizon, best) AS horizon",
        "enough",
        "node_a AS of_a",
        "node_b AS of_b",
    )
    for side in "ab":
        parent_id_sql = f"slice(node, 1, size(node) - 1) AS of_{side}"
        side_subcells = subcells.selectExpr(
            parent_id_sql, f"node AS node_{side}", f"rim AS rim_{side}"
        )
        pairs = pairs.join(side_subcells, f"of_{side}").drop(f"of_{side}")
    return pairs
