"""Square grid indexing for 2D points, which turns a neighbor search into an equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor


def with_grid_cell(points: DataFrame, cell_size: Column | float) -> DataFrame:
    """Add the ``x`` and ``y`` coordinates from ``features`` and the grid cell indices ``cx`` and ``cy``."""
    x, y = col("features")[0], col("features")[1]
    return points.withColumns(
        {"x": x, "y": y, "cx": floor(x / cell_size), "cy": floor(y / cell_size)}
    )


def explode_cell_offsets(df: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset, shifting its cell (``cx``, ``cy``) by (``dx``, ``dy``)."""
    offsets_sql = ", ".join(f"struct({dx}, {dy})" for dx, dy in offsets)
    exploded = df.selectExpr("*", f"inline(array({offsets_sql})) AS (dx, dy)")
    return exploded.withColumns({"cx": expr("cx + dx"), "cy": expr("cy + dy")})
