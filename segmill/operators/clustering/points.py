"""Clustering input: distinct feature vectors, each weighted by its row count.

Deduplicating vectors up front reduces a point shared by a third of all customers to a single
row, so iterative algorithms scan only the distinct points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, least, lit, posexplode

from segmill import limits
from segmill.errors import DataError, SettingsError
from segmill.functions.arrays import (
    vectors_to_matrix,
    matrix_to_vectors,
    points_and_weights,
    reading_order,
)
from segmill.functions.geometry import (
    vector_key_columns,
    nearest_center,
    nonuniform_grid_cell,
    weighted_mean,
)
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, materialize
from segmill.schema import CUSTOMER_ID, NOISE, SEGMENT

# Width, in standard deviations, of the central cells of the 2D summary grid.
_SUMMARY_GRID_STEP = 0.08

Kernel = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PointSummary(NamedTuple):
    """A bounded in-memory set of weighted points, used to initialize model fitting."""

    points: np.ndarray
    weights: np.ndarray

    def sum_over(self, kernel: Kernel) -> np.ndarray:
        """Apply ``kernel`` to these points; the in-memory equivalent of ``PointSet.sum_over``."""
        return kernel(self.points, self.weights)


@dataclass(frozen=True)
class PointSet:
    """A checkpointed table of ``features``, ``weight`` and ``first_id`` (the minimum row id).

    ``rows`` holds the id and features of the source rows before deduplication.
    """

    table: Sized
    rows: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        id_column: str = CUSTOMER_ID,
        dims: int | None = None,
        least_rows: int = 2,
    ) -> "PointSet":
        """Deduplicate rows by ``features`` into weighted points.

        Requires at least ``least_rows`` rows and finite vectors of equal length. Passing that length
        as ``dims`` speeds up the aggregation.
        """
        points_df = aggregate_by_features(
            rows, [], dims, expr("count(1) AS weight"), first_id(id_column)
        )
        stat_exprs = {
            "total": "sum(weight)",
            "dims": "max(size(features))",
            "least_dims": "min(nvl(size(array_compact(features)), 0))",
            "reach": "max(greatest(array_max(features), -array_min(features)))",
        }
        table = materialize(
            points_df, **{name: expr(sql) for name, sql in stat_exprs.items()}
        )
        points = cls(table, rows.select(id_column, "features"))
        if points.total < least_rows:
            raise DataError(
                f"Clustering needs at least {least_rows} rows, but there are {points.total}."
            )
        if points.total and not (
            0 < points.dims == table.figures["least_dims"] and points.reach < np.inf
        ):
            raise DataError(
                "Feature vectors must be equally long and hold finite numbers only."
            )
        return points

    @property
    def df(self) -> DataFrame:
        """The DataFrame of distinct points."""
        return self.table.df

    @property
    def distinct(self) -> int:
        """The number of distinct points."""
        return self.table.rows

    @property
    def total(self) -> int:
        """The number of source rows before deduplication."""
        return self.table.figures["total"] or 0

    @property
    def dims(self) -> int:
        """The number of dimensions of each feature vector."""
        return self.table.figures["dims"] or 0

    @property
    def reach(self) -> float:
        """The largest absolute coordinate."""
        return self.table.figures["reach"]

    def require_distinct(self, n_clusters: int) -> None:
        """Raise ``SettingsError`` if there are fewer than ``n_clusters`` distinct points."""
        if self.distinct < n_clusters:
            raise SettingsError(
                f"{self.distinct} different points cannot fill {n_clusters} segments."
            )

    def sum_over(self, kernel: Kernel) -> np.ndarray:
        """Sum the vector ``kernel(points, weights)`` over all batches in a single pass."""

        def sum_partition(batches):
            batch_sums = (
                kernel(*points_and_weights(batch))
                for batch in batches
                if batch.num_rows
            )
            if (first := next(batch_sums, None)) is not None:
                yield pa.record_batch(
                    {"sums": matrix_to_vectors(sum(batch_sums, first)[None])}
                )

        partial_sums = self.df.select("features", "weight").mapInArrow(
            sum_partition, "sums array<double>"
        )
        if self.distinct <= limits.TASK_ROWS:
            return vectors_to_matrix(partial_sums.toArrow()["sums"]).sum(axis=0)
        totals = (
            partial_sums.select(posexplode("sums"))
            .groupBy("pos")
            .agg(F.sum("col").alias("sum"))
        )
        return totals.toArrow().sort_by("pos")["sum"].to_numpy()

    @cached_property
    def summary(self) -> PointSummary:
        """A weighted sample of the points; see ``sample_coreset``."""

        def moment_sums(points, weights):
            return np.append(weights @ points, weights @ np.square(points).sum(axis=1))

        moments = self.sum_over(moment_sums) / self.total
        mean = moments[:-1]
        variance = max(
            float(moments[-1] - mean @ mean), np.finfo(float).eps * float(moments[-1])
        )
        relative_sq_distance = nearest_center("features", mean[None])["squared"] / (
            variance or 1.0
        )
        return collect_sorted_points(
            sample_coreset(self.df, relative_sq_distance, lit(self.total)).toArrow()
        )


@dataclass(frozen=True)
class PointLabels:
    """The ``segment`` of each distinct point, for algorithms that produce no predictive model."""

    table: Sized
    dims: int

    @classmethod
    def of(cls, labeled_df: DataFrame, dims: int) -> "PointLabels":
        """Checkpoint labeled points. Segments must be numbered consecutively from 0."""
        cluster_count = expr("max(segment) + 1")
        noise_count = expr(f"sum(if(segment = {NOISE}, weight, 0))")
        return cls(
            materialize(
                labeled_df.drop("first_id"), clusters=cluster_count, noise=noise_count
            ),
            dims,
        )

    @property
    def n_clusters(self) -> int:
        """The number of segments, excluding noise."""
        return self.table.figures["clusters"]

    @property
    def noise_points(self) -> int:
        """The number of source rows labeled as noise."""
        return self.table.figures["noise"]

    @property
    def centers(self) -> DataFrame:
        """The weighted mean of each segment as ``center``, excluding noise."""
        by_segment = self.table.compact.filter(col(SEGMENT) != NOISE).groupBy(SEGMENT)
        return by_segment.agg(
            weighted_mean("features", "weight", self.dims).alias("center")
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Join the point labels onto ``df`` by feature vector."""
        return lookup_points(
            df, self.table.derive(self.table.df.drop("weight")), [], self.dims
        )


def aggregate_by_features(
    df: DataFrame, keys: Sequence[str], dims: int | None, *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and ``features``, and compute ``aggregates``."""
    vector_keys = vector_key_columns("features", dims)
    agg_df = df.withColumns(vector_keys).groupBy(*keys, *vector_keys).agg(*aggregates)
    return agg_df.withColumn(
        "features", col("_key") if "_key" in vector_keys else array(*vector_keys)
    ).drop(*vector_keys)


def first_id(id_column: str) -> Column:
    """Return the aggregate expression that identifies a point by its minimum row id."""
    return F.min(id_column).cast("long").alias("first_id")


def lookup_points(
    df: DataFrame, points: Sized, keys: Sequence[str], dims: int
) -> DataFrame:
    """Join ``df`` to ``points`` on ``keys`` and ``features``."""
    vector_keys = vector_key_columns("features", dims)
    lookup = points.derive(points.df.withColumns(vector_keys).drop("features"))
    return lookup_join(
        df.withColumns(vector_keys), lookup, [*keys, *vector_keys], width=dims + 6
    ).drop(*vector_keys)


def sample_coreset(
    points: DataFrame, relative_sq_distance: Column, total_weight: Column
) -> DataFrame:
    """Sample a weighted coreset of about ``SUMMARY_POINTS`` points (Bachem, Lucic and Krause, 2018).

    The sampling distribution averages a point's share of ``total_weight`` and its share of the variance.
    ``relative_sq_distance`` is its squared distance from the mean, divided by the mean squared distance.
    Small inputs are not special-cased: they are retained in full only because every inclusion probability is 1.
    """
    importance = col("weight") / total_weight * (1 + relative_sq_distance) / 2
    with_probability = points.withColumn(
        "_chance", least(lit(1.0), limits.SUMMARY_POINTS * importance)
    )
    sampled = with_probability.filter(uniform_hash("features") <= col("_chance"))
    return sampled.withColumn("weight", col("weight") / col("_chance")).drop("_chance")


def summary_cell() -> dict[str, Column]:
    """Return the cell index columns for standardized 2D ``features`` on a grid of at most 200 by 200 cells."""
    return {
        f"_cell{axis}": nonuniform_grid_cell(col("features")[axis], _SUMMARY_GRID_STEP)
        for axis in range(2)
    }


def uniform_hash(column: str) -> Column:
    """Hash the column's value to a deterministic pseudorandom number in (0, 1]."""
    return expr(f"(shiftrightunsigned(xxhash64({column}), 11) + 1) / {2**53}D")


def collect_sorted_points(table: pa.Table) -> PointSummary:
    """Return points and weights in an order independent of partitioning and floating-point error."""
    points, weights = points_and_weights(table)
    order = reading_order(points)
    return PointSummary(points[order], weights[order])
