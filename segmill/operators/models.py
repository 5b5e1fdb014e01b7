"""Validate and load saved scoring models, and use them to assign customers to segments.

A model is stored as a table row holding a scaler, centers and personas, so it needs no custom deserialization.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, expr, get, lit, sqrt

from segmill import limits
from segmill.functions.geometry import nearest_center
from segmill.functions.text import ALGORITHM_LABELS
from segmill.operators.features import Preparation, Scaler, center_column
from segmill.runtime import collect_bounded
from segmill.schema import CLUSTER_FEATURES, SEGMENT, SHORT_NAMES

MODEL_VERSION = "0.2.0"
USABLE = "usable"

# SQL predicate that checks whether ``center`` has one finite number per feature.
IS_COMPLETE_CENTER = f"size(center) = {len(CLUSTER_FEATURES)} AND forall(center, c -> abs(c) < double('inf'))"

# Model validation failures in priority order; only the first match is reported.
_DEFECT_CONDITIONS = {
    "missing_fields": (
        "model_version IS NULL OR algorithm IS NULL OR config IS NULL OR centers IS NULL OR personas IS NULL"
    ),
    "version_mismatch": f"model_version != '{MODEL_VERSION}'",
    "not_fitted": (
        "scaler IS NULL OR size(scaler) = 0 OR exists(scaler, s -> "
        "s.feature IS NULL OR s.median + s.mean + s.scale IS NULL OR nanvl(s.scale, 0) <= 0)"
    ),
    "feature_mismatch": f"scaler.feature != array{CLUSTER_FEATURES}",
    "unknown_algorithm": f"algorithm NOT IN {tuple(ALGORITHM_LABELS)}",
    "no_centers": "size(centers) = 0",
    "persona_count_mismatch": "size(centers) != size(personas)",
}


@dataclass(frozen=True)
class ScoringModel:
    """A validated model. ``centers`` holds only the complete centers, and ``segments`` their segment IDs."""

    model_id: int | None
    preparation: Preparation
    centers: np.ndarray
    segments: Sequence[int]
    personas: Sequence[str | None]

    @classmethod
    def from_row(cls, row: Row) -> "ScoringModel":
        """Build a model from a row that has already passed validation."""
        complete_centers = {
            segment: center
            for segment, center in enumerate(row.centers)
            if len(center or ()) == len(row.scaler)
            and all(value is not None and math.isfinite(value) for value in center)
        }
        preparation = Preparation([Scaler(**entry.asDict()) for entry in row.scaler])
        centers = np.array(list(complete_centers.values()), dtype=float)
        return cls(
            row.model_id, preparation, centers, list(complete_centers), row.personas
        )

    @property
    def can_score(self) -> bool:
        """Whether the model has at least one complete center."""
        return bool(self.segments)

    def nearest(self) -> Column:
        """Return the nearest center's ``squared`` distance and ``segment`` as a struct; null if the model cannot score."""
        if not self.can_score:
            return lit(None).cast("struct<squared: double, segment: int>")
        scaled_features_sql = ", ".join(
            scaler.scaled_sql() for scaler in self.preparation.scalers
        )
        return nearest_center(
            f"array({scaled_features_sql})", self.centers, self.segments
        )

    def persona(self, segment: Column) -> Column:
        """Look up the persona key for a segment."""
        return get(lit(list(self.personas)).cast("array<string>"), segment)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``segment``, ``distance`` and ``persona_key``; the result is empty if the model cannot score."""
        assigned_df = (df if self.can_score else df.limit(0)).withColumn(
            "_nearest", self.nearest()
        )
        return assigned_df.select(
            *df.columns,
            "_nearest.segment",
            sqrt("_nearest.squared").alias("distance"),
            self.persona(col("_nearest.segment")).alias("persona_key"),
        )


# Placeholder for when no saved model is usable; scoring with it returns no rows.
EMPTY_MODEL = ScoringModel(
    None,
    Preparation([Scaler(name, 0.0, 0.0, 1.0) for name in CLUSTER_FEATURES]),
    np.empty(0),
    (),
    (),
)


def verdict() -> Column:
    """Return the name of a model row's first validation failure, or 'usable' if there is none."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _DEFECT_CONDITIONS.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{USABLE}' END")


def usable(models: DataFrame) -> DataFrame:
    """Filter the model registry to rows that pass validation."""
    return models.filter(verdict() == USABLE)


def load_latest_models(
    models: DataFrame, count: int | None = None
) -> list[ScoringModel]:
    """Load the latest ``count`` usable models (all by default), newest first."""
    sorted_df = usable(models).orderBy(desc("saved_at"), desc("model_id"))
    rows = (
        sorted_df.take(count)
        if count
        else collect_bounded(sorted_df, limits.REGISTER_ROWS, "models")
    )
    return [ScoringModel.from_row(row) for row in rows]


def live_model(models: DataFrame) -> ScoringModel:
    """Return the latest usable model, or ``EMPTY_MODEL`` if there is none."""
    return next(iter(load_latest_models(models, 1)), EMPTY_MODEL)


def model_segments(models: DataFrame) -> DataFrame:
    """Return one row per model and center, with its ``persona_key`` and coordinates in scaled and original units.

    The coordinates of an incomplete center are null.
    """
    coordinate_cols = {}
    for axis, feature in enumerate(CLUSTER_FEATURES):
        scaled_value = expr(f"if({IS_COMPLETE_CENTER}, center[{axis}], NULL)")
        scaler = col("scaler")[axis]
        coordinate_cols[f"z_{SHORT_NAMES[feature]}"] = scaled_value
        coordinate_cols[center_column(feature)] = (
            scaled_value * scaler["scale"] + scaler["mean"]
        )
    centers_df = models.selectExpr("*", "posexplode(centers) AS (segment, center)")
    return centers_df.withColumns(
        {**coordinate_cols, "persona_key": get("personas", SEGMENT)}
    )


def audit_models(models: DataFrame) -> DataFrame:
    """Return each model's validation ``verdict``, ``complete_centers`` count and ``is_live`` flag."""
    return models.select(
        "model_id",
        verdict().alias("verdict"),
        expr(
            f"nvl(array_size(filter(centers, center -> {IS_COMPLETE_CENTER})), 0) AS complete_centers"
        ),
        col("model_id").eqNullSafe(live_model(models).model_id).alias("is_live"),
    )
