"""Feature preprocessing: imputation, standardization and one-hot encoding.

Fitting collects a few statistics per feature. The transform is a stateless row-wise projection,
so it also works on streaming DataFrames.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from segmill import limits
from segmill.errors import DataError, EmptyTableError, SettingsError
from segmill.operators.quality import require_column_types
from segmill.operators.relational.joins import lookup_join
from segmill.operators.relational.quantiles import describe
from segmill.runtime import Sized, collect_bounded, run_concurrently, materialize
from segmill.schema import SHORT_NAMES


@dataclass(frozen=True)
class Scaler:
    """Fitted parameters for imputing and standardizing one numeric feature."""

    feature: str
    median: float
    mean: float
    scale: float

    def filled(self) -> Column:
        """Return the feature with nulls replaced by the median."""
        return coalesce(col(self.feature).cast("double"), lit(self.median))

    def scaled(self) -> Column:
        """Return the imputed and standardized feature."""
        return expr(self.scaled_sql())

    def scaled_sql(self) -> str:
        """Return ``scaled`` as a SQL string for use in larger expressions."""
        return f"(nvl(double(`{self.feature}`), {self.median!r}D) - {self.mean!r}D) / {self.scale!r}D"

    def original(self, scaled):
        """Convert a standardized column or number back to the feature's original units."""
        return scaled * self.scale + self.mean


@dataclass(frozen=True)
class Encoder:
    """Fitted parameters for imputing and one-hot encoding one categorical feature."""

    feature: str
    most_frequent: str | None
    categories: Sequence[str]

    def one_hot(self) -> Column:
        """Return the one-hot vector; categories unseen during fitting encode as all zeros."""
        value = coalesce(col(self.feature), lit(self.most_frequent))
        position = zeroifnull(
            array_position(lit(list(self.categories)).cast("array<string>"), value)
        )
        # Each encoding is a slice of one template array: a single 1 zero-padded on both sides.
        num_categories = len(self.categories)
        template = expr(
            f"array_insert(array_repeat(0D, {2 * num_categories}), {num_categories + 1}, 1D)"
        )
        return F.slice(
            template, (num_categories + 2 - position).cast("int"), num_categories
        )


@dataclass(frozen=True)
class Preparation:
    """Fitted pipeline that builds the ``features`` vector: scaled numerics, then encoded categoricals."""

    scalers: Sequence[Scaler]
    encoders: Sequence[Encoder] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ):
        """Fit the scalers and encoders on ``df``, which should already be deduplicated."""
        require_column_types(df, numeric_cols, categorical_cols)
        encoder_jobs = [
            lambda name=name: fit_encoder(df, name) for name in categorical_cols
        ]
        statistics, *encoders = run_concurrently(
            df.sparkSession,
            [lambda: compute_feature_statistics(df, numeric_cols), *encoder_jobs],
        )
        return cls(build_scalers(statistics), encoders)

    @property
    def feature_names(self) -> list[str]:
        """The name of each element of the ``features`` vector, in order."""
        encoded_names = [
            f"{encoder.feature}_{name}"
            for encoder in self.encoders
            for name in encoder.categories
        ]
        return [scaler.feature for scaler in self.scalers] + encoded_names

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector."""
        require_column_types(
            df,
            [scaler.feature for scaler in self.scalers],
            [encoder.feature for encoder in self.encoders],
        )
        vector = array(*(scaler.scaled() for scaler in self.scalers))
        if self.encoders:
            vector = concat(vector, *(encoder.one_hot() for encoder in self.encoders))
        return df.withColumn("features", vector)

    def original_units(self, center: Column) -> list[Column]:
        """Convert a cluster center to original units, as ``center_<feature>`` columns."""
        if self.encoders:
            raise SettingsError(
                "Only centers of purely numeric features have original units."
            )
        return [
            scaler.original(center[axis]).alias(center_column(scaler.feature))
            for axis, scaler in enumerate(self.scalers)
        ]


def center_column(feature: str) -> str:
    """Return the column name for a cluster center's ``feature`` coordinate."""
    return f"center_{SHORT_NAMES.get(feature, feature)}"


def compute_feature_statistics(
    df: DataFrame, features: Sequence[str]
) -> dict[str, Row]:
    """Compute each feature's exact quartiles and its scaling parameters, ``filled_mean`` and ``scale``."""
    stats_by_feature = {
        row.feature: row
        for row in _with_scaling_stats(describe(df, features)).collect()
    }
    if not stats_by_feature:
        raise EmptyTableError("There are no rows to take statistics from.")
    return {name: stats_by_feature[name] for name in features}


def build_scalers(statistics: Mapping[str, Row]) -> list[Scaler]:
    """Build scalers from ``compute_feature_statistics`` output, rejecting all-null or non-finite features."""
    for name, row in statistics.items():
        if row.median is None:
            raise DataError(f"The feature {name} has no value at all.")
        if not math.isfinite(row.filled_mean + row.scale):
            raise DataError(f"The feature {name} has values that are not finite.")
    return [
        Scaler(name, row.median, row.filled_mean, row.scale)
        for name, row in statistics.items()
    ]


def fit_encoder(df: DataFrame, feature: str) -> Encoder:
    """Fit an encoder with categories in code point order; ties for the mode go to the first category."""
    counts = _category_counts(df, feature)
    counts = dict(
        sorted(collect_bounded(counts, limits.CATEGORIES, f"categories of {feature}"))
    )
    return Encoder(feature, max(counts, key=counts.get, default=None), list(counts))


def impute(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Impute nulls with the median or mode, listing each row's imputed columns in ``filled``."""

    def compute_mode(name):
        top_row = _category_counts(df, name).orderBy(desc("count"), name).first()
        return top_row[name] if top_row else None

    mode_jobs = [lambda name=name: compute_mode(name) for name in categorical_cols]
    statistics, *modes = run_concurrently(
        df.sparkSession,
        [lambda: compute_feature_statistics(df, numeric_cols), *mode_jobs],
    )
    fill_values = {
        name: lit(mode) for name, mode in zip(categorical_cols, modes, strict=True)
    }
    fill_values |= {
        name: lit(row.median).cast("double") for name, row in statistics.items()
    }
    null_col_names = array_compact(
        array(*(when(isnull(name), name) for name in fill_values))
    )
    imputed_cols = {
        name: coalesce(name, fill_value) for name, fill_value in fill_values.items()
    }
    return df.withColumn("filled", null_col_names).withColumns(imputed_cols)


def standardize_per_group(
    df: DataFrame, key: str, numeric_cols: Sequence[str]
) -> tuple[DataFrame, Sized]:
    """Impute and standardize features using per-group statistics; ``key`` must be non-null.

    Returns the input rows with ``features`` added, and one row per group with its ``medians``,
    ``means`` and ``scales``. A feature that is entirely null within a group is set to 0.
    """

    def pivot_to_array(stat_col, default):
        elements = (
            f"nvl(max(if(feature = '{name}', {stat_col}, NULL)), {default})"
            for name in numeric_cols
        )
        return expr(f"array({', '.join(elements)})")

    statistics = _with_scaling_stats(describe(df, numeric_cols, [key]))
    scaling_params = statistics.groupBy(key).agg(
        pivot_to_array("median", 0).alias("medians"),
        pivot_to_array("filled_mean", 0).alias("means"),
        pivot_to_array("scale", 1).alias("scales"),
    )
    scaling_params = materialize(scaling_params)
    scaled_sql = ", ".join(
        f"(nvl({name}, medians[{axis}]) - means[{axis}]) / scales[{axis}]"
        for axis, name in enumerate(numeric_cols)
    )
    joined = lookup_join(df, scaling_params, [key], width=8 * len(numeric_cols))
    return (
        joined.selectExpr(*df.columns, f"array({scaled_sql}) AS features"),
        scaling_params,
    )


def _with_scaling_stats(summary_stats: DataFrame) -> DataFrame:
    """Add the mean and population standard deviation (1 if zero) after median imputation."""
    null_fraction_sql = "(missing / (present + missing))"
    sum_squares_sql = f"squares + present * {null_fraction_sql} * pow(median - mean, 2)"
    return summary_stats.selectExpr(
        "*",
        f"mean + (median - mean) * {null_fraction_sql} AS filled_mean",
        f"if(squares = 0, 1, sqrt(({sum_squares_sql}) / (present + missing))) AS scale",
    )


def _category_counts(df: DataFrame, feature: str) -> DataFrame:
    return df.filter(col(feature).isNotNull()).groupBy(feature).count()
