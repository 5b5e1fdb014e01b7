"""Segment profiling: sizes, feature statistics, centers and key characteristics.

The input is ``members``: customers with their run and segment assignments. Multiple runs are
processed together, and rows are partially aggregated before any shuffle by segment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    desc,
    format_string,
    greatest,
    grouping,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from segmill.errors import MissingColumnsError
from segmill.functions.geometry import clamp
from segmill.functions.grades import assign_band
from segmill.functions.text import fixed, percentage, segment_label
from segmill.operators import contrasts
from segmill.operators.features import Preparation, center_column
from segmill.operators.quality import require_column_types
from segmill.operators.relational.quantiles import describe, describe_from_counts
from segmill.runtime import materialize
from segmill.schema import (
    CUSTOMER_ID,
    GENRE,
    INCOME,
    NOISE,
    RUN,
    RUN_SEGMENT,
    SEGMENT,
    SHORT_NAMES,
    SPENDING,
)

UNKNOWN_GENRE = "Unknown"

# Maps each mean column to the bounds of its middle band and the labels for below, within and above it.
CHARACTERISTIC_BANDS = {
    "income_mean": (40, 70, ("low income", "moderate income", "high income")),
    "spending_mean": (35, 70, ("low spending", "moderate spending", "high spending")),
    "age_mean": (
        30,
        40,
        ("younger demographic", "middle-aged demographic", "older demographic"),
    ),
}

# Template for the one-sentence segment summary.
_SUMMARY_FORMAT = "%d customers (%s%% of total), avg age %s, avg income $%sk, avg spending score %s, predominantly %s."

_PROFILE_STATS = ("mean", "median", "min", "max", "std")


def resolve_numeric_features(
    members: DataFrame, features: Sequence[str] | None = None
) -> dict[str, str]:
    """Map the ``features`` present in ``members`` to short names; defaults to all numeric non-ID columns."""
    if features is None:
        numeric = [
            field.name
            for field in members.schema
            if isinstance(field.dataType, NumericType)
        ]
        features = [
            name for name in numeric if name not in (CUSTOMER_ID, "mall_id", SEGMENT)
        ]
    present = [name for name in features if name in members.columns]
    if features and not present:
        raise MissingColumnsError(
            f"The table has none of the features {', '.join(features)}."
        )
    require_column_types(members, present, [])
    return {name: SHORT_NAMES.get(name, name) for name in present}


def aggregate_segments(
    members: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Compute the per-segment aggregates shared by descriptions, personas, deltas, separation and findings.

    Returns each segment's ``customers`` and ``percentage`` of its run, including noise. Each numeric feature
    adds ``_count``, ``_sum``, ``_mean``, ``_variance``, ``_low`` and ``_high`` columns over non-null values;
    ``moments`` repeats these, except the sum, as one struct per feature. If both income and spending are present,
    ``paired`` holds their joint moments. If genre is present, ``top_genre`` holds its mode, with ties going to
    the smallest value. Spark prunes unused aggregates.
    """
    short_names = resolve_numeric_features(members, features)
    stats = {"customers": count("*")}
    for name, short_name in short_names.items():
        stats |= {
            f"{short_name}_{stat}": expr
            for stat, expr in _moments(col(name).cast("double")).items()
        }
    if INCOME in short_names and SPENDING in short_names:
        stats["paired"] = _joint_moments(INCOME, SPENDING)
    agg_exprs = [expr.alias(name) for name, expr in stats.items()]
    if GENRE in members.columns:
        grouped = members.groupingSets(
            [RUN_SEGMENT, [*RUN_SEGMENT, GENRE]], *RUN_SEGMENT, GENRE
        )
        rollup_df = grouped.agg((grouping(GENRE) == 1).alias("is_whole"), *agg_exprs)
        total_exprs = (
            F.max(when(col("is_whole"), col(name))).alias(name) for name in stats
        )
        segment_stats = rollup_df.groupBy(*RUN_SEGMENT).agg(_top_genre(), *total_exprs)
    else:
        segment_stats = members.groupBy(*RUN_SEGMENT).agg(*agg_exprs)
    moment_structs = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("feature"),
            *(
                col(f"{short_name}_{stat}").alias(stat)
                for stat in ("count", "mean", "variance", "low", "high")
            ),
        )
        for position, (name, short_name) in enumerate(short_names.items())
    ]
    return segment_stats.withColumns(
        {"percentage": _percentage_of_run(), "moments": array(*moment_structs)}
    )


def feature_moments(segment_stats: DataFrame) -> DataFrame:
    """Explode ``aggregate_segments`` output to one row per segment and feature, as ``contrasts`` expects."""
    return segment_stats.select(*RUN_SEGMENT, inline("moments"))


def with_centers(segments: DataFrame, feature_stats: Mapping[str, Row]) -> DataFrame:
    """Add each segment's center: the mean of its members, imputing nulls with the customer base's median."""

    def center_expr(feature):
        short_name = SHORT_NAMES.get(feature, feature)
        null_count = col("customers") - col(f"{short_name}_count")
        fill_value = when(
            null_count > 0, lit(feature_stats[feature].median).cast("double")
        )
        mean = (
            zeroifnull(f"{short_name}_sum")
            + null_count * lit(feature_stats[feature].median)
        ) / col("customers")
        return clamp(
            mean,
            least(f"{short_name}_low", fill_value),
            greatest(f"{short_name}_high", fill_value),
        )

    return segments.withColumns(
        {center_column(feature): center_expr(feature) for feature in feature_stats}
    )


def drop_noise(df: DataFrame) -> DataFrame:
    """Filter out rows assigned to the noise segment."""
    return df.filter(col(SEGMENT) != NOISE)


def build_center_table(
    centers: DataFrame, preparation: Preparation, runs: DataFrame
) -> DataFrame:
    """Return centers in standardized and original units, including requested segments that have no members."""
    scaled_cols = {
        f"z_{SHORT_NAMES[scaler.feature]}": (
            col(center_column(scaler.feature)) - scaler.mean
        )
        / scaler.scale
        for scaler in preparation.scalers
    }
    expected_segments = runs.filter("n_clusters > 0").selectExpr(
        RUN, "explode(sequence(0, n_clusters - 1)) AS segment"
    )
    all_segments = (
        drop_noise(centers)
        .withColumns(scaled_cols)
        .join(expected_segments, RUN_SEGMENT, "full")
    )
    original_cols = [center_column(scaler.feature) for scaler in preparation.scalers]
    return all_segments.selectExpr(
        *RUN_SEGMENT, "nvl(customers, 0) AS members", *scaled_cols, *original_cols
    )


def rank_by_size(named_segments: DataFrame) -> DataFrame:
    """Return each segment's ``display_name`` and ``size_rank`` within its run; noise has a null rank."""
    is_noise = col(SEGMENT) == NOISE
    size_window = Window.partitionBy(RUN).orderBy(is_noise, desc("customers"), SEGMENT)
    return named_segments.select(
        *RUN_SEGMENT,
        segment_label(col(SEGMENT), col("persona_name")).alias("display_name"),
        "customers",
        when(~is_noise, row_number().over(size_window)).alias("size_rank"),
    )


def with_descriptions(
    segment_stats: DataFrame, bands: Mapping = CHARACTERISTIC_BANDS
) -> DataFrame:
    """Add a one-sentence ``summary`` and a ``characteristics`` array to ``aggregate_segments`` output."""
    genre = coalesce("top_genre", lit(UNKNOWN_GENRE))
    formatted_stats = map(
        fixed, ["percentage", "age_mean", "income_mean", "spending_mean"]
    )
    summary = format_string(_SUMMARY_FORMAT, "customers", *formatted_stats, genre)
    band_labels = [
        assign_band(col(mean_col), *band) for mean_col, band in bands.items()
    ]
    majority_label = when(
        ~genre.isin("", UNKNOWN_GENRE), concat(lit("majority "), lower(genre))
    )
    return segment_stats.withColumns(
        {
            "summary": summary,
            "characteristics": array_compact(array(*band_labels, majority_label)),
        }
    )


def full_profiles(
    members: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Return each segment's size, share, top genre, and per-feature mean, exact median, range and sample stddev."""
    features = resolve_numeric_features(members, features)
    has_genre = GENRE in members.columns
    # Unpivot so that value counts for all features, including genre, take a single pass.
    stack_args = [f"'{name}', double(`{name}`), string(NULL)" for name in features]
    stack_args.append(
        f"'{GENRE}', double(NULL), {GENRE if has_genre else 'string(NULL)'}"
    )
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, value, {GENRE})"
    long_df = members.selectExpr(*RUN_SEGMENT, stack_expr)
    value_counts = materialize(long_df.groupBy(*long_df.columns).count())
    is_genre = col("feature") == GENRE

    stats_df = describe_from_counts(
        value_counts.derive(value_counts.df.filter(~is_genre)), RUN_SEGMENT
    )
    stats_df = stats_df.withColumn(
        "std", F.expr("sqrt(try_divide(squares, present - 1))")
    )
    pivot_exprs = {
        f"{short_name}_{stat}": f"bround(max(if(feature = '{name}', {stat}, NULL)), 2)"
        for name, short_name in features.items()
        for stat in _PROFILE_STATS
    }
    wide_df = stats_df.groupBy(*RUN_SEGMENT).agg(
        *(F.expr(sql).alias(name) for name, sql in pivot_exprs.items())
    )
    genre_counts = (
        value_counts.compact.filter(is_genre)
        .withColumnRenamed("count", "customers")
        .groupBy(*RUN_SEGMENT)
    )
    sizes = genre_counts.agg(
        _top_genre(), F.sum("customers").alias("customers")
    ).withColumn("percentage", _percentage_of_run())
    profiles = sizes.join(wide_df, RUN_SEGMENT)
    genre_cols = ["top_genre"] if has_genre else []
    return profiles.select(
        *RUN_SEGMENT, "customers", "percentage", *pivot_exprs, *genre_cols
    )


def feature_profiles(
    members: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Return statistics per segment and feature, with the ``delta`` from the run and the run's ``separation``.

    Features missing from ``members`` are skipped. All statistics derive from a single value-count aggregation.
    """
    feature_names = list(resolve_numeric_features(members, features))
    stats_df = materialize(describe(members, feature_names, RUN_SEGMENT)).compact
    moments = stats_df.withColumn(
        "position", array_position(lit(feature_names), col("feature"))
    ).selectExpr(
        "* EXCEPT (present, min, max)",
        "present AS count",
        "try_divide(squares, present) AS variance",
        "min AS low",
        "max AS high",
        "sqrt(try_divide(squares, present - 1)) AS std",
    )
    stat_aliases = zip(
        ("mean", "median", "low", "high", "std"), _PROFILE_STATS, strict=True
    )
    profiles = contrasts.with_deltas(moments).selectExpr(
        *RUN_SEGMENT,
        "feature",
        "count AS value_count",
        *(f"bround({stat}, 2) AS {alias}_value" for stat, alias in stat_aliases),
        "delta",
    )
    joined = profiles.join(contrasts.separation(moments), [RUN, "feature"], "left")
    return joined.select(*profiles.columns, "f_ratio", "p_value", "place")


def _percentage_of_run() -> Column:
    return percentage(
        col("customers"), F.sum("customers").over(Window.partitionBy(RUN))
    )


def _top_genre() -> Column:
    """Return an aggregate selecting the genre with the most ``customers``; ties go to the smallest value."""
    return F.expr(
        f"min(nvl2({GENRE}, struct(-customers, {GENRE}), NULL)).{GENRE} AS top_genre"
    )


def _moments(column: Column) -> dict[str, Column]:
    """Build summary aggregates; a constant column yields exactly its value as the mean and 0 as the variance."""
    low, high = F.min(column), F.max(column)
    return {
        "count": count(column),
        "sum": F.sum(column),
        "mean": clamp(try_divide(F.sum(column), count(column)), low, high),
        "variance": when(low == high, 0.0).otherwise(var_pop(column)),
        "low": low,
        "high": high,
    }


def _joint_moments(x_col: str, y_col: str) -> Column:
    """Return a struct of ``x`` and ``y`` moments and their covariance, over rows where both are non-null."""
    x, y = (
        when(isnotnull(other), col(name).cast("double"))
        for name, other in ((x_col, y_col), (y_col, x_col))
    )
    marginals = [
        struct(*(expr.alias(name) for name, expr in _moments(column).items()))
        for column in (x, y)
    ]
    return struct(
        marginals[0].alias("x"),
        marginals[1].alias("y"),
        covar_pop(x, y).alias("covariance"),
    )
