"""Compare segments with the overall customer base and rank features by how well they separate segments.

The input, ``moments``, has one row per run, segment and feature, with the feature's ``position`` in the feature
list and the ``count``, ``mean``, ``variance``, ``low`` and ``high`` of its values. Any numeric feature is supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    when,
)

from segmill.functions.distributions import f_survival_function
from segmill.functions.text import fixed
from segmill.schema import CSV_HEADERS, RUN, RUN_SEGMENT, SEGMENT, SHORT_NAMES


def with_deltas(moments: DataFrame) -> DataFrame:
    """Add ``delta``: the segment mean minus the run mean, divided by the run's standard deviation."""
    delta_sql = (
        "if(varies, (mean - run_mean) / sqrt((within_ss + between_ss) / run_count), 0)"
    )
    return _with_variance_components(moments).selectExpr(
        *moments.columns, f"bround(if(count > 0, {delta_sql}, NULL), 3) AS delta"
    )


def compute_segment_deltas(moments: DataFrame) -> DataFrame:
    """Return the ``delta`` for each segment and feature."""
    return with_deltas(moments).select(*RUN_SEGMENT, "feature", "delta")


def pivot_deltas(differences: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot ``compute_segment_deltas`` output to one row per segment, with a ``<feature>_delta`` column per feature."""
    deltas = [
        F.max(when(col("feature") == name, col("delta"))).alias(_delta_column(name))
        for name in features
    ]
    return differences.groupBy(*RUN_SEGMENT).agg(*deltas)


def format_delta_summary(features: Sequence[str]) -> Column:
    """Format a row of ``pivot_deltas`` output as a one-line summary."""
    parts = [
        concat(
            lit(f"{CSV_HEADERS.get(name, name)}: "),
            fixed(_delta_column(name), 2, "+"),
            lit("σ"),
        )
        for name in features
    ]
    return format_string("Cluster %d vs overall: %s", SEGMENT, concat_ws(", ", *parts))


def separation(moments: DataFrame) -> DataFrame:
    """Run a one-way ANOVA per run and feature, and rank the features by F-statistic."""
    anova_terms = (
        _with_variance_components(moments)
        .filter("count > 0")
        .groupBy(RUN, "position", "feature", "run_count", "within_ss", "between_ss")
        .agg(count("*").alias("k"))
        .filter("k >= 2")
        .selectExpr("*", "k - 1 AS between_freedom", "run_count - k AS within_freedom")
    )
    f_ratio = expr(
        "nvl(try_divide(between_ss * within_freedom, within_ss * between_freedom), double('inf'))"
    )
    p_value = f_survival_function(
        f_ratio, col("between_freedom"), col("within_freedom")
    )
    results = anova_terms.withColumns(
        {"f_ratio": bround(f_ratio, 4), "p_value": bround(p_value, 4)}
    )
    rank_sql = f"row_number() OVER (PARTITION BY {RUN} ORDER BY f_ratio DESC, position) AS place"
    return results.selectExpr(RUN, "feature", "f_ratio", "p_value", rank_sql)


def _delta_column(feature: str) -> str:
    return f"{SHORT_NAMES.get(feature, feature)}_delta"


def _with_variance_components(moments: DataFrame) -> DataFrame:
    """Add the count, mean and within- and between-segment sums of squares for each run and feature."""
    window = f"OVER (PARTITION BY {RUN}, feature)"
    return (
        moments.repartition(RUN)
        .selectExpr(
            "*",
            f"sum(count) {window} AS run_count",
            f"try_divide(sum(count * mean) {window}, sum(count) {window}) AS run_mean",
            f"sum(count * variance) {window} AS within_ss",
            f"min(low) {window} < max(high) {window} AS varies",
        )
        .selectExpr("*", f"sum(count * pow(mean - run_mean, 2)) {window} AS between_ss")
    )
