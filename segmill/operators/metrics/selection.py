"""Evaluate clustering runs with all applicable metrics and rank them by a composite score."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnotnull, lit, when

from segmill.errors import DataError
from segmill.functions.text import metric_text, format_decimal
from segmill.operators.metrics.dispersion import (
    LabeledPoints,
    calinski_harabasz,
    davies_bouldin,
)
from segmill.operators.metrics.silhouette import Accuracy, mean_silhouette_by_run
from segmill.runtime import checkpoint
from segmill.schema import RUN

# Maps each metric name to whether a higher value is better.
METRICS = {
    "silhouette": True,
    "calinski_harabasz": True,
    "davies_bouldin": False,
    "inertia": False,
}


def evaluate_runs(
    labeled: LabeledPoints, runs: DataFrame, accuracy: Accuracy = Accuracy()
) -> DataFrame:
    """Add the four metrics, ``n``, ``k`` and ``clusters`` to ``runs``, which must have an ``algorithm`` column.

    A metric that does not apply is null. Inertia applies to k-means only. ``silhouette_error`` is the
    error tolerance of the silhouette; the other metrics are exact.
    """
    dispersion_df = calinski_harabasz(labeled.segments.compact)
    other_metric_dfs = davies_bouldin(labeled).select(
        RUN, "davies_bouldin"
    ), mean_silhouette_by_run(accuracy.silhouettes(labeled))
    # Each metric populates its own columns, so a single aggregation merges them into one row per run.
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        other_metric_dfs,
        dispersion_df,
    )
    metrics_df = unioned_df.groupBy(RUN).agg(
        *(F.max(name).alias(name) for name in unioned_df.drop(RUN).columns)
    )
    scored_df = runs.join(metrics_df, RUN, "left")
    scored_df = scored_df.withColumn(
        "inertia", expr("if(algorithm = 'kmeans', within_ss, NULL)")
    )
    count_cols = ["n", "k", "clusters"]
    error_col = when(isnotnull("silhouette"), accuracy.error).alias("silhouette_error")
    return checkpoint(
        scored_df.select(*runs.columns, *count_cols, *METRICS, error_col).fillna(
            0, count_cols
        )
    )


def filter_runs_with_metrics(scores: DataFrame) -> DataFrame:
    """Return the runs that have at least one non-null metric."""
    return scores.filter(coalesce(*METRICS).isNotNull())


def explain_metrics(scores: DataFrame) -> DataFrame:
    """Return one row per run and metric with its value, whether it is the best, or why it is unavailable.

    ``shown`` holds the formatted value, including the error tolerance for estimates.
    """
    note_sql = """CASE WHEN value IS NOT NULL THEN NULL
                   WHEN n = 0 THEN 'The run has no members.'
                   WHEN metric = 'inertia' THEN 'Only k-means has an inertia.'
                   WHEN clusters < 2 THEN 'The run has fewer than two segments besides noise.'
                   ELSE 'The run has no more members than segments.' END"""
    unpivoted_df = scores.unpivot(
        [RUN, "n", "clusters", "silhouette_error"], list(METRICS), "metric", "value"
    )
    is_higher_better = col("metric").isin(
        *(name for name, higher_is_better in METRICS.items() if higher_is_better)
    )
    signed_value = when(is_higher_better, col("value")).otherwise(-col("value"))
    best_value = F.max(signed_value).over(Window.partitionBy("metric"))
    is_estimate = expr("metric = 'silhouette' AND silhouette_error > 0")
    estimate_text = concat_ws(
        " ± ", metric_text("value"), format_decimal(col("silhouette_error"))
    )
    return unpivoted_df.select(
        RUN,
        "metric",
        "value",
        when(is_estimate, estimate_text)
        .otherwise(metric_text("value", digits=4))
        .alias("shown"),
        expr("value IS NOT NULL AS available"),
        coalesce(signed_value == best_value, lit(False)).alias("is_best"),
        expr(note_sql).alias("note"),
    )


def rank(scores: DataFrame, tie_break: Sequence[str] = ("algorithm", RUN)) -> DataFrame:
    """Add a composite ``score`` and its rank, ``place``; both are null for a run without metrics.

    Each metric is min-max normalized from 0 for the worst run to 1 for the best, or to 1 if all are equal.
    The score is the mean of a run's normalized metrics, and the run ranked first is the recommendation.
    ``scores`` has only one row per registered run, so an unpartitioned window is acceptable.
    """
    if filter_runs_with_metrics(scores).isEmpty():
        raise DataError("No run has a quality metric, so none can be recommended.")

    def normalize_sql(metric):
        min_sql = f"min({metric}) OVER ()"
        max_sql = f"max({metric}) OVER ()"
        numerator_sql = (
            f"{metric} - {min_sql}" if METRICS[metric] else f"{max_sql} - {metric}"
        )
        return f"nvl2({metric}, nvl(try_divide({numerator_sql}, {max_sql} - {min_sql}), 1), NULL)"

    normalized_df = scores.selectExpr(
        "*", f"array_compact(array({', '.join(map(normalize_sql, METRICS))})) AS marks"
    )
    mean_sql = (
        "try_divide(aggregate(marks, 0D, (total, mark) -> total + mark), size(marks))"
    )
    order_by_sql = f"ORDER BY score DESC NULLS LAST, {', '.join(tie_break)}"
    return normalized_df.selectExpr(*scores.columns, f"{mean_sql} AS score").selectExpr(
        "*", f"nvl2(score, row_number() OVER ({order_by_sql}), NULL) AS place"
    )
