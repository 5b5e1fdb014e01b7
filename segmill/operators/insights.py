"""Automatically generated findings and summaries for a segmentation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    when,
)

from segmill.functions.grades import correlation_reading
from segmill.functions.text import fixed, income_text, segment_label
from segmill.operators.profiles import with_centers
from segmill.schema import CLUSTER_FEATURES, NOISE, RUN, RUN_SEGMENT, SEGMENT

# Finding key -> (title, message template), in display order. Templates take a subject and a value.
FINDING_TEMPLATES = {
    "largest": ("Largest segment", "%s has the most customers: %s."),
    "highest_spending": (
        "Highest spending",
        "%s has the highest mean spending score: %s.",
    ),
    "highest_income": ("Highest income", "%s has the highest mean income: $%sk."),
    "strongest_combined": (
        "Strongest overall",
        "%s leads in income plus spending score: %s.",
    ),
    "widest_spread": (
        "Most mixed",
        "%s varies most in income, with a deviation of $%sk.",
    ),
    "correlation": (
        "Income and spending",
        "Income and spending show a %s correlation of %s.",
    ),
}


def findings(totals: DataFrame, statistics: Mapping[str, Row]) -> DataFrame:
    """Return each run's top segment for five metrics, plus its income-spending correlation.

    ``totals`` is the output of ``aggregate_segments``. Ties go to the lowest segment ID. Findings
    with a null value and runs that contain only noise are omitted.
    """
    centers = with_centers(
        totals, {name: statistics[name] for name in CLUSTER_FEATURES}
    )
    metrics = _with_correlation(centers).selectExpr(
        *RUN_SEGMENT,
        "double(customers) AS largest",
        "bround(spending_mean, 2) AS highest_spending",
        "bround(income_mean, 2) AS highest_income",
        f"if(segment = {NOISE}, NULL, center_income + center_spending) AS strongest_combined",
        "bround(sqrt(try_divide(income_variance * income_count, income_count - 1)), 2) AS widest_spread",
        "correlation",
        f"max(segment) OVER (PARTITION BY {RUN}) AS top_segment",
    )
    segment = col(SEGMENT)
    is_correlation = col("insight") == "correlation"
    top_segments = (
        metrics.filter(col("top_segment") != NOISE)
        .unpivot(RUN_SEGMENT, list(FINDING_TEMPLATES), "insight", "figure")
        .filter(isnotnull("figure"))
        .groupBy(RUN, "insight")
        .agg(expr("min(struct(-figure, segment, figure)) AS leader"))
        .select(
            RUN,
            "insight",
            when(~is_correlation, col("leader.segment")).alias(SEGMENT),
            "leader.figure",
        )
        .withColumn("reading", when(is_correlation, correlation_reading(col("figure"))))
    )
    subject = coalesce("reading", segment_label(segment))
    formatted_value = expr("format_number(figure, '#,##0.##')")
    detail = _format_by_finding(
        lambda title, template: format_string(template, subject, formatted_value)
    )
    return top_segments.withColumn("detail", detail)


def build_finding_cards(findings_df: DataFrame, limit: int = 4) -> DataFrame:
    """Format each run's first ``limit`` findings as display cards; run-level findings get segment 'All'."""
    display_order = array_position(lit(list(FINDING_TEMPLATES)), col("insight"))
    cards = findings_df.withColumn("reading_order", display_order).select(
        RUN,
        expr(
            f"row_number() OVER (PARTITION BY {RUN} ORDER BY reading_order) AS position"
        ),
        _format_by_finding(lambda title, template: lit(title)).alias("title"),
        "detail",
        expr("nvl(string(segment), 'All') AS segment"),
    )
    return cards.filter(col("position") <= limit)


def build_overview(segments: DataFrame) -> DataFrame:
    """Return each run's key metrics along with its largest and most valuable segments.

    ``segments`` must include totals, centers and quartile thresholds. The most valuable segment is
    the lowest-numbered one whose center exceeds Q3 in both income and spending, falling back to
    the one with the highest sum of the two.
    """
    is_high_value_sql = "center_income > income_q3 AND center_spending > spending_q3"
    value_order_sql = (
        f"if({is_high_value_sql}, double('-inf'), -center_income - center_spending)"
    )
    non_noise_filter = f"FILTER (WHERE segment != {NOISE})"
    runs = segments.groupBy(RUN).agg(
        expr(
            f"min(struct(-customers, segment, percentage)) {non_noise_filter} AS largest"
        ),
        expr(
            f"min(struct({value_order_sql}, segment, center_income, center_spending)) {non_noise_filter} AS best"
        ),
        expr(f"int(count(1) {non_noise_filter}) AS segments"),
        expr(f"sum(if(segment = {NOISE}, customers, 0)) AS noise_points"),
        expr("try_divide(sum(income_sum), sum(income_count)) AS avg_income"),
        expr("try_divide(sum(spending_sum), sum(spending_count)) AS avg_spending"),
        expr("sum(customers) AS customers"),
    )
    return runs.filter("segments > 0").selectExpr(
        RUN,
        "customers",
        "segments",
        "noise_points",
        "avg_income",
        "avg_spending",
        "largest.segment AS largest_segment",
        "largest.percentage AS largest_percentage",
        "best.segment AS value_segment",
        "best.center_income AS value_income",
        "best.center_spending AS value_spending",
    )


def build_headlines(segments: DataFrame) -> DataFrame:
    """Format each run's ``build_overview`` row as a ``headline``; ``segments`` must include personas."""
    runs = build_overview(segments)
    for prefix in ("largest", "value"):
        label = segment_label(col(SEGMENT), expr("nullif(persona_name, '')")).alias(
            f"{prefix}_name"
        )
        labels = segments.select(RUN, col(SEGMENT).alias(f"{prefix}_segment"), label)
        runs = runs.join(labels, [RUN, f"{prefix}_segment"])
    headline = format_string(
        "Largest segment: %s, with %s%% of %,d customers. "
        "Most valuable: %s, at an income of %s and a spending score of %s.",
        "largest_name",
        fixed("largest_percentage"),
        "customers",
        "value_name",
        income_text("value_income"),
        fixed("value_spending", 0),
    )
    return runs.select(RUN, headline.alias("headline"))


def _with_correlation(totals: DataFrame) -> DataFrame:
    """Add the run's ``correlation``, pooled from per-segment joint moments; null if either variable is constant."""
    run_window = f"OVER (PARTITION BY {RUN})"
    moments = totals.selectExpr("*", "paired.x", "paired.y", "paired.x.count AS n")
    mean_offsets = [
        f"{v}.mean - try_divide(sum(n * {v}.mean) {run_window}, sum(n) {run_window}) AS d{v}"
        for v in "xy"
    ]
    denominator_sql = " * ".join(
        f"sqrt(sum(n * ({v}.variance + d{v} * d{v})) {run_window})" for v in "xy"
    )
    non_constant_sql = " AND ".join(
        f"min({v}.low) {run_window} < max({v}.high) {run_window}" for v in "xy"
    )
    corr_sql = f"try_divide(sum(n * (paired.covariance + dx * dy)) {run_window}, {denominator_sql})"
    return moments.selectExpr("*", *mean_offsets).selectExpr(
        "*", f"if({non_constant_sql}, {corr_sql}, NULL) AS correlation"
    )


def _format_by_finding(formatter: Callable[[str, str], Column]) -> Column:
    return coalesce(
        *(
            when(col("insight") == key, formatter(*FINDING_TEMPLATES[key]))
            for key in FINDING_TEMPLATES
        )
    )
