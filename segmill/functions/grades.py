"""Threshold-based mappings from numeric metrics to descriptive labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    format_string,
    greatest,
    isnan,
    least,
    lit,
    when,
)

from segmill.functions.text import fixed

# The minimum value for each grade, best first, followed by the fallback grade.
_SILHOUETTE_GRADES = ({"strong": 0.7, "reasonable": 0.5, "weak": 0.25}, "poor")
_STABILITY_GRADES = ({"highly_stable": 0.9, "mostly_stable": 0.75}, "unstable")

# User-facing explanation of each stability grade.
_STABILITY_DESCRIPTIONS = {
    "highly_stable": "highly stable: other random starts find nearly the same segments",
    "mostly_stable": "mostly stable: other random starts move some customers near the borders",
    "unstable": "potentially unstable: the segments depend on the random start, so try other features or another k",
}


def assign_band(
    value: Column,
    low: Column | float | None,
    high: Column | float | None,
    labels: tuple[str, str, str] = ("low", "mid", "high"),
) -> Column:
    """Return the first label strictly below ``low``, the last strictly above ``high``, and the middle one otherwise.

    Null and NaN map to the middle band.
    """
    low_label, mid_label, high_label = labels
    return (
        when(value < low, low_label)
        .when((value > high) & ~isnan(value), high_label)
        .otherwise(mid_label)
    )


def silhouette_quality(silhouette: Column) -> Column:
    """Grade cluster quality from a silhouette score; null input returns null."""
    return _assign_grade(silhouette, *_SILHOUETTE_GRADES)


def stability_verdict(mean_ari: Column) -> Column:
    """Grade the stability of repeated fits from their mean adjusted Rand index."""
    return _assign_grade(mean_ari, *_STABILITY_GRADES)


def stability_sentence(mean_ari: Column) -> Column:
    """Describe the ``stability_verdict`` in a sentence."""
    grade = stability_verdict(mean_ari)
    description = coalesce(
        *(when(grade == name, text) for name, text in _STABILITY_DESCRIPTIONS.items())
    )
    return format_string(
        "With a mean ARI of %s, the segmentation is %s.",
        fixed(mean_ari, 3),
        description,
    )


def correlation_reading(correlation: Column) -> Column:
    """Strength and direction of a correlation, as in 'weak positive'."""
    magnitude = F.abs(correlation)
    strength = (
        when(magnitude > 0.5, "strong")
        .when(magnitude > 0.3, "moderate")
        .otherwise("weak")
    )
    return concat_ws(
        " ", strength, when(correlation > 0, "positive").otherwise("negative")
    )


def max_segment_count(customer_count: Column, upper_bound: int = 10) -> Column:
    """Return the maximum useful segment count: one per five customers, clamped to [2, ``upper_bound``]."""
    return greatest(lit(2), least(lit(upper_bound), floor(customer_count / 5))).cast(
        "int"
    )


def _assign_grade(
    value: Column, thresholds: dict[str, float], default_grade: str
) -> Column:
    cases = [when(value >= threshold, grade) for grade, threshold in thresholds.items()]
    return coalesce(*cases, when(value.isNotNull(), default_grade))
