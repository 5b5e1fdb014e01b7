"""Report formatting for segments enriched with aggregates, descriptions and personas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    regexp_replace,
)

from segmill.functions.text import fixed
from segmill.operators.profiles import UNKNOWN_GENRE
from segmill.runtime import create_small_df, union_all
from segmill.schema import SEGMENT

# Fallback playbook advice for personas missing from the catalog.
DEFAULT_ADVICE = {
    "interpretation": "This group has no catalog entry; go by its profile.",
    "opportunity": "Find out what its members buy before making offers.",
    "marketing": "Test a few small campaigns and keep the one that works.",
    "retention": "Watch how often they visit, and get in touch when that drops.",
}

# Per-segment templates for the insights report and the playbook.
_INSIGHT_FORMAT = """\
Cluster %d - %s (%s)
  Size: %d customers (%s%% of total) | Avg Age: %s | Avg Income: $%sk | Avg Spending: %s | Top Genre: %s
  Strategy: %s"""
_PLAYBOOK_FORMAT = """\
Persona: %s (Cluster %d, %d customers, %s%%)
  Profile: %s
  Characteristics: %s
  Interpretation: %s
  Opportunity: %s
  Marketing: %s
  Retention: %s"""

_SEPARATOR_WIDTH = 60


def format_insight() -> Column:
    """Format a segment's persona, statistics and strategy as three lines of text."""
    return format_string(
        _INSIGHT_FORMAT,
        SEGMENT,
        expr("nvl(persona_name, '')"),
        regexp_replace(expr("nvl(description, '')"), r"(?U)\A\s+|\s+\z", ""),
        "customers",
        *map(fixed, ["percentage", "age_mean", "income_mean", "spending_mean"]),
        coalesce("top_genre", lit(UNKNOWN_GENRE)),
        expr("nvl(strategy, '')"),
    )


def playbook(segments: DataFrame) -> DataFrame:
    """Fill in default advice for unknown personas and add each segment's formatted playbook text as ``block``."""
    named_segments = segments.withColumn(
        "persona_name", coalesce("persona_name", "persona_key")
    )
    playbook_text = format_string(
        _PLAYBOOK_FORMAT,
        "persona_name",
        SEGMENT,
        "customers",
        fixed("percentage"),
        "summary",
        array_join("characteristics", ", "),
        *DEFAULT_ADVICE,
    )
    return named_segments.fillna(DEFAULT_ADVICE).withColumn("block", playbook_text)


def build_full_report(
    segments: DataFrame,
    profiles: DataFrame,
    k: int,
    silhouette: float,
    error_bound: float,
) -> DataFrame:
    """Build one run's report as ``line_number`` and ``line`` rows covering the selected k, profiles and insights."""
    row_format = "  ".join(f"%{max(len(name), 12)}s" for name in profiles.columns)
    cells = [
        fixed(name, 2) if dtype == "double" else col(name)
        for name, dtype in profiles.dtypes
    ]
    report_header = [
        "=" * _SEPARATOR_WIDTH,
        "Customer segmentation report",
        "=" * _SEPARATOR_WIDTH,
        f"Best number of segments: {k}",
        f"Best silhouette: {silhouette:.3f}"
        + (f" (estimated to within {error_bound:g})" if error_bound else ""),
        "",
        "Segment profiles",
        row_format % tuple(profiles.columns),
    ]
    insights_header = ["", "Personas and strategies", "-" * _SEPARATOR_WIDTH]
    header_rows = [(0, 0, "\n".join(report_header)), (2, 0, "\n".join(insights_header))]
    sections = [
        create_small_df(
            segments.sparkSession, header_rows, "section int, segment int, text string"
        ),
        _build_section(1, profiles, format_string(row_format, *cells)),
        _build_section(3, segments, format_insight()),
    ]
    # A report has only a few lines per segment of one run, so an unpartitioned window is safe.
    lines = union_all(sections).selectExpr(
        "*", r"posexplode(split(text, '\n')) AS (place, line)"
    )
    return lines.selectExpr(
        "row_number() OVER (ORDER BY section, segment, place) AS line_number", "line"
    )


def _build_section(section_number: int, df: DataFrame, text: Column) -> DataFrame:
    return df.select(lit(section_number).alias("section"), SEGMENT, text.alias("text"))
