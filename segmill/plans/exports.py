"""Export stored segmentations for analysts and reporting tools.

CSV exports use a fixed path in the output directory and are overwritten on rerun. Other exports publish a new version.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col

from segmill.functions.text import algorithm_label
from segmill.operators import contrasts, profiles, reports
from segmill.operators.metrics.selection import (
    METRICS,
    filter_runs_with_metrics,
    explain_metrics,
    rank,
)
from segmill.runtime import materialize
from segmill.schema import CSV_HEADERS, CUSTOMER_ID, RUN, RUN_SEGMENT, SEGMENT
from segmill.sinks import files
from segmill.sinks.versions import VersionedFolder

# Maps column names to CSV headers for the segment summary.
SUMMARY_HEADERS = {
    SEGMENT: "Segment",
    "persona_name": "Persona",
    "customers": "Customers",
    "percentage": "Percentage",
    "profile": "Profile",
    "key_characteristics": "Key Characteristics",
    "strategy": "Strategy",
}


def export_customers_csv(
    customers: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Export every customer with all their columns and their segment for one run (null if unlabeled)."""
    extra_columns = [name for name in customers.columns if name not in CSV_HEADERS]
    # Both sides are deduplicated on the join key alone, so the join needs no extra shuffle.
    segments = labels.groupBy(CUSTOMER_ID).agg(F.max(SEGMENT).alias(SEGMENT))
    export_df = customers.dropDuplicates([CUSTOMER_ID]).join(
        segments, CUSTOMER_ID, "left"
    )
    export_df = export_df.select(*CSV_HEADERS, *extra_columns, SEGMENT)
    with VersionedFolder(export_df.sparkSession, output_dir).publish_as(
        "customers"
    ) as path:
        files.write_csv(export_df, path, {**CSV_HEADERS, SEGMENT: "Segment"})
    return files.read_csv(f"{output_dir}/customers", export_df)


def export_summary_csv(named_segments: DataFrame, output_dir: str) -> DataFrame:
    """Export the persona, size, profile and strategy of each named segment in one run."""
    text_columns = {
        "profile": col("summary"),
        "key_characteristics": array_join("characteristics", ", "),
    }
    export_df = named_segments.withColumns(text_columns).select(*SUMMARY_HEADERS)
    return _export_table(export_df, output_dir, "summary", [SEGMENT], SUMMARY_HEADERS)


def export_profiles_csv(labeled_customers: DataFrame, output_dir: str) -> DataFrame:
    """Export full segment profiles. Unlike the CSV, the returned DataFrame distinguishes empty strings from nulls."""
    segment_profiles = materialize(profiles.full_profiles(labeled_customers)).df
    _export_table(segment_profiles, output_dir, "profiles", RUN_SEGMENT)
    return segment_profiles


def export_evaluation_csv(scores: DataFrame, output_dir: str) -> DataFrame:
    """Export the metrics of each run that has any, and publish ``notes`` explaining missing metrics."""
    label = algorithm_label(col("algorithm")).alias("algorithm_label")
    export_df = filter_runs_with_metrics(scores).select(
        RUN, label, "clusters", *METRICS
    )
    with _publish(export_df, output_dir) as path:
        explain_metrics(scores).filter("NOT available").write.parquet(f"{path}/notes")
    return _export_table(export_df, output_dir, "evaluation", [RUN])


def export_ranking_tables(scores: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``ranking`` of runs with at least one metric, and list the other runs in ``left_out``."""
    ranking = rank(filter_runs_with_metrics(scores))
    unranked_notes = explain_metrics(scores.filter(coalesce(*METRICS).isNull()))
    reasons = unranked_notes.filter("metric = 'silhouette'").selectExpr(
        RUN, "note AS reason"
    )
    with _publish(scores, output_dir) as path:
        return files.write_tables({"ranking": ranking, "left_out": reasons}, path)[
            "ranking"
        ]


def export_insights_text(named_segments: DataFrame, output_dir: str) -> DataFrame:
    """Export one text file with a block per named segment in one run. Writes nothing for empty input."""
    blocks = materialize(
        named_segments.select(*RUN_SEGMENT, reports.format_insight().alias("block"))
    )
    if blocks.rows:
        with _publish(named_segments, output_dir) as path:
            files.write_text_blocks(blocks.compact, f"{path}/insights")
    return blocks.df.drop(RUN)


def export_playbook_text(named_segments: DataFrame, output_dir: str) -> DataFrame:
    """Export one text file per run, with a block of recommendations for each named segment."""
    recommendations = materialize(reports.playbook(named_segments))
    with _publish(named_segments, output_dir) as path:
        files.write_text_blocks(
            recommendations.compact, f"{path}/playbook", file_per=RUN
        )
    return recommendations.df


def export_differences_text(labeled_customers: DataFrame, output_dir: str) -> DataFrame:
    """Export one text file per run, with a line per segment comparing it to the overall customer base."""
    features = list(profiles.resolve_numeric_features(labeled_customers))
    moments = profiles.feature_moments(profiles.aggregate_segments(labeled_customers))
    deltas = materialize(
        contrasts.pivot_deltas(contrasts.compute_segment_deltas(moments), features)
    ).df
    lines = deltas.withColumn("line", contrasts.format_delta_summary(features))
    with _publish(labeled_customers, output_dir) as path:
        files.write_text(lines, f"{path}/differences", "line", SEGMENT, file_per=RUN)
    return deltas


def _export_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    order_by: Sequence[str],
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a single sorted CSV file to a fixed path and read it back."""
    with VersionedFolder(df.sparkSession, output_dir).publish_as(name) as path:
        files.write_summary_csv(df, path, order_by, headers)
    return files.read_csv(f"{output_dir}/{name}", df)


def _publish(df: DataFrame, output_dir: str) -> AbstractContextManager[str]:
    return VersionedFolder(df.sparkSession, output_dir).publish()
