"""Queries that write CSV files and text reports, and return the exported data."""

from pyspark.sql import DataFrame, SparkSession

from segmill.operators.reports import DEFAULT_ADVICE
from segmill.plans import exports
from segmill.queries.inputs import Inputs, resolve_output_dir
from segmill.schema import RUN_SEGMENT


def export_segmented_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every customer with their segment in the active run as CSV."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "segmented-customers")
    return exports.export_customers_csv(
        inputs.table("shoppers"), inputs.labels(active_only=True), output_path
    )


def export_segment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one CSV row per segment of the active run, with its persona and strategy."""
    profiles_df = Inputs(spark, data_dir).portraits(active_only=True)
    return exports.export_summary_csv(
        profiles_df, resolve_output_dir(spark, output_dir, "segment-summary")
    )


def export_model_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the quality metrics of the registered runs as CSV."""
    scores_df = Inputs(spark, data_dir).run_scores()
    return exports.export_evaluation_csv(
        scores_df, resolve_output_dir(spark, output_dir, "evaluation")
    )


def export_insights_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a text report with the profile and strategy of each segment in the active run."""
    profiles_df = Inputs(spark, data_dir).portraits(active_only=True)
    return exports.export_insights_text(
        profiles_df, resolve_output_dir(spark, output_dir, "insights")
    )


def export_persona_playbook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write marketing and retention advice for every segment of every run."""
    profiles_df = Inputs(spark, data_dir).portraits()
    advice_df = exports.export_playbook_text(
        profiles_df, resolve_output_dir(spark, output_dir, "playbook")
    )
    persona_columns = ("persona_key", "persona_name")
    return advice_df.select(
        *RUN_SEGMENT, *persona_columns, "customers", "percentage", *DEFAULT_ADVICE
    )
