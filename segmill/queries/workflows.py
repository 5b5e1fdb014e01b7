"""Queries that run end-to-end pipelines, from raw tables to a published output directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from segmill.operators.clustering.settings import Settings
from segmill.operators.customers import with_visits
from segmill.operators.features import center_column
from segmill.operators.personas import CENTER_COLUMNS, PersonaBook
from segmill.plans import deployment, experiments, segmentation
from segmill.queries.inputs import Inputs, resolve_output_dir
from segmill.schema import CUSTOMER_ID, NUMERIC_FEATURES, SEGMENT, VISITS
from segmill.sinks.versions import VersionedFolder


def segment_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five k-means segments, assign personas and write their metrics, profiles and insights."""
    inputs = Inputs(spark, data_dir)
    segments_df = segmentation.run_segmentation(
        inputs.as_stored("shoppers"),
        inputs.persona_book(),
        Settings(),
        resolve_output_dir(spark, output_dir, "segmentation"),
    )
    metric_columns = ("customers", "percentage", "inertia")
    return segments_df.select(
        SEGMENT, *CENTER_COLUMNS, *metric_columns, "persona_key", "persona_name"
    )


def segment_on_chosen_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = (*NUMERIC_FEATURES, VISITS),
) -> DataFrame:
    """Fit five k-means segments on the given features and report each feature's F-ratio."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "segmentation")
    customers_df = with_visits(
        inputs.as_stored("shoppers").dropDuplicates([CUSTOMER_ID]),
        inputs.table("score_requests"),
    )
    persona_book = replace(PersonaBook.default(spark), rules=inputs.persona_rules())
    segments_df = segmentation.run_segmentation(
        customers_df, persona_book, Settings(), output_path, features
    )
    separation_df = spark.read.parquet(
        f"{VersionedFolder(spark, output_path).latest()}/separation"
    )
    f_ratio_by_feature = dict(separation_df.select("feature", "f_ratio").collect())
    f_ratios = (
        lit([f_ratio_by_feature.get(name) for name in features])
        .cast("array<double>")
        .alias("f_ratios")
    )
    center = array(*map(center_column, features)).alias("center")
    return segments_df.select(
        SEGMENT, center, "customers", "inertia", "persona_key", f_ratios
    )


def segment_uploaded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the uploaded files, select k, cluster the customers, assign personas and write a report."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "upload-segmentation")
    segments_df = segmentation.segment_uploads(
        inputs.table("upload_files"), inputs.persona_book(), output_path
    )
    return segments_df.select(
        SEGMENT, "k", *CENTER_COLUMNS, "customers", "silhouette", "persona_key"
    )


def full_segmentation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a new segmentation, write its text report and return the numbered report lines."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "report")
    return segmentation.write_report(
        inputs.as_stored("shoppers"), inputs.persona_book(), output_path
    )


def run_candidate_configs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit every clustering config submitted by analysts, isolating failures per config."""
    inputs = Inputs(spark, data_dir)
    results_df = experiments.run_configs(
        inputs.base(),
        inputs.table("candidate_configs"),
        inputs.persona_rules(),
        resolve_output_dir(spark, output_dir, "configs"),
    )
    metric_columns = ("n_clusters", "noise_points", "segment_sizes", "inertia")
    return results_df.select("config_id", "status", "algorithm_name", *metric_columns)


def compare_default_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, evaluate and rank the seven default candidates; rank 1 is the recommended model."""
    output_path = resolve_output_dir(spark, output_dir, "comparison")
    return experiments.compare_candidates(
        Inputs(spark, data_dir).base(), output_path
    ).ranking.drop("silhouette_error")


def deploy_recommended_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the best default candidate as the scoring model and score all requests with it."""
    inputs = Inputs(spark, data_dir)
    segments_df = deployment.deploy_best_model(
        inputs.table("shoppers"),
        inputs.table("score_requests"),
        inputs.persona_rules(),
        resolve_output_dir(spark, output_dir, "deployment"),
    )
    return segments_df.select(
        SEGMENT, "candidate", *CENTER_COLUMNS, "persona_key", "requests"
    )
