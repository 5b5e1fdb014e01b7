"""Queries that evaluate the stored clustering runs on standardized income and spending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from segmill.functions.grades import silhouette_quality
from segmill.operators.customers import get_segment_members
from segmill.operators.metrics import agreement, dispersion, selection, silhouette
from segmill.plans.exports import export_ranking_tables
from segmill.queries.inputs import VECTOR_DIMS, Inputs, resolve_output_dir
from segmill.runtime import create_small_df
from segmill.schema import CLUSTER_FEATURES, CUSTOMER_ID, RUN, RUN_SEGMENT


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact silhouette score from all pairwise distances, with a quality grade."""
    labeled_points = Inputs(spark, data_dir).labeled_points()
    scores_df = silhouette.mean_silhouette_by_run(
        silhouette.exact_silhouettes(labeled_points)
    )
    return scores_df.withColumn("quality", silhouette_quality(col("silhouette")))


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score per segment and per run at the cost of an aggregation."""
    segment_scores_df = silhouette.estimated_silhouettes(
        Inputs(spark, data_dir).labeled_points()
    )
    return silhouette.with_run_silhouette(segment_scores_df).selectExpr(
        *RUN_SEGMENT, "members", "silhouette AS segment_silhouette", "run_silhouette"
    )


def silhouette_by_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's simplified silhouette and nearest other segment in the active run."""
    inputs = Inputs(spark, data_dir)
    members_df = get_segment_members(
        inputs.labels(active_only=True), inputs.base().rows
    )
    return dispersion.simplified_silhouette(
        members_df, CUSTOMER_ID, len(CLUSTER_FEATURES)
    ).drop(RUN)


def calinski_harabasz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's within- and between-cluster sums of squares and Calinski-Harabasz index."""
    inputs = Inputs(spark, data_dir)
    dispersion_df = dispersion.segment_dispersion(
        get_segment_members(inputs.labels(), inputs.base().rows), len(CLUSTER_FEATURES)
    )
    scores_df = dispersion.calinski_harabasz(dispersion_df.repartition(RUN))
    return scores_df.select(
        RUN, "n", "k", "within_ss", "between_ss", "calinski_harabasz"
    )


def davies_bouldin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar segment for each segment, along with the run's Davies-Bouldin index."""
    return dispersion.davies_bouldin(Inputs(spark, data_dir).labeled_points())


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index (ARI) for each pair of runs over their shared customers."""
    run_pairs_df = agreement.adjusted_rand_index(
        agreement.count_label_patterns(Inputs(spark, data_dir).labels())
    )
    return run_pairs_df.withColumn("ari", F.round("ari", 8))


def stored_run_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pairwise ARI of the stored k-means runs, grouped by number of clusters."""
    inputs = Inputs(spark, data_dir)
    kmeans_runs_df = inputs.table("past_runs").filter(
        "algorithm = 'kmeans' AND n_clusters IS NOT NULL"
    )
    stability_df = agreement.stability_by_key(
        inputs.labels(), kmeans_runs_df, "n_clusters"
    )
    return stability_df.withColumns(
        {name: F.round(name, 8) for name in agreement.ARI_AGGREGATES}
    )


def rank_stored_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the registered runs by composite metric score; the run with ``place`` 1 is recommended."""
    output_path = resolve_output_dir(spark, output_dir, "ranking")
    ranking_df = export_ranking_tables(
        Inputs(spark, data_dir).run_scores(), output_path
    )
    return ranking_df.select(RUN, *selection.METRICS, "score", "place")


def run_metric_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each registered run's metrics, flagging the best values and explaining missing ones."""
    return selection.explain_metrics(Inputs(spark, data_dir).run_scores())


def vector_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clustering quality metrics for the labels provided with the embeddings."""
    vectors_df = Inputs(spark, data_dir).vectors().filter("label IS NOT NULL")
    members_df = vectors_df.selectExpr(
        f"'given' AS {RUN}", "int(label) AS segment", "features"
    )
    runs_df = create_small_df(
        spark, [("given", None)], f"{RUN} string, algorithm string"
    )
    scores_df = selection.evaluate_runs(
        dispersion.LabeledPoints.of(members_df, VECTOR_DIMS), runs_df
    )
    return scores_df.select(
        "n", "k", "calinski_harabasz", "davies_bouldin", "silhouette"
    )
