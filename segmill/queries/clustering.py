"""Clustering queries. Unless noted otherwise, the features are standardized income and spending."""

import logging
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit

from segmill.operators.clustering.agglomerative import build_hierarchy
from segmill.operators.clustering.dbscan import dbscan, dbscan_sweep
from segmill.operators.clustering.dispatch import cluster
from segmill.operators.clustering.kmeans import fit_kmeans
from segmill.operators.clustering.mixture import fit_mixtures, mixtures_to_df
from segmill.operators.clustering.points import PointSet
from segmill.operators.clustering.settings import COVARIANCE_TYPES, METRICS, Settings
from segmill.operators.customers import CustomerBase
from segmill.operators.metrics import tuning
from segmill.operators.relational.joins import lookup_join
from segmill.plans import fits, malls
from segmill.plans.preparation import fit_customer_features
from segmill.queries.inputs import Inputs, resolve_output_dir
from segmill.runtime import run_concurrently, materialize, union_all
from segmill.schema import CUSTOMER_ID, NUMERIC_FEATURES, SEGMENT

log = logging.getLogger(__name__)

SEGMENT_COUNTS = range(2, 11)

# Parameter grid of (eps, min_samples) pairs for the DBSCAN sweep.
DBSCAN_GRID = list(product((0.05, 0.1, 0.25, 0.5), (4, 50)))

COSINE_DBSCAN = Settings("dbscan", eps=0.62, min_samples=4, metric="cosine")
COSINE_AVERAGE = Settings("agglomerative", linkage="average", metric="cosine")

_CENTER_EXPRS = ("center[0] AS center_income", "center[1] AS center_spending")


def kmeans_segments(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit k-means (k=5 by default) and return each customer's segment, centroid and distance to it."""
    base = Inputs(spark, data_dir).base()
    model = fit_kmeans(base.points, settings)
    labeled_df = model.label(base.rows).withColumn(
        "center", lit(model.centers.tolist())[col(SEGMENT)]
    )
    return labeled_df.selectExpr(CUSTOMER_ID, SEGMENT, *_CENTER_EXPRS, "distance")


def kmeans_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with k-means (k=5) on age, income, spending and genre."""
    features_df, preprocessor = fit_customer_features(
        Inputs(spark, data_dir).table("shoppers")
    )
    points = PointSet.of(features_df, dims=len(preprocessor.feature_names))
    return fit_kmeans(points).label(features_df).drop("features")


def kmeans_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings with k-means (k=5), excluding incomplete vectors."""
    inputs = Inputs(spark, data_dir)
    vectors_df = inputs.vectors()
    points = PointSet.of(vectors_df, "vec_id")
    log.info(
        "Left out %d incomplete vectors.",
        inputs.as_stored("embeddings").count() - points.total,
    )
    return fit_kmeans(points).label(vectors_df).select("vec_id", SEGMENT, "distance")


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elbow curve and silhouette scores for k from 2 to 10, flagging the best k."""
    return tuning.sweep_k(Inputs(spark, data_dir).base().points).scores


def kmeans_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster stability across ten independent k-means fits (k=5)."""
    return tuning.kmeans_stability(Inputs(spark, data_dir).base().points).drop(
        "reading"
    )


def kmeans_per_mall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a separate k-means model for each mall in a single job."""
    shoppers_df = Inputs(spark, data_dir).table("shoppers")
    return malls.segment_malls(
        shoppers_df, resolve_output_dir(spark, output_dir, "mall-segments")
    ).drop("converged")


def gmm_soft_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a five-component Gaussian mixture and return each customer's membership probabilities."""
    output_path = resolve_output_dir(spark, output_dir, "mixture")
    return fits.run_gmm(Inputs(spark, data_dir).base(), Settings("gmm"), output_path)


def gmm_covariance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five-component Gaussian mixtures across the four covariance types by BIC and AIC."""
    settings_grid = [
        Settings("gmm", covariance_type=cov_type) for cov_type in COVARIANCE_TYPES
    ]
    mixtures = fit_mixtures(Inputs(spark, data_dir).base().points, settings_grid)
    return mixtures_to_df(spark, mixtures).drop("k")


def gmm_component_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Gaussian mixtures with 2 to 10 components by BIC and AIC."""
    settings_grid = [Settings("gmm", n_clusters=k) for k in SEGMENT_COUNTS]
    mixtures = fit_mixtures(Inputs(spark, data_dir).base().points, settings_grid)
    return mixtures_to_df(spark, mixtures).drop("covariance_type")


def agglomerative_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments using Ward (minimum variance) linkage."""
    base = Inputs(spark, data_dir).base()
    settings = Settings("agglomerative", linkage="ward")
    hierarchy = build_hierarchy(base.points, settings)
    segments = hierarchy.cut(settings.n_clusters)
    centers = hierarchy.centers(settings.n_clusters)
    labeled_df = hierarchy.attach(base.rows, segment=segments, center=centers[segments])
    return labeled_df.selectExpr(CUSTOMER_ID, SEGMENT, *_CENTER_EXPRS)


def ward_hierarchy_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's nested segment labels from one Ward dendrogram cut at k from 2 to 10."""
    base = Inputs(spark, data_dir).base()
    hierarchy = build_hierarchy(
        base.points, Settings("agglomerative", max(SEGMENT_COUNTS))
    )
    cuts = np.column_stack([hierarchy.cut(k) for k in SEGMENT_COUNTS])
    return hierarchy.attach(base.rows, segments=cuts).select(CUSTOMER_ID, "segments")


def agglomerative_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments using complete linkage, including each segment's diameter."""
    base = Inputs(spark, data_dir).base()
    settings = Settings("agglomerative", linkage="complete")
    hierarchy = build_hierarchy(base.points, settings)
    segments = hierarchy.cut(settings.n_clusters)
    diameters = hierarchy.top_heights(settings.n_clusters)[segments]
    labeled_df = hierarchy.attach(base.rows, segment=segments, diameter=diameters)
    return labeled_df.select(CUSTOMER_ID, SEGMENT, "diameter")


def agglomerative_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five segments using average linkage, returning one row per customer and distance metric."""
    base = Inputs(spark, data_dir).base()
    points = base.points

    def cluster_with_metric(metric):
        clustering = cluster(
            points, Settings("agglomerative", linkage="average", metric=metric)
        )
        return clustering.label(base.rows).select(
            CUSTOMER_ID, lit(metric).alias("metric"), SEGMENT
        )

    return union_all(
        run_concurrently(
            spark, [partial(cluster_with_metric, metric) for metric in METRICS]
        )
    )


def agglomerative_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments using single linkage, which isolates outliers."""
    base = Inputs(spark, data_dir).base()
    clustering = cluster(base.points, Settings("agglomerative", linkage="single"))
    sizes_df = materialize(
        clustering.points.groupBy(SEGMENT).agg(F.sum("weight").alias("segment_size"))
    )
    joined_df = lookup_join(clustering.label(base.rows), sizes_df, [SEGMENT])
    return joined_df.select(CUSTOMER_ID, SEGMENT, "segment_size")


def segment_by_cosine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers by cosine distance on standardized age, income and spending."""
    base = CustomerBase.of(
        Inputs(spark, data_dir).table("shoppers"), features=NUMERIC_FEATURES
    )
    labeled_df = fits.run_clustering(
        base, COSINE_AVERAGE, resolve_output_dir(spark, output_dir, "directions")
    )
    return labeled_df.select(CUSTOMER_ID, SEGMENT, "start_group")


def dbscan_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers with DBSCAN, labeling those outside dense regions as noise."""
    output_path = resolve_output_dir(spark, output_dir, "dense-regions")
    return fits.run_dbscan(
        Inputs(spark, data_dir).base(), Settings("dbscan"), output_path
    )


def dbscan_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cluster count and amount of noise for each parameter pair in ``DBSCAN_GRID``."""
    return dbscan_sweep(Inputs(spark, data_dir).base().points, DBSCAN_GRID)


def dbscan_per_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN separately for each mall to find its clusters and outliers."""
    return malls.run_dbscan_by_mall(Inputs(spark, data_dir).table("shoppers"))


def dbscan_cosine_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cosine DBSCAN on the embeddings, excluding zero vectors because they have no direction."""
    vectors_df = (
        Inputs(spark, data_dir)
        .vectors()
        .filter(exists("features", lambda value: value != 0))
    )
    clustering = dbscan(PointSet.of(vectors_df, "vec_id"), COSINE_DBSCAN)
    return clustering.label(vectors_df).select("vec_id", SEGMENT, "is_core")
