"""Single-model jobs that publish the fitted parameters and label the customers."""

import logging

from pyspark.sql import DataFrame

from segmill.operators.clustering.dispatch import cluster
from segmill.operators.clustering.mixture import fit_mixture, mixtures_to_df
from segmill.operators.clustering.settings import Settings
from segmill.operators.customers import CustomerBase
from segmill.operators.profiles import drop_noise
from segmill.plans.segmentation import fitted_centers
from segmill.runtime import create_small_df
from segmill.schema import CUSTOMER_ID, SEGMENT
from segmill.sinks.files import write_tables
from segmill.sinks.versions import VersionedFolder

log = logging.getLogger(__name__)


def run_gmm(base: CustomerBase, settings: Settings, output_dir: str) -> DataFrame:
    """Fit a Gaussian mixture, publish it with its BIC and AIC, and return labels and membership probabilities."""
    spark = base.customers.sparkSession
    mixture = fit_mixture(base.points, settings)
    log.info("%s has BIC %.1f and AIC %.1f.", settings.label, mixture.bic, mixture.aic)
    with VersionedFolder(spark, output_dir).publish() as path:
        mixtures_to_df(spark, [mixture]).write.parquet(f"{path}/mixture")
    return mixture.label(base.rows).select(
        CUSTOMER_ID, SEGMENT, "probabilities", "log_density"
    )


def run_dbscan(base: CustomerBase, settings: Settings, output_dir: str) -> DataFrame:
    """Run DBSCAN, publish the centers and the cluster and noise counts, and return the customer labels."""
    spark = base.customers.sparkSession
    clustering = cluster(base.points, settings)
    counts = (clustering.n_clusters, clustering.noise_points)
    log.info("%s found %d clusters and %d noise points.", settings.label, *counts)
    tables = {
        "centers": fitted_centers(base, clustering),
        "report": create_small_df(spark, [counts], "n_clusters int, noise_points long"),
    }
    with VersionedFolder(spark, output_dir).publish() as path:
        write_tables(tables, path)
    return clustering.label(base.rows).select(CUSTOMER_ID, SEGMENT, "is_core")


def run_clustering(
    base: CustomerBase, settings: Settings, output_dir: str
) -> DataFrame:
    """Fit the configured algorithm, publish the segment centers, and return labeled customers excluding noise."""
    clustering = cluster(base.points, settings)
    with VersionedFolder(base.customers.sparkSession, output_dir).publish() as path:
        fitted_centers(base, clustering).write.parquet(f"{path}/centers")
    return drop_noise(clustering.label(base.rows))
