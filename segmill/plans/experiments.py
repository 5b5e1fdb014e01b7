"""Run multiple clustering configurations on one customer base and compare the results."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, lit, sort_array

from segmill import limits
from segmill.errors import DataError
from segmill.operators.clustering.dispatch import Clustering, cluster
from segmill.operators.clustering.settings import Settings
from segmill.operators.configs import TYPED_SETTINGS, check_configs
from segmill.operators.customers import CustomerBase
from segmill.operators.metrics.dispersion import LabeledPoints
from segmill.operators.metrics.selection import (
    METRICS,
    evaluate_runs,
    filter_runs_with_metrics,
    rank,
)
from segmill.operators.personas import PersonaRules
from segmill.plans.segmentation import fitted_segments
from segmill.runtime import collect_bounded, run_isolated, create_small_df, union_all
from segmill.schema import CUSTOMER_ID, RUN, SEGMENT
from segmill.sinks.files import write_parquet, write_summary_csv, write_tables
from segmill.sinks.versions import VersionedFolder

log = logging.getLogger(__name__)

# Default candidate models for a new customer base.
DEFAULT_SUITE = {
    **{f"kmeans_k{k}": Settings("kmeans", n_clusters=k) for k in range(2, 6)},
    "agglomerative_ward_k5": Settings("agglomerative", n_clusters=5, linkage="ward"),
    "dbscan_eps5": Settings("dbscan", eps=5.0, min_samples=4),
    "gmm_k5": Settings("gmm", n_clusters=5, covariance_type="full"),
}

_OUTCOME_SCHEMA = (
    "settings_key string, status string, algorithm_name string, n_clusters int, "
    "noise_points long, segment_sizes array<long>, inertia double"
)


@dataclass(frozen=True)
class ComparisonResult:
    """The candidate ``ranking``, with the name and clustering of the top-ranked candidate."""

    ranking: DataFrame
    recommended: str
    best: Clustering


def compare_candidates(
    base: CustomerBase,
    output_dir: str,
    candidates: Mapping[str, Settings] = DEFAULT_SUITE,
) -> ComparisonResult:
    """Fit, evaluate and rank the candidates, and publish their labels and the comparison.

    Candidates that fail or find no clusters are logged and skipped.
    """
    points = base.points
    spark = points.df.sparkSession
    with VersionedFolder(spark, output_dir).publish() as path:

        def fit_candidate(name):
            clustering = cluster(points, candidates[name])
            if not clustering.n_clusters:
                raise DataError("Every point is noise.")
            _labels(base, clustering).write.parquet(f"{path}/labels/candidate={name}")
            return clustering

        fits, failures = run_isolated(
            spark, {name: partial(fit_candidate, name) for name in candidates}
        )
        if not fits:
            raise DataError(f"No candidate gave clusters: {failures}")

        labeled_points = union_all(
            fit.points.withColumn(RUN, lit(name)) for name, fit in fits.items()
        )
        runs = [(name, fit.settings.name, fit.n_clusters) for name, fit in fits.items()]
        runs = create_small_df(
            spark, runs, f"{RUN} string, algorithm string, n_clusters int"
        )
        ranking = rank(
            evaluate_runs(LabeledPoints.of_points(labeled_points, points.dims), runs),
            tie_break=[RUN],
        )
        metric_columns = *METRICS, "score", "place", "silhouette_error"
        ranking = ranking.selectExpr(
            f"{RUN} AS candidate", "n_clusters", *metric_columns
        )
        ranking = write_parquet(ranking, f"{path}/ranking")
        write_summary_csv(
            filter_runs_with_metrics(ranking), f"{path}/comparison", ["place"]
        )
    recommended = ranking.filter("place = 1").first().candidate
    return ComparisonResult(ranking, recommended, fits[recommended])


def run_configs(
    base: CustomerBase, configs: DataFrame, rules: PersonaRules, output_dir: str
) -> DataFrame:
    """Fit every valid config and return each config's ``status`` and outcome.

    Equivalent configs share one fit and one subdirectory containing the labels, segments and
    outcome. Results that are already published are reused. A failed fit is logged and gets the
    status 'failed' without stopping the others.
    """
    spark = configs.sparkSession
    checked_configs = check_configs(configs, base.points.total)
    for problem, count in (
        checked_configs.filter("problem IS NOT NULL")
        .groupBy("problem")
        .count()
        .collect()
    ):
        log.warning("%d configs are invalid: %s", count, problem)
    valid_configs = checked_configs.filter("problem IS NULL").selectExpr(
        "settings_key", "algorithm_key AS algorithm", *TYPED_SETTINGS
    )
    jobs = {
        row.settings_key: partial(
            _get_or_create_result,
            base,
            Settings.from_row(row),
            rules,
            output_dir,
            row.settings_key,
        )
        for row in collect_bounded(
            valid_configs.distinct(), limits.REGISTER_ROWS, "different fits"
        )
    }
    result_paths, _ = run_isolated(spark, jobs)
    outcomes = spark.read.schema(_OUTCOME_SCHEMA).parquet(
        *(f"{path}/outcome" for path in result_paths.values())
    )
    report = checked_configs.select(
        "config_id", "problem", "label", "settings_key"
    ).join(outcomes, "settings_key", "left")
    return report.withColumn(
        "status", expr("nvl2(problem, 'invalid', nvl(status, 'failed'))")
    )


def _labels(base: CustomerBase, clustering: Clustering) -> DataFrame:
    return clustering.label(base.rows).select(CUSTOMER_ID, SEGMENT)


def _get_or_create_result(
    base: CustomerBase,
    settings: Settings,
    rules: PersonaRules,
    output_dir: str,
    key: str,
) -> str:
    """Return the result path for these settings, fitting and publishing first if no result exists."""
    folder = VersionedFolder(base.customers.sparkSession, f"{output_dir}/{key}")
    if folder.versions():
        log.info("Skipping %s, which has finished before.", settings.label)
        return folder.latest()
    clustering = cluster(base.points, settings)
    tables = {
        "labels": _labels(base, clustering),
        "segments": rules.classify(fitted_segments(base, clustering)),
    }
    with folder.publish() as path:
        outcome = write_tables(tables, path)["segments"].agg(
            lit(key).alias("settings_key"),
            lit(settings.label).alias("label"),
            lit("done" if clustering.n_clusters else "no_clusters").alias("status"),
            lit(settings.name).alias("algorithm_name"),
            lit(clustering.n_clusters).alias("n_clusters"),
            lit(clustering.noise_points).cast("long").alias("noise_points"),
            sort_array(collect_list("customers"), asc=False).alias("segment_sizes"),
            lit(clustering.inertia).cast("double").alias("inertia"),
        )
        outcome.write.parquet(f"{path}/outcome")
    return path
