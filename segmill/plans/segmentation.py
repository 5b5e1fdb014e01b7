"""End-to-end segmentation: cluster customers, assign personas, analyze segments and publish the results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from segmill.functions.geometry import squared_distance_sql
from segmill.functions.text import percentage
from segmill.operators import contrasts, insights, profiles, reports
from segmill.operators.clustering.dispatch import Clustering, cluster
from segmill.operators.clustering.settings import Settings
from segmill.operators.customers import CustomerBase
from segmill.operators.features import center_column
from segmill.operators.metrics.dispersion import LabeledPoints
from segmill.operators.metrics.selection import evaluate_runs
from segmill.operators.metrics.silhouette import Accuracy
from segmill.operators.metrics.tuning import SweepResult, kmeans_stability, sweep_k
from segmill.operators.personas import PersonaBook, with_quartiles
from segmill.operators.quality import validate_customers
from segmill.operators.relational.joins import lookup_join
from segmill.plans.ingest import parse_uploads
from segmill.runtime import (
    checkpoint,
    once,
    run_isolated,
    run_concurrently,
    create_small_df,
    materialize,
)
from segmill.schema import (
    ATTRIBUTES,
    CLUSTER_FEATURES,
    CSV_HEADERS,
    NUMERIC_FEATURES,
    RUN,
    SEGMENT,
)
from segmill.sinks import files
from segmill.sinks.versions import VersionedFolder
from segmill.sources.uploads import read_upload_folder

MOST_SEGMENTS = 10


def run_segmentation(
    shoppers: DataFrame,
    book: PersonaBook,
    settings: Settings,
    output_dir: str,
    features: Sequence[str] = CLUSTER_FEATURES,
    accuracy: Accuracy = Accuracy(),
) -> DataFrame:
    """Segment a customer table on any numeric ``features``, and return one row per named segment.

    Publishes the labeled ``customers``, the ``segments``, and one table per analysis. Analyses cover age,
    income, spending and the selected features. A failed analysis is logged and recorded in ``failures``;
    the others are still published.
    """
    spark = shoppers.sparkSession
    base = CustomerBase.of(validate_customers(shoppers), ATTRIBUTES, features)
    clustering = cluster(base.points, settings)
    with VersionedFolder(spark, output_dir).publish() as path:
        tables = {
            "customers": _label_customers(base, clustering),
            "segments": book.name(fitted_segments(base, clustering)),
        }
        tables = files.write_tables(tables, path)
        labeled_customers = base.table.derive(tables["customers"]).compact
        jobs = {
            name: lambda name=name, builder=builder: builder().write.parquet(
                f"{path}/{name}"
            )
            for name, builder in _analysis_builders(
                base, clustering, labeled_customers, accuracy
            ).items()
        }
        _, failures = run_isolated(spark, jobs)
        if failures:
            failures_df = create_small_df(
                spark, failures.items(), "analysis string, reason string"
            )
            failures_df.write.parquet(f"{path}/failures")
    return tables["segments"]


def fitted_centers(base: CustomerBase, clustering: Clustering) -> DataFrame:
    """Return cluster centers in standardized and original units, with the quartile thresholds for personas.

    If income or spending was not a clustering feature, its segment mean is used instead.
    """
    centers = clustering.centers.select(
        "*", *base.preparation.original_units(col("center"))
    )
    if unclustered_stats := {
        name: row
        for name, row in base.band_statistics.items()
        if name not in base.statistics
    }:
        means = profiles.with_centers(
            profiles.aggregate_segments(
                _label_customers(base, clustering), list(unclustered_stats)
            ),
            unclustered_stats,
        )
        centers = centers.join(
            means.select(SEGMENT, *map(center_column, unclustered_stats)),
            SEGMENT,
            "left",
        )
    return with_quartiles(centers, base.band_statistics)


def fitted_segments(base: CustomerBase, clustering: Clustering) -> DataFrame:
    """Return ``fitted_centers`` with each segment's ``customers``, ``percentage`` and ``inertia``."""
    points = base.points
    centers = materialize(fitted_centers(base, clustering))
    squared_distance = squared_distance_sql("features", "center", points.dims)
    segment_stats = lookup_join(clustering.points, centers, [SEGMENT]).groupBy(SEGMENT)
    segment_stats = segment_stats.agg(
        expr("sum(weight) AS customers"),
        expr(f"sum(weight * {squared_distance}) AS inertia"),
    )
    segments = lookup_join(
        centers.compact, centers.derive(segment_stats), [SEGMENT], "left"
    ).fillna(0, ["customers", "inertia"])
    return segments.withColumn(
        "percentage", percentage(col("customers"), lit(points.total))
    )


def write_report(shoppers: DataFrame, book: PersonaBook, output_dir: str) -> DataFrame:
    """Select k for k-means, then publish and return the full text report."""
    base = CustomerBase.of(validate_customers(shoppers), keep=ATTRIBUTES)
    sweep = _choose_k(base)
    with VersionedFolder(shoppers.sparkSession, output_dir).publish() as path:
        return _write_findings(base, sweep, book, path)


def segment_csv_folder(
    spark: SparkSession, inbox: str, book: PersonaBook, output_dir: str
) -> DataFrame:
    """Run ``segment_uploads`` on a directory of CSV files."""
    return segment_uploads(read_upload_folder(spark, inbox), book, output_dir)


def segment_uploads(
    uploads: DataFrame, book: PersonaBook, output_dir: str
) -> DataFrame:
    """Segment raw CSV uploads, publish all outputs as one version, and return the named segments.

    Each distinct row counts as a customer, even if its id also appears with different values.
    """
    spark = uploads.sparkSession
    parsed = parse_uploads(uploads)
    base = CustomerBase.of_distinct(parsed.pop("lines").select(*CSV_HEADERS).distinct())
    sweep = _choose_k(base)
    customers = _label_customers(base, sweep.best).drop(RUN)
    sweep_summary = {
        "k": sweep.best.n_clusters,
        "silhouette": sweep.silhouette,
        "silhouette_error": sweep.silhouette_error,
    }
    segments = book.name(fitted_segments(base, sweep.best))
    segments = segments.withColumns(
        {name: lit(value) for name, value in sweep_summary.items()}
    )
    with VersionedFolder(spark, output_dir).publish() as path:
        jobs = [
            lambda: files.write_tables({**parsed, "segments": segments}, path)[
                "segments"
            ],
            lambda: files.write_csv(
                customers, f"{path}/customers", {**CSV_HEADERS, SEGMENT: "Segment"}
            ),
            lambda: _write_findings(base, sweep, book, path),
        ]
        return run_concurrently(spark, jobs)[0]


def _label_customers(base: CustomerBase, clustering: Clustering) -> DataFrame:
    run_col = lit(clustering.settings.key).alias(RUN)
    return clustering.label(base.rows).select(run_col, *base.customers.columns, SEGMENT)


def _analysis_builders(
    base: CustomerBase,
    clustering: Clustering,
    labeled_customers: DataFrame,
    accuracy: Accuracy,
) -> dict[str, Callable[[], DataFrame]]:
    """Map each analysis name to a function that builds its table. Four of them share one aggregation."""
    settings = clustering.settings
    features = list(dict.fromkeys([*NUMERIC_FEATURES, *base.statistics]))
    get_aggregates = once(
        lambda: materialize(
            profiles.aggregate_segments(labeled_customers, features)
        ).compact
    )

    def build_metrics():
        fit_stats = (
            clustering.noise_points,
            clustering.bic,
            clustering.aic,
            clustering.converged,
        )
        schema = f"{RUN} string, algorithm string, noise_points long, bic double, aic double, converged boolean"
        run_df = create_small_df(
            labeled_customers.sparkSession,
            [(settings.key, settings.name, *fit_stats)],
            schema,
        )
        labeled_points = LabeledPoints.of_points(
            clustering.points.withColumn(RUN, lit(settings.key)), base.points.dims
        )
        return evaluate_runs(labeled_points, run_df, accuracy)

    builders = {
        "metrics": build_metrics,
        "segment_profiles": lambda: profiles.full_profiles(labeled_customers, features),
        "persona_profiles": lambda: profiles.with_descriptions(
            profiles.drop_noise(get_aggregates())
        ),
        "differences": lambda: contrasts.compute_segment_deltas(
            profiles.feature_moments(get_aggregates())
        ),
        "separation": lambda: contrasts.separation(
            profiles.feature_moments(get_aggregates())
        ),
        "insights": lambda: insights.findings(get_aggregates(), base.band_statistics),
    }
    if settings.family == "kmeans":
        builders["stability"] = lambda: kmeans_stability(
            base.points, settings.n_clusters
        )
    return builders


def _choose_k(base: CustomerBase) -> SweepResult:
    points = base.points
    return sweep_k(points, k_max=min(MOST_SEGMENTS, points.distinct, points.total - 1))


def _write_findings(
    base: CustomerBase, sweep: SweepResult, book: PersonaBook, path: str
) -> DataFrame:
    """Write the scores for each k, the segment profiles and the text report, and return the report lines."""
    labeled_customers = _label_customers(base, sweep.best)
    segment_profiles = checkpoint(profiles.full_profiles(labeled_customers).drop(RUN))
    named_segments = book.name(
        profiles.aggregate_segments(labeled_customers).join(
            fitted_centers(base, sweep.best), SEGMENT
        )
    )
    lines = reports.build_full_report(
        named_segments,
        segment_profiles,
        sweep.best.n_clusters,
        sweep.silhouette,
        sweep.silhouette_error,
    )
    lines = checkpoint(lines)
    jobs = [
        lambda: files.write_summary_csv(
            sweep.scores.drop("centers"), f"{path}/k_scores", ["k"]
        ),
        lambda: files.write_summary_csv(
            segment_profiles, f"{path}/segment_profiles", [SEGMENT]
        ),
        lambda: files.write_text(lines, f"{path}/report", "line", "line_number"),
    ]
    run_concurrently(labeled_customers.sparkSession, jobs)
    return lines
