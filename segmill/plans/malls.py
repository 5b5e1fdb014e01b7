"""Segment each mall independently, with features standardized per mall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, isnotnull

from segmill.functions.grades import max_segment_count
from segmill.operators.clustering.dbscan import dbscan_per_group
from segmill.operators.clustering.grouped_kmeans import (
    assign_within_groups,
    fit_per_group,
)
from segmill.operators.clustering.points import aggregate_by_features
from segmill.operators.clustering.settings import Settings
from segmill.operators.features import standardize_per_group
from segmill.operators.personas import CENTER_COLUMNS
from segmill.operators.quality import deduplicate_customers
from segmill.runtime import Sized, materialize
from segmill.schema import CLUSTER_FEATURES, CUSTOMER_ID, SEGMENT
from segmill.sinks.files import write_tables
from segmill.sinks.versions import VersionedFolder

MALL = "mall_id"


def segment_malls(
    customers: DataFrame, output_dir: str, max_segments: int = 5
) -> DataFrame:
    """Fit k-means per mall, with one segment per five customers, capped at ``max_segments``.

    Publishes ``segments`` (also returned), each customer's segment in ``labels``, and a ``skipped``
    table of malls whose distinct point count does not exceed their segment count.
    """
    scaled, scaling_stats = _standardize_by_mall(customers)
    points = materialize(
        aggregate_by_features(
            scaled, [MALL], len(CLUSTER_FEATURES), count("*").alias("weight")
        )
    ).compact
    mall_sizes = points.groupBy(MALL).agg(
        count("*").alias("different"),
        F.sum("weight").alias("total"),
        max_segment_count(F.sum("weight"), max_segments).alias("k"),
    )
    malls = materialize(mall_sizes.join(scaling_stats.df, MALL))
    models = fit_per_group(
        points, malls.derive(malls.df.filter("different > k")), MALL, max_segments
    )

    center_exprs = [
        f"centers[segment][{axis}] * scales[{axis}] + means[{axis}] AS {name}"
        for axis, name in enumerate(CENTER_COLUMNS)
    ]
    segments = models.df.join(scaling_stats.df, MALL).selectExpr(
        "*", "inline(segments)"
    )
    skip_reason = format_string(
        "Only %d different points for %d segments.", "different", "k"
    )
    labels = assign_within_groups(scaled, models, MALL, max_segments)
    tables = {
        "segments": segments.selectExpr(
            MALL, SEGMENT, *center_exprs, "members AS customers", "inertia", "converged"
        ),
        "labels": labels.select(CUSTOMER_ID, MALL, SEGMENT),
        "skipped": malls.df.filter("different <= k").select(
            MALL, skip_reason.alias("reason")
        ),
    }
    with VersionedFolder(customers.sparkSession, output_dir).publish() as path:
        return write_tables(tables, path)["segments"]


def run_dbscan_by_mall(
    customers: DataFrame, settings: Settings = Settings("dbscan")
) -> DataFrame:
    """Run DBSCAN per mall and return each customer's segment within their mall."""
    scaled, _ = _standardize_by_mall(customers)
    return dbscan_per_group(scaled, MALL, settings).select(
        CUSTOMER_ID, MALL, SEGMENT, "is_core"
    )


def _standardize_by_mall(customers: DataFrame) -> tuple[DataFrame, Sized]:
    deduplicated = deduplicate_customers(
        customers.filter(isnotnull(MALL)), [MALL, *CLUSTER_FEATURES]
    )
    return standardize_per_group(
        materialize(deduplicated).compact, MALL, CLUSTER_FEATURES
    )
