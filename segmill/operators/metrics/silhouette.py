"""Silhouette scores, which measure how much closer members are to their own segment than to the nearest other.

A member's score is (b - a) / max(a, b), where a is its mean Euclidean distance to the other members of
its segment and b is its smallest mean distance to another segment. Singleton segments score 0.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segmill.errors import SettingsError
from segmill.operators.metrics.dispersion import LabeledPoints, is_comparable_sql
from segmill.operators.metrics.distance_sums import compute_distance_sums
from segmill.operators.metrics.stand_ins import estimate_mean_distances
from segmill.operators.relational.joins import lookup_join
from segmill.operators.relational.running import with_running_totals
from segmill.runtime import Sized, materialize
from segmill.schema import NOISE, RUN, RUN_SEGMENT

# Maximum number of segments, across runs, whose exact distance sums are computed in one batch.
_SEGMENTS_PER_BATCH = 64

MAX_ERROR = 0.005


@dataclass(frozen=True)
class Accuracy:
    """Silhouette computation settings: 'exact' (two features only) or 'estimate' (within ``max_error``)."""

    method: str = "estimate"
    max_error: float = MAX_ERROR

    def __post_init__(self):
        if self.method not in ("exact", "estimate") or not 0 < self.max_error <= 0.05:
            raise SettingsError(
                "A silhouette is 'exact' or an 'estimate', with an error above 0 and up to 0.05."
            )

    @property
    def error(self) -> float:
        """The error tolerance of the silhouette; 0 for the exact method."""
        return 0.0 if self.method == "exact" else self.max_error

    def silhouettes(self, labeled: LabeledPoints) -> DataFrame:
        """Return each segment's ``members`` count and mean ``silhouette``, using the configured method."""
        if self.method == "exact":
            return exact_silhouettes(labeled)
        return estimated_silhouettes(labeled, self.max_error)


def exact_silhouettes(labeled: LabeledPoints) -> DataFrame:
    """Return each 2D segment's ``members`` count and mean ``silhouette``, using all pairwise distances.

    Runs mostly label the same points, so segments from all runs are grouped into batches (``sheet``)
    with one column per segment. Distances between a batch's points are reused for all of its columns.
    """
    if labeled.dims != 2:
        raise SettingsError(
            "The exact silhouette takes two features; estimate it for others."
        )
    batch_size = max(1, min(labeled.segments.rows, _SEGMENTS_PER_BATCH))
    points_df = lookup_join(
        labeled.points.df, _assign_segment_slots(labeled.segments), RUN_SEGMENT
    ).selectExpr(
        "*",
        "features[0] AS x",
        "features[1] AS y",
        f"explode(sequence(first_slot DIV {batch_size}, last_slot DIV {batch_size})) AS sheet",
    )
    share_sql = f"if(slot DIV {batch_size} = sheet, weight / members, 0) AS share"
    sums_df = compute_distance_sums(
        points_df.selectExpr(
            "sheet", "x", "y", f"slot % {batch_size} AS column", share_sql
        ),
        batch_size,
    )

    def min_distance_sql(first_slot, last_slot):
        start = f"greatest({first_slot} - sheet * {batch_size}, 0)"
        length = f"greatest({last_slot} - sheet * {batch_size} - {start} + 1, 0)"
        return f"array_min(slice(sums, int({start} + 1), int({length})))"

    nearest_sql = f"least({min_distance_sql('first_slot', 'slot - 1')}, {min_distance_sql('slot + 1', 'last_slot')})"
    mean_distances_df = (
        points_df.join(sums_df, ["sheet", "x", "y"])
        .groupBy(*RUN_SEGMENT, "x", "y", "weight")
        .agg(
            expr(f"min({min_distance_sql('slot', 'slot')}) AS own"),
            expr(f"min({nearest_sql}) AS nearest"),
        )
    )
    return _mean_silhouette_by_segment(labeled, mean_distances_df)


def estimated_silhouettes(
    labeled: LabeledPoints, max_error: float = MAX_ERROR
) -> DataFrame:
    """Approximate ``exact_silhouettes`` to within ``max_error``, for any number of features.

    Distances are computed to a bounded number of representative points per segment instead of all members.
    Every member contributes to the result, and small segments are exact.
    """
    return _mean_silhouette_by_segment(
        labeled, estimate_mean_distances(labeled, max_error)
    )


def mean_silhouette_by_run(segments: DataFrame) -> DataFrame:
    """Return each run's member-weighted mean ``silhouette``; null unless the run is comparable."""
    mean_sql = "sum(silhouette * members) / sum(members)"
    return segments.groupBy(RUN).agg(
        expr(f"if({is_comparable_sql()}, {mean_sql}, NULL) AS silhouette")
    )


def with_run_silhouette(segments: DataFrame) -> DataFrame:
    """Add ``run_silhouette`` to each segment, keeping only runs with at least two non-noise clusters."""
    run_window = f"OVER (PARTITION BY {RUN})"
    return segments.selectExpr(
        "*",
        f"sum(silhouette * members) {run_window} / sum(members) {run_window} AS run_silhouette",
        f"count_if(segment != {NOISE}) {run_window} AS clusters",
    ).filter("clusters >= 2")


def _assign_segment_slots(segments: Sized) -> Sized:
    """Assign each segment a global index, ``slot``, and add the first and last slot of its run."""
    with_constants = segments.derive(
        segments.df.selectExpr("*", "true AS listed", "1 AS one")
    )
    indexed_df = with_running_totals(with_constants, ["listed"], RUN_SEGMENT, ["one"])
    run_window = f"OVER (PARTITION BY {RUN})"
    slot_bounds = [
        f"min(one_before) {run_window} AS first_slot",
        f"max(one_before) {run_window} AS last_slot",
    ]
    return materialize(
        indexed_df.selectExpr(
            *RUN_SEGMENT, "members", "one_before AS slot", *slot_bounds
        )
    )


def _mean_silhouette_by_segment(
    labeled: LabeledPoints, mean_distances_df: DataFrame
) -> DataFrame:
    """Average point silhouettes per segment, correcting for ``own`` including each point's distance to itself."""
    intra_distance_sql = "own * members / (members - 1)"
    score_sql = f"""CASE WHEN nearest IS NULL THEN NULL
                     WHEN members = 1 OR greatest(own, nearest) = 0 THEN 0
                     ELSE (nearest - {intra_distance_sql}) / greatest(nearest, {intra_distance_sql}) END"""
    grouped = labeled.with_shape(mean_distances_df).groupBy(*RUN_SEGMENT, "members")
    return grouped.agg(expr(f"sum(weight * {score_sql}) / sum(weight) AS silhouette"))
