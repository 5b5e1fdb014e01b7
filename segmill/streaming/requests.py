"""Streaming jobs that process score requests.

A request may be redelivered at any time or arrive weeks late, and must be counted exactly once under
its own date. No watermark is therefore used: the state store keeps one key per request id.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from segmill.errors import NotFittedError
from segmill.functions.arrays import vectors_to_matrix
from segmill.functions.geometry import weighted_mean
from segmill.operators.clustering.points import collect_sorted_points, summary_cell
from segmill.operators.clustering.seeding import run_lloyd
from segmill.operators.models import ScoringModel
from segmill.operators.monitoring import AggregateView, select_view_inputs
from segmill.operators.quality import range_violations, is_within_ranges
from segmill.runtime import create_small_df
from segmill.schema import CUSTOMER_ID, SEGMENT
from segmill.sinks.versions import AppendLog, VersionedFolder
from segmill.streaming.jobs import StreamingJob, start_upsert_stream, start

OUTCOME_SCHEMA = (
    "request_id long, status string, segment int, distance double, persona_key string"
)
CENTER_SCHEMA = "segment int, center array<double>, requests_seen long"


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, first within each Arrow batch to avoid shuffling bursts of duplicates."""

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
            )

    return requests_df.mapInArrow(
        deduplicate_batches, requests_df.schema
    ).dropDuplicates(["request_id"])


def score_stream(
    requests_df: DataFrame,
    model: ScoringModel,
    output_dir: str,
    every: str | None = None,
) -> StreamingJob:
    """Score valid requests into ``scored`` and append invalid ones to ``refused`` with their range violations."""
    _require_fitted_model(model.can_score)
    outcome_log = AppendLog(requests_df.sparkSession, output_dir)
    score_cols = [SEGMENT, "distance", "persona_key"]

    def write_batch(batch_df, batch_id):
        batch_df.persist()
        try:
            scored_df = model.score(batch_df.filter(is_within_ranges())).select(
                "request_id", CUSTOMER_ID, *score_cols
            )
            rejected_df = batch_df.filter(~is_within_ranges()).withColumn(
                "problems", range_violations()
            )
            outcome_log.append({"scored": scored_df, "refused": rejected_df}, batch_id)
        finally:
            batch_df.unpersist()

    def read_outcomes():
        scored_df = outcome_log.read("scored").selectExpr(
            "request_id", "'scored' AS status", *score_cols
        )
        rejected_df = outcome_log.read("refused").selectExpr(
            "request_id", "'refused' AS status"
        )
        return scored_df.unionByName(rejected_df, allowMissingColumns=True)

    return StreamingJob(
        start(
            deduplicate_requests(requests_df), write_batch, output_dir, "append", every
        ),
        read_outcomes,
    )


def start_view_stream(
    requests_df: DataFrame,
    view: AggregateView,
    model: ScoringModel,
    output_dir: str,
    every: str | None = None,
) -> StreamingJob:
    """Incrementally maintain a materialized view of the valid requests."""
    _require_fitted_model(view.works_with(model))
    valid_df = deduplicate_requests(select_view_inputs(requests_df))
    return start_upsert_stream(
        view.aggregate(valid_df, model), view.keys, output_dir, every
    )


def start_center_update_stream(
    requests_df: DataFrame,
    model: ScoringModel,
    output_dir: str,
    every: str | None = None,
) -> StreamingJob:
    """Update the model's cluster centers from the valid requests, saving them after every batch.

    All requests so far are aggregated into a grid of at most 200 by 200 weighted cells. Each batch runs
    k-means on the grid from both the last saved centers and the model's original centers, and keeps the
    result with lower inertia, so an unrepresentative early batch cannot trap a center in a poor local optimum.
    """
    _require_fitted_model(model.can_score)
    spark = requests_df.sparkSession
    folder = VersionedFolder(spark, output_dir)
    cell_keys = summary_cell()
    grid_df = (
        model.preparation.transform(
            deduplicate_requests(select_view_inputs(requests_df))
        )
        .withColumns(cell_keys)
        .groupBy(*cell_keys)
        .agg(
            weighted_mean("features", "1", 2).alias("features"),
            count("*").alias("weight"),
        )
    )

    def read_centers(version_path):
        return spark.read.schema(CENTER_SCHEMA).parquet(f"{version_path}/centers")

    def write_batch(batch_df, batch_id):
        previous_tables = [
            read_centers(path).toArrow()
            for path in folder.versions(only=[batch_id - 1]).values()
        ]
        initial_centers = [
            *(
                vectors_to_matrix(table.sort_by(SEGMENT)["center"])
                for table in previous_tables
            ),
            model.centers,
        ]
        centers, request_count = initial_centers[0], 0
        if len(grid_table := batch_df.toArrow()):
            points, weights = collect_sorted_points(grid_table)
            fitted_centers, inertia = run_lloyd(
                points, weights, np.stack(initial_centers)
            )
            centers, request_count = fitted_centers[inertia.argmin()], int(
                weights.sum()
            )
        rows = [
            (*row, request_count)
            for row in zip(model.segments, centers.tolist(), strict=True)
        ]
        with folder.publish(batch_id) as path:
            create_small_df(spark, rows, CENTER_SCHEMA).write.parquet(f"{path}/centers")

    query = start(grid_df, write_batch, output_dir, "complete", every)
    return StreamingJob(query, lambda: read_centers(folder.latest()))


def _require_fitted_model(is_fitted: bool) -> None:
    """Fail fast without a usable model, since the stream would consume requests without scoring them."""
    if not is_fitted:
        raise NotFittedError("There is no usable model for this stream.")
