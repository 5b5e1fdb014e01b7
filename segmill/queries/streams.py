"""Queries that read a table as a stream, process all available data and return the final result.

When rerun with the same ``output_dir``, they resume from the checkpoint and read only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from segmill.operators import monitoring
from segmill.queries.inputs import Inputs, resolve_output_dir
from segmill.runtime import create_small_df
from segmill.schema import SEGMENT
from segmill.sources.tables import stream_table
from segmill.streaming import requests
from segmill.streaming.uploads import ingest_uploads


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score or reject each request exactly once, even if it arrives late or is duplicated."""
    model = Inputs(spark, data_dir).live_model()
    if not model.can_score:
        return create_small_df(spark, [], requests.OUTCOME_SCHEMA)
    stream_df = stream_table(spark, data_dir, "score_requests")
    output_path = resolve_output_dir(spark, output_dir, "scored-stream")
    return requests.score_stream(stream_df, model, output_path).final_result()


def stream_latest_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's latest segment; a late-arriving older request never overwrites a newer one."""
    output_path = resolve_output_dir(spark, output_dir, "latest-segments")
    return _run_streaming_view(spark, data_dir, monitoring.LATEST_SEGMENTS, output_path)


def stream_daily_segment_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each segment's daily size and averages, updating past days when requests arrive late."""
    output_path = resolve_output_dir(spark, output_dir, "daily-segments")
    return _run_streaming_view(spark, data_dir, monitoring.DAILY_SEGMENTS, output_path)


def stream_feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor daily feature drift between requests and the live model's training data."""
    output_path = resolve_output_dir(spark, output_dir, "daily-drift")
    return _run_streaming_view(spark, data_dir, monitoring.DAILY_DRIFT, output_path)


def stream_center_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the live model's centers from incoming requests, without a full retrain."""
    model = Inputs(spark, data_dir).live_model()
    if model.can_score:
        stream_df = stream_table(spark, data_dir, "score_requests")
        output_path = resolve_output_dir(spark, output_dir, "moving-centers")
        centers_df = requests.start_center_update_stream(
            stream_df, model, output_path
        ).final_result()
    else:
        centers_df = create_small_df(spark, [], requests.CENTER_SCHEMA)
    return centers_df.selectExpr(
        SEGMENT, "center[0] AS z_income", "center[1] AS z_spending", "requests_seen"
    )


def stream_upload_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid CSV files as they arrive, reject invalid ones and return totals per mall."""
    stream_df = stream_table(spark, data_dir, "upload_files")
    return ingest_uploads(
        stream_df, resolve_output_dir(spark, output_dir, "intake")
    ).final_result()


def _run_streaming_view(
    spark: SparkSession, data_dir: str, view: monitoring.AggregateView, folder: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    model = inputs.live_model()
    if not view.works_with(model):
        return view.of_table(inputs.table("score_requests"), model)
    stream_df = stream_table(spark, data_dir, "score_requests")
    return requests.start_view_stream(stream_df, view, model, folder).final_result()
