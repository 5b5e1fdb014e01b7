"""Tests that streaming results are independent of arrival order, micro-batch boundaries, and restarts."""

from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from segmill.errors import NotFittedError, SourceNotFoundError
from segmill.operators.models import EMPTY_MODEL
from segmill.queries import streams, streams_sql
from segmill.queries.inputs import Inputs
from segmill.queries.inputs_sql import REQUESTS_CTE
from segmill.runtime import create_small_df
from segmill.sinks.versions import AppendLog, UpsertTable, VersionedFolder
from segmill.sources.tables import stream_table
from segmill.streaming.requests import score_stream
from segmill.streaming.uploads import ingest_upload_folder, ingest_uploads
from tests import brute_force as brute
from tests.awkward_tables import HEADER, START_TIME, make_edge_case_rows, write_table
from tests.comparing import assert_same_rows, collect_rows, query_duckdb


def run_with_crash_recovery(spark, query, tmp_path, monkeypatch):
    """Run the query on two input batches, crashing right after the second one's output is written, then restart it."""
    rows = make_edge_case_rows()
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    requests = sorted(rows["score_requests"], key=lambda row: row[-1] or 0)
    write_table(input_dir, "saved_models", rows["saved_models"])
    write_table(input_dir, "score_requests", requests[:90], "first.parquet")
    write_table(input_dir, "upload_files", rows["upload_files"][7:], "first.parquet")
    query(spark, str(input_dir), output_dir)

    write_table(input_dir, "score_requests", requests[60:], "second.parquet")
    write_table(input_dir, "upload_files", rows["upload_files"][:7], "second.parquet")
    original_publish = VersionedFolder.publish

    @contextmanager
    def publish_and_crash(folder, number):
        with original_publish(folder, number) as path:
            yield path
        raise RuntimeError("made to crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to crash"
    ):
        patch.setattr(VersionedFolder, "publish", publish_and_crash)
        query(spark, str(input_dir), output_dir)
    return str(input_dir), collect_rows(query(spark, str(input_dir), output_dir))


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")]
)
def test_streams_are_idempotent_under_redelivery_and_replay(
    spark, tmp_path, monkeypatch, name
):
    input_dir, rows = run_with_crash_recovery(
        spark, getattr(streams, name), tmp_path, monkeypatch
    )
    assert_same_rows(rows, query_duckdb(input_dir, getattr(streams_sql, name.upper())))


def assert_streaming_centers_converge(spark, data_dir, rows):
    model = Inputs(spark, data_dir).live_model()
    medians, means, scales = np.array(
        [[s.median, s.mean, s.scale] for s in model.preparation.scalers]
    ).T
    valid_requests = query_duckdb(data_dir, f"WITH {REQUESTS_CTE} FROM valid")
    values = brute.matrix(valid_requests, "annual_income", "spending_score")
    points = (np.where(np.isnan(values), medians, values) - means) / scales
    request_counts = sorted((row["segment"], row["requests_seen"]) for row in rows)
    assert request_counts == [(segment, len(points)) for segment in model.segments]
    actual_inertia = brute.inertia(points, brute.matrix(rows, "z_income", "z_spending"))
    assert actual_inertia <= 1.05 * brute.inertia(
        points, brute.lloyd(points, model.centers)[0]
    )


def test_centers_converge_on_streamed_requests(spark, data_dir):
    assert_streaming_centers_converge(
        spark, data_dir, collect_rows(streams.stream_center_updates(spark, data_dir))
    )


def test_centers_converge_after_unrepresentative_first_batch(
    spark, tmp_path, monkeypatch
):
    input_dir, rows = run_with_crash_recovery(
        spark, streams.stream_center_updates, tmp_path, monkeypatch
    )
    assert_streaming_centers_converge(spark, input_dir, rows)


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    job = ingest_upload_folder(
        spark, str(landing_dir), str(tmp_path / "out"), every="1 second"
    )
    try:
        for count, lines in enumerate(
            ["1,Male,30,40,50\n2,Male,31,41,51", "2,Female,32,42,52"], start=1
        ):
            (tmp_path / "draft").write_text(f"{HEADER}\n{lines}")
            (tmp_path / "draft").rename(landing_dir / f"{count}.csv")
            (landing_dir / f"blank{count}.csv").touch()
            job.query.processAllAvailable()
            totals_df = job.read().select(
                "files_accepted", "files_refused", "rows_loaded", "customers"
            )
            assert totals_df.collect() == [(count, count, count + 1, 2)]
            assert all("/totals/" in file for file in totals_df.inputFiles())
    finally:
        job.query.stop()


def test_large_file_is_not_reparsed_per_line(spark, tmp_path):
    # Synthetic customer data.
    content = "\n".join([HEADER, *(f"{n % 4000},Male,30,40,50" for n in range(5000))])
    write_table(
        tmp_path,
        "upload_files",
        [(1, 7, "long.csv", START_TIME, content), (2, 7, "lost.csv", START_TIME, None)],
    )
    job = ingest_uploads(
        stream_table(spark, str(tmp_path), "upload_files"), str(tmp_path / "out")
    )
    try:
        assert job.query.awaitTermination(120)
    finally:
        job.query.stop()
    assert job.read().collect() == [(7, 1, 1, 5000, 4000, START_TIME)]


def test_scoring_stream_requires_fitted_model(spark, awkward_dir, tmp_path):
    with pytest.raises(NotFittedError):
        score_stream(
            stream_table(spark, awkward_dir, "score_requests"),
            EMPTY_MODEL,
            str(tmp_path),
        )


def test_streams_do_not_modify_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    streams.stream_feature_drift(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_upserts_are_merged_across_snapshots_and_replays(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    with pytest.raises(SourceNotFoundError):
        table.read()
    for batch_id, keys in [(0, "ab"), (1, "bc"), (2, "a"), (2, "a"), (3, "d"), (4, "")]:
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(
            create_small_df(spark, changes.items(), "key string, value int"), batch_id
        )
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_append_log_reads_history_from_compacted_directories(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), merge_every=3)
    for batch_id in [0, 1, 2, 2, *range(3, 10), None]:
        log.append(
            {
                "rows": create_small_df(
                    spark, [(len(log) if batch_id is None else batch_id,)], "n int"
                )
            },
            batch_id,
        )
    df = log.read("rows")
    assert len(log) == 11 and sorted(row.n for row in df.collect()) == list(range(11))
    assert len({file.rpartition("/")[0] for file in df.inputFiles()}) == 3
