"""Tests for scoring with saved models. Expected values are computed by hand, and the CSV contents are synthetic."""

from datetime import timedelta

import pytest

from segmill.queries import scoring
from segmill.sinks.versions import VersionedFolder
from tests.awkward_tables import HEADER, START_TIME, model, write_edge_case_tables

# In original units, the old centers are (32, 48) and (96, 48), and the new ones (64, 32) and (64, 64).
MODELS = [
    model(1, 0, [[-1.0, 0.0], [1.0, 0.0]]),
    model(2, 1, [[0.0, -1.0], [0.0, 1.0]]),
]
VALUES = [(1, 32.0, 32), (1, 40.0, 64), (1, 20.0, 80), (2, 96.0, 64)]


@pytest.fixture
def data(tmp_path):
    shoppers = [
        (n, mall, None, None, income, spending, None)
        for n, (mall, income, spending) in enumerate(VALUES)
    ]
    contents = [
        f"{HEADER}\n-1,Male,30,64,32\n\n-1,Male,30,64,32\r\n,Female,5,64,101",
        "Spending Score (1-100),Age,Genre,Annual Income (k$)\n80,NA,Female,64\n",
        f"{HEADER}\n1,Male,old,64,32",
    ]
    files = [
        (n, 1, "new.csv", START_TIME, content) for n, content in enumerate(contents)
    ]
    write_edge_case_tables(
        tmp_path, shoppers=shoppers * 2, saved_models=MODELS, upload_files=files
    )
    return str(tmp_path)


def test_model_change_impact_counts_persona_transitions(spark, data):
    transitions = sorted(scoring.model_change_impact(spark, data).collect())
    assert transitions == [
        ("patron", "patron", 1, 1.0),
        ("vip", "patron", 2, 2 / 3),
        ("vip", "vip", 1, 1 / 3),
    ]


def test_persona_distribution_per_mall(spark, data):
    assert sorted(scoring.mall_persona_mix(spark, data).collect()) == [
        (1, 0, "vip", 1, 100 / 3, 25.0, 32.0, 32.0),
        (1, 1, "patron", 2, 200 / 3, 75.0, 30.0, 72.0),
        (2, 1, "patron", 1, 100.0, 75.0, 96.0, 64.0),
    ]


def test_requests_are_scored_with_model_active_at_request_time(spark, tmp_path):
    # Cases: before any model, exactly at the first model's start, just before the second model,
    # and a null request time on a request received after the second model.
    times = [START_TIME + timedelta(hours=hours) for hours in (-1, 0, 23)] + [None]
    requests = [
        (n, 7, 1, time, START_TIME + timedelta(days=2), None, 30, 64.0, 64)
        for n, time in enumerate(times)
    ]
    write_edge_case_tables(tmp_path, score_requests=requests * 2, saved_models=MODELS)
    scored_df = scoring.score_with_model_in_force(spark, str(tmp_path)).orderBy(
        "request_id"
    )
    old_model_result = (1, 0, 2**0.5, "vip")
    assert scored_df.select(
        "model_id", "segment", "distance", "persona_key"
    ).collect() == [
        (None, None, None, None),
        old_model_result,
        old_model_result,
        (2, 1, 0.0, "patron"),
    ]


def test_uploaded_rows_are_scored_regardless_of_customer_id(spark, data, tmp_path):
    scored_df = scoring.score_uploaded_files(
        spark, data, str(tmp_path / "out")
    ).orderBy("file_id", "line_number")
    assert [row[:7] for row in scored_df.collect()] == [
        (0, 1, -1, [], 0, 0.0, "vip"),
        (0, 2, -1, [], 0, 0.0, "vip"),
        (0, 3, None, ["age", "spending_score"], None, None, None),
        (1, 1, None, [], 1, 1.0, "patron"),
    ]
    quarantine_df = VersionedFolder(spark, tmp_path / "out").read_all("quarantine")
    assert quarantine_df.select("file_id", "verdict", "culprits").collect() == [
        (2, "bad_type", "Age")
    ]


@pytest.mark.parametrize(
    ("shoppers", "expected"),
    [
        ([], [(0, 64.0, 32.0, 0, 0.0, 1), (1, 64.0, 64.0, 0, 0.0, 1)]),
        (
            [(1, 1, None, None, 96.0, 80, None)],
            [(0, 64.0, 32.0, 0, 0.0, 2), (1, 96.0, 80.0, 1, 0.0, 2)],
        ),
    ],
)
def test_center_refresh_handles_empty_and_single_row_input(
    spark, tmp_path, shoppers, expected
):
    write_edge_case_tables(tmp_path, shoppers=shoppers, saved_models=MODELS)
    assert (
        sorted(scoring.refresh_model_centers(spark, str(tmp_path)).collect())
        == expected
    )
