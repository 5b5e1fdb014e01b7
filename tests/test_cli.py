"""End-to-end CLI tests, from CSV input to published results."""

import pytest

from segmill.cli import get_available_queries, main
from segmill.sinks.versions import VersionedFolder
from tests.awkward_tables import HEADER

CORNERS = [
    (20, 10),
    (20, 90),
    (60, 50),
    (60, 50),
    (60, 50),
    (60, 50),
    (60, 50),
    (120, 10),
    (120, 90),
]


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory with a CSV of synthetic customers in five well-separated clusters."""
    lines = [
        f"{i},Female,{20 + i % 30},{x + i % 4},{y + i % 5}"
        for i, (x, y) in enumerate(CORNERS * 8)
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "customers.csv").write_text("\n".join([HEADER, *lines]))
    return tmp_path / "inbox"


def run(*args):
    return main([str(arg) for arg in args])


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(get_available_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_result_can_be_saved(spark, awkward_dir, tmp_path):
    assert (
        run("query", "base_key_figures", awkward_dir, "--save", tmp_path / "result")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().customers == 253
    assert run("query", "no_such_query", awkward_dir) == 1


def test_segment_assigns_built_in_personas_to_csv_input(spark, inbox, tmp_path):
    assert (
        run(
            "segment",
            inbox / "customers.csv",
            tmp_path / "out",
            "--algorithm",
            "Agglomerative",
        )
        == 0
    )
    segments_df = VersionedFolder(spark, tmp_path / "out").read_all("segments")
    sizes = dict(segments_df.select("persona_key", "customers").collect())
    assert sizes == {
        "mainstream": 40,
        "budget": 8,
        "impulsive": 8,
        "saver": 8,
        "vip": 8,
    }


def test_segment_accepts_custom_features_and_exact_silhouette(spark, inbox, tmp_path):
    options = (
        "--features",
        "age",
        "spending_score",
        "--silhouette",
        "exact",
        "--algorithm",
        "gmm",
    )
    assert run("segment", inbox / "customers.csv", tmp_path / "out", *options) == 0
    folder = VersionedFolder(spark, tmp_path / "out")
    assert "center_age" in folder.read_all("segments").columns
    assert folder.read_all("metrics").first().silhouette_error == 0


def test_scoring_accepts_missing_and_duplicate_ids(spark, inbox, tmp_path):
    assert run("train", inbox / "customers.csv", tmp_path / "model") == 0
    (inbox / "guests.csv").write_text(
        f"{HEADER}\n,Male,30,130,95\n,Male,30,130,95\n-1,Male,30,20,5\n-1,Male,30,20,95"
    )
    (inbox / "nameless.csv").write_text(f"{HEADER.partition(',')[2]}\nMale,30,130,95")
    for command, source, expected_count in [
        ("score", "guests.csv", 4),
        ("score", "nameless.csv", 1),
        ("score-files", "", 77),
    ]:
        assert run(command, inbox / source, tmp_path / "model", tmp_path / "out") == 0
        assert (
            spark.read.parquet(
                f"{VersionedFolder(spark, tmp_path / 'out').latest()}/scored"
            ).count()
            == expected_count
        )


def test_new_records_are_scored_after_training(spark, inbox, tmp_path, capsys):
    records_path = tmp_path / "new.csv"
    records_path.write_text(f"{HEADER}\n1,Male,30,130,95\n2,Male,300,130,0\n")
    score_args = ("score", records_path, tmp_path / "model", tmp_path / "out")
    assert run(*score_args) == 1
    assert "train one first" in capsys.readouterr().err
    assert run(*score_args, "--retrain-on", inbox / "customers.csv") == 0
    assert (
        run("train", inbox / "customers.csv", tmp_path / "model", "--algorithm", "gmm")
        == run(*score_args)
        == 0
    )
    folder = VersionedFolder(spark, tmp_path / "out")
    scored_df = folder.read_all("scored").select("customer_id", "persona_name")
    assert scored_df.collect() == [(1, "Top Spenders")] * 2
    assert folder.read_all("refused").first().problems == ["age", "spending_score"]
