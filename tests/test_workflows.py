"""End-to-end workflow tests: published outputs, failure handling, and restarts."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkRuntimeError

from segmill.errors import DataError
from segmill.operators import contrasts
from segmill.operators.clustering.settings import Settings
from segmill.operators.models import live_model
from segmill.operators.personas import DEFAULT_RULES, PersonaBook, PersonaRules
from segmill.plans import deployment, experiments, segmentation
from segmill.queries import scoring, workflows
from segmill.queries.inputs import Inputs
from segmill.queries.inputs_sql import REQUESTS_CTE, UPLOADS_CTE
from segmill.queries.scoring_sql import VALIDATE_SAVED_MODELS
from segmill.sinks import artifacts
from segmill.sinks.artifacts import ModelStore
from segmill.sinks.versions import VersionedFolder
from tests import brute_force as brute
from tests.awkward_tables import write_edge_case_tables
from tests.comparing import collect_rows, query_duckdb, read_single_file

ANALYSES = {
    "metrics",
    "segment_profiles",
    "persona_profiles",
    "differences",
    "separation",
    "insights",
}


def fail(*args, **kwargs):
    raise RuntimeError("made to fail")


def get_published_paths(spark, output_dir):
    return {
        path.name: str(path)
        for path in Path(VersionedFolder(spark, output_dir).latest()).glob("[a-z]*")
    }


def assert_named_by_quartiles(data_dir, customers, rows):
    rule_rows = query_duckdb(data_dir, "FROM persona_rules")
    rules = {(row["income_band"], row["spending_band"]): row for row in rule_rows}
    q1, q3 = np.nanpercentile(
        brute.matrix(customers, "annual_income", "spending_score"), [25, 75], axis=0
    )
    for row, center in zip(
        rows, brute.matrix(rows, "center_income", "center_spending"), strict=True
    ):
        bands = tuple(np.select([center < q1, center > q3], ["low", "high"], "mid"))
        assert row["persona_key"] == rules.get(bands, {}).get(
            "persona_key", "mainstream"
        )


def assert_kmeans_segments(customers, rows, slack):
    points, means, scales = brute.standardize_income_and_spending(customers)
    centers = (brute.matrix(rows, "center_income", "center_spending") - means) / scales
    labels = brute.pairwise_distances(points, centers).argmin(axis=1)
    assert brute.compute_centroids(points, labels) == pytest.approx(centers, abs=0.014)
    assert brute.inertia(points, centers) <= slack * brute.best_inertia(
        points, len(rows)
    )
    return points, labels


def test_default_segmentation_publishes_every_analysis(spark, data_dir, tmp_path):
    customers = brute.load_customers(data_dir)
    rows = collect_rows(
        workflows.segment_customers(spark, data_dir, str(tmp_path)), "segment"
    )
    points, labels = assert_kmeans_segments(customers, rows, slack=1.02)
    assert_named_by_quartiles(data_dir, customers, rows)
    assert brute.column(rows, "customers").tolist() == np.bincount(labels).tolist()
    percentages = np.bincount(labels) * 100 / len(labels)
    assert brute.column(rows, "percentage") == pytest.approx(percentages, abs=0.05)
    table_paths = get_published_paths(spark, tmp_path)
    assert table_paths.keys() == ANALYSES | {"customers", "segments", "stability"}
    written_rows = collect_rows(
        spark.read.parquet(table_paths["customers"]), "customer_id"
    )
    assert brute.column(written_rows, "segment").tolist() == labels.tolist()
    metrics = spark.read.parquet(table_paths["metrics"]).first()
    assert metrics.silhouette == pytest.approx(
        brute.silhouettes(points, labels).mean(), abs=0.003
    )
    assert metrics.inertia == pytest.approx(
        brute.column(rows, "inertia").sum(), rel=1e-3
    )


@pytest.mark.parametrize(
    "settings", [Settings("gmm", 3), Settings("dbscan", eps=0.01, min_samples=900)]
)
def test_failed_analysis_does_not_block_other_analyses(
    spark, awkward_dir, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(contrasts, "separation", fail)
    shoppers = Inputs(spark, awkward_dir).table("shoppers")
    segmentation.run_segmentation(
        shoppers, PersonaBook.default(spark), settings, str(tmp_path)
    )
    table_paths = get_published_paths(spark, tmp_path)
    assert table_paths.keys() == ANALYSES - {"separation"} | {
        "customers",
        "segments",
        "failures",
    }
    assert spark.read.parquet(table_paths["failures"]).collect() == [
        ("separation", "made to fail")
    ]


def test_upload_segmentation_publishes_outputs_atomically(
    spark, data_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(segmentation, "_write_findings", fail)
        workflows.segment_uploaded_files(spark, data_dir, str(tmp_path))
    rows = collect_rows(
        workflows.segment_uploaded_files(spark, data_dir, str(tmp_path)), "segment"
    )
    columns = "customer_id, genre, age, annual_income, spending_score"
    customers = query_duckdb(
        data_dir, f"WITH {UPLOADS_CTE} SELECT DISTINCT {columns} FROM loaded"
    )
    points, labels = assert_kmeans_segments(customers, rows, slack=1.1)
    assert_named_by_quartiles(data_dir, customers, rows)
    assert [(row["k"], row["customers"]) for row in rows] == [
        (len(rows), n) for n in np.bincount(labels)
    ]
    assert rows[0]["silhouette"] == pytest.approx(
        brute.silhouettes(points, labels).mean(), abs=0.003
    )
    assert len(VersionedFolder(spark, tmp_path).versions()) == 1
    expected_outputs = {
        "verdicts",
        "quarantine",
        "segments",
        "customers",
        "segment_profiles",
        "k_scores",
        "report",
    }
    assert get_published_paths(spark, tmp_path).keys() == expected_outputs


def test_full_report_covers_every_segment(spark, awkward_dir, tmp_path):
    report = workflows.full_segmentation_report(spark, awkward_dir, str(tmp_path))
    lines = [line for _, line in sorted(report.collect())]
    paths = get_published_paths(spark, tmp_path)
    assert read_single_file(paths["report"]) == "\n".join(lines) + "\n"
    (best,) = [
        line.split(",")
        for line in read_single_file(paths["k_scores"]).splitlines()
        if line.endswith("true")
    ]
    assert lines[3] == f"Best number of segments: {best[0]}"
    assert (
        lines[4] == f"Best silhouette: {float(best[2]):.3f} (estimated to within 0.005)"
    )
    assert sum(line.startswith("Cluster ") for line in lines) == int(best[0])


def test_configs_are_fitted_once_and_restarts_retry_only_failures(
    spark, awkward_dir, tmp_path, monkeypatch
):
    fitted_families = []
    failing_families = {"gmm"}
    original_cluster = experiments.cluster

    def cluster_spy(points, settings):
        fitted_families.append(settings.family)
        return (fail if settings.family in failing_families else original_cluster)(
            points, settings
        )

    def run_configs():
        return collect_rows(
            workflows.run_candidate_configs(spark, awkward_dir, str(tmp_path)),
            "config_id",
        )

    monkeypatch.setattr(experiments, "cluster", cluster_spy)
    first_run = run_configs()
    expected_statuses = [
        "done",
        "done",
        "done",
        "no_clusters",
        "done",
        "failed",
        *["invalid"] * 4,
    ]
    assert [row["status"] for row in first_run] == expected_statuses
    failing_families.clear()
    second_run = run_configs()
    assert Counter(fitted_families) == {
        "kmeans": 1,
        "dbscan": 2,
        "agglomerative": 1,
        "gmm": 2,
    }
    assert second_run[:5] == first_run[:5]
    assert second_run[0] == second_run[1] | {"config_id": 1}
    assert [row["algorithm_name"] for row in second_run[3:7]] == [
        "dbscan",
        "agglomerative_single",
        "gmm",
        None,
    ]
    points = brute.load_points(awkward_dir)
    for row in second_run[:6]:
        assert len(row["segment_sizes"]) == row["n_clusters"]
        assert sum(row["segment_sizes"]) + row["noise_points"] == len(points)
    expected_sizes = Counter(brute.dbscan(points, 0.3, 6, "manhattan")[0])
    assert second_run[2]["noise_points"] == expected_sizes.pop(-1)
    assert second_run[2]["segment_sizes"] == sorted(
        expected_sizes.values(), reverse=True
    )


def test_default_suite_metrics_match_written_labels(spark, data_dir, tmp_path):
    points = brute.load_points(data_dir)
    ranking = collect_rows(
        workflows.compare_default_suite(spark, data_dir, str(tmp_path))
    )
    rows_by_candidate = {row["candidate"]: row for row in ranking}
    assert rows_by_candidate.keys() == experiments.DEFAULT_SUITE.keys()
    paths = get_published_paths(spark, tmp_path)
    for name, row in rows_by_candidate.items():
        written_rows = collect_rows(
            spark.read.parquet(f"{paths['labels']}/candidate={name}"), "customer_id"
        )
        labels = brute.column(written_rows, "segment")
        assert (
            (row["place"] is not None)
            == (labels.max() > 0)
            == (name in read_single_file(paths["comparison"]))
        )
        assert (row["inertia"] is not None) == name.startswith("kmeans")
        if row["place"]:
            assert row["silhouette"] == pytest.approx(
                brute.silhouettes(points, labels).mean(), abs=0.003
            )
            assert row["calinski_harabasz"] == pytest.approx(
                brute.calinski_harabasz(points, labels)
            )
            assert row["davies_bouldin"] == pytest.approx(
                brute.davies_bouldin(points, labels)
            )


def test_comparison_skips_unusable_candidates_and_raises_if_none_remain(
    spark, awkward_dir, tmp_path
):
    base = Inputs(spark, awkward_dir).base()
    unusable_candidates = {
        "noise": Settings("dbscan", min_samples=900),
        "invalid": Settings(n_clusters=1),
    }
    with pytest.raises(DataError):
        experiments.compare_candidates(base, str(tmp_path), unusable_candidates)
    comparison = experiments.compare_candidates(
        base, str(tmp_path), unusable_candidates | {"sound": Settings()}
    )
    assert comparison.ranking.select("candidate", "score", "place").collect() == [
        ("sound", 1, 1)
    ]


def test_recommended_model_scores_all_valid_requests(spark, data_dir, tmp_path):
    rows = collect_rows(
        workflows.deploy_recommended_model(spark, data_dir, str(tmp_path)), "segment"
    )
    top_ranked = (
        VersionedFolder(spark, tmp_path / "comparison")
        .read_all("ranking")
        .filter("place = 1")
        .first()
    )
    assert [row["candidate"] for row in rows] == [
        top_ranked.candidate
    ] * top_ranked.n_clusters
    customers = brute.load_customers(data_dir)
    assert_named_by_quartiles(data_dir, customers, rows)
    features = ("annual_income", "spending_score")
    values = brute.matrix(
        query_duckdb(data_dir, f"WITH {REQUESTS_CTE} FROM valid"), *features
    )
    imputed = np.where(
        np.isnan(values),
        np.nanmedian(brute.matrix(customers, *features), axis=0),
        values,
    )
    scales = brute.standardize_income_and_spending(customers)[2]
    centers = brute.matrix(rows, "center_income", "center_spending")
    expected_labels = brute.pairwise_distances(
        imputed / scales, centers / scales
    ).argmin(axis=1)
    assert (
        brute.column(rows, "requests").tolist()
        == np.bincount(expected_labels, minlength=len(rows)).tolist()
    )


def test_trained_model_round_trips_through_store(spark, data_dir, tmp_path):
    customers = brute.load_customers(data_dir)
    rows = collect_rows(
        scoring.train_and_save_model(spark, data_dir, str(tmp_path)), "segment"
    )
    _, labels = assert_kmeans_segments(customers, rows, slack=1.02)
    assert_named_by_quartiles(data_dir, customers, rows)
    _, means, scales = brute.standardize_income_and_spending(customers)
    assert rows[0]["means"] + rows[0]["scales"] == pytest.approx([*means, *scales])
    loaded_model = live_model(ModelStore(spark, str(tmp_path)).load())
    scored_df = loaded_model.score(Inputs(spark, data_dir).base().customers)
    assert (
        brute.column(collect_rows(scored_df, "customer_id"), "segment").tolist()
        == labels.tolist()
    )


def test_new_model_replaces_saved_model_unless_it_has_no_centers(
    spark, awkward_dir, tmp_path
):
    scoring.train_and_save_model(spark, awkward_dir, str(tmp_path), Settings("DBSCAN"))
    scoring.train_and_save_model(
        spark, awkward_dir, str(tmp_path), Settings("agglomerative", 3)
    )
    with pytest.raises(DataError, match="no_centers"):
        scoring.train_and_save_model(
            spark, awkward_dir, str(tmp_path), Settings("dbscan", min_samples=900)
        )
    (model,) = ModelStore(spark, str(tmp_path)).load().collect()
    assert (model.algorithm, model.config.n_clusters, len(model.original_centers)) == (
        "agglomerative",
        3,
        3,
    )


def test_usable_models_are_reused_and_unusable_models_are_retrained_once(
    spark, data_dir
):
    validation_results = query_duckdb(data_dir, VALIDATE_SAVED_MODELS)
    usable_by_id = {
        row["model_id"]: row["verdict"] == "usable" for row in validation_results
    }
    saved_models = {
        row["model_id"]: row for row in query_duckdb(data_dir, "FROM saved_models")
    }
    points, means, _ = brute.standardize_income_and_spending(
        brute.load_customers(data_dir)
    )
    best_inertia = brute.best_inertia(points, 5)
    for row in scoring.load_or_retrain_model(spark, data_dir).collect():
        if usable_by_id.pop(row.model_id):
            saved = saved_models[row.model_id]
            saved_means = [entry["mean"] for entry in saved["scaler"]]
            assert row[1:] == (
                "reused",
                "reused",
                saved["algorithm"],
                len(saved["centers"]),
                *saved_means,
                None,
            )
        else:
            assert row[1:7] == (
                "retrained",
                "reused",
                "kmeans",
                5,
                *map(pytest.approx, means),
            )
            assert row.inertia <= 1.02 * best_inertia
    assert not usable_by_id


def test_missing_or_corrupt_model_is_retrained(spark, awkward_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    model = deployment.train_model(
        Inputs(spark, awkward_dir).table("shoppers"), PersonaRules(DEFAULT_RULES)
    )
    assert (
        deployment.load_or_retrain_models(store, lambda: model).first().start
        == "retrained"
    )
    assert deployment.load_or_retrain_models(store, fail).first().start == "reused"
    for file in tmp_path.rglob("part-*"):
        # Simulate a corrupt Parquet file.
        file.write_bytes(b"not parquet")
    assert (
        deployment.load_or_retrain_models(store, lambda: model).first().start
        == "retrained"
    )
    assert deployment.load_or_retrain_models(store, fail).first().start == "reused"


def test_transient_failure_does_not_replace_valid_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_disk_full(df):
        raise PySparkRuntimeError("made to fail: no space left on device")

    store = ModelStore(spark, str(tmp_path))
    store.save(Inputs(spark, awkward_dir).table("saved_models"))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkRuntimeError, match="no space"
    ):
        patch.setattr(artifacts, "checkpoint", raise_disk_full)
        deployment.load_or_retrain_models(store, fail)
    assert deployment.load_or_retrain_models(store, fail).first().start == "reused"


def test_valid_configs_handle_duplicate_points_and_tiny_eps(spark, tmp_path):
    shoppers = [(n, 1, None, None, 10.0 * (n % 4), 50, None) for n in range(40)]
    algorithms = ["kmeans", "gmm", "agglomerative", "dbscan"]
    configs = [
        (n, algorithm, None, None, None, 1e-20, None, None)
        for n, algorithm in enumerate(algorithms)
    ]
    write_edge_case_tables(tmp_path, shoppers=shoppers, candidate_configs=configs)
    rows = sorted(workflows.run_candidate_configs(spark, str(tmp_path)).collect())
    split = (5, 0, [10, 10, 10, 9, 1])
    assert {row.status for row in rows} == {"done"}
    assert [row[3:] for row in rows] == [
        (*split, 0.0),
        (*split, None),
        (*split, None),
        (4, 0, [10] * 4, None),
    ]
