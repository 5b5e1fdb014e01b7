"""Tests for clustering quality metrics, run rankings and ANOVA against reference implementations."""

import math
from fractions import Fraction
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from segmill import limits
from segmill.errors import DataError
from segmill.functions.distributions import f_survival_function
from segmill.operators.metrics import silhouette
from segmill.operators.metrics.agreement import adjusted_rand_index
from segmill.operators.metrics.dispersion import LabeledPoints
from segmill.operators.metrics.selection import METRICS, rank
from segmill.queries import evaluation, exports, segments
from segmill.queries.inputs_sql import MEMBERS_CTE
from segmill.runtime import create_small_df
from segmill.sinks.versions import VersionedFolder
from tests import brute_force as brute
from tests import shapes
from tests.comparing import collect_rows, query_duckdb, read_single_file

GAUSS_LEGENDRE_QUADRATURE = np.polynomial.legendre.leggauss(2000)
SCORE_SCHEMA = "run_key string, algorithm string, " + ", ".join(
    f"{metric} double" for metric in METRICS
)


def load_members_by_run(data_dir):
    members = query_duckdb(
        data_dir,
        f"WITH {MEMBERS_CTE} SELECT * EXCLUDE (notes) FROM members ORDER BY run_key",
    )
    return {
        run_key: list(rows)
        for run_key, rows in groupby(members, lambda row: row["run_key"])
    }


def labeled(spark, points, labels):
    df = shapes.points_to_df(spark, points, segment=labels.astype(np.int32)).withColumn(
        "run_key", lit("run")
    )
    return LabeledPoints.of(df, points.shape[1])


def mean_silhouette_by_segment(points, labels):
    scores = brute.silhouettes(points, labels)
    return [scores[labels == segment].mean() for segment in np.unique(labels)]


def expected_metrics(members, algorithm):
    points = brute.matrix(members, "x", "y")
    labels = brute.column(members, "segment")
    metrics = dict.fromkeys(METRICS)
    if len(set(labels) - {-1}) >= 2 and len(labels) > len(set(labels)):
        metrics["silhouette"] = pytest.approx(
            brute.silhouettes(points, labels).mean(), abs=0.003
        )
        metrics["calinski_harabasz"] = pytest.approx(
            brute.calinski_harabasz(points, labels)
        )
        metrics["davies_bouldin"] = pytest.approx(brute.davies_bouldin(points, labels))
    if algorithm == "kmeans" and members:
        metrics["inertia"] = pytest.approx(brute.within_ss(points, labels))
    return metrics


def expected_scores(data_dir):
    members_by_run = load_members_by_run(data_dir)
    past_runs = query_duckdb(data_dir, "SELECT * FROM past_runs")
    algorithms = {run["run_key"]: run["algorithm"] for run in past_runs}
    return {
        run: expected_metrics(members_by_run.get(run, []), algorithm)
        for run, algorithm in algorithms.items()
    }


@pytest.mark.parametrize("leaf_points", [30, 400])
def test_exact_silhouette_matches_brute_force_on_deep_unbalanced_tree(
    spark, monkeypatch, leaf_points
):
    monkeypatch.setattr(limits, "BLOCK_POINTS", leaf_points)
    points = np.vstack([shapes.crowded(3000), shapes.uniform(3000)])
    labels = (
        (points[:, 0] > 0)
        + 2 * (points.sum(axis=1) > 4)
        - (np.arange(len(points)) % 11 == 0)
    )
    rows = collect_rows(
        silhouette.exact_silhouettes(labeled(spark, points, labels)), "segment"
    )
    assert brute.column(rows, "silhouette") == pytest.approx(
        mean_silhouette_by_segment(points, labels), abs=1e-11
    )


@pytest.mark.parametrize("dims", [2, 3, 64])
def test_silhouette_estimate_stays_within_error_bound_with_outliers_and_overlap(
    spark, dims
):
    points = shapes.make_blobs(6000, dims, centers=3)
    labels = (points[:, 0] > np.median(points[:, 0])).astype(int)
    points[:3] *= 3000
    labels[3:6] = [40, 41, 41]
    labeled_points = labeled(spark, points, labels)
    expected = mean_silhouette_by_segment(points, labels)
    for max_error in (0.02, 0.005, 0.001):
        rows = collect_rows(
            silhouette.Accuracy(max_error=max_error).silhouettes(labeled_points),
            "segment",
        )
        assert brute.column(rows, "silhouette") == pytest.approx(
            expected, abs=max_error
        )


def test_silhouette_estimate_covers_every_segment_of_multi_cluster_runs(
    spark, data_dir, either_route
):
    expected = []
    for run_key, members in load_members_by_run(data_dir).items():
        points = brute.matrix(members, "x", "y")
        labels = brute.column(members, "segment")
        if len(set(labels) - {-1}) >= 2:
            scores = brute.silhouettes(points, labels)
            for segment in np.unique(labels):
                segment_scores = scores[labels == segment]
                means = [
                    pytest.approx(values.mean(), abs=0.003)
                    for values in (segment_scores, scores)
                ]
                expected.append((run_key, segment, len(segment_scores), *means))
    assert sorted(evaluation.silhouette_estimate(spark, data_dir).collect()) == expected


def test_vector_label_quality_matches_brute_force(spark, data_dir):
    vectors = [
        row
        for row in brute.load_finite_embeddings(data_dir)
        if row["label"] is not None
    ]
    points = brute.column(vectors, "embedding")
    labels = brute.column(vectors, "label")
    assert collect_rows(evaluation.vector_label_quality(spark, data_dir)) == [
        {
            "n": len(points),
            "k": len(set(labels)),
            "calinski_harabasz": pytest.approx(brute.calinski_harabasz(points, labels)),
            "davies_bouldin": pytest.approx(brute.davies_bouldin(points, labels)),
            "silhouette": pytest.approx(
                brute.silhouettes(points, labels).mean(), abs=0.002
            ),
        }
    ]


def test_stored_runs_are_ranked_or_excluded_with_a_reason(spark, data_dir, tmp_path):
    rows = collect_rows(
        evaluation.rank_stored_runs(spark, data_dir, str(tmp_path)), "place"
    )
    excluded_rows = collect_rows(VersionedFolder(spark, tmp_path).read_all("left_out"))
    assert all(row["reason"] for row in excluded_rows)
    actual = {
        row["run_key"]: {metric: row.get(metric) for metric in METRICS}
        for row in rows + excluded_rows
    }
    assert actual == expected_scores(data_dir)
    assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: -row["score"])


def test_evaluation_is_exported_with_labels_and_notes(spark, awkward_dir, tmp_path):
    rows = collect_rows(
        exports.export_model_evaluation(spark, awkward_dir, str(tmp_path))
    )
    expected = expected_scores(awkward_dir)
    assert {
        row["run_key"]: (row["algorithm_label"], row["clusters"]) for row in rows
    } == {
        "Ragged": ("DBSCAN", 6),
        "bands": ("K-Means", 4),
        "bands/again": ("K-Means", 4),
        "equal points": ("K-Means", 2),
        "one segment": ("K-Means", 1),
    }
    assert all(
        {metric: row[metric] for metric in METRICS} == expected[row["run_key"]]
        for row in rows
    )
    folder = VersionedFolder(spark, tmp_path)
    assert "\none segment,K-Means,1,,,," in read_single_file(tmp_path / "evaluation")
    missing = {
        (run, metric)
        for run in expected
        for metric in METRICS
        if expected[run][metric] is None
    }
    assert {
        (row.run_key, row.metric)
        for row in folder.read_all("notes").collect()
        if row.note
    } == missing


def test_metric_notes_flag_best_values_and_explain_missing_values(spark, awkward_dir):
    rows = evaluation.run_metric_notes(spark, awkward_dir).collect()
    notes = {(row.run_key, row.metric): row for row in rows}
    best = notes["equal points", "silhouette"]
    assert (best.shown, best.is_best, best.note) == ("1.000 ± 0.005", True, None)
    assert notes["equal points", "davies_bouldin"].is_best
    assert not notes["bands", "davies_bouldin"].is_best
    assert "no members" in notes["no labels", "inertia"].note
    assert "fewer than two" in notes["only noise", "silhouette"].note
    assert "no more members" in notes["all alone", "silhouette"].note


def test_composite_score_scales_each_metric_and_breaks_ties_by_name(spark):
    scores = [
        ("a", "kmeans", 0.2, 10.0, 2.0, 50.0),
        ("b", "kmeans", 0.6, 10.0, 1.0, 90.0),
        ("c", "gmm", 0.5, 10.0, 1.5, None),
        ("d", "dbscan", None, None, None, None),
    ]
    ranked_df = rank(create_small_df(spark, scores, SCORE_SCHEMA)).select(
        "run_key", F.round("score", 9), "place"
    )
    assert sorted(ranked_df.collect()) == [
        ("a", 0.5, 3),
        ("b", 0.75, 2),
        ("c", 0.75, 1),
        ("d", None, None),
    ]
    assert rank(create_small_df(spark, scores[:1], SCORE_SCHEMA)).first().score == 1
    with pytest.raises(DataError):
        rank(create_small_df(spark, scores[3:], SCORE_SCHEMA))


def test_ari_does_not_overflow_with_trillions_of_customers(spark):
    contingency = [[3 * 10**12, 10**11], [7, 2 * 10**12]]
    rows = [
        ([("a", i), ("b", j)], contingency[i][j]) for i in range(2) for j in range(2)
    ]
    patterns_df = create_small_df(
        spark, rows, "pattern array<struct<run_key: string, segment: int>>, weight long"
    )
    a, b = (
        sum(math.comb(sum(counts), 2) for counts in axis)
        for axis in (contingency, zip(*contingency, strict=True))
    )
    shared_pairs = sum(math.comb(weight, 2) for _, weight in rows)
    total = sum(weight for _, weight in rows)
    expected_index = Fraction(a * b, math.comb(total, 2))
    expected_ari = float(
        (shared_pairs - expected_index) / (Fraction(a + b, 2) - expected_index)
    )
    assert adjusted_rand_index(patterns_df).collect() == [
        ("a", "b", total, pytest.approx(expected_ari, rel=1e-13))
    ]


def f_tail_by_integration(f_statistic, dof_between, dof_within):
    """Compute the F upper-tail probability by integrating the beta density.

    Substituting x = sin^2(angle) removes the density's endpoint singularities.
    """
    nodes, weights = GAUSS_LEGENDRE_QUADRATURE
    upper_limit = math.asin(
        math.sqrt(dof_within / (dof_within + dof_between * f_statistic))
    )
    angles = (nodes + 1) * upper_limit / 2
    log_beta = (
        math.lgamma(dof_within / 2)
        + math.lgamma(dof_between / 2)
        - math.lgamma((dof_within + dof_between) / 2)
    )
    log_density = (
        (dof_within - 1) * np.log(np.sin(angles))
        + (dof_between - 1) * np.log(np.cos(angles))
        - log_beta
    )
    return upper_limit * weights @ np.exp(log_density)


def test_f_survival_function_matches_numerical_integration(spark):
    cases = list(product((0.0, 0.4, 1.0, 1.1, 6.0), (1, 4, 300), (1, 9, 40_000)))
    df = create_small_df(
        spark, [*cases, (3.0, 2, 10**12)], "ratio double, a long, b long"
    )
    p_values = [
        row[0] for row in df.select(f_survival_function(df.ratio, df.a, df.b)).collect()
    ]
    assert p_values == pytest.approx(
        [*(f_tail_by_integration(*case) for case in cases), math.exp(-3)], abs=1e-7
    )


def test_features_are_ranked_by_f_statistic(spark, data_dir):
    expected = []
    for run_key, members in load_members_by_run(data_dir).items():
        anova_results = []
        for feature in ("age", "annual_income", "spending_score"):
            non_null_rows = [row for row in members if row[feature] is not None]
            values = brute.matrix(non_null_rows, feature)
            labels = brute.column(non_null_rows, "segment")
            if (k := len(set(labels))) < 2:
                continue
            if brute.within_ss(values, labels) == 0:
                anova_results.append((feature, math.inf, 0.0))
            else:
                f_statistic = brute.calinski_harabasz(values, labels)
                p_value = f_tail_by_integration(
                    f_statistic, k - 1, len(non_null_rows) - k
                )
                anova_results.append(
                    (feature, round(f_statistic, 4), round(p_value, 4))
                )
        ranked = sorted(anova_results, key=lambda result: -result[1])
        expected += [
            (run_key, *result, feature_rank)
            for feature_rank, result in enumerate(ranked, start=1)
        ]
    assert sorted(segments.feature_separation(spark, data_dir).collect()) == sorted(
        expected
    )
