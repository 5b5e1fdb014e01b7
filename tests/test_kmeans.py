"""Tests for k-means fitting, k sweeps, stability, per-mall models and refreshing a saved model."""

from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pytest

from segmill import limits
from segmill.errors import ConvergenceWarning, DataError, SettingsError
from segmill.operators.clustering import grouped_kmeans, kmeans, mixture
from segmill.operators.clustering.dispatch import cluster
from segmill.operators.clustering.kmeans import fit_kmeans
from segmill.operators.clustering.points import PointSet
from segmill.operators.clustering.settings import Settings
from segmill.operators.metrics.tuning import kmeans_stability, sweep_k
from segmill.queries import clustering, scoring
from segmill.queries.inputs import Inputs
from segmill.sinks.versions import VersionedFolder
from tests import brute_force as brute
from tests import shapes
from tests.awkward_tables import write_table
from tests.comparing import collect_rows


@pytest.fixture
def small_summaries(monkeypatch):
    monkeypatch.setattr(limits, "SUMMARY_POINTS", 100)


def assert_centers_near_optimal(points, centers, slack):
    labels = brute.pairwise_distances(points, centers).argmin(axis=1)
    assert (
        np.linalg.norm(brute.compute_centroids(points, labels) - centers, axis=1).max()
        <= 0.02
    )
    assert brute.inertia(points, centers) <= slack * brute.best_inertia(
        points, len(centers)
    )


def assert_labels_near_optimal(points, rows, slack):
    labels = brute.column(rows, "segment")
    distances = brute.column(rows, "distance")
    assert set(labels) == set(range(5))
    scale = np.sqrt(points.var(axis=0).mean())
    centroid_distances = brute.pairwise_distances(
        points, brute.compute_centroids(points, labels)
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=0.02 * scale)
    assert np.square(distances).sum() <= slack * brute.best_inertia(points, 5)


def test_centers_are_near_optimal_and_customers_are_assigned_to_nearest(
    spark, data_dir
):
    points = brute.load_points(data_dir)
    rows = collect_rows(clustering.kmeans_segments(spark, data_dir), "customer_id")
    assigned_centers = brute.matrix(rows, "center_income", "center_spending")
    centers = brute.compute_centroids(assigned_centers, brute.column(rows, "segment"))
    assert_centers_near_optimal(points, centers, slack=1.02)
    assert brute.column(rows, "distance") == pytest.approx(
        np.linalg.norm(points - assigned_centers, axis=1)
    )
    assert brute.column(rows, "distance") == pytest.approx(
        brute.pairwise_distances(points, centers).min(axis=1)
    )


def test_all_features_include_one_hot_encoded_genre(spark, data_dir):
    customers = brute.load_customers(data_dir)
    numeric_features = brute.standardize(
        brute.matrix(customers, "age", "annual_income", "spending_score")
    )[0]
    non_null_genres = [row["genre"] for row in customers if row["genre"] is not None]
    genres = sorted(set(non_null_genres))
    mode = max(genres, key=non_null_genres.count)
    genre_indices = [
        genres.index(mode if row["genre"] is None else row["genre"])
        for row in customers
    ]
    rows = collect_rows(clustering.kmeans_all_features(spark, data_dir), "customer_id")
    assert_labels_near_optimal(
        np.hstack([numeric_features, np.eye(len(genres))[genre_indices]]),
        rows,
        slack=1.05,
    )


def test_wide_vectors_exclude_incomplete_rows(spark, data_dir):
    vectors = brute.load_finite_embeddings(data_dir)
    rows = collect_rows(clustering.kmeans_wide_vectors(spark, data_dir), "vec_id")
    assert [row["vec_id"] for row in rows] == [row["vec_id"] for row in vectors]
    assert_labels_near_optimal(brute.column(vectors, "embedding"), rows, slack=1.01)


@pytest.mark.parametrize("dims", [1, 2, 7])
def test_fit_seeded_from_summary_is_near_optimal_and_deterministic(
    spark, small_summaries, either_route, dims
):
    points = shapes.make_blobs(1500, dims, centers=5)
    points_df = shapes.points_to_df(spark, points)
    fit, repartitioned_fit = (
        fit_kmeans(PointSet.of(df)) for df in (points_df, points_df.repartition(5))
    )
    assert_centers_near_optimal(points, fit.centers, slack=1.02)
    assert fit.inertia == pytest.approx(brute.inertia(points, fit.centers))
    assert repartitioned_fit.centers == pytest.approx(fit.centers)


def test_no_empty_clusters_when_outlier_collapses_other_points_into_one_cell(
    spark, small_summaries
):
    points = np.vstack([shapes.make_blobs(400), [[1e7, 1e7]]])
    fit = fit_kmeans(PointSet.of(shapes.points_to_df(spark, points)))
    assert fit.members.all()
    assert fit.inertia <= 1.02 * brute.best_inertia(points, 5)


def test_sweep_scores_every_k_and_flags_highest_silhouette(spark, data_dir):
    points = brute.load_points(data_dir)
    rows = collect_rows(clustering.kmeans_k_sweep(spark, data_dir), "k")
    assert (
        [len(row["centers"]) for row in rows]
        == [row["k"] for row in rows]
        == list(range(2, 11))
    )
    for row in rows:
        centers = np.array(row["centers"])
        labels = brute.pairwise_distances(points, centers).argmin(axis=1)
        assert_centers_near_optimal(points, centers, slack=1.1)
        assert row["inertia"] == pytest.approx(brute.inertia(points, centers))
        assert row["silhouette"] == pytest.approx(
            brute.silhouettes(points, labels).mean(), abs=0.003
        )
    assert [row for row in rows if row["is_optimal"]] == [
        max(rows, key=lambda row: row["silhouette"])
    ]


def test_stability_summarizes_pairwise_ari_across_fits(spark, data_dir):
    points = brute.load_points(data_dir)
    rows = collect_rows(clustering.kmeans_stability(spark, data_dir), "random_state")
    assert [row["random_state"] for row in rows] == list(range(10))
    assert max(row["inertia"] for row in rows) <= 1.05 * brute.best_inertia(points, 5)
    labels = [
        brute.pairwise_distances(points, np.array(row["centers"]))
        .argmin(axis=1)
        .tolist()
        for row in rows
    ]
    scores = np.array(
        [brute.adjusted_rand_index(*pair) for pair in combinations(labels, 2)]
    )
    expected = [scores.mean(), scores.min(), scores.max(), scores.std()]
    for ari_stats in brute.matrix(rows, "mean_ari", "min_ari", "max_ari", "std_ari"):
        assert ari_stats == pytest.approx(expected, abs=1e-9)


def test_single_fit_has_zero_ari_and_is_unstable(spark):
    (row,) = kmeans_stability(
        PointSet.of(shapes.points_to_df(spark, shapes.make_blobs(50))), 3, [5]
    ).collect()
    assert (row.mean_ari, row.verdict) == (0, "unstable")


def check_malls(spark, data_dir, output_dir):
    segments = collect_rows(
        clustering.kmeans_per_mall(spark, data_dir, output_dir), "mall_id", "segment"
    )
    segments_by_mall = {
        mall_id: list(rows)
        for mall_id, rows in groupby(segments, itemgetter("mall_id"))
    }
    customers = [
        row for row in brute.load_customers(data_dir) if row["mall_id"] is not None
    ]
    skipped_malls, total_best_inertia = set(), 0
    for mall_id, members in groupby(
        sorted(customers, key=itemgetter("mall_id")), itemgetter("mall_id")
    ):
        points, means, scales = brute.standardize_income_and_spending(list(members))
        k = min(max(len(points) // 5, 2), 5)
        if len(np.unique(points, axis=0)) <= k:
            skipped_malls.add(mall_id)
            continue
        rows = segments_by_mall.pop(mall_id)
        centers = (
            brute.matrix(rows, "center_income", "center_spending") - means
        ) / scales
        labels = brute.pairwise_distances(points, centers).argmin(axis=1)
        assert brute.column(rows, "segment").tolist() == list(range(k))
        assert brute.column(rows, "customers").tolist() == np.bincount(labels).tolist()
        assert brute.compute_centroids(points, labels) == pytest.approx(
            centers, abs=0.014
        )
        assert brute.column(rows, "inertia").sum() == pytest.approx(
            brute.inertia(points, centers)
        )
        total_best_inertia += (best_inertia := brute.best_inertia(points, k))
        assert (
            len(points) < 100 or brute.inertia(points, centers) <= 1.25 * best_inertia
        )
    assert not segments_by_mall
    assert brute.column(segments, "inertia").sum() <= 1.05 * total_best_inertia
    version_dir = VersionedFolder(spark, output_dir).latest()
    assert {
        row.mall_id for row in spark.read.parquet(f"{version_dir}/skipped").collect()
    } == skipped_malls
    assert (
        spark.read.parquet(f"{version_dir}/labels").count()
        == brute.column(segments, "customers").sum()
    )


def test_fits_one_model_per_mall(spark, data_dir, tmp_path):
    check_malls(spark, data_dir, str(tmp_path))


def test_large_malls_are_seeded_from_a_sample_and_refined(
    spark, tmp_path, small_summaries, either_route
):
    malls = {
        1: shapes.make_blobs(600, centers=5) * 20,
        2: np.vstack([shapes.make_blobs(200) * 20, [[1e6, 1e6]]]),
    }
    points = [
        (mall_id, x, round(y)) for mall_id, values in malls.items() for x, y in values
    ]
    shoppers = [
        (i, mall_id, None, None, x, y, None) for i, (mall_id, x, y) in enumerate(points)
    ]
    write_table(tmp_path, "shoppers", shoppers)
    check_malls(spark, str(tmp_path), str(tmp_path / "out"))


def test_refresh_runs_lloyd_iterations_from_live_model_centers(spark, data_dir):
    model = Inputs(spark, data_dir).live_model()
    medians, means, scales = np.array(
        [[s.median, s.mean, s.scale] for s in model.preparation.scalers]
    ).T
    values = brute.matrix(
        brute.load_customers(data_dir), "annual_income", "spending_score"
    )
    points = (np.where(np.isnan(values), medians, values) - means) / scales
    centers, iterations = brute.lloyd(points, model.centers, tolerance=1e-4)
    labels = brute.pairwise_distances(points, centers).argmin(axis=1)
    rows = collect_rows(scoring.refresh_model_centers(spark, data_dir), "segment")
    assert {row["segment"]: row["rounds"] for row in rows} == dict.fromkeys(
        model.segments, iterations
    )
    assert brute.matrix(rows, "center_income", "center_spending") == pytest.approx(
        centers * scales + means
    )
    assert (
        brute.column(rows, "customers").tolist()
        == np.bincount(labels, minlength=len(rows)).tolist()
    )
    assert brute.column(rows, "inertia").sum() == pytest.approx(
        brute.inertia(points, centers)
    )


def test_rejects_invalid_cluster_counts(spark):
    points = PointSet.of(
        shapes.points_to_df(spark, np.repeat(shapes.make_blobs(3), 2, axis=0))
    )
    for k in (1, 2.5, 4, 6):
        with pytest.raises(SettingsError):
            fit_kmeans(points, Settings(n_clusters=k))
    for k_min, k_max in [(1, 3), (3, 2), (2, 6)]:
        with pytest.raises(SettingsError):
            sweep_k(points, k_min, k_max)


@pytest.mark.parametrize(
    "vectors",
    [
        [],
        [[1.0]],
        [[1.0], [np.nan]],
        [[1.0], [-np.inf]],
        [[1.0], [None]],
        [[1.0], None],
        [[1.0], [1.0, 2.0]],
    ],
)
def test_rejects_invalid_feature_vectors(spark, vectors):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "customer_id long, features array<double>"
    )
    with pytest.raises(DataError):
        PointSet.of(df)


def test_best_restart_is_selected_on_full_dataset(spark, monkeypatch):
    corners = np.array([[0.0, 0.0], [0.0, 1.0], [9.0, 0.0], [9.0, 1.0]])
    # Both initializations have already converged, and seeding ranks the worse one first.
    initial_centers = np.array(
        [[[4.5, 0.0], [4.5, 1.0]]] * 5 + [[[0.0, 0.5], [9.0, 0.5]]]
    )
    monkeypatch.setattr(kmeans, "different_starts", lambda *args: initial_centers)
    assert (
        fit_kmeans(
            PointSet.of(shapes.points_to_df(spark, corners)), Settings(n_clusters=2)
        ).inertia
        == 1
    )


@pytest.mark.parametrize(
    ("module", "algorithm"), [(kmeans, "kmeans"), (mixture, "gmm")]
)
def test_fit_warns_when_max_iterations_reached(
    spark, monkeypatch, small_summaries, module, algorithm
):
    points = PointSet.of(shapes.points_to_df(spark, shapes.uniform(3000)))
    assert cluster(points, Settings(algorithm)).converged
    monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    with pytest.warns(ConvergenceWarning):
        assert not cluster(points, Settings(algorithm)).converged


def test_malls_reaching_max_iterations_are_marked_unconverged(
    spark, monkeypatch, small_summaries, tmp_path
):
    monkeypatch.setattr(grouped_kmeans, "MAX_ITERATIONS", 1)
    shoppers = [
        (i, 1, None, None, x, round(y), None)
        for i, (x, y) in enumerate(shapes.uniform(2000) * 50)
    ]
    write_table(tmp_path, "shoppers", shoppers)
    with pytest.warns(ConvergenceWarning):
        clustering.kmeans_per_mall(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        not VersionedFolder(spark, tmp_path / "out")
        .read_all("segments")
        .first()
        .converged
    )
