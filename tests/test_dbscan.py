"""Test that every DBSCAN variant produces exactly the labels of a brute-force all-pairs implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from segmill import limits
from segmill.errors import SettingsError
from segmill.operators.clustering.dbscan import dbscan, dbscan_per_group
from segmill.operators.clustering.dispatch import cluster
from segmill.operators.clustering.points import PointSet
from segmill.operators.clustering.regions import Regions
from segmill.operators.clustering.settings import METRICS, Settings
from segmill.queries import clustering
from segmill.sinks.versions import VersionedFolder
from tests import brute_force as brute
from tests import shapes
from tests.comparing import collect_rows

LATTICE = np.array(
    [[x / 2, y / 2] for x in range(-4, 5) for y in range(-4, 5) if (x * y + x) % 5]
)


def get_labels_and_core_flags(rows):
    return [row["segment"] for row in rows], [row["is_core"] for row in rows]


def check(spark, points, eps, min_samples, metric):
    points_df = shapes.points_to_df(spark, points)
    fit = dbscan(
        PointSet.of(points_df),
        Settings("dbscan", eps=eps, min_samples=min_samples, metric=metric),
    )
    segments, is_core = brute.dbscan(points, eps, min_samples, metric)
    assert get_labels_and_core_flags(
        collect_rows(fit.label(points_df), "customer_id")
    ) == (segments, is_core)
    assert (fit.n_clusters, fit.noise_points) == (max(segments) + 1, segments.count(-1))


@pytest.mark.parametrize(
    ("points", "eps", "min_samples", "metric"),
    [
        (shapes.crowded(600), 0.15, 5, "euclidean"),
        (shapes.uniform(900), 0.2, 5, "manhattan"),
        (shapes.rings(3000), 0.50005, 3, "euclidean"),
        (LATTICE, 0.5, 4, "euclidean"),
        (LATTICE, 1.0, 9, "manhattan"),
        (shapes.uniform(200), 0.2, 1, "euclidean"),
        (shapes.uniform(20), 0.01, 5, "euclidean"),
        (shapes.make_blobs(200, dims=3), 0.3, 5, "euclidean"),
        (shapes.make_blobs(20, dims=3), 0.01, 5, "manhattan"),
        (shapes.crowded(60), 1e-20, 2, "euclidean"),
    ],
    ids=[
        "crowded",
        "L1",
        "rings",
        "ties",
        "L1 ties",
        "all core",
        "all noise",
        "wide",
        "wide noise",
        "tiny",
    ],
)
def test_labels_match_brute_force(spark, points, eps, min_samples, metric):
    check(spark, points, eps, min_samples, metric)


@pytest.mark.parametrize("metric", METRICS)
def test_per_group_labels_match_brute_force_near_density_threshold(spark, metric):
    rng = np.random.default_rng(5)
    clouds = [rng.uniform(-1, 1, (200, 2)) * rng.uniform(0.2, 6, 2) for _ in range(100)]
    points_df = shapes.points_to_df(
        spark, np.vstack(clouds), cloud=np.arange(100).repeat(200)
    )
    labeled_df = dbscan_per_group(points_df, "cloud", Settings("dbscan", metric=metric))
    expected = np.hstack([brute.dbscan(cloud, 0.5, 4, metric) for cloud in clouds])
    assert np.array_equal(
        get_labels_and_core_flags(collect_rows(labeled_df, "customer_id")), expected
    )


def test_salted_joins_and_graph_contraction_preserve_labels(spark, large_data_routes):
    check(spark, shapes.crowded(420), 0.25, 5, "euclidean")


@pytest.mark.parametrize(
    ("metric", "eps", "pivots"),
    [("euclidean", 0.7, 3), ("manhattan", 1.6, 99), ("cosine", 0.02, 99)],
)
def test_finds_all_high_dimensional_neighbors_across_many_blocks(
    spark, monkeypatch, metric, eps, pivots
):
    monkeypatch.setattr(limits, "BLOCK_POINTS", 12)
    monkeypatch.setattr(limits, "PIVOTS", pivots)
    check(spark, shapes.make_blobs(360, dims=8), eps, 4, metric)


@pytest.mark.parametrize(("metric", "eps"), [("euclidean", 2.0), ("cosine", 0.01)])
def test_blocks_of_distant_clusters_are_never_compared(spark, monkeypatch, metric, eps):
    monkeypatch.setattr(limits, "BLOCK_POINTS", 20)
    points = (
        shapes.make_blobs(600, dims=16, centers=1) + 20 * np.eye(16)[np.arange(600) % 6]
    )
    regions = Regions.of(PointSet.of(shapes.points_to_df(spark, points)).table, metric)

    def summarize_block_pair(left, right):
        ids = np.concatenate([left["first_id"], right["first_id"]])
        return pa.table(
            {"clusters": [len(set(ids % 6))], "pairs": [len(left) * len(right)]}
        )

    candidates_df = regions.within(regions.points, lit(eps))
    comparisons = regions.compare(
        candidates_df, regions.points, summarize_block_pair, "clusters long, pairs long"
    ).collect()
    assert {row.clusters for row in comparisons} == {1} and sum(
        row.pairs for row in comparisons
    ) <= 600**2 / 6


def test_cluster_entry_point_supports_cosine_metric(spark):
    points = shapes.make_blobs(80, dims=3)
    points_df = shapes.points_to_df(spark, np.vstack([points, np.zeros((5, 3))]))
    fit = cluster(PointSet.of(points_df), Settings("dbscan", eps=0.02, metric="cosine"))
    expected = brute.dbscan(points, 0.02, 4, "cosine")[0] + [-1] * 5
    assert [
        row["segment"] for row in collect_rows(fit.label(points_df), "customer_id")
    ] == expected
    assert fit.noise_points == expected.count(-1)


@pytest.mark.parametrize(
    "settings", [{"eps": 0.0}, {"eps": np.nan}, {"min_samples": 0}, {"metric": "other"}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(SettingsError):
        dbscan(
            PointSet.of(shapes.points_to_df(spark, LATTICE)),
            Settings("dbscan", **settings),
        )


def test_labels_customers_and_publishes_centers(spark, data_dir, tmp_path):
    points = brute.load_points(data_dir)
    rows = collect_rows(
        clustering.dbscan_segments(spark, data_dir, str(tmp_path)), "customer_id"
    )
    assert get_labels_and_core_flags(rows) == brute.dbscan(points, 0.5, 4)
    labels = brute.column(rows, "segment")
    folder = VersionedFolder(spark, tmp_path)
    centers = brute.column(
        collect_rows(folder.read_all("centers"), "segment"), "center"
    )
    assert centers == pytest.approx(
        brute.compute_centroids(points[labels >= 0], labels[labels >= 0])
    )
    assert folder.read_all("report").first() == (labels.max() + 1, (labels < 0).sum())


def test_parameter_sweep_counts_match_brute_force(spark, data_dir):
    points = brute.load_points(data_dir)
    expected = []
    for eps, min_samples in clustering.DBSCAN_GRID:
        segments, is_core = brute.dbscan(points, eps, min_samples)
        sizes = [segments.count(segment) for segment in range(max(segments) + 1)]
        max_size = max(sizes, default=0)
        expected.append(
            (eps, min_samples, len(sizes), sum(is_core), segments.count(-1), max_size)
        )
    assert (
        sorted(clustering.dbscan_parameter_sweep(spark, data_dir).collect()) == expected
    )


def test_malls_are_clustered_independently(spark, data_dir):
    rows = collect_rows(clustering.dbscan_per_mall(spark, data_dir), "customer_id")
    customers = [
        row for row in brute.load_customers(data_dir) if row["mall_id"] is not None
    ]
    assert [row["customer_id"] for row in rows] == [
        row["customer_id"] for row in customers
    ]
    for mall_id in {row["mall_id"] for row in customers}:
        points, _, _ = brute.standardize_income_and_spending(
            [row for row in customers if row["mall_id"] == mall_id]
        )
        assert get_labels_and_core_flags(
            [row for row in rows if row["mall_id"] == mall_id]
        ) == brute.dbscan(points, 0.5, 4)


def test_cosine_clustering_excludes_zero_vectors(spark, data_dir):
    vectors = [
        row for row in brute.load_finite_embeddings(data_dir) if any(row["embedding"])
    ]
    rows = collect_rows(clustering.dbscan_cosine_vectors(spark, data_dir), "vec_id")
    assert [row["vec_id"] for row in rows] == [row["vec_id"] for row in vectors]
    assert get_labels_and_core_flags(rows) == brute.dbscan(
        brute.column(vectors, "embedding"), 0.62, 4, "cosine"
    )
