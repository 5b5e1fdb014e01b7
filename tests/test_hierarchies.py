"""Test agglomerative clustering against a brute-force reference that merges one pair at a time."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from segmill import limits
from segmill.errors import SettingsError
from segmill.operators.clustering.dispatch import cluster
from segmill.operators.clustering.points import PointSet
from segmill.operators.clustering.settings import Settings
from segmill.queries import clustering
from segmill.sinks.versions import VersionedFolder
from tests import brute_force as brute
from tests import shapes
from tests.awkward_tables import write_table
from tests.comparing import collect_rows

LINKAGES = [
    ("ward", "euclidean"),
    ("complete", "euclidean"),
    ("average", "euclidean"),
    ("average", "manhattan"),
    ("average", "cosine"),
    ("complete", "cosine"),
]

# Per-metric resolutions smaller than the minimum distance between distinct test points.
FINEST_RESOLUTIONS = {"euclidean": 1e-6, "manhattan": 1e-6, "cosine": 1e-12}


@pytest.fixture(scope="session", params=["small_dir", "medium_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def fit_predict_labels(spark, points, k, linkage, metric="euclidean", resolution=None):
    points_df = shapes.points_to_df(spark, points)
    fit = cluster(
        PointSet.of(points_df),
        Settings("agglomerative", k, linkage, metric, resolution=resolution),
    )
    labels = brute.column(collect_rows(fit.label(points_df), "customer_id"), "segment")
    centers = brute.column(collect_rows(fit.centers, "segment"), "center")
    assert centers == pytest.approx(brute.compute_centroids(points, labels))
    return labels


@pytest.mark.parametrize(("linkage", "metric"), LINKAGES)
@pytest.mark.parametrize("dims", [2, 5])
def test_fine_resolution_matches_exact_hierarchy(
    spark, monkeypatch, linkage, metric, dims
):
    points = shapes.make_blobs(140, dims)
    points = np.vstack([points, points[:20], points[:3]])
    expected = brute.agglomerate(points, 7, linkage, metric)
    for max_matrix_groups in (200, 90):
        monkeypatch.setattr(limits, "MATRIX_GROUPS", max_matrix_groups)
        assert (
            brute.adjusted_rand_index(
                fit_predict_labels(
                    spark, points, 7, linkage, metric, FINEST_RESOLUTIONS[metric]
                ),
                expected,
            )
            == 1
        )


@pytest.mark.parametrize("dims", [2, 5])
def test_ward_inertia_on_grid_cells_is_close_to_kmeans(spark, dims):
    points = shapes.make_blobs(2000, dims)
    labels = fit_predict_labels(spark, points, 4, "ward")
    assert brute.within_ss(points, labels) <= 1.25 * brute.best_inertia(points, 4)


@pytest.mark.parametrize(
    ("linkage", "metric"), [LINKAGES[0], LINKAGES[1], LINKAGES[3], LINKAGES[4]]
)
def test_size_limits_do_not_change_labels_with_tied_distances(
    spark, request, linkage, metric
):
    lattice = np.round(shapes.make_blobs(150, 2 + (metric == "cosine")) * 6) / 6 + 0.5
    expected = fit_predict_labels(spark, lattice, 6, linkage, metric)
    request.getfixturevalue("large_data_routes")
    request.getfixturevalue("monkeypatch").setattr(limits, "BLOCK_POINTS", 10)
    assert (
        fit_predict_labels(spark, lattice, 6, linkage, metric).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(("spread", "dims"), [(1e-4, 2), (0.2, 5), (9.0, 2)])
def test_initial_groups_respect_resolution_for_any_count_and_dimension(
    spark, spread, dims
):
    points = shapes.make_blobs(3000, dims) * spread
    points_df = shapes.points_to_df(spark, points)
    fit = cluster(PointSet.of(points_df), Settings("agglomerative", linkage="complete"))
    groups = brute.column(
        collect_rows(fit.label(points_df), "customer_id"), "start_group"
    )
    assert 50 <= len(set(groups)) < 3000 and (
        spread < 1 or len(set(groups)) > limits.MATRIX_GROUPS
    )
    assert (
        brute.pairwise_distances(points, points)[groups[:, None] == groups].max() <= 0.1
    )


@pytest.mark.parametrize(
    ("points", "k", "metric"),
    [
        (shapes.crowded(180), 9, "euclidean"),
        (shapes.rings(170), 3, "euclidean"),
        (shapes.uniform(150), 5, "manhattan"),
        (np.vstack([shapes.make_blobs(60) * 1e-5, [[5.0, 5.0]]]), 4, "euclidean"),
        (shapes.make_blobs(110, dims=6), 6, "manhattan"),
        (shapes.make_blobs(90, dims=3), 4, "cosine"),
        (np.array([[0.0, 0.0], [0.0, 0.0], [1.0, 0.0]]), 2, "euclidean"),
    ],
    ids=[
        "crowded",
        "rings",
        "uniform",
        "squeezed",
        "wide",
        "cosine",
        "as many as points",
    ],
)
def test_single_linkage_matches_brute_force(spark, points, k, metric):
    expected = brute.agglomerate(points, k, "single", metric)
    assert (
        fit_predict_labels(spark, points, k, "single", metric).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("block_points", [10, 20])
def test_single_linkage_merges_spanning_trees_across_blocks(
    spark, monkeypatch, block_points
):
    monkeypatch.setattr(limits, "BLOCK_POINTS", block_points)
    points = shapes.make_blobs(120, dims=3)
    assert (
        fit_predict_labels(spark, points, 6, "single").tolist()
        == brute.agglomerate(points, 6, "single").tolist()
    )


def test_single_linkage_query_cuts_four_longest_mst_edges(spark, data_dir):
    points = brute.load_points(data_dir)
    rows = collect_rows(clustering.agglomerative_single(spark, data_dir), "customer_id")
    labels = brute.column(rows, "segment")
    assert list(dict.fromkeys(labels)) == list(range(5))
    assert (
        brute.column(rows, "segment_size").tolist()
        == np.bincount(labels)[labels].tolist()
    )
    forest_weight = sum(
        brute.mst_edge_lengths(points[labels == segment]).sum() for segment in range(5)
    )
    assert forest_weight == pytest.approx(
        brute.mst_edge_lengths(points)[:-4].sum(), rel=1e-12
    )


def test_average_linkage_labels_every_customer_under_both_metrics(spark, tmp_path):
    # The points are too far apart to share an initial group, so the hierarchy is exact.
    coordinates = np.unique(np.round(shapes.make_blobs(120) * 4), axis=0) * 100
    coordinates += np.random.default_rng(0).uniform(-9, 9, coordinates.shape)
    shoppers = [
        (i, 1, None, None, x, round(y), None) for i, (x, y) in enumerate(coordinates)
    ]
    write_table(tmp_path, "shoppers", [*shoppers, shoppers[0], (-1, *[None] * 6)])
    points = brute.load_points(tmp_path)
    rows = collect_rows(
        clustering.agglomerative_average(spark, str(tmp_path)), "customer_id"
    )
    for metric in ("euclidean", "manhattan"):
        labels = [row["segment"] for row in rows if row["metric"] == metric]
        assert (
            brute.adjusted_rand_index(
                labels, brute.agglomerate(points, 5, "average", metric)
            )
            == 1
        )


def test_ward_segments_have_low_inertia_and_correct_centroids(spark, any_dir):
    points = brute.load_points(any_dir)
    rows = collect_rows(clustering.agglomerative_ward(spark, any_dir), "customer_id")
    labels = brute.column(rows, "segment")
    centers = brute.matrix(rows, "center_income", "center_spending")
    assert centers == pytest.approx(brute.compute_centroids(points, labels)[labels])
    assert brute.within_ss(points, labels) <= 1.25 * brute.best_inertia(points, 5)


def test_each_ward_level_merges_lowest_cost_pair_of_finer_level(spark, any_dir):
    points = brute.load_points(any_dir)
    rows = collect_rows(clustering.ward_hierarchy_cuts(spark, any_dir), "customer_id")
    levels = brute.column(rows, "segments").T
    for k, labels in enumerate(levels, start=2):
        assert set(labels) == set(range(k))
        assert brute.within_ss(points, labels) <= 1.25 * brute.best_inertia(points, k)
    for coarse, fine in pairwise(levels):
        candidate_merges = [
            np.where(fine == a, b, fine) for a, b in combinations(set(fine), 2)
        ]
        best_merge = min(
            candidate_merges, key=lambda labels: brute.within_ss(points, labels)
        )
        assert brute.adjusted_rand_index(coarse, best_merge) == 1


def test_complete_linkage_diameters_are_bounded_by_inter_segment_distances(
    spark, any_dir
):
    points = brute.load_points(any_dir)
    rows = collect_rows(
        clustering.agglomerative_complete(spark, any_dir), "customer_id"
    )
    labels = brute.column(rows, "segment")
    groups = [np.unique(points[labels == segment], axis=0) for segment in range(5)]
    diameters = np.array(
        [brute.pairwise_distances(group, group).max() for group in groups]
    )
    assert brute.column(rows, "diameter") == pytest.approx(diameters[labels], abs=0.2)
    assert (
        diameters.max()
        <= min(
            brute.pairwise_distances(*pair).max() for pair in combinations(groups, 2)
        )
        + 0.4
    )


def test_single_linkage_splits_duplicates_when_k_exceeds_distinct_points(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "shoppers",
        [(n, 1, None, None, 10.0 * (n // 10), 50, None) for n in range(40)],
    )
    rows = sorted(clustering.agglomerative_single(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == [
        (0, 9),
        (1, 1),
        *[(0, 9)] * 8,
        *((n // 10 + 2, 10) for n in range(30)),
    ]


def test_customers_are_clustered_by_cosine_distance(spark, awkward_dir, tmp_path):
    customers = brute.load_customers(awkward_dir)
    points, means, scales = brute.standardize(
        brute.matrix(customers, "age", "annual_income", "spending_score")
    )
    rows = collect_rows(
        clustering.segment_by_cosine(spark, awkward_dir, str(tmp_path)), "customer_id"
    )
    ids, labels, groups = (
        brute.column(rows, name) for name in ("customer_id", "segment", "start_group")
    )
    assert all(group == ids[groups == group].min() for group in groups)
    assert (
        brute.pairwise_distances(points, points, "cosine")[
            groups[:, None] == groups
        ].max()
        <= 0.005
    )
    assert (
        brute.adjusted_rand_index(
            labels, brute.agglomerate(points, 5, "average", "cosine", groups)
        )
        == 1
    )
    center_rows = collect_rows(
        VersionedFolder(spark, tmp_path).read_all("centers"), "segment"
    )
    written_centers = brute.matrix(
        center_rows, "center_age", "center_income", "center_spending"
    )
    assert written_centers == pytest.approx(
        brute.compute_centroids(points, labels) * scales + means
    )


def test_cosine_excludes_zero_vectors_and_rejects_ward_linkage(spark, tmp_path):
    # All customers are collinear and customer 0 is at the mean, so it standardizes to the zero vector.
    write_table(
        tmp_path,
        "shoppers",
        [(n, 1, None, 40 + n, 50.0 + 2 * n, 50 - n, None) for n in range(-6, 7)],
    )
    rows = clustering.segment_by_cosine(spark, str(tmp_path)).collect()
    assert sorted(row.customer_id for row in rows) == [n for n in range(-6, 7) if n]
    assert {row.segment for row in rows} == set(range(5))
    assert len({(row.segment, row.customer_id > 0) for row in rows}) == 5
    assert len({(row.segment, row.start_group) for row in rows}) == len(
        {row.start_group for row in rows}
    )
    with pytest.raises(SettingsError, match="bad_metric"):
        cluster(
            PointSet.of(shapes.points_to_df(spark, shapes.make_blobs(9))),
            Settings("agglomerative", metric="cosine"),
        )
