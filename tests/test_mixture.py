"""Tests for Gaussian mixture convergence, reported likelihoods and fit quality against a k-means baseline."""

import numpy as np
import pytest

from segmill.operators.clustering.mixture import fit_mixture
from segmill.operators.clustering.points import PointSet
from segmill.operators.clustering.settings import Settings
from segmill.queries import clustering
from segmill.sinks.versions import VersionedFolder
from tests import brute_force as brute
from tests import shapes
from tests.comparing import collect_rows


def parameters(row):
    covariances = np.array(
        [
            [[var_x, cov_xy], [cov_xy, var_y]]
            for var_x, cov_xy, var_y in row["covariances"]
        ]
    )
    return row["weights"], np.array(row["means"]), covariances


def assert_valid_mixture(points, row, cov_type, slack):
    log_densities = brute.log_density(points, *parameters(row))
    assert row["log_likelihood"] == pytest.approx(log_densities.sum())
    assert row["bic"] == pytest.approx(
        row["n_parameters"] * np.log(len(points)) - 2 * log_densities.sum()
    )
    assert row["aic"] == pytest.approx(
        2 * row["n_parameters"] - 2 * log_densities.sum()
    )
    em_step = brute.estimate_mixture_params(
        points, brute.compute_responsibilities(points, *parameters(row)), cov_type
    )
    assert brute.log_density(points, *em_step).mean() - log_densities.mean() < 0.002
    k = len(row["weights"])
    hard_assignments = np.eye(k)[
        brute.pairwise_distances(points, brute.fit_best_kmeans(points, k)).argmin(
            axis=1
        )
    ]
    baseline = brute.log_density(
        points, *brute.estimate_mixture_params(points, hard_assignments, cov_type)
    )
    assert log_densities.mean() >= baseline.mean() - slack


def test_membership_probabilities_match_saved_mixture(spark, data_dir, tmp_path):
    points = brute.load_points(data_dir)
    rows = collect_rows(
        clustering.gmm_soft_membership(spark, data_dir, str(tmp_path)), "customer_id"
    )
    (mixture,) = collect_rows(VersionedFolder(spark, tmp_path).read_all("mixture"))
    assert_valid_mixture(points, mixture, "full", slack=0.02)
    probabilities = brute.column(rows, "probabilities")
    assert probabilities == pytest.approx(
        brute.compute_responsibilities(points, *parameters(mixture))
    )
    assert brute.column(rows, "log_density") == pytest.approx(
        brute.log_density(points, *parameters(mixture))
    )
    assert (
        brute.column(rows, "segment").tolist() == probabilities.argmax(axis=1).tolist()
    )


def test_covariance_types_have_expected_structure_and_parameter_count(spark, data_dir):
    points = brute.load_points(data_dir)
    rows = collect_rows(clustering.gmm_covariance_selection(spark, data_dir))
    rows_by_type = {row["covariance_type"]: row for row in rows}
    parameter_counts = {
        cov_type: row["n_parameters"] for cov_type, row in rows_by_type.items()
    }
    assert parameter_counts == {"full": 29, "tied": 17, "diag": 24, "spherical": 19}
    for cov_type, row in rows_by_type.items():
        assert_valid_mixture(points, row, cov_type, slack=0.05)
    assert (
        len({tuple(covariance) for covariance in rows_by_type["tied"]["covariances"]})
        == 1
    )
    assert all(cov_xy == 0 for _, cov_xy, _ in rows_by_type["diag"]["covariances"])
    assert all(
        cov_xy == 0 and var_x == var_y
        for var_x, cov_xy, var_y in rows_by_type["spherical"]["covariances"]
    )


def test_component_sweep_flags_lowest_bic(spark, data_dir):
    points = brute.load_points(data_dir)
    rows = collect_rows(clustering.gmm_component_sweep(spark, data_dir), "k")
    assert [(row["k"], row["n_parameters"]) for row in rows] == [
        (k, 6 * k - 1) for k in range(2, 11)
    ]
    for row in rows:
        assert_valid_mixture(points, row, "full", slack=0.15)
    assert [row for row in rows if row["is_best"]] == [
        min(rows, key=lambda row: row["bic"])
    ]


def test_more_restarts_do_not_reduce_log_likelihood_in_higher_dimensions(spark):
    values = shapes.make_blobs(300, dims=5)
    points = PointSet.of(shapes.points_to_df(spark, values))
    single_init, multi_init = (
        fit_mixture(points, Settings("gmm", n_clusters=6, n_init=n)) for n in (1, 3)
    )
    assert multi_init.log_likelihood >= single_init.log_likelihood
    expected = brute.log_density(
        values, multi_init.weights, multi_init.means, multi_init.covariances
    ).sum()
    assert multi_init.log_likelihood == pytest.approx(expected)
