"""Tests for clustering settings: validation rules, labels, and keys."""

from itertools import product

import pytest

from segmill.errors import SettingsError
from segmill.operators.clustering.settings import Settings
from segmill.operators.configs import check_configs
from segmill.queries.quality import config_labels
from segmill.runtime import create_small_df
from segmill.schema import TABLE_SCHEMAS


@pytest.mark.parametrize(
    ("settings", "problem"),
    [
        (Settings("spectral"), "unknown_algorithm"),
        (Settings(n_clusters=1), "too_few_clusters"),
        (Settings("gmm", n_clusters=100, covariance_type="odd"), "too_many_clusters"),
        (Settings("agglomerative", linkage="Ward"), "bad_linkage"),
        (Settings("agglomerative", metric="manhattan"), "bad_metric"),
        (Settings("dbscan", eps=0, min_samples=0), "bad_eps"),
        (Settings("dbscan", min_samples=0), "bad_min_samples"),
        (Settings("gmm", covariance_type="diagonal"), "bad_covariance"),
        (Settings(n_init=0), "bad_n_init"),
        (Settings("agglomerative", resolution=0), "bad_resolution"),
    ],
)
def test_validation_reports_first_failed_rule(settings, problem):
    with pytest.raises(SettingsError, match=problem):
        settings.check(n_points=100)


def test_keys_normalize_spelling_and_ignore_unused_settings():
    assert (
        Settings("K-Means", eps=-1).key
        == Settings().key
        != Settings(random_state=1).key
    )
    assert (
        Settings("db scan", eps=5, n_clusters=0).key == Settings("DBSCAN", eps=5.0).key
    )


def test_valid_configs_get_readable_labels(spark, awkward_dir):
    assert [
        row.label for row in sorted(config_labels(spark, awkward_dir).collect())
    ] == [
        "K-Means (k=5)",
        "K-Means (k=5)",
        "DBSCAN (eps=0.3, min_samples=6, metric=manhattan)",
        "DBSCAN (eps=0.01, min_samples=1000000000)",
        "Agglomerative (k=3, linkage=single, metric=manhattan)",
        "Gaussian Mixture (k=2, covariance_type=tied)",
    ]


def test_config_table_validation_matches_settings_validation(spark):
    param_grid = product(
        ["K-Means", "agglomerative", "DB_scan", "gmm", "other", None],
        [None, 1, 50],
        [None, "single", "odd"],
        [None, "manhattan", "odd"],
        [None, 0.0, 1e-20, 5.0, float("nan")],
        [None, 0],
        [None, "diag", "odd"],
    )
    configs = create_small_df(
        spark,
        [(n, *row) for n, row in enumerate(param_grid)],
        TABLE_SCHEMAS["candidate_configs"],
    )
    for config_row, validated in zip(
        configs.collect(), check_configs(configs, 50).collect(), strict=True
    ):
        settings = Settings.from_row(config_row)
        assert validated.problem == settings.problem(50)
        assert validated.problem or (validated.label, validated.settings_key) == (
            settings.label,
            settings.key,
        )
