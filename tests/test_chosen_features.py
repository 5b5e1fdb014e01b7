"""Test that any numeric column can be used in clustering, profiles, segment deltas and separation scores."""

from datetime import timedelta

import numpy as np
import pytest

from segmill.errors import MissingColumnsError
from segmill.operators import contrasts, profiles
from segmill.queries import segments, workflows
from segmill.sinks.versions import VersionedFolder
from tests import brute_force as brute
from tests.awkward_tables import START_TIME, write_table
from tests.comparing import collect_rows, query_duckdb

FEATURES = ["age", "annual_income", "spending_score", "visits"]

CUSTOMERS_WITH_VISITS_SQL = """
SELECT *, (SELECT count(DISTINCT received_at::DATE) FROM score_requests WHERE customer_id = c.customer_id) visits
FROM (SELECT DISTINCT * EXCLUDE (notes) FROM shoppers) c ORDER BY customer_id"""


def f_ratio(values, labels):
    values, labels = values[~np.isnan(values), None], labels[~np.isnan(values)]
    return (
        brute.calinski_harabasz(values, labels)
        if brute.within_ss(values, labels)
        else np.inf
    )


def test_visits_profile_matches_hand_computed_values(spark, tmp_path):
    write_table(
        tmp_path,
        "shoppers",
        [(n, 1, None, 30 if n < 3 else None, None, n, None) for n in range(5)] * 2,
    )
    write_table(
        tmp_path, "run_labels", [(n, "run", 0 if n < 3 else -1) for n in range(6)] * 2
    )
    # Customer n visits on n distinct days, with two requests per day.
    request_times = [
        (n, START_TIME + timedelta(days=day, hours=hour))
        for n in range(5)
        for day in range(n)
        for hour in (0, 1)
    ]
    write_table(
        tmp_path,
        "score_requests",
        [
            (i, n, 1, None, received_at, *[None] * 4)
            for i, (n, received_at) in enumerate(request_times)
        ],
    )
    rows = segments.profile_chosen_features(
        spark, str(tmp_path), [*FEATURES, "shoe_size"]
    ).collect()
    stats = {(row.segment, row.feature): row[3:] for row in rows}
    assert len(rows) == 8
    assert stats[0, "visits"] == (3, 1.0, 1.0, 0.0, 2.0, 1.0, -0.707, 9.0, 0.0577, 2)
    assert stats[-1, "visits"] == (2, 3.5, 3.5, 3.0, 4.0, 0.71, 1.061, 9.0, 0.0577, 2)
    assert stats[-1, "spending_score"] == (*stats[-1, "visits"][:-1], 1)
    assert stats[0, "age"] == (3, 30.0, 30.0, 30.0, 30.0, 0.0, 0.0, None, None, None)
    assert stats[-1, "age"] == stats[0, "annual_income"] == (0, *[None] * 9)
    with pytest.raises(MissingColumnsError):
        segments.profile_chosen_features(spark, str(tmp_path), ["shoe_size"])


def test_long_format_matches_wide_format_queries(spark, data_dir):
    long_rows_by_key = {
        row[:3]: row
        for row in segments.profile_chosen_features(spark, data_dir).collect()
    }
    deltas_df = segments.segment_vs_overall(spark, data_dir)
    wide_df = segments.segment_profiles(spark, data_dir).join(
        deltas_df, ["run_key", "segment"]
    )
    f_ratios = {
        row[:2]: row.f_ratio
        for row in segments.feature_separation(spark, data_dir).collect()
    }
    wide_rows = wide_df.collect()
    assert len(long_rows_by_key) == 4 * len(wide_rows)
    for row in wide_rows:
        long_row = long_rows_by_key[row.run_key, row.segment, "annual_income"]
        income_stats = [
            row[f"income_{name}"]
            for name in ("mean", "median", "min", "max", "std", "delta")
        ]
        assert list(long_row[4:11]) == pytest.approx(
            [*income_stats, f_ratios.get((row.run_key, "annual_income"))]
        )


def test_extra_numeric_column_is_profiled_automatically(spark):
    columns = (
        "id AS customer_id",
        "'run' AS run_key",
        "int(id / 3) AS segment",
        "id AS `car trips`",
    )
    members_df = spark.range(6).selectExpr(*columns)
    moments_df = profiles.feature_moments(profiles.aggregate_segments(members_df))
    assert contrasts.separation(moments_df).collect() == [
        ("run", "car trips", 13.5, 0.0213, 1)
    ]
    assert sorted(
        row.delta for row in contrasts.compute_segment_deltas(moments_df).collect()
    ) == [-0.878, 0.878]
    assert sorted(
        row["car trips_median"] for row in profiles.full_profiles(members_df).collect()
    ) == [1, 4]


def test_segments_on_four_features(spark, data_dir, tmp_path):
    values = brute.matrix(query_duckdb(data_dir, CUSTOMERS_WITH_VISITS_SQL), *FEATURES)
    points, means, scales = brute.standardize(values)
    rows = collect_rows(
        workflows.segment_on_chosen_features(spark, data_dir, str(tmp_path)), "segment"
    )
    centers = (brute.column(rows, "center") - means) / scales
    labels = brute.pairwise_distances(points, centers).argmin(axis=1)
    assert brute.column(rows, "customers").tolist() == np.bincount(labels).tolist()
    assert (
        np.linalg.norm(brute.compute_centroids(points, labels) - centers, axis=1).max()
        <= 0.02
    )
    assert brute.column(rows, "inertia").sum() == pytest.approx(
        brute.inertia(points, centers)
    )
    assert brute.inertia(points, centers) <= 1.05 * brute.best_inertia(points, 5)
    assert rows[0]["f_ratios"] == pytest.approx(
        [f_ratio(column, labels) for column in values.T], abs=1e-4
    )
    folder = VersionedFolder(spark, tmp_path)
    assert "visits_median" in folder.read_all("segment_profiles").columns
    assert folder.read_all("differences").count() == 20
    assert folder.read_all("metrics").first().silhouette_error == 0.005
    assert "stable" in folder.read_all("stability").first().reading


def test_segments_are_named_when_income_is_not_a_clustering_feature(
    spark, awkward_dir, tmp_path
):
    workflows.segment_on_chosen_features(
        spark, awkward_dir, str(tmp_path), ["age", "spending_score"]
    )
    folder = VersionedFolder(spark, tmp_path)
    customers = collect_rows(folder.read_all("customers"))
    incomes = brute.matrix(customers, "annual_income")
    means = brute.compute_centroids(
        np.nan_to_num(incomes, nan=np.nanmedian(incomes)),
        brute.column(customers, "segment"),
    )
    assert brute.matrix(
        collect_rows(folder.read_all("segments"), "segment"), "center_income"
    ) == pytest.approx(means)
    with pytest.raises(MissingColumnsError):
        workflows.segment_on_chosen_features(
            spark, awkward_dir, features=["age", "shoe_size"]
        )
