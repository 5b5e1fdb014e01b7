"""Tests that floating-point error in sums does not affect results.

Expected values are computed by hand and checked against several input file layouts.
"""

import math

import pytest

from segmill.queries import evaluation, exploration, segments
from tests.awkward_tables import START_TIME, make_edge_case_rows, write_table


@pytest.fixture(params=[1, 4, 7])
def tables(request, tmp_path):
    """Return a function that writes one run's (segment, age, income, spending) rows across ``request.param`` files."""

    def write_tables(customers):
        shoppers = [
            (n, 1, "Female", *values, None) for n, (_, *values) in enumerate(customers)
        ]
        labels = [(n, "run", segment) for n, (segment, *_) in enumerate(customers)]
        for part in range(request.param):
            write_table(
                tmp_path, "shoppers", shoppers[part :: request.param], f"{part}.parquet"
            )
            write_table(
                tmp_path, "run_labels", labels[part :: request.param], f"{part}.parquet"
            )
        write_table(
            tmp_path, "past_runs", [("run", "kmeans", 5, None, None, 1, START_TIME)]
        )
        for name in ("persona_rules", "persona_catalog"):
            write_table(tmp_path, name, make_edge_case_rows()[name])
        return str(tmp_path)

    return write_tables


def test_equal_incomes_are_assigned_to_mid_band(spark, tables):
    sizes = [7, 13, 40, 90, 150]
    input_dir = tables(
        [
            (s, 30, 48.3 if n else None, 10 + 20 * s)
            for s, size in enumerate(sizes)
            for n in range(size)
        ]
    )
    personas = segments.segment_personas(spark, input_dir).orderBy("segment").collect()
    assert [(row.center_income, row.income_band) for row in personas] == [
        (48.3, "mid")
    ] * 5
    # The spending quartiles (Q1, Q3) are 70 and 90 across customers, and 30 and 70 across centers.
    assert [row.spending_band for row in personas] == [
        "low",
        "low",
        "low",
        "mid",
        "mid",
    ]
    center_personas = (
        segments.personas_from_centers(spark, input_dir).orderBy("segment").collect()
    )
    assert [row[2:4] for row in center_personas] == [
        ("mid", "low"),
        *[("mid", "mid")] * 3,
        ("mid", "high"),
    ]
    overview = segments.executive_overview(spark, input_dir).first()
    assert overview[1:] == pytest.approx(
        (300, 5, 0, 48.3, 74.2, 4, 50.0, 4, 48.3, 90.0)
    )


def test_zero_within_segment_variance_gives_infinite_separation(spark, tables):
    input_dir = tables(
        [(n % 40, 20 + n % 40, 48.3, n % 40 + n // 40 % 2) for n in range(4_000)]
    )
    rows = segments.feature_separation(spark, input_dir).orderBy("place").collect()
    # For spending, the sum of squares is 100 * (40^3 - 40) / 12 between segments and 4,000 / 4 within them.
    spending_f_statistic = round((533_000 / 39) / (1_000 / 3_960), 4)
    assert [row[1:4] for row in rows] == [
        ("age", math.inf, 0),
        ("annual_income", math.inf, 0),
        ("spending_score", spending_f_statistic, 0),
    ]


def test_constant_features_have_null_correlations(spark, tables):
    input_dir = tables([(n % 3, 31, 48.3, n % 97) for n in range(312)])
    correlations_df = exploration.feature_correlations(spark, input_dir).filter(
        "correlation IS NOT NULL"
    )
    assert correlations_df.collect() == [("spending_score", "spending_score", 312, 1.0)]
    insights = {
        row.insight: (row.segment, row.figure)
        for row in segments.analytical_insights(spark, input_dir).collect()
    }
    assert "correlation" not in insights
    assert (insights["highest_income"], insights["widest_spread"]) == (
        (0, 48.3),
        (0, 0.0),
    )


def test_silhouette_is_zero_for_members_at_coincident_centers(spark, tables):
    identical_customers = [
        (segment, 30, 48.3, 41) for segment in range(12) for _ in range(segment + 3)
    ]
    input_dir = tables(identical_customers + [(12, 30, 90.0 + n, 70) for n in range(3)])
    silhouettes_df = evaluation.silhouette_by_centers(spark, input_dir).filter(
        "segment < 12"
    )
    assert silhouettes_df.select(
        "own_distance", "next_distance", "fit"
    ).distinct().collect() == [(0, 0, 0)]
