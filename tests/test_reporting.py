"""Tests for insights, approximate quantiles, sampling, and file exports."""

import csv
import io
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from segmill.errors import SettingsError
from segmill.functions import grades, text
from segmill.operators.exploration import sample_segments
from segmill.operators.profiles import full_profiles
from segmill.queries import exploration, exports, segments
from segmill.queries.inputs_sql import MEMBERS_CTE
from segmill.queries.segments_sql import EXECUTIVE_OVERVIEW, FINDING_FIGURES
from segmill.sinks.versions import VersionedFolder
from tests import brute_force as brute
from tests.awkward_tables import HEADER, write_edge_case_tables
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    read_single_file,
)


def evaluate_columns(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def assert_approx_quantile(values, estimate, quantile):
    assert np.mean(values < estimate) <= quantile + 0.005
    assert np.mean(values <= estimate) >= quantile - 0.005


def test_insights_identify_top_segments(spark, data_dir):
    insights_df = segments.analytical_insights(spark, data_dir)
    assert_same_rows(
        collect_rows(insights_df.drop("reading", "detail")),
        query_duckdb(data_dir, FINDING_FIGURES),
    )
    for row in insights_df.collect():
        assert (row.reading is not None) == (row.insight == "correlation")
        assert (
            row.reading or ("Noise" if row.segment < 0 else f"Segment {row.segment}")
        ) in row.detail


def test_insight_cards_and_run_headlines(spark, awkward_dir):
    cards = segments.insight_cards(spark, awkward_dir).filter(
        "run_key = 'equal points'"
    )
    cards = cards.orderBy("position").collect()
    assert len(cards) == 4
    assert cards[0][1:] == (
        1,
        "Largest segment",
        "Segment 1 has the most customers: 80.",
        "1",
    )
    (overview,) = query_duckdb(
        awkward_dir, f"FROM ({EXECUTIVE_OVERVIEW}) WHERE run_key = 'bands'"
    )
    assert dict(segments.run_headlines(spark, awkward_dir).collect())["bands"] == (
        "Largest segment: Segment {largest_segment}, with {largest_percentage}% of {customers} customers. "
        'Most valuable: The "Best", Ever, '
        "at an income of ${value_income:.1f}k and a spending score of {value_spending:.0f}."
    ).format(**overview)


def test_approx_quartiles_are_within_rank_tolerance(spark, medium_dir):
    customers = brute.load_customers(medium_dir)
    for feature, count, *estimates in segments.persona_breakpoints_approx(
        spark, medium_dir
    ).collect():
        values = np.array(
            [row[feature] for row in customers if row[feature] is not None]
        )
        assert count == len(values)
        for estimate, quantile in zip(estimates, (0.25, 0.5, 0.75), strict=True):
            assert_approx_quantile(values, estimate, quantile)


def test_approx_medians_cover_every_segment_and_feature(spark, data_dir):
    groups = defaultdict(list)
    for member in query_duckdb(data_dir, f"WITH {MEMBERS_CTE} SELECT * FROM members"):
        for feature in ("age", "annual_income", "spending_score"):
            groups[member["run_key"], member["segment"], feature].append(
                member[feature]
            )
    for row in segments.segment_medians_approx(spark, data_dir).collect():
        values = np.array([value for value in groups.pop(row[:3]) if value is not None])
        assert row[3:6] == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        if len(values):
            assert_approx_quantile(values, row.median_estimate, 0.5)
    assert not groups


def test_sampling_keeps_all_rows_of_small_segments(spark, data_dir):
    members = {
        row["customer_id"]: row
        for row in query_duckdb(data_dir, f"WITH {MEMBERS_CTE} FROM active_members")
    }
    labels = [member["segment"] for member in members.values()]
    rows = collect_rows(
        exploration.scatter_sample(spark, data_dir, size=9), "segment", "pick"
    )
    assert [(row["segment"], row["pick"], row["members"]) for row in rows] == [
        (segment, index + 1, labels.count(segment))
        for segment in sorted(set(labels))
        for index in range(min(9, labels.count(segment)))
    ]
    for row in rows:
        member = members.pop(row["customer_id"])
        assert all(row[name] == member[name] for name in row.keys() & member.keys())


def test_sampling_is_deterministic_and_not_biased_toward_low_ids(spark):
    members = spark.range(100_000).selectExpr("id AS customer_id", "0 AS segment")
    first, second = (
        collect_rows(sample_segments(df, 200), "pick")
        for df in (members, members.repartition(3))
    )
    assert first == second
    assert brute.column(first, "customer_id").mean() == pytest.approx(50_000, abs=6_000)


def test_customer_export_is_readable_by_standard_csv_parser(
    spark, awkward_dir, tmp_path
):
    rows = exports.export_segmented_customers(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    notes = {}
    for file in Path(tmp_path, "customers").glob("part-*"):
        header, *lines = csv.reader(io.StringIO(file.read_bytes().decode(), newline=""))
        assert ",".join(header) == f"{HEADER},mall_id,notes,Segment"
        notes |= {int(line[0]): line[6] or None for line in lines}
    assert notes == {row.customer_id: row.notes for row in rows}


def test_summary_export_overwrites_previous_export(
    spark, awkward_dir, small_dir, tmp_path
):
    exports.export_segment_summary(spark, awkward_dir, str(tmp_path))
    rows = exports.export_segment_summary(spark, small_dir, str(tmp_path)).collect()
    header, *lines = read_single_file(tmp_path / "summary").splitlines()
    assert (
        header
        == "Segment,Persona,Customers,Percentage,Profile,Key Characteristics,Strategy"
    )
    assert [int(line.partition(",")[0]) for line in lines] == sorted(
        row.segment for row in rows
    )
    assert spark.read.csv(
        str(tmp_path), header=True, recursiveFileLookup=True
    ).count() == len(rows)


def test_export_refuses_to_overwrite_unrelated_directory(spark, awkward_dir, tmp_path):
    (tmp_path / "summary").mkdir()
    with pytest.raises(SettingsError, match="not an earlier export"):
        exports.export_segment_summary(spark, awkward_dir, str(tmp_path))


def test_insights_export_writes_blocks_in_order(spark, data_dir, tmp_path):
    report = exports.export_insights_report(spark, data_dir, str(tmp_path))
    blocks = [block for _, block in sorted(report.collect())]
    assert (
        read_single_file(f"{VersionedFolder(spark, tmp_path).latest()}/insights")
        == "\n\n".join(blocks) + "\n"
    )


def test_insights_export_writes_nothing_without_segments(spark, tmp_path):
    write_edge_case_tables(tmp_path, run_labels=[(1, "Ragged", -1)])
    assert exports.export_insights_report(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    assert not (tmp_path / "out").exists()


def test_playbook_and_differences_exports_write_one_file_per_run(
    spark, awkward_dir, tmp_path
):
    folder = VersionedFolder(spark, tmp_path)
    exports.export_persona_playbook(spark, awkward_dir, str(tmp_path))
    blocks = read_single_file(f"{folder.latest()}/playbook/run_key=bands").split("\n\n")
    assert [
        f"(Cluster {segment}," in block for segment, block in enumerate(blocks)
    ] == [True] * 4
    assert all("\n  Profile: " in block and "demographic" in block for block in blocks)
    segments.segment_vs_overall(spark, awkward_dir, str(tmp_path))
    assert read_single_file(f"{folder.latest()}/differences/run_key=one segment") == (
        "Cluster 0 vs overall: Age: +0.00σ, Annual Income (k$): +0.00σ, Spending Score (1-100): +0.00σ\n"
    )


def test_number_formatting_rounds_half_even_and_avoids_scientific_notation(spark):
    null_double = lit(None).cast("double")
    formatted = evaluate_columns(
        spark, *map(text.fixed, [lit(2.25), lit(1234.75), null_double])
    )
    assert formatted == ["2.2", "1234.8", "nan"]
    assert evaluate_columns(
        spark, *map(text.income_text, [lit(1234.5), null_double])
    ) == ["$1,234.5k", "n/a"]
    assert evaluate_columns(
        spark, *map(text.metric_text, [lit(0.55466), lit(np.nan)])
    ) == ["0.555", "—"]
    decimals = [
        text.format_decimal(lit(value)) for value in (61.0, 48.5, 1.5e8, -1.25e-5)
    ]
    assert evaluate_columns(spark, *decimals) == [
        "61.0",
        "48.5",
        "150000000.0",
        "-0.0000125",
    ]


def test_grades_change_at_thresholds(spark):
    def evaluate_grades(grade_fn, *values):
        return evaluate_columns(
            spark, *(grade_fn(lit(value).cast("double")) for value in values)
        )

    bands = evaluate_grades(
        lambda value: grades.assign_band(value, 40, 70), 39, 40, 70, 71, None, np.nan
    )
    assert bands == ["low", "mid", "mid", "high", "mid", "mid"]
    sentences = evaluate_grades(grades.stability_sentence, 0.9, 0.75, 0.749)
    assert sentences[0].startswith(
        "With a mean ARI of 0.900, the segmentation is highly stable"
    )
    assert "mostly stable" in sentences[1] and "potentially unstable" in sentences[2]
    qualities = evaluate_grades(grades.silhouette_quality, 0.7, 0.5, 0.25, 0.24, None)
    assert qualities == ["strong", "reasonable", "weak", "poor", None]
    assert evaluate_grades(grades.stability_verdict, 0.9, 0.75, 0.74) == [
        "highly_stable",
        "mostly_stable",
        "unstable",
    ]
    correlation_labels = evaluate_grades(grades.correlation_reading, -0.51, 0.5, 0.3, 0)
    assert correlation_labels == [
        "strong negative",
        "moderate positive",
        "weak positive",
        "weak negative",
    ]


def test_profiles_skip_missing_columns(spark):
    members = spark.range(1, 5).selectExpr(
        "'run' AS run_key", "int(id > 3) AS segment", "10 * id AS age"
    )
    assert sorted(full_profiles(members).collect()) == [
        ("run", 0, 3, 75.0, 20.0, 20.0, 10.0, 30.0, 10.0),
        ("run", 1, 1, 25.0, 40.0, 40.0, 40.0, 40.0, None),
    ]
