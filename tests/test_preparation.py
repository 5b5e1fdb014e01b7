"""Tests for input validation, cleaning reports, and saving and reusing a fitted Preparation."""

import pytest
from pyspark.sql.functions import col, expr, lit

from segmill import errors, limits
from segmill.operators.features import Preparation, impute
from segmill.operators.quality import summarize_columns_approx
from segmill.plans.preparation import (
    build_feature_table,
    clean_customers,
    encode_customers,
)
from segmill.queries import quality
from segmill.queries.inputs import Inputs
from segmill.runtime import create_small_df
from segmill.sinks.artifacts import load_preparation
from segmill.sinks.versions import VersionedFolder
from tests.comparing import collect_rows, query_duckdb

CUSTOMER_SCHEMA = (
    "customer_id long, genre string, age int, annual_income double, spending_score int"
)
ROWS = [
    (1, "b", 30, 0.0, 7),
    (2, "a", 30, 2.0, None),
    (3, None, 30, 4.0, 7),
    (3, None, 30, 4.0, 7),
]


@pytest.fixture
def customers(spark):
    return create_small_df(spark, ROWS, CUSTOMER_SCHEMA)


def test_scaling_uses_population_stddev_and_handles_constant_columns(
    customers, tmp_path
):
    rows = collect_rows(build_feature_table(customers, str(tmp_path)), "customer_id")
    assert [row["z_income"] for row in rows] == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )
    assert [(row["spending_filled"], row["z_spending"]) for row in rows] == [(7, 0)] * 3


@pytest.mark.parametrize("job", [build_feature_table, clean_customers])
def test_removed_duplicates_are_reported(spark, customers, tmp_path, job):
    assert job(customers, str(tmp_path)).count() == 3
    assert VersionedFolder(spark, tmp_path).read_all("report").collect() == [(1,)]


@pytest.mark.parametrize(
    ("spoil", "error"),
    [
        (lambda df: df.limit(0), errors.EmptyTableError),
        (lambda df: df.drop("age"), errors.MissingColumnsError),
        (lambda df: df.withColumn("age", lit("thirty")), errors.ColumnTypeError),
        (lambda df: df.withColumn("genre", lit(1)), errors.ColumnTypeError),
        (
            lambda df: df.withColumn("annual_income", expr("double(NULL)")),
            errors.DataError,
        ),
        (
            lambda df: df.withColumn("annual_income", expr("double('nan')")),
            errors.DataError,
        ),
    ],
)
def test_rejects_invalid_tables_before_writing_output(
    spark, customers, tmp_path, spoil, error
):
    with pytest.raises(error):
        build_feature_table(spoil(customers), str(tmp_path))
    assert not VersionedFolder(spark, tmp_path).versions()


def test_saved_preparation_encodes_new_records(spark, customers, tmp_path):
    with pytest.raises(errors.NotFittedError):
        load_preparation(spark, str(tmp_path))
    encode_customers(customers, str(tmp_path))
    preparation = load_preparation(spark, str(tmp_path))
    assert preparation.feature_names == [
        "age",
        "annual_income",
        "spending_score",
        "genre_a",
        "genre_b",
    ]
    new_df = create_small_df(
        spark, [(8, "unseen", 31, None, 9), (9, None, None, 2.0, None)], CUSTOMER_SCHEMA
    )
    encoded = [row.features for row in preparation.transform(new_df).collect()]
    assert encoded == [[1, 0, 2, 0, 0], [0, 0, 0, 1, 0]]
    with pytest.raises(errors.MissingColumnsError):
        preparation.transform(new_df.drop("genre"))
    with pytest.raises(errors.SettingsError):
        preparation.original_units(col("features"))


def test_original_units_inverts_scaling(customers):
    preparation = Preparation.fit(customers, ["annual_income"])
    restored_df = preparation.transform(customers).select(
        preparation.original_units(col("features"))
    )
    assert [row.center_income for row in restored_df.collect()] == pytest.approx(
        [0, 2, 4, 4]
    )


def test_exceeding_category_limit_raises_instead_of_truncating(customers, monkeypatch):
    monkeypatch.setattr(limits, "CATEGORIES", 1)
    with pytest.raises(errors.DataError, match="categories of genre"):
        Preparation.fit(customers, ["age"], ["genre"])


def test_all_null_column_stays_null_after_imputation(spark):
    df = create_small_df(spark, [(1, None, None, 1.0, 1)], CUSTOMER_SCHEMA)
    assert impute(df, ["age"], ["genre"]).collect() == [
        (1, None, None, 1.0, 1, ["genre", "age"])
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = quality.column_summary_approx(spark, data_dir).collect()
    assert [row.column_name for row in rows] == Inputs(spark, data_dir).table(
        "score_requests"
    ).columns
    for name, non_null, missing, estimate in rows:
        sql = f"SELECT count({name}) AS a, count(*) AS b, count(DISTINCT {name}) AS c FROM score_requests"
        expected_non_null, total, expected_distinct = query_duckdb(data_dir, sql)[
            0
        ].values()
        assert (non_null, missing) == (expected_non_null, total - expected_non_null)
        assert estimate == pytest.approx(expected_distinct, rel=0.03, abs=1)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, medium_dir):
    requests_df = Inputs(spark, medium_dir).table("score_requests")
    duplicated_df = requests_df.union(requests_df).repartition(5)
    expected, actual = (
        summarize_columns_approx(df).select("distinct_estimate").collect()
        for df in (requests_df, duplicated_df)
    )
    assert expected == actual
