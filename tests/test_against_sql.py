"""Test that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from segmill import queries
from tests.awkward_tables import model, write_edge_case_tables
from tests.comparing import assert_same_rows, collect_rows, query_duckdb


def find_queries_with_sql() -> dict:
    query_sql_pairs = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if name.isupper() and callable(
                    query := getattr(query_module, name.lower(), None)
                ):
                    query_sql_pairs[name.lower()] = query, sql
    return query_sql_pairs


QUERY_SQL_PAIRS = find_queries_with_sql()

QUERIES_REQUIRING_MODEL = [
    "centers_in_original_units",
    "mall_persona_mix",
    "model_change_impact",
    "score_new_customers",
    "score_uploaded_files",
    "score_with_model_in_force",
    "stream_daily_segment_sizes",
    "stream_feature_drift",
    "stream_latest_segment",
    "stream_score_requests",
    "validate_saved_models",
]

QUERIES_REQUIRING_ACTIVE_RUN = [
    "export_insights_report",
    "export_segment_summary",
    "export_segmented_customers",
    "segment_customer_search",
    "silhouette_by_centers",
]

QUERIES_WITH_LARGE_DATA_PATH = [
    "davies_bouldin_scores",
    "personas_from_centers",
    "prepare_feature_table",
    "score_with_model_in_force",
    "segment_profiles",
    "silhouette_by_centers",
    "silhouette_exact",
    "stored_run_stability",
]


def compare(spark, tables_dir, query_names) -> dict[str, Future]:
    """Check the named queries against their SQL concurrently; each future's result() re-raises any failure."""

    def assert_matches_sql(query, sql):
        assert_same_rows(
            collect_rows(query(spark, str(tables_dir))), query_duckdb(tables_dir, sql)
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_matches_sql, *QUERY_SQL_PAIRS[name])
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_full_tables(spark, data_dir):
    return compare(spark, data_dir, QUERY_SQL_PAIRS)


@pytest.fixture(
    scope="module", params=[[], [[None, 1.0]]], ids=["no centers", "no complete center"]
)
def without_a_scoring_model(spark, tmp_path_factory, request):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(tables_dir, saved_models=[model(1, 0, request.param)])
    return compare(spark, tables_dir, QUERIES_REQUIRING_MODEL)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(on_full_tables, name):
    on_full_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_REQUIRING_MODEL)
def test_query_matches_sql_without_usable_model(without_a_scoring_model, name):
    without_a_scoring_model[name].result()


def test_queries_match_sql_without_registered_run(spark, tmp_path):
    write_edge_case_tables(tmp_path, past_runs=[])
    for future in compare(spark, tmp_path, QUERIES_REQUIRING_ACTIVE_RUN).values():
        future.result()


def test_queries_match_sql_on_large_data_code_paths(
    spark, awkward_dir, large_data_routes
):
    for future in compare(spark, awkward_dir, QUERIES_WITH_LARGE_DATA_PATH).values():
        future.result()
