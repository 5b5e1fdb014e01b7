"""Data directory fixtures for the corpus queries: sample data, edge cases and empty tables."""

import pytest

from segmill.runtime import create_small_df
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)


def _write_corpus(spark, output_dir, rows, labels) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    with_conflicting_columns(
        create_small_df(spark, labels, LABEL_SCHEMA)
    ).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    labels = [
        (9, 1),
        (9, 1),
        (10, 1),
        (11, 1),
        (11, 0),
        (2**62, 1),
        (None, 1),
        (4, None),
        (777, 1),
    ]
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS, labels
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(
    scope="session", params=["medium_dir", "odd_corpus_dir", "empty_corpus_dir"]
)
def corpus_dir(request):
    return request.getfixturevalue(request.param)
