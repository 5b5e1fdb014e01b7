"""Tests for importance resampling: held-out accuracy, exact sample sizes and the sampling distribution."""

import math

import pytest

from segmill.llm.importance import ResamplingSettings, filter_by_importance, resample
from segmill.llm.queries import importance_sample
from segmill.runtime import create_small_df
from segmill.sources.tables import read_table_with_inferred_schema
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def test_query_assigns_finite_weights_and_keeps_top_sampling_keys(spark, corpus_dir):
    rows = importance_sample(spark, corpus_dir).collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        read_table_rows(corpus_dir, "documents", "doc_id")
    )
    assert all(math.isfinite(row.log_weight) for row in rows)
    kept_flags = [row.kept for row in sorted(rows, key=lambda row: row.sampling_key)]
    assert kept_flags == sorted(kept_flags)


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table_with_inferred_schema(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    kept_by_id = dict(
        collect_sorted_tuples(
            resample(docs_df, labels_df.filter("doc_id % 2 = 0")), "doc_id", "kept"
        )
    )
    held_out = [
        row
        for row in read_table_rows(medium_dir, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    positives, negatives = (
        [kept_by_id[doc_id] for doc_id, quality in held_out if quality == label]
        for label in (1, 0)
    )
    assert sum(positives) >= 0.98 * len(positives) and sum(negatives) <= 0.1 * len(
        negatives
    )


@pytest.mark.parametrize("labelled", [0, 100])
def test_keeps_all_documents_in_clean_corpus(spark, labelled):
    docs_df = documents(spark, [(n, generate_text(n, 40 + 3 * n)) for n in range(300)])
    labels_df = create_small_df(
        spark, [(3 * n, 1) for n in range(labelled)], LABEL_SCHEMA
    )
    assert all(
        row.kept
        for row in resample(
            docs_df, labels_df, ResamplingSettings(target_documents=60)
        ).collect()
    )


@pytest.mark.parametrize("original", [27, 28], ids=["labelled", "unlabelled"])
def test_unlabelled_duplicates_do_not_penalize_clean_text(
    spark, either_route, original
):
    rows = [(n, generate_text(n, 200)) for n in range(300)]
    duplicates = [
        (doc_id, rows[original][1])
        for doc_id in [*range(1000, 1140), *[None, 2000] * 5]
    ]
    labels_df = create_small_df(spark, [(3 * n, 1) for n in range(100)], LABEL_SCHEMA)
    baseline, with_duplicates = (
        resample(documents(spark, corpus), labels_df).collect()
        for corpus in (rows, rows + duplicates)
    )
    assert len(with_duplicates) == 450 and all(row.kept for row in with_duplicates)
    assert set(baseline) <= set(with_duplicates)


@pytest.mark.parametrize("keep", [0, 70, 500])
def test_samples_exactly_k_rows_regardless_of_partitioning(
    spark, large_data_routes, keep
):
    rows = [(n, generate_text(n % 50)) for n in range(200)]
    labels_df = create_small_df(spark, [(1, 1), (2, 1)], LABEL_SCHEMA)
    first_df, second_df = (
        resample(documents(spark, rows, n), labels_df, ResamplingSettings(keep))
        for n in (1, 4)
    )
    assert first_df.filter("kept").count() == min(keep, len(rows))
    assert collect_sorted_tuples(first_df, "doc_id", "kept") == collect_sorted_tuples(
        second_df, "doc_id", "kept"
    )


def test_small_sample_is_proportional_to_weights(spark):
    # "red" makes up 50% of the raw corpus but 80% of the target distribution.
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'red', 'blue') AS text"
    )
    labels_df = docs_df.filter("text = 'red' OR doc_id % 8 = 1").selectExpr(
        "doc_id", "1 AS quality"
    )
    rows = (
        resample(docs_df, labels_df, ResamplingSettings(keep=2000))
        .orderBy("doc_id")
        .collect()
    )
    # A single-word text has two n-grams, each four times as likely for "red" as for "blue".
    assert rows[0].log_weight - rows[1].log_weight == pytest.approx(
        2 * math.log(4), abs=0.01
    )
    assert sum(row.kept for row in rows[::2]) / 2000 == pytest.approx(16 / 17, abs=0.02)


def test_filter_returns_sampled_rows_and_preserves_schema(spark):
    # The extra document is synthetic spam.
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (50, "buy $$$ now ### " * 200)])
    )
    labels_df = create_small_df(spark, [(2**62, 1)], LABEL_SCHEMA)
    filtered_df = filter_by_importance(docs_df, labels_df)
    assert filtered_df.dtypes == docs_df.dtypes and (50,) not in collect_sorted_tuples(
        filtered_df, "doc_id"
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        resample(docs_df, labels_df).filter("kept"), "doc_id"
    )
