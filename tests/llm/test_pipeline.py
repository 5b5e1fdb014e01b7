"""Test that each stage of the corpus pipeline removes only the documents it targets."""

import corpus_pipeline
from segmill.runtime import create_small_df
from tests.llm.corpora import (
    LABEL_SCHEMA,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 300)) for n in range(60)]
    # Synthetic low-quality and duplicate documents, keyed by the stage that must remove them.
    bad_rows_by_stage = {
        "quality_classifier": [(100, generate_text(100, 300).replace(" ", "!! ~~ "))],
        "quality_rules": [
            (101, generate_text(101, 30)),
            (102, " ".join([generate_text(0, 40)] * 3)),
        ],
        "exact_dedup": [
            (103, generate_text(1, 300).replace(", ", ",", 1)),
            (104, generate_text(2, 300)),
        ],
        "near_dedup": [(105, generate_text(3, 300).replace("ka", "Ka", 1))],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    create_small_df(
        spark, [(n, 1) for n in range(0, 60, 2)], LABEL_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows = [row for row in rows if row not in bad_rows_by_stage[name]]
        assert (
            docs.dtypes == expected_dtypes
            and sorted(collect_sorted_tuples(docs, "doc_id", "text")) == rows
        ), name
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sorted(collect_sorted_tuples(chunks_df.filter("start = 0"), "doc_id")) == [
        row[:1] for row in clean_rows
    ]


def test_full_run_packs_each_retained_document_once(spark, corpus_dir):
    chunks_df = corpus_pipeline.run(spark, corpus_dir)
    packed_lengths = chunks_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(tokens == length for _, tokens, length in packed_lengths)
    assert (
        bool(packed_lengths)
        != spark.read.parquet(f"{corpus_dir}/documents.parquet").isEmpty()
    )
