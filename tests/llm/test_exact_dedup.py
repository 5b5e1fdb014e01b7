"""Tests for exact deduplication, checked against an in-memory reference implementation."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from segmill.llm import exact_dedup, ranges
from segmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from segmill.llm.queries import exact_duplicate_groups
from segmill.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    query_documents,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return sort_rows(
        (
            member[3],
            min(members)[3],
            len(members),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for rank, member in enumerate(sorted(members, key=lambda member: member[:3]))
    )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(
        exact_duplicate_groups(spark, corpus_dir)
    ) == expected_groups(rows)


def test_query_matches_reference_sql(spark, odd_corpus_dir):
    expected = query_documents(odd_corpus_dir, EXACT_DUPLICATE_GROUPS)
    assert_same_rows(
        collect_rows(exact_duplicate_groups(spark, odd_corpus_dir)), expected
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "a\nb"), (4, "Ab"), (5, "a b")]
    actual = collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows)), "doc_id", "keep_id", "group_size"
    )
    assert actual == [(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)]


def test_skewed_group_is_split_across_ranges_and_merged(spark):
    rows = [
        (n, generate_text(0) + " " * (n % 7) if n % 2 else generate_text(n))
        for n in range(1, 1200)
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_tuples(
        find_exact_duplicates(docs_df).drop("text_hash")
    ) == expected_groups(rows)
    range_counts_df = exact_dedup._find_duplicate_runs(docs_df).groupBy("range").count()
    assert range_counts_df.agg(F.max("count")).first()[0] < 400


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(ranges, "hex_hash", lambda *columns: lit("0" * 16))
    rows = [(n, f"the same opening {n % 40}") for n in range(200)]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows)).drop("text_hash")
    ) == expected_groups(rows)


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_schema(
    spark, either_route
):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (row[0],) for row in expected_groups(EDGE_CASE_ROWS) if row[3]
    )
    assert set(collect_sorted_tuples(deduped_df, "doc_id", "text")) <= set(
        EDGE_CASE_ROWS
    )
