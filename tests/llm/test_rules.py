"""Test quality signals against a brute-force reference and check the risk guarantee of calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from segmill.llm.queries import quality_verdicts
from segmill.llm.rules import (
    QualityRule,
    max_allowed_rejections,
    apply_rules,
    calibrate,
    filter_by_rules,
)
from segmill.runtime import create_small_df
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)


def expected_signals(text) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        base_failed,
    )


def test_quality_signals_match_brute_force(spark, corpus_dir):
    rows = quality_verdicts(spark, corpus_dir).collect()
    source_rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        (doc_id, *expected_signals(text)) for doc_id, text in source_rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in rows
    )


@pytest.mark.parametrize("size", [1, 58, 59, 200, 3000])
def test_max_allowed_rejections_matches_exact_binomial_bound(size):
    risk, cdf, expected = Fraction(1, 20), 0, -1
    for count in range(size + 1):
        cdf += math.comb(size, count) * risk**count * (1 - risk) ** (size - count)
        if cdf > Fraction(1, 20):
            break
        expected = count
    assert max_allowed_rejections(size, 0.05, 0.05) == expected


def test_max_allowed_rejections_matches_normal_approximation_for_large_holdout():
    size = 10**9
    assert max_allowed_rejections(size, 0.01, 0.05) == pytest.approx(
        1e7 - 1.645 * math.sqrt(size * 0.0099), abs=5
    )


def test_risk_bound_holds_simultaneously_across_strata(spark):
    # The signal is uniform, so the true rejection rate of good documents at cutoff c is 1 - c.
    signals_df = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "string(id % 100) AS stratum",
        "false AS base_failed",
        "rand(1) AS signal",
    )
    rule = QualityRule(
        "uniform", "signal", tuple(n / 200 for n in range(170, 200)), risk=0.05
    )
    cutoffs = calibrate(
        signals_df,
        signals_df.selectExpr("doc_id", "1 AS quality"),
        [rule],
        confidence=0.9,
    )
    selected_cutoffs = [row.cutoffs[0] for row in cutoffs.table.df.collect()]
    assert (
        len(selected_cutoffs) == 100
        and 0.95 <= min(selected_cutoffs)
        and max(selected_cutoffs) <= 0.985
    )


def test_cutoffs_are_calibrated_per_stratum_and_require_enough_labels(
    spark, either_route
):
    def generate_text_with_symbols(seed, symbol_rate):
        rng = random.Random(seed)
        return " ".join(
            word + "#" * (rng.random() < symbol_rate)
            for word in split_words(generate_text(seed, 150))
        )

    # Good code has many symbols, good prose has none, and one language has too few labels.
    good_cases = [("code", 0.3)] * 250 + [(None, 0)] * 250 + [("rare", 0)] * 10
    unlabeled_cases = [
        (language, symbol_rate)
        for language in ("code", None, "rare")
        for symbol_rate in (0.3, 0.9)
    ]
    rows = [
        (n, generate_text_with_symbols(n, symbol_rate), language)
        for n, (language, symbol_rate) in enumerate(good_cases + unlabeled_cases)
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, lang string")
    labels = create_small_df(
        spark, [(n, 1) for n in range(len(good_cases))], LABEL_SCHEMA
    )
    kept_flags = [
        row.kept for row in apply_rules(docs, labels).orderBy("doc_id").collect()
    ]
    assert all(kept_flags[: len(good_cases)]) and kept_flags[len(good_cases) :] == [
        True,
        False,
        False,
        False,
        True,
        True,
    ]


def test_filter_by_rules_preserves_schema_and_avoids_shuffle(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "lang", lit(None).cast("string")
    )
    filtered_df = filter_by_rules(docs, create_small_df(spark, [], LABEL_SCHEMA))
    assert filtered_df.dtypes == docs.dtypes
    assert (
        "hashpartitioning" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if not expected_signals(row[1])[-1]
    )
