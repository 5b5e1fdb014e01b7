"""Quality rules with cutoffs calibrated on labelled documents (Learn then Test; Angelopoulos et al.)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    struct,
    when,
)

from segmill.errors import SettingsError
from segmill.llm.batches import (
    WHITESPACE,
    TokenizedTexts,
    apply_text_kernel,
    split_words,
    make_struct_array,
    sum_by_offsets,
)
from segmill.llm.documents import doc_id, get_good_doc_ids, record
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, checkpoint, materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Fixed base rules that apply regardless of the labels.
BASE_FAILED_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SYMBOLS = b"#*$%&|<>"

# Bytes excluded when counting word characters: whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document if ``signal``, a SQL expression over the count columns, exceeds a cutoff.

    The cutoff is the lowest of the ``candidates`` whose false rejection rate is statistically bounded by ``risk``.
    """

    name: str
    signal: str
    candidates: tuple[float, ...]
    risk: float

    def __post_init__(self):
        if not self.candidates or not 0 < self.risk < 1:
            raise SettingsError(
                f"The rule {self.name} needs candidates and a risk between 0 and 1."
            )


# The risks sum to 5%. The strictest candidates for symbols, duplicate lines and short words come from Gopher
# (Rae et al., 2021).
RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", (2, 1, 0.5, 0.3, 0.2, 0.1), 0.03
    ),
    QualityRule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_lines)",
        (0.9, 0.7, 0.5, 0.4, 0.3),
        0.005,
    ),
    QualityRule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        (0.45, 0.4, 0.35, 0.3),
        0.005,
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", (40, 20, 15, 12, 10, 8), 0.005
    ),
    QualityRule(
        "short_words",
        "try_divide(n_words, word_chars)",
        (1 / 1.5, 1 / 2, 1 / 2.5, 1 / 3),
        0.005,
    ),
)


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated cutoffs. ``table`` holds ``stratum``, ``n_holdout`` and a cutoff per rule; null disables a rule."""

    rules: Sequence[QualityRule]
    table: Sized

    def judge(self, counts_df: DataFrame) -> DataFrame:
        """Add ``kept`` and ``failed_rules`` (rule names) to rows that have the count columns and a stratum."""
        failures = [
            when(expr(rule.signal) > get("cutoffs", i), rule.name)
            for i, rule in enumerate(self.rules)
        ]
        joined = lookup_join(
            counts_df, self.table, ["stratum"], "left", width=8 + len(self.rules)
        )
        return joined.withColumn(
            "failed_rules", array_compact(array(*failures))
        ).selectExpr(
            *counts_df.columns,
            "NOT base_failed AND size(failed_rules) = 0 AS kept",
            "failed_rules",
        )


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.9,
) -> DataFrame:
    """Compute each document's quality counts and check them against its stratum's cutoffs from :func:`calibrate`.

    Returns ``doc_id``, ``stratum``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules``. Null
    and empty texts have all-zero counts and fail the base rules. Null and empty strata are treated as one
    stratum, and only the base rules apply to a stratum with too few labels. A signal equal to its cutoff
    passes. Null ids and duplicate rows are evaluated like any other row, extra columns are ignored, and empty
    input returns no rows.
    """
    counts_df = checkpoint(_compute_quality_counts(docs, stratum, doc_id()))
    return calibrate(counts_df, labels, rules, confidence).judge(counts_df)


def filter_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.9,
) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with all columns. Texts are read twice but not shuffled."""
    cutoffs = calibrate(
        _compute_quality_counts(docs, stratum, doc_id()), labels, rules, confidence
    )
    return (
        cutoffs.judge(_compute_quality_counts(docs, stratum, record()))
        .where("kept")
        .select("record.*")
    )


def calibrate(
    counts_df: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule],
    confidence: float,
) -> Cutoffs:
    """Select cutoffs on the holdout set: all documents that are labelled good and pass the base rules.

    The candidates are fixed independently of the holdout. If it is a random sample, then with probability
    ``confidence`` no rule's false rejection rate on such documents exceeds its risk in any stratum. The
    significance level is Bonferroni-corrected across strata and rules. A rule's candidates are nested, so
    testing them in sequence needs no further correction.
    """
    if not rules or not 0.5 <= confidence < 1:
        raise SettingsError(
            "Calibration needs at least one rule, and a confidence from 0.5 to below 1."
        )
    holdout = counts_df.where("NOT base_failed").join(
        get_good_doc_ids(labels), "doc_id", "left_semi"
    )
    rejection_counts = materialize(
        holdout.groupBy("stratum").agg(
            count("*").alias("n_holdout"),
            array(*map(_count_false_rejections, rules)).alias("trials"),
        )
    )
    alpha = (1 - confidence) / (max(rejection_counts.rows, 1) * len(rules))
    risks = [rule.risk for rule in rules]

    @arrow_udf("array<long>")
    def compute_rejection_limits(sample_sizes: pa.Array) -> pa.Array:
        limits = [
            [max_allowed_rejections(n, risk, alpha) for risk in risks]
            for n in sample_sizes.to_pylist()
        ]
        return pa.array(limits, pa.list_(pa.int64()))

    cutoffs_df = rejection_counts.df.withColumn(
        "allowed", compute_rejection_limits("n_holdout")
    ).selectExpr(
        "stratum",
        "n_holdout",
        "zip_with(trials, allowed, (own, most) -> array_min(filter(own, t -> t.rejected <= most).cutoff))"
        " AS cutoffs",
    )
    return Cutoffs(rules, materialize(cutoffs_df))


def max_allowed_rejections(sample_size: int, risk: float, alpha: float) -> int:
    """Return the maximum rejections among ``sample_size`` good documents that still bound the rate by ``risk``.

    This is the largest count whose exact binomial lower tail is at most ``alpha``, or -1 if there is none.
    """
    mean = sample_size * risk
    # Counts further below the mean have negligible probability relative to alpha at double precision.
    min_count = max(0, int(mean - 20 * math.sqrt(mean)))
    counts = np.arange(min_count, min(sample_size, math.ceil(mean)) + 1)
    log_binom = [
        math.lgamma(sample_size + 1)
        - math.lgamma(k + 1)
        - math.lgamma(sample_size - k + 1)
        for k in counts
    ]
    log_pmf = (
        log_binom + counts * math.log(risk) + (sample_size - counts) * math.log1p(-risk)
    )
    return (
        min_count + int(np.searchsorted(np.cumsum(np.exp(log_pmf)), alpha, "right")) - 1
    )


def _count_false_rejections(rule: QualityRule) -> Column:
    signal = expr(rule.signal)
    counts_by_cutoff = [
        struct(
            lit(float(cutoff)).alias("cutoff"),
            count_if(signal > cutoff).alias("rejected"),
        )
        for cutoff in rule.candidates
    ]
    return array(*counts_by_cutoff)


def _compute_quality_counts(
    docs: DataFrame, stratum: str, passthrough_col: Column
) -> DataFrame:
    counts = apply_text_kernel(
        _count, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    stratum_col = coalesce(col(stratum).cast("string"), lit(""))
    counts_df = docs.select(
        passthrough_col, stratum_col.alias("stratum"), counts.alias("counts")
    )
    return (
        counts_df.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", expr(BASE_FAILED_CONDITION))
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    values = texts.to_pylist()
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in values]
    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=[len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in values],
        n_symbols=[len(text) - len(text.translate(None, _SYMBOLS)) for text in values],
        n_dup_lines=[len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        n_repeat_words=sum_by_offsets(_repeated_trigram_mask(words), words.bounds),
        n_lines=list(map(len, lines)),
    )


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    text_indices = words.owners()
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Factorize (text, word, word), then (that id, word), so the ids are collision-free and fit in 64 bits.
    ngram_ids = text_indices[starts] * len(words.vocabulary) + words.codes[starts]
    for offset in (1, 2):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )[0]
    repeated = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(text_indices), bool)
    mask[repeated] = mask[repeated + 1] = mask[repeated + 2] = True
    return mask
