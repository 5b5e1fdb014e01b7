"""Select documents by importance resampling with hashed n-gram models (DSIR; Xie et al., 2023)."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    width_bucket,
    xxhash64,
)

from segmill.errors import SettingsError
from segmill.llm.batches import (
    PUNCTUATION_BYTE_CLASSES,
    TokenizedTexts,
    combine_hashes,
    hash_values,
    map_batches,
    apply_text_kernel,
    iter_slices,
    split_words,
    make_struct_array,
    sum_by_offsets,
)
from segmill.llm.documents import (
    doc_id,
    get_good_doc_ids,
    with_join_hint,
    record,
    text_bytes,
    text_hash,
)
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, materialize

# A text is implausible if it is over 100x more likely under the raw model than the target model, and its n-grams
# are over 1.25x more likely on average. The second condition stops noise from accumulating in long texts.
_IMPLAUSIBLE_CONDITION = "log_ratio < least(-ln(100), -ln(1.25) * n_grams)"

# Sentinel hash for a word that repeats the previous word, so that repetition is one feature rather than thousands.
_REPEAT_MARKER = 1

# Number of bins per histogram when searching for the k-th highest key.
_HISTOGRAM_BINS = 4_096


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for weighting and sampling documents.

    ``keep`` is the sample size. It defaults to the number of documents not flagged as implausible, so that
    a clean corpus is kept in full. The target model is fitted on a hash sample of about ``target_documents`` of
    the documents labelled good; the raw model is fitted on all documents. Both have ``2 ** bucket_bits`` buckets,
    and ``smoothing`` pseudo-counts per bucket shrink the ratio towards 1. The log weight of a text longer than
    ``passage_words`` is normalized to that of its average passage of that length.

    Without ``keep``, duplicate texts count once in both models, and as good if any copy is, so that a text is
    not penalized for being duplicated. With ``keep``, every row counts, so that the sample follows the
    distribution of the rows labelled good.
    """

    keep: int | None = None
    target_documents: int = 1_000_000
    bucket_bits: int = 14
    smoothing: float = 10.0
    passage_words: int = 64
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.target_documents,
            self.bucket_bits,
            self.smoothing,
            self.passage_words,
        )
        if min(sizes) <= 0 or self.bucket_bits > 22 or (self.keep or 0) < 0:
            raise SettingsError(
                "Sizes and smoothing must be positive, with at most 22 bucket bits."
            )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Sample documents without replacement, weighted by their target-to-raw likelihood ratio.

    Returns for every row ``doc_id``, ``log_weight``, ``sampling_key`` (log weight plus Gumbel noise) and ``kept``,
    which is true for the rows with the k highest keys. The noise is derived from a hash of id and text, so
    results are deterministic; duplicate rows tie, and all rows that tie with the k-th are kept.

    Null and empty texts have a log weight of 0, as do all texts when none is labelled good. A null id
    matches no label, other columns are ignored, and empty input returns no rows.
    """
    _, weighted_df, is_sampled = _fit_and_sample(docs, labels, settings)
    return weighted_df.select(
        "doc_id", "log_weight", "sampling_key", is_sampled.alias("kept")
    )


def filter_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows that :func:`resample` keeps, with all columns. Weights are recomputed to avoid a shuffle."""
    log_ratios, _, is_sampled = _fit_and_sample(docs, labels, settings)
    return (
        _compute_importance_weights(docs, record(), log_ratios, settings)
        .filter(is_sampled)
        .select("record.*")
    )


def fit_log_ratios(
    docs: DataFrame, labels: DataFrame, settings: ResamplingSettings
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each hash bucket of unigrams and bigrams."""
    good_ids = materialize(get_good_doc_ids(labels))
    stride = math.ceil(max(good_ids.rows, 1) / settings.target_documents)
    target_ids = materialize(
        good_ids.df.filter(pmod(xxhash64("doc_id"), stride) == 0).withColumn(
            "good", lit(True)
        )
    )
    labelled_df = docs.select(doc_id(), text_bytes().alias("text")).join(
        with_join_hint(target_ids, 2), "doc_id", "left"
    )
    texts_df = labelled_df.selectExpr(
        "doc_id", "text", "good IS NOT NULL AS good", "1L AS copies"
    )
    if settings.keep is None:
        texts_df = _count_duplicate_texts(texts_df)
    count_buckets = partial(_count_buckets, bits=settings.bucket_bits)
    counts_df = map_batches(
        texts_df.select("text", "good", "copies"),
        count_buckets,
        "bucket long, raw double, target double",
    )
    totals = counts_df.groupBy("bucket").sum("raw", "target").toArrow()
    raw_counts, target_counts = np.zeros((2, 1 << settings.bucket_bits))
    buckets, raw_sums, target_sums = (column.to_numpy() for column in totals.columns)
    # The fractional weights of duplicates sum to integers, so rounding makes the counts independent of partitioning.
    raw_counts[buckets], target_counts[buckets] = np.rint(raw_sums), np.rint(
        target_sums
    )
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log(
        (target_counts + settings.smoothing) / (expected_counts + settings.smoothing)
    )


def _count_duplicate_texts(texts_df: DataFrame) -> DataFrame:
    """Annotate each row with the number of ``copies`` of its ``text`` and whether any copy is ``good``.

    Only hashes are grouped, so texts are not shuffled unless the duplicate or good hashes exceed the
    broadcast limit.
    """
    hash_stats_df = texts_df.groupBy(text_hash()).agg(
        count("*").alias("copies"), bool_or("good").alias("good")
    )
    duplicate_or_good = materialize(hash_stats_df.filter("copies > 1 OR good"))
    joined_df = lookup_join(
        texts_df.select("doc_id", "text", text_hash()),
        duplicate_or_good,
        ["text_hash"],
        "left",
        width=3,
    )
    return joined_df.fillna({"copies": 1, "good": False})


def _fit_and_sample(
    docs: DataFrame, labels: DataFrame, settings: ResamplingSettings
) -> tuple:
    """Return the log ratios, each document's weight and sampling key, and a predicate for the top k keys."""
    log_ratios = fit_log_ratios(docs, labels, settings)
    metrics = {
        "plausible": count_if("plausible"),
        "low": F.min("sampling_key"),
        "high": F.max("sampling_key"),
    }
    weighted = materialize(
        _compute_importance_weights(docs, doc_id(), log_ratios, settings), **metrics
    )
    sample_size = (
        weighted.figures["plausible"] if settings.keep is None else settings.keep
    )
    return (
        log_ratios,
        weighted.df,
        col("sampling_key") >= _kth_highest_key(weighted, sample_size),
    )


def _kth_highest_key(weighted: Sized, k: int) -> float:
    """Find the exact k-th highest key without sorting, by repeatedly narrowing to the histogram bin that holds it."""
    if not (k := min(k, weighted.rows)):
        return math.inf
    key = col("sampling_key")
    low = weighted.figures["low"]
    high = weighted.figures["high"]
    while low < high:
        bins = weighted.df.filter(key.between(low, high)).groupBy(
            width_bucket(key, lit(low), lit(high), _HISTOGRAM_BINS)
        )
        histogram = sorted(
            bins.agg(count("*").alias("rows"), F.min(key), F.max(key)).collect()
        )
        while histogram[-1].rows < k:
            k -= histogram.pop().rows
        low, high = histogram[-1][2:]
    return low


def _compute_importance_weights(
    docs: DataFrame,
    passthrough_col: Column,
    log_ratios: np.ndarray,
    settings: ResamplingSettings,
) -> DataFrame:
    def score_texts(texts):
        words = split_words(texts, PUNCTUATION_BYTE_CLASSES)
        word_log_ratios = log_ratios[
            _hash_ngram_buckets(words, settings.bucket_bits)
        ].sum(axis=0)
        return make_struct_array(
            log_ratio=sum_by_offsets(word_log_ratios, words.bounds),
            n_grams=2 * np.diff(words.bounds),
        )

    random_bits = shiftrightunsigned(
        xxhash64(lit(settings.seed), doc_id(), text_bytes()), 12
    )
    gumbel_noise = -log(-log((random_bits + 0.5) / 2**52))
    scores = apply_text_kernel(score_texts, "log_ratio double, n_grams long")
    scored_df = docs.select(
        passthrough_col, gumbel_noise.alias("noise"), scores.alias("found")
    ).select("*", "found.*")
    log_weight = f"log_ratio / greatest(1, n_grams / {2 * settings.passage_words})"
    return scored_df.selectExpr(
        scored_df.columns[0],
        f"{log_weight} AS log_weight",
        f"{log_weight} + noise AS sampling_key",
        f"NOT ({_IMPLAUSIBLE_CONDITION}) AS plausible",
    )


def _count_buckets(batches, bits: int):
    raw_counts, target_counts = np.zeros((2, 1 << bits))
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = split_words(batch["text"][row_slice], PUNCTUATION_BYTE_CLASSES)
            weights = np.repeat(
                1 / batch["copies"][row_slice].to_numpy(), np.diff(words.bounds)
            )
            is_good = np.repeat(
                batch["good"][row_slice].to_numpy(False), np.diff(words.bounds)
            )
            for buckets in _hash_ngram_buckets(words, bits):
                raw_counts += np.bincount(buckets, weights, len(raw_counts))
                target_counts += np.bincount(
                    buckets[is_good], weights[is_good], len(raw_counts)
                )
    used_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "raw": raw_counts[used_buckets],
            "target": target_counts[used_buckets],
        }
    )


def _hash_ngram_buckets(words: TokenizedTexts, bits: int) -> np.ndarray:
    """Return a two-row array: each word's unigram bucket, and the bucket of its bigram with the previous word."""
    hashes = hash_values(words.vocabulary)[words.codes]
    hashes[hashes == words.earlier(hashes, 1)] = _REPEAT_MARKER
    unigrams = combine_hashes(hashes, 1)
    bigrams = combine_hashes(words.earlier(unigrams, 1), hashes)
    return (np.stack([unigrams, bigrams]) >> np.uint64(64 - bits)).view(np.int64)
