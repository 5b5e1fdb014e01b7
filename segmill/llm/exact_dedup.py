"""Exact deduplication by sorting the full texts, so that a hash collision can never drop a document."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnull,
    lag,
    length,
    regexp_replace,
    row_number,
    rpad,
    struct,
    substring,
)

from segmill.llm import ranges
from segmill.llm.documents import doc_id, filter_by_verdicts, text_hash, text_string
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, materialize, target_parallelism

# Per-row sort overhead in bytes, excluding the text.
_ROW_OVERHEAD_BYTES = 64

# Sample one in this many rows to pick range boundaries. The sample size is clamped based on the number of ranges.
_ROWS_PER_SAMPLE = 500


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns for every row ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256`` of the
    normalized text, and ``text_hash``. Each group keeps the row with the most code points, breaking ties by
    smallest id (nulls last). Null, empty and blank texts form one group. Duplicate rows all count towards
    ``group_size``, and only one of them is ``kept``. Other columns are ignored, and empty input returns
    no rows.

    The normalized texts are range-partitioned on sampled boundaries. Each partition is sorted, spilling to
    disk if needed, and adjacent texts are compared in full. To avoid skew, a group whose key equals one or
    more boundaries is salted across all partitions they delimit, so even a group holding a third of the table
    is never processed by a single task.
    """
    runs = materialize(_find_duplicate_runs(docs), heads=count("content"))
    group_window = Window.partitionBy("content")
    merged_runs_df = runs.df.filter("content IS NOT NULL").select(
        "range",
        "run",
        F.min(struct("best", "range")).over(group_window).alias("winner"),
        F.sum("run_size").over(group_window).alias("total"),
    )
    joined_df = lookup_join(
        runs.df.drop("content"),
        Sized(merged_runs_df, runs.figures["heads"]),
        ["range", "run"],
        "left",
    )
    return joined_df.selectExpr(
        "doc_id",
        "coalesce(winner.best, best).doc_id AS keep_id",
        "coalesce(total, run_size) AS group_size",
        "opens AND coalesce(winner.range = range, true) AS kept",
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that :func:`find_exact_duplicates` keeps for each group, with all its columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def _find_duplicate_runs(docs: DataFrame) -> DataFrame:
    """Assign each row to a run of identical texts within its partition.

    ``content`` is retained only on the first row of runs whose group may span multiple partitions.
    """
    boundaries = _sample_range_boundaries(docs)
    negated_length = (-length(text_string())).alias("shortness")
    rank = struct(
        negated_length, isnull("doc_id").alias("nameless"), doc_id(), text_hash()
    ).alias("rank")
    keyed_df = docs.select(rank, _normalized_text()).withColumn(
        "key", _range_partition_key()
    )
    bucketed_df = keyed_df.withColumns(
        {
            "first": ranges.search_sorted(col("key"), boundaries, or_equal=False),
            "last": ranges.search_sorted(col("key"), boundaries),
        }
    ).selectExpr(
        "rank",
        "content",
        "first < last AS scattered",
        "first + pmod(hash(rank, spark_partition_id()), last - first + 1) AS range",
    )

    sort_window = Window.partitionBy("range").orderBy("content", "rank")
    run_flags_df = bucketed_df.repartitionById(
        len(boundaries) + 1, "range"
    ).withColumns(
        {
            "opens": ~col("content").eqNullSafe(lag("content").over(sort_window)),
            "position": row_number().over(sort_window),
        }
    )
    projected_df = run_flags_df.selectExpr(
        "range",
        "position",
        "opens",
        "rank",
        "sha2(content, 256) AS text_sha256",
        "if(opens AND scattered, content, NULL) AS content",
    )
    cumulative_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    return projected_df.withColumn(
        "run", count_if("opens").over(cumulative_window)
    ).select(
        "range",
        "run",
        "opens",
        "rank.doc_id",
        "rank.text_hash",
        "text_sha256",
        "content",
        F.min("rank").over(run_window).alias("best"),
        count("*").over(run_window).alias("run_size"),
    )


def _sample_range_boundaries(docs: DataFrame) -> list[str]:
    """Return keys that split the table into ranges of roughly equal bytes. They affect only load balancing."""
    num_rows = docs.count()
    num_tasks = target_parallelism(docs.sparkSession)
    sample_size = max(num_rows / _ROWS_PER_SAMPLE, num_tasks * ranges.DRAWS_PER_RANGE)
    fraction = min(
        1.0,
        min(sample_size, ranges.MOST_RANGES * ranges.DRAWS_PER_RANGE)
        / max(num_rows, 1),
    )
    sampled_df = docs.sample(fraction, seed=0).select(_normalized_text())
    sample = sampled_df.select(
        _range_partition_key(), length("content") + _ROW_OVERHEAD_BYTES
    ).collect()
    required_ranges = math.ceil(
        sum(size for _, size in sample) / fraction / ranges.RANGE_BYTES
    )
    return ranges.weighted_quantiles(
        sample, min(max(num_tasks, required_ranges), ranges.MOST_RANGES)
    )


def _normalized_text() -> Column:
    return (
        regexp_replace(text_string(), r"[\x20\x09-\x0D]+", "")
        .cast("binary")
        .alias("content")
    )


def _range_partition_key() -> Column:
    """Return the leading bytes plus a full-text hash: short enough to sample, yet distinct for shared prefixes."""
    return concat(
        rpad(F.hex(substring("content", 1, 8)), 16, "0"), ranges.hex_hash("content")
    )
