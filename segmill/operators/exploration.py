"""Exploratory queries for charts and lookups: distributions, correlations, search and sampling."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    contains,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    regr_count,
    row_number,
    struct,
    when,
    xxhash64,
)

from segmill.functions.text import format_decimal, segment_label
from segmill.operators.clustering.settings import RANDOM_STATE
from segmill.operators.relational.quantiles import melt
from segmill.runtime import create_small_df, materialize
from segmill.schema import ATTRIBUTES, CUSTOMER_ID, NOISE, SEGMENT, SHORT_NAMES


def compute_kpis(customers: DataFrame) -> DataFrame:
    """Return a single row with the customer count and average age, income and spending."""
    averages = [
        avg(name).alias(f"avg_{short_name}") for name, short_name in SHORT_NAMES.items()
    ]
    return customers.agg(count("*").alias("customers"), *averages)


def compute_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the count (``customers``) and ``percentage`` for each non-null value of a column."""
    counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("customers"))
    )
    counts = materialize(counts, total=F.sum("customers"))
    return counts.df.withColumn(
        "percentage", col("customers") * 100.0 / counts.figures["total"]
    )


def compute_histograms(
    df: DataFrame, features: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram over each feature's range, including empty bins.

    A value on a bin edge falls in the upper bin, except the maximum, which falls in the last bin.
    """
    min_max_exprs = [
        array(F.min(name), F.max(name)).cast("array<double>") for name in features
    ]
    ranges = [
        (name, *bounds)
        for name, bounds in zip(features, df.agg(*min_max_exprs).first(), strict=True)
    ]
    ranges = create_small_df(
        df.sparkSession, ranges, "feature string, low double, high double"
    ).dropna()
    bin_index_sql = f"nvl(floor(try_divide({bins} * (value - low), high - low)), 0)"
    counts = (
        melt(df, [], features)
        .dropna()
        .join(broadcast(ranges), "feature")
        .groupBy("feature", F.expr(f"int(least({bin_index_sql}, {bins - 1})) AS bin"))
        .count()
    )
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return all_bins.join(counts, ["feature", "bin"], "left").selectExpr(
        "feature",
        "bin",
        f"low + bin * (high - low) / {bins} AS lower_edge",
        f"low + (bin + 1) * (high - low) / {bins} AS upper_edge",
        "nvl(count, 0) AS customers",
    )


def pearson(a: str, b: str) -> Column:
    """Return the Pearson correlation over rows where both columns are non-null; null if either is constant."""
    corr_sql = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b})) * sqrt(regr_syy({a}, {b})))"
    # Floating-point error can give a constant column a nonzero sum of squares, so compare min and max instead.
    non_constant_checks = [
        f"min({expr}) < max({expr})"
        for expr in (f"nvl2({b}, {a}, NULL)", f"nvl2({a}, {b}, NULL)")
    ]
    return F.expr(f"if({' AND '.join(non_constant_checks)}, {corr_sql}, NULL)")


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix in a single pass, in long format and rounded to two decimals."""
    entries = [
        struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            regr_count(*sorted([a, b])).alias("row_count"),
            bround(pearson(*sorted([a, b])), 2).alias("correlation"),
        )
        for a, b in product(features, repeat=2)
    ]
    return df.agg(array(*entries).alias("matrix")).select(inline("matrix"))


def select_segment(members: DataFrame, segment: int | None = None) -> DataFrame:
    """Filter a single run's members to one segment.

    Defaults to the largest non-noise segment, breaking ties by lowest segment ID.
    """
    if segment is not None:
        return members.filter(col(SEGMENT) == segment)
    members = materialize(members.filter(col(SEGMENT) != NOISE)).compact
    largest_segment = (
        members.groupBy(SEGMENT).count().orderBy(desc("count"), SEGMENT).limit(1)
    )
    return members.join(broadcast(largest_segment), SEGMENT, "left_semi")


def search(customers: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return one row per customer and ``search_text`` that is a substring of their ID or an attribute.

    Matching is case-insensitive. Doubles are formatted in plain notation with at least one decimal place.
    """
    searchable_cols = {
        f"_{name}": lower(
            format_decimal(col(name)) if dtype == "double" else col(name).cast("string")
        )
        for name, dtype in customers.select(CUSTOMER_ID, *ATTRIBUTES).dtypes
    }

    def match_term(term):
        return coalesce(
            *(
                when(contains(field, lower(lit(term))), term)
                for field in searchable_cols
            )
        )

    with_matches = customers.withColumns(searchable_cols).withColumn(
        "_found", array(*map(match_term, search_terms))
    )
    matches = with_matches.select(
        *customers.columns, explode("_found").alias("search_text")
    )
    return matches.filter(isnotnull("search_text"))


def sample_segments(
    members: DataFrame, size: int, random_state: int = RANDOM_STATE
) -> DataFrame:
    """Sample up to ``size`` members from each segment of a single run, numbered by ``pick``.

    Members are ranked by a hash of their ID, so the sample does not depend on row order. Each
    task keeps only its top ``size`` rows per segment before the shuffle.
    """
    members = materialize(members).compact
    sort_key = xxhash64(CUSTOMER_ID, lit(random_state))
    row_num = row_number().over(
        Window.partitionBy(SEGMENT).orderBy(sort_key, CUSTOMER_ID)
    )
    sampled = members.withColumn("pick", row_num).filter(col("pick") <= size)
    segment_sizes = members.groupBy(SEGMENT).agg(count("*").alias("members"))
    return sampled.join(segment_sizes, SEGMENT).withColumn(
        "segment_label", segment_label(col(SEGMENT))
    )
