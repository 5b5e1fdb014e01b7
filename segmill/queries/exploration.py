"""Exploratory queries for charts and customer lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmill.operators import exploration
from segmill.queries.inputs import Inputs
from segmill.schema import (
    ATTRIBUTES,
    CUSTOMER_ID,
    GENRE,
    NUMERIC_FEATURES,
    RUN,
    SEGMENT,
)

SEARCH_TEXTS = ("77", "FEM", ".5", "MÄNN")


def base_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the average age, income and spending of the deduplicated customers."""
    return exploration.compute_kpis(Inputs(spark, data_dir).customers(NUMERIC_FEATURES))


def genre_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the raw customer table by genre."""
    return exploration.compute_value_counts(
        Inputs(spark, data_dir).table("shoppers"), GENRE
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw age, income and spending, each with 20 equal-width bins."""
    return exploration.compute_histograms(
        Inputs(spark, data_dir).table("shoppers"), NUMERIC_FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of age, income and spending in the raw customer table."""
    return exploration.compute_correlations(
        Inputs(spark, data_dir).table("shoppers"), NUMERIC_FEATURES
    )


def segment_customer_search(
    spark: SparkSession,
    data_dir: str,
    search_texts: Sequence[str] = SEARCH_TEXTS,
    segment: int | None = None,
) -> DataFrame:
    """Search customer fields for substrings within one segment of the active run (default: the largest)."""
    members_df = Inputs(spark, data_dir).members(ATTRIBUTES, active_only=True)
    matches_df = exploration.search(
        exploration.select_segment(members_df.drop(RUN), segment), search_texts
    )
    return matches_df.select("search_text", CUSTOMER_ID, SEGMENT, *ATTRIBUTES)


def scatter_sample(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """Return an equal-size sample from each segment of the active run, so small segments stay visible."""
    members_df = Inputs(spark, data_dir).members(ATTRIBUTES, active_only=True)
    sample_df = exploration.sample_segments(members_df.drop(RUN), size)
    return sample_df.select(
        SEGMENT, "pick", "segment_label", "members", CUSTOMER_ID, *ATTRIBUTES
    )
