"""Queries that profile stored segments and assign personas to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmill.operators import contrasts, insights, profiles
from segmill.operators.customers import get_segment_members, with_visits
from segmill.operators.personas import (
    CENTER_COLUMNS,
    with_center_quartiles,
    with_quartiles,
)
from segmill.operators.relational.quantiles import describe_approx
from segmill.plans import exports
from segmill.queries.inputs import Inputs, resolve_output_dir
from segmill.runtime import materialize
from segmill.schema import (
    ATTRIBUTES,
    CLUSTER_FEATURES,
    CUSTOMER_ID,
    NUMERIC_FEATURES,
    RUN_SEGMENT,
    VISITS,
)

_BAND_LIMIT_COLUMNS = ("income_q1", "income_q3", "spending_q1", "spending_q3")
_PERSONA_COLUMNS = ("income_band", "spending_band", "persona_key")


def segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's center in standardized and original units, including empty segments."""
    inputs = Inputs(spark, data_dir)
    base = inputs.base()
    segment_stats_df = profiles.aggregate_segments(
        get_segment_members(inputs.labels(), base.customers)
    )
    centers_df = profiles.with_centers(segment_stats_df, base.statistics)
    return profiles.build_center_table(
        centers_df, base.preparation, inputs.table("past_runs")
    )


def segment_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each segment a persona by comparing its center with the quartiles of all customers."""
    inputs = Inputs(spark, data_dir)
    personas_df = inputs.persona_rules().classify(
        profiles.drop_noise(inputs.segments())
    )
    return personas_df.select(
        *RUN_SEGMENT, *CENTER_COLUMNS, *_BAND_LIMIT_COLUMNS, *_PERSONA_COLUMNS
    )


def personas_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each segment a persona by comparing its center with the quartiles of its run's centers."""
    inputs = Inputs(spark, data_dir)
    centers_df = profiles.drop_noise(inputs.segments()).select(
        *RUN_SEGMENT, *CENTER_COLUMNS
    )
    personas_df = inputs.persona_rules().classify(with_center_quartiles(centers_df))
    return personas_df.select(*RUN_SEGMENT, *_PERSONA_COLUMNS)


def customer_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a persona from their own income and spending, without clustering."""
    inputs = Inputs(spark, data_dir)
    base = inputs.base()
    customers_df = with_quartiles(base.customers, base.statistics)
    personas_df = inputs.persona_book().name(customers_df, CLUSTER_FEATURES)
    return personas_df.select(CUSTOMER_ID, *_PERSONA_COLUMNS, "persona_name")


def persona_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-sentence summary and a list of key characteristics for each segment."""
    segment_stats_df = profiles.aggregate_segments(
        Inputs(spark, data_dir).members(ATTRIBUTES)
    )
    descriptions_df = profiles.with_descriptions(profiles.drop_noise(segment_stats_df))
    return descriptions_df.select(*RUN_SEGMENT, "summary", "characteristics")


def segment_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export exact segment profiles: size, share, top genre and each feature's mean, median, min, max and stddev."""
    members_df = Inputs(spark, data_dir).members(ATTRIBUTES)
    return exports.export_profiles_csv(
        members_df, resolve_output_dir(spark, output_dir, "profiles")
    )


def segment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size, unrounded means and top genre in a single pass."""
    stats_df = profiles.aggregate_segments(Inputs(spark, data_dir).members(ATTRIBUTES))
    return stats_df.select(
        *RUN_SEGMENT,
        "customers",
        "age_mean",
        "income_mean",
        "spending_mean",
        "top_genre",
    )


def segment_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count, min and max and the approximate median per segment and feature."""
    members_df = Inputs(spark, data_dir).members(NUMERIC_FEATURES)
    return describe_approx(members_df, NUMERIC_FEATURES, RUN_SEGMENT).selectExpr(
        *RUN_SEGMENT,
        "feature",
        "present AS value_count",
        "min AS min_value",
        "max AS max_value",
        "median AS median_estimate",
    )


def persona_breakpoints_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles that define persona bands and the medians used to impute missing values."""
    quartiles_df = describe_approx(
        Inputs(spark, data_dir).customers(NUMERIC_FEATURES), NUMERIC_FEATURES
    )
    return quartiles_df.selectExpr(
        "feature", "present AS value_count", "q1", "median AS q2", "q3"
    )


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count, display name and rank by size."""
    inputs = Inputs(spark, data_dir)
    return profiles.rank_by_size(inputs.persona_book().name(inputs.segments()))


def segment_vs_overall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the differences between each segment's means and its run's means, in standard deviations."""
    members_df = Inputs(spark, data_dir).members(NUMERIC_FEATURES)
    return exports.export_differences_text(
        members_df, resolve_output_dir(spark, output_dir, "differences")
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age, income and spending by how strongly they separate each run's segments."""
    segment_stats_df = profiles.aggregate_segments(
        Inputs(spark, data_dir).members(NUMERIC_FEATURES)
    )
    return contrasts.separation(profiles.feature_moments(segment_stats_df))


def profile_chosen_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = (*NUMERIC_FEATURES, VISITS),
) -> DataFrame:
    """Profile the given features per segment, with the difference from the run and each feature's F-ratio."""
    inputs = Inputs(spark, data_dir)
    source_columns = [
        name for name in features if name in inputs.table("shoppers").columns
    ]
    customers_df = with_visits(
        inputs.customers(source_columns), inputs.table("score_requests")
    )
    return profiles.feature_profiles(
        get_segment_members(inputs.labels(), customers_df), features
    )


def analytical_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive six findings per run: the top segment on five metrics, and the income-spending correlation."""
    inputs = Inputs(spark, data_dir)
    base = inputs.base()
    segment_stats_df = profiles.aggregate_segments(
        get_segment_members(inputs.labels(), base.customers)
    )
    return insights.findings(segment_stats_df, base.statistics)


def insight_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first four findings as titled dashboard cards."""
    return insights.build_finding_cards(analytical_insights(spark, data_dir))


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's key metrics, with its largest and highest-value segments."""
    return insights.build_overview(Inputs(spark, data_dir).segments())


def run_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a headline for each run that names its largest and highest-value personas."""
    inputs = Inputs(spark, data_dir)
    return insights.build_headlines(
        materialize(inputs.persona_book().name(inputs.segments())).compact
    )
