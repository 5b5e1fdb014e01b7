"""Data quality and config validation queries."""

from pyspark.sql import DataFrame, SparkSession

from segmill.operators import quality
from segmill.operators.configs import check_configs
from segmill.plans.deployment import validate_requests
from segmill.plans.preparation import clean_customers
from segmill.queries.inputs import Inputs, resolve_output_dir


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null, null and distinct counts of each raw customer column."""
    return quality.summarize_columns(Inputs(spark, data_dir).as_stored("shoppers"))


def column_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the request table's columns in a single pass, using approximate distinct counts."""
    return quality.summarize_columns_approx(
        Inputs(spark, data_dir).table("score_requests")
    ).drop("data_type")


def remove_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate customer rows and count the duplicates removed."""
    shoppers_df = Inputs(spark, data_dir).table("shoppers")
    return clean_customers(
        shoppers_df, resolve_output_dir(spark, output_dir, "cleaned")
    )


def request_range_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return requests with an out-of-range age, income or spending score, and write out the valid ones."""
    requests_df = Inputs(spark, data_dir).table("score_requests")
    rejected_df = validate_requests(
        requests_df, resolve_output_dir(spark, output_dir, "screened")
    )
    return rejected_df.select("request_id", "mall_id", "problems")


def label_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run labels every customer and references no unknown customer IDs."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_labels(
        inputs.table("shoppers"), inputs.labels(), inputs.table("past_runs")
    )


def validate_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation error in each clustering config, without the cost of fitting a model."""
    return _check_candidate_configs(spark, data_dir).select(
        "config_id", "algorithm_key", "problem", "max_k"
    )


def config_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display label for each valid config, and a key shared by configs with identical settings."""
    valid_df = _check_candidate_configs(spark, data_dir).filter("problem IS NULL")
    return valid_df.select("config_id", "label", "settings_key")


def _check_candidate_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return check_configs(
        inputs.table("candidate_configs"), inputs.customers([]).count()
    )
