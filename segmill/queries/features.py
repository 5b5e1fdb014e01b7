"""Queries that transform customer records into model features."""

from pyspark.sql import DataFrame, SparkSession

from segmill.operators.features import impute
from segmill.plans.preparation import build_feature_table, encode_customers
from segmill.queries.inputs import Inputs, resolve_output_dir
from segmill.runtime import materialize
from segmill.schema import ATTRIBUTES, GENRE, NUMERIC_FEATURES
from segmill.sinks.artifacts import load_preparation


def prepare_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's imputed income and spending, along with their z-scores."""
    shoppers_df = Inputs(spark, data_dir).as_stored("shoppers")
    return build_feature_table(
        shoppers_df, resolve_output_dir(spark, output_dir, "features")
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric features with the median and genre with the mode, listing the imputed columns."""
    customers = materialize(Inputs(spark, data_dir).customers(ATTRIBUTES))
    return impute(customers.compact, NUMERIC_FEATURES, [GENRE])


def encode_all_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each customer as standardized age, income and spending, followed by one-hot encoded genre."""
    shoppers_df = Inputs(spark, data_dir).as_stored("shoppers")
    return encode_customers(
        shoppers_df, resolve_output_dir(spark, output_dir, "encoding")
    )


def transform_new_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a preprocessor on the customers, then reload it to encode each scoring request."""
    output_path = resolve_output_dir(spark, output_dir, "encoding")
    encode_all_features(spark, data_dir, output_path)
    requests_df = (
        Inputs(spark, data_dir)
        .table("score_requests")
        .select("request_id", *ATTRIBUTES)
    )
    encoded_df = load_preparation(spark, output_path).transform(requests_df.distinct())
    return encoded_df.select("request_id", "features")
