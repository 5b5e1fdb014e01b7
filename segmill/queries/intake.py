"""Queries that ingest uploaded customer files."""

from pyspark.sql import DataFrame, SparkSession

from segmill.plans import ingest
from segmill.queries.inputs import Inputs, resolve_output_dir
from segmill.schema import ATTRIBUTES, CUSTOMER_ID


def validate_upload_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each uploaded CSV file and return its status, with the reason for any rejection."""
    files_df = Inputs(spark, data_dir).table("upload_files")
    validation_df = ingest.validate_uploads(
        files_df, resolve_output_dir(spark, output_dir, "verdicts")
    )
    return validation_df.select("file_id", "verdict", "culprits", "data_rows")


def load_customer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all rows of the accepted files into one typed table; reruns skip files already loaded."""
    files_df = Inputs(spark, data_dir).table("upload_files")
    records_df = ingest.load_uploads(
        files_df, resolve_output_dir(spark, output_dir, "uploads")
    )
    return records_df.select("file_id", CUSTOMER_ID, *ATTRIBUTES)


def reload_customer_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rows from the accepted files into the customer base, keeping each customer's latest record."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "customer-base")
    merged_df = ingest.merge_uploads(
        inputs.table("shoppers"), inputs.table("upload_files"), output_path
    )
    return merged_df.select(CUSTOMER_ID, "mall_id", *ATTRIBUTES, "origin", "file_id")
