"""Readers for customer tables of any size, stored as Parquet or as CSV files with a common header."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit, monotonically_increasing_id, struct

from segmill.errors import ColumnTypeError, EmptyTableError
from segmill.operators.quality import (
    require_columns,
    require_consistent_customer_ids,
    validate_customers,
)
from segmill.runtime import checkpoint
from segmill.schema import CSV_HEADERS, CUSTOMER_ID, GENRE, NUMERIC_FEATURES
from segmill.sources.tables import load
from segmill.sources.uploads import NUMBER_PATTERN, nullify_missing, typed_record


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a customer table: CSV if the path ends in .csv, otherwise Parquet."""
    if path.lower().endswith(".csv"):
        return require_consistent_customer_ids(read_customer_csv(spark, path))
    return require_consistent_customer_ids(
        validate_customers(load(spark.read.format("parquet"), path))
    )


def read_new_records(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_customers``, but allow missing or duplicate ids and give each row a unique ``request_id``."""
    if path.lower().endswith(".csv"):
        records_df = read_customer_csv(spark, path, optional=[CUSTOMER_ID])
    else:
        records_df = validate_customers(
            load(spark.read.format("parquet"), path), NUMERIC_FEATURES
        )
        if CUSTOMER_ID not in records_df.columns:
            records_df = records_df.withColumn(CUSTOMER_ID, lit(None).cast("long"))
    return checkpoint(
        records_df.withColumn("request_id", monotonically_increasing_id())
    )


def read_customer_csv(
    spark: SparkSession, path: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read customer CSV with Spark's splittable reader. A single invalid value fails the whole load."""
    reader = spark.read.format("csv").options(
        header=True, escape='"', enforceSchema=False
    )
    raw_df = load(reader, path)
    if raw_df.isEmpty():
        raise EmptyTableError(f"There are no customers in {path}.")
    missing_optional_cols = [
        CSV_HEADERS[name]
        for name in optional
        if CSV_HEADERS[name] not in raw_df.columns
    ]
    raw_df = raw_df.withColumns(
        dict.fromkeys(missing_optional_cols, lit(None).cast("string"))
    )
    require_columns(raw_df, CSV_HEADERS.values())

    cells_df = raw_df.select(
        *(
            nullify_missing(raw_df[header]).alias(name)
            for name, header in CSV_HEADERS.items()
        )
    )
    count_exprs = [
        count_if(~cells_df[name].rlike(NUMBER_PATTERN)).alias(name)
        for name in CSV_HEADERS
    ]
    non_numeric_counts = cells_df.agg(*count_exprs).first()
    invalid_cols = [
        header
        for name, header in CSV_HEADERS.items()
        if (non_numeric_counts[name] > 0) != (name == GENRE)
    ]
    if invalid_cols:
        raise ColumnTypeError(
            f"These columns hold the wrong kind of values: {', '.join(invalid_cols)}."
        )
    return cells_df.select(typed_record(struct(*CSV_HEADERS)).alias("record")).select(
        "record.*"
    )
