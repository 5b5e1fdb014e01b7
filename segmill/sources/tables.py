"""Readers for Parquet tables stored as ``<name>.parquet`` in a common data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from segmill.errors import SourceNotFoundError
from segmill.schema import TABLE_SCHEMAS


def load(reader: DataFrameReader, path: str) -> DataFrame:
    """Load ``path``, raising ``SourceNotFoundError`` if it does not exist."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SourceNotFoundError(f"There is no input at {path}.") from error
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from either a single file or a directory."""
    return load(
        spark.read.format("parquet").schema(TABLE_SCHEMAS[name]),
        f"{data_dir}/{name}.parquet",
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate or report on it."""
    return load(spark.read.format("parquet"), f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The braces turn the path into a glob, which lets the file stream source accept a single file too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
