"""Ingest uploaded CSV files into typed tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from segmill.operators.uploads import to_merge_schema, upsert_lines
from segmill.runtime import checkpoint, ensure_min_partitions
from segmill.schema import CUSTOMER_ID
from segmill.sinks.files import write_tables
from segmill.sinks.versions import AppendLog, VersionedFolder
from segmill.sources.uploads import (
    STATUS_OK,
    extract_customer_rows,
    validate_files,
    read_upload_folder,
)


def parse_uploads(
    files: DataFrame, with_lines: bool = True, optional: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Parse files once into validation results (``verdicts``), a ``quarantine`` table and typed ``lines``.

    The quarantine table holds rejected files with their content and rejection reason. Columns listed in
    ``optional`` may be missing from a file.
    """
    is_rejected = col("verdict") != STATUS_OK
    validated = validate_files(ensure_min_partitions(files), optional)
    validated = validated.withColumn("content", when(is_rejected, col("content")))
    validated = checkpoint(validated if with_lines else validated.drop("records"))
    tables = {
        "verdicts": validated.drop("content", "records"),
        "quarantine": validated.filter(is_rejected).drop("records"),
    }
    return (
        tables | {"lines": extract_customer_rows(validated)} if with_lines else tables
    )


def validate_uploads(files: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return each file's validation result, and quarantine the rejected files."""
    with VersionedFolder(files.sparkSession, output_dir).publish() as path:
        return write_tables(parse_uploads(files, with_lines=False), path)["verdicts"]


def load_csv_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run ``load_uploads`` on a directory of CSV files."""
    return load_uploads(read_upload_folder(spark, input_dir), output_dir)


def load_uploads(files: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally append files not yet processed into ``output_dir``, and return all rows loaded so far."""
    append_log = AppendLog(files.sparkSession, output_dir)
    if append_log:
        files = files.join(append_log.read("verdicts"), "file_id", "left_anti")
    append_log.append(parse_uploads(files))
    return append_log.read("lines")


def merge_uploads(
    initial_customers: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the accepted files into the customer table in ``output_dir``, and return the updated table.

    ``initial_customers`` seeds the table if no version has been published yet.
    """
    spark = files.sparkSession
    folder = VersionedFolder(spark, output_dir)
    target = (
        spark.read.parquet(f"{folder.latest()}/customers")
        if folder.versions()
        else to_merge_schema(initial_customers)
    )
    tables = parse_uploads(files)
    lines = tables.pop("lines")
    tables["lines_without_id"] = lines.filter(isnull(CUSTOMER_ID))
    tables["customers"] = upsert_lines(target, lines)
    with folder.publish() as path:
        return write_tables(tables, path)["customers"]
