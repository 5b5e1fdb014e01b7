"""CSV, text and Parquet writers. The output path must not already exist."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from segmill.runtime import run_concurrently
from segmill.schema import RUN, SEGMENT

# Escape quotes by doubling them and preserve whitespace, so that arbitrary text round-trips.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write Parquet tables concurrently and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    jobs = [
        lambda name=name: write_parquet(tables[name], f"{output_dir}/{name}")
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, jobs), strict=True))


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write one CSV file per partition. ``headers`` maps column names to display names."""
    df.withColumnsRenamed(dict(headers or {})).write.options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(path)


def read_csv(path: str, template_df: DataFrame) -> DataFrame:
    """Read ``write_csv`` output using the schema of ``template_df``. Empty strings are read as null."""
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def write_summary_csv(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    headers: Mapping[str, str] | None = None,
) -> None:
    """Write a summary table (one row per segment or model) as a single sorted CSV file."""
    write_csv(df.repartition(1).sortWithinPartitions(*sort_cols), path, headers)


def write_text(
    df: DataFrame, path: str, text_col: str, sort_col: str, file_per: str | None = None
) -> None:
    """Write ``text_col`` sorted by ``sort_col``, as a single file or one file per value of ``file_per``."""
    partition_cols = [file_per] if file_per else []
    partitioned_df = (
        df.repartition(*partition_cols) if partition_cols else df.repartition(1)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, sort_col).select(
        *partition_cols, text_col
    )
    sorted_df.write.partitionBy(*partition_cols).text(path)


def write_text_blocks(df: DataFrame, path: str, file_per: str | None = None) -> None:
    """Write the ``block`` column in segment order, separating each run's blocks with a blank line."""
    is_first = col(SEGMENT) == F.min(SEGMENT).over(Window.partitionBy(RUN))
    block_with_separator = concat(when(is_first, "").otherwise("\n"), "block")
    write_text(
        df.withColumn("block", block_with_separator), path, "block", SEGMENT, file_per
    )
