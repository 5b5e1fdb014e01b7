"""Streaming ingestion of uploaded customer CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from segmill.operators.uploads import upload_totals_by_mall
from segmill.plans.ingest import parse_uploads
from segmill.schema import CUSTOMER_ID
from segmill.sinks.versions import AppendLog, UpsertTable
from segmill.sources.uploads import (
    read_zero_byte_uploads,
    extract_customer_rows,
    validate_files,
    stream_upload_folder,
)
from segmill.streaming.jobs import StreamingJob, start


def ingest_upload_folder(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingJob:
    """Run ``ingest_uploads`` on a directory of CSV files. Zero-byte files are rejected like other empty files."""
    files_df = stream_upload_folder(spark, input_dir)
    return ingest_uploads(
        files_df,
        output_dir,
        every,
        unstreamed=lambda: read_zero_byte_uploads(spark, input_dir),
    )


def ingest_uploads(
    files_df: DataFrame,
    output_dir: str,
    every: str | None = None,
    unstreamed: Callable[[], DataFrame] | None = None,
) -> StreamingJob:
    """Append each batch's validation results, quarantined files and typed rows, and upsert per-mall totals.

    The state store tracks each mall's distinct customers, so neither batches nor readers rescan earlier rows.
    ``unstreamed`` returns files that the streaming source cannot deliver; each batch ingests any new ones.
    """
    ingest_log = AppendLog(files_df.sparkSession, output_dir)
    totals_table = UpsertTable(
        files_df.sparkSession, f"{output_dir}/totals", ["mall_id"]
    )
    customer_keys_df = (
        extract_customer_rows(validate_files(files_df))
        .select("mall_id", CUSTOMER_ID)
        .filter(isnotnull(CUSTOMER_ID))
    )
    files_and_new_customers_df = files_df.unionByName(
        customer_keys_df.dropDuplicates(), allowMissingColumns=True
    )

    def get_new_files(batch_df, batch_id):
        streamed_df = batch_df.filter(isnull(CUSTOMER_ID)).drop(CUSTOMER_ID)
        if unstreamed is None:
            return streamed_df
        unstreamed_df = unstreamed()
        if batch_id:
            unstreamed_df = unstreamed_df.join(
                ingest_log.read("quarantine").filter(col("batch") < batch_id),
                "file_id",
                "left_anti",
            )
        return streamed_df.unionByName(unstreamed_df)

    def write_batch(batch_df, batch_id):
        batch_df.persist()
        try:
            tables = parse_uploads(
                get_new_files(batch_df, batch_id).withColumn(
                    "batch", lit(batch_id).cast("long")
                )
            )
            ingest_log.append(tables, batch_id)
            previous_totals_df = totals_table.read(batch_id - 1) if batch_id else None
            totals_table.upsert(
                upload_totals_by_mall(
                    tables["verdicts"],
                    batch_df.filter(isnotnull(CUSTOMER_ID)),
                    previous_totals_df,
                ),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    return StreamingJob(
        start(files_and_new_customers_df, write_batch, output_dir, "append", every),
        totals_table.read,
    )
