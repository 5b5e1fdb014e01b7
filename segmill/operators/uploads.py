"""Upsert uploaded customer records into the customer table and aggregate upload totals by mall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, struct

from segmill.schema import ATTRIBUTES, CUSTOMER_ID, GENRE, NUMERIC_FEATURES
from segmill.sources.uploads import STATUS_OK

# When a customer has several records, keep the one that sorts last by these columns.
_PRECEDENCE_COLUMNS = ("received_at", "file_id", "line")


def to_merge_schema(customers: DataFrame) -> DataFrame:
    """Convert a customer table to the initial target schema for ``upsert_lines``."""
    numeric_exprs = [f"double({name}) AS {name}" for name in NUMERIC_FEATURES]
    return customers.selectExpr(
        CUSTOMER_ID, "mall_id", GENRE, *numeric_exprs, "'kept' AS origin"
    )


def upsert_lines(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert uploaded rows by customer id, keeping the latest record and setting its ``origin``.

    Rows retain their source metadata, so the upsert is idempotent and independent of file order and
    batching. It runs as a single aggregation, so skewed ids are partially aggregated before the shuffle.
    """
    records = target.unionByName(
        updates.filter(isnotnull(CUSTOMER_ID)), allowMissingColumns=True
    )
    merged = records.groupBy(CUSTOMER_ID).agg(
        F.max(struct(*_PRECEDENCE_COLUMNS, "mall_id", *ATTRIBUTES)).alias("winner"),
        expr("count_if(origin != 'inserted') > 0 AS known"),
    )
    origin_expr = "CASE WHEN winner.file_id IS NULL THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END"
    return merged.selectExpr(CUSTOMER_ID, "winner.*", f"{origin_expr} AS origin")


def upload_totals_by_mall(
    file_statuses: DataFrame,
    new_customers: DataFrame,
    previous_totals: DataFrame | None = None,
) -> DataFrame:
    """Count accepted and rejected files, loaded rows and customers for each mall in ``file_statuses``.

    ``new_customers`` holds the (mall, customer id) pairs first seen in these files. If given,
    ``previous_totals`` are added to the counts.
    """
    is_accepted = f"verdict = '{STATUS_OK}'"
    file_counts = file_statuses.selectExpr(
        "mall_id",
        f"bigint({is_accepted}) AS files_accepted",
        f"bigint(NOT {is_accepted}) AS files_refused",
        f"if({is_accepted}, data_rows, 0) AS rows_loaded",
        "0L AS customers",
        f"if({is_accepted}, received_at, NULL) AS last_accepted_at",
        "true AS changed",
    )
    counts = file_counts.unionByName(
        new_customers.selectExpr("mall_id", "1L AS customers"), allowMissingColumns=True
    )
    if previous_totals is not None:
        counts = counts.unionByName(previous_totals, allowMissingColumns=True)
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("files_accepted", "files_refused", "rows_loaded", "customers")
    ]
    max_aggs = [F.max(name).alias(name) for name in ("last_accepted_at", "changed")]
    return (
        counts.groupBy("mall_id")
        .agg(*sum_aggs, *max_aggs)
        .filter("changed")
        .drop("changed")
    )
