"""Data quality checks and column profiling that run before modeling."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from segmill.errors import (
    ColumnTypeError,
    DataError,
    EmptyTableError,
    MissingColumnsError,
)
from segmill.operators.relational.joins import count_duplicates
from segmill.runtime import materialize
from segmill.schema import (
    ATTRIBUTES,
    CUSTOMER_ID,
    GENRE,
    NUMERIC_FEATURES,
    RUN,
    VALID_RANGES,
)

# 2**14 registers give distinct counts a relative standard error of 0.8 percent.
_HLL_PRECISION = 14


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any of ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"These columns are missing: {', '.join(missing)}.")


def require_column_types(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> None:
    """Raise unless the ``numeric`` and ``categorical`` columns exist with numeric and string types, respectively."""
    require_columns(df, [*numeric, *categorical])
    expected_types = dict.fromkeys(numeric, NumericType) | dict.fromkeys(
        categorical, StringType
    )
    mismatched = [
        name
        for name, dtype in expected_types.items()
        if not isinstance(df.schema[name].dataType, dtype)
    ]
    if mismatched:
        raise ColumnTypeError(
            f"These columns hold the wrong kind of values: {', '.join(mismatched)}."
        )


def validate_customers(
    df: DataFrame,
    numeric: Sequence[str] = (CUSTOMER_ID, *NUMERIC_FEATURES),
    categorical: Sequence[str] = (GENRE,),
) -> DataFrame:
    """Return ``df`` if it is non-empty and has the expected schema; extra columns are allowed."""
    if df.select().isEmpty():
        raise EmptyTableError("The customer table has no rows.")
    require_column_types(df, numeric, categorical)
    return df


def require_consistent_customer_ids(df: DataFrame) -> DataFrame:
    """Return ``df`` if IDs are non-null and rows sharing an ID have identical attributes, as all jobs assume."""
    version_counts = (
        df.select(CUSTOMER_ID, *ATTRIBUTES).distinct().groupBy(CUSTOMER_ID).count()
    )
    if invalid_row := version_counts.filter(
        f"{CUSTOMER_ID} IS NULL OR count > 1"
    ).first():
        raise DataError(
            f"The customer id {invalid_row[CUSTOMER_ID]} does not stand for exactly one customer."
        )
    return df


def deduplicate_customers(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per customer with the ID and the given columns.

    Rows that share a customer ID are exact duplicates, so the other columns need not be read.
    Deduplicating on the ID alone lets a downstream join on it avoid another shuffle.
    """
    return customers.select(CUSTOMER_ID, *columns).dropDuplicates([CUSTOMER_ID])


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with the number of duplicates dropped in ``removed_copies``."""
    return df.groupBy(*df.columns).agg((count("*") - 1).alias("removed_copies"))


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact non-null, null and distinct counts."""
    return _build_column_summary(df, "distinct_values", count_distinct)


def summarize_columns_approx(df: DataFrame) -> DataFrame:
    """Like ``summarize_columns``, but compute a ``distinct_estimate`` by shuffling only HyperLogLog sketches."""

    def estimate_distinct(column):
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _HLL_PRECISION
        )
        # A merged sketch is estimated from its registers alone, so the self-union removes any row-order dependence.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return _build_column_summary(df, "distinct_estimate", estimate_distinct)


def range_violations() -> Column:
    """Return an array of the names of a record's out-of-range columns. Nulls are valid."""
    return array_compact(
        array(*(when(~_is_in_range(name), name) for name in VALID_RANGES))
    )


def is_within_ranges() -> Column:
    """Return a predicate for records with no range violations, in a form that supports predicate pushdown."""
    return reduce(Column.__and__, map(_is_in_range, VALID_RANGES))


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct out-of-range requests, with the violating columns listed in ``problems``."""
    return (
        requests.filter(~is_within_ranges())
        .distinct()
        .withColumn("problems", range_violations())
    )


def audit_labels(customers: DataFrame, labels: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile labels against the customer table for every registered or labeled run."""
    customer_ids = materialize(
        count_duplicates(customers.select(CUSTOMER_ID), CUSTOMER_ID).drop("count")
    )
    label_counts = count_duplicates(labels.select(RUN, CUSTOMER_ID), CUSTOMER_ID)
    joined = label_counts.join(
        customer_ids.df.withColumn("known", lit(True)), CUSTOMER_ID, "left"
    )
    run_counts = joined.groupBy(RUN).agg(
        expr("sum(count - 1) AS repeated_labels"),
        expr("count(known) AS matched"),
        expr("count_if(known IS NULL) AS unknown_customers"),
    )
    all_runs = run_counts.join(
        runs.select(RUN, lit(True).alias("registered")), RUN, "full"
    )
    return all_runs.fillna(0).selectExpr(
        RUN,
        "registered IS NOT NULL AS registered",
        "repeated_labels",
        "matched",
        f"{customer_ids.rows} - matched AS unlabeled",
        "unknown_customers",
        f"matched = {customer_ids.rows} AND unknown_customers = 0 AS aligned",
    )


def _is_in_range(name: str) -> Column:
    low, high = VALID_RANGES[name]
    return expr(f"{name} IS NULL OR ({name} >= {low} AND {name} <= {high})")


def _build_column_summary(
    df: DataFrame, distinct_alias: str, count_distinct_fn
) -> DataFrame:
    summaries = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(df[name]).alias("non_null"),
            count_if(df[name].isNull()).alias("missing"),
            count_distinct_fn(df[name]).alias(distinct_alias),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*summaries).alias("columns")).select(inline("columns"))
