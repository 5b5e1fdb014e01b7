"""Running totals over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from segmill import limits
from segmill.runtime import Sized, checkpoint, target_parallelism

# Ranges are hash-partitioned across tasks, so the load is balanced only with several ranges per task.
_RANGES_PER_TASK = 4


def with_running_totals(
    table: Sized,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the sum over the group's preceding rows and the group total for each of ``sum_cols``.

    The new columns are ``<column>_before`` and ``<column>_total``. Keys must not be null, and
    ``order_cols`` must be unique within a group. If a group is too large for one task, the table is
    range-partitioned; each range is summed independently and offset by the subtotals of preceding ranges.
    """
    if (
        table.rows <= limits.WINDOW_ROWS
        or max_group_size(table.df, keys) <= limits.WINDOW_ROWS
    ):
        return table.compact.selectExpr(
            "*", *_window_sum_exprs(keys, order_cols, sum_cols)
        )

    num_ranges = max(
        _RANGES_PER_TASK * target_parallelism(table.df.sparkSession),
        table.rows // limits.TASK_ROWS,
    )
    partitioned = table.df.repartitionByRange(num_ranges, *keys, *order_cols)
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    range_keys = [*keys, "_range"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = subtotals.selectExpr(
        *range_keys, *_window_sum_exprs(keys, ["_range"], sum_cols)
    )
    running_sums = {
        f"{name}_before": expr(
            f"{name}_before + {_preceding_sum_sql(name, range_keys, order_cols)}"
        )
        for name in sum_cols
    }
    return (
        partitioned.join(offsets, range_keys).withColumns(running_sums).drop("_range")
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group by ``keys``, or 0 if ``df`` is empty."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _preceding_sum_sql(
    sum_col: str, keys: Sequence[str], order_cols: Sequence[str]
) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_cols)} {frame}"
    return f"coalesce(sum({sum_col}) OVER ({window}), 0)"


def _window_sum_exprs(
    keys: Sequence[str], order_cols: Sequence[str], sum_cols: Sequence[str]
) -> list[str]:
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    preceding_sums = [
        f"{_preceding_sum_sql(name, keys, order_cols)} AS {name}_before"
        for name in sum_cols
    ]
    return preceding_sums + [
        f"sum({name}) OVER ({partition_clause}) AS {name}_total" for name in sum_cols
    ]
