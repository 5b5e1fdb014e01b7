"""Joins that tolerate skewed keys."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmill import limits
from segmill.runtime import Sized, spread, materialize, target_parallelism

# Number of values in a typical row.
_NARROW_ROW_WIDTH = 8

# Expected number of rows sampled per salt bucket (one task's worth of rows) when detecting skewed keys.
_SAMPLES_PER_SALT = 200


def lookup_join(
    facts: DataFrame,
    lookup: Sized,
    keys: Sequence[str],
    how: str = "inner",
    width: int = _NARROW_ROW_WIDTH,
    where: Column | None = None,
) -> DataFrame:
    """Inner or left join a large, possibly skewed fact table to a lookup table with few rows per key.

    ``lookup`` is broadcast if its rows, at ``width`` values each, fit within the broadcast threshold.
    Otherwise the skewed keys of ``facts`` are salted, so that no task receives all rows of a hot key.
    Rows match on equal ``keys`` and the optional join condition ``where``.
    """
    keys = list(keys)
    if lookup.rows * width <= limits.BROADCAST_VALUES:
        return _join(facts, broadcast(lookup.df), keys, how, where)

    skewed_keys = _find_skewed_keys(
        facts, keys, rows_per_salt=limits.TASK_ROWS * min(1, _NARROW_ROW_WIDTH / width)
    )
    if not skewed_keys.rows:
        return _join(facts, lookup.df.hint("merge"), keys, how, where)
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df, salt):
        return (
            df.join(broadcast(skewed_keys.df), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_facts = add_salt(facts, pmod(xxhash64(*facts.columns), num_salts))
    replicated_lookup = add_salt(lookup.df, explode(sequence(lit(0), num_salts - 1)))
    return _join(
        salted_facts, replicated_lookup.hint("merge"), [*keys, "_salt"], how, where
    ).drop("_salt")


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return each distinct row with its ``count``, partitioned for a join on ``key``; assumes few duplicates.

    Map-side aggregation would hold all rows of a file split in one task, however highly compressed the split is.
    So only rows with skewed keys are pre-aggregated, and post-shuffle tasks are sized to ``limits.TASK_ROWS`` rows.
    """
    num_partitions = max(
        target_parallelism(df.sparkSession), math.ceil(df.count() / limits.TASK_ROWS)
    )
    skewed_keys = _find_skewed_keys(df, [key], limits.TASK_ROWS)
    counts = df.selectExpr("*", "1L AS count")
    if skewed_keys.rows:
        broadcast_keys = broadcast(skewed_keys.df.select(col(key).alias("_hot")))
        is_skewed = col(key).eqNullSafe(col("_hot"))
        skewed_counts = (
            df.join(broadcast_keys, is_skewed, "left_semi").groupBy(*df.columns).count()
        )
        counts = counts.join(broadcast_keys, is_skewed, "left_anti").unionByName(
            skewed_counts
        )
    return (
        counts.repartition(num_partitions, key)
        .groupBy(*df.columns)
        .agg(F.sum("count").alias("count"))
    )


def _find_skewed_keys(facts: DataFrame, keys: list[str], rows_per_salt: float) -> Sized:
    """Return the keys with too many rows for one task, with their number of salt buckets in ``_salts``.

    Row counts are estimated from a sample; errors affect only partition balance, not correctness.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    num_salts = ceil(count("*") / (fraction * rows_per_salt)).alias("_salts")
    salts_per_key = (
        facts.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(num_salts)
    )
    return materialize(
        salts_per_key.where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(limits.SALTED_KEYS)
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return left.join(right, keys, how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    ).drop(*key_aliases.values())


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to selected pairs of bounded-size row blocks, without materializing row pairs.

    Each row has its ``block`` ID and, in ``partners``, the IDs of the blocks on the other side to pair
    with. Blocks are cogrouped only within equal ``keys``; the kernel is never called with an empty block.
    """
    cogroup_keys = [*keys, "left_block", "right_block"]
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def group_by_block_pair(df, block_col, partner_col):
        exploded = df.withColumnRenamed("block", block_col).withColumn(
            partner_col, explode("partners")
        )
        cast_df = exploded.withColumns(
            {name: col(name).cast("long") for name in (block_col, partner_col)}
        )
        return spread(cast_df.drop("partners"), *cogroup_keys).groupBy(*cogroup_keys)

    def apply_kernel(left_rows, right_rows):
        both_non_empty = left_rows.num_rows and right_rows.num_rows
        return kernel(left_rows, right_rows) if both_non_empty else empty_result

    left_groups = group_by_block_pair(left, "left_block", "right_block")
    # Re-alias the right side's columns to avoid ambiguous references when both sides are the same DataFrame.
    right_groups = group_by_block_pair(
        right.toDF(*right.columns), "right_block", "left_block"
    )
    return left_groups.cogroup(right_groups).applyInArrow(apply_kernel, schema)
