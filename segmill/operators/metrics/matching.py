"""Compute metrics for rows against the summaries of all segments in the same run."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count
from pyspark.sql.types import StructType

from segmill import limits
from segmill.operators.relational.joins import lookup_join, map_block_pairs
from segmill.runtime import Sized, materialize, ensure_min_partitions
from segmill.schema import RUN, SEGMENT


def measure_targets_by_run(
    targets: Sized,
    summaries: Sized,
    dims: int,
    metric_fn: Callable[[pa.Table, pa.Table], Sequence[pa.Array]],
    identity: Sequence[str],
    figures: str,
) -> DataFrame:
    """Return each target's ``identity`` columns with the metrics computed by ``metric_fn``.

    ``metric_fn`` receives targets and summaries from one run, with the summaries sorted by segment,
    and returns one array per field of the DDL schema ``figures``. Summaries within the broadcast
    limit are collected and sent to every task. Otherwise both sides are hash-partitioned into
    blocks (summaries by segment), every pair of blocks in a run is evaluated, and each metric is
    reduced to its minimum across summary blocks.
    """
    metric_cols = StructType.fromDDL(figures).names
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in targets.df.select(*identity).dtypes),
            figures,
        ]
    )

    def compute_metrics(rows, run_summaries):
        return pa.table(
            [*rows.select(identity).columns, *metric_fn(rows, run_summaries)],
            names=[*identity, *metric_cols],
        )

    if summaries.rows * (dims + 4) > limits.BROADCAST_VALUES:
        left, right = _assign_blocks(targets.df, summaries, identity)
        partial_metrics = map_block_pairs(
            left,
            right,
            lambda a, b: compute_metrics(a, b.sort_by(SEGMENT)),
            schema,
            [RUN],
        )
        return partial_metrics.groupBy(*identity).agg(
            *(F.min(name).alias(name) for name in metric_cols)
        )

    summaries_by_run = _split_by_run(summaries.df.toArrow().sort_by(SEGMENT))

    def process_batches(batches):
        for batch in batches:
            for run, rows in _split_by_run(pa.table(batch)).items():
                yield from compute_metrics(rows, summaries_by_run[run]).to_batches()

    targets_df = (
        targets.compact
        if targets.rows <= limits.BLOCK_POINTS
        else ensure_min_partitions(targets.df)
    )
    return targets_df.mapInArrow(process_batches, schema)


def _split_by_run(table: pa.Table) -> dict[str, pa.Table]:
    return {
        run: table.filter(pc.equal(table[RUN], run))
        for run in table[RUN].unique().to_pylist()
    }


def _assign_blocks(
    targets: DataFrame, summaries: Sized, identity: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the ``block`` and ``partners`` columns required by ``map_block_pairs`` to both inputs."""

    def count_blocks(df, count_col):
        return df.groupBy(RUN).agg(
            ceil(count("*") / limits.BLOCK_POINTS).alias(count_col)
        )

    block_counts = materialize(
        count_blocks(targets, "blocks").join(count_blocks(summaries.df, "pages"), RUN)
    )

    def add_block_columns(df, hash_cols, block_count_col, partner_count_col):
        block_sql = (
            f"pmod(xxhash64({', '.join(hash_cols)}), {block_count_col}) AS block"
        )
        partners_sql = f"sequence(0, {partner_count_col} - 1) AS partners"
        return lookup_join(df, block_counts, [RUN]).selectExpr(
            *df.columns, block_sql, partners_sql
        )

    left = add_block_columns(targets, identity, "blocks", "pages")
    return left, add_block_columns(summaries.df, [SEGMENT], "pages", "blocks")
