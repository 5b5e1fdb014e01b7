"""Agreement between segmentations, measured by the adjusted Rand index (ARI).

Customers are first grouped by their label pattern, the combination of labels they received across
runs. Contingency tables for all run pairs are built from these few patterns, avoiding a self-join
on the labels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    sort_array,
    stddev_pop,
    struct,
    zeroifnull,
)

from segmill.functions.grades import stability_verdict
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import materialize
from segmill.schema import CUSTOMER_ID, RUN, SEGMENT

ARI_AGGREGATES = {
    "mean_ari": avg,
    "min_ari": F.min,
    "max_ari": F.max,
    "std_ari": stddev_pop,
}

_RUN_PAIR_KEYS = ["run_a", "run_b"]


def count_label_patterns(labels: DataFrame) -> DataFrame:
    """Return each distinct ``pattern`` of (run, segment) labels, with its customer count as ``weight``."""
    pattern = sort_array(collect_set(struct(RUN, SEGMENT))).alias("pattern")
    patterns = labels.groupBy(CUSTOMER_ID).agg(pattern)
    return patterns.groupBy("pattern").agg(count("*").alias("weight"))


def adjusted_rand_index(patterns: DataFrame) -> DataFrame:
    """Compute the ``ari`` of each run pair (``run_a``, ``run_b``) over their ``shared_customers``.

    Pair counts use exact decimals because they overflow 64-bit integers at a few billion customers.
    """
    label_pairs = (
        patterns.selectExpr("*", "posexplode(pattern) AS (place, a)")
        .selectExpr(
            "weight", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b"
        )
        .selectExpr(
            f"a.{RUN} AS run_a",
            f"b.{RUN} AS run_b",
            "a.segment AS in_a",
            "b.segment AS in_b",
            "weight",
        )
    )
    contingency = label_pairs.groupBy(*_RUN_PAIR_KEYS, "in_a", "in_b").agg(
        F.sum("weight").alias("weight")
    )
    grouping_sets = [
        [*_RUN_PAIR_KEYS, *label_cols]
        for label_cols in (["in_a", "in_b"], ["in_a"], ["in_b"], [])
    ]
    group_sizes = contingency.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("weight").alias("n")
    )

    def pair_count_sql(condition):
        return f"sum(CAST(n AS decimal(18, 0)) * CAST(n - 1 AS decimal(18, 0))) FILTER (WHERE {condition})"

    pair_counts = group_sizes.groupBy(*_RUN_PAIR_KEYS).agg(
        expr("max(n) AS shared_customers"),
        expr(f"{pair_count_sql('in_a IS NOT NULL AND in_b IS NOT NULL')} AS both"),
        expr(f"{pair_count_sql('in_a IS NOT NULL AND in_b IS NULL')} AS a"),
        expr(f"{pair_count_sql('in_a IS NULL AND in_b IS NOT NULL')} AS b"),
        expr(f"{pair_count_sql('in_a IS NULL AND in_b IS NULL')} AS total"),
    )
    numerator_sql = "double(`both`) * double(total - a - b + `both`) - double(a - `both`) * double(b - `both`)"
    denominator_sql = "double(a) * double(total - b) + double(b) * double(total - a)"
    return pair_counts.selectExpr(
        *_RUN_PAIR_KEYS,
        "shared_customers",
        f"nvl(try_divide(2 * ({numerator_sql}), {denominator_sql}), 1) AS ari",
    )


def stability(ari_scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the number of run ``pairs``, the mean, min, max and stddev of ``ari``, and a ``verdict``.

    All statistics are 0 when there are no pairs.
    """
    summary = ari_scores.groupBy(*keys).agg(
        count("ari").cast("int").alias("pairs"),
        *(
            zeroifnull(agg_fn("ari")).alias(name)
            for name, agg_fn in ARI_AGGREGATES.items()
        ),
    )
    return summary.withColumn("verdict", stability_verdict(col("mean_ari")))


def stability_by_key(labels: DataFrame, runs: DataFrame, key: str) -> DataFrame:
    """Return the number of ``runs`` and their ``stability`` for each value of ``key`` in the runs table."""
    run_lookup = materialize(runs.select(RUN, key))
    ari_scores = adjusted_rand_index(
        count_label_patterns(lookup_join(labels, run_lookup, [RUN]))
    )
    runs_a, runs_b = (
        run_lookup.df.withColumnRenamed(RUN, run_col) for run_col in _RUN_PAIR_KEYS
    )
    same_key_pairs = ari_scores.join(runs_a, "run_a").join(runs_b, ["run_b", key])
    run_counts = run_lookup.compact.groupBy(key).agg(
        count("*").cast("int").alias("runs")
    )
    return stability(run_counts.join(same_key_pairs, key, "left"), [key, "runs"])
