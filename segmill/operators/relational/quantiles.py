"""Exact quartiles and moments, computed without collecting a group's values in memory.

Rows are first aggregated into value counts, which collapses duplicates. A running total over
those counts then gives the rank of each value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from segmill.operators.relational.running import with_running_totals
from segmill.runtime import Sized, materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def melt(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot ``features`` to long format with the keys, ``feature`` and ``value``, keeping nulls."""
    double_cols = [col(name).cast("double") for name in features]
    return df.select(*keys, *double_cols).unpivot(
        list(keys), list(features), "feature", "value"
    )


def describe(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute exact statistics for each feature, grouped by ``keys``, which must be non-null.

    Columns: the keys, ``feature``, ``present`` and ``missing`` counts, ``mean``, ``squares`` (the
    sum of squared deviations from the mean), ``min``, ``max``, and the linearly interpolated
    ``q1``, ``median`` and ``q3``.
    """
    return describe_from_counts(
        materialize(
            melt(df, keys, features).groupBy(*keys, "feature", "value").count()
        ),
        keys,
    )


def describe_from_counts(value_counts: Sized, keys: Sequence[str]) -> DataFrame:
    """Compute the ``describe`` statistics from a pre-aggregated ``count`` per ``feature`` and ``value``."""
    group_cols = [*keys, "feature"]
    weighted = value_counts.df.selectExpr(
        "*", "nvl2(value, count, 0) AS n", "count * value AS mass"
    )
    ranked = with_running_totals(
        value_counts.derive(weighted), group_cols, ["value"], ["n", "mass"]
    )
    agg_exprs = [
        "sum(n) AS present",
        "sum(count - n) AS missing",
        "if(count(value) = 1, max(value), max(try_divide(mass_total, n_total))) AS mean",
        "if(count(value) = 1, 0, sum(n * pow(value - try_divide(mass_total, n_total), 2))) "
        "AS squares",
        "min(value) AS min",
        "max(value) AS max",
        *(
            f"{_quantile_sql(probability)} AS {name}"
            for name, probability in _QUARTILES.items()
        ),
    ]
    return ranked.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def describe_approx(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    accuracy: int = 1_000,
) -> DataFrame:
    """Approximate ``describe`` in a single pass that shuffles only sketches.

    ``present``, ``min`` and ``max`` are exact; the quartiles have a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = ", ".join(map(str, _QUARTILES.values()))
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS present, "
        f"double(min({name})) AS min, double(max({name})) AS max, "
        f"percentile_approx(double({name}), array({probabilities}), {accuracy}) AS quartiles)"
        for name in features
    )
    stats_df = df.groupBy(*keys).agg(expr(f"array({structs_sql}) AS features"))
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(_QUARTILES)
    ]
    return stats_df.selectExpr(*keys, "inline(features)").selectExpr(
        "* EXCEPT (quartiles)", *quartile_exprs
    )


def _quantile_sql(probability: float) -> str:
    rank = f"{probability}D * (n_total - 1)"
    lower = f"max(if(n_before <= floor({rank}), value, NULL))"
    upper = f"max(if(n_before <= ceil({rank}), value, NULL))"
    return f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})"
