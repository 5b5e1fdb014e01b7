"""Survival function of the F distribution, which Spark SQL does not provide."""

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Beyond this many within-group degrees of freedom, the distribution changes by less than
# the rounding error of the log-gamma terms.
_MAX_DEGREES_OF_FREEDOM = 1e8


def f_survival_function(
    ratio: Column, between_dof: Column, within_dof: Column
) -> Column:
    """Return the probability that an F-distributed variable with the given degrees of freedom exceeds ``ratio``."""

    @pandas_udf("double")
    def survival_udf(
        ratios: pd.Series, between: pd.Series, within: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(_f_survival_scalar, ratios, between, within), dtype="float64"
        )

    return survival_udf(ratio, between_dof, within_dof)


def _f_survival_scalar(ratio: float, between: float, within: float) -> float:
    if math.isinf(ratio):
        return 0.0
    within = min(within, _MAX_DEGREES_OF_FREEDOM)
    return _incomplete_beta(
        within / (within + between * ratio), within / 2, between / 2
    )


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function using the continued fraction in DLMF 8.17.22."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    use_symmetry = x > (a + 1) / (a + b + 2)
    if use_symmetry:
        x, a, b = 1 - x, b, a
    fraction = 1.0
    for m in range(200 + 4 * math.isqrt(int(min(a, b))), -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    value = math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
    return 1 - value if use_symmetry else value
