"""Validate a table of user-entered clustering settings and derive labels and keys in a single projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    isnull,
    lit,
    lower,
    sha2,
    substring,
    translate,
    when,
)

from segmill.functions.grades import max_segment_count
from segmill.functions.text import algorithm_label, format_decimal
from segmill.operators.clustering.settings import (
    COVARIANCE_TYPES,
    LINKAGES,
    METRICS,
    SETTINGS_BY_ALGORITHM,
    Settings,
)

# The settings that have a column in the config table.
TYPED_SETTINGS = (
    "n_clusters",
    "linkage",
    "metric",
    "eps",
    "min_samples",
    "covariance_type",
)


def check_configs(configs: DataFrame, n_customers: int) -> DataFrame:
    """Add ``algorithm_key``, ``problem`` (the first validation error) and ``max_k`` (the most segments to offer).

    Missing settings are filled with defaults, and settings the algorithm ignores are set to null. Valid configs
    get the same ``label`` and ``settings_key`` as ``Settings`` produces. Config tables do not support the cosine metric.
    """
    normalized_name = translate(lower("algorithm"), "-_ ", "")
    with_algorithm = configs.withColumn(
        "algorithm_key",
        when(normalized_name.isin(*SETTINGS_BY_ALGORITHM), normalized_name),
    )
    with_defaults = with_algorithm.withColumns(
        {
            name: when(
                _uses_setting(name), coalesce(name, lit(getattr(Settings, name)))
            )
            for name in TYPED_SETTINGS
        }
    )
    error_sql = f"""CASE WHEN algorithm_key IS NULL THEN 'unknown_algorithm'
                       WHEN n_clusters < 2 THEN 'too_few_clusters'
                       WHEN n_clusters >= {n_customers} THEN 'too_many_clusters'
                       WHEN linkage NOT IN {LINKAGES} THEN 'bad_linkage'
                       WHEN metric NOT IN {METRICS} THEN 'bad_metric'
                       WHEN linkage = 'ward' AND metric != 'euclidean' THEN 'bad_metric'
                       WHEN eps <= 0 OR isnan(eps) THEN 'bad_eps'
                       WHEN min_samples < 1 THEN 'bad_min_samples'
                       WHEN covariance_type NOT IN {COVARIANCE_TYPES} THEN 'bad_covariance' END"""
    is_valid = isnull("problem")
    return with_defaults.withColumn("problem", expr(error_sql)).withColumns(
        {
            "label": when(is_valid, _label()),
            "settings_key": when(is_valid, _key()),
            "max_k": max_segment_count(lit(n_customers)),
        }
    )


def _uses_setting(setting: str) -> Column:
    return col("algorithm_key").isin(
        *(family for family, used in SETTINGS_BY_ALGORITHM.items() if setting in used)
    )


def _text(setting: str) -> Column:
    if setting not in TYPED_SETTINGS:
        return lit(str(getattr(Settings, setting) or ""))
    return (
        format_decimal(col(setting))
        if setting == "eps"
        else col(setting).cast("string")
    )


def _label() -> Column:
    display_names = {
        "n_clusters": "k",
        "linkage": "linkage",
        "eps": "eps",
        "min_samples": "min_samples",
    }
    details = [
        concat(lit(f"{display_name}="), _text(name))
        for name, display_name in display_names.items()
    ]
    for name in ("metric", "covariance_type"):
        details.append(
            when(col(name) != getattr(Settings, name), concat(lit(f"{name}="), name))
        )
    return format_string(
        "%s (%s)", algorithm_label(col("algorithm_key")), concat_ws(", ", *details)
    )


def _key() -> Column:
    family = col("algorithm_key")
    serialized = (
        when(family == name, concat_ws(",", *map(_text, used)))
        for name, used in SETTINGS_BY_ALGORITHM.items()
    )
    return concat_ws("-", family, substring(sha2(coalesce(*serialized), 256), 1, 16))
