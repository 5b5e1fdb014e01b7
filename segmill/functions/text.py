"""Column expressions for display names and number formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    isnan,
    lit,
    map_from_arrays,
    regexp_replace,
    split,
    try_element_at,
    when,
)

from segmill.schema import NOISE

# Algorithm display names used in reports.
ALGORITHM_LABELS = {
    "kmeans": "K-Means",
    "agglomerative": "Agglomerative",
    "dbscan": "DBSCAN",
    "gmm": "Gaussian Mixture",
}


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to one decimal place."""
    return bround(part * 100.0 / total, 1)


def fixed(
    value: Column | str, digits: int = 1, flags: str = "", absent: str = "nan"
) -> Column:
    """Format a number rounded half-even to ``digits`` decimals; ``flags`` are printf flags such as + or a comma."""
    rounded = bround(value, digits)
    formatted = format_string(f"%{flags}.{digits}f", rounded)
    return when(rounded.isNotNull() & ~isnan(rounded), formatted).otherwise(absent)


def income_text(value: Column | str) -> Column:
    """Format an income given in thousands, e.g. $1,234.5k."""
    formatted = fixed(value, 1, ",", absent="")
    return when(formatted == "", "n/a").otherwise(format_string("$%sk", formatted))


def metric_text(value: Column | str, digits: int = 3) -> Column:
    """Format a quality metric for display, using a dash for null or NaN."""
    return fixed(value, digits, ",", absent="—")


def format_decimal(value: Column) -> Column:
    """Format a double as its shortest decimal string, with at least one decimal place and no exponent."""
    shortest = value.cast("string")
    expanded = regexp_replace(format_string("%.340f", value), r"(?<!\.)0+$", "")
    return when(shortest.contains("E"), expanded).otherwise(shortest)


def segment_label(segment: Column, name: Column | None = None) -> Column:
    """Return 'Noise' for the noise segment, otherwise ``name``, falling back to 'Segment <id>'."""
    default_label = concat(lit("Segment "), segment.cast("string"))
    label = default_label if name is None else coalesce(name, default_label)
    return when(segment == NOISE, "Noise").otherwise(label)


def algorithm_label(algorithm: Column) -> Column:
    """Format an algorithm name for display, e.g. agglomerative_ward becomes 'Agglomerative (ward)'."""
    parts = split(algorithm, "_", 2)
    labels = map_from_arrays(
        lit([*ALGORITHM_LABELS]), lit([*ALGORITHM_LABELS.values()])
    )
    family = coalesce(try_element_at(labels, parts[0]), parts[0])
    return concat_ws(" ", family, concat(lit("("), get(parts, 1), lit(")")))
