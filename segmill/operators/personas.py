"""Map income and spending bands to personas and their catalog entries."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    nvl,
    try_element_at,
    when,
)

from segmill.functions.grades import assign_band
from segmill.operators.features import center_column
from segmill.operators.persona_texts import DEFAULT_CATALOG
from segmill.operators.relational.quantiles import describe
from segmill.runtime import collect_bounded, create_small_df, materialize
from segmill.schema import CLUSTER_FEATURES, RUN, SHORT_NAMES, TABLE_SCHEMAS

BANDS = ("low", "mid", "high")
FALLBACK_PERSONA = "mainstream"

# Maps (income band, spending band) to a persona key; unlisted pairs use FALLBACK_PERSONA.
DEFAULT_RULES = {
    ("low", "low"): "budget",
    ("low", "mid"): "budget",
    ("low", "high"): "impulsive",
    ("mid", "high"): "impulsive",
    ("high", "low"): "saver",
    ("high", "mid"): "saver",
    ("high", "high"): "vip",
}

CENTER_COLUMNS = tuple(map(center_column, CLUSTER_FEATURES))


@dataclass(frozen=True)
class PersonaRules:
    """Mapping from (income band, spending band) to persona key, with at most nine entries."""

    personas: Mapping[tuple[str, str], str]

    @classmethod
    def from_table(cls, rules: DataFrame) -> "PersonaRules":
        """Load rules from a table with ``income_band``, ``spending_band`` and ``persona_key`` columns."""
        valid_rules_df = rules.filter(
            f"income_band IN {BANDS} AND spending_band IN {BANDS}"
        )
        rows = collect_bounded(valid_rules_df, len(BANDS) ** 2, "persona rules")
        return cls(
            {(row.income_band, row.spending_band): row.persona_key for row in rows}
        )

    def classify(
        self, df: DataFrame, value_cols: Iterable[str] = CENTER_COLUMNS
    ) -> DataFrame:
        """Add both bands and ``persona_key``, based on the income and spending columns in ``value_cols``.

        ``df`` must include the band thresholds, as added by ``with_quartiles``.
        """
        band_cols = {
            f"{name}_band": assign_band(
                col(value_col), col(f"{name}_q1"), col(f"{name}_q3")
            )
            for name, value_col in zip(
                map(SHORT_NAMES.get, CLUSTER_FEATURES), value_cols, strict=True
            )
        }
        lookup_keys = lit([" ".join(pair) for pair in self.personas]).cast(
            "array<string>"
        )
        persona_map = map_from_arrays(
            lookup_keys, lit([*self.personas.values()]).cast("array<string>")
        )
        matched_persona = try_element_at(persona_map, concat_ws(" ", *band_cols))
        return df.withColumns(band_cols).withColumn(
            "persona_key", nvl(matched_persona, lit(FALLBACK_PERSONA))
        )


@dataclass(frozen=True)
class PersonaBook:
    """Persona rules and the persona catalog, which has one row of descriptive text per persona."""

    rules: PersonaRules
    catalog: DataFrame

    @classmethod
    def default(cls, spark: SparkSession) -> "PersonaBook":
        """Return the five built-in personas, for datasets without persona tables."""
        catalog = create_small_df(
            spark, DEFAULT_CATALOG, TABLE_SCHEMAS["persona_catalog"]
        )
        return cls(PersonaRules(DEFAULT_RULES), catalog)

    def name(
        self, df: DataFrame, value_cols: Iterable[str] = CENTER_COLUMNS
    ) -> DataFrame:
        """Classify rows and add the catalog columns, which are null for personas missing from the catalog."""
        persona_keys = [*self.rules.personas.values(), FALLBACK_PERSONA]
        return join_persona_catalog(
            self.rules.classify(df, value_cols), self.catalog, persona_keys
        )


def join_persona_catalog(
    df: DataFrame, catalog: DataFrame, persona_keys: Iterable[str]
) -> DataFrame:
    """Left join the catalog on ``persona_key``, broadcasting only the entries in ``persona_keys``."""
    filtered_catalog_df = catalog.filter(col("persona_key").isin(list(persona_keys)))
    return df.join(broadcast(filtered_catalog_df), "persona_key", "left")


def with_quartiles(df: DataFrame, statistics: Mapping[str, Row]) -> DataFrame:
    """Add the customer quartiles as band thresholds: ``income_q1``, ``income_q3`` and so on."""
    return df.withColumns(
        _quartile_columns(
            lambda feature, quartile: lit(statistics[feature][quartile]).cast("double")
        )
    )


def with_center_quartiles(centers: DataFrame) -> DataFrame:
    """Add band thresholds from the unweighted quartiles of each run's centers."""
    centers = materialize(centers).compact
    quartile_aggs = _quartile_columns(
        lambda feature, quartile: F.max(
            when(col("feature") == center_column(feature), col(quartile))
        )
    )
    stats_by_run = describe(centers, CENTER_COLUMNS, [RUN]).groupBy(RUN)
    return centers.join(
        stats_by_run.agg(
            *(agg_expr.alias(name) for name, agg_expr in quartile_aggs.items())
        ),
        RUN,
    )


def _quartile_columns(build_column: Callable[[str, str], Column]) -> dict[str, Column]:
    return {
        f"{SHORT_NAMES[feature]}_{quartile}": build_column(feature, quartile)
        for feature in CLUSTER_FEATURES
        for quartile in ("q1", "q3")
    }
