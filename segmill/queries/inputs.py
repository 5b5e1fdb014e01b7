"""Shared query inputs, read from a directory of tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size

from segmill.operators import profiles
from segmill.operators.customers import (
    CustomerBase,
    get_latest_run_labels,
    get_segment_members,
)
from segmill.operators.metrics.dispersion import LabeledPoints
from segmill.operators.metrics.selection import evaluate_runs
from segmill.operators.models import ScoringModel, live_model
from segmill.operators.personas import PersonaBook, PersonaRules, with_quartiles
from segmill.operators.quality import deduplicate_customers
from segmill.runtime import new_scratch_path
from segmill.schema import ATTRIBUTES, CLUSTER_FEATURES, RUN
from segmill.sources.tables import read_table_with_inferred_schema, read_table

log = logging.getLogger(__name__)

VECTOR_DIMS = 64


@dataclass(frozen=True)
class Inputs:
    """Accessors for the raw tables in ``data_dir`` and datasets derived from them, read on demand."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return read_table_with_inferred_schema(self.spark, self.data_dir, name)

    def customers(self, columns: Sequence[str]) -> DataFrame:
        """Return the deduplicated customers with the given columns."""
        return deduplicate_customers(self.table("shoppers"), columns)

    def base(self, extra_columns: Sequence[str] = ()) -> CustomerBase:
        """Return the customer base with its income and spending statistics."""
        return CustomerBase.of(self.table("shoppers"), extra_columns)

    def labels(self, active_only: bool = False) -> DataFrame:
        """Return the stored labels of all runs, or of the last finished run if ``active_only`` is set."""
        labels_df = self.table("run_labels")
        return (
            get_latest_run_labels(labels_df, self.table("past_runs"))
            if active_only
            else labels_df
        )

    def members(self, columns: Sequence[str], active_only: bool = False) -> DataFrame:
        """Return the stored run labels joined to the given customer columns."""
        return get_segment_members(self.labels(active_only), self.customers(columns))

    def segments(
        self, extra_columns: Sequence[str] = (), active_only: bool = False
    ) -> DataFrame:
        """Return the stored segments, including noise, with aggregates, centroids and band thresholds."""
        base = self.base(extra_columns)
        aggregates_df = profiles.aggregate_segments(
            get_segment_members(self.labels(active_only), base.customers)
        )
        return with_quartiles(
            profiles.with_centers(aggregates_df, base.statistics), base.statistics
        )

    def portraits(self, active_only: bool = False) -> DataFrame:
        """Return the stored segments, excluding noise, with profile descriptions and persona details."""
        segments_df = profiles.drop_noise(self.segments(ATTRIBUTES, active_only))
        return self.persona_book().name(profiles.with_descriptions(segments_df))

    def labeled_points(self) -> LabeledPoints:
        """Return the members of the stored runs as standardized points."""
        return LabeledPoints.of(
            get_segment_members(self.labels(), self.base().rows), len(CLUSTER_FEATURES)
        )

    def run_scores(self) -> DataFrame:
        """Compute the quality metrics of every registered run."""
        return evaluate_runs(
            self.labeled_points(), self.table("past_runs").select(RUN, "algorithm")
        )

    def persona_rules(self) -> PersonaRules:
        """Load the rules that map income and spending bands to personas."""
        return PersonaRules.from_table(self.table("persona_rules"))

    def persona_book(self) -> PersonaBook:
        """Load the persona rules together with the persona catalog."""
        return PersonaBook(self.persona_rules(), self.table("persona_catalog"))

    def live_model(self) -> ScoringModel:
        """Load the latest usable saved model."""
        return live_model(self.table("saved_models"))

    def vectors(self) -> DataFrame:
        """Return the embeddings that have exactly ``VECTOR_DIMS`` values, all finite, as ``features``."""
        features_expr = "CAST(embedding AS array<double>) AS features"
        vectors_df = self.as_stored("embeddings").selectExpr(
            "vec_id", "label", features_expr
        )
        is_finite = forall("features", lambda value: F.abs(value) < float("inf"))
        return vectors_df.filter((size("features") == VECTOR_DIMS) & is_finite)


def resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path on shared storage."""
    output_path = output_dir or new_scratch_path(spark, name)
    log.info("Writing %s to %s", name, output_path)
    return output_path
