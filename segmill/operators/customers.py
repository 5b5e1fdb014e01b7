"""The cleaned customer base and segment membership for stored runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    inline,
    isnotnull,
    struct,
    to_date,
)

from segmill.operators.clustering.points import PointSet
from segmill.operators.features import (
    Preparation,
    compute_feature_statistics,
    build_scalers,
)
from segmill.operators.quality import deduplicate_customers, require_column_types
from segmill.runtime import Sized, materialize
from segmill.schema import CLUSTER_FEATURES, CUSTOMER_ID, RUN, SEGMENT, VISITS


@dataclass(frozen=True)
class CustomerBase:
    """Deduplicated, checkpointed customers with exact statistics for the clustering features."""

    table: Sized
    statistics: Mapping[str, Row]

    @classmethod
    def of(
        cls,
        raw_customers: DataFrame,
        keep: Sequence[str] = (),
        features: Sequence[str] = CLUSTER_FEATURES,
    ) -> "CustomerBase":
        """Deduplicate customers and compute statistics, reading only the ``features`` and ``keep`` columns."""
        require_column_types(raw_customers, [CUSTOMER_ID, *features], [])
        return cls.of_distinct(
            deduplicate_customers(
                raw_customers, list(dict.fromkeys([*keep, *features]))
            ),
            features,
        )

    @classmethod
    def of_distinct(
        cls, customers: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
    ) -> "CustomerBase":
        """Compute statistics without deduplicating, treating every row as a customer regardless of its id."""
        table = materialize(customers)
        return cls(table, compute_feature_statistics(table.compact, features))

    @property
    def customers(self) -> DataFrame:
        """The customers with their original, unscaled values."""
        return self.table.compact

    @cached_property
    def band_statistics(self) -> Mapping[str, Row]:
        """Income and spending statistics, used to name segments regardless of the features clustered on."""
        missing_features = [
            name for name in CLUSTER_FEATURES if name not in self.statistics
        ]
        all_statistics = {
            **self.statistics,
            **(
                compute_feature_statistics(self.customers, missing_features)
                if missing_features
                else {}
            ),
        }
        return {name: all_statistics[name] for name in CLUSTER_FEATURES}

    @cached_property
    def preparation(self) -> Preparation:
        """The imputation and scaling fitted on these customers."""
        return Preparation(build_scalers(self.statistics))

    @cached_property
    def rows(self) -> DataFrame:
        """The customers with their standardized ``features``."""
        return self.preparation.transform(self.customers)

    @cached_property
    def points(self) -> PointSet:
        """The distinct feature vectors, ready for clustering."""
        return PointSet.of(self.rows, dims=len(self.statistics))


def get_segment_members(labels: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each run's labels to customers, dropping duplicate labels and labels with no matching customer."""
    # Aggregate by the join key alone so the join reuses that shuffle. A customer has one label per run.
    labels_by_customer = labels.groupBy(CUSTOMER_ID).agg(
        collect_set(struct(RUN, SEGMENT)).alias("_labels")
    )
    value_columns = [name for name in customers.columns if name != CUSTOMER_ID]
    return labels_by_customer.join(customers, CUSTOMER_ID).select(
        CUSTOMER_ID, inline("_labels"), *value_columns
    )


def with_visits(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``visits``: the number of distinct days on which requests were received from each customer."""
    distinct_days = count_distinct(to_date("received_at")).alias(VISITS)
    visits = (
        requests.filter(isnotnull(CUSTOMER_ID)).groupBy(CUSTOMER_ID).agg(distinct_days)
    )
    return customers.join(visits, CUSTOMER_ID, "left").fillna(0, VISITS)


def get_latest_run_labels(labels: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the labels of the most recently finished run, using a literal filter to allow predicate pushdown."""
    latest_run = runs.orderBy(desc("finished_at"), RUN).select(RUN).first()
    return labels.filter(col(RUN) == (latest_run[RUN] if latest_run else None))
