"""Monitoring views over score requests. Each is a single aggregation, so it works in both batch and streaming."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_pop,
    struct,
)

from segmill.operators.models import EMPTY_MODEL, ScoringModel
from segmill.operators.quality import is_within_ranges
from segmill.operators.scoring import request_time
from segmill.schema import CLUSTER_FEATURES, CUSTOMER_ID, INCOME, SEGMENT, SPENDING


@dataclass(frozen=True)
class AggregateView:
    """A view that applies ``aggregate`` to valid, deduplicated requests, producing rows unique on ``keys``."""

    aggregate: Callable[[DataFrame, ScoringModel], DataFrame]
    keys: Sequence[str]
    needs_centers: bool = True

    def works_with(self, model: ScoringModel) -> bool:
        """Return whether the model meets the view's requirements."""
        return model.can_score if self.needs_centers else model is not EMPTY_MODEL

    def of_table(self, requests: DataFrame, model: ScoringModel) -> DataFrame:
        """Compute the view over a batch of requests; the result is empty if the model is incompatible."""
        valid_df = select_view_inputs(requests).distinct()
        return self.aggregate(
            valid_df if self.works_with(model) else valid_df.limit(0), model
        )


def select_view_inputs(requests: DataFrame) -> DataFrame:
    """Filter to valid requests and select the columns that views need, without deduplicating."""
    as_of_col = request_time().alias("as_of")
    return requests.filter(is_within_ranges()).select(
        "request_id", CUSTOMER_ID, as_of_col, *CLUSTER_FEATURES
    )


def _latest_segments(valid: DataFrame, model: ScoringModel) -> DataFrame:
    latest_request = F.max(struct("as_of", "request_id", SEGMENT, "persona_key")).alias(
        "latest"
    )
    by_customer = model.score(valid.filter(isnotnull(CUSTOMER_ID))).groupBy(CUSTOMER_ID)
    latest_cols = [
        f"latest.{name}" for name in ("request_id", "as_of", SEGMENT, "persona_key")
    ]
    return by_customer.agg(latest_request, count("*").alias("requests")).select(
        CUSTOMER_ID, *latest_cols, "requests"
    )


def _daily_segments(valid: DataFrame, model: ScoringModel) -> DataFrame:
    by_day_and_segment = model.score(valid).groupBy(
        expr("date(as_of) AS request_day"), SEGMENT
    )
    return by_day_and_segment.agg(
        count("*").alias("requests"),
        avg(INCOME).alias("avg_income"),
        avg(SPENDING).alias("avg_spending"),
        avg("distance").alias("avg_distance"),
    )


def _daily_drift(valid: DataFrame, model: ScoringModel) -> DataFrame:
    feature_stats = [
        struct(
            lit(scaler.feature).alias("feature"),
            count(scaler.feature).alias("value_count"),
            count_if(isnull(scaler.feature)).alias("missing"),
            avg(scaler.feature).alias("day_mean"),
            stddev_pop(scaler.feature).alias("day_std"),
            ((avg(scaler.feature) - scaler.mean) / scaler.scale).alias("delta"),
        )
        for scaler in model.preparation.scalers
    ]
    daily_df = valid.groupBy(expr("date(as_of) AS request_day")).agg(
        array(*feature_stats).alias("features")
    )
    return daily_df.select("request_day", inline("features"))


# Per customer: the segment of their latest request and their request count.
LATEST_SEGMENTS = AggregateView(_latest_segments, [CUSTOMER_ID])

# Per day and segment: request count, average feature values and average distance to the center.
DAILY_SEGMENTS = AggregateView(_daily_segments, ["request_day", SEGMENT])

# Per day and feature: drift of the request mean from the training mean, in training standard deviations.
DAILY_DRIFT = AggregateView(
    _daily_drift, ["request_day", "feature"], needs_centers=False
)
