"""Score requests and the customer base with saved models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
)

from segmill import limits
from segmill.functions.geometry import nearest_center_from_array
from segmill.operators.clustering.kmeans import refine_centers
from segmill.operators.clustering.points import PointSet
from segmill.operators.models import (
    IS_COMPLETE_CENTER,
    ScoringModel,
    model_segments,
    usable,
)
from segmill.operators.personas import CENTER_COLUMNS
from segmill.operators.quality import is_within_ranges
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, collect_bounded, create_small_df, materialize
from segmill.schema import CLUSTER_FEATURES, INCOME, SEGMENT, SPENDING

NO_PERSONA = "none"


def request_time() -> Column:
    """Return a request's event time: ``requested_at``, falling back to ``received_at``."""
    return coalesce("requested_at", "received_at")


def get_valid_requests(
    requests: DataFrame, columns: Sequence[str | Column]
) -> DataFrame:
    """Return the deduplicated in-range requests, shuffling only ``request_id`` and the given columns."""
    return requests.filter(is_within_ranges()).select("request_id", *columns).distinct()


def score_as_of(records: DataFrame, models: DataFrame, time_col: str) -> DataFrame:
    """Score each record with the latest usable model saved at or before its ``time_col`` timestamp.

    Adds ``model_id``, ``segment``, ``distance`` and ``persona_key``. The as-of join runs as an equi-join
    on the month, with each model exploded to one row per month of its validity interval.
    """

    def month_index_sql(column):
        return f"year({column}) * 12 + month({column})"

    # The model registry has only one row per saved model, so an unpartitioned window is safe.
    replaced_at_expr = (
        "lead(saved_at) OVER (ORDER BY saved_at, model_id) AS replaced_at"
    )
    months_expr = f"explode(sequence({month_index_sql('saved_at')}, {month_index_sql('nvl(replaced_at, saved_at)')})) AS month"
    model_months = (
        usable(models).selectExpr("*", replaced_at_expr).selectExpr("*", months_expr)
    )
    model_months = _flatten_models(
        model_months,
        ["saved_at", "replaced_at", "month"],
        last_month=expr("nvl(max(month), 0)"),
    )
    keyed_records = records.withColumn(
        "month",
        expr(
            f"least({month_index_sql(time_col)}, {model_months.figures['last_month']})"
        ),
    )
    is_active = expr(
        f"saved_at <= {time_col} AND (replaced_at IS NULL OR {time_col} < replaced_at)"
    )
    return _score_by_join(keyed_records, model_months, "month", is_active).selectExpr(
        *records.columns,
        "model_id",
        "nearest.segment",
        "sqrt(nearest.squared) AS distance",
        "get(personas, nearest.segment) AS persona_key",
    )


def count_customers_by_center(customers: DataFrame, models: DataFrame) -> DataFrame:
    """Return every usable model's centers in original units, with the count of ``customers`` nearest to each."""
    flat_models = _flatten_models(usable(models), [])
    model_rows = collect_bounded(
        flat_models.df.select("model_id"), limits.REGISTER_ROWS, "models"
    )
    model_ids = lit([row.model_id for row in model_rows]).cast("array<long>")
    feature_counts = (
        customers.groupBy(*CLUSTER_FEATURES)
        .count()
        .withColumn("model_id", explode(model_ids))
    )
    scored = _score_by_join(feature_counts, flat_models, "model_id").select(
        "model_id", "nearest.segment", "count"
    )
    segment_counts = scored.groupBy("model_id", SEGMENT).agg(
        F.sum("count").alias("customers")
    )
    centers = model_segments(usable(models)).select(
        "model_id", SEGMENT, *CENTER_COLUMNS
    )
    return centers.join(segment_counts, ["model_id", SEGMENT], "left").fillna(
        0, "customers"
    )


def count_persona_transitions(
    customers: DataFrame, old: ScoringModel, new: ScoringModel
) -> DataFrame:
    """Count customers for each pair of personas assigned by the ``old`` and ``new`` models."""
    persona_cols = [
        coalesce(model.persona(model.nearest()[SEGMENT]), lit(NO_PERSONA)).alias(name)
        for name, model in (("old_persona", old), ("new_persona", new))
    ]
    transitions = customers.groupBy(*persona_cols).agg(count("*").alias("customers"))
    return transitions.selectExpr(
        "*",
        "customers / sum(customers) OVER (PARTITION BY old_persona) AS share_of_old",
    )


def segment_mix_by_mall(scored: DataFrame) -> DataFrame:
    """Return each segment's percentage of each mall's customers alongside its chain-wide percentage."""
    mall_segments = scored.groupBy("mall_id", SEGMENT, "persona_key").agg(
        count("*").alias("customers"),
        avg(INCOME).alias("avg_income"),
        avg(SPENDING).alias("avg_spending"),
    )
    mall_segments = materialize(mall_segments, total=F.sum("customers"))
    chain_percentage = (
        F.sum("customers") * 100.0 / mall_segments.figures["total"]
    ).alias("chain_percentage")
    # Safe to broadcast: one row per model center.
    chain_mix = broadcast(mall_segments.compact.groupBy(SEGMENT).agg(chain_percentage))
    return (
        mall_segments.compact.filter("mall_id IS NOT NULL")
        .join(chain_mix, SEGMENT)
        .selectExpr(
            "mall_id",
            SEGMENT,
            "persona_key",
            "customers",
            "customers * 100D / sum(customers) OVER (PARTITION BY mall_id) AS mall_percentage",
            "chain_percentage",
            "avg_income",
            "avg_spending",
        )
    )


def refit_centers(customers: DataFrame, model: ScoringModel) -> DataFrame:
    """Run k-means on the current customers, warm-started from the model's centers, preserving segment IDs."""
    rows = []
    if model.can_score:
        points = PointSet.of(
            model.preparation.transform(customers),
            dims=len(CLUSTER_FEATURES),
            least_rows=0,
        )
        fit, iterations = refine_centers(points, model.centers)
        columns = (
            model.segments,
            fit.centers.tolist(),
            fit.members.tolist(),
            fit.inertias.tolist(),
        )
        rows = [(*row, iterations) for row in zip(*columns, strict=True)]
    schema = (
        "segment int, center array<double>, customers long, inertia double, rounds int"
    )
    centers = create_small_df(customers.sparkSession, rows, schema)
    original_cols = model.preparation.original_units(col("center"))
    return centers.select(SEGMENT, *original_cols, *centers.columns[2:])


def _flatten_models(
    models: DataFrame, extra_cols: Sequence[str], **metrics: Column
) -> Sized:
    """Flatten usable models into numeric arrays, with null coordinates for incomplete centers."""
    null_center = f"array_repeat(NULL, {len(CLUSTER_FEATURES)})"
    flat_models = models.selectExpr(
        "model_id",
        "personas",
        f"flatten(transform(centers, center -> if({IS_COMPLETE_CENTER}, center, {null_center}))) AS coordinates",
        *(f"scaler.{stat} AS {stat}s" for stat in ("median", "mean", "scale")),
        *extra_cols,
    )
    return materialize(
        flat_models, most_centers=expr("nvl(max(size(personas)), 0)"), **metrics
    )


def _score_by_join(
    records: DataFrame, models: Sized, join_key: str, where: Column | None = None
) -> DataFrame:
    """Left join records to ``_flatten_models`` output and add the matched model's ``nearest`` center."""
    max_centers = models.figures["most_centers"]
    scaled_features = [
        expr(f"(nvl({name}, medians[{axis}]) - means[{axis}]) / scales[{axis}]")
        for axis, name in enumerate(CLUSTER_FEATURES)
    ]
    nearest = nearest_center_from_array(
        "features", "coordinates", len(scaled_features), max_centers
    )
    joined = lookup_join(
        records, models, [join_key], "left", width=4 * max_centers + 16, where=where
    )
    return joined.withColumn("features", array(*scaled_features)).withColumn(
        "nearest", nearest
    )
