"""Scoring model lifecycle: training, saving, loading and batch scoring."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, when

from segmill import limits
from segmill.errors import DataError
from segmill.operators.clustering.dispatch import Clustering, cluster
from segmill.operators.clustering.settings import Settings
from segmill.operators.customers import CustomerBase
from segmill.operators.models import (
    MODEL_VERSION,
    USABLE,
    ScoringModel,
    live_model,
    model_segments,
    verdict,
)
from segmill.operators.personas import (
    CENTER_COLUMNS,
    PersonaRules,
    join_persona_catalog,
)
from segmill.operators.quality import (
    range_violations,
    get_rejected_requests,
    is_within_ranges,
)
from segmill.operators.scoring import get_valid_requests
from segmill.plans.experiments import compare_candidates
from segmill.plans.ingest import parse_uploads
from segmill.plans.segmentation import fitted_centers
from segmill.runtime import collect_bounded, create_small_df
from segmill.schema import CLUSTER_FEATURES, CUSTOMER_ID, SEGMENT
from segmill.sinks.artifacts import MODEL_SCHEMA, ModelStore
from segmill.sinks.files import write_tables
from segmill.sinks.versions import VersionedFolder

log = logging.getLogger(__name__)

# Model id used when the store serves a single scorer.
DEFAULT_MODEL_ID = 1


def train_model(
    customers: DataFrame, rules: PersonaRules, settings: Settings = Settings()
) -> DataFrame:
    """Fit any of the four clustering algorithms and return the model as a single-row DataFrame."""
    base = CustomerBase.of(customers)
    return _build_model_row(base, cluster(base.points, settings), rules)


def save_model(model: DataFrame, store: ModelStore) -> DataFrame:
    """Validate the model, overwrite the store with it, and return the reloaded model."""
    store.save(_require_usable(model))
    return _require_usable(store.load())


def load_or_retrain_models(
    store: ModelStore,
    train_fn: Callable[[], DataFrame],
    model_ids: Sequence[int] = (DEFAULT_MODEL_ID,),
) -> DataFrame:
    """Return each scorer's startup model, with a ``start`` column marking it as reused or retrained.

    Missing, corrupt or unusable models are replaced in the store with the row returned by
    ``train_fn``, which is called at most once. The next startup therefore reuses every model.
    """
    models = store.load()
    status_by_id = dict(
        collect_bounded(
            models.select("model_id", verdict()), limits.REGISTER_ROWS, "models"
        )
    )
    unusable_ids = [
        model_id for model_id in model_ids if status_by_id.get(model_id) != USABLE
    ]
    for model_id in unusable_ids:
        log.warning(
            "Retraining model %s: %s", model_id, status_by_id.get(model_id, "absent")
        )
    is_replaced = col("model_id").isin(unusable_ids)
    if unusable_ids:
        retrained = train_fn().withColumn(
            "model_id", explode(lit(unusable_ids).cast("array<long>"))
        )
        store.save(models.filter(~is_replaced).unionByName(_require_usable(retrained)))
        models = store.load()
    startup_status = when(is_replaced, "retrained").otherwise("reused")
    return models.filter(col("model_id").isin(list(model_ids))).withColumn(
        "start", startup_status
    )


def validate_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Publish deduplicated requests to ``valid`` or ``refused``, and return the rejected ones."""
    tables = {
        "valid": requests.filter(is_within_ranges()).distinct(),
        "refused": get_rejected_requests(requests),
    }
    with VersionedFolder(requests.sparkSession, output_dir).publish() as path:
        return write_tables(tables, path)["refused"]


def score_requests(
    requests: DataFrame,
    model: ScoringModel,
    output_dir: str,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Publish deduplicated requests to ``scored`` or ``refused``, and return the scored ones.

    If a persona ``catalog`` is given, scored requests are enriched with the persona name and strategy.
    """
    valid_requests = get_valid_requests(requests, [CUSTOMER_ID, *CLUSTER_FEATURES])
    scored = model.score(valid_requests).drop(*CLUSTER_FEATURES)
    if catalog is not None:
        scored = _with_advice(scored, model, catalog)
    with VersionedFolder(requests.sparkSession, output_dir).publish() as path:
        return write_tables(
            {"scored": scored, "refused": get_rejected_requests(requests)}, path
        )["scored"]


def score_files(
    files: DataFrame, model: ScoringModel, catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Score every data row of the uploaded CSV files, allowing missing or duplicate customer ids.

    Publishes valid rows to ``scored``, rejected rows with all their ``problems`` to ``refused``, and invalid
    files to ``quarantine``. Returns both scored and rejected rows with their ``file_id`` and ``line_number``,
    or an empty DataFrame if the model cannot score.
    """
    parsed = parse_uploads(files, optional=[CUSTOMER_ID])
    lines = parsed["lines"] if model.can_score else parsed["lines"].limit(0)
    lines = lines.withColumns(
        {"line_number": col("line").cast("long") + 1, "problems": range_violations()}
    )
    tables = {
        "scored": _with_advice(
            model.score(lines.filter(is_within_ranges())), model, catalog
        ).drop("line"),
        "refused": lines.filter(~is_within_ranges()).drop("line"),
        "quarantine": parsed["quarantine"],
    }
    with VersionedFolder(files.sparkSession, output_dir).publish() as path:
        written = write_tables(tables, path)
    return written["scored"].unionByName(written["refused"], allowMissingColumns=True)


def deploy_best_model(
    customers: DataFrame, requests: DataFrame, rules: PersonaRules, output_dir: str
) -> DataFrame:
    """Compare the default candidates, save the best model, and score requests with the saved model.

    Returns the best model's segments with the number of ``requests`` assigned to each.
    """
    base = CustomerBase.of(customers)
    comparison = compare_candidates(base, f"{output_dir}/comparison")
    store = ModelStore(customers.sparkSession, f"{output_dir}/model")
    saved_model = save_model(_build_model_row(base, comparison.best, rules), store)
    scored = score_requests(requests, live_model(saved_model), f"{output_dir}/requests")
    request_counts = scored.groupBy(SEGMENT).agg(count("*").alias("requests"))
    segments = model_segments(saved_model).withColumn(
        "candidate", lit(comparison.recommended)
    )
    return segments.join(request_counts, SEGMENT, "left").fillna(0, "requests")


def _with_advice(
    scored: DataFrame, model: ScoringModel, catalog: DataFrame
) -> DataFrame:
    return join_persona_catalog(scored, catalog, model.personas).select(
        *scored.columns, "persona_name", "strategy"
    )


def _build_model_row(
    base: CustomerBase, clustering: Clustering, rules: PersonaRules
) -> DataFrame:
    classified_centers = rules.classify(fitted_centers(base, clustering)).orderBy(
        SEGMENT
    )
    center_rows = collect_bounded(
        classified_centers, limits.REGISTER_ROWS, "centers in a model"
    )
    settings = asdict(clustering.settings) | {"n_clusters": clustering.n_clusters}
    model_row = (
        DEFAULT_MODEL_ID,
        datetime.now(UTC).replace(tzinfo=None),
        MODEL_VERSION,
        clustering.settings.family,
        settings,
        [asdict(scaler) for scaler in base.preparation.scalers],
        [row.center for row in center_rows],
        [row.persona_key for row in center_rows],
        [[row[name] for name in CENTER_COLUMNS] for row in center_rows],
        clustering.inertia,
        json.dumps(settings),
    )
    return create_small_df(classified_centers.sparkSession, [model_row], MODEL_SCHEMA)


def _require_usable(model: DataFrame) -> DataFrame:
    (status,) = model.select(verdict()).first() or ("absent",)
    if status != USABLE:
        raise DataError(f"The trained model cannot be used: {status}.")
    return model
