"""Queries that save, validate and apply scoring models."""

from pyspark.sql import DataFrame, SparkSession

from segmill import limits
from segmill.operators import models, scoring
from segmill.operators.clustering.settings import Settings
from segmill.operators.personas import CENTER_COLUMNS
from segmill.plans import deployment
from segmill.queries.inputs import Inputs, resolve_output_dir
from segmill.runtime import collect_bounded
from segmill.schema import CLUSTER_FEATURES, CUSTOMER_ID, SEGMENT
from segmill.sinks.artifacts import ModelStore


def train_and_save_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save a model, then return the segments of the reloaded model."""
    inputs = Inputs(spark, data_dir)
    model = deployment.train_model(
        inputs.table("shoppers"), inputs.persona_rules(), settings
    )
    store = ModelStore(spark, resolve_output_dir(spark, output_dir, "model"))
    return models.model_segments(deployment.save_model(model, store)).selectExpr(
        SEGMENT,
        "z_income",
        "z_spending",
        *CENTER_COLUMNS,
        "persona_key",
        "scaler.median AS medians",
        "scaler.mean AS means",
        "scaler.scale AS scales",
        "algorithm",
        "model_version",
    )


def load_or_retrain_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each saved model twice; invalid models are retrained on the first load only."""
    inputs = Inputs(spark, data_dir)
    saved_models_df = inputs.table("saved_models")
    id_rows = collect_bounded(
        saved_models_df.select("model_id"), limits.REGISTER_ROWS, "models"
    )
    store = ModelStore(spark, resolve_output_dir(spark, output_dir, "scorers"))
    store.save(saved_models_df)

    def train():
        return deployment.train_model(inputs.table("shoppers"), inputs.persona_rules())

    model_ids = [row.model_id for row in id_rows]
    first_load_df = deployment.load_or_retrain_models(store, train, model_ids)
    second_load_df = deployment.load_or_retrain_models(store, train, model_ids)
    return second_load_df.join(
        first_load_df.selectExpr("model_id", "start AS first_start"), "model_id"
    ).selectExpr(
        "model_id",
        "first_start",
        "start AS second_start",
        "algorithm",
        "size(centers) AS n_centers",
        "scaler[0].mean AS income_mean",
        "scaler[1].mean AS spending_mean",
        "inertia",
    )


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each saved model and flag the live model used for scoring."""
    return models.audit_models(Inputs(spark, data_dir).table("saved_models"))


def score_new_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a segment, persona and strategy to each valid request using the live model."""
    inputs = Inputs(spark, data_dir)
    return deployment.score_requests(
        inputs.table("score_requests"),
        inputs.live_model(),
        resolve_output_dir(spark, output_dir, "scored"),
        inputs.table("persona_catalog"),
    )


def score_uploaded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each row of the uploaded files with the live model, including rows with missing or duplicate IDs."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "scored-files")
    files_df = inputs.table("upload_files")
    catalog_df = inputs.table("persona_catalog")
    scored_df = deployment.score_files(
        files_df, inputs.live_model(), catalog_df, output_path
    )
    score_columns = SEGMENT, "distance", "persona_key", "persona_name", "strategy"
    return scored_df.select(
        "file_id", "line_number", CUSTOMER_ID, "problems", *score_columns
    )


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the model that was live as of the request time."""
    inputs = Inputs(spark, data_dir)
    columns = [scoring.request_time().alias("made_at"), *CLUSTER_FEATURES]
    valid_df = scoring.get_valid_requests(inputs.table("score_requests"), columns)
    scored_df = scoring.score_as_of(valid_df, inputs.table("saved_models"), "made_at")
    return scored_df.select(
        "request_id", "model_id", SEGMENT, "distance", "persona_key"
    )


def refresh_model_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the live model's centers on the current customers, keeping segment IDs stable."""
    inputs = Inputs(spark, data_dir)
    return scoring.refit_centers(
        inputs.customers(CLUSTER_FEATURES), inputs.live_model()
    )


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by persona transition from the previous model to the live model."""
    inputs = Inputs(spark, data_dir)
    customers_df = inputs.customers(CLUSTER_FEATURES)
    latest_models = models.load_latest_models(inputs.table("saved_models"), 2)
    if len(latest_models) < 2:
        return scoring.count_persona_transitions(
            customers_df.limit(0), models.EMPTY_MODEL, models.EMPTY_MODEL
        )
    return scoring.count_persona_transitions(
        customers_df, old=latest_models[1], new=latest_models[0]
    )


def centers_in_original_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable model's centers as unscaled income and spending, with assigned customer counts."""
    inputs = Inputs(spark, data_dir)
    return scoring.count_customers_by_center(
        inputs.customers(CLUSTER_FEATURES), inputs.table("saved_models")
    )


def mall_persona_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mall's segment distribution under the live model with the chain-wide distribution."""
    inputs = Inputs(spark, data_dir)
    customers_df = inputs.customers(["mall_id", *CLUSTER_FEATURES])
    return scoring.segment_mix_by_mall(inputs.live_model().score(customers_df))
