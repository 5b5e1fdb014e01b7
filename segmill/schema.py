"""Column names, constants and table schemas shared by all jobs."""

CUSTOMER_ID = "customer_id"
GENRE = "genre"
AGE = "age"
INCOME = "annual_income"
SPENDING = "spending_score"
VISITS = "visits"

NUMERIC_FEATURES = (AGE, INCOME, SPENDING)
CLUSTER_FEATURES = (INCOME, SPENDING)
ATTRIBUTES = (GENRE, *NUMERIC_FEATURES)

# Feature abbreviations used in output columns such as income_mean or spending_delta.
SHORT_NAMES = {AGE: "age", INCOME: "income", SPENDING: "spending"}

# Maps each column to its header in customer CSV files.
CSV_HEADERS = {
    CUSTOMER_ID: "CustomerID",
    GENRE: "Genre",
    AGE: "Age",
    INCOME: "Annual Income (k$)",
    SPENDING: "Spending Score (1-100)",
}

# Inclusive (min, max) bounds for validating new customer records.
VALID_RANGES = {AGE: (10, 100), INCOME: (1, 200), SPENDING: (1, 100)}

# A run is one segmentation of the customers. Its segment IDs start at 0.
RUN = "run_key"
SEGMENT = "segment"
RUN_SEGMENT = [RUN, SEGMENT]
NOISE = -1

_ATTRIBUTE_TYPES = "genre string, age int, annual_income double, spending_score int"

TABLE_SCHEMAS = {
    # Customer records. Rows with the same customer_id are exact duplicates.
    "shoppers": f"customer_id bigint, mall_id bigint, {_ATTRIBUTE_TYPES}, notes string",
    # Records submitted for scoring. Rows with the same request_id are exact duplicates.
    "score_requests": (
        "request_id bigint, customer_id bigint, mall_id bigint, "
        f"requested_at timestamp_ntz, received_at timestamp_ntz, {_ATTRIBUTE_TYPES}"
    ),
    # Uploaded customer lists as raw CSV, one row per file.
    "upload_files": (
        "file_id bigint, mall_id bigint, file_name string, received_at timestamp_ntz, content string"
    ),
    # Segment labels from past runs. Rows with the same (customer_id, run_key) are exact duplicates.
    "run_labels": "customer_id bigint, run_key string, segment int",
    # Registry of past runs and their parameters.
    "past_runs": (
        "run_key string, algorithm string, n_clusters int, eps double, min_samples int, "
        "random_state int, finished_at timestamp_ntz"
    ),
    # Scoring models. The centers and personas arrays are indexed by segment ID.
    "saved_models": (
        "model_id bigint, saved_at timestamp_ntz, model_version string, algorithm string, "
        "config struct<n_clusters: int, linkage: string, eps: double, min_samples: int>, "
        "scaler array<struct<feature: string, median: double, mean: double, scale: double>>, "
        "centers array<array<double>>, personas array<string>"
    ),
    # Raw, unvalidated clustering configs entered by analysts.
    "candidate_configs": (
        "config_id bigint, algorithm string, n_clusters int, linkage string, metric string, "
        "eps double, min_samples int, covariance_type string"
    ),
    # Display text for each persona, one row per persona_key.
    "persona_catalog": (
        "persona_key string, persona_name string, description string, strategy string, "
        "interpretation string, opportunity string, marketing string, retention string"
    ),
    # Persona lookup table, at most one row per (income_band, spending_band).
    "persona_rules": "income_band string, spending_band string, persona_key string",
}
