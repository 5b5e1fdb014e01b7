"""Clean the raw customer table and build feature vectors."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from segmill.operators.customers import CustomerBase
from segmill.operators.features import Preparation
from segmill.operators.quality import (
    deduplicate_customers,
    deduplicate_rows,
    require_column_types,
    validate_customers,
)
from segmill.runtime import create_small_df, materialize
from segmill.schema import CUSTOMER_ID, GENRE, NUMERIC_FEATURES, SHORT_NAMES
from segmill.sinks.artifacts import preparation_to_df
from segmill.sinks.files import write_parquet, write_tables
from segmill.sinks.versions import VersionedFolder

log = logging.getLogger(__name__)


def clean_customers(shoppers: DataFrame, output_dir: str) -> DataFrame:
    """Drop exact duplicates and publish the table with a report of how many rows were removed."""
    spark = shoppers.sparkSession
    dedup_metrics = Observation()
    deduplicated = deduplicate_rows(shoppers).observe(
        dedup_metrics, expr("nvl(sum(removed_copies), 0) AS rows")
    )
    with VersionedFolder(spark, output_dir).publish() as path:
        customers = write_parquet(deduplicated, f"{path}/customers")
        _build_cleaning_report(spark, dedup_metrics.get["rows"]).write.parquet(
            f"{path}/report"
        )
    return customers


def build_feature_table(shoppers: DataFrame, output_dir: str) -> DataFrame:
    """Validate, deduplicate, impute and standardize, then publish the features and fitted preprocessor."""
    spark = shoppers.sparkSession
    base = CustomerBase.of(validate_customers(shoppers))
    scalers = {
        SHORT_NAMES[scaler.feature]: scaler for scaler in base.preparation.scalers
    }
    features = base.customers.select(
        CUSTOMER_ID,
        *(scaler.filled().alias(f"{name}_filled") for name, scaler in scalers.items()),
        *(scaler.scaled().alias(f"z_{name}") for name, scaler in scalers.items()),
    )
    tables = {
        "features": features,
        "preparation": preparation_to_df(spark, base.preparation),
        "report": _build_cleaning_report(spark, shoppers.count() - base.table.rows),
    }
    with VersionedFolder(spark, output_dir).publish() as path:
        return write_tables(tables, path)["features"]


def fit_customer_features(
    shoppers: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = (GENRE,),
) -> tuple[DataFrame, Preparation]:
    """Return one ``features`` vector per customer, along with the fitted preprocessor."""
    require_column_types(shoppers, numeric, categorical)
    customers = materialize(
        deduplicate_customers(shoppers, [*numeric, *categorical])
    ).compact
    preprocessor = Preparation.fit(customers, numeric, categorical)
    return (
        preprocessor.transform(customers).select(CUSTOMER_ID, "features"),
        preprocessor,
    )


def encode_customers(
    shoppers: DataFrame, output_dir: str, **feature_columns: Sequence[str]
) -> DataFrame:
    """Run ``fit_customer_features`` and publish the fitted preprocessor for reuse on new records."""
    spark = shoppers.sparkSession
    encoded, preprocessor = fit_customer_features(shoppers, **feature_columns)
    with VersionedFolder(spark, output_dir).publish() as path:
        preparation_to_df(spark, preprocessor).write.parquet(f"{path}/preparation")
    return encoded


def _build_cleaning_report(spark: SparkSession, removed_count: int) -> DataFrame:
    log.info("Removed %d exact copies of customer rows.", removed_count)
    return create_small_df(spark, [(removed_count,)], "removed_rows long")
