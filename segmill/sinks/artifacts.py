"""Persist fitted preprocessing parameters and scoring models as plain Parquet rows."""

import logging
import re
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from segmill.errors import NotFittedError, SourceNotFoundError
from segmill.operators.features import Encoder, Preparation, Scaler
from segmill.runtime import checkpoint, create_small_df
from segmill.schema import TABLE_SCHEMAS
from segmill.sinks.versions import VersionedFolder
from segmill.sources.tables import load

log = logging.getLogger(__name__)

# A saved model also stores its centers in original units, its inertia, and all its settings as JSON.
MODEL_SCHEMA = f"{TABLE_SCHEMAS['saved_models']}, original_centers array<array<double>>, inertia double, settings string"

# Spark, Parquet and Hadoop error messages that indicate a corrupt file rather than an inaccessible one.
_DAMAGE = re.compile(
    "is not a Parquet file|ParquetDecodingException|PARQUET_COLUMN_DATA_TYPE_MISMATCH|TProtocolException"
    "|ChecksumException|corrupted file"
)

_PREPARATION_SCHEMA = (
    "scalers array<struct<feature: string, median: double, mean: double, scale: double>>, "
    "encoders array<struct<feature: string, most_frequent: string, categories: array<string>>>, "
    "feature_names array<string>"
)


def preparation_to_df(spark: SparkSession, preparation: Preparation) -> DataFrame:
    """Return a single-row DataFrame with the fitted statistics, categories and ordered feature names."""
    fitted_params = asdict(preparation)
    row = (
        fitted_params["scalers"],
        fitted_params["encoders"],
        preparation.feature_names,
    )
    return create_small_df(spark, [row], _PREPARATION_SCHEMA)


def load_preparation(spark: SparkSession, output_dir: str) -> Preparation:
    """Load the latest ``Preparation`` published in a job's output directory."""
    try:
        path = f"{VersionedFolder(spark, output_dir).latest()}/preparation"
        row = load(
            spark.read.format("parquet").schema(_PREPARATION_SCHEMA), path
        ).first()
    except SourceNotFoundError as error:
        raise NotFittedError(
            f"No preparation has been fitted into {output_dir}."
        ) from error
    scalers = [Scaler(**entry.asDict()) for entry in row.scalers]
    return Preparation(scalers, [Encoder(**entry.asDict()) for entry in row.encoders])


class ModelStore:
    """A versioned store with one model per ``model_id``. Each save replaces the full set of models."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def save(self, models_df: DataFrame) -> None:
        """Publish the models as a new version that supersedes all previously saved models."""
        with self._folder.publish() as path:
            models_df.write.parquet(f"{path}/models")

    def load(self) -> DataFrame:
        """Load the saved models, or return an empty DataFrame if the store is missing or corrupt.

        Other errors are re-raised: the models may still be intact, so callers must not replace them.
        """
        reader = self._spark.read.format("parquet").schema(MODEL_SCHEMA)
        try:
            return checkpoint(load(reader, f"{self._folder.latest()}/models"))
        except (SourceNotFoundError, PySparkException, Py4JJavaError) as error:
            if not isinstance(error, SourceNotFoundError) and not _DAMAGE.search(
                str(error)
            ):
                raise
            log.warning("No readable models in %s: %s", self._folder.path, error)
            return create_small_df(self._spark, [], MODEL_SCHEMA)
