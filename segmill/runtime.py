"""Spark utilities for checkpointing, small driver-side tables, partitioning and concurrent jobs."""

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmill import limits
from segmill.errors import DataError, SettingsError

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that outlives executors, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which is removed when
    the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="segmill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for jobs without an output directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class Sized:
    """A DataFrame with an upper bound on its row count (``rows``) and its observed metrics (``figures``)."""

    df: DataFrame
    rows: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def compact(self) -> DataFrame:
        """The DataFrame coalesced to a single partition if it is small enough, otherwise unchanged."""
        return (
            self.df.coalesce(1)
            if self.rows <= limits.SINGLE_PARTITION_ROWS
            else self.df
        )

    def derive(self, df: DataFrame, max_fanout: int = 1) -> "Sized":
        """Wrap a DataFrame derived from this one that has at most ``max_fanout`` rows per input row."""
        return Sized(df, self.rows * max_fanout)


def materialize(df: DataFrame, **figures: Column) -> Sized:
    """Checkpoint ``df``, computing its exact row count and the given aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in figures.items()]
    checkpointed_df = checkpoint(
        df.observe(observation, F.expr("count(1) AS rows"), *metric_exprs)
    )
    metrics = observation.get
    return Sized(checkpointed_df, metrics["rows"], metrics)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``DataError`` if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise DataError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or settings, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name; all must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small but CPU-intensive partitions."""
    return df.repartition(target_parallelism(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than there are cores; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def compute_in_tasks(
    spark: SparkSession, func: Callable[[Any], np.ndarray], items: Sequence
) -> list[np.ndarray]:
    """Apply ``func`` to each item in a separate Spark task and return each result as a flattened array."""
    if len(items) == 1:
        return [func(items[0]).ravel()]

    def compute_partition(batches):
        for batch in batches:
            for index in batch["id"].to_pylist():
                values = pa.array([func(items[index]).ravel()], pa.list_(pa.float64()))
                yield pa.record_batch({"id": [index], "values": values})

    tasks_df = spark.range(len(items), numPartitions=len(items))
    results = (
        tasks_df.mapInArrow(compute_partition, "id long, values array<double>")
        .toArrow()
        .sort_by("id")
    )
    return [entry.values.to_numpy() for entry in results["values"]]


def once(job: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize ``job`` across threads: the first call runs it, and concurrent calls wait for its result."""
    lock, cached_job = threading.Lock(), cache(job)

    def get_result():
        with lock:
            return cached_job()

    return get_result


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Submit independent jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(limits.CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def run_isolated(
    spark: SparkSession, jobs: Mapping[Hashable, Callable[[], Any]]
) -> tuple[dict, dict]:
    """Run named jobs concurrently; a failed job is logged and does not stop the others.

    Returns the results and the error messages as two dicts keyed by job name.
    """
    results, failures = {}, {}

    def run_job(name):
        try:
            results[name] = jobs[name]()
        except Exception as error:
            log.warning("%s failed: %s", name, error)
            failures[name] = str(error)

    run_concurrently(spark, [lambda name=name: run_job(name) for name in jobs])
    return {name: results[name] for name in jobs if name in results}, failures
