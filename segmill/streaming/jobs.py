"""Helpers for starting restartable streaming queries with exactly-once output.

Offsets and state are checkpointed in the job's output directory. Each batch is published under its
batch id, so replaying a batch after a restart is idempotent.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from segmill.runtime import target_parallelism
from segmill.sinks.versions import UpsertTable

# Use the RocksDB state store so that state size is limited by executor disk rather than heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start queries one at a time, because each temporarily modifies the session config.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A running streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final_result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If it is unset, process the available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, _apply_state_store_defaults(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{output_dir}/_progress")


def start_upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], output_dir: str, every: str | None
) -> StreamingJob:
    """Upsert the changed rows of a streaming aggregation into an ``UpsertTable``."""
    table = UpsertTable(aggregated_df.sparkSession, output_dir, keys)
    return StreamingJob(
        start(aggregated_df, table.upsert, output_dir, "update", every), table.read
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a starting query copies the session config."""
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(target_parallelism(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
