"""Versioned output directories with atomic commits.

Each write goes to a new numbered subdirectory, which becomes visible only once its commit marker
exists. An interrupted job therefore leaves the previous version current, a rerun supersedes it, and
nothing is ever deleted. Expiring old versions is left to the storage retention policy.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from segmill.errors import SettingsError, SourceNotFoundError
from segmill.sinks.files import write_tables

_COMMIT_MARKER = "_PUBLISHED"


class VersionedFolder:
    """A directory of numbered versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def versions(self, only: Iterable[int] | None = None) -> dict[int, str]:
        """Map published version numbers to their paths in ascending order, optionally filtered to ``only``."""
        dir_names = sorted(
            marker.getPath().getParent().getName() for marker in self._markers(only)
        )
        return {
            int(name[1:].partition("-")[0]): f"{self.path}/{name}" for name in dir_names
        }

    def latest(self) -> str:
        """Return the path of the latest published version."""
        return self._paths()[-1]

    def read_all(self, table: str) -> DataFrame:
        """Read a Parquet table across all versions of an append-only directory."""
        return self.spark.read.parquet(*(f"{path}/{table}" for path in self._paths()))

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version path and commit it if the block exits without an error.

        Streams pass their batch id as ``version`` so that replaying a batch is idempotent.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        # A later attempt at the same version sorts last and therefore takes precedence.
        path = f"{self.path}/v{version:010d}-{len(self._markers([version])):03d}{uuid.uuid4().hex[:8]}"
        yield path
        self._files.create(self._hadoop_path(f"{path}/{_COMMIT_MARKER}"), False).close()

    @contextmanager
    def publish_as(self, name: str) -> Iterator[str]:
        """Like ``publish``, but commit to the fixed path ``<folder>/<name>`` for external tools to read.

        The previous output is archived under ``_earlier``, which table readers skip.
        """
        target_path = f"{self.path}/{name}"
        unique_name = f"{name}-{uuid.uuid4().hex[:8]}"
        if self.has(name) and not self.has(f"{name}/{_COMMIT_MARKER}"):
            raise SettingsError(f"{target_path} exists and is not an earlier export.")
        staging_path = f"{self.path}/_drafts/{unique_name}"
        yield staging_path
        self._files.create(
            self._hadoop_path(f"{staging_path}/{_COMMIT_MARKER}"), False
        ).close()
        if self.has(name):
            self._files.mkdirs(self._hadoop_path(f"{self.path}/_earlier"))
            self._rename(target_path, f"{self.path}/_earlier/{unique_name}")
        self._rename(staging_path, target_path)

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._files.exists(self._hadoop_path(f"{self.path}/{name}"))

    def _markers(self, only: Iterable[int] | None) -> Sequence:
        pattern = (
            "v*"
            if only is None
            else "v{" + ",".join(f"{version:010d}" for version in only) + "}-*"
        )
        return (
            self._files.globStatus(
                self._hadoop_path(f"{self.path}/{pattern}/{_COMMIT_MARKER}")
            )
            or []
        )

    def _rename(self, src: str, dst: str) -> None:
        if not self._files.rename(self._hadoop_path(src), self._hadoop_path(dst)):
            raise OSError(f"Could not move {src} to {dst}.")

    def _paths(self) -> list[str]:
        paths = list(self.versions().values())
        if not paths:
            raise SourceNotFoundError(f"Nothing has been published in {self.path}.")
        return paths


class AppendLog:
    """Append-only tables with one version per load or batch. Versions are consecutive, starting at 0.

    Each block of ``merge_every`` versions is compacted into one version of a nested log, recursively.
    Readers therefore open only a few directories regardless of history length, and the original versions
    can expire once compacted.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 100):
        self._folder = VersionedFolder(spark, path)
        self._merge_every = merge_every

    def __len__(self) -> int:
        return self._contents()[0]

    def append(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Append rows to each table. Streams pass their batch id as ``version`` to make replays idempotent."""
        version = len(self) if version is None else version
        with self._folder.publish(version) as path:
            write_tables(tables, path)
        for block in range(
            self._merged_contents()[0], (version + 1) // self._merge_every
        ):
            paths = self._block(block).values()
            self._merged().append(
                {name: self._read(paths, name).hint("rebalance") for name in tables},
                block,
            )

    def read(self, table: str) -> DataFrame:
        """Read all rows appended to ``table``."""
        if not (paths := self._contents()[1]):
            raise SourceNotFoundError(
                f"Nothing has been published in {self._folder.path}."
            )
        return self._read(paths, table)

    def _contents(self) -> tuple[int, list[str]]:
        """Return the version count and the minimal list of directories covering all versions."""
        block, paths = self._merged_contents()
        while len(uncompacted := self._block(block)) == self._merge_every:
            block = block + 1
            paths = [*paths, *uncompacted.values()]
        return block * self._merge_every + len(uncompacted), [
            *paths,
            *uncompacted.values(),
        ]

    def _merged_contents(self) -> tuple[int, list[str]]:
        return self._merged()._contents() if self._folder.has("merged") else (0, [])

    def _merged(self) -> "AppendLog":
        return AppendLog(
            self._folder.spark, f"{self._folder.path}/merged", self._merge_every
        )

    def _block(self, block: int) -> dict[int, str]:
        return self._folder.versions(
            range(block * self._merge_every, (block + 1) * self._merge_every)
        )

    def _read(self, paths: Iterable[str], table: str) -> DataFrame:
        return self._folder.spark.read.parquet(*(f"{path}/{table}" for path in paths))


class UpsertTable:
    """A keyed, merge-on-read table that a stream updates by writing only the changed rows.

    A full snapshot is written every ``snapshot_every`` batches, so a reader merges at most that
    many versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ):
        self._folder = VersionedFolder(spark, path)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Batch ids must be consecutive, starting at 0."""
        df = updates_df.withColumn("_batch", lit(batch_id).cast("long"))
        if batch_id and batch_id % self._snapshot_every == 0:
            df = self._newest(df.unionByName(self._since_snapshot(batch_id - 1)))
        with self._folder.publish(batch_id) as path:
            df.write.parquet(f"{path}/rows")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each key as of batch ``as_of``, which defaults to the latest batch."""
        last_batch_id = (
            max(self._folder.versions(), default=None) if as_of is None else as_of
        )
        if last_batch_id is None:
            raise SourceNotFoundError(
                f"Nothing has been published in {self._folder.path}."
            )
        df = self._since_snapshot(last_batch_id)
        return (self._newest(df) if last_batch_id % self._snapshot_every else df).drop(
            "_batch"
        )

    def _since_snapshot(self, last_batch_id: int) -> DataFrame:
        batch_ids = range(
            last_batch_id - last_batch_id % self._snapshot_every, last_batch_id + 1
        )
        versions = self._folder.versions(batch_ids)
        return self._folder.spark.read.parquet(
            *(f"{versions[batch_id]}/rows" for batch_id in batch_ids)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), "_batch").alias("newest")
        return df.groupBy(*self._keys).agg(latest_row).select("newest.*")
