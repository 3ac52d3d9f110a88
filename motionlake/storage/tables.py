"""Durable result tables stored as plain Parquet in versioned directories.

Each write is staged in a hidden directory and renamed to ``version=N``, so readers never see a
partial write. Streaming jobs use the batch ID as N. A replayed batch is skipped because its
directory already exists, which makes the sinks exactly-once. Like Spark's own checkpoints, this
requires atomic renames.
"""

import json
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, desc, lit
from pyspark.sql.types import StructType

from motionlake.operators.aggregates import top_n_per_key
from motionlake.session import create_empty_df
from motionlake.storage.location import Location

# Session config: seconds to retain a superseded directory so that in-flight reads can finish.
RETENTION_KEY = "spark.motionlake.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 6 * 60 * 60


class _Table:
    """Base class for versioned tables. Pass ``schema`` to allow reads before the first write.

    Disabling ``rebalance`` avoids a shuffle, but each task writes one file for every partition
    value in its input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._root = Location(spark, path)
        self._schema = schema
        self._own_folders: list[str] = []
        self._superseded_at: dict[str, float] = {}

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            schema_file = self._root / "_schema.json"
            if not schema_file.exists():
                raise FileNotFoundError(f"no table has been written to {self.path}")
            self._schema = StructType.fromJson(json.loads(schema_file.read_text()))
        return self._schema

    def has(self, version: int) -> bool:
        return (self._root / f"version={version}").exists()

    def versions(self, before: int | None = None) -> list[int]:
        all_versions = (
            int(folder.name.partition("=")[2])
            for folder in self._root.glob("version=*")
        )
        return sorted(
            version for version in all_versions if before is None or version < before
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def version_path(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def read_version(self, version: int) -> DataFrame:
        return self._scan([f"version={version}"])

    def _write(self, df: DataFrame, subdir: str) -> bool:
        target_dir = self._root / subdir
        if target_dir.exists():
            return False
        self._schema = df.schema
        (self._root / "_schema.json").create_once(self._schema.json())
        if self.partition_by and self._rebalance:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        staging_dir = target_dir.draft()
        df.write.partitionBy(*self.partition_by).parquet(staging_dir.path)
        staging_dir.move_to(target_dir)
        self._own_folders.append(subdir)
        return True

    def _scan(
        self, subdirs: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not subdirs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{subdir}" for subdir in subdirs]).select(
            *schema.names
        )

    def _retire(self, active_subdirs: Sequence[str]) -> None:
        """Delete superseded directories past retention, but only those this instance wrote."""
        now = time.monotonic()
        retention = float(
            self.spark.conf.get(RETENTION_KEY, str(DEFAULT_RETENTION_SECONDS))
        )
        for subdir in set(self._own_folders) - set(active_subdirs):
            if now - self._superseded_at.setdefault(subdir, now) >= retention:
                (self._root / subdir).remove()
                self._own_folders.remove(subdir)
                del self._superseded_at[subdir]


class SnapshotTable(_Table):
    """A table that is fully replaced by each write."""

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Write ``df`` as a new snapshot. Return False if the version already exists."""
        version = self.next_version() if version is None else version
        written = self._write(df, f"version={version}")
        self._retire(self._own_folders[-1:])
        return written

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(
            [f"version={version}" for version in self.versions(before)[-1:]]
        )

    def read_or_fill(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the latest snapshot, computing and writing one only if none exists."""
        if not self.versions():
            self.replace(compute())
        return self.read()


class AppendTable(_Table):
    """An append-only table whose directory can be read directly by any Parquet reader."""

    def append(self, df: DataFrame, version: int) -> bool:
        """Append ``df``. Return False if the version already exists."""
        return self._write(df, f"version={version}")

    def read(self) -> DataFrame:
        return self._scan([f"version={version}" for version in self.versions()])

    def create_view(self, name: str) -> bool:
        """Register the table as a temporary view and return whether it reflects later appends.

        Before the first write, this registers an empty placeholder view and returns False.
        """
        if not self.versions():
            self.read().createOrReplaceTempView(name)
            return False
        columns = ", ".join(f"`{column}`" for column in self.schema.names)
        query = f"SELECT {columns} FROM parquet.`{self.path}`"
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
        return True

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Treat the table as a changelog and return the latest row per key, by version."""
        subdirs = [f"version={version}" for version in self.versions()]
        if len(subdirs) < 2:
            return self._scan(subdirs)
        changelog_df = self._scan(
            subdirs, StructType(list(self.schema)).add("version", "long")
        )
        return top_n_per_key(changelog_df, keys, [desc("version")], 1).select(
            *self.schema.names
        )


class PartitionedTable(_Table):
    """A table where each write atomically overwrites the partitions present in its input.

    Partition columns must be non-null dates or integers. Concurrent writers are not supported.
    """

    # Partition-to-directory mapping, cached once this instance is the writer to avoid relisting.
    _folders: dict[str, str] | None = None

    def replace(self, df: DataFrame, version: int) -> bool:
        """Overwrite the partitions in ``df``. Return False if the version already exists."""
        if not self._write(df, f"version={version}"):
            return False
        written_dirs = self._listed(str(version))
        self._folders = (
            self._folders | written_dirs if self._folders else self._listed()
        )
        self._own_folders[-1:] = written_dirs.values()
        self._retire(list(self._folders.values()))
        return True

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions present in ``like``."""
        subdirs = self._folders or self._listed()
        if like is not None:
            partition_exprs = [
                concat(lit(f"{name}="), col(name)) for name in self.partition_by
            ]
            partitions = (
                like.select(concat_ws("/", *partition_exprs)).distinct().collect()
            )
            subdirs = {name: subdirs[name] for (name,) in partitions if name in subdirs}
        return self._scan(list(subdirs.values()))

    def _listed(self, version_glob: str = "*") -> dict[str, str]:
        """Map each partition to its directory in the latest matching version that contains it."""
        depth = len(self.partition_by)
        pattern = "/".join(
            [f"version={version_glob}", *(f"{name}=*" for name in self.partition_by)]
        )
        split_paths = [
            folder.path.split("/")[-depth - 1 :] for folder in self._root.glob(pattern)
        ]
        split_paths.sort(key=lambda parts: int(parts[0].partition("=")[2]))
        return {"/".join(parts[1:]): "/".join(parts) for parts in split_paths}
