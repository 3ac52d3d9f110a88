"""A recorded dataset: one folder of Parquet tables that captures a period of operation."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motionlake import schema
from motionlake.sources.landing import LandingFolder
from motionlake.sources.parquet import read_parquet_stream
from motionlake.sources.replay import LandingReplay
from motionlake.sources.topics import FileTopic

TABLE_SCHEMAS = {
    "readings": schema.READING_SCHEMA,
    "live_readings": schema.READING_SCHEMA,
    "landing_lines": schema.LANDING_LINE_SCHEMA,
    "landing_files": schema.LANDING_FILE_SCHEMA,
    "commit_manifests": schema.COMMIT_MANIFEST_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "group_commits": schema.GROUP_COMMIT_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """A folder with a ``<table>.parquet`` file or directory for each table in ``TABLE_SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def history(self) -> DataFrame:
        return self.table("readings")

    def live(self) -> DataFrame:
        return self.table("live_readings")

    def live_stream(self, files_per_batch: int | None = None) -> DataFrame:
        path = self._path("live_readings")
        return read_parquet_stream(
            self.spark, path, schema.READING_SCHEMA, files_per_batch
        )

    def topic(self, name: str = schema.READINGS_TOPIC) -> FileTopic:
        return FileTopic(self.spark, self._path("topic_messages"), name)

    def recorded_lines(self, pattern: str) -> DataFrame:
        """Read ``landing_lines`` directly, filtered by a file name glob (supports only ``*``)."""
        regex = ".*".join(re.escape(part) for part in pattern.split("*"))
        return self.table("landing_lines").filter(
            col("file_name").rlike(rf"(?s)\A{regex}\z")
        )

    def landing_replay(self, listed_only: bool = False) -> LandingReplay:
        lines_df = self.table("landing_lines")
        listing_df = self.table("landing_files")
        return LandingReplay(lines_df, listing_df, listed_only)

    @contextmanager
    def landing_folder(self, **options) -> Iterator[LandingFolder]:
        """Yield a landing folder containing all files, passing ``options`` to ``LandingFolder``."""
        with self.landing_replay() as replay:
            replay.land(replay.waiting)
            yield replay.folder(**options)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
