"""Streaming job configuration and lifecycle: name, directory, trigger and state store settings."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from motionlake.operators.aggregates import SKETCH_AGG_CONF
from motionlake.session import overridden
from motionlake.storage.scratch import make_unique_path

# Process all available data in micro-batches, then stop.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# Run indefinitely, starting each batch as soon as the previous one ends and data is available.
MICRO_BATCH_TRIGGER = {"processingTime": "0 seconds"}

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Let AQE coalesce the partitions of a small cached batch so that it writes fewer files.
COALESCE_CACHED_BATCHES_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_START_LOCK = threading.Lock()


def processing_time_trigger(interval: str) -> dict[str, str]:
    """Return a trigger that runs at most one batch per interval, such as ``"30 seconds"``."""
    return {"processingTime": interval}


class StateSize(Enum):
    """How much state a query keeps between batches."""

    NONE = "none"
    # Low-cardinality keys such as labels and models. Tasks aggregate before the shuffle, so a few
    # partitions are enough, and each extra partition would add a state file per batch.
    FEW_GROUPS = "few groups"
    # Key cardinality grows with the data, so state is kept on disk rather than on the heap.
    MANY_GROUPS = "many groups"


@dataclass(frozen=True)
class Job:
    """A job's configuration. ``home`` holds its checkpoint and tables, which must stay together.

    ``state_partitions`` is fixed on the first run. It defaults to the session's shuffle
    partition count, or an eighth of that for ``StateSize.FEW_GROUPS``.
    """

    name: str
    home: str
    trigger: Mapping[str, object] = field(default_factory=lambda: AVAILABLE_NOW_TRIGGER)
    state_partitions: int | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, **kwargs) -> "Job":
        """Create a job with a new, unique home under the session's shared directory."""
        return cls(name, make_unique_path(spark, name), **kwargs)

    def path(self, subpath: str) -> str:
        return f"{self.home}/{subpath}"

    def follower(self, suffix: str) -> "Job":
        """Return a downstream job that consumes this job's output for as long as it runs."""
        return replace(
            self,
            name=f"{self.name}_{suffix}",
            home=self.path(suffix),
            trigger=MICRO_BATCH_TRIGGER,
        )

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        state_size: StateSize = StateSize.NONE,
        conf: Mapping[str, object] | None = None,
    ) -> StreamingQuery:
        named_writer = writer.queryName(self.name).option(
            "checkpointLocation", self.path("checkpoint")
        )
        conf = (
            COALESCE_CACHED_BATCHES_CONF
            | self._state_settings(spark, state_size)
            | dict(conf or {})
        )
        # A query copies the session config at startup, so jobs must start one at a time.
        with _START_LOCK, overridden(spark, conf):
            return named_writer.trigger(**self.trigger).start()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
        state_size: StateSize = StateSize.NONE,
    ) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return self.start(stream_df.sparkSession, writer, state_size)

    def _state_settings(
        self, spark: SparkSession, state_size: StateSize
    ) -> dict[str, object]:
        if state_size is StateSize.NONE:
            return {}
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if state_size is StateSize.FEW_GROUPS:
            num_partitions = max(shuffle_partitions // 8, 1)
            extra_conf = SKETCH_AGG_CONF
        else:
            num_partitions = shuffle_partitions
            extra_conf = ROCKSDB_STATE_CONF
        return {
            "spark.sql.shuffle.partitions": self.state_partitions or num_partitions,
            **extra_conf,
        }


class LateDataError(RuntimeError):
    """Late rows were dropped by the watermark and are missing from a job's result."""


@dataclass(frozen=True)
class Running:
    """A handle to a started job. ``result()`` reads its current output, even after it terminates.

    ``follower`` is a downstream query that stops once it has consumed all of this query's output.
    With ``needs_order``, the job fails rather than let the watermark silently drop late rows.
    """

    query: StreamingQuery
    result: Callable[[], DataFrame]
    follower: StreamingQuery | None = None
    needs_order: bool = False

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Running":
        """Return a handle to the same job that applies ``transform`` when its result is read."""
        return replace(self, result=lambda: transform(self.result()))

    def followed_by(self, start: Callable[[], "Running"]) -> "Running":
        """Start a downstream query and use its result as the job's result."""
        try:
            downstream = start()
        except BaseException:
            self.stop()
            raise
        return replace(self, result=downstream.result, follower=downstream.query)

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in filter(None, [self.query, self.follower]):
            # The first call may return early because of a source poll that began before it.
            query.processAllAvailable()
            query.processAllAvailable()

    def is_active(self) -> bool:
        """Return whether the job is still running. Raises if it failed."""
        if not self.query.isActive:
            self._settle()
            return False
        if self.follower and not self.follower.isActive:
            self.follower.awaitTermination()
        self._refuse_drops()
        return True

    def stop(self) -> None:
        for query in filter(None, [self.query, self.follower]):
            query.stop()

    def wait(self) -> DataFrame:
        """Wait for the job to terminate and return its result. Raises if it failed."""
        self._settle()
        return self.result()

    def finish(self) -> DataFrame:
        """Process all available input, stop the job and return its result."""
        try:
            self.catch_up()
        finally:
            self.stop()
        return self.wait()

    def _settle(self) -> None:
        try:
            self.query.awaitTermination()
            self.catch_up()
        finally:
            self.stop()
        self._refuse_drops()

    def _refuse_drops(self) -> None:
        """Raise ``LateDataError`` if ``needs_order`` is set and the watermark dropped rows.

        Checks all recent progress reports, since several batches may complete between calls.
        """
        for progress in self.query.recentProgress if self.needs_order else []:
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                raise LateDataError(
                    f"batch {progress.batchId} of {self.query.name} had rows from before its"
                    " watermark; allow for more disorder and start the job in a new home"
                )
