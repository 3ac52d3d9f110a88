"""Event-time watermarks for stateful jobs, and heartbeats to advance them when a feed is idle."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    spark_partition_id,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from motionlake.functions.times import DAY_MS
from motionlake.storage.location import Location
from motionlake.streaming.job import Job, Running

EVENT_TIME_COLUMN = "event_time"
# Spark's initial watermark is the Unix epoch, so earlier rows would be dropped. Event times are
# shifted forward by this offset, which exceeds any clock skew.
EVENT_TIME_OFFSET_MS = 1_000_000 * DAY_MS
# End-of-stream sentinel, later than any timestamp in a feed.
END_MS = 4_000_000 * DAY_MS
# By default Spark drops late rows using the previous batch's watermark and evicts state using the
# current one. With this config both use the current one, the only one that GroupState exposes.
GLOBAL_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def to_event_time(timestamp: Column) -> Column:
    return timestamp_micros(unix_micros(timestamp) + EVENT_TIME_OFFSET_MS * 1000)


def epoch_ms_to_event_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to event time, clamping out-of-range values."""
    clamped_ms = least(
        greatest(epoch_ms, lit(-EVENT_TIME_OFFSET_MS)),
        lit(END_MS - EVENT_TIME_OFFSET_MS),
    )
    return timestamp_millis(clamped_ms + EVENT_TIME_OFFSET_MS)


def to_event_time_ms(epoch_ms: int) -> int:
    """Return the clamped event time in milliseconds, for GroupState timeouts and watermarks."""
    return min(max(epoch_ms + EVENT_TIME_OFFSET_MS, 0), END_MS)


@dataclass(frozen=True)
class Heartbeats:
    """Signals that a job's input is complete up to a given time. Any process may send them.

    Watermarks advance only on new rows, so without heartbeats the final timeouts would never fire.
    """

    spark: SparkSession
    job: Job

    def send(self, epoch_ms: int) -> None:
        """Mark the input as complete up to ``epoch_ms``.

        Call only when the job has read all earlier input, or will in its next batch.
        """
        (self._folder() / f"at{epoch_ms}").create_once(str(epoch_ms))

    def end(self) -> None:
        """Signal the end of the stream, expiring all pending timeouts. This is irreversible."""
        self.send(END_MS)

    def watermarked(
        self, stream: DataFrame, delay_ms: int, time_col: str = EVENT_TIME_COLUMN
    ) -> DataFrame:
        """Add a watermark driven by both ``time_col`` and the heartbeats."""
        raw_heartbeats_df = self.spark.readStream.text(
            self._folder().make_folder().path
        )
        heartbeat_time = timestamp_millis(
            col("value").cast("long") + EVENT_TIME_OFFSET_MS
        )
        heartbeats_df = raw_heartbeats_df.select(
            heartbeat_time.alias(time_col), heartbeat_time.alias("_beat")
        )
        combined_df = stream.unionByName(heartbeats_df, allowMissingColumns=True)
        watermarked_df = combined_df.withWatermark(time_col, f"{delay_ms} milliseconds")
        # observe() blocks predicate pushdown. Without it, Spark would push the filter below the
        # watermark and drop the heartbeats before they could advance it.
        observed_df = watermarked_df.observe(
            f"heartbeats_{uuid4().hex[:8]}", count("_beat").alias("count")
        )
        return observed_df.where("_beat IS NULL").drop("_beat")

    def never_late(
        self, stream: DataFrame, event_time: Column, delay_ms: int = 0
    ) -> DataFrame:
        """Add a watermark for a custom stateful operator without dropping late rows.

        Each row is duplicated. One copy advances the watermark using ``event_time``. The other
        has a null ``EVENT_TIME_COLUMN`` and is passed downstream.
        """
        duplicated_df = stream.withColumn(
            EVENT_TIME_COLUMN, explode(array(event_time, lit(None)))
        )
        return self.watermarked(duplicated_df, delay_ms).where(
            isnull(EVENT_TIME_COLUMN)
        )

    def overtaken(
        self, stream: DataFrame, event_time: Column, delay_ms: int
    ) -> DataFrame:
        """Return late rows, whose ``event_time`` was at or before the watermark when read.

        With ``GLOBAL_WATERMARK_CONF``, these are exactly the rows that Spark's built-in operators
        silently drop. No state is stored, but every row is shuffled, so reduce the input first.
        Integer columns must not contain nulls.
        """
        columns = stream.columns

        def select_late_rows(
            _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            for pdf in frames:
                yield pdf.loc[
                    pdf["_micros"] <= state.getCurrentWatermarkMs() * 1000, columns
                ]

        # Make the grouping key nullable, or its schema would change in batches with heartbeats.
        partition_id = nullif(spark_partition_id(), lit(-1))
        keyed_df = stream.withColumns(
            {"_micros": unix_micros(event_time), "_task": partition_id}
        )
        by_partition = self.never_late(keyed_df, event_time, delay_ms).groupBy("_task")
        return by_partition.applyInPandasWithState(
            select_late_rows,
            stream.schema.toNullable(),
            "unused int",
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def _folder(self) -> Location:
        return Location(self.spark, self.job.path("heartbeats"))


def drain_feed(
    running: Running, heartbeats: Heartbeats, loads: Iterable = (1,)
) -> DataFrame:
    """Process a running job's remaining input, expire its timeouts and return the result.

    When replaying a feed, the job catches up after each item in ``loads``.
    """
    try:
        for _ in loads:
            running.catch_up()
        heartbeats.end()
        return running.finish()
    finally:
        running.stop()
