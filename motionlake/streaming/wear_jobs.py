"""Compute wear time from finalized one-minute windows, keeping state bounded as the feed runs.

The first stream counts readings per device and minute. Once the watermark passes a window, it is
finalized (sealed): appended to files and evicted from state. The second stream reads those files
as they are committed, and maintains the report per device and day.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window

from motionlake.functions.signal import all_not_null
from motionlake.functions.times import (
    DAY_MS,
    HOUR_MS,
    MILLISECOND,
    MINUTE_MS,
    floor_div,
    floor_to,
    utc_day,
)
from motionlake.operators.aggregates import ROW_COUNT
from motionlake.schema import SAMPLE_KEY
from motionlake.streaming.clock import (
    EVENT_TIME_COLUMN,
    GLOBAL_WATERMARK_CONF,
    Heartbeats,
    epoch_ms_to_event_time,
)
from motionlake.streaming.file_sink import TABLE_COLUMN, FileSink
from motionlake.streaming.job import Job, Running
from motionlake.streaming.sinks import upsert_table
from motionlake.streaming.state import pre_aggregate

SEALED = "sealed"
LATE = "late"
OVERTAKEN = "overtaken"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LatenessRule:
    """Thresholds for late, future-dated and out-of-order readings.

    A reading is late if it arrives more than ``grace_ms`` after its minute starts. It is invalid if
    its event time is more than ``lead_ms`` ahead of its arrival time.

    The feed should be ordered by arrival time to within ``disorder_ms``. Otherwise an on-time
    reading may be processed after its window is finalized. It is then counted in ``OVERTAKEN`` and
    reported with the late readings.
    """

    grace_ms: int = HOUR_MS
    lead_ms: int = 10 * MINUTE_MS
    disorder_ms: int = 5 * MINUTE_MS


def start_window_finalization(
    feed: DataFrame, job: Job, rule: LatenessRule = LatenessRule()
) -> Running:
    """Start the stream that finalizes one-minute windows.

    Each row is routed to one table of the job's ``FileSink``: counted in ``SEALED`` (the result) or
    ``OVERTAKEN`` (possibly several rows per minute), copied to ``LATE``, or written to
    ``QUARANTINE`` with a rejection reason.
    """
    event_time_ms = floor_div("creation_time", MILLISECOND)
    reason = when(~all_not_null(*SAMPLE_KEY, "arrival_time"), "no device or time").when(
        event_time_ms - rule.lead_ms > col("arrival_time"), "dated after its arrival"
    )
    valid_df = feed.filter(reason.isNull()).withColumn(
        "minute_start", floor_to(event_time_ms, MINUTE_MS)
    )
    is_late = col("arrival_time") > col("minute_start") + rule.grace_ms
    on_time_df = valid_df.filter(~is_late).select(
        "device",
        "minute_start",
        epoch_ms_to_event_time(event_time_ms).alias(EVENT_TIME_COLUMN),
    )
    # The grace period applies to arrival time, and the latest event time may be lead_ms ahead of it.
    delay_ms = rule.lead_ms + rule.grace_ms + rule.disorder_ms
    heartbeats = Heartbeats(feed.sparkSession, job)
    finalized_df = (
        heartbeats.watermarked(on_time_df, delay_ms)
        .groupBy("device", "minute_start", window(EVENT_TIME_COLUMN, "1 minute"))
        .agg(count("*").alias(ROW_COUNT))
        .drop("window")
    )
    unit_counts = on_time_df.withColumn(ROW_COUNT, lit(1).cast("long"))
    partial_counts = pre_aggregate(
        unit_counts, ["device", "minute_start"], **{ROW_COUNT: "sum"}
    )
    minute_end = epoch_ms_to_event_time(col("minute_start") + MINUTE_MS)
    tables = {
        SEALED: finalized_df,
        OVERTAKEN: heartbeats.overtaken(partial_counts, minute_end, delay_ms),
        LATE: valid_df.filter(is_late),
        QUARANTINE: feed.withColumn("reason", reason).filter("reason IS NOT NULL"),
    }
    sink = FileSink(feed.sparkSession, job)
    return Running(sink.start(tables, GLOBAL_WATERMARK_CONF), lambda: sink.read(SEALED))


def start_wear_time(
    feed: DataFrame, job: Job, rule: LatenessRule = LatenessRule()
) -> Running:
    """Start the finalization and report streams. For each device and UTC day, report the number of
    finalized minutes, their total and peak reading counts, and the number of late readings.
    """
    finalization = start_window_finalization(feed, job, rule)
    is_finalized = col(TABLE_COLUMN) == SEALED
    reading_count = coalesce(ROW_COUNT, lit(1))
    finalized_count = when(is_finalized, reading_count).otherwise(0)
    daily_df = (
        FileSink(feed.sparkSession, job)
        .stream(SEALED, OVERTAKEN, LATE)
        .groupBy("device", utc_day("minute_start", DAY_MS).alias("day"))
        .agg(
            count_if(is_finalized).alias("worn_minutes"),
            F.sum(finalized_count).alias("sealed_count"),
            F.max(finalized_count).alias("peak_count"),
            F.sum(reading_count - finalized_count).alias("late_count"),
        )
    )
    report_job = job.follower("report")
    return finalization.followed_by(
        lambda: upsert_table(daily_df, report_job, ["device", "day"])
    )
