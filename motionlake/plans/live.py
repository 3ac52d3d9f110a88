"""Streaming plans that process the live feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motionlake.schema import READING_SCHEMA
from motionlake.sources.dataset import Dataset
from motionlake.sources.parquet import read_parquet_stream
from motionlake.sources.replay import TableReplay
from motionlake.streaming import (
    fall_jobs,
    feed_jobs,
    merge_jobs,
    outage_jobs,
    timeline_jobs,
    wear_jobs,
)
from motionlake.streaming.clock import Heartbeats, drain_feed
from motionlake.streaming.job import MICRO_BATCH_TRIGGER, Job, Running

# Default query against the streaming result table `live_counts` (gt, model, reading_count).
LEADING_MODELS = """
SELECT gt, reading_count,
       reading_count / (SELECT sum(reading_count) FROM live_counts) AS share,
       leader.model AS top_model, leader.reading_count AS top_model_count
FROM (
  SELECT gt, sum(reading_count) AS reading_count,
         min_by(struct(model, reading_count), struct(-reading_count, model))
           FILTER (WHERE model IS NOT NULL) AS leader
  FROM live_counts GROUP BY gt
)
"""


def sql_over_live_results(
    spark: SparkSession, data_dir: str, question: str = LEADING_MODELS
) -> DataFrame:
    """Query ``live_counts`` with SQL. By default, return each activity's share and top model."""
    stream = Dataset(spark, data_dir).live_stream()
    feed_jobs.start_model_counts(stream, Job.fresh(spark, "live_counts")).wait()
    return spark.sql(question)


def live_vs_history_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and historical means at every cube level, including unmatched groups."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "live_vs_history_subtotals")
    return feed_jobs.start_cube_comparison(
        data.live_stream(), data.history(), job
    ).wait()


def live_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between live and historical means per activity, model and axis."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "live_drift_alerts")
    return feed_jobs.start_drift_alerts(data.live_stream(), data.history(), job).wait()


def live_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live outliers against the historical baseline for their activity and model."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "live_outlier_readings")
    return feed_jobs.start_outlier_alerts(
        data.live_stream(), data.history(), job
    ).wait()


def baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored baseline from the feed without rereading the history."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "baseline_refresh")
    return feed_jobs.start_baseline_refresh(
        data.live_stream(), data.history(), job
    ).wait()


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the history, keeping the latest version of each reading."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "history_upsert")
    return merge_jobs.start_history_upsert(
        data.live_stream(), data.history(), job
    ).wait()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live readings, regardless of how late duplicates and resends arrive."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "stream_dedup")
    return merge_jobs.start_deduplication(stream, job).wait()


def windowed_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late readings separately per activity in 10-minute event-time windows."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "windowed_activity_counts")
    return feed_jobs.start_window_counts(stream, job).wait()


def sliding_model_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean acceleration per model in 1-hour arrival-time windows sliding by 15 minutes."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "sliding_model_means")
    return feed_jobs.start_sliding_means(stream, job).wait()


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings using a 30-second inactivity gap."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "device_sessions")
    return timeline_jobs.start_sessions(stream, job).wait()


def device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest reading and whether it has been inactive for over a day."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "device_latest_state")
    return feed_jobs.start_device_state(stream, job).wait()


def live_activity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect activity transitions per device, accounting for late and corrected readings."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "live_activity_changes")
    return timeline_jobs.start_activity_changes(stream, job).wait()


def live_fall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hard impact by what follows: no motion, too few readings or more motion."""
    job = Job.fresh(spark, "live_fall_alerts", trigger=MICRO_BATCH_TRIGGER)
    running_job = fall_jobs.start_fall_alerts(
        Dataset(spark, data_dir).live_stream(), job
    )
    return drain_feed(running_job, Heartbeats(spark, job))


def sealed_wear_time(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Compute daily wear time per device from 1-minute windows finalized during streaming.

    The feed is replayed in arrival order, in ``loads`` batches of roughly equal size.
    """
    job = Job.fresh(spark, "wear_time", trigger=MICRO_BATCH_TRIGGER)
    return _replay_in_arrival_order(
        Dataset(spark, data_dir), wear_jobs.start_wear_time, job, loads
    )


def live_device_outages(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Detect device outages (no arrivals for over six hours) and their recovery times.

    The feed is replayed in arrival order, in ``loads`` batches. When it ends, every device is
    left with an open outage.
    """
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "device_outages", trigger=MICRO_BATCH_TRIGGER)
    return _replay_in_arrival_order(data, outage_jobs.start_outage_alerts, job, loads)


def _replay_in_arrival_order(
    data: Dataset, start: Callable[[DataFrame, Job], Running], job: Job, loads: int
) -> DataFrame:
    spark, live_df = data.spark, data.live()
    cutoffs = live_df.approxQuantile(
        "arrival_time", [i / loads for i in range(1, loads)], 0.01
    )
    with TableReplay(live_df, "arrival_time", cutoffs) as replay:
        running_job = start(
            read_parquet_stream(spark, replay.path, READING_SCHEMA), job
        )
        return drain_feed(running_job, Heartbeats(spark, job), replay.in_loads())


def cross_device_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find times when two of a user's devices report different activities."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "label_conflicts")
    return merge_jobs.start_label_conflicts(stream, job).wait()


def approx_distinct_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and device counts by activity and model, with subtotals."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "approx_distinct_cube")
    return feed_jobs.start_distinct_cube(stream, job).wait()


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter devices in the feed without keeping a counter per device."""
    stream = Dataset(spark, data_dir).live_stream()
    job = Job.fresh(spark, "approx_heavy_devices")
    return feed_jobs.start_heavy_devices(stream, job).wait()


def approx_weekly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active device counts across historical and live data."""
    data = Dataset(spark, data_dir)
    job = Job.fresh(spark, "approx_weekly_active_devices")
    return feed_jobs.start_active_devices(
        data.live_stream(), data.history(), job
    ).wait()
