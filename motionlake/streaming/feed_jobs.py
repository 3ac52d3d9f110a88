"""Streaming aggregations over typed readings, and comparisons against historical data.

Uploads can be days late and some clocks are off by decades, so these jobs use no watermark and
never drop late readings. Historical aggregates are persisted on a job's first start.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
)

from motionlake.analyses import baselines, estimates
from motionlake.analyses.recognition import Classifier
from motionlake.analyses.signals import (
    WINDOW_KEYS,
    drop_sparse_windows,
    summarise_windows,
)
from motionlake.functions.times import (
    DAY_MS,
    HOUR_MS,
    MILLISECOND,
    MINUTE_MS,
    floor_div,
    floor_to,
)
from motionlake.operators.aggregates import ROW_COUNT, count_by, to_means, totals_by
from motionlake.operators.selection import drop_nulls, filter_valid_readings
from motionlake.schema import ACTIVITY_AND_MODEL, AXES, SAMPLE_KEY
from motionlake.storage.tables import SnapshotTable
from motionlake.streaming.job import Job, Running
from motionlake.streaming.sinks import (
    append_table,
    fold_table,
    replace_table,
    upsert_table,
)


def _get_or_create_history_snapshot(
    feed: DataFrame, job: Job, compute: Callable[[], DataFrame]
) -> DataFrame:
    return SnapshotTable(feed.sparkSession, job.path("history")).read_or_fill(compute)


def start_model_counts(feed: DataFrame, job: Job) -> Running:
    """Maintain running counts of readings per activity and model for SQL queries."""
    return replace_table(count_by(feed, ACTIVITY_AND_MODEL, ROW_COUNT), job)


def start_cube_comparison(feed: DataFrame, history: DataFrame, job: Job) -> Running:
    """Compare live and historical means at every level of the cube."""
    baseline_df = _get_or_create_history_snapshot(
        feed, job, lambda: baselines.compute_axis_totals(history)
    )
    totals_df = baselines.compute_axis_totals(feed)
    return replace_table(
        totals_df, job, lambda live_df: baselines.compare_cubes(live_df, baseline_df)
    )


def start_drift_alerts(
    feed: DataFrame,
    history: DataFrame,
    job: Job,
    min_readings: int = 20,
    limit: float = 0.5,
) -> Running:
    """Flag live means that drift over ``limit`` standard deviations, per activity, model and axis."""
    baseline_df = _get_or_create_history_snapshot(
        feed, job, lambda: baselines.compute_axis_baseline(history, min_readings)
    )
    totals_df = baselines.compute_axis_totals(drop_nulls(feed, *ACTIVITY_AND_MODEL))
    return replace_table(
        totals_df,
        job,
        lambda live_df: baselines.detect_drift(
            live_df, baseline_df, min_readings, limit
        ),
    )


def start_outlier_alerts(
    feed: DataFrame,
    history: DataFrame,
    job: Job,
    min_readings: int = 30,
    limit: float = 3,
) -> Running:
    """Alert on each reading whose magnitude is over ``limit`` standard deviations from baseline."""
    baseline_df = _get_or_create_history_snapshot(
        feed, job, lambda: baselines.compute_magnitude_baseline(history, min_readings)
    )
    return append_table(baselines.find_outliers(feed, baseline_df, limit), job)


def start_baseline_refresh(feed: DataFrame, history: DataFrame, job: Job) -> Running:
    """Incrementally update the historical means and standard deviations with each micro-batch."""

    def merge_batch(baseline_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return baselines.merge_baselines(
            baseline_df, baselines.compute_axis_moments(batch_df, live=True)
        )

    return fold_table(
        feed.select(*ACTIVITY_AND_MODEL, *AXES),
        job,
        lambda: baselines.compute_axis_moments(history, live=False),
        merge_batch,
        baselines.describe_baseline,
    )


def start_active_devices(feed: DataFrame, history: DataFrame, job: Job) -> Running:
    """Estimate daily and weekly active devices from one stored sketch per day."""

    def merge_batch(sketches_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return estimates.merge_daily_sketches(
            sketches_df, estimates.build_daily_sketches(batch_df)
        )

    return fold_table(
        feed.select(*SAMPLE_KEY),
        job,
        lambda: estimates.build_daily_sketches(history),
        merge_batch,
        estimates.active_devices,
    )


def start_distinct_cube(feed: DataFrame, job: Job) -> Running:
    """Estimate distinct users and devices by activity and model, with all subtotals."""
    return replace_table(
        estimates.build_distinct_sketches(feed), job, estimates.distinct_cube
    )


def start_heavy_devices(feed: DataFrame, job: Job) -> Running:
    """Track the feed's heavy-hitter devices. The state is a single sketch."""
    return replace_table(
        estimates.find_frequent_devices(feed), job, estimates.heavy_devices
    )


def start_window_counts(
    feed: DataFrame,
    job: Job,
    length_ms: int = 10 * MINUTE_MS,
    grace_ms: int = 10 * MINUTE_MS,
) -> Running:
    """Count readings per activity in tumbling windows of creation time.

    Readings that arrive over ``grace_ms`` after their window ends are counted separately and copied
    to the job's ``late`` table. Lateness depends on their own timestamps, not on processing time.
    """
    window_start = floor_to(floor_div("creation_time", MILLISECOND), length_ms)
    is_late = coalesce(
        col("arrival_time") > window_start + (length_ms + grace_ms), lit(False)
    )
    windowed_df = drop_nulls(feed, "creation_time").withColumns(
        {"window_start": window_start, "late": is_late}
    )
    keys = ["window_start", "gt"]
    counts_df = windowed_df.groupBy(*keys).agg(
        count_if(~col("late")).alias("on_time_count"),
        count_if("late").alias("late_count"),
    )
    return upsert_table(
        counts_df, job, keys, beside={"late": windowed_df.filter("late").drop("late")}
    )


def start_sliding_means(
    feed: DataFrame, job: Job, length_ms: int = HOUR_MS, slide_ms: int = 15 * MINUTE_MS
) -> Running:
    """Compute mean acceleration per model in sliding windows of arrival time."""
    if length_ms % slide_ms:
        raise ValueError("a window must be a whole number of slides long")
    keys = ["window_start", "model"]
    last_start = floor_to("arrival_time", slide_ms)
    window_starts = explode(
        sequence(last_start - (length_ms - slide_ms), last_start, lit(slide_ms))
    )
    windowed_df = filter_valid_readings(feed, "arrival_time").select(
        window_starts.alias("window_start"), "model", *AXES
    )
    return upsert_table(
        to_means(totals_by(windowed_df, keys), count=ROW_COUNT), job, keys
    )


def start_device_state(feed: DataFrame, job: Job, silence_ms: int = DAY_MS) -> Running:
    """Track each device's latest reading by creation time, and flag inactive devices.

    Inactivity is computed at read time against the latest arrival across all devices, so each
    batch only needs to upsert the devices it contains.
    """
    latest_reading = F.max(
        struct("creation_time", "arrival_time", "gt", "user_name", "model")
    )
    devices_df = (
        drop_nulls(feed, *SAMPLE_KEY)
        .groupBy("device")
        .agg(
            latest_reading.alias("newest"),
            count("*").alias(ROW_COUNT),
            F.max("arrival_time").alias("last_arrival"),
        )
        .select("device", "newest.*", ROW_COUNT, "last_arrival")
        .drop("arrival_time")
    )

    def flag_inactive_devices(df: DataFrame) -> DataFrame:
        latest_arrival = df.select(F.max("last_arrival")).scalar()
        is_inactive = col("last_arrival") < latest_arrival - silence_ms
        return df.withColumn("silent", coalesce(is_inactive, lit(True)))

    return upsert_table(devices_df, job, ["device"]).then(flag_inactive_devices)


def start_scoring(feed: DataFrame, classifier: Classifier, job: Job) -> Running:
    """Predict the activity for each window with enough readings, rescoring as more arrive."""

    def score_windows(summaries_df: DataFrame) -> DataFrame:
        predictions_df = classifier.predict(drop_sparse_windows(summaries_df))
        return predictions_df.select(*WINDOW_KEYS, "gt", "predicted_gt", "confidence")

    return upsert_table(summarise_windows(feed), job, WINDOW_KEYS, score_windows)
