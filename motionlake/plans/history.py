"""Batch plans over historical readings: baseline, activity, device and signal analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from motionlake.analyses import (
    activities,
    baselines,
    curation,
    devices,
    faults,
    history,
    load,
    rhythms,
    signals,
)
from motionlake.operators.selection import PREVIEW_WIDTH, preview
from motionlake.operators.warping import Pattern
from motionlake.sources.dataset import Dataset
from motionlake.storage.scratch import make_unique_path

# Magnitudes for four steps at two steps per second, sampled at 10 Hz.
FOUR_STEPS = (10, 13, 12, 8, 6) * 4


def historical_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every numeric column per activity and model."""
    return baselines.compute_historical_means(Dataset(spark, data_dir).history())


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline magnitude per activity and model, removing outliers by sigma clipping."""
    return baselines.compute_sigma_clipped_stats(Dataset(spark, data_dir).history())


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the magnitude per activity and model."""
    return baselines.estimate_magnitude_quantiles(Dataset(spark, data_dir).history())


def model_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance of live from historical values, per model and axis."""
    dataset = Dataset(spark, data_dir)
    return baselines.compute_ks_distance(dataset.history(), dataset.live())


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, anomalies and ranges per column of the historical and live tables."""
    dataset = Dataset(spark, data_dir)
    return history.profile_tables(
        {name: dataset.table(name) for name in ("readings", "live_readings")}
    )


def history_daily_archive(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Archive the history to ``path`` by day, without exact duplicates, and summarise each day."""
    path = path or make_unique_path(spark, "daily_archive")
    return history.archive_by_day(Dataset(spark, data_dir).history(), path)


def latest_readings_preview(
    spark: SparkSession, data_dir: str, width: int | None = PREVIEW_WIDTH
) -> DataFrame:
    """Return the latest 20 live readings by arrival time. ``width=None`` disables truncation."""
    columns = ["arrival_time", "creation_time", "device", "user_name", "model", "gt"]
    newest_first = [desc_nulls_last(name) for name in columns]
    return preview(
        Dataset(spark, data_dir).live().select(*columns), newest_first, width=width
    )


def user_activity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distribution of readings by normalised activity label."""
    return activities.compute_activity_distribution(Dataset(spark, data_dir).history())


def top_stairs_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most stairs readings for each device model."""
    return activities.get_top_stair_users(Dataset(spark, data_dir).history())


def activity_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings into bouts: continuous periods of one activity."""
    return activities.sessionize_bouts(Dataset(spark, data_dir).history())


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between activities."""
    return activities.count_transitions(Dataset(spark, data_dir).history())


def daily_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds each user spent on each activity per day, across all their devices."""
    return activities.compute_daily_activity_time(Dataset(spark, data_dir).history())


def daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily sedentary, light, moderate and vigorous seconds from motion alone."""
    return activities.compute_daily_intensity(Dataset(spark, data_dir).history())


def step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps per device and day from acceleration peaks during on-foot activities."""
    return activities.count_daily_steps(Dataset(spark, data_dir).history())


def step_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's typical cadence in steps per minute, and its step variability."""
    return activities.compute_cadence(Dataset(spark, data_dir).history())


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise label corrections from resends, and their delay, over historical and live data."""
    dataset = Dataset(spark, data_dir)
    return activities.summarise_label_corrections(
        dataset.history().unionByName(dataset.live())
    )


def label_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute labels for unlabelled samples that lie between two samples of the same activity."""
    return activities.fill_label_gaps(Dataset(spark, data_dir).history())


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the delay from event time to arrival, per device model."""
    return devices.compute_delay_percentiles(Dataset(spark, data_dir).history())


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each device's readings arrive, to inform the watermark delay."""
    return devices.summarise_out_of_order_readings(Dataset(spark, data_dir).history())


def device_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's clock offset and drift per day, robust to late uploads."""
    return devices.estimate_clock_drift(Dataset(spark, data_dir).history())


def device_sampling_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's observed sampling interval, dropouts, lost readings and duplicates."""
    return devices.compute_sampling_health(Dataset(spark, data_dir).history())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a sensor kept reporting the same values."""
    return devices.find_stuck_runs(Dataset(spark, data_dir).history())


def device_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's offset from readings at rest, which should measure only gravity."""
    return devices.estimate_sensor_offsets(Dataset(spark, data_dir).history())


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users whose readings are not independent because they share devices."""
    dataset = Dataset(spark, data_dir)
    return devices.group_users_by_shared_devices(
        dataset.history().unionByName(dataset.live())
    )


def motion_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal statistics per device and two-second window."""
    return signals.compute_window_statistics(Dataset(spark, data_dir).history())


def resampled_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every device's signal to a common 10 Hz grid."""
    return signals.resample(Dataset(spark, data_dir).history())


def paired_device_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the samples of two devices worn simultaneously by the same user."""
    return signals.align_devices(Dataset(spark, data_dir).history())


def bout_fault_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity bouts that overlap a stuck sensor, dropout or spike, with overlap durations."""
    return faults.join_bouts_to_faults(Dataset(spark, data_dir).history())


def clean_bout_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bout's intervals over half a second from any sensor fault, with their sizes."""
    return faults.find_clean_intervals(Dataset(spark, data_dir).history())


def recording_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concurrent device count and samples per second over time, per model."""
    return load.compute_concurrent_load(Dataset(spark, data_dir).history())


def activity_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean motion spectrum and dominant frequency per activity and device model."""
    return rhythms.compute_activity_spectra(Dataset(spark, data_dir).history())


def motion_template_matches(
    spark: SparkSession,
    data_dir: str,
    template: Sequence[float] = FOUR_STEPS,
    limit: float = 5,
) -> DataFrame:
    """Find template matches in the magnitude signal, using DTW to allow small speed variations."""
    return rhythms.find_pattern_matches(
        Dataset(spark, data_dir).history(), Pattern(template, limit)
    )


def curated_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write one valid row per reading to ``path``, with clocks corrected and spellings normalised."""
    path = path or make_unique_path(spark, "curated_history")
    return curation.curate(Dataset(spark, data_dir).history(), path).kept


def feed_repeats_of_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live rows that exactly duplicate historical rows, with INTERSECT ALL semantics."""
    dataset = Dataset(spark, data_dir)
    return curation.deduplicate_delivery(dataset.history(), dataset.live()).in_both()


def feed_additions_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live rows missing from the history, so that appending loads no row twice."""
    dataset = Dataset(spark, data_dir)
    return curation.deduplicate_delivery(dataset.history(), dataset.live()).only_new()
