"""Unsupervised segmentation of recordings using change point detection."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from motionlake.functions.times import MILLISECOND, SECOND, floor_div, floor_to
from motionlake.operators.selection import filter_valid_readings
from motionlake.operators.timeline import (
    IS_ORIGINAL,
    runs,
    slice_window,
    repartition_by_slice,
)
from motionlake.schema import AXES, SAMPLE_KEY

# Change points fall on frame boundaries, each scored on CONTEXT_LENGTH of signal on either side.
FRAME_LENGTH = 500 * MILLISECOND
CONTEXT_LENGTH = 2 * SECOND
MAX_SAMPLE_GAP = 3 * SECOND
MIN_CONTEXT_SAMPLES = 5
# Sensor noise variance in (m/s^2)^2. Smaller differences do not count as a change in motion.
NOISE_VARIANCE = 0.05
# Per-axis limit of human motion in m/s^2. Readings are clipped to it when scoring change points.
SPIKE_THRESHOLD = 25.0
# A change point needs a contrast above MIN_CONTRAST + SIGNIFICANCE_FACTOR / samples, where
# SIGNIFICANCE_FACTOR is the AIC penalty for the six extra parameters. MIN_CONTRAST must stay below
# the contrast of the weakest real transition, from walking to stairs.
MIN_CONTRAST = 0.1
SIGNIFICANCE_FACTOR = 12.0

_CAPPED_COLUMNS = tuple(f"capped_{axis}" for axis in AXES)
_SUMS, _CAPPED_SUMS = (
    ("samples", *(f"{stat}_{axis}" for axis in axes for stat in ("sum", "squares")))
    for axes in (AXES, _CAPPED_COLUMNS)
)


def segment_signals(
    readings: DataFrame, spike_threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Split each device's signal into segments of stable orientation and intensity.

    At each frame boundary, fitting a separate Gaussian to either side is compared with fitting one
    to both. The contrast measures the log-likelihood gain per sample, so it does not depend on
    the sampling rate. A segment ends at a contrast peak or a gap in the data. ``contrast`` is the
    score of the change point that starts the segment, or null at the start of a recording.
    Values are clipped to ``spike_threshold`` for scoring only; the reported means and standard
    deviations use unclipped values.
    """
    scored = _with_change_points(_aggregate_frames(readings, spike_threshold))
    segments = runs(
        scored.withColumn("opening", when(col("is_cut"), col("contrast"))),
        ["device"],
        "frame",
        MAX_SAMPLE_GAP,
        cut="is_cut",
        sums=[*_SUMS, "opening"],
        extremes=["first", "last"],
    )
    totals = {name: col(name) for name in _SUMS}
    return segments.select(
        "device",
        col("min_first").alias("start_time"),
        col("max_last").alias("end_time"),
        col("samples").alias("sample_count"),
        *[(col(f"sum_{axis}") / col("samples")).alias(f"avg_{axis}") for axis in AXES],
        *[sqrt(_variance(totals, axis)).alias(f"sd_{axis}") for axis in AXES],
        col("opening").alias("contrast"),
    )


def _aggregate_frames(readings: DataFrame, spike_threshold: float) -> DataFrame:
    capped = [
        least(greatest(axis, lit(-spike_threshold)), lit(spike_threshold))
        for axis in AXES
    ]
    values = dict(zip([*AXES, *_CAPPED_COLUMNS], [*AXES, *capped]))
    means = [avg(value).alias(name) for name, value in values.items()]
    samples = (
        filter_valid_readings(readings, *SAMPLE_KEY).groupBy(*SAMPLE_KEY).agg(*means)
    )
    return samples.groupBy(
        "device", floor_to("creation_time", FRAME_LENGTH).alias("frame")
    ).agg(
        F.min("creation_time").alias("first"),
        F.max("creation_time").alias("last"),
        count("*").alias("samples"),
        *[F.sum(name).alias(f"sum_{name}") for name in values],
        *[F.sum(col(name) * col(name)).alias(f"squares_{name}") for name in values],
    )


def _variance(totals: dict[str, Column], axis: str) -> Column:
    mean = totals[f"sum_{axis}"] / totals["samples"]
    return greatest(
        totals[f"squares_{axis}"] / totals["samples"] - mean * mean, lit(0.0)
    )


def _with_change_points(frames: DataFrame) -> DataFrame:
    # Order by frame index, not time, so the lookback cannot overflow at the minimum timestamp.
    base_window = slice_window(["device"], floor_div("frame", FRAME_LENGTH))
    context_frames = CONTEXT_LENGTH // FRAME_LENGTH
    context_windows = {
        "before": base_window.rangeBetween(-context_frames, -1),
        "after": base_window.rangeBetween(0, context_frames - 1),
    }
    slices = repartition_by_slice(
        frames, ["device"], "frame", before=2 * CONTEXT_LENGTH, after=2 * CONTEXT_LENGTH
    )
    rolling_sums = slices.withColumns(
        {
            f"{side}_{name}": F.sum(name).over(window)
            for side, window in context_windows.items()
            for name in _CAPPED_SUMS
        }
    )
    before, after = (
        {name: col(f"{side}_{name}") for name in _CAPPED_SUMS}
        for side in context_windows
    )
    combined = {name: before[name] + after[name] for name in _CAPPED_SUMS}

    def compute_gaussian_cost(totals: dict[str, Column]) -> Column:
        log_variances = [
            log(_variance(totals, axis) + NOISE_VARIANCE) for axis in _CAPPED_COLUMNS
        ]
        return totals["samples"] * reduce(operator.add, log_variances)

    gain = (
        compute_gaussian_cost(combined)
        - compute_gaussian_cost(before)
        - compute_gaussian_cost(after)
    ) / combined["samples"]
    has_min_samples = least(before["samples"], after["samples"]) >= MIN_CONTEXT_SAMPLES
    scored = rolling_sums.withColumn("contrast", when(has_min_samples, gain))

    contrast = col("contrast")
    max_before, max_after = (
        F.max(contrast).over(window) for window in context_windows.values()
    )
    is_peak = (contrast > coalesce(max_before, lit(0.0))) & (contrast >= max_after)
    is_significant = contrast > MIN_CONTRAST + SIGNIFICANCE_FACTOR / combined["samples"]
    return (
        scored.withColumn("is_cut", coalesce(is_peak & is_significant, lit(False)))
        .filter(IS_ORIGINAL)
        .select(*frames.columns, "contrast", "is_cut")
    )
