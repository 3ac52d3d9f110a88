"""Spectral analysis and pattern matching on acceleration magnitude."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    pmod,
    posexplode,
)

from motionlake.analyses.signals import GRID_STEP, interpolate_to_grid
from motionlake.functions.signal import magnitude
from motionlake.functions.times import SECOND, floor_div
from motionlake.operators.aggregates import ROW_COUNT
from motionlake.operators.selection import filter_valid_readings
from motionlake.operators.spectrum import periodograms
from motionlake.operators.warping import Pattern, find_best_matches
from motionlake.schema import ACTIVITY_AND_MODEL, SAMPLE_KEY

# Frequencies in cycles per minute, covering slow swaying through sprinting.
MOTION_FREQUENCIES = range(30, 181, 6)


def compute_activity_spectra(
    readings: DataFrame,
    frequencies: Sequence[int] = MOTION_FREQUENCIES,
    window_length: int = 4 * SECOND,
    min_readings: int = 16,
) -> DataFrame:
    """Average the magnitude's spectral power over device windows per activity, model and frequency.

    Actual sample timestamps are used, so models with different sampling rates are comparable.
    ``dominant`` flags each group's peak frequency; ties go to the lowest frequency.
    """
    frequencies = sorted(frequencies)
    valid_readings = filter_valid_readings(readings, *SAMPLE_KEY, *ACTIVITY_AND_MODEL)
    window_spectra = periodograms(
        valid_readings.withColumn("window", floor_div("creation_time", window_length)),
        [*ACTIVITY_AND_MODEL, "device", "window"],
        pmod("creation_time", lit(window_length)) / SECOND,
        magnitude(),
        [frequency / 60 for frequency in frequencies],
    ).filter(col(ROW_COUNT) >= min_readings)
    mean_powers = array(*[avg(col("powers")[i]) for i in range(len(frequencies))])
    mean_spectra = window_spectra.groupBy(*ACTIVITY_AND_MODEL).agg(
        count("*").alias("window_count"), mean_powers.alias("means")
    )
    peak_index = array_position("means", array_max("means")) - 1
    return mean_spectra.select(
        "*", posexplode("means").alias("place", "avg_power")
    ).select(
        *ACTIVITY_AND_MODEL,
        get(lit(frequencies), "place").alias("cycles_per_minute"),
        "window_count",
        "avg_power",
        (col("place") == peak_index).alias("dominant"),
    )


def find_pattern_matches(
    readings: DataFrame, pattern: Pattern, step: int = GRID_STEP
) -> DataFrame:
    """Find matches of ``pattern`` in each device's magnitude, allowing slight time warping.

    Pattern values are spaced ``step`` apart. When matches overlap, only the closest is returned.
    """
    max_magnitude = F.max(magnitude()).alias("magnitude")
    samples = (
        filter_valid_readings(readings, *SAMPLE_KEY)
        .groupBy(*SAMPLE_KEY)
        .agg(max_magnitude)
    )
    resampled = interpolate_to_grid(samples, ["magnitude"], step).withColumn(
        "tick", floor_div("grid_time", step)
    )
    start_time = col("first_tick") * step
    return find_best_matches(
        resampled, ["device"], "tick", "magnitude", pattern
    ).select(
        "device",
        start_time.alias("start_time"),
        (start_time + (len(pattern.template) - 1) * step).alias("end_time"),
        "distance",
    )
