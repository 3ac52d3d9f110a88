"""Acceleration signal analyses: windowing, resampling, device alignment and motion similarity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from motionlake.functions.signal import magnitude, squared_length
from motionlake.functions.times import MILLISECOND, SECOND, floor_div, floor_to
from motionlake.operators.aggregates import ROW_COUNT, merge_moments
from motionlake.operators.neighbours import nearest_neighbours
from motionlake.operators.selection import filter_valid_readings
from motionlake.operators.timeline import (
    CELL,
    build_presence_index,
    with_cell,
    with_nearest,
    with_previous,
)
from motionlake.schema import ACTIVITIES, AXES, SAMPLE_KEY
from motionlake.session import create_inline_df
from motionlake.storage.scratch import materialize

WINDOW_KEYS = ("device", "window_start")
WINDOW_LENGTH = 2 * SECOND
MIN_WINDOW_READINGS = 8
GRID_STEP = 100 * MILLISECOND
# Features for comparing windows: means capture posture, standard deviations capture intensity.
MOTION_FEATURES = tuple(
    f"{statistic}_{axis}" for statistic in ("avg", "sd") for axis in AXES
)
_SIGNAL_COLUMNS = (*AXES, "magnitude")


def _assign_windows(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings, *SAMPLE_KEY).withColumns(
        {
            "window_start": floor_to("creation_time", WINDOW_LENGTH),
            "magnitude": magnitude(),
        }
    )


def _label_code() -> Column:
    """Return the label's index in ``ACTIVITIES``, or -1. Integers avoid a sort-based aggregate."""
    return array_position(lit(list(ACTIVITIES)), col("gt")).cast("int") - 1


def _unanimous_label(min_code: Column, max_code: Column) -> Column:
    return when(min_code == max_code, get(lit(list(ACTIVITIES)), min_code)).alias("gt")


def summarise_windows(readings: DataFrame) -> DataFrame:
    """Aggregate readings into two-second windows per device, including sparse windows.

    Supports batch and streaming input. ``gt`` is the window's activity if all its non-null
    labels are the same known activity, otherwise null.
    """
    return (
        _assign_windows(readings)
        .groupBy(*WINDOW_KEYS)
        .agg(
            count("*").alias(ROW_COUNT),
            *[avg(name).alias(f"avg_{name}") for name in _SIGNAL_COLUMNS],
            *[stddev_pop(name).alias(f"sd_{name}") for name in _SIGNAL_COLUMNS],
            _unanimous_label(F.min(_label_code()), F.max(_label_code())),
        )
    )


def drop_sparse_windows(summaries: DataFrame) -> DataFrame:
    """Drop windows with too few readings to characterise the motion."""
    return summaries.filter(col(ROW_COUNT) >= MIN_WINDOW_READINGS)


def build_windows(readings: DataFrame) -> DataFrame:
    return drop_sparse_windows(summarise_windows(readings))


def build_windows_with_metadata(readings: DataFrame) -> DataFrame:
    """Build windows like ``build_windows``, adding the minimum ``user_name`` and ``model``.

    Both are grouping keys of a partial aggregation, so only a few rows per window are sorted.
    """
    metadata_cols = ("user_name", "model")
    partial_stats = (
        _assign_windows(readings)
        .groupBy(*WINDOW_KEYS, *metadata_cols)
        .agg(
            count("*").alias(ROW_COUNT),
            *[avg(name).alias(f"avg_{name}") for name in _SIGNAL_COLUMNS],
            *[var_pop(name).alias(f"var_{name}") for name in _SIGNAL_COLUMNS],
            F.min(_label_code()).alias("least"),
            F.max(_label_code()).alias("greatest"),
        )
    )
    label = _unanimous_label(F.min("least"), F.max("greatest"))
    merged = merge_moments(
        partial_stats,
        WINDOW_KEYS,
        _SIGNAL_COLUMNS,
        label,
        *[F.min(c).alias(c) for c in metadata_cols],
    )
    stddevs = {f"sd_{name}": sqrt(f"var_{name}") for name in _SIGNAL_COLUMNS}
    return drop_sparse_windows(merged.withColumns(stddevs)).drop(
        *[f"var_{name}" for name in _SIGNAL_COLUMNS]
    )


def compute_window_statistics(readings: DataFrame) -> DataFrame:
    """Compute axis and magnitude statistics and the most frequent label per non-sparse window."""
    per_label = (
        _assign_windows(readings)
        .groupBy(*WINDOW_KEYS, "gt")
        .agg(
            count("*").alias(ROW_COUNT),
            *[avg(axis).alias(f"avg_{axis}") for axis in AXES],
            *[var_pop(axis).alias(f"var_{axis}") for axis in AXES],
            F.sum("magnitude").alias("sum_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )
    label_sort_key = when(col("gt").isNotNull(), struct(-col(ROW_COUNT), "gt"))
    merged = merge_moments(
        per_label,
        WINDOW_KEYS,
        AXES,
        (F.sum("sum_magnitude") / F.sum(ROW_COUNT)).alias("avg_magnitude"),
        F.max("max_magnitude").alias("max_magnitude"),
        F.min(label_sort_key)["gt"].alias("gt"),
    )
    stddevs = {f"sd_{axis}": sqrt(f"var_{axis}") for axis in AXES}
    return drop_sparse_windows(merged.withColumns(stddevs)).select(
        *WINDOW_KEYS,
        ROW_COUNT,
        *MOTION_FEATURES,
        "avg_magnitude",
        "max_magnitude",
        "gt",
    )


def resample(
    readings: DataFrame, step: int = GRID_STEP, max_gap: int = SECOND
) -> DataFrame:
    """Resample each device's axes to a regular grid, averaging readings with the same timestamp."""
    samples = (
        filter_valid_readings(readings, *SAMPLE_KEY)
        .groupBy(*SAMPLE_KEY)
        .agg(*[avg(a).alias(a) for a in AXES])
    )
    return interpolate_to_grid(samples, AXES, step, max_gap)


def interpolate_to_grid(
    samples: DataFrame,
    columns: Sequence[str],
    step: int = GRID_STEP,
    max_gap: int = SECOND,
) -> DataFrame:
    """Linearly interpolate each device's columns at multiples of ``step``.

    Gaps longer than ``max_gap`` are not interpolated.
    """
    time = col("creation_time")
    prev_time = col("previous.creation_time")
    # Each sample emits the grid points in (prev_time, time]. With no previous sample, it emits
    # only its own timestamp, if that lies on the grid.
    last_tick = floor_div(time, step)
    first_tick = coalesce(
        floor_div(prev_time, step) + 1, last_tick + (time % step != 0).cast("long")
    )
    grid_points = (
        with_previous(samples, ["device"], "creation_time", max_gap, columns)
        .filter(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .withColumn("grid_time", col("tick") * step)
    )
    fraction = (col("grid_time") - prev_time) / (time - prev_time)

    def interpolate(name: str) -> Column:
        start, end = col("previous")[name], col(name)
        return when(col("grid_time") == time, end).otherwise(
            start + (end - start) * fraction
        )

    return grid_points.select(
        "device", "grid_time", *[interpolate(name).alias(name) for name in columns]
    )


def align_devices(readings: DataFrame, tolerance: int = 100 * MILLISECOND) -> DataFrame:
    """Match each sample to the nearest one within ``tolerance`` on the user's other devices.

    In each device pair, the name that sorts first is the left side of the as-of join. Ties go to
    the earlier sample.
    """
    sample_keys = ["user_name", *SAMPLE_KEY]
    valid_readings = filter_valid_readings(readings, *sample_keys)
    samples = valid_readings.groupBy(*sample_keys).agg(
        F.max(magnitude()).alias("magnitude")
    )
    device = col("device")
    other_device = col("other_device")
    presence_index = build_presence_index(
        valid_readings, ["user_name", "device"], "creation_time", tolerance
    )
    candidate_devices = (
        presence_index.withColumn(
            "first", F.min(device).over(Window.partitionBy("user_name", CELL))
        )
        .filter(device > col("first"))
        .select("user_name", CELL, device.alias("other_device"))
    )
    # Each sample yields a probe row for every nearby device whose name sorts later, and a
    # candidate row that other devices can match.
    probes_and_candidates = (
        with_cell(samples, "creation_time", tolerance)
        .join(candidate_devices, ["user_name", CELL])
        .filter(device <= other_device)
        .withColumn("other_magnitude", when(device == other_device, col("magnitude")))
    )
    matched = with_nearest(
        probes_and_candidates,
        ["user_name", "other_device"],
        "creation_time",
        tolerance,
        "other_magnitude",
    )
    time = col("creation_time")
    before = col("before")
    after = col("after")
    after_is_nearer = after["creation_time"] - time < time - before["creation_time"]
    nearest = when(after_is_nearer, after).otherwise(coalesce(before, after))
    return matched.filter(nearest.isNotNull()).select(
        *sample_keys,
        "other_device",
        nearest["creation_time"].alias("other_time"),
        "magnitude",
        nearest["other_magnitude"].alias("other_magnitude"),
    )


def find_nearest_windows(
    readings: DataFrame, history: DataFrame, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest historical windows for each input window by ``MOTION_FEATURES``."""
    return nearest_neighbours(
        build_windows(readings), build_windows(history), WINDOW_KEYS, MOTION_FEATURES, k
    )


def cluster_windows(readings: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Run k-means on the windows' ``MOTION_FEATURES``, seeding one cluster per activity.

    Each cluster is named after its seed activity, and an empty cluster keeps its previous
    centroid. Only the centroids (at most six) are collected to the driver between iterations.
    """
    spark = readings.sparkSession
    points = materialize(
        build_windows(readings).select("gt", *MOTION_FEATURES), "windows"
    )
    agg_exprs = [count("*"), array(*[avg(name) for name in MOTION_FEATURES])]

    def compute_centroids(cluster: Column) -> dict[str, tuple[int, list[float]]]:
        groups = points.groupBy(cluster.alias("cluster")).agg(*agg_exprs).collect()
        return {
            name: (size, centroid)
            for name, size, centroid in groups
            if name is not None
        }

    def squared_distance(centroid: list[float]) -> Column:
        return squared_length(
            col(name) - coord for name, coord in zip(MOTION_FEATURES, centroid)
        )

    clusters = compute_centroids(col("gt"))
    for _ in range(num_iterations if clusters else 0):
        distances = [
            struct(
                squared_distance(centroid).alias("distance"), lit(name).alias("name")
            )
            for name, (_, centroid) in clusters.items()
        ]
        empty_clusters = {
            name: (0, centroid) for name, (_, centroid) in clusters.items()
        }
        clusters = empty_clusters | compute_centroids(
            array_min(array(*distances))["name"]
        )
    rows = [
        (name, size, *centroid) for name, (size, centroid) in sorted(clusters.items())
    ]
    columns = [
        "cluster string",
        "window_count long",
        *[f"{name} double" for name in MOTION_FEATURES],
    ]
    return create_inline_df(spark, rows, ", ".join(columns))
