"""Device health: arrival delays, clock drift, sampling, sensor quality and device sharing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    median,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_subtract,
    when,
)

from motionlake.functions.signal import GRAVITY, magnitude, squared_length
from motionlake.functions.slopes import median_slope
from motionlake.functions.times import (
    HOUR_MS,
    MINUTE,
    MINUTE_MS,
    SECOND,
    delay_ms,
    floor_div,
)
from motionlake.operators.aggregates import ROW_COUNT, count_by
from motionlake.operators.graph import connected_components
from motionlake.operators.joins import fits_broadcast, join_on, lookup_join
from motionlake.operators.ordering import exact_percentiles, with_preceding
from motionlake.operators.selection import drop_nulls, filter_valid_readings
from motionlake.operators.timeline import max_row_per_timestamp, runs, with_previous
from motionlake.schema import AXES, SAMPLE_KEY
from motionlake.storage.scratch import materialize

DELAY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
LATE_THRESHOLD_MS = 10 * MINUTE_MS
RESTING_ACTIVITIES = ("sit", "stand")
# A resting reading with a magnitude outside this range indicates movement or a spike.
RESTING_MAGNITUDE_RANGE = (8.8, 10.8)


def compute_delay_percentiles(
    readings: DataFrame, late_threshold_ms: int = LATE_THRESHOLD_MS
) -> DataFrame:
    """Compute exact percentiles of the delay from event time to arrival, per device model."""
    delays = drop_nulls(readings, "arrival_time", "creation_time").withColumn(
        "delay", delay_ms()
    )
    delay = col("delay")
    model_stats = delays.groupBy("model").agg(
        count("*").alias(ROW_COUNT),
        F.max(delay).alias("max_ms"),
        count_if(delay < 0).alias("negative_count"),
        count_if(delay > late_threshold_ms).alias("late_count"),
    )
    percentiles = exact_percentiles(delays, ["model"], "delay", DELAY_PERCENTILES)
    return join_on(model_stats, percentiles, ["model"], "inner").select(
        "model", ROW_COUNT, *DELAY_PERCENTILES, "max_ms", "negative_count", "late_count"
    )


def summarise_out_of_order_readings(readings: DataFrame) -> DataFrame:
    """Count each device's readings that arrived after a newer one, and report the maximum lag.

    Readings that arrive in the same millisecond form one upload, regardless of size, and only
    uploads are sorted. Individual readings are rechecked only for partially out-of-order uploads.
    """
    upload_key = ["device", "arrival_time"]
    valid_readings = drop_nulls(readings, *upload_key, "creation_time")
    uploads = valid_readings.groupBy(*upload_key).agg(
        count("*").alias(ROW_COUNT),
        F.min("creation_time").alias("oldest"),
        F.max("creation_time").alias("newest"),
    )
    ordered = with_preceding(
        uploads,
        ["device"],
        floor_div("arrival_time", MINUTE_MS),
        ["arrival_time"],
        maxima=["newest"],
        ungrouped=valid_readings.withColumnRenamed("creation_time", "newest"),
    )
    high_watermark = col("newest_before")
    any_late = high_watermark > col("oldest")
    all_late = high_watermark > col("newest")
    upload_stats = ordered.groupBy(
        "device", when(any_late & ~all_late, col("arrival_time")).alias("arrival_time")
    ).agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT),
        F.sum(when(all_late, col(ROW_COUNT)).otherwise(0)).alias("overtaken"),
        F.max(when(any_late, high_watermark - col("oldest")).otherwise(0)).alias("lag"),
        F.max(high_watermark).alias("ahead"),
    )
    upload_stats = materialize(upload_stats, "uploads")

    partially_late = drop_nulls(upload_stats, "arrival_time").select(
        *upload_key, "ahead"
    )
    late_readings = lookup_join(
        valid_readings, partially_late, upload_key, null_keys=False
    ).filter("creation_time < ahead")
    return (
        upload_stats.unionByName(
            count_by(late_readings, ["device"], "overtaken"), allowMissingColumns=True
        )
        .groupBy("device")
        .agg(
            F.sum(ROW_COUNT).alias(ROW_COUNT),
            F.sum("overtaken").alias("overtaken_count"),
            F.max("lag").alias("max_lag_ns"),
        )
    )


def estimate_clock_drift(readings: DataFrame) -> DataFrame:
    """Estimate each device's clock offset from the collector and its drift per day.

    Using the minimum delay per hour filters out late uploads, and medians keep the estimates
    robust to hours with only late uploads. A device's series has one point per arrival hour, so
    its length does not depend on the number of readings.
    """
    hourly_delays = (
        drop_nulls(readings, "device", "arrival_time", "creation_time")
        .groupBy("device", floor_div("arrival_time", HOUR_MS).alias("hour"))
        .agg(F.min(delay_ms()).alias("delay"))
    )
    series = hourly_delays.groupBy("device").agg(
        count("*").alias("point_count"),
        median("delay").alias("offset_ms"),
        sort_array(collect_list(struct("hour", "delay"))).alias("points"),
    )
    drift_per_hour = median_slope(col("points.hour"), col("points.delay"))
    return series.withColumn("drift_ms_per_day", 24 * drift_per_hour).drop("points")


def compute_sampling_health(
    readings: DataFrame, max_interval: int = MINUTE, dropout_threshold: int = SECOND
) -> DataFrame:
    """Report samples, duplicates, median interval, dropouts and skipped indices per device.

    Gaps longer than ``max_interval`` separate recordings and are not counted as intervals.
    """
    samples = (
        drop_nulls(readings, *SAMPLE_KEY)
        .groupBy(*SAMPLE_KEY)
        .agg(count("*").alias("copies"), F.min("reading_index").alias("reading_index"))
    )
    lagged = with_previous(
        samples, ["device"], "creation_time", max_interval, ["reading_index"]
    )
    interval = col("creation_time") - col("previous.creation_time")
    index_delta = try_subtract("reading_index", "previous.reading_index")
    intervals = materialize(
        lagged.select(
            "device", "copies", interval.alias("interval"), index_delta.alias("rise")
        ),
        "intervals",
    )
    counts = intervals.groupBy("device").agg(
        count("*").alias("sample_count"),
        F.sum(col("copies") - 1).alias("repeat_count"),
        count_if(col("interval") > dropout_threshold).alias("dropout_count"),
        F.sum(greatest("rise", lit(1)) - 1).alias("lost_count"),
    )
    medians = exact_percentiles(
        intervals, ["device"], "interval", {"median_interval_ns": 50}
    )
    return counts.join(medians, "device", "left").select(
        "device",
        "sample_count",
        "repeat_count",
        "median_interval_ns",
        "dropout_count",
        "lost_count",
    )


def find_stuck_runs(
    readings: DataFrame, min_samples: int = 10, max_gap: int = SECOND
) -> DataFrame:
    """Find runs of consecutive samples whose values are unchanged on all three axes."""
    samples = max_row_per_timestamp(
        filter_valid_readings(readings, *SAMPLE_KEY), ["device"], "creation_time", AXES
    )
    stuck_runs = runs(
        samples, ["device"], "creation_time", max_gap, AXES, min_samples=min_samples
    )
    return stuck_runs.select("device", "start_time", "end_time", "sample_count", *AXES)


def estimate_sensor_offsets(
    readings: DataFrame, min_readings: int = 30, iterations: int = 10
) -> DataFrame:
    """Estimate each sensor's offset as the centre of a 1 g sphere fitted to its resting readings.

    Each iteration sets the offset to the mean residual after subtracting a gravity vector along
    each centred reading's direction. This never increases the RMSE, which is reported before and
    after correction. Only the offsets are carried between iterations, never the readings.
    """
    resting = filter_valid_readings(readings, "device").filter(
        col("gt").isin(*RESTING_ACTIVITIES)
        & magnitude().between(*RESTING_MAGNITUDE_RANGE)
    )
    resting_vectors = materialize(resting.select("device", *AXES), "resting")
    offset_cols = [f"offset_{axis}" for axis in AXES]

    def fit_offsets(centred: list[Column]) -> list[Column]:
        norm = sqrt(squared_length(centred))
        scale = coalesce(try_divide(lit(GRAVITY), norm), lit(0.0))
        new_offsets = [
            avg(col(axis) - scale * component) for axis, component in zip(AXES, centred)
        ]
        return [offset.alias(name) for offset, name in zip(new_offsets, offset_cols)]

    def rmse(centred: list[Column]) -> Column:
        return sqrt(avg(F.pow(sqrt(squared_length(centred)) - GRAVITY, 2)))

    raw = [col(axis) for axis in AXES]
    corrected = [col(axis) - col(name) for axis, name in zip(AXES, offset_cols)]
    initial_fit = resting_vectors.groupBy("device").agg(
        count("*").alias(ROW_COUNT), *fit_offsets(raw)
    )
    fitted = materialize(
        initial_fit.filter(col(ROW_COUNT) >= min_readings).drop(ROW_COUNT), "offsets"
    )
    can_broadcast = fits_broadcast(fitted)

    def join_offsets(offsets: DataFrame) -> DataFrame:
        return lookup_join(
            resting_vectors, offsets, ["device"], small=can_broadcast, null_keys=False
        )

    next_offsets = fit_offsets(corrected)
    for _ in range(iterations - 1):
        fitted = join_offsets(fitted).groupBy("device").agg(*next_offsets)
    return (
        join_offsets(fitted)
        .groupBy("device")
        .agg(
            count("*").alias(ROW_COUNT),
            *[F.max(name).alias(name) for name in offset_cols],
            rmse(raw).alias("error_before"),
            rmse(corrected).alias("error_after"),
        )
    )


def group_users_by_shared_devices(readings: DataFrame) -> DataFrame:
    """Find connected components of users who share devices, named by their minimum user name."""
    user_devices = materialize(
        drop_nulls(readings, "user_name", "device")
        .select("user_name", "device")
        .distinct(),
        "worn",
    )
    # Linking each user to the device's first user connects them all without pairwise edges.
    owners = materialize(
        user_devices.groupBy("device").agg(F.min("user_name").alias("owner")), "owners"
    )
    edges = lookup_join(user_devices, owners, ["device"]).selectExpr(
        "user_name AS a", "owner AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_name")

    device_counts = count_by(
        owners.selectExpr("owner AS user_name"), ["user_name"], "devices"
    )
    users = materialize(
        user_devices.select("user_name")
        .distinct()
        .join(device_counts, "user_name", "left")
        .join(components, "user_name", "left")
        .withColumn("component", coalesce("component", "user_name")),
        "users",
    )
    groups = users.groupBy("component").agg(
        F.min("user_name").alias("group_name"),
        count("*").alias("user_count"),
        F.sum("devices").alias("device_count"),
    )
    return lookup_join(users, groups, ["component"]).drop("component", "devices")
