"""Activity analyses: bouts, transitions, duration, intensity, steps, label gaps and corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    try_subtract,
    when,
)

from motionlake.functions.labels import is_labelled, on_stairs, normalise_label
from motionlake.functions.signal import GRAVITY, magnitude, power
from motionlake.functions.times import (
    DAY,
    HOUR_MS,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_div,
    utc_day,
)
from motionlake.operators.aggregates import count_by, max_row_per_key, top_n_per_key
from motionlake.operators.ordering import exact_percentiles, with_preceding
from motionlake.operators.selection import drop_nulls, filter_valid_readings
from motionlake.operators.timeline import (
    max_row_per_timestamp,
    runs,
    with_nearest,
    with_previous,
)
from motionlake.schema import ACTIVITIES, SAMPLE_KEY, UNLABELLED
from motionlake.storage.scratch import materialize

ON_FOOT_ACTIVITIES = ("walk", "stairsup", "stairsdown")
# A step's peak magnitude exceeds 11 m/s^2, and steps are at least 250 ms apart.
STEP_POWER_THRESHOLD = 121
MIN_STEP_INTERVAL = 250 * MILLISECOND
STEP_QUARTILES = {"p25": 25, "p50": 50, "p75": 75}

# Lower bound of each intensity level, as magnitude in excess of gravity, in milli-g.
# These are the standard adult cut points for wrist-worn sensors (Hildebrand et al., 2014, 2017).
INTENSITY_LEVELS = {"sedentary": 0, "light": 45, "moderate": 100, "vigorous": 430}
EPOCH_SECONDS = 5


def get_latest_labelled_samples(readings: DataFrame) -> DataFrame:
    """Deduplicate to one row per device and timestamp, keeping the label that arrived last."""
    labelled = drop_nulls(readings, *SAMPLE_KEY, "gt")
    return max_row_per_timestamp(
        labelled, ["device"], "creation_time", ["arrival_time", "gt"]
    )


def sessionize_bouts(readings: DataFrame, max_gap: int = 2 * SECOND) -> DataFrame:
    """Sessionize each device's samples into bouts: contiguous runs with the same label."""
    bouts = runs(
        get_latest_labelled_samples(readings),
        ["device"],
        "creation_time",
        max_gap,
        ["gt"],
    )
    return bouts.select("device", "start_time", "end_time", "gt", "sample_count")


def count_transitions(readings: DataFrame, max_gap: int = 10 * SECOND) -> DataFrame:
    """Return the count, distinct device count and probability of each activity transition."""
    samples = get_latest_labelled_samples(readings.filter(is_labelled()))
    transitions = with_previous(
        samples, ["device"], "creation_time", max_gap, ["gt"]
    ).filter(col("previous.gt") != col("gt"))
    counts = transitions.groupBy(
        col("previous.gt").alias("from_gt"), col("gt").alias("to_gt")
    ).agg(
        count("*").alias("change_count"), count_distinct("device").alias("device_count")
    )
    outgoing_total = F.sum("change_count").over(Window.partitionBy("from_gt"))
    return counts.withColumn("probability", col("change_count") / outgoing_total)


def compute_daily_activity_time(readings: DataFrame) -> DataFrame:
    """Count the distinct seconds recorded per user, UTC day and label, across all devices."""
    # Encode each minute's seconds as a bitmask so only one row per minute is shuffled.
    seconds = drop_nulls(readings, "user_name", "creation_time").withColumn(
        "second", pmod(floor_div("creation_time", SECOND), lit(60)).cast("int")
    )
    minute_masks = seconds.groupBy(
        "user_name", "gt", floor_div("creation_time", MINUTE).alias("minute")
    ).agg(bit_or(expr("shiftleft(1L, second)")).alias("seconds"))
    daily = minute_masks.groupBy(
        "user_name", utc_day("minute", 24 * 60).alias("day"), "gt"
    ).agg(F.sum(bit_count("seconds")).alias("active_seconds"))
    daily_total = F.sum("active_seconds").over(Window.partitionBy("user_name", "day"))
    return daily.withColumn("day_share", col("active_seconds") / daily_total)


def with_activity_class(readings: DataFrame) -> DataFrame:
    """Add ``activity``: the normalised label if recognised, otherwise 'unlabelled' or 'other'."""
    label = coalesce(normalise_label(), lit(""))
    activity = when(label.isin(*ACTIVITIES), label).when(
        label.isin("", UNLABELLED), "unlabelled"
    )
    return readings.withColumn("activity", activity.otherwise("other"))


def compute_activity_distribution(readings: DataFrame) -> DataFrame:
    """Return each user's reading counts by activity and share of labelled readings on stairs."""
    # Normalise after aggregating, so it runs once per user and raw label rather than per reading.
    label_counts = with_activity_class(count_by(readings, ["user_name", "gt"]))

    def sum_counts(*classes: str) -> Column:
        return F.sum(when(col("activity").isin(*classes), col("count")).otherwise(0))

    stairs_share = try_divide(
        sum_counts("stairsup", "stairsdown"), sum_counts(*ACTIVITIES, "other")
    )
    return label_counts.groupBy("user_name").agg(
        *[
            sum_counts(name).alias(f"{name}_count")
            for name in (*ACTIVITIES, "unlabelled", "other")
        ],
        stairs_share.alias("stairs_share"),
    )


def get_top_stair_users(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each device model's top users by stair readings, with their share of its total."""
    stair_readings = drop_nulls(readings, "model", "user_name").filter(on_stairs())
    user_counts = count_by(stair_readings, ["model", "user_name"], "stairs_count")
    model_totals = user_counts.groupBy("model").agg(
        F.sum("stairs_count").alias("model_count")
    )
    top_users = top_n_per_key(
        user_counts, ["model"], [desc("stairs_count"), asc("user_name")], top_n
    )
    share = col("stairs_count") / col("model_count")
    return top_users.join(model_totals, "model").select(
        "model", "position", "user_name", "stairs_count", share.alias("model_share")
    )


def compute_daily_intensity(readings: DataFrame) -> DataFrame:
    """Sum the seconds at each of ``INTENSITY_LEVELS`` per user and UTC day, ignoring labels.

    An epoch contributes only the seconds that contain a sample. Its intensity is the mean
    magnitude in excess of gravity, excluding the maximum so that a spike cannot raise the level.
    Single-sample epochs have null intensity and count towards ``unrated_seconds``. If a user wears
    several devices at once, the one with the highest intensity is used.
    """
    excess_mg = greatest(magnitude() / GRAVITY - 1, lit(0.0)) * 1000
    epoch_length = EPOCH_SECONDS * SECOND
    second_in_epoch = pmod(floor_div("creation_time", SECOND), lit(EPOCH_SECONDS)).cast(
        "int"
    )
    intensity = (F.sum("excess") - F.max("excess")) / (count("*") - 1)
    recorded_seconds = bit_count(
        bit_or(call_function("shiftleft", lit(1), second_in_epoch))
    )
    epochs = (
        filter_valid_readings(readings, "user_name", *SAMPLE_KEY)
        .groupBy("user_name", *SAMPLE_KEY)
        .agg(avg(excess_mg).alias("excess"))
        .groupBy(
            "user_name",
            "device",
            floor_div("creation_time", epoch_length).alias("epoch"),
        )
        .agg(
            when(count("*") > 1, intensity).alias("effort"),
            recorded_seconds.alias("seconds"),
        )
    )
    epochs = max_row_per_key(epochs, ["user_name", "epoch"], ["effort", "seconds"])
    seconds_at_or_above = [
        F.sum(when(col("effort") >= threshold, col("seconds")).otherwise(0))
        for threshold in INTENSITY_LEVELS.values()
    ]
    seconds_per_level = [
        (at_or_above - above).alias(f"{level}_seconds")
        for level, at_or_above, above in zip(
            INTENSITY_LEVELS, seconds_at_or_above, [*seconds_at_or_above[1:], 0]
        )
    ]
    unrated_seconds = (F.sum("seconds") - seconds_at_or_above[0]).alias(
        "unrated_seconds"
    )
    mean_intensity = try_divide(
        F.sum(col("effort") * col("seconds")), seconds_at_or_above[0]
    )
    daily = epochs.groupBy(
        "user_name", utc_day("epoch", DAY // epoch_length).alias("day")
    )
    return daily.agg(
        *seconds_per_level, mean_intensity.alias("avg_effort_mg"), unrated_seconds
    )


def _get_on_foot_samples(readings: DataFrame) -> DataFrame:
    """Materialize the maximum ``power`` per on-foot sample, so the history is scanned only once."""
    on_foot = filter_valid_readings(readings, *SAMPLE_KEY).filter(
        col("gt").isin(*ON_FOOT_ACTIVITIES)
    )
    return materialize(
        on_foot.groupBy(*SAMPLE_KEY).agg(F.max(power()).alias("power")), "on-foot"
    )


def _detect_steps(samples: DataFrame) -> DataFrame:
    """Return the device and timestamp of each step in the on-foot samples.

    A step is a sample above the power threshold that is the maximum within ``MIN_STEP_INTERVAL``
    on either side, with ties going to the earlier sample. It must therefore be the earliest
    maximum in its own time bucket of that width, so only one candidate per bucket is compared
    with the two adjacent buckets.
    """
    # Bitwise NOT reverses the timestamp order and, unlike negation, cannot overflow.
    above_threshold = samples.filter(col("power") > STEP_POWER_THRESHOLD).select(
        "device",
        bitwise_not("creation_time").alias("earliness"),
        "power",
        floor_div("creation_time", MIN_STEP_INTERVAL).alias("cell"),
    )
    candidates = max_row_per_key(
        above_threshold, ["device", "cell"], ["power", "earliness"]
    ).alias("own")
    adjacent_buckets = explode(array(col("cell") - 1, col("cell") + 1))
    neighbours = above_threshold.withColumn("cell", adjacent_buckets).alias("rival")
    is_suppressed = expr(
        "own.device = rival.device AND own.cell = rival.cell"
        " AND (rival.power, rival.earliness) > (own.power, own.earliness)"
        f" AND abs(rival.earliness - own.earliness) <= {MIN_STEP_INTERVAL}"
    )
    peaks = candidates.join(neighbours, is_suppressed, "left_anti")
    return peaks.select("device", bitwise_not("earliness").alias("creation_time"))


def count_daily_steps(readings: DataFrame) -> DataFrame:
    """Count on-foot samples and steps per device and UTC day."""
    samples = _get_on_foot_samples(readings)
    return (
        samples.select(*SAMPLE_KEY, lit(False).alias("is_step"))
        .unionByName(_detect_steps(samples).withColumn("is_step", lit(True)))
        .groupBy("device", utc_day().alias("day"))
        .agg(
            count_if(~col("is_step")).alias("sample_count"),
            count_if("is_step").alias("step_count"),
        )
    )


def compute_cadence(readings: DataFrame, max_gap: int = 2 * SECOND) -> DataFrame:
    """Compute each device's cadence from its median step interval, and its step variability.

    ``unevenness`` is the intervals' interquartile range divided by their median. Intervals longer
    than ``max_gap`` are treated as pauses and excluded.
    """
    lagged = with_previous(
        _detect_steps(_get_on_foot_samples(readings)),
        ["device"],
        "creation_time",
        max_gap,
    )
    interval = (col("creation_time") - col("previous.creation_time")).alias("interval")
    intervals = materialize(
        drop_nulls(lagged, "previous").select("device", interval), "steps"
    )
    quartiles = exact_percentiles(intervals, ["device"], "interval", STEP_QUARTILES)
    counts = count_by(intervals, ["device"], "interval_count")
    return counts.join(quartiles, "device").select(
        *counts.columns,
        (MINUTE / col("p50")).alias("steps_per_minute"),
        ((col("p75") - col("p25")) / col("p50")).alias("unevenness"),
    )


def summarise_label_corrections(readings: DataFrame) -> DataFrame:
    """Summarise label changes between consecutive versions of a sample, with their maximum delay.

    Delays are measured from the sample's first arrival, so the maximum shows how long per-label
    results should be treated as provisional. Ties on arrival time resolve to the greatest label.
    """
    sample_key = list(SAMPLE_KEY)
    labelled = drop_nulls(readings, *sample_key, "arrival_time", "gt")
    versions = max_row_per_key(
        labelled, [*sample_key, "arrival_time"], ["gt"]
    ).withColumns(
        {
            "version": struct("arrival_time", "gt"),
            "earliness": bitwise_not("arrival_time"),
        }
    )
    arrival = col("arrival_time")
    lagged = with_preceding(
        versions,
        sample_key,
        floor_div(arrival, HOUR_MS),
        [arrival],
        maxima=["version", "earliness"],
    )
    return (
        lagged.filter(col("version_before.gt") != col("gt"))
        .groupBy(col("version_before.gt").alias("from_gt"), col("gt").alias("to_gt"))
        .agg(
            count_distinct(*sample_key).alias("sample_count"),
            count_distinct("device").alias("device_count"),
            F.max(try_subtract(arrival, bitwise_not("earliness_before"))).alias(
                "max_delay_ms"
            ),
        )
    )


def fill_label_gaps(readings: DataFrame, tolerance: int = 5 * SECOND) -> DataFrame:
    """Return each unlabelled sample's previous and next labels, and fill it if they match."""
    labels = drop_nulls(readings, *SAMPLE_KEY).withColumn(
        "gt", when(is_labelled(), col("gt"))
    )
    flagged = labels.withColumn("known", col("gt").isNotNull())
    samples = max_row_per_timestamp(
        flagged, ["device"], "creation_time", ["known", "arrival_time", "gt"]
    ).select(*SAMPLE_KEY, "gt")
    previous_label = col("before.gt")
    next_label = col("after.gt")
    return with_nearest(samples, ["device"], "creation_time", tolerance, "gt").select(
        *SAMPLE_KEY,
        previous_label.alias("previous_gt"),
        next_label.alias("next_gt"),
        when(previous_label == next_label, previous_label).alias("filled_gt"),
    )
