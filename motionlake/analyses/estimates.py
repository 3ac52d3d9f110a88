"""Approximate distinct counts and heavy hitters using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    when,
    xxhash64,
)

from motionlake.functions.times import utc_day
from motionlake.operators.aggregates import GROUPING_ID, ROW_COUNT
from motionlake.operators.selection import drop_nulls
from motionlake.schema import ACTIVITY_AND_MODEL, SAMPLE_KEY

# HyperLogLog with 2**14 registers: at most 16 KB, and a standard error of 0.8%.
HLL_PRECISION = 14
# The frequent-items sketch has a count error below 3.5 / 4096 of the total row count.
MAX_TRACKED_DEVICES = 3_000
HEAVY_HITTER_SHARE = 0.00375


def _build_hll_sketch(column: str) -> Column:
    # Hash values first because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def build_distinct_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of users and devices per activity and model."""
    return readings.groupBy(*ACTIVITY_AND_MODEL).agg(
        count("*").alias(ROW_COUNT),
        _build_hll_sketch("user_name").alias("users"),
        _build_hll_sketch("device").alias("devices"),
    )


def distinct_cube(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts at every cube level by merging the finest-grained sketches."""
    return sketches.cube(*ACTIVITY_AND_MODEL).agg(
        grouping_id().alias(GROUPING_ID),
        F.sum(ROW_COUNT).alias(ROW_COUNT),
        _estimate_distinct_count("users").alias("user_estimate"),
        _estimate_distinct_count("devices").alias("device_estimate"),
    )


def find_frequent_devices(
    readings: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return one row with the total reading count and the approximate top-k devices.

    k is large enough to include every device that could reach ``share``.
    """
    top_k = call_function(
        "approx_top_k", col("device"), lit(int(2 / share)), lit(MAX_TRACKED_DEVICES)
    )
    return drop_nulls(readings, "device").agg(
        top_k.alias("top"), count("*").alias("total_readings")
    )


def heavy_devices(frequent: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Return the devices whose estimated fraction of all readings is at least ``share``.

    The default includes every device with at least 0.5% of the readings and none below 0.25%.
    """
    return frequent.select(
        inline("top").alias("device", "reading_estimate"), "total_readings"
    ).filter(col("reading_estimate") >= col("total_readings") * share)


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of devices per UTC event date."""
    daily = drop_nulls(readings, *SAMPLE_KEY).groupBy(utc_day().alias("day"))
    return daily.agg(
        count("*").alias(ROW_COUNT), _build_hll_sketch("device").alias("devices")
    )


def merge_daily_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    daily = existing.unionByName(incoming).groupBy("day")
    return daily.agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT), hll_union_agg("devices").alias("devices")
    )


def active_devices(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate active devices for each day with readings and its trailing window of ``days``."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    is_same_day = col("age") == 0
    return (
        exploded.groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.sum(when(is_same_day, col(ROW_COUNT))).alias(ROW_COUNT),
            F.max(when(is_same_day, hll_sketch_estimate("devices"))).alias(
                "devices_1d"
            ),
            _estimate_distinct_count("devices").alias(f"devices_{days}d"),
        )
        .filter(col(ROW_COUNT).isNotNull())
    )
