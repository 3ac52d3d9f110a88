"""Baselines per activity and device model, and drift and outlier detection for live readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from motionlake.functions.signal import all_finite, magnitude
from motionlake.operators.aggregates import (
    GROUPING_ID,
    SKETCH_AGG_CONF,
    ROW_COUNT,
    means_by,
    merge_moments,
    moments_by,
    to_means,
    totals_by,
    with_subtotals,
)
from motionlake.operators.joins import fits_broadcast, join_on, lookup_join
from motionlake.operators.ordering import with_running_sums
from motionlake.operators.selection import drop_nulls, filter_valid_readings
from motionlake.schema import ACTIVITY_AND_MODEL, AXES
from motionlake.session import overridden
from motionlake.storage.scratch import materialize

GROUP_KEYS = list(ACTIVITY_AND_MODEL)
HISTORY_PREFIX = "hist_avg_"

MAGNITUDE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# An estimate's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000
# Prevents floating-point rounding from dropping values exactly on the clipping bound.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def compute_historical_means(readings: DataFrame) -> DataFrame:
    """Average every numeric column, including timestamps and index, per activity and model."""
    return means_by(readings, GROUP_KEYS, HISTORY_PREFIX)


def join_historical_means(live_means: DataFrame, history: DataFrame) -> DataFrame:
    """Inner join live and historical means on activity and model. Null keys never match."""
    return live_means.join(history, GROUP_KEYS)


def compute_axis_totals(readings: DataFrame) -> DataFrame:
    return totals_by(filter_valid_readings(readings), GROUP_KEYS, AXES)


def compare_cubes(live_totals: DataFrame, history_totals: DataFrame) -> DataFrame:
    """Full outer join live and historical means at every level of the cube."""
    live = to_means(with_subtotals(live_totals, GROUP_KEYS), count="live_count")
    history = to_means(
        with_subtotals(history_totals, GROUP_KEYS), HISTORY_PREFIX, "hist_count"
    )
    join_keys = [*GROUP_KEYS, GROUPING_ID]
    count_cols = ["live_count", "hist_count"]
    mean_cols = [prefix + axis for prefix in ("avg_", HISTORY_PREFIX) for axis in AXES]
    return (
        join_on(live, history, join_keys, "full")
        .fillna(0, count_cols)
        .select(*join_keys, *count_cols, *mean_cols)
    )


def _stable_stddev(column: Column | str) -> Column:
    """Return the sample standard deviation, forced to 0 for constant values despite rounding."""
    return when(F.min(column) < F.max(column), stddev_samp(column)).otherwise(0.0)


def compute_axis_baseline(readings: DataFrame, min_readings: int) -> DataFrame:
    """Compute the mean and stddev per activity, model and axis, given at least ``min_readings``."""
    axis_stats = [
        struct(
            lit(axis).alias("axis"),
            avg(axis).alias("hist_mean"),
            _stable_stddev(axis).alias("hist_sd"),
        )
        for axis in AXES
    ]
    return (
        filter_valid_readings(readings, *GROUP_KEYS)
        .groupBy(*GROUP_KEYS)
        .agg(count("*").alias(ROW_COUNT), array(*axis_stats).alias("axes"))
        .filter(col(ROW_COUNT) >= min_readings)
        .select(*GROUP_KEYS, inline("axes"))
    )


def detect_drift(
    live_totals: DataFrame, baseline: DataFrame, min_readings: int, threshold: float
) -> DataFrame:
    """Compute each live mean's z-score against the baseline and flag drift beyond ``threshold``."""
    means = to_means(live_totals.filter(col(ROW_COUNT) >= min_readings))
    axis_means = [col(f"avg_{axis}").alias(axis) for axis in AXES]
    live = means.select(*GROUP_KEYS, *axis_means).unpivot(
        GROUP_KEYS, list(AXES), "axis", "live_mean"
    )
    z_score = try_divide(col("live_mean") - col("hist_mean"), "hist_sd")
    return live.join(baseline, [*GROUP_KEYS, "axis"]).withColumns(
        {"shift": z_score, "drifted": coalesce(F.abs(z_score) > threshold, lit(False))}
    )


def compute_magnitude_baseline(readings: DataFrame, min_readings: int) -> DataFrame:
    """Compute the magnitude's ``mean`` and ``sd``, skipping small and zero-variance groups."""
    return (
        filter_valid_readings(readings, *GROUP_KEYS)
        .withColumn("magnitude", magnitude())
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias(ROW_COUNT),
            avg("magnitude").alias("mean"),
            _stable_stddev("magnitude").alias("sd"),
        )
        .filter((col(ROW_COUNT) >= min_readings) & (col("sd") > 0))
        .drop(ROW_COUNT)
    )


def find_outliers(
    readings: DataFrame, baseline: DataFrame, threshold: float
) -> DataFrame:
    """Return readings whose magnitude is over ``threshold`` standard deviations from baseline."""
    magnitudes = filter_valid_readings(readings, *GROUP_KEYS).withColumn(
        "magnitude", magnitude()
    )
    z_score = try_divide(col("magnitude") - col("mean"), "sd")
    return (
        lookup_join(magnitudes, baseline, GROUP_KEYS)
        .select(
            "device", "creation_time", *GROUP_KEYS, "magnitude", z_score.alias("score")
        )
        .filter(F.abs("score") > threshold)
    )


def compute_axis_moments(readings: DataFrame, live: bool) -> DataFrame:
    """Compute mergeable baseline moments. ``live_count`` counts the rows from the live stream."""
    moments = moments_by(filter_valid_readings(readings), GROUP_KEYS, AXES)
    return moments.withColumn("live_count", col(ROW_COUNT) * int(live))


def merge_baselines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    live_count = F.sum("live_count").alias("live_count")
    return merge_moments(existing.unionByName(incoming), GROUP_KEYS, AXES, live_count)


def describe_baseline(moments: DataFrame) -> DataFrame:
    """Convert baseline moments to counts, means and sample standard deviations."""
    bessel_correction = try_divide(ROW_COUNT, col(ROW_COUNT) - 1)
    return moments.select(
        *GROUP_KEYS,
        (col(ROW_COUNT) - col("live_count")).alias("history_count"),
        "live_count",
        *[f"avg_{axis}" for axis in AXES],
        *[
            sqrt(col(f"var_{axis}") * bessel_correction).alias(f"sd_{axis}")
            for axis in AXES
        ],
    )


def estimate_magnitude_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate ``MAGNITUDE_QUANTILES`` per activity and model using mergeable sketches."""
    probabilities = list(MAGNITUDE_QUANTILES.values())
    estimates = percentile_approx(magnitude(), probabilities, QUANTILE_ACCURACY)
    groups = (
        filter_valid_readings(readings)
        .groupBy(*GROUP_KEYS)
        .agg(count("*").alias(ROW_COUNT), estimates.alias("at"))
    )
    quantile_cols = [
        col("at")[i].alias(name) for i, name in enumerate(MAGNITUDE_QUANTILES)
    ]
    with overridden(readings.sparkSession, SKETCH_AGG_CONF):
        return materialize(
            groups.select(*GROUP_KEYS, ROW_COUNT, *quantile_cols), "quantiles"
        )


def compute_sigma_clipped_stats(
    readings: DataFrame, sigma: float = 3, iterations: int = 10
) -> DataFrame:
    """Compute the magnitude's sigma-clipped mean and standard deviation per activity and model.

    A group's retained values always form an interval, so each iteration only tightens two bounds
    per group and re-aggregates the same narrow table. Iterations after convergence have no effect.
    """
    magnitudes = filter_valid_readings(readings).select(
        *GROUP_KEYS, magnitude().alias("value")
    )
    value = col("value")
    agg_exprs = [
        count("*").alias("kept_count"),
        avg(value).alias("avg_magnitude"),
        stddev_pop(value).alias("sd_magnitude"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    ]
    # Iterate on a numeric surrogate key, which is much cheaper to join on than two strings.
    initial_stats = (
        magnitudes.groupBy(*GROUP_KEYS)
        .agg(*agg_exprs)
        .withColumn("id", monotonically_increasing_id())
    )
    groups = materialize(initial_stats, "groups")
    can_broadcast = fits_broadcast(groups)
    values = lookup_join(
        magnitudes, groups.select(*GROUP_KEYS, "id"), GROUP_KEYS, small=can_broadcast
    ).drop(*GROUP_KEYS)
    values = materialize(values, "magnitudes")

    mean = col("avg_magnitude")
    has_variance = col("least") < col("greatest")
    max_deviation = when(
        has_variance, col("sd_magnitude") * (sigma * ROUNDING_TOLERANCE_FACTOR)
    )
    low = greatest("least", mean - max_deviation)
    high = least("greatest", mean + max_deviation)
    clipped_stats = groups
    for _ in range(iterations):
        bounds = clipped_stats.select("id", low.alias("low"), high.alias("high"))
        with_bounds = lookup_join(
            values, bounds, ["id"], small=can_broadcast, null_keys=False
        )
        clipped_stats = (
            with_bounds.filter("value BETWEEN low AND high")
            .groupBy("id")
            .agg(*agg_exprs)
        )
    group_sizes = groups.select("id", *GROUP_KEYS, col("kept_count").alias(ROW_COUNT))
    return group_sizes.join(clipped_stats, "id").drop("id", "least", "greatest")


def compute_ks_distance(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance per device model and axis."""
    keys = ["model", "axis"]
    combined = history.withColumn("is_live", lit(False)).unionByName(
        live.withColumn("is_live", lit(True))
    )
    histogram = (
        drop_nulls(combined, "model")
        .unpivot(["model", "is_live"], list(AXES), "axis", "value")
        .filter(all_finite("value"))
        .groupBy(*keys, "value")
        .agg(count_if(~col("is_live")).alias("hist"), count_if("is_live").alias("live"))
    )

    def ecdf(source: str) -> Column:
        return (col(f"{source}_before") + col(source)) / col(f"{source}_total")

    return (
        with_running_sums(histogram, keys, ["value"], ["hist", "live"])
        .filter("hist_total > 0 AND live_total > 0")
        .groupBy(*keys)
        .agg(
            F.sum("hist").alias("hist_count"),
            F.sum("live").alias("live_count"),
            F.max(F.abs(ecdf("hist") - ecdf("live"))).alias("ks_distance"),
        )
    )
