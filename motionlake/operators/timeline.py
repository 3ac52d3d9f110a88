"""Time series operators that access neighbouring samples without sorting a device in one task.

The data is skewed: a single device can hold a third of all readings, so no window here is
partitioned by the key alone. Rows are bucketed into time slices, and rows near a boundary are
replicated into the adjacent slice. Results are the same as from one sort per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lag,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from motionlake.functions.signal import all_of
from motionlake.functions.times import MINUTE, floor_div
from motionlake.operators.aggregates import max_row_per_key
from motionlake.operators.partitions import spread

SLICE = "_slice"
IS_ORIGINAL = "_own"
CELL = "_cell"
# Keeps the overhead of replicating boundary rows to a few percent.
MARGINS_PER_SLICE = 16


def slice_length(margin: int) -> int:
    return max(MINUTE, MARGINS_PER_SLICE * margin)


def _overlapping_slices(time_col: str, length: int, before: int, after: int) -> Column:
    slice_id = floor_div(time_col, length)
    offset = pmod(time_col, lit(length))
    first_slice = slice_id - (offset < after).cast("long")
    last_slice = slice_id + (offset >= length - before).cast("long")
    return sequence(first_slice, last_slice)


def with_time_slices(
    df: DataFrame,
    time_col: str,
    before: int = 0,
    after: int = 0,
    length: int | None = None,
) -> DataFrame:
    """Add ``SLICE``, replicating rows up to ``before`` and ``after`` outside each slice into it.

    ``IS_ORIGINAL`` is false on the replicas, which should be dropped after the window function
    is applied. The default slice ``length`` assumes timestamps in nanoseconds.
    """
    length = length or slice_length(max(before, after))
    exploded_df = df.withColumn(
        SLICE, explode(_overlapping_slices(time_col, length, before, after))
    )
    return exploded_df.withColumn(
        IS_ORIGINAL, col(SLICE) == floor_div(time_col, length)
    )


def repartition_by_slice(
    df: DataFrame, keys: Sequence[str], time_col: str, before: int = 0, after: int = 0
) -> DataFrame:
    """Add time slices and repartition for ``slice_window``, keeping task size bounded."""
    return spread(with_time_slices(df, time_col, before, after), *keys, SLICE)


def slice_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE).orderBy(*order_by)


def max_row_per_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    count: str | None = None,
) -> DataFrame:
    """Deduplicate by key and timestamp using ``max_row_per_key``, keeping task size bounded.

    Few rows share a timestamp, so they are shuffled first: map-side aggregation would sort each
    input split for almost no reduction. Partitioning by key and minute lets a downstream
    aggregation by time pre-aggregate before its shuffle.
    """
    partitioned_df = spread(
        df.withColumn("_minute", floor_div(time_col, MINUTE)), *keys, "_minute"
    )
    return max_row_per_key(
        partitioned_df, ["_minute", *keys, time_col], order_by, count
    ).drop("_minute")


def _with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    columns: Sequence[str],
) -> DataFrame:
    previous = lag(struct(time_col, *columns)).over(slice_window(keys, time_col))
    within_tolerance = col(time_col) - col("previous")[time_col] <= tolerance
    return (
        repartition_by_slice(df, keys, time_col, before=tolerance)
        .withColumn("previous", previous)
        .filter(IS_ORIGINAL)
        .withColumn("previous", when(within_tolerance, col("previous")))
        .drop(IS_ORIGINAL)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the timestamp and ``columns`` of the key's preceding sample,
    or null if there is none within ``tolerance`` nanoseconds. Timestamps must be unique per key.
    """
    return _with_previous(df, keys, time_col, tolerance, columns).drop(SLICE)


def with_nearest(
    df: DataFrame, keys: Sequence[str], time_col: str, tolerance: int, value_col: str
) -> DataFrame:
    """As-of join rows with a null ``value_col`` to rows with a non-null one, in both directions.

    Returns the former, with the structs ``before`` (inclusive) and ``after``. Each holds the
    timestamp and value of the key's nearest non-null row within ``tolerance``, otherwise null.
    """
    has_value = col(value_col).isNotNull()
    last_non_null = last(when(has_value, struct(time_col, value_col)), ignorenulls=True)
    frame = (Window.unboundedPreceding, Window.currentRow)
    asc_window = slice_window(keys, asc(time_col), has_value.desc()).rowsBetween(*frame)
    desc_window = slice_window(keys, desc(time_col), has_value.asc()).rowsBetween(
        *frame
    )

    def apply_tolerance(side: str) -> Column:
        return when(F.abs(col(side)[time_col] - col(time_col)) <= tolerance, col(side))

    return (
        repartition_by_slice(df, keys, time_col, before=tolerance, after=tolerance)
        .withColumns(
            {
                "before": last_non_null.over(asc_window),
                "after": last_non_null.over(desc_window),
            }
        )
        .filter(col(IS_ORIGINAL) & ~has_value)
        .withColumns(
            {"before": apply_tolerance("before"), "after": apply_tolerance("after")}
        )
        .drop(SLICE, IS_ORIGINAL, value_col)
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    constant_cols: Sequence[str] = (),
    *,
    cut: str | None = None,
    sums: Sequence[str] = (),
    extremes: Sequence[str] = (),
    min_samples: int = 1,
) -> DataFrame:
    """Sessionize each key's samples into maximal runs. Timestamps must be unique per key.

    A run ends at a gap longer than ``max_gap``, when any of ``constant_cols`` changes, or before
    a sample whose ``cut`` column is true. Each run has a ``start_time``, ``end_time`` and
    ``sample_count``, the total of each of ``sums``, and ``min_`` and ``max_`` of ``extremes``.
    """
    unchanged = [col("previous")[name].eqNullSafe(col(name)) for name in constant_cols]
    no_forced_break = [~col(cut)] if cut else []
    continues_run = all_of([col("previous").isNotNull(), *unchanged, *no_forced_break])
    frame = (Window.unboundedPreceding, Window.currentRow)
    run_start = F.max(when(~continues_run, col(time_col))).over(
        slice_window(keys, time_col).rowsBetween(*frame)
    )
    # Aggregate runs within each slice. start_time is null if the run began in an earlier slice.
    partial_runs_df = (
        _with_previous(df, keys, time_col, max_gap, constant_cols)
        .withColumn("start_time", run_start)
        .groupBy(*keys, SLICE, "start_time", *constant_cols)
        .agg(
            F.max(time_col).alias("end_time"),
            F.count("*").alias("sample_count"),
            *[F.sum(name).alias(name) for name in sums],
            *[F.min(name).alias(f"min_{name}") for name in extremes],
            *[F.max(name).alias(f"max_{name}") for name in extremes],
        )
    )
    length = slice_length(max_gap)
    at_boundary = col("start_time").isNull() | (
        pmod("end_time", lit(length)) >= length - max_gap
    )
    # Only partial runs at a slice boundary share a window partition for merging; others get their own.
    candidates_df = partial_runs_df.filter(
        at_boundary | (col("sample_count") >= min_samples)
    ).withColumn("_lane", when(~at_boundary, col("start_time")))
    merge_window = (
        Window.partitionBy(*keys, "_lane").orderBy("end_time").rowsBetween(*frame)
    )
    return (
        candidates_df.withColumn("start_time", F.max("start_time").over(merge_window))
        .groupBy(*keys, "_lane", "start_time", *constant_cols)
        .agg(
            F.max("end_time").alias("end_time"),
            *[F.sum(name).alias(name) for name in ("sample_count", *sums)],
            *[F.min(f"min_{name}").alias(f"min_{name}") for name in extremes],
            *[F.max(f"max_{name}").alias(f"max_{name}") for name in extremes],
        )
        .filter(col("sample_count") >= min_samples)
        .drop("_lane")
    )


def with_cell(df: DataFrame, time_col: str, tolerance: int) -> DataFrame:
    """Add the ``CELL`` time bucket, the join key to a presence index with the same tolerance."""
    return df.withColumn(CELL, floor_div(time_col, MARGINS_PER_SLICE * tolerance))


def build_presence_index(
    df: DataFrame, columns: Sequence[str], time_col: str, tolerance: int
) -> DataFrame:
    """Return the distinct ``columns`` values in or within ``tolerance`` of each ``CELL`` bucket.

    This records, for example, which of a user's devices were active. Joining a sample to the
    index instead of to other samples keeps its cost independent of the sampling rate.
    """
    buckets = _overlapping_slices(
        time_col, MARGINS_PER_SLICE * tolerance, tolerance, tolerance
    )
    return df.select(*columns, explode(buckets).alias(CELL)).distinct()
