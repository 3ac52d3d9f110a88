"""Range joins, subtraction and aggregation for intervals of widely varying length.

A single bin width either replicates long intervals into too many bins or gives short intervals too
many non-overlapping join candidates, so several widths are used. An interval's level is the
narrowest width that fits it. Two intervals are matched at the level of the longer one, using an
equi-join on key, level and bin.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_add,
    try_subtract,
    when,
)

from motionlake.functions.signal import all_of
from motionlake.functions.times import floor_div
from motionlake.operators.ordering import with_preceding
from motionlake.operators.partitions import repartition_join
from motionlake.storage.scratch import materialize

# Bins are 2**bits wide. In nanoseconds that is about 1 s, 9 s, 1 min, 9 min and 73 min.
LEVEL_BITS = (30, 33, 36, 39, 42)


class Span(NamedTuple):
    """Names of the integer columns holding an interval's start and end, both inclusive."""

    start: str
    end: str


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    level_bits: Sequence[int] = LEVEL_BITS,
) -> DataFrame:
    """Join rows with equal keys and overlapping intervals, returning each pair once.

    Rows with a null key, a null bound or an end before their start never match. Intervals longer
    than the widest bin are split across bins, so a hot key is distributed across tasks by time.
    Both sides are scanned twice, first to collect their levels, and must have no column names in
    common other than the join keys.
    """
    left_df = _with_level(left, left_span, level_bits, "_left_level")
    right_df = _with_level(right, right_span, level_bits, "_right_level")
    left_binned = _explode_to_bins(
        left_df, left_span, "_left_level", _collect_levels(right_df, "_right_level")
    )
    right_binned = _explode_to_bins(
        right_df, right_span, "_right_level", _collect_levels(left_df, "_left_level")
    )
    overlap_start = greatest(left_span.start, right_span.start)
    return (
        repartition_join(left_binned, right_binned, *keys, "_level", "_bin")
        .filter(overlap_start <= least(left_span.end, right_span.end))
        # Deduplicate pairs that match in several bins: keep the bin where the overlap starts.
        .filter(col("_level") == greatest("_left_level", "_right_level"))
        .filter(col("_bin") == _bin_index(overlap_start))
        .drop("_left_level", "_right_level", "_level", "_bin")
    )


def subtract_intervals(
    df: DataFrame,
    exclusions: DataFrame,
    keys: Sequence[str],
    span: Span,
    exclusion_span: Span,
    output_span: Span,
    level_bits: Sequence[int] = LEVEL_BITS,
) -> DataFrame:
    """Subtract the ``exclusions`` with matching keys from each distinct row's interval.

    Returns one row per maximal uncovered subinterval, with its bounds added as ``output_span``.
    Exclusions may be overlapping, nested or duplicated. Rows whose interval is fully covered, has a
    null bound or ends before it starts are dropped. Rows with a null key match no exclusions.
    Exclusions are sorted in slices the size of the widest bin, so an interval may have any number.
    """
    intervals = df.filter(col(span.start) <= col(span.end)).distinct()
    excluded = Span("_hole_start", "_hole_end")
    distinct_exclusions = (
        exclusions.select(*keys, *exclusion_span).toDF(*keys, *excluded).distinct()
    )
    overlaps = overlap_join(
        intervals, distinct_exclusions, keys, span, excluded, level_bits
    )
    # A subinterval ends either before an exclusion or at a final sentinel row with no exclusion.
    boundaries = materialize(
        overlaps.unionByName(intervals, allowMissingColumns=True), "stops"
    )
    is_sentinel = isnull(excluded.start)
    position = coalesce(excluded.start, span.end)
    slice_id = shiftright(position.cast("long"), max(level_bits))
    cumulative = with_preceding(
        boundaries, df.columns, slice_id, [position, is_sentinel], maxima=[excluded.end]
    )
    covered_until = col(f"{excluded.end}_before")
    start = when(covered_until.isNull(), col(span.start)).otherwise(
        try_add(covered_until, lit(1))
    )
    end = when(is_sentinel, col(span.end)).otherwise(
        try_subtract(excluded.start, lit(1))
    )
    uncovered = cumulative.filter(start <= end)
    return uncovered.select(
        *df.columns, start.alias(output_span.start), end.alias(output_span.end)
    )


def totals_over_time(
    df: DataFrame,
    keys: Sequence[str],
    span: Span,
    count_col: str,
    sum_cols: Sequence[str] = (),
    slice_bits: int = max(LEVEL_BITS),
) -> DataFrame:
    """Count the active intervals over time per key, and sum their integer ``sum_cols``.

    Returns one row per maximal ``span`` with a constant count, named ``count_col``, and constant
    sums. Periods with no active interval are omitted.

    A sweep line avoids a self-join, which would produce every overlapping pair. Each interval adds
    its values at its start and subtracts them after its end, and these deltas are summed in slices
    of 2**slice_bits. This supports any number of overlaps and distributes each key across tasks.

    Null keys form their own group, null values count as 0 and duplicate rows are counted
    separately. Intervals with a null bound or an end before their start are ignored.
    """
    total_cols = [count_col, *sum_cols]
    values = [lit(1), *(coalesce(name, lit(0)) for name in sum_cols)]
    # Cast to decimal so that end + 1 cannot overflow at the maximum long value.
    start, end = (col(name).cast("decimal(20)") for name in span)
    boundary_events = [
        struct(timestamp.alias("_edge"), lit(sign).cast("long").alias("_sign"))
        for timestamp, sign in [(start, 1), (end + 1, -1)]
    ]
    deltas = (
        df.filter(col(span.start) <= col(span.end))
        .select(*keys, *sum_cols, inline(array(*boundary_events)))
        .groupBy(*keys, "_edge")
        .agg(
            *[
                F.sum(col("_sign") * value).alias(name)
                for name, value in zip(total_cols, values)
            ]
        )
        .filter(~all_of(col(name) == 0 for name in total_cols))
    )
    deltas = materialize(deltas, "edges")
    slice_id = floor_div("_edge", 2**slice_bits)
    # Each boundary ends the span that started at the previous boundary.
    cumulative = with_preceding(
        deltas, keys, slice_id, ["_edge"], sums=total_cols, maxima=["_edge"]
    )
    return cumulative.filter(col(f"{count_col}_before") > 0).select(
        *keys,
        col("_edge_before").cast("long").alias(span.start),
        (col("_edge") - 1).cast("long").alias(span.end),
        *[col(f"{name}_before").alias(name) for name in total_cols],
    )


def _with_level(
    df: DataFrame, span: Span, level_bits: Sequence[int], level_col: str
) -> DataFrame:
    length = try_subtract(span.end, span.start)
    candidate_levels = [when(length < 2**bits, bits) for bits in sorted(level_bits)]
    valid_df = df.filter(col(span.start) <= col(span.end))
    return valid_df.withColumn(
        level_col, coalesce(*candidate_levels, lit(max(level_bits)))
    )


def _collect_levels(df: DataFrame, level_col: str) -> list[int]:
    return [level for (level,) in df.select(level_col).distinct().collect()]


def _bin_index(time: Column) -> Column:
    return call_function("shiftright", time.cast("long"), col("_level"))


def _explode_to_bins(
    df: DataFrame, span: Span, level_col: str, other_levels: list[int]
) -> DataFrame:
    """Explode each row into the bins it overlaps, at every level where it could find a match."""
    join_levels = array(*[greatest(level_col, lit(level)) for level in other_levels])
    bins = sequence(_bin_index(col(span.start)), _bin_index(col(span.end)))
    exploded = df.withColumn(
        "_level", explode(array_distinct(join_levels.cast("array<int>")))
    )
    return exploded.withColumn("_bin", explode(bins))
