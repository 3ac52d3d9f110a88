"""Subsequence search in evenly spaced signals using dynamic time warping (DTW), as a UDTF.

Every subsequence of the pattern's length is a candidate. Most are pruned by the LB_Keogh lower
bound, their distance from the pattern's envelope (Keogh, "Exact indexing of dynamic time
warping", VLDB 2002). Exact DTW is computed only for the rest, vectorized over each batch.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf, collect_list, sort_array, struct
from pyspark.sql.types import StructType

from motionlake.operators.timeline import (
    MARGINS_PER_SLICE,
    IS_ORIGINAL,
    SLICE,
    with_time_slices,
)

_POINTS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Pattern:
    """A ``template`` to search for, with the maximum DTW distance (``limit``) for a match.

    The distance is the square root of the minimum sum of squared differences along an end-to-end
    warping path. Each step advances either or both indices by one, at most ``band`` apart.
    """

    template: Sequence[float]
    limit: float
    band: int = 2

    def __post_init__(self):
        if (
            not len(self.template)
            or not all(map(math.isfinite, self.template))
            or self.band < 0
        ):
            raise ValueError(
                "a pattern needs finite values and a band that is not negative"
            )

    def lower_bounds(self, values: np.ndarray) -> np.ndarray:
        """Return the LB_Keogh lower bound on the DTW distance for each start index."""
        num_candidates = max(len(values) - len(self.template) + 1, 0)
        sum_squares = np.zeros(num_candidates)
        for i in range(len(self.template)):
            band_values = [self.template[j] for j in self._partners(i)]
            points = values[i : i + num_candidates]
            sum_squares += (
                points - np.clip(points, min(band_values), max(band_values))
            ) ** 2
        return np.sqrt(sum_squares)

    def distances(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the DTW distances at ``starts``, retaining only the previous cost matrix row."""
        prev_row = {-1: np.zeros(len(starts))}
        for i in range(len(self.template)):
            points, row = values[starts + i], {}
            for j in self._partners(i):
                prev_costs = [prev_row.get(j - 1), prev_row.get(j), row.get(j - 1)]
                min_cost = np.minimum.reduce(
                    [cost for cost in prev_costs if cost is not None]
                )
                row[j] = min_cost + (points - self.template[j]) ** 2
            prev_row = row
        return np.sqrt(prev_row[len(self.template) - 1])

    def _partners(self, index: int) -> range:
        return range(
            max(index - self.band, 0), min(index + self.band + 1, len(self.template))
        )


def find_best_matches(
    df: DataFrame, keys: Sequence[str], tick_col: str, value_col: str, pattern: Pattern
) -> DataFrame:
    """Return the keys, ``first_tick`` and ``distance`` of matches that overlap no better match.

    ``tick_col`` is a sequence number, unique per key; a candidate's ticks must be consecutive.
    Ties go to the earlier match. To spread a hot key over tasks, signals are split into slices
    with enough margin to compare each of their candidates with all overlapping ones.
    """
    keys, span = list(keys), len(pattern.template) - 1
    length = MARGINS_PER_SLICE * 3 * (span + 1)
    slices_df = (
        with_time_slices(df, tick_col, before=span, after=2 * span, length=length)
        .groupBy(*keys, SLICE)
        .agg(
            sort_array(collect_list(struct(tick_col, value_col, IS_ORIGINAL))).alias(
                "points"
            )
        )
    )
    schema = StructType(list(df.select(*keys).schema))
    schema.add("first_tick", "long").add("distance", "double")
    slices_per_chunk = max(_POINTS_PER_BATCH // length, 1)

    @arrow_udtf(returnType=schema)
    class PatternMatcher:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            for offset in range(0, len(batch), slices_per_chunk):
                chunk = batch.slice(offset, slices_per_chunk)
                with np.errstate(invalid="ignore", over="ignore"):
                    row_indices, *match_cols = _search_slices(chunk["points"], pattern)
                yield pa.table(
                    [*chunk.select(keys).take(row_indices), *match_cols],
                    names=schema.names,
                )

    return PatternMatcher(slices_df.asTable())


def _search_slices(slices: pa.ListArray, pattern: Pattern) -> tuple[np.ndarray, ...]:
    """Return the row index, first tick and distance of best matches starting at original points."""
    points = slices.flatten()
    ticks, values, is_original = (
        field.to_numpy(zero_copy_only=False) for field in points.flatten()
    )
    row_indices = np.repeat(np.arange(len(slices)), slices.value_lengths().to_numpy())
    span = len(pattern.template) - 1

    starts = np.flatnonzero(pattern.lower_bounds(values) <= pattern.limit)
    ends = starts + span
    starts = starts[
        (row_indices[ends] == row_indices[starts])
        & (ticks[ends] - ticks[starts] == span)
    ]
    distances = pattern.distances(values, starts)
    is_match = distances <= pattern.limit
    starts = starts[is_match]
    distances = distances[is_match]

    # Pruned candidates can be ignored: any candidate that suppresses a match is itself a match.
    suppressed = ~is_original[starts]
    for lag in range(1, min(span + 1, len(starts))):
        overlaps = starts[lag:] - starts[:-lag] <= span
        later_is_better = distances[lag:] < distances[:-lag]
        suppressed[:-lag] |= overlaps & later_is_better
        suppressed[lag:] |= overlaps & ~later_is_better
    return (
        row_indices[starts[~suppressed]],
        ticks[starts[~suppressed]],
        distances[~suppressed],
    )
