"""Exact Theil-Sen slope of a series, without holding all pairwise slopes in memory."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

SLOPE_BATCH_SIZE = 1_000_000


def median_slope(
    times: Column, values: Column, batch_size: int = SLOPE_BATCH_SIZE
) -> Column:
    """Return the median slope over all pairs of points, or null for a single point.

    Both inputs are integer arrays, and ``times`` must be strictly increasing.
    """

    @pandas_udf("double")
    def median_slope_udf(time_arrays: pd.Series, value_arrays: pd.Series) -> pd.Series:
        series = zip(time_arrays, value_arrays)
        medians = [
            _compute_median_slope(t.astype(float), v.astype(float), batch_size)
            for t, v in series
        ]
        return pd.Series(medians, dtype=float)

    return median_slope_udf(times, values)


def _iter_slope_batches(
    times: np.ndarray, values: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield all pairwise slopes in batches of about ``batch_size``."""
    rows_per_batch = max(1, batch_size // len(times))
    for start in range(0, len(times) - 1, rows_per_batch):
        time_deltas = times[start + 1 :] - times[start : start + rows_per_batch, None]
        value_deltas = (
            values[start + 1 :] - values[start : start + rows_per_batch, None]
        )
        yield value_deltas[time_deltas > 0] / time_deltas[time_deltas > 0]


def _compute_median_slope(
    times: np.ndarray, values: np.ndarray, batch_size: int
) -> float | None:
    """Compute the exact median pairwise slope.

    For large inputs, a random sample of pairs gives likely bounds on the median. One pass counts
    the slopes up to each bound and retains only those in between. If the median falls outside
    the bounds, they are widened and the pass is repeated.
    """
    num_pairs = len(times) * (len(times) - 1) // 2
    if num_pairs <= batch_size:
        return (
            np.median(np.concatenate([*_iter_slope_batches(times, values, batch_size)]))
            if num_pairs
            else None
        )
    i, j = np.random.default_rng(0).integers(
        len(times), size=(2, round(num_pairs ** (2 / 3)))
    )
    i, j = i[i != j], j[i != j]
    sampled_slopes = np.sort(
        np.append((values[i] - values[j]) / (times[i] - times[j]), [-np.inf, np.inf])
    )
    median_ranks = np.array([(num_pairs - 1) // 2, num_pairs // 2])
    margin = 2 * int(np.sqrt(len(sampled_slopes)))
    while True:
        low, high = sampled_slopes.take(
            len(sampled_slopes) // 2 + np.array([-margin, margin]), mode="clip"
        )
        num_below_low = 0
        num_at_low = 0
        num_up_to_high = 0
        slopes_in_range = []
        for batch in _iter_slope_batches(times, values, batch_size):
            num_below_low += np.count_nonzero(batch < low)
            num_at_low += np.count_nonzero(batch == low)
            num_up_to_high += np.count_nonzero(batch <= high)
            slopes_in_range.append(batch[(batch > low) & (batch < high)])
        if num_below_low <= median_ranks[0] and median_ranks[1] < num_up_to_high:
            candidates = np.sort(np.concatenate([[low], *slopes_in_range, [high]]))
            return candidates.take(
                median_ranks - num_below_low - num_at_low + 1, mode="clip"
            ).mean()
        margin *= 2
