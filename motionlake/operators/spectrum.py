"""Periodograms of unevenly spaced samples, computed by partial aggregation.

With e = exp(-2πi f t), the Fourier transform of a group's mean-centred values is
Σ v·e - mean · Σ e. Both sums can be computed over any subset of the group and merged later, without
knowing the mean. Tasks compute them for one Arrow batch at a time, and Spark adds the partial sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when
from pyspark.sql.types import StructType

from motionlake.functions.signal import squared_length
from motionlake.operators.aggregates import ROW_COUNT

_COMPLEX_PARTS = ("real", "imag")


def periodograms(
    samples: DataFrame,
    keys: Sequence[str],
    seconds: Column,
    value: Column,
    freqs_hz: Sequence[float],
) -> DataFrame:
    """Compute a periodogram per key, returning ``ROW_COUNT`` and a ``powers`` array.

    The power at each frequency is the squared magnitude of the Fourier transform of the
    mean-centred values, divided by the squared row count. It is exactly 0 for a constant signal.
    Times and values must be non-null. Null keys form their own group.

    Rows are shuffled by key only to reduce the number of partial results. Spark may split a large
    group across tasks, and no task holds more than one batch at a time.
    """
    keys = list(keys)
    sum_cols = [
        f"_{kind}_{part}_{freq_idx}"
        for freq_idx in range(len(freqs_hz))
        for kind in ("plain", "weighted")
        for part in _COMPLEX_PARTS
    ]
    schema = StructType(list(samples.select(*keys).schema)).add(ROW_COUNT, "long")
    for name in ("_total", "_least", "_greatest", *sum_cols):
        schema.add(name, "double")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_starts = _group_starts(batch.select(keys))
            times = batch["_seconds"].to_numpy()
            values = batch["_value"].to_numpy()
            with np.errstate(invalid="ignore", over="ignore"):
                partials = _compute_fourier_sums(times, values, group_starts, freqs_hz)
            yield pa.record_batch(
                [*batch.select(keys).take(group_starts), *partials], names=schema.names
            )

    aggregated = (
        samples.select(
            *keys,
            seconds.cast("double").alias("_seconds"),
            value.cast("double").alias("_value"),
        )
        .hint("rebalance", *keys)
        .sortWithinPartitions(*reversed(keys))
        .mapInArrow(compute_partial_sums, schema)
        .groupBy(*keys)
        .agg(
            (F.min("_least") == F.max("_greatest")).alias("_flat"),
            *[F.sum(name).alias(name) for name in (ROW_COUNT, "_total", *sum_cols)],
        )
    )
    powers = [
        when(col("_flat"), 0.0).otherwise(_spectral_power(i))
        for i in range(len(freqs_hz))
    ]
    return aggregated.select(*keys, ROW_COUNT, array(*powers).alias("powers"))


def _spectral_power(freq_idx: int) -> Column:
    mean = col("_total") / col(ROW_COUNT)
    return squared_length(
        (col(f"_weighted_{part}_{freq_idx}") - mean * col(f"_plain_{part}_{freq_idx}"))
        / col(ROW_COUNT)
        for part in _COMPLEX_PARTS
    )


def _group_starts(keys: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    run_ends = [
        pc.run_end_encode(column).run_ends.to_numpy() for column in keys.columns
    ]
    return np.unique(np.concatenate([[0], *run_ends]))[:-1]


def _compute_fourier_sums(
    seconds: np.ndarray,
    values: np.ndarray,
    group_starts: np.ndarray,
    freqs_hz: Sequence[float],
) -> list[np.ndarray]:
    partials = [np.diff(group_starts, append=len(values))]
    partials += [
        ufunc.reduceat(values, group_starts)
        for ufunc in (np.add, np.minimum, np.maximum)
    ]
    # Rotate the previous frequency's phasors, so equal steps need sines and cosines only once.
    phasors = np.ones(len(values), complex)
    rotation = None
    cached_step = None
    for step in np.diff(freqs_hz, prepend=0):
        if rotation is None or not np.isclose(step, cached_step, rtol=1e-14, atol=0):
            rotation = np.exp(-2j * np.pi * step * seconds)
            cached_step = step
        phasors *= rotation
        for terms in (phasors, phasors * values):
            group_sums = np.add.reduceat(terms, group_starts)
            partials += [group_sums.real, group_sums.imag]
    return partials
