"""Detect sensor faults, join them to activity bouts and extract the fault-free intervals."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from motionlake.functions.signal import is_spike
from motionlake.functions.times import MINUTE, SECOND, floor_div
from motionlake.operators.intervals import Span, overlap_join, subtract_intervals
from motionlake.operators.selection import filter_valid_readings
from motionlake.operators.timeline import max_row_per_timestamp, runs, with_previous
from motionlake.schema import AXES, SAMPLE_KEY
from motionlake.storage.scratch import materialize

BOUT = Span("bout_start", "bout_end")
FAULT = Span("fault_start", "fault_end")
CLEAN_SPAN = Span("clean_start", "clean_end")
MIN_STUCK_SAMPLES = 10
# Gaps up to LONGEST_PAUSE are normal; gaps over LONGEST_DROPOUT mean the sensor was turned off.
LONGEST_PAUSE, LONGEST_DROPOUT = SECOND, MINUTE


def detect_sensor_faults(samples: DataFrame) -> DataFrame:
    """Return the ``device``, ``fault_kind``, start and end of each sensor fault.

    The kinds are 'stuck' (repeated values), 'dropout' (an excessive gap between samples) and
    'spike' (a magnitude beyond any human motion). Timestamps must be unique per device.
    """
    stuck_runs = runs(
        samples,
        ["device"],
        "creation_time",
        LONGEST_PAUSE,
        AXES,
        min_samples=MIN_STUCK_SAMPLES,
    )
    spans_by_kind = {
        "stuck": stuck_runs.select("device", "start_time", "end_time"),
        "dropout": _find_dropouts(samples),
        "spike": samples.filter(is_spike()).select(*SAMPLE_KEY, "creation_time"),
    }
    fault_dfs = [
        spans.toDF("device", *FAULT).select(
            "device", lit(kind).alias("fault_kind"), *FAULT
        )
        for kind, spans in spans_by_kind.items()
    ]
    return reduce(DataFrame.unionByName, fault_dfs)


def _find_dropouts(samples: DataFrame) -> DataFrame:
    """Find gaps longer than ``LONGEST_PAUSE`` and no longer than ``LONGEST_DROPOUT``.

    A dropout cannot fit inside a time bucket of width ``LONGEST_PAUSE``, so only each bucket's
    first and last timestamps are shuffled.
    """
    buckets = samples.groupBy(
        "device", floor_div("creation_time", LONGEST_PAUSE).alias("cell")
    ).agg(F.min("creation_time").alias("first"), F.max("creation_time").alias("last"))
    lagged = with_previous(
        buckets, ["device"], "first", LONGEST_DROPOUT + LONGEST_PAUSE, ["last"]
    )
    gap = col("first") - col("previous.last")
    dropouts = lagged.filter((gap > LONGEST_PAUSE) & (gap <= LONGEST_DROPOUT))
    return dropouts.select("device", "previous.last", "first")


def join_bouts_to_faults(readings: DataFrame, max_gap: int = 2 * SECOND) -> DataFrame:
    """Join each bout to the overlapping faults on the same device, adding ``overlap_ns``.

    Bounds are inclusive. Bouts and faults are both derived from the labelled, finite samples,
    deduplicated by latest arrival.
    """
    _, bouts, faults = _materialize_samples_bouts_and_faults(readings, max_gap)
    overlap = least(BOUT.end, FAULT.end) - greatest(BOUT.start, FAULT.start)
    return overlap_join(bouts, faults, ["device"], BOUT, FAULT).select(
        *bouts.columns, "fault_kind", *FAULT, overlap.alias("overlap_ns")
    )


def find_clean_intervals(
    readings: DataFrame, margin: int = SECOND // 2, max_gap: int = 2 * SECOND
) -> DataFrame:
    """Subtract the fault intervals, padded by ``margin`` on both sides, from each bout.

    This avoids discarding a long recording because of one spike. Each remaining interval has a
    ``sample_count``, which may be 0. Bouts and faults are defined as in ``join_bouts_to_faults``.
    """
    samples, bouts, faults = _materialize_samples_bouts_and_faults(readings, max_gap)
    padded_faults = faults.withColumns(
        {
            FAULT.start: greatest(FAULT.start, lit(-(2**63) + margin)) - margin,
            FAULT.end: least(FAULT.end, lit(2**63 - 1 - margin)) + margin,
        }
    )
    clean_intervals = materialize(
        subtract_intervals(bouts, padded_faults, ["device"], BOUT, FAULT, CLEAN_SPAN),
        "clean",
    )
    sample_span = Span("creation_time", "creation_time")
    spans = clean_intervals.select("device", *CLEAN_SPAN)
    clean_samples = overlap_join(
        samples.select(*SAMPLE_KEY), spans, ["device"], sample_span, CLEAN_SPAN
    )
    counts = clean_samples.groupBy("device", CLEAN_SPAN.start).agg(
        count("*").alias("sample_count")
    )
    with_counts = clean_intervals.join(
        counts, ["device", CLEAN_SPAN.start], "left"
    ).fillna(0, "sample_count")
    return with_counts.select(*clean_intervals.columns, "sample_count")


def _materialize_samples_bouts_and_faults(
    readings: DataFrame, max_gap: int
) -> tuple[DataFrame, ...]:
    valid_readings = filter_valid_readings(readings, *SAMPLE_KEY, "gt")
    latest = max_row_per_timestamp(
        valid_readings, ["device"], "creation_time", ["arrival_time", "gt", *AXES]
    )
    samples = materialize(latest.drop("arrival_time"), "samples")
    bouts = runs(samples, ["device"], "creation_time", max_gap, ["gt"])
    bouts = bouts.select("device", "start_time", "end_time", "gt").toDF(
        "device", *BOUT, "gt"
    )
    return (
        samples,
        materialize(bouts, "bouts"),
        materialize(detect_sensor_faults(samples), "faults"),
    )
