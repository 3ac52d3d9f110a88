"""Recording concurrency and sample throughput for ingestion capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, greatest, lit

from motionlake.functions.times import SECOND
from motionlake.operators.intervals import Span, totals_over_time
from motionlake.operators.selection import drop_nulls
from motionlake.operators.timeline import runs
from motionlake.schema import SAMPLE_KEY

RECORDING_SPAN = Span("start_time", "end_time")
RATE_COLUMN = "samples_per_second"


def sessionize_recordings(readings: DataFrame, max_gap: int = 30 * SECOND) -> DataFrame:
    """Sessionize samples per model and device, splitting at gaps longer than ``max_gap``.

    ``RATE_COLUMN`` is rounded down, and is 0 for a single-sample session. Rows with the same
    model, device and timestamp count as one sample.
    """
    samples = drop_nulls(readings, *SAMPLE_KEY).select("model", *SAMPLE_KEY).distinct()
    interval_count = (col("sample_count") - 1).cast("decimal(20)")
    duration = greatest(col(RECORDING_SPAN.end) - col(RECORDING_SPAN.start), lit(1))
    sessions = runs(samples, ["model", "device"], "creation_time", max_gap)
    return sessions.withColumn(
        RATE_COLUMN, call_function("div", interval_count * SECOND, duration)
    )


def compute_concurrent_load(
    readings: DataFrame, max_gap: int = 30 * SECOND
) -> DataFrame:
    """Return the maximal intervals of constant ``recording_count`` and total rate per model.

    Timestamps come from device clocks, so curate the readings first if clock skew matters.
    """
    sessions = sessionize_recordings(readings, max_gap)
    return totals_over_time(
        sessions, ["model"], RECORDING_SPAN, "recording_count", [RATE_COLUMN]
    )
