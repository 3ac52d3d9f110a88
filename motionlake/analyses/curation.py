"""Curate raw readings into an analysis-ready table, and diff table versions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from motionlake.functions.labels import normalise_label
from motionlake.functions.signal import all_finite, is_spike, all_not_null
from motionlake.functions.times import (
    DAY_MS,
    MILLISECOND,
    MINUTE,
    delay_ms,
    floor_div,
    utc_day,
)
from motionlake.operators.aggregates import count_by
from motionlake.operators.joins import fits_broadcast, lookup_join
from motionlake.operators.multisets import (
    IncrementalComparison,
    compare_multisets,
    count_overlap,
    compare_incremental,
)
from motionlake.operators.ordering import exact_percentiles
from motionlake.operators.timeline import max_row_per_timestamp
from motionlake.schema import (
    ACTIVITY_AND_MODEL,
    AXES,
    READING_SCHEMA,
    SAMPLE_KEY,
    UNLABELLED,
    VERSION_ORDER,
)
from motionlake.storage.scratch import materialize
from motionlake.storage.tables import SnapshotTable


class CurationResult(NamedTuple):
    """Curation outputs. ``report`` holds the ``row_count`` per ``reason``, including 'kept'."""

    kept: DataFrame
    quarantine: DataFrame
    report: DataFrame


class VersionDiff(NamedTuple):
    differences: DataFrame
    report: DataFrame


def curate(
    readings: DataFrame, path: str, max_delay_ms: int = 3 * DAY_MS
) -> CurationResult:
    """Deduplicate readings, align them to the collector's clock and normalise label and model.

    Rejected rows are quarantined as incomplete, superseded by a higher version of the reading, or
    a spike, in that order of precedence. A device's clock is considered skewed if its median delay
    is negative or exceeds ``max_delay_ms``, and is then corrected by that delay. The three tables
    are written under ``path`` and overwritten on each run. The curated table is partitioned by
    corrected day.
    """
    df = readings.select(*READING_SCHEMA.names)
    is_complete = coalesce(all_not_null(*SAMPLE_KEY) & all_finite(*AXES), lit(False))
    deduplicated = max_row_per_timestamp(
        df.filter(is_complete),
        ["device"],
        "creation_time",
        VERSION_ORDER,
        count="versions",
    )
    deduplicated = materialize(deduplicated, "winners")
    rejected = (
        _with_reason("incomplete", df.filter(~is_complete))
        .unionByName(
            _with_reason(
                "superseded",
                _find_superseded_rows(df.filter(is_complete), deduplicated),
            )
        )
        .unionByName(_with_reason("spike", deduplicated.filter(is_spike())))
    )
    curated = _write_and_reload(
        _normalise_readings(deduplicated.filter(~is_spike()), max_delay_ms),
        path,
        "kept",
        "day",
    )
    quarantine = _write_and_reload(rejected, path, "quarantine")
    reasons = curated.select(lit("kept").alias("reason")).union(
        quarantine.select("reason")
    )
    report = _write_and_reload(
        count_by(reasons, ["reason"], "row_count"), path, "report"
    )
    return CurationResult(curated, quarantine, report)


def compare_versions(old: DataFrame, new: DataFrame, path: str) -> VersionDiff:
    """Diff two tables of readings and write the results under ``path``.

    Overwrites two tables: the rows whose occurrence counts differ, and the counts of old-only,
    new-only and common rows. Only device-minute buckets that changed are compared row by row.
    """
    levels = [utc_day(), col("device"), floor_div("creation_time", MINUTE)]
    comparison = compare_multisets(old, new, levels)
    differences = _write_and_reload(comparison.differences(), path, "differences")
    report = _write_and_reload(
        count_overlap(differences, comparison.old_rows), path, "report"
    )
    return VersionDiff(differences, report)


def deduplicate_delivery(
    history: DataFrame, incoming: DataFrame
) -> IncrementalComparison:
    """Split incoming rows into exact duplicates of historical rows and new rows.

    Each historical row matches at most one incoming copy. Rows for days absent from the history
    are never shuffled. On the history side, only the samples (or, as a fallback, the minutes)
    referenced by the remaining rows are shuffled.
    """
    event_time = col("creation_time")
    return compare_incremental(
        history,
        incoming,
        [utc_day(), col("device"), floor_div(event_time, MINUTE), event_time],
    )


def _write_and_reload(
    df: DataFrame, path: str, name: str, *partition_by: str
) -> DataFrame:
    table = SnapshotTable(df.sparkSession, f"{path}/{name}", partition_by=partition_by)
    table.replace(df)
    return table.read()


def _with_reason(reason: str, df: DataFrame) -> DataFrame:
    return df.select(*READING_SCHEMA.names, lit(reason).alias("reason"))


def _find_superseded_rows(df: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return rows dropped by deduplication, comparing full rows only for the few duplicate keys."""
    multi_version = deduplicated.filter("versions > 1").select(*df.columns)
    keys = multi_version.select(*SAMPLE_KEY)
    keys = broadcast(keys) if fits_broadcast(keys) else keys
    return (
        df.join(keys, list(SAMPLE_KEY), "left_semi")
        .select(*df.columns)
        .exceptAll(multi_version)
    )


def _normalise_readings(readings: DataFrame, max_delay_ms: int) -> DataFrame:
    delays = readings.select("device", delay_ms().alias("delay"))
    medians = exact_percentiles(delays, ["device"], "delay", {"offset_ms": 50})
    clock_offsets = materialize(
        medians.filter(~col("offset_ms").between(0, max_delay_ms)), "clocks"
    )
    normalised_cols = {
        name: when(~normalise_label(name).isin("", UNLABELLED), normalise_label(name))
        for name in ACTIVITY_AND_MODEL
    }
    return (
        lookup_join(readings, clock_offsets, ["device"], "left", null_keys=False)
        .withColumns({"offset_ms": coalesce("offset_ms", lit(0)), **normalised_cols})
        .withColumn(
            "measured_ms", floor_div("creation_time", MILLISECOND) + col("offset_ms")
        )
        .withColumn("day", utc_day("measured_ms", DAY_MS))
        .select(
            *SAMPLE_KEY,
            "offset_ms",
            "measured_ms",
            "day",
            "user_name",
            "model",
            "gt",
            *AXES,
        )
    )
