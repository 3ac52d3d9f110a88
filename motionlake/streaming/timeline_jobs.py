"""Sessionization and activity change jobs, whose results can be revised by late readings.

Each device's timeline is held in the state store in time buckets, so a batch loads only the
affected buckets and writes their updates to a changelog. Results that span buckets merge on read.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    pmod,
    struct,
    try_subtract,
    when,
)

from motionlake.functions.labels import on_stairs
from motionlake.functions.times import DAY, MINUTE, SECOND, floor_div
from motionlake.operators.aggregates import ROW_COUNT
from motionlake.operators.ordering import with_preceding
from motionlake.operators.selection import drop_nulls
from motionlake.schema import SAMPLE_KEY
from motionlake.streaming.job import Job, Running
from motionlake.streaming.sinks import upsert_table
from motionlake.streaming.state import (
    pre_aggregate,
    null_safe_sort_keys,
    fold_by_key,
    max_row_per_time,
)

SESSION_KEY = ("device", "start_time")
_SESSION_AGGREGATIONS = {
    "start_time": "min",
    "end_time": "max",
    ROW_COUNT: "sum",
    "stairs_count": "sum",
}


def start_sessions(feed: DataFrame, job: Job, silence: int = 30 * SECOND) -> Running:
    """Sessionize each device's readings, splitting on inactivity gaps longer than ``silence``.

    State holds the sessions per device and day. An extended session is re-emitted, and a session
    merged into another is emitted as a tombstone with zero readings.
    """
    time = col("creation_time")
    initial_values = [time, time, lit(1), coalesce(on_stairs(), lit(False))]
    spans = drop_nulls(feed, *SAMPLE_KEY).select(
        "device",
        floor_div(time, DAY).alias("day"),
        floor_div(time, silence).alias("cell"),
        *[
            value.cast("long").alias(name)
            for name, value in zip(_SESSION_AGGREGATIONS, initial_values)
        ],
    )
    # Readings in the same gap-sized bucket always share a session, so they can be pre-aggregated.
    partial_sessions = pre_aggregate(
        spans, ["device", "day", "cell"], **_SESSION_AGGREGATIONS
    ).drop("cell")
    output_ddl = ", ".join(f"{name} long" for name in _SESSION_AGGREGATIONS)
    updates = fold_by_key(
        partial_sessions,
        ["device", "day"],
        partial(_update_session_state, silence),
        output_ddl,
    )

    def merge_across_days(latest_df: DataFrame) -> DataFrame:
        sessions = latest_df.filter(col(ROW_COUNT) > 0)
        since_midnight = pmod("start_time", lit(DAY))
        near_midnight = (
            least(since_midnight, DAY - pmod("end_time", lit(DAY))) <= silence
        )
        merged_df = _merge_spans(sessions.filter(near_midnight), ["device"], silence)
        return merged_df.unionByName(sessions.filter(~near_midnight))

    return upsert_table(updates.drop("day"), job, SESSION_KEY, mode="append").then(
        merge_across_days
    )


def _update_session_state(
    silence: int, before: list[tuple], pieces: Iterator[tuple]
) -> tuple[list[tuple], list[tuple]]:
    sessions: list[tuple] = []
    for start, end, row_count, stairs_count in sorted([*before, *pieces]):
        if sessions and start <= sessions[-1][1] + silence:
            start, prev_end, prev_row_count, prev_stairs_count = sessions.pop()
            end = max(end, prev_end)
            row_count = row_count + prev_row_count
            stairs_count = stairs_count + prev_stairs_count
        sessions.append((start, end, row_count, stairs_count))
    start_times = {session[0] for session in sessions}
    tombstones = [
        (start, end, 0, 0) for start, end, _, _ in before if start not in start_times
    ]
    return sessions, [*set(sessions).difference(before), *tombstones]


def _merge_spans(spans: DataFrame, keys: Sequence[str], silence: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``silence`` apart.

    The input stays small: a device has at most two day-boundary sessions per day, however many
    readings it sends.
    """
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("start_time") > prev_max_end + silence, lit(True))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("opens", is_session_start)
        .withColumn(
            "start_time",
            F.max(when(col("opens"), col("start_time"))).over(running_window),
        )
        .groupBy(*keys, "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum(ROW_COUNT).alias(ROW_COUNT),
            F.sum("stairs_count").alias("stairs_count"),
        )
    )


def start_activity_changes(feed: DataFrame, job: Job) -> Running:
    """Track each device's label changes, with the duration of the previous label.

    State holds the samples per device and minute, each with its latest label by arrival time. The
    job's table stores candidate change points: each minute's first sample, and any sample whose
    label differs from the previous one. These include every actual change. A candidate invalidated
    by a late reading is re-emitted as a tombstone with a null label.
    """
    latest_df = pre_aggregate(
        drop_nulls(feed, *SAMPLE_KEY, "gt"), [*SAMPLE_KEY, "gt"], arrival_time="max"
    )
    minute = floor_div("creation_time", MINUTE).alias("minute")
    versions = latest_df.select(
        *SAMPLE_KEY, *null_safe_sort_keys(latest_df, ["arrival_time", "gt"]), minute
    )
    output_ddl = "creation_time long, to_gt string"
    candidates = fold_by_key(
        versions, ["device", "minute"], _update_label_state, output_ddl
    )

    def extract_changes(df: DataFrame) -> DataFrame:
        return _link_changes_across_days(drop_nulls(df, "to_gt")).filter(
            col("from_gt") != col("to_gt")
        )

    return upsert_table(candidates.drop("minute"), job, SAMPLE_KEY, mode="append").then(
        extract_changes
    )


def _update_label_state(
    before: list[tuple], versions: Iterator[tuple]
) -> tuple[list[tuple], list[tuple]]:
    samples = max_row_per_time(before, versions)
    old = _find_label_changes(before)
    new = _find_label_changes(samples)
    return samples, [
        (time, new.get(time)) for time in old | new if old.get(time) != new.get(time)
    ]


def _find_label_changes(samples: list[tuple]) -> dict[int, str]:
    return {next(run)[0]: label for label, run in groupby(samples, key=itemgetter(-1))}


def _link_changes_across_days(candidates: DataFrame) -> DataFrame:
    """Add the previous label and the time since the device's last change to each candidate."""
    time = col("creation_time")
    day = floor_div("creation_time", DAY)
    labelled_df = candidates.withColumn("mark", struct(time, "to_gt"))
    transitions = with_preceding(
        labelled_df, ["device"], day, [time], maxima=["mark"]
    ).select(*SAMPLE_KEY, col("mark_before.to_gt").alias("from_gt"), "to_gt")
    run_starts = transitions.withColumn(
        "began", when(~col("from_gt").eqNullSafe(col("to_gt")), time)
    )
    return with_preceding(run_starts, ["device"], day, [time], maxima=["began"]).select(
        *transitions.columns, try_subtract(time, "began_before").alias("held_ns")
    )
