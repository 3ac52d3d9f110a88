"""Streaming alerts for device outages and recoveries, using bounded state.

An *uptime interval* is a sequence of a device's arrivals with no long gap. Each device is a state
machine that stores only its open intervals. One timer emits an interval's start event, another
closes it, and the state of an inactive device is evicted. All timestamps come from the collector,
since a device's own clock may be decades off.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, struct, try_subtract
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from motionlake.functions.times import HOUR_MS, MINUTE_MS, floor_div
from motionlake.operators.selection import drop_nulls
from motionlake.streaming.clock import (
    Heartbeats,
    to_event_time_ms,
    epoch_ms_to_event_time,
)
from motionlake.streaming.file_sink import FileSink
from motionlake.streaming.job import Job, Running
from motionlake.streaming.state import pre_aggregate

EVENTS_TABLE = "events"
HEARD, SILENT, LATE = "heard", "silent", "late"
_SPAN_AGGREGATIONS = {"first_heard": "min", "last_heard": "max"}
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_AGGREGATIONS)


class UptimeInterval(NamedTuple):
    first: int
    last: int
    announced: bool = False


@dataclass(frozen=True)
class OutageRule:
    """Defines an outage as a gap of more than ``silence_ms`` in a device's arrivals.

    Events are delayed by a further ``disorder_ms`` to allow for out-of-order rows. A row beyond
    that tolerance may invalidate an emitted event, in which case the outages are corrected.
    """

    silence_ms: int = 6 * HOUR_MS
    disorder_ms: int = 5 * MINUTE_MS

    def __post_init__(self):
        if self.silence_ms < 1 or self.disorder_ms < 0:
            raise ValueError(
                "the silence must be positive, and the disorder not negative"
            )

    def step(
        self,
        stored_intervals: list[UptimeInterval],
        new_intervals: Iterable[UptimeInterval],
        watermark: int,
    ) -> tuple[list[UptimeInterval], list[tuple[str, int, int]]]:
        """Merge a device's intervals and return those still open, along with the events to emit."""
        open_intervals, events = [], []
        for interval in self._merged([*stored_intervals, *new_intervals]):
            is_expired = self._end_of(interval) < watermark
            if is_expired and not any(
                interval.first <= stored.first <= interval.last
                for stored in stored_intervals
            ):
                events.append((LATE, interval.first, interval.last))
                continue
            if not interval.announced and to_event_time_ms(interval.first) < watermark:
                events.append((HEARD, interval.first, interval.last))
                interval = interval._replace(announced=True)
            if is_expired:
                events.append((SILENT, interval.first, interval.last))
            else:
                open_intervals.append(interval)
        return open_intervals, events

    def timer(self, interval: UptimeInterval) -> int:
        """Return the event-time timeout for an open interval's next event."""
        return (
            self._end_of(interval)
            if interval.announced
            else max(to_event_time_ms(interval.first), 1)
        )

    def _end_of(self, interval: UptimeInterval) -> int:
        return to_event_time_ms(interval.last) + self.silence_ms

    def _merged(self, intervals: list[UptimeInterval]) -> list[UptimeInterval]:
        """Merge intervals that are at most ``silence_ms`` apart.

        If an interval's start moves earlier, its start event is emitted again.
        """
        merged: list[UptimeInterval] = []
        for interval in sorted(
            intervals, key=lambda interval: (interval.first, not interval.announced)
        ):
            if merged and interval.first - merged[-1].last <= self.silence_ms:
                merged[-1] = merged[-1]._replace(
                    last=max(merged[-1].last, interval.last)
                )
            else:
                merged.append(interval)
        return merged


def start_outage_alerts(
    feed: DataFrame, job: Job, rule: OutageRule = OutageRule()
) -> Running:
    """Detect outages (see ``compute_outages``), ignoring rows without a device or arrival time.

    ``EVENTS_TABLE`` in the job's ``FileSink`` is append-only, so other streams can consume it. An
    interval emits ``HEARD`` when it starts and ``SILENT`` (the alert) when it times out. One that
    had already expired when it was read emits ``LATE`` and raises no alert.
    ``Heartbeats`` let pending timeouts fire when the feed is idle or has ended.
    """
    arrival_time = col("arrival_time")
    arrivals = drop_nulls(feed, "device", "arrival_time").select(
        "device",
        floor_div(arrival_time, rule.silence_ms).alias("cell"),
        *map(arrival_time.alias, _SPAN_AGGREGATIONS),
    )
    # Arrivals in the same bin of width silence_ms belong to one interval, so pre-aggregating them
    # keeps the shuffle small for high-volume devices.
    partial_intervals = pre_aggregate(
        arrivals, ["device", "cell"], **_SPAN_AGGREGATIONS
    ).drop("cell")
    events = (
        Heartbeats(feed.sparkSession, job)
        .never_late(
            partial_intervals,
            epoch_ms_to_event_time(col("last_heard")),
            rule.disorder_ms,
        )
        .groupBy("device")
        .applyInPandasWithState(
            partial(_update_device_state, rule),
            f"device string, event string, {_SPAN_SCHEMA}",
            f"spells array<struct<{_SPAN_SCHEMA}, announced boolean>>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    sink = FileSink(feed.sparkSession, job)
    return Running(
        sink.start({EVENTS_TABLE: events}),
        lambda: compute_outages(sink.read(EVENTS_TABLE), rule),
    )


def compute_outages(events: DataFrame, rule: OutageRule = OutageRule()) -> DataFrame:
    """Return one row per outage: ``device``, ``silent_since``, ``back_at`` and ``silent_ms``.

    The last two are null for an ongoing outage. Late intervals shorten, split or remove the outages
    they overlap. A device has two events per interval, regardless of how many readings it sends.
    """
    device_window = Window.partitionBy("device").orderBy(*_SPAN_AGGREGATIONS)
    cumulative_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    interval_end = struct("last_heard", (col("event") != HEARD).alias("is_over"))
    gaps = events.select(
        "device",
        F.max(interval_end).over(cumulative_window).alias("end"),
        lead("first_heard").over(device_window).alias("back_at"),
    )
    gap_start = col("end.last_heard")
    gap_end = col("back_at")
    is_outage = coalesce(
        gap_end.cast("decimal(20)") - gap_start > rule.silence_ms, "end.is_over"
    )
    duration_ms = try_subtract(gap_end, gap_start).alias("silent_ms")
    return gaps.where(is_outage).select(
        "device", gap_start.alias("silent_since"), gap_end, duration_ms
    )


def _update_device_state(
    rule: OutageRule, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a device's state on new arrivals or a timeout, and yield any events that are due."""
    stored_intervals = (
        [UptimeInterval(*interval) for interval in state.get[0]] if state.exists else []
    )
    span_arrays = (
        ()
        if state.hasTimedOut
        else (pdf[list(_SPAN_AGGREGATIONS)].to_numpy() for pdf in frames)
    )
    new_intervals = (
        UptimeInterval(*span) for spans in span_arrays for span in spans.tolist()
    )
    open_intervals, events = rule.step(
        stored_intervals, new_intervals, state.getCurrentWatermarkMs()
    )
    if open_intervals:
        state.update((list(map(tuple, open_intervals)),))
        state.setTimeoutTimestamp(min(map(rule.timer, open_intervals)))
    elif state.exists:
        state.remove()
    if events:
        rows = [(*key, *event) for event in events]
        yield pd.DataFrame(rows, columns=["device", "event", *_SPAN_AGGREGATIONS])
