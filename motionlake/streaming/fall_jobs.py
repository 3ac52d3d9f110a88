"""Streaming fall detection: alerts on an impact followed by no movement or no data.

Each device and one-minute slice has a small state machine in Spark's state store. An impact stays
pending, with a timeout, until its post-impact window is complete. It then gets a verdict, which
late readings may still update or retract. A late reading can also be an impact itself, so samples
are never evicted. To limit state size, low-power samples are encoded in five bytes each, which
preserves everything needed for classification.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from motionlake.functions.signal import power
from motionlake.functions.times import MILLISECOND, SECOND
from motionlake.operators.selection import filter_valid_readings
from motionlake.operators.timeline import SLICE, slice_length, with_time_slices
from motionlake.schema import SAMPLE_KEY
from motionlake.streaming.clock import Heartbeats, epoch_ms_to_event_time
from motionlake.streaming.job import Job, Running
from motionlake.streaming.sinks import upsert_table
from motionlake.streaming.state import pre_aggregate

_VERDICT_TYPES = {
    "impact_time": "long",
    "power": "double",
    "after_count": "long",
    "verdict": "string",
}
_VERDICT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _VERDICT_TYPES.items()
)
# `due` is the event time, in milliseconds, at which a pending high-power sample times out.
_SAMPLE_DTYPE = np.dtype([("time", "<i8"), ("power", "<f8"), ("due", "<i8")])
_NO_DEADLINE = 2**63 - 1


@dataclass(frozen=True)
class FallRule:
    """Thresholds for detecting and classifying impacts.

    An impact is a high-power sample (above ``impact_power``) not followed by another within
    ``bounce``. Its post-impact window runs from ``bounce`` to ``aftermath`` after the impact. The
    verdict is "silent" if the window has fewer than ``min_samples`` samples, "fall" if all are in
    the ``resting_power`` range, and "moving" otherwise. Power is x^2 + y^2 + z^2, about 96 at rest.

    An impact is pending until the device reports past the window, or the feed's arrival times pass
    it by ``patience_ms``. An impact without an arrival time is classified without waiting.
    """

    impact_power: float = 400
    resting_power: tuple[float, float] = (64, 144)
    bounce: int = SECOND
    aftermath: int = 3 * SECOND
    min_samples: int = 5
    patience_ms: int = 5_000

    def verdict(self, samples: np.ndarray, index: int) -> tuple | None:
        """Classify the high-power sample at ``index`` and return a ``_VERDICT_TYPES`` row.

        Return None if another high-power sample follows within ``bounce``.
        """
        impact = samples[index]
        later_samples = samples[index + 1 :]
        elapsed = later_samples["time"] - impact["time"]
        powers = later_samples["power"]
        window_start, window_end = np.searchsorted(
            elapsed, [self.bounce, self.aftermath], side="right"
        )
        if (powers[:window_start] > self.impact_power).any():
            return None
        window_powers, (rest_min, rest_max) = (
            powers[window_start:window_end],
            self.resting_power,
        )
        if len(window_powers) < self.min_samples:
            verdict = "silent"
        else:
            verdict = (
                "fall"
                if rest_min <= window_powers.min() and window_powers.max() <= rest_max
                else "moving"
            )
        return int(impact["time"]), float(impact["power"]), len(window_powers), verdict


def start_fall_alerts(
    feed: DataFrame, job: Job, rule: FallRule = FallRule()
) -> Running:
    """Detect and classify impacts, deduplicating readings to the maximum power per device and time.

    The job's table is a changelog of verdicts, in which a null verdict marks a retraction.
    Use ``Heartbeats`` to time out pending impacts when the feed is idle or has ended.
    """
    readings_df = filter_valid_readings(feed, *SAMPLE_KEY).select(
        *SAMPLE_KEY, power().alias("power"), "arrival_time"
    )
    samples_df = pre_aggregate(readings_df, SAMPLE_KEY, power="max", arrival_time="max")
    event_time = epoch_ms_to_event_time(col("arrival_time"))
    event_time_df = samples_df.withColumn("arrived", unix_millis(event_time))
    watermarked_df = (
        Heartbeats(feed.sparkSession, job)
        .never_late(event_time_df, event_time)
        .drop("arrival_time")
    )
    verdicts_df = (
        with_time_slices(watermarked_df, "creation_time", after=rule.aftermath)
        .groupBy("device", SLICE)
        .applyInPandasWithState(
            partial(_update_slice_state, rule),
            f"device string, {_VERDICT_SCHEMA}",
            f"soft binary, hard binary, reported array<struct<{_VERDICT_SCHEMA}>>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    running = upsert_table(verdicts_df, job, ["device", "impact_time"], mode="append")
    return running.then(lambda alerts_df: alerts_df.where("verdict IS NOT NULL"))


class _SampleCodec:
    """Serializes a slice's samples for the state store.

    High-power samples are stored in full. Each low-power sample is packed into a short integer:
    its time offset in the slice, plus two bits for whether its power is below, within or above the
    resting range. Decoding gives a representative power from that bucket, preserving all verdicts.
    """

    def __init__(self, rule: FallRule, slice_id: int):
        length = slice_length(rule.aftermath)
        self._rule = rule
        self._origin = max(int(slice_id) * length, -(2**63))
        self._width = ((length + rule.aftermath).bit_length() + 2 + 7) // 8

    def pack(self, samples: np.ndarray) -> tuple[bytes, bytes]:
        is_high_power = samples["power"] > self._rule.impact_power
        low_power, (rest_min, rest_max) = (
            samples[~is_high_power],
            self._rule.resting_power,
        )
        codes = 4 * (low_power["time"] - self._origin)
        codes += np.add(
            low_power["power"] >= rest_min,
            low_power["power"] > rest_max,
            dtype=np.int64,
        )
        packed = codes.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : self._width]
        return packed.tobytes(), samples[is_high_power].tobytes()

    def unpack(self, low_power: bytes, high_power: bytes) -> np.ndarray:
        padded = np.zeros((len(low_power) // self._width, 8), np.uint8)
        padded[:, : self._width] = np.frombuffer(low_power, np.uint8).reshape(
            -1, self._width
        )
        offsets, buckets = np.divmod(padded.view("<i8")[:, 0], 4)
        bucket_powers = np.array(
            [-np.inf, self._rule.resting_power[0], self._rule.impact_power]
        )
        samples = np.empty(len(padded), _SAMPLE_DTYPE)
        samples["time"], samples["power"] = (
            offsets + self._origin,
            bucket_powers[buckets],
        )
        samples["due"] = _NO_DEADLINE
        return (
            _merged(samples, np.frombuffer(high_power, _SAMPLE_DTYPE))
            if high_power
            else samples
        )


def _update_slice_state(
    rule: FallRule, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a slice's state on new samples or a timeout, and yield the changed verdicts."""
    (device, slice_id), watermark_ms = key, state.getCurrentWatermarkMs()
    codec = _SampleCodec(rule, slice_id)
    *packed_samples, reported = state.get if state.exists else (b"", b"", [])
    samples = codec.unpack(*packed_samples)
    if not state.hasTimedOut:
        for pdf in frames:
            samples = _merged(samples, _extract_samples(pdf, rule))

    times = samples["time"]
    in_slice = times // slice_length(rule.aftermath) == slice_id
    is_candidate = in_slice & (samples["power"] > rule.impact_power)
    is_pending = (
        is_candidate
        & (samples["due"] >= watermark_ms)
        & (times[-1] - times <= rule.aftermath)
    )
    verdict_rows = (
        rule.verdict(samples, index)
        for index in np.flatnonzero(is_candidate & ~is_pending)
    )
    verdicts = {row[0]: row for row in verdict_rows if row}
    state.update((*codec.pack(samples), list(verdicts.values())))
    if is_pending.any():
        state.setTimeoutTimestamp(int(samples["due"][is_pending].min()))

    prev_verdicts = {row[0]: tuple(row) for row in reported}
    changes = [row for time, row in verdicts.items() if prev_verdicts.get(time) != row]
    changes += [
        (*row[:-1], None) for time, row in prev_verdicts.items() if time not in verdicts
    ]
    if changes:
        rows = [(device, *row) for row in changes]
        yield pd.DataFrame(rows, columns=["device", *_VERDICT_TYPES], dtype=object)


def _extract_samples(pdf: pd.DataFrame, rule: FallRule) -> np.ndarray:
    """Convert readings to a sample array, setting a deadline on each high-power sample.

    Deadlines use the sample's own arrival time, so another sample's bad timestamp cannot delay one.
    """
    samples = np.empty(len(pdf), _SAMPLE_DTYPE)
    samples["time"], samples["power"] = (
        pdf["creation_time"].to_numpy(),
        pdf["power"].to_numpy(),
    )
    window_end_ms = pdf["arrived"].to_numpy() + rule.aftermath // MILLISECOND
    samples["due"] = np.where(
        samples["power"] > rule.impact_power,
        window_end_ms + rule.patience_ms,
        _NO_DEADLINE,
    )
    return samples


def _merged(samples: np.ndarray, new_samples: np.ndarray) -> np.ndarray:
    """Merge, sort and deduplicate by time, keeping the maximum power and earliest deadline."""
    combined = np.concatenate([samples, new_samples])
    combined = combined[np.argsort(combined["time"], kind="stable")]
    group_starts = np.flatnonzero(
        np.append(True, combined["time"][1:] != combined["time"][:-1])
    )
    merged = combined[group_starts]
    merged["power"] = np.maximum.reduceat(combined["power"], group_starts)
    merged["due"] = np.minimum.reduceat(combined["due"], group_starts)
    return merged
