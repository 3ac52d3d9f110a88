"""Test analyses on small synthetic datasets against hand-calculated results."""

import pytest

from motionlake.analyses import activities, segments, signals
from motionlake.functions.signal import GRAVITY
from motionlake.functions.times import MILLISECOND, SECOND
from tests.comparing import to_tuples

NO_TIME = -(2**63)


def make_reading(time: int, x: float = GRAVITY, **overrides) -> dict:
    defaults = {
        "device": "d",
        "user_name": "u",
        "gt": "walk",
        "x": x,
        "y": 0.0,
        "z": 0.0,
    }
    return defaults | {"creation_time": time} | overrides


def test_segments_preserve_values_above_spike_threshold(as_readings):
    readings_df = as_readings(
        [make_reading(i * 100 * MILLISECOND, 40.0) for i in range(40)]
    )
    (segment,) = segments.segment_signals(readings_df).collect()
    assert (segment.sample_count, segment.avg_x, segment.sd_x) == (40, 40.0, 0.0)


def test_intensity_counts_covered_seconds_and_ignores_spikes_and_duplicates(
    as_readings,
):
    resting = [make_reading(i * 100 * MILLISECOND) for i in range(50)]
    spikes = [make_reading(50 * MILLISECOND, 300.0)] * 3
    # Two seconds at 200 milli-g above gravity, followed by an isolated reading.
    moving = [
        make_reading(10 * SECOND + i * 100 * MILLISECOND, 1.2 * GRAVITY)
        for i in range(20)
    ]
    isolated = [make_reading(60 * SECOND, 3 * GRAVITY)]
    (daily_row,) = activities.compute_daily_intensity(
        as_readings(resting + spikes + moving + isolated)
    ).collect()
    assert daily_row[2:] == (5, 0, 2, 0, pytest.approx(400 / 7), 1)


def test_label_corrections_compare_consecutive_versions(as_readings):
    reverted = [(0, "a"), (10, "b"), (30, "a")]
    resent_unchanged = [(0, "a"), (20, "b"), (9_000_000, "b")]
    rows = [
        make_reading(time, arrival_time=arrival_ms, gt=label)
        for time, versions in enumerate([reverted, resent_unchanged])
        for arrival_ms, label in versions
    ]
    actual = sorted(
        to_tuples(activities.summarise_label_corrections(as_readings(rows)))
    )
    assert actual == [("a", "b", 2, 1, 20), ("b", "a", 1, 1, 30)]


def test_cadence_uses_median_interval_and_excludes_pauses(as_readings):
    peak_times_ms = [0, 400, 900, 1400, 2000, 60_000]
    readings_df = as_readings(
        [make_reading(ms * MILLISECOND, 12.0) for ms in peak_times_ms]
    )
    (row,) = activities.compute_cadence(readings_df).collect()
    # The intervals are 400, 500, 500 and 600 milliseconds.
    assert (row.interval_count, row.steps_per_minute, row.unevenness) == (4, 120.0, 0.2)


def test_analyses_handle_min_int64_timestamp(as_readings):
    valid_rows = [make_reading(i * 100 * MILLISECOND, 12.0) for i in range(10)]
    readings_df = as_readings(valid_rows + [make_reading(NO_TIME, 12.0)] * 8)
    assert sorted(
        row.sample_count for row in activities.count_daily_steps(readings_df).collect()
    ) == [1, 10]
    windows = signals.compute_window_statistics(readings_df).collect()
    assert {row.window_start for row in windows} == {0, NO_TIME}
    assert signals.resample(readings_df).count() == 10
    assert segments.segment_signals(readings_df).count() == 2
