"""Tests for device outage alerts, using synthetic data."""

import random
from itertools import pairwise

import pytest

from motionlake.schema import READING_SCHEMA
from motionlake.session import create_inline_df
from motionlake.sources.parquet import read_parquet_stream
from motionlake.streaming.clock import (
    END_MS,
    EVENT_TIME_OFFSET_MS,
    Heartbeats,
    to_event_time_ms,
)
from motionlake.streaming.file_sink import FileSink
from motionlake.streaming.job import Job
from motionlake.streaming.outage_jobs import (
    EVENTS_TABLE,
    HEARD,
    LATE,
    SILENT,
    OutageRule,
    UptimeInterval,
    compute_outages,
    start_outage_alerts,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.restarts import land_file_atomically, run_interrupted

RULE = OutageRule(silence_ms=10, disorder_ms=3)
EVENT_SCHEMA = "device string, event string, first_heard long, last_heard long"


@pytest.fixture
def job(tmp_path):
    return Job("under_test", str(tmp_path / "job"), state_partitions=1)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def start(spark, folder, job):
    return lambda: start_outage_alerts(
        read_parquet_stream(spark, str(folder), READING_SCHEMA, 1), job, RULE
    )


def make_arrivals(**times_by_device: list) -> list[dict]:
    return [
        dict(device=device, arrival_time=ts)
        for device, times in times_by_device.items()
        for ts in times
    ]


def expected_outages(device: str, times: list[int]) -> list[tuple]:
    gaps = [
        (device, a, b, b - a)
        for a, b in pairwise(sorted(times))
        if b - a > RULE.silence_ms
    ]
    return [*gaps, (device, max(times), None, None)]


def simulate_batches(batches: list[list[int]]) -> tuple[list[tuple], int]:
    """Return one device's events through end of stream and the peak number of intervals in state."""
    state, events, watermark, max_state_size = [], [], 0, 0
    for batch in batches:
        state, emitted = RULE.step(
            state, [UptimeInterval(ts, ts) for ts in batch], watermark
        )
        assert all(RULE.timer(interval) >= watermark for interval in state)
        events = events + emitted
        max_state_size = max(max_state_size, len(state))
        watermark = max(watermark, to_event_time_ms(max(batch)) - RULE.disorder_ms)
    state, emitted = RULE.step(state, [], END_MS + EVENT_TIME_OFFSET_MS)
    assert state == []
    return events + emitted, max_state_size


def test_outages_match_brute_force_for_any_order_and_batching(spark):
    rng, events, expected = random.Random(5), [], []
    for device in map(str, range(500)):
        times, max_delay = rng.choices(range(-100, 100), k=24), rng.choice(
            [0, 8, 30, 400]
        )
        times.sort(key=lambda ts: ts + rng.uniform(0, max_delay))
        batch_bounds = [0, *sorted(rng.sample(range(1, 24), rng.randrange(23))), 24]
        device_events, _ = simulate_batches(
            [times[start:end] for start, end in pairwise(batch_bounds)]
        )
        events += [(device, *event) for event in device_events]
        expected += expected_outages(device, times)
    assert {event[1] for event in events} == {HEARD, SILENT, LATE}
    assert_same_rows(
        to_tuples(compute_outages(create_inline_df(spark, events, EVENT_SCHEMA), RULE)),
        expected,
    )


def test_on_time_stream_emits_two_events_per_interval_with_bounded_state():
    # Each uptime interval starts with out-of-order rows and has a gap of exactly silence_ms.
    starts = range(0, 24_000, 24)
    events, max_state_size = simulate_batches(
        [[start + offset] for start in starts for offset in (3, 0, 13)]
    )
    assert [event[:2] for event in events] == [
        (e, ts) for ts in starts for e in (HEARD, SILENT)
    ]
    assert max_state_size == 2


def test_late_row_within_open_interval_emits_no_event():
    state = [UptimeInterval(0, 100, announced=True)]
    assert RULE.step(
        state, [UptimeInterval(0, 0), UptimeInterval(50, 50)], to_event_time_ms(100)
    ) == (state, [])


def test_timeout_emits_alert_and_evicts_device_state(spark, folder, job, start):
    land_file_atomically(
        make_arrivals(a=[0, 5], b=range(0, 41, 10)),
        "live_readings",
        folder / "0.parquet",
    )
    first_run = start()
    assert to_tuples(first_run.wait()) == [("a", 5, None, None)]
    assert first_run.query.lastProgress.stateOperators[0].numRowsTotal == 1

    land_file_atomically(
        make_arrivals(a=[18, 41, 50]), "live_readings", folder / "1.parquet"
    )
    assert_same_rows(to_tuples(start().wait()), [("a", 5, 18, 13), ("a", 18, 41, 23)])
    events_df = (
        FileSink(spark, job).read(EVENTS_TABLE).filter("device = 'a'").drop("device")
    )
    expected = [(HEARD, 0, 5), (SILENT, 0, 5), (LATE, 18, 18), (HEARD, 41, 50)]
    assert_same_rows(to_tuples(events_df), expected)


def test_outages_are_correct_with_out_of_order_data_and_crash_recovery(
    spark, folder, job, start
):
    rng = random.Random(6)
    times_by_device = {
        device: rng.choices(range(-200, 200), k=40) for device in "abcde"
    }
    rows = [
        *make_arrivals(**times_by_device),
        dict(device="a"),
        dict(arrival_time=1_000),
        {},
    ]
    run_interrupted(rows, "live_readings", folder, job, start)
    Heartbeats(spark, job).end()
    final_run = start()
    expected = [
        row for item in times_by_device.items() for row in expected_outages(*item)
    ]
    assert_same_rows(to_tuples(final_run.wait()), expected)
    assert final_run.query.lastProgress.stateOperators[0].numRowsTotal == 0


def test_outage_rule_rejects_zero_silence_threshold():
    with pytest.raises(ValueError, match="silence"):
        OutageRule(silence_ms=0)
