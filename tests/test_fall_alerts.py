"""Test that fall alerts match a Python reference regardless of batching. Impacts are synthetic."""

import random
from dataclasses import replace

import pytest

from motionlake.functions.times import MILLISECOND, MINUTE, SECOND
from motionlake.schema import READING_SCHEMA
from motionlake.sources.parquet import read_parquet_stream
from motionlake.storage.tables import AppendTable
from motionlake.streaming.clock import Heartbeats, drain_feed
from motionlake.streaming.fall_jobs import start_fall_alerts
from motionlake.streaming.job import MICRO_BATCH_TRIGGER, Job
from tests.awkward import write_rows
from tests.comparing import assert_same_rows, to_tuples
from tests.restarts import land_file_atomically, run_interrupted


@pytest.fixture
def job(tmp_path):
    return Job("under_test", str(tmp_path / "job"), state_partitions=2)


def sample(
    device: str, event_time: int, magnitude: float, arrival: int | None = None
) -> dict:
    return dict(
        device=device,
        creation_time=event_time,
        x=magnitude,
        y=0.0,
        z=0.0,
        arrival_time=arrival,
    )


def expected_verdicts(rows: list[dict]) -> list[tuple]:
    powers: dict[tuple, float] = {}
    for row in rows:
        key = row["device"], row["creation_time"]
        powers[key] = max(powers.get(key, 0.0), row["x"] ** 2)

    def get_powers_in_window(device: str, start: int, end: int) -> list[float]:
        return [
            p
            for (row_device, time), p in powers.items()
            if row_device == device and start < time <= end
        ]

    verdicts = []
    for (device, time), power in powers.items():
        if (
            power > 400
            and max(get_powers_in_window(device, time, time + SECOND), default=0) <= 400
        ):
            post_impact_powers = get_powers_in_window(
                device, time + SECOND, time + 3 * SECOND
            )
            is_still = all(64 <= p <= 144 for p in post_impact_powers)
            verdict = (
                "silent"
                if len(post_impact_powers) < 5
                else "fall" if is_still else "moving"
            )
            verdicts.append((device, time, power, len(post_impact_powers), verdict))
    return verdicts


def test_verdicts_match_reference_with_out_of_order_batches_and_restart(
    spark, tmp_path, job
):
    rng, rows = random.Random(5), []
    magnitudes = [8.0, 10.0, 12.0] * 12 + [7.9, 12.1, 20.0, 21.0, 30.0]
    for device in ["a", "A", ""]:
        for minute in range(-3, 9):
            ticks = [tick for tick in range(-16, 16) if rng.random() < 0.8]
            for time in (minute * MINUTE + tick * 250 * MILLISECOND for tick in ticks):
                arrivals = [time // MILLISECOND + 20, None, -(2**63)][
                    : rng.choice([1, 1, 1, 3])
                ]
                rows += [
                    sample(device, time, rng.choice(magnitudes), arrival)
                    for arrival in arrivals
                ]

    def start():
        return start_fall_alerts(
            read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA, 1), job
        )

    run_interrupted(rows, "live_readings", tmp_path / "feed", job, start)
    Heartbeats(spark, job).end()
    expected = expected_verdicts(rows)
    assert {row[-1] for row in expected} == {"silent", "fall", "moving"}
    assert_same_rows(to_tuples(start().wait()), expected)
    assert (
        not AppendTable(spark, job.path("result"))
        .read()
        .filter("verdict IS NULL")
        .isEmpty()
    )


def test_state_uses_five_bytes_per_sample_even_at_extreme_timestamps(
    spark, tmp_path, job
):
    starts = [-(2**63) + MINUTE, -2 * SECOND, 2**63 - MINUTE]
    step = 20 * MILLISECOND + 1
    still_readings = [
        sample("a", start + tick * step, 10.0)
        for start in starts
        for tick in range(1, 500)
    ]
    impacts = [sample("a", start, 25.0) for start in starts]
    for file_name, rows in {"lying": still_readings, "late impacts": impacts}.items():
        write_rows(rows, "live_readings", tmp_path / "feed" / file_name)
        stream_df = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
        verdicts = start_fall_alerts(stream_df, job).wait()
    assert_same_rows(to_tuples(verdicts), expected_verdicts(still_readings + impacts))
    state = spark.read.format("statestore").load(job.path("checkpoint"))
    # Each minute's state includes the first three seconds of the next, for the post-impact window.
    n_stored = len(still_readings) + sum(
        row["creation_time"] % MINUTE < 3 * SECOND for row in still_readings
    )
    assert (
        state.selectExpr("sum(length(value.groupState.soft))").first()[0]
        == 5 * n_stored
    )


def test_timeout_emits_verdict_and_late_readings_revise_it(spark, tmp_path, job):
    def ingest_and_collect(file_name: str, *rows: dict) -> list[tuple]:
        land_file_atomically(list(rows), "live_readings", tmp_path / "feed" / file_name)
        running_job.catch_up()
        return sorted(to_tuples(running_job.result().drop("power")))

    write_rows([], "live_readings", tmp_path / "feed" / "nothing")
    stream_df = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
    running_job = start_fall_alerts(
        stream_df, replace(job, trigger=MICRO_BATCH_TRIGGER)
    )
    try:
        assert ingest_and_collect("impact", sample("a", 0, 25.0, arrival=1_000)) == []
        assert ingest_and_collect(
            "someone else", sample("b", 0, 10.0, arrival=9_001)
        ) == [("a", 0, 0, "silent")]
        still_readings = [
            sample("a", 2 * SECOND + step, 10.0, arrival=5) for step in range(5)
        ]
        assert ingest_and_collect("lying", *still_readings) == [("a", 0, 5, "fall")]
        second_impact = sample("a", SECOND, 25.0, 9_001)
        last_impact = sample("b", MINUTE, 25.0, 9_001)
        assert ingest_and_collect("bounce", second_impact, last_impact) == []
    finally:
        final_df = drain_feed(running_job, Heartbeats(spark, job)).drop("power")
    assert sorted(to_tuples(final_df)) == [
        ("a", SECOND, 4, "silent"),
        ("b", MINUTE, 0, "silent"),
    ]
