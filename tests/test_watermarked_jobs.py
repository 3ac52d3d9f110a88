"""Tests for the watermarked window finalization and deadline alert jobs, using synthetic data."""

import json
import os
import random
import shutil
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import batched, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from motionlake.functions.times import HOUR_MS, MILLISECOND, MINUTE_MS
from motionlake.operators.aggregates import ROW_COUNT
from motionlake.plans import live_sql
from motionlake.schema import READING_SCHEMA, READINGS_TOPIC
from motionlake.sources.landing import LandingFolder
from motionlake.sources.parquet import read_parquet_stream
from motionlake.sources.topics import FileTopic
from motionlake.streaming import wear_jobs
from motionlake.streaming.clock import Heartbeats
from motionlake.streaming.deadline_jobs import (
    ALERTS,
    start_deadline_alerts,
    get_unchecked_readings,
)
from motionlake.streaming.file_sink import FileSink
from motionlake.streaming.job import MICRO_BATCH_TRIGGER, LateDataError, Job
from motionlake.streaming.wear_jobs import (
    LATE,
    OVERTAKEN,
    QUARANTINE,
    SEALED,
    LatenessRule,
)
from tests.awkward import write_dataset, write_rows
from tests.comparing import assert_matches_sql, to_tuples
from tests.restarts import delete_last_commit, delete_last_log_entry

STRICT_RULE = LatenessRule(disorder_ms=0)
NOON = datetime(2024, 3, 12, 12, tzinfo=UTC)


@pytest.fixture
def job(tmp_path):
    return Job("under_test", str(tmp_path / "job"), state_partitions=1)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends files of readings and streams them, one per micro-batch."""
    source_dir = tmp_path / "feed"

    def write_and_stream(*batches):
        for index, rows in enumerate(batches, start=len(list(source_dir.glob("*")))):
            write_rows(list(rows), "live_readings", source_dir / f"{index}.parquet")
            os.utime(source_dir / f"{index}.parquet", (index + 1, index + 1))
        return read_parquet_stream(
            spark, str(source_dir), READING_SCHEMA, files_per_batch=1
        )

    return write_and_stream


def make_reading(
    event_time_ms: int, arrival_ms: int | None, device: str | None = "a"
) -> dict:
    return dict(
        device=device,
        creation_time=event_time_ms * MILLISECOND,
        arrival_time=arrival_ms,
    )


def state_rows(progress) -> int:
    return sum(operator.numRowsTotal for operator in progress.stateOperators)


def make_steady_feed(hours: int) -> list[dict]:
    """Build readings on both sides of the clock skew and lateness limits, starting before 1970."""
    lags = [
        0,
        70,
        HOUR_MS,
        HOUR_MS + 1,
        -10 * MINUTE_MS,
        -10 * MINUTE_MS - 1,
        50 * HOUR_MS,
    ]
    arrivals = range(-2 * HOUR_MS, (hours - 2) * HOUR_MS, 10 * MINUTE_MS)
    return [
        make_reading(ts - lag, ts, device)
        for ts, lag, device in product(arrivals, lags, [*"ab", None])
    ]


def test_state_is_bounded_over_fifty_batches_and_each_row_is_routed_to_one_table(
    spark, feed, job
):
    rows = make_steady_feed(hours=25)
    # Batch boundaries split rows that share an arrival time.
    run = wear_jobs.start_window_finalization(
        feed(rows[:10], *batched(rows[10:], 63)), job, STRICT_RULE
    )
    assert run.wait().count() > 250
    state_sizes = list(map(state_rows, run.query.recentProgress))
    # State bound: 2 devices x 3 minute windows x 8 arrival times within the watermark delay.
    assert (
        len(state_sizes) > 50 and max(state_sizes) == max(state_sizes[:6]) <= 2 * 3 * 8
    )

    Heartbeats(spark, job).end()
    final_run = wear_jobs.start_window_finalization(feed(), job, STRICT_RULE)
    finalized_df = final_run.wait()
    sink = FileSink(spark, job)
    assert (
        state_rows(final_run.query.lastProgress) == 0 and sink.read(OVERTAKEN).isEmpty()
    )
    assert (
        finalized_df.count()
        == finalized_df.select("device", "minute_start").distinct().count()
    )
    reason_counts = Counter(row.reason for row in sink.read(QUARANTINE).collect())
    assert reason_counts == {
        "no device or time": 7 * 150,
        "dated after its arrival": 2 * 150,
    }
    on_time_count = finalized_df.agg(F.sum("reading_count")).first()[0]
    assert (on_time_count, sink.read(LATE).count()) == (8 * 150, 4 * 150)


def test_report_reads_each_file_once_after_crash_leaves_orphan_files(
    spark, feed, job, tmp_path
):
    rows = make_steady_feed(hours=6)
    sink_dir = Path(FileSink(spark, job).path)
    # The last batch does not advance the watermark, so it triggers no extra micro-batch.
    wear_jobs.start_window_finalization(feed(rows[:400], rows[400:404]), job).wait()
    delete_last_commit(job)
    delete_last_log_entry(sink_dir / "_spark_metadata")
    orphan_file = next((sink_dir / f"table={SEALED}").glob("part-*"))
    shutil.copy(orphan_file, orphan_file.with_name("part-of-a-failed-task.parquet"))

    assert not wear_jobs.start_wear_time(feed(rows[404:]), job).wait().isEmpty()
    delete_last_commit(job.follower("report"))
    Heartbeats(spark, job).end()
    report_df = wear_jobs.start_wear_time(feed(), job).wait()
    dataset = write_dataset(tmp_path / "recorded", live_readings=rows)
    assert_matches_sql(report_df, live_sql.SEALED_WEAR_TIME, dataset)
    committed_files = {
        Path(file).name for file in FileSink(spark, job).read(SEALED).inputFiles()
    }
    assert (
        orphan_file.exists()
        and orphan_file.name not in committed_files
        and spark.streams.active == []
    )


def test_out_of_order_on_time_readings_are_finalized_or_recorded_as_behind_watermark(
    spark, feed, job
):
    rng = random.Random(4)
    finalized = Counter()
    behind_watermark = Counter()
    batches = []
    watermark = -1
    for max_minute in (100, 200, 150, 300):
        # The watermark falls exactly on a window end, with readings in the surrounding windows.
        minutes = [
            max_minute,
            *rng.choices(range(max_minute), k=200),
            *range(25, 35),
            max_minute // 2 + 29,
        ]
        batches.append(
            [make_reading(minute * MINUTE_MS, minute * MINUTE_MS) for minute in minutes]
        )
        for minute in minutes:
            (behind_watermark if minute + 1 <= watermark else finalized)[
                minute * MINUTE_MS
            ] += 1
        watermark = max(watermark, max_minute - 70)

    wear_jobs.start_window_finalization(feed(*batches[:3]), job, STRICT_RULE).wait()
    delete_last_commit(job)
    wear_jobs.start_window_finalization(feed(batches[3]), job, STRICT_RULE).wait()
    Heartbeats(spark, job).end()
    report_df = wear_jobs.start_wear_time(feed(), job, STRICT_RULE).wait()
    sink = FileSink(spark, job)
    assert sorted(to_tuples(sink.read(SEALED).drop("device"))) == sorted(
        finalized.items()
    )
    assert (
        dict(sink.read(OVERTAKEN).groupBy("minute_start").sum(ROW_COUNT).collect())
        == behind_watermark
    )
    totals = to_tuples(report_df.select("sealed_count", "late_count"))
    assert totals == [(finalized.total(), behind_watermark.total())]


class TestDeadlineAlerts:
    @pytest.fixture(autouse=True)
    def sources(self, spark, tmp_path, job):
        self.landing, self.messages = tmp_path / "landing", tmp_path / "topic"
        self.landing.mkdir()
        self.messages.mkdir()
        folder = LandingFolder(spark, str(self.landing), files_per_batch=None)
        topic = FileTopic(spark, str(self.messages))

        def start(job=job, in_order=True):
            return start_deadline_alerts(
                folder, topic, job, disorder_ms=0, in_order=in_order
            )

        self.start = start

    def land(self, name: str, hours: float, *devices: str) -> None:
        staging_file = self.landing / f"_{name}"
        staging_file.write_text("\n".join(map(self.record, devices)))
        os.utime(staging_file, (0, (NOON + timedelta(hours=hours)).timestamp()))
        staging_file.rename(self.landing / name)

    def send(self, name: str, **time_since_noon: timedelta) -> None:
        rows = [
            dict(
                topic=READINGS_TOPIC,
                msg_value=self.record(device).encode(),
                msg_time=NOON + delta,
            )
            for device, delta in time_since_noon.items()
        ]
        write_rows(rows * 2, "topic_messages", self.messages / name)

    def record(self, device: str) -> str:
        return json.dumps({"Device": device, "Creation_Time": 7})

    def alerts(self) -> list[tuple]:
        self.running = self.start()
        return sorted(to_tuples(self.running.wait().select("file_name", "device")))

    def test_emits_each_alert_once_after_both_streams_pass_its_deadline(
        self, spark, job
    ):
        max_lag = timedelta(hours=2)
        epsilon = timedelta(microseconds=1)
        self.land("a", 0, "early", "too_early", "last", "too_late", "lost", "lost")
        self.send("first", too_early=-max_lag - epsilon, early=-max_lag, other=max_lag)
        assert self.alerts() == []
        self.land("b", 0, "early", "lost")
        self.send("second", last=max_lag, too_late=max_lag + epsilon, other=3 * max_lag)
        assert self.alerts() == []

        self.land("c", 6, "open")
        self.send("third", other=3 * max_lag)
        expected_alerts = [
            ("a", "lost"),
            ("a", "too_early"),
            ("a", "too_late"),
            ("b", "lost"),
        ]
        assert self.alerts() == expected_alerts
        state_sizes = [
            op.numRowsTotal for op in self.running.query.lastProgress.stateOperators
        ]
        assert sorted(state_sizes) == [1, 1, 2]
        delete_last_commit(job)
        Heartbeats(spark, job).end()
        assert self.alerts() == [*expected_alerts, ("c", "open")]

    def test_heartbeat_triggers_overdue_alerts_when_topic_is_idle(self, spark, job):
        self.land("a", 0, "due")
        self.land("b", 2, "open")
        Heartbeats(spark, job).send(int(NOON.timestamp() * 1000) + 3 * HOUR_MS)
        alerts = to_tuples(self.start().wait())
        assert alerts == [("a", "due", 7, NOON, NOON + timedelta(hours=2))]

    def test_file_behind_watermark_fails_job_even_after_later_batches(self, spark, job):
        Heartbeats(spark, job).send(int(NOON.timestamp() * 1000) + 9 * HOUR_MS)
        run = self.start(replace(job, trigger=MICRO_BATCH_TRIGGER))
        try:
            for name, hours in {"first": 9, "overtaken": 0, "next": 10}.items():
                self.land(name, hours, name)
                run.catch_up()
            with pytest.raises(LateDataError, match="before its watermark"):
                run.is_active()
        finally:
            run.stop()

    def test_alerts_for_out_of_order_messages_match_batch_anti_join(self, spark, job):
        rng = random.Random(6)
        max_lag = timedelta(hours=2)
        epsilon = timedelta(microseconds=1)
        landing_hours = {f"d{index}": rng.choice([0, 5, 10]) for index in range(150)}
        lags = [
            -max_lag - epsilon,
            -max_lag,
            -1000 * epsilon,
            -999 * epsilon,
            max_lag,
            max_lag + epsilon,
        ]
        device_lags = {device: rng.choice(lags) for device in list(landing_hours)[20:]}
        delivery_hours = {device: rng.choice([0, 5, 10]) for device in device_lags}
        for hours in (0, 5, 10):
            self.land(
                str(hours),
                hours,
                *[name for name, hour in landing_hours.items() if hour == hours],
            )
            batch_devices = [
                device for device, hour in delivery_hours.items() if hour == hours
            ]
            self.send(
                str(hours),
                **{
                    d: timedelta(hours=landing_hours[d]) + device_lags[d]
                    for d in batch_devices
                },
            )
            if hours == 10:
                self.land("backdated", 1, "d0", "d0")
                delete_last_commit(job)
                Heartbeats(spark, job).end()
            active_alerts_df = self.start(in_order=False).wait()

        unmatched = [
            name
            for name in landing_hours
            if name not in device_lags or abs(device_lags[name]) > max_lag
        ]
        assert sorted(row.device for row in active_alerts_df.collect()) == sorted(
            unmatched
        )
        sink = FileSink(spark, job)
        assert sink.read(ALERTS).count() > len(unmatched)
        expected_unchecked = [("backdated", "d0", 7, NOON + timedelta(hours=1))]
        assert to_tuples(get_unchecked_readings(sink)) == expected_unchecked
