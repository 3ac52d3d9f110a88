"""Live feed job results are independent of batch size, read order, replays and restarts."""

from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from motionlake.functions.times import DAY, MILLISECOND, SECOND
from motionlake.plans import live_sql
from motionlake.schema import READING_SCHEMA
from motionlake.sources.dataset import Dataset
from motionlake.sources.parquet import read_parquet_stream
from motionlake.storage.tables import AppendTable
from motionlake.streaming import feed_jobs, merge_jobs, timeline_jobs
from motionlake.streaming.job import MICRO_BATCH_TRIGGER, Job
from tests.awkward import write_rows
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.restarts import run_interrupted

FEED_ONLY_JOBS = {
    feed_jobs.start_sliding_means: live_sql.SLIDING_MODEL_MEANS,
    feed_jobs.start_device_state: live_sql.DEVICE_LATEST_STATE,
    merge_jobs.start_deduplication: live_sql.STREAM_DEDUP,
    merge_jobs.start_label_conflicts: live_sql.CROSS_DEVICE_LABEL_CONFLICTS,
    timeline_jobs.start_sessions: live_sql.DEVICE_SESSIONS,
    timeline_jobs.start_activity_changes: live_sql.LIVE_ACTIVITY_CHANGES,
}
JOBS_WITH_HISTORY = {
    feed_jobs.start_cube_comparison: live_sql.LIVE_VS_HISTORY_SUBTOTALS,
    feed_jobs.start_drift_alerts: live_sql.LIVE_DRIFT_ALERTS,
    feed_jobs.start_outlier_alerts: live_sql.LIVE_OUTLIER_READINGS,
    feed_jobs.start_baseline_refresh: live_sql.BASELINE_REFRESH,
}


@pytest.fixture
def job(tmp_path):
    return Job("under_test", str(tmp_path / "job"), state_partitions=2)


@pytest.fixture
def interrupted(spark, tmp_path, awkward_tables, job):
    def run(start):
        folder = tmp_path / "feed"

        def start_job():
            return start(
                read_parquet_stream(
                    spark, str(folder), READING_SCHEMA, files_per_batch=1
                )
            )

        return run_interrupted(
            awkward_tables["live_readings"], "live_readings", folder, job, start_job
        )

    return run


@pytest.mark.parametrize("start", FEED_ONLY_JOBS, ids=lambda start: start.__name__)
def test_feed_job_matches_reference_sql(interrupted, job, awkward_dir, start):
    result = interrupted(lambda feed: start(feed, job))
    assert not result.isEmpty()
    assert_matches_sql(result, FEED_ONLY_JOBS[start], awkward_dir)


@pytest.mark.parametrize("start", JOBS_WITH_HISTORY, ids=lambda start: start.__name__)
def test_job_reads_history_only_on_first_run(
    spark, interrupted, job, awkward_dir, start
):
    history = Dataset(spark, awkward_dir).history()
    history_per_run = iter([history, history.limit(0)])
    result = interrupted(lambda feed: start(feed, next(history_per_run), job))
    assert not result.isEmpty()
    assert_matches_sql(result, JOBS_WITH_HISTORY[start], awkward_dir)


def test_late_readings_are_counted_separately_and_stored(
    spark, interrupted, job, awkward_dir
):
    counts = interrupted(lambda feed: feed_jobs.start_window_counts(feed, job))
    assert_matches_sql(counts, live_sql.WINDOWED_ACTIVITY_COUNTS, awkward_dir)
    late_df = AppendTable(spark, job.path("late")).read()
    assert late_df.count() == counts.select(F.sum("late_count")).first()[0] > 0


def test_history_upsert_is_idempotent(
    spark, interrupted, job, awkward_dir, awkward_tables, tmp_path
):
    history = Dataset(spark, awkward_dir).history()
    merged_df = interrupted(
        lambda feed: merge_jobs.start_history_upsert(feed, history, job)
    )
    assert_matches_sql(merged_df, live_sql.HISTORY_UPSERT, awkward_dir)
    assert {row.action for row in merged_df.collect()} == {
        "kept",
        "updated",
        "inserted",
    }
    null_key_sql = """
        FROM (FROM readings UNION ALL FROM live_readings)
        WHERE device IS NULL OR creation_time IS NULL"""
    quarantine = AppendTable(spark, job.path("quarantine")).read()
    assert_same_rows(
        to_tuples(quarantine), to_tuples(run_sql(null_key_sql, awkward_dir))
    )

    write_rows(
        awkward_tables["live_readings"],
        "live_readings",
        tmp_path / "feed" / "3.parquet",
    )
    feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
    rerun_df = merge_jobs.start_history_upsert(feed, history.limit(0), job).wait()
    assert_matches_sql(rerun_df, live_sql.HISTORY_UPSERT, awkward_dir)


def make_evenly_spaced_readings(count: int, label: str) -> list[dict]:
    """Build readings for two devices, evenly spaced over the same twenty days."""
    times = range(0, 20 * DAY, 20 * DAY // count)
    return [
        {
            "device": device,
            "user_name": "u",
            "creation_time": time,
            "gt": label + device,
        }
        for time in times
        for device in "ab"
    ]


@pytest.mark.parametrize(
    "start, least_state",
    [
        (merge_jobs.start_deduplication, 8000),
        (merge_jobs.start_label_conflicts, 8000),
        (timeline_jobs.start_activity_changes, 8000),
        (timeline_jobs.start_sessions, 40),
        (feed_jobs.start_window_counts, 5000),
    ],
    ids=["deduplication", "conflicts", "changes", "sessions", "windows"],
)
def test_sparse_resends_update_only_affected_state_without_reading_existing_output(
    spark, tmp_path, job, start, least_state
):
    def ingest_file(name: str, rows: list[dict]) -> None:
        write_rows(rows, "live_readings", tmp_path / name)
        (tmp_path / name).rename(tmp_path / "feed" / name)
        query.processAllAvailable()

    (tmp_path / "feed").mkdir()
    feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
    query = start(feed, replace(job, trigger=MICRO_BATCH_TRIGGER)).query
    try:
        ingest_file("many.parquet", make_evenly_spaced_readings(4000, "walk"))
        for file in Path(job.path("result")).rglob("*.parquet"):
            file.write_text("unreadable on purpose")
        ingest_file("few.parquet", make_evenly_spaced_readings(20, "wander"))
    finally:
        query.stop()
    progress = [batch for batch in query.recentProgress if batch.numInputRows][-1]
    assert min(state.numRowsTotal for state in progress.stateOperators) >= least_state
    assert 0 < max(state.numRowsUpdated for state in progress.stateOperators) <= 120


def test_label_conflict_join_uses_one_state_store_per_partition(spark, tmp_path, job):
    write_rows(
        make_evenly_spaced_readings(2, "walk"),
        "live_readings",
        tmp_path / "feed" / "few",
    )
    feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
    running = merge_jobs.start_label_conflicts(feed, job)
    assert running.wait().count() == 2
    operators = running.query.lastProgress.stateOperators
    assert {state.numStateStoreInstances for state in operators} == {
        job.state_partitions
    }


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    child_total = sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_label_conflicts_read_feed_once_with_bounded_shuffle(spark, tmp_path, job):
    times = range(0, 6 * SECOND, 20 * MILLISECOND)
    rows = [
        {"user_name": "u", "device": "a", "creation_time": time, "gt": "sit"}
        for time in times
    ]
    write_rows(rows, "live_readings", tmp_path / "feed" / "steady")
    feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
    running = merge_jobs.start_label_conflicts(feed, job)
    assert running.wait().isEmpty()
    plan = running.query._jsq.streamingQuery().lastExecution().executedPlan()
    assert len(rows) <= count_shuffled_rows(plan) < 3.5 * len(rows)
    assert running.query.lastProgress.numInputRows == len(rows)


def test_label_conflicts_handle_boundaries_ties_nulls_and_duplicates(
    spark, tmp_path, job
):
    boundaries = [
        step * 100 * MILLISECOND + offset
        for step in range(-4, 5)
        for offset in (-1, 0, 1)
    ]
    times = [*boundaries, -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1, None]
    values = list(
        product(["", None], ["", "a", "é", None], times, ["", "Sit", "null", None])
    )
    rows = [
        dict(zip(["user_name", "device", "creation_time", "gt"], row))
        for row in values * 2
    ]
    folder = tmp_path / "feed"

    def start_job():
        feed = read_parquet_stream(
            spark, str(folder), READING_SCHEMA, files_per_batch=1
        )
        return merge_jobs.start_label_conflicts(feed, job)

    valid_rows = [row[1:] for row in values if None not in row and "null" not in row]
    expected = [
        ("", *left, *right)
        for left, right in product(valid_rows, valid_rows)
        if left[0] < right[0]
        and abs(left[1] - right[1]) <= 100 * MILLISECOND
        and left[2] != right[2]
    ]
    assert_same_rows(
        to_tuples(run_interrupted(rows, "live_readings", folder, job, start_job)),
        expected,
    )


def test_deduplication_partially_aggregates_before_shuffle(spark, tmp_path, job):
    duplicates = [{"device": "a", "arrival_time": arrival} for arrival in range(5_000)]
    write_rows(
        [*duplicates, {"device": "b"}], "live_readings", tmp_path / "feed" / "copies"
    )
    feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
    running = merge_jobs.start_deduplication(feed, job)
    assert sorted(row.device for row in running.wait().collect()) == ["a", "b"]
    plan = running.query._jsq.explainInternal(False)
    assert "partial_min" in plan.partition("Exchange")[2]


def test_history_upsert_is_stateless_and_reads_only_affected_partitions(
    spark, tmp_path, job, as_readings
):
    def run_batch(name: str, rows: list[dict]):
        write_rows(rows, "live_readings", tmp_path / "feed" / name)
        feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
        query = merge_jobs.start_history_upsert(feed, history, job, buckets=2).query
        query.awaitTermination()
        return query.lastProgress

    history = as_readings(make_evenly_spaced_readings(200, "walk"))
    table_path = Path(job.path("result"))
    run_batch("nothing.parquet", [])
    other_day_files = [
        file for file in table_path.rglob("*.parquet") if "1970-01-01" not in str(file)
    ]
    for file in other_day_files:
        file.write_text("unreadable on purpose")
    assert (
        run_batch("few.parquet", [{"device": "a", "creation_time": 5}]).stateOperators
        == []
    )
    (rewritten_partition,) = table_path.glob("version=2/day=*/bucket=*")
    assert (
        len(other_day_files) > 19
        and 1 < spark.read.parquet(str(rewritten_partition)).count() < 20
    )


def test_late_reading_merges_two_sessions(spark, tmp_path, job):
    for name, seconds in {"apart": [0, 60], "between": [30]}.items():
        rows = [{"device": "a", "creation_time": second * SECOND} for second in seconds]
        write_rows(rows, "live_readings", tmp_path / "feed" / name)
        feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
        sessions = timeline_jobs.start_sessions(feed, job).wait()
    assert to_tuples(sessions) == [("a", 0, 60 * SECOND, 3, 0)]


def test_correction_updates_only_affected_minute(spark, tmp_path, job):
    def run_batch(name: str, rows: list[dict]):
        write_rows(rows, "live_readings", tmp_path / "feed" / name)
        feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
        running = timeline_jobs.start_activity_changes(feed, job)
        return (
            sorted(to_tuples(running.wait())),
            running.query.lastProgress.stateOperators[0],
        )

    def make_reading(second: int, label: str, arrival: int) -> dict:
        return dict(
            device="a", creation_time=second * SECOND, gt=label, arrival_time=arrival
        )

    run_batch(
        "day.parquet",
        [make_reading(second, "walk", 1) for second in range(0, 86_400, 5)],
    )
    changes, state = run_batch("correction.parquet", [make_reading(65, "sit", 2)])
    assert changes == [
        ("a", 65 * SECOND, "walk", "sit", 65 * SECOND),
        ("a", 70 * SECOND, "sit", "walk", 5 * SECOND),
    ]
    assert (state.numRowsTotal, state.numRowsUpdated) == (1440, 1)
    assert spark.read.parquet(job.path("result/version=1")).count() == 2


def test_sessions_and_labels_span_day_boundaries(spark, tmp_path):
    labels_by_time = {
        0: "sit",
        DAY - SECOND: "walk",
        DAY + SECOND: "walk",
        3 * DAY: "sit",
    }
    rows = [
        {"device": "a", "creation_time": time, "gt": label}
        for time, label in labels_by_time.items()
    ]
    write_rows(rows, "live_readings", tmp_path / "feed" / "rows.parquet")
    feed = read_parquet_stream(spark, str(tmp_path / "feed"), READING_SCHEMA)
    sessions = timeline_jobs.start_sessions(
        feed, Job("sessions", str(tmp_path / "s"))
    ).wait()
    assert ("a", DAY - SECOND, DAY + SECOND, 2, 0) in to_tuples(
        sessions
    ) and sessions.count() == 3
    changes = timeline_jobs.start_activity_changes(
        feed, Job("changes", str(tmp_path / "c"))
    ).wait()
    assert sorted(to_tuples(changes)) == [
        ("a", DAY - SECOND, "sit", "walk", DAY - SECOND),
        ("a", 3 * DAY, "walk", "sit", 2 * DAY + SECOND),
    ]


def test_streaming_result_is_queryable_in_sql_by_job_name(
    spark, interrupted, job, awkward_tables
):
    interrupted(lambda feed: feed_jobs.start_model_counts(feed, job))
    total = spark.sql(f"SELECT sum(reading_count) FROM {job.name}").first()[0]
    assert total == len(awkward_tables["live_readings"])
