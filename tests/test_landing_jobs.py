"""Test jobs against a real landing folder: file limits, triggers, restarts, the monitor and the
CLI. All file contents, including malformed lines, are synthetic.
"""

import json
import os
import threading
from dataclasses import replace

import pytest

from motionlake import cli
from motionlake.analyses.landing import infer_fields, to_schema, validate_lines
from motionlake.session import overridden
from motionlake.sources.dataset import Dataset
from motionlake.sources.landing import LandingFolder, is_visible
from motionlake.sources.replay import LandingReplay
from motionlake.sources.topics import FileTopic
from motionlake.storage.location import Location
from motionlake.storage.tables import SnapshotTable
from motionlake.streaming import landing_jobs, monitor, sinks
from motionlake.streaming.job import (
    MICRO_BATCH_TRIGGER,
    Job,
    Running,
    processing_time_trigger,
)
from motionlake.streaming.monitor import FOLDER_ANALYSES, Monitor, count_result_rows
from motionlake.streaming.progress import InputRowCounter
from tests.comparing import assert_same_rows, to_tuples
from tests.restarts import delete_last_commit

YEAR_SECONDS = 365 * 86_400


def make_json_line(gt="walk", x=1.0, **fields) -> str:
    defaults = {"gt": gt, "Model": "m1", "x": x, "Device": "d", "Creation_Time": 1}
    return json.dumps(defaults | fields)


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def land(folder):
    mtimes = iter(range(10 * YEAR_SECONDS, 11 * YEAR_SECONDS))

    def write_file(name: str, *lines: str, modified: int | None = None) -> None:
        staging_path = os.path.join(folder.path, ".draft")
        with open(staging_path, "w") as file:
            file.writelines(f"{text}\n" for text in lines)
        os.utime(staging_path, (modified or next(mtimes),) * 2)
        os.rename(staging_path, os.path.join(folder.path, name))

    return write_file


@pytest.fixture
def job(tmp_path):
    return Job("under_test", str(tmp_path / "job"))


def rows_per_batch(running) -> list[int]:
    return [
        batch.numInputRows
        for batch in running.query.recentProgress
        if batch.numInputRows
    ]


def test_activity_counts_read_one_file_per_batch_and_resume_from_checkpoint(
    spark, folder, land, job
):
    land("a.json", make_json_line(), make_json_line("sit"))
    land("b.json", make_json_line(), "broken")
    land("_manifest=1", make_json_line())
    first_run = landing_jobs.start_activity_counts(folder, job)
    assert dict(first_run.wait().collect()) == {"walk": 2, "sit": 1, None: 1}
    assert rows_per_batch(first_run) == [2, 2]

    delete_last_commit(job)
    land("restored from a backup.json", make_json_line("sit"), modified=YEAR_SECONDS)
    landing_jobs.start_activity_counts(folder, job).wait()
    assert dict(spark.table(job.name).collect()) == {"walk": 2, "sit": 2, None: 1}


@pytest.mark.parametrize("files_per_batch", [1, 4, None])
def test_glob_characters_and_subfolders_do_not_affect_counts(
    folder, land, job, files_per_batch
):
    for name in ("a.json", "copy[1].json", "a{b}.json", "part-[1].json", "b.json"):
        land(name, make_json_line())
    os.mkdir(os.path.join(folder.path, "archive"))
    land("archive/old.json", make_json_line())
    limited_folder = replace(folder, files_per_batch=files_per_batch)
    assert dict(
        landing_jobs.start_activity_counts(limited_folder, job).wait().collect()
    ) == {"walk": 5}
    assert folder.lines().count() == 5


def test_input_row_counter_reports_full_reprocessing_after_checkpoint_loss(
    spark, folder, land, job
):
    with InputRowCounter(spark) as counter:

        def run_and_count_input_rows(job: Job) -> int:
            running = landing_jobs.start_activity_counts(folder, job)
            running.wait()
            return counter.rows_read(running.query)

        land("a.json", make_json_line(), " ", make_json_line())
        assert run_and_count_input_rows(job) == 2
        land("b.json", make_json_line())
        assert run_and_count_input_rows(job) == 1
        assert run_and_count_input_rows(replace(job, home=f"{job.home}-lost")) == 3


def test_restart_preserves_inferred_measures(folder, land, job):
    land("a.json", make_json_line(Battery=10, x="quoted"))
    landing_jobs.start_inferred_cube(folder, job).wait()
    land("b.json", make_json_line(Battery=20, Pulse=60))
    grand_total = (
        landing_jobs.start_inferred_cube(folder, job).wait().filter("grouping_id = 3")
    )
    assert to_tuples(grand_total) == [(None, None, 3, "Battery", 2, 15.0)]


@pytest.mark.parametrize(
    "trigger", [MICRO_BATCH_TRIGGER, processing_time_trigger("100 milliseconds")]
)
def test_results_are_queryable_while_job_is_running(spark, folder, land, job, trigger):
    running = landing_jobs.start_stairs_readings(folder, replace(job, trigger=trigger))
    try:
        for file_count in range(3):
            assert spark.table(job.name).count() == file_count
            land(f"{file_count}.json", make_json_line("stairsup"), make_json_line())
            running.query.processAllAvailable()
    finally:
        assert running.finish().count() == 3


def test_rows_are_appended_exactly_once(folder, land, job):
    land("a.json", make_json_line("stairsup"), make_json_line("stairsup"))
    landing_jobs.start_stairs_readings(folder, job).wait()
    delete_last_commit(job)
    land("b.json", make_json_line("upstairs"), make_json_line("STAIRS"))
    labels = [
        row.gt
        for row in landing_jobs.start_stairs_readings(folder, job).wait().collect()
    ]
    assert sorted(labels) == ["stairsup", "stairsup", "upstairs"]


def test_single_count_prints_one_batch_for_all_files_and_rerun_is_noop(
    folder, land, job, capsys
):
    for i in range(25):
        land(f"{i}.json", make_json_line(f"label {i}"))
    first_run = landing_jobs.start_single_count(
        folder, replace(job, trigger=MICRO_BATCH_TRIGGER)
    )
    assert [row.batch_id for row in first_run.wait().collect()] == [0] * 25
    assert capsys.readouterr().out.count("label ") == 20
    second_run = landing_jobs.start_single_count(folder, job)
    assert second_run.wait().count() == 25 and rows_per_batch(second_run) == []


def test_new_files_do_not_change_historical_baseline(folder, land, job):
    land("a.json", make_json_line(x=1))
    landing_jobs.start_live_vs_history(folder, job).wait()
    land("b.json", make_json_line(x=5), make_json_line("sit"))
    (row,) = landing_jobs.start_live_vs_history(folder, job).wait().collect()
    assert (row.gt, row.avg_x, row.hist_avg_x) == ("walk", 3.0, 1.0)


def test_replayed_batch_does_not_duplicate_snapshot(folder, land, job):
    land("a.json", make_json_line())
    landing_jobs.start_count_snapshots(folder, job).wait()
    delete_last_commit(job)
    land("b.json", make_json_line())
    snapshots = landing_jobs.start_count_snapshots(folder, job).wait()
    assert_same_rows(to_tuples(snapshots), [("walk", 1, 0), ("walk", 2, 1)])


def test_intake_log_records_each_file_once(folder, land, job):
    line_counts = {f"file +{i}%.json": i % 3 for i in range(12)}
    for index, (name, line_count) in enumerate(line_counts.items()):
        land(name, *["broken"] * line_count)
        if index == 9:
            landing_jobs.start_intake_log(folder, job).wait()
            delete_last_commit(job)
    log = (
        landing_jobs.start_intake_log(folder, job).wait().orderBy("batch_id").collect()
    )
    assert [tuple(row[:3]) for row in log] == [
        (i, *entry) for i, entry in enumerate(line_counts.items())
    ]
    assert log[-1].total_rows == sum(line_counts.values())


def test_activity_cube_averages_numeric_fields_of_inferred_schema(folder, land, job):
    land(
        "a.json", make_json_line(Battery=10, Tags=["wet"]), make_json_line(Battery=20.5)
    )
    inferred_folder = replace(folder, schema=to_schema(infer_fields(folder.lines())))
    grand_total = (
        landing_jobs.start_activity_cube(inferred_folder, job)
        .wait()
        .filter("grouping_id = 3")
        .first()
    )
    means = {"avg_Battery": 15.25, "avg_x": 1.0}
    assert grand_total.asDict() == {
        "gt": None,
        "model": None,
        "grouping_id": 3,
        **means,
    }


def test_validation_is_idempotent_for_valid_and_quarantine_tables(
    spark, folder, land, tmp_path
):
    land(
        "a.json",
        make_json_line(),
        " ",
        "broken",
        make_json_line(x="1"),
        make_json_line(Device=None),
        make_json_line(User=5),
    )
    valid, quarantine = (
        SnapshotTable(spark, str(tmp_path / name)) for name in ("good", "bad")
    )
    for _ in range(2):
        report = validate_lines(folder.lines(), valid, quarantine)
    assert to_tuples(report) == [("a.json", 6, 1, 1, 2, 1, 1)]
    assert to_tuples(valid.read().select("gt", "x", "creation_time")) == [
        ("walk", 1.0, 1)
    ]
    assert dict(quarantine.read().select("line_text", "line_class").collect()) == {
        "broken": "malformed",
        make_json_line(x="1"): "mistyped",
        make_json_line(User=5): "mistyped",
        make_json_line(Device=None): "incomplete",
    }


def test_memory_sink_accumulates_rows_in_append_mode(folder, land, job):
    land("a.json", make_json_line())
    land("b.json", make_json_line())
    appended = sinks.memory_table(
        folder.reading_stream(["gt"]), job, mode="append"
    ).wait()
    assert to_tuples(appended) == [("walk",), ("walk",)]


@pytest.fixture
def uneven_replay(spark, awkward_dir):
    """Return input lines and a skewed replay in which one file is large and the rest are empty."""
    lines = spark.range(0, 4_000, 1, 4).selectExpr(
        "id AS line_id", "'part-1.json' AS file_name", "sha(string(id)) AS line_text"
    )
    listing = Dataset(spark, awkward_dir).table("landing_files")
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        return lines, LandingReplay(lines, listing)


def test_replay_splits_large_file_into_part_files(spark, uneven_replay):
    lines, replay = uneven_replay
    with replay:
        replay.land(["part-1.json"])
        replayed_df = replay.folder().lines()
        part_files = [Location(spark, file) for file in replayed_df.inputFiles()]
        assert len(part_files) > 1 and all(
            part_file.exists() for part_file in part_files
        )
        assert_same_rows(to_tuples(replayed_df), to_tuples(lines.drop("line_id")))
    assert not any(part_file.exists() for part_file in part_files)


def test_replay_batches_by_source_file_and_sets_mtime_once_per_part_file(
    uneven_replay, job, monkeypatch
):
    (_, replay), calls, set_modified = uneven_replay, [], Location.set_modified
    monkeypatch.setattr(
        Location, "set_modified", lambda *args: calls.append(set_modified(*args))
    )
    files = list(filter(is_visible, replay.waiting))
    with replay:
        for folder in replay.in_batches_of(5):
            log = landing_jobs.start_intake_log(folder, job).wait()
        assert len(calls) == len(folder.lines().inputFiles()) == len(files) - 1 + 4
    expected = [
        (i // 5, name, 4_000 * (name == "part-1.json")) for i, name in enumerate(files)
    ]
    assert_same_rows(to_tuples(log.drop("total_rows")), expected)


def test_monitor_continues_when_topic_is_missing(spark, folder, land, tmp_path):
    land("a.json", make_json_line("stairsup"), make_json_line())
    missing_topic = FileTopic(spark, str(tmp_path / "no topic"))
    row_counts = dict(
        count_result_rows(
            Monitor(folder, missing_topic, str(tmp_path / "home")).run()
        ).collect()
    )
    assert row_counts.keys() == FOLDER_ANALYSES.keys()
    assert (row_counts["stairs_readings"], row_counts["model_activity_cube"]) == (1, 6)


def test_monitor_stops_all_queries_on_shutdown(spark, folder, tmp_path):
    shutdown = threading.Event()
    shutdown.set()
    assert Monitor(folder, None, str(tmp_path / "home"), MICRO_BATCH_TRIGGER).run(
        shutdown
    )
    assert spark.streams.active == []


def test_monitor_stops_all_queries_when_one_analysis_fails(
    spark, folder, land, tmp_path, monkeypatch
):
    def fail(*_):
        raise ValueError("made to fail")

    def start_failing_job(folder, job):
        return Running(job.for_each_batch(folder.line_stream(), fail), folder.lines)

    analyses = {
        "counts": landing_jobs.start_activity_counts,
        "failing": start_failing_job,
    }
    monkeypatch.setattr(monitor, "FOLDER_ANALYSES", analyses)
    land("a.json", make_json_line())
    with pytest.raises(Exception, match="made to fail"):
        Monitor(folder, None, str(tmp_path / "home"), MICRO_BATCH_TRIGGER).run()
    assert spark.streams.active == []


def test_cli_publishes_files_to_topic_and_consumes_them(
    spark, folder, land, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    monkeypatch.setenv(cli.DATA_ENV_VAR, folder.path)
    land("part-0.json", make_json_line(User="ann"), "broken")
    land("other.json", make_json_line(User="bo"))
    topic_args = ["--message-files", str(tmp_path / "topic")]
    home_args = ["--home", str(tmp_path / "home")]
    cli.main(["publish", *topic_args])
    cli.main(["summarise", *topic_args, *home_args, "--group", "readers"])
    assert list(FileTopic(spark, topic_args[1]).position("readers").values()) == [1]
    stdout = capsys.readouterr().out
    assert "ann" in stdout and "bo" not in stdout
    cli.main(
        [
            "monitor",
            *topic_args,
            *home_args,
            "--topic-start",
            "earliest",
            "--files-per-batch",
            "2",
        ]
    )
    assert "|topic_raw_messages|1|" in capsys.readouterr().out.replace(" ", "")


def test_cli_passes_settings_to_kafka(spark, tmp_path, monkeypatch):
    topics = []
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    monkeypatch.setattr(
        cli.topic_jobs, "publish_folder", lambda _, topic: topics.append(topic)
    )
    kafka_args = ["--client-setting", "client.id=a=b", "--messages-per-batch", "7"]
    cli.main(
        [
            "publish",
            "--data",
            str(tmp_path),
            "--servers",
            "broker.invalid:9092",
            *kafka_args,
        ]
    )
    assert (topics[0].settings, topics[0].messages_per_batch) == (
        {"client.id": "a=b"},
        7,
    )


def test_cli_infers_schema_and_validates_lines(
    spark, folder, land, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    land("part-0.json", make_json_line(Battery=80), "broken")
    for command in ("infer", "validate"):
        cli.main([command, "--data", folder.path, "--output", str(tmp_path / command)])
    assert (
        "Battery"
        in to_schema(SnapshotTable(spark, str(tmp_path / "infer")).read()).names
    )
    report = SnapshotTable(spark, str(tmp_path / "validate" / "report")).read().first()
    assert (report.valid_count, report.malformed_count) == (1, 1)


def test_cli_watches_folder_or_topic(
    spark, awkward_dir, folder, land, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    land(
        "part-0.json", make_json_line(Device="a"), make_json_line(Device="b"), "broken"
    )
    topic_args = ["--message-files", str(tmp_path / "topic")]
    cli.main(["publish", "--data", folder.path, *topic_args])
    job_args = [
        "sessions",
        "active_devices",
        "--history",
        f"{awkward_dir}/readings.parquet",
    ]
    for name, source_args in {
        "folder": ["--data", folder.path],
        "topic": topic_args,
    }.items():
        cli.main(
            [
                "watch",
                *job_args,
                *source_args,
                "--home",
                str(tmp_path / f"watching-{name}"),
            ]
        )
        assert "|sessions|2|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit, match="--history"):
        cli.main(["watch", "drift_alerts", *topic_args, "--home", str(tmp_path)])


def test_cli_reconciles_folder_with_topic_and_sends_heartbeats(
    spark, folder, land, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    source_args = ["--data", folder.path, "--message-files", str(tmp_path / "topic")]
    home_args = ["--home", str(tmp_path / "home")]
    land("part-0.json", make_json_line(Device="a"))
    cli.main(["publish", *source_args])
    land("part-1.json", make_json_line(Device="never sent"))
    for name in os.listdir(folder.path):
        os.utime(os.path.join(folder.path, name))
    cli.main(["heartbeat", "deadline_alerts", *home_args, "--end"])
    job_args = [
        "deadline_alerts",
        "daily_report",
        "--files-per-batch",
        "2",
        "--state-partitions",
        "1",
    ]
    cli.main(["reconcile", *job_args, *source_args, *home_args])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|deadline_alerts|1|" in stdout and "|daily_report|1|" in stdout
    assert spark.streams.active == []
    with pytest.raises(ValueError, match="only summaries"):
        cli.main(
            [
                "reconcile",
                *job_args,
                *source_args,
                *home_args,
                "--messages-per-batch",
                "5",
            ]
        )


def test_cli_lists_and_runs_plans(spark, awkward_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    cli.main(["plans"])
    assert "activity_bouts" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "latest_readings_preview",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
