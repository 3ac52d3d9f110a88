"""CLI for streaming jobs, publishing, landing folder and history maintenance, and plans."""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from motionlake.analyses.curation import compare_versions, curate
from motionlake.analyses.landing import infer_fields, to_schema, validate_lines
from motionlake.plans import basics, history, landing, learning, live, topics
from motionlake.schema import (
    DATA_FILE_GLOB,
    READING_SCHEMA,
    READING_JSON_SCHEMA,
    READINGS_TOPIC,
)
from motionlake.session import open_session
from motionlake.sources.exchange import FORMATS
from motionlake.sources.landing import VISIBLE_FILE_GLOB, LandingFolder
from motionlake.sources.topics import Edge, FileTopic, KafkaTopic, Topic
from motionlake.storage.tables import SnapshotTable
from motionlake.streaming import (
    deadline_jobs,
    fall_jobs,
    feed_jobs,
    landing_jobs,
    merge_jobs,
    outage_jobs,
    report_jobs,
    timeline_jobs,
    topic_jobs,
    wear_jobs,
)
from motionlake.streaming.clock import Heartbeats
from motionlake.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    MICRO_BATCH_TRIGGER,
    Job,
    Running,
)
from motionlake.streaming.monitor import Monitor, count_result_rows, run_concurrently

# Environment variables that provide defaults for --data and --home.
DATA_ENV_VAR = "SPARK_DATA_PATH"
HOME_ENV_VAR = "SPARK_CHECKPOINT_DIR"

# Jobs for `watch`: FEED_JOBS need only the input stream, HISTORY_JOBS also need a history table.
FEED_JOBS = {
    "model_counts": feed_jobs.start_model_counts,
    "window_counts": feed_jobs.start_window_counts,
    "sliding_means": feed_jobs.start_sliding_means,
    "device_state": feed_jobs.start_device_state,
    "distinct_cube": feed_jobs.start_distinct_cube,
    "heavy_devices": feed_jobs.start_heavy_devices,
    "sessions": timeline_jobs.start_sessions,
    "activity_changes": timeline_jobs.start_activity_changes,
    "deduplication": merge_jobs.start_deduplication,
    "label_conflicts": merge_jobs.start_label_conflicts,
    "fall_alerts": fall_jobs.start_fall_alerts,
    "outage_alerts": outage_jobs.start_outage_alerts,
    "wear_time": wear_jobs.start_wear_time,
}
HISTORY_JOBS = {
    "cube_comparison": feed_jobs.start_cube_comparison,
    "drift_alerts": feed_jobs.start_drift_alerts,
    "outlier_alerts": feed_jobs.start_outlier_alerts,
    "baseline_refresh": feed_jobs.start_baseline_refresh,
    "active_devices": feed_jobs.start_active_devices,
    "history_upsert": merge_jobs.start_history_upsert,
}
# Jobs for `reconcile`, which read both the folder and the topic, with each job's file glob.
DUAL_SOURCE_JOBS = {
    "deadline_alerts": (deadline_jobs.start_deadline_alerts, DATA_FILE_GLOB),
    "daily_report": (report_jobs.start_daily_report, VISIBLE_FILE_GLOB),
    "merged_counts": (merge_jobs.start_merged_counts, VISIBLE_FILE_GLOB),
}

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Find the public ``(spark, data_dir) -> DataFrame`` plan functions, keyed by name."""
    return {
        name: function
        for module in (landing, topics, history, live, learning, basics)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("motionlake").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motionlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    monitor_parser = add_command("monitor", _monitor)
    _add_folder_argument(monitor_parser, "--data", DATA_ENV_VAR, "the landing folder")
    _add_job_arguments(monitor_parser)
    _add_topic_arguments(monitor_parser, required=False)
    monitor_parser.add_argument("--files-per-batch", type=int, default=1, metavar="N")
    monitor_parser.add_argument(
        "--schema", metavar="PATH", help="from `infer` (default: infer once)"
    )
    monitor_parser.add_argument(
        "--topic-start", type=Edge, default=Edge.LATEST, metavar="{earliest,latest}"
    )

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("jobs", nargs="+", choices=FEED_JOBS | HISTORY_JOBS)
    watch_parser.add_argument(
        "--history", metavar="PATH", help="a Parquet table of earlier readings"
    )
    watch_parser.add_argument("--files-per-batch", type=int, default=1, metavar="N")
    _add_job_arguments(watch_parser)
    source_group = _add_topic_arguments(watch_parser, required=True)
    source_group.add_argument(
        "--data", metavar="PATH", help="the landing folder instead of a topic"
    )

    reconcile_parser = add_command("reconcile", _reconcile)
    reconcile_parser.add_argument("jobs", nargs="+", choices=DUAL_SOURCE_JOBS)
    reconcile_parser.add_argument("--files-per-batch", type=int, default=1, metavar="N")
    _add_folder_argument(reconcile_parser, "--data", DATA_ENV_VAR, "the landing folder")
    _add_job_arguments(reconcile_parser)
    _add_topic_arguments(reconcile_parser, required=True)

    heartbeat_parser = add_command("heartbeat", _heartbeat)
    heartbeat_jobs = ["fall_alerts", "outage_alerts", "wear_time", "deadline_alerts"]
    heartbeat_parser.add_argument("job", choices=heartbeat_jobs)
    _add_folder_argument(
        heartbeat_parser, "--home", HOME_ENV_VAR, "the folder for positions and results"
    )
    time_group = heartbeat_parser.add_mutually_exclusive_group(required=True)
    time_group.add_argument(
        "--at", type=datetime.fromisoformat, metavar="TIME", help="UTC by default"
    )
    time_group.add_argument(
        "--end", action="store_true", help="nothing more will ever come"
    )

    for subparser in (add_command("infer", _infer), add_command("validate", _validate)):
        _add_folder_argument(subparser, "--data", DATA_ENV_VAR, "the landing folder")
        subparser.add_argument("--output", required=True, metavar="PATH")

    publish_parser = add_command("publish", _publish)
    _add_folder_argument(publish_parser, "--data", DATA_ENV_VAR, "the landing folder")
    _add_topic_arguments(publish_parser, required=True)
    publish_parser.add_argument(
        "--pattern", default=DATA_FILE_GLOB, help="names of the files to send"
    )

    summarise_parser = add_command("summarise", _summarise)
    _add_job_arguments(summarise_parser)
    _add_topic_arguments(summarise_parser, required=True)
    summarise_parser.add_argument(
        "--group", help="a consumer group to go on from, and to commit to"
    )

    curate_parser = add_command("curate", _curate)
    diff_parser = add_command("diff", _diff)
    export_parser = add_command("export", _export)
    import_parser = add_command("import", _import)
    for exchange_parser in (export_parser, import_parser):
        exchange_parser.add_argument("format", choices=FORMATS)
    for maintenance_parser in (curate_parser, diff_parser, export_parser):
        maintenance_parser.add_argument("history", help="a Parquet table of readings")
    diff_parser.add_argument("new_history", help="its next version")
    for exchange_parser in (export_parser, import_parser):
        exchange_parser.add_argument("folder", help="the folder of deliveries")
    export_parser.add_argument(
        "--name", required=True, help="of the delivery, which is written only once"
    )
    for maintenance_parser in (curate_parser, diff_parser, import_parser):
        maintenance_parser.add_argument("--output", required=True, metavar="PATH")

    run_parser = add_command("run", _run)
    run_parser.add_argument("plan", choices=discover_plans(), metavar="PLAN")
    run_parser.add_argument("data_dir", help="the folder of a recorded dataset")
    run_parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )

    add_command("plans", _plans)
    return parser


def _add_folder_argument(
    parser: argparse.ArgumentParser, flag: str, env_var: str, description: str
) -> None:
    default = os.environ.get(env_var)
    help_text = f"{description} (default: ${env_var})"
    parser.add_argument(
        flag, default=default, required=not default, metavar="PATH", help=help_text
    )


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    _add_folder_argument(
        parser, "--home", HOME_ENV_VAR, "the folder for positions and results"
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="fixed for good by a job's first start",
    )
    parser.add_argument(
        "--follow",
        dest="trigger",
        action="store_const",
        const=MICRO_BATCH_TRIGGER,
        default=AVAILABLE_NOW_TRIGGER,
        help="keep running until SIGINT or SIGTERM, instead of stopping when the input is used up",
    )


def _add_topic_arguments(parser: argparse.ArgumentParser, required: bool):
    """Add topic options and return the mutually exclusive source group for callers to extend."""
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--servers", metavar="HOST:PORT", help="Kafka's bootstrap servers"
    )
    source_group.add_argument(
        "--message-files", metavar="PATH", help="message files instead of Kafka"
    )
    parser.add_argument("--topic", default=READINGS_TOPIC)
    parser.add_argument(
        "--client-setting",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="for Kafka's clients, such as security.protocol=SSL; may be repeated",
    )
    limit_help = "from Kafka, and for `summarise` also from message files"
    parser.add_argument("--messages-per-batch", type=int, metavar="N", help=limit_help)
    return source_group


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _resolve_topic(spark: SparkSession, options: argparse.Namespace) -> Topic | None:
    settings = dict(options.client_setting)
    limit = options.messages_per_batch
    if options.servers:
        return KafkaTopic(spark, options.servers, options.topic, settings, limit)
    if options.message_files:
        return FileTopic(
            spark, options.message_files, options.topic, messages_per_batch=limit
        )
    return None


def _load_readings(path: str) -> DataFrame:
    return (
        open_session()
        .read.schema(READING_SCHEMA)
        .parquet(path)
        .select(*READING_SCHEMA.names)
    )


@contextmanager
def _handle_shutdown_signals() -> Iterator[threading.Event]:
    shutdown = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield shutdown
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _monitor(options: argparse.Namespace) -> None:
    """Run all monitoring jobs for the landing folder and the topic concurrently."""
    spark = open_session()
    folder = LandingFolder(spark, options.data, files_per_batch=options.files_per_batch)
    if options.schema:
        folder = replace(
            folder, schema=to_schema(SnapshotTable(spark, options.schema).read())
        )
    else:
        folder = landing_jobs.pin_schema(
            folder, f"{options.home}/fields", READING_JSON_SCHEMA
        )
    monitor = Monitor(
        folder,
        _resolve_topic(spark, options),
        options.home,
        options.trigger,
        options.topic_start,
        options.state_partitions,
    )
    with _handle_shutdown_signals() as shutdown:
        count_result_rows(monitor.run(shutdown)).show(truncate=False)


def _watch(options: argparse.Namespace) -> None:
    """Run the selected jobs concurrently on readings from the topic or the landing folder."""
    if not options.history and HISTORY_JOBS.keys() & options.jobs:
        raise SystemExit(f"--history is needed for each of: {', '.join(HISTORY_JOBS)}")
    spark = open_session()
    topic = _resolve_topic(spark, options)

    def start_job(job: Job) -> Running:
        if topic:
            stream = topic_jobs.reading_stream(topic, job)
        else:
            folder = LandingFolder(
                spark, options.data, files_per_batch=options.files_per_batch
            )
            stream = folder.reading_stream()
        if job.name in FEED_JOBS:
            return FEED_JOBS[job.name](stream, job)
        return HISTORY_JOBS[job.name](stream, _load_readings(options.history), job)

    _run_chosen_jobs(start_job, options)


def _reconcile(options: argparse.Namespace) -> None:
    """Run the selected jobs concurrently on both the landing folder and the topic."""
    spark = open_session()
    folder = LandingFolder(spark, options.data, files_per_batch=options.files_per_batch)

    def start_job(job: Job) -> Running:
        start_fn, pattern = DUAL_SOURCE_JOBS[job.name]
        return start_fn(
            replace(folder, pattern=pattern), _resolve_topic(spark, options), job
        )

    _run_chosen_jobs(start_job, options)


def _run_chosen_jobs(
    start: Callable[[Job], Running], options: argparse.Namespace
) -> None:
    start_fns = dict.fromkeys(options.jobs, start)
    with _handle_shutdown_signals() as shutdown:
        jobs = run_concurrently(
            start_fns, options.home, options.trigger, shutdown, options.state_partitions
        )
    count_result_rows(jobs).show(truncate=False)


def _heartbeat(options: argparse.Namespace) -> None:
    """Advance event time, or signal end of stream, for a job that has read all its input."""
    heartbeats = Heartbeats(
        open_session(), Job(options.job, f"{options.home}/{options.job}")
    )
    if options.end:
        heartbeats.end()
    else:
        heartbeats.send(
            int(options.at.replace(tzinfo=options.at.tzinfo or UTC).timestamp() * 1000)
        )


def _infer(options: argparse.Namespace) -> None:
    """Infer the schema of the landing folder's files and save it for `monitor`."""
    spark = open_session()
    fields_table = SnapshotTable(spark, options.output)
    fields_table.replace(infer_fields(LandingFolder(spark, options.data).lines()))
    fields_table.read().orderBy("position").show()


def _validate(options: argparse.Namespace) -> None:
    """Split the landing folder's lines into `valid` and `quarantine` tables, with a `report`."""
    spark = open_session()
    valid, quarantine, report = (
        SnapshotTable(spark, f"{options.output}/{name}")
        for name in ("valid", "quarantine", "report")
    )
    report.replace(
        validate_lines(LandingFolder(spark, options.data).lines(), valid, quarantine)
    )
    report.read().show()


def _publish(options: argparse.Namespace) -> None:
    """Publish valid JSON lines from the landing folder's data files to the topic."""
    spark = open_session()
    folder = LandingFolder(spark, options.data, pattern=options.pattern)
    topic_jobs.publish_folder(folder, _resolve_topic(spark, options))


def _summarise(options: argparse.Namespace) -> None:
    """Append each unread message's offset, user, activity and device to a table."""
    start_fn = topic_jobs.start_summary
    if options.group:
        start_fn = partial(topic_jobs.start_group_summary, group=options.group)
    start_fns = {
        "topic_summary": partial(start_fn, _resolve_topic(open_session(), options))
    }
    with _handle_shutdown_signals() as shutdown:
        jobs = run_concurrently(start_fns, options.home, options.trigger, shutdown)
    jobs["topic_summary"].result().show()


def _curate(options: argparse.Namespace) -> None:
    """Split a readings table into `kept` and `quarantine` tables, with a `report`."""
    curate(_load_readings(options.history), options.output).report.show()


def _diff(options: argparse.Namespace) -> None:
    """Write the rows that differ between two readings tables to `differences`, with a `report`."""
    old_df = _load_readings(options.history)
    new_df = _load_readings(options.new_history)
    compare_versions(old_df, new_df, options.output).report.show()


def _export(options: argparse.Namespace) -> None:
    """Export a readings table as CSV or ORC files for downstream tools."""
    folder = FORMATS[options.format](open_session(), options.folder)
    if not folder.deliver(_load_readings(options.history), options.name):
        print(f"{options.name} was delivered before, and stays as it is.")


def _import(options: argparse.Namespace) -> None:
    """Load a folder of CSV or ORC files into one table and show the corrupt records."""
    load_result = FORMATS[options.format](open_session(), options.folder).load(
        options.output
    )
    load_result.quarantine.show()


def _run(options: argparse.Namespace) -> None:
    """Run a plan on a recorded dataset and show or save its result."""
    result = discover_plans()[options.plan](open_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _plans(_: argparse.Namespace) -> None:
    """List the plans."""
    for name, plan in discover_plans().items():
        print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")
