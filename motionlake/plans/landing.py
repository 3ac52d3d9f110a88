"""Batch and streaming plans that read from the landing folder."""

import math
from contextlib import AbstractContextManager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from motionlake.analyses import landing
from motionlake.plans import SWITCH_OVER
from motionlake.sources.dataset import Dataset
from motionlake.sources.landing import LandingFolder, is_visible
from motionlake.sources.topics import Edge
from motionlake.storage.committed import CommittedReadings
from motionlake.storage.scratch import make_unique_path, materialize
from motionlake.storage.tables import SnapshotTable
from motionlake.streaming import landing_jobs
from motionlake.streaming.job import MICRO_BATCH_TRIGGER, Job
from motionlake.streaming.monitor import Monitor, count_result_rows
from motionlake.streaming.progress import InputRowCounter

# All files in a recorded dataset are available up front, so default to large micro-batches.
BACKLOG_FILES = 64


def replay_landing_folder(
    spark: SparkSession, data_dir: str, files_per_batch: int = BACKLOG_FILES
) -> AbstractContextManager[LandingFolder]:
    return Dataset(spark, data_dir).landing_folder(files_per_batch=files_per_batch)


def activity_counts(
    spark: SparkSession, data_dir: str, files_per_batch: int = BACKLOG_FILES
) -> DataFrame:
    """Count readings per activity label as files arrive."""
    job = Job.fresh(spark, "activity_counts")
    with replay_landing_folder(spark, data_dir, files_per_batch) as folder:
        return landing_jobs.start_activity_counts(folder, job).wait()


def stairs_readings(
    spark: SparkSession, data_dir: str, files_per_batch: int = BACKLOG_FILES
) -> DataFrame:
    """Return readings whose label contains "stairs", with their device model and timestamps."""
    job = Job.fresh(spark, "stairs_readings")
    with replay_landing_folder(spark, data_dir, files_per_batch) as folder:
        return landing_jobs.start_stairs_readings(folder, job).wait()


def model_activity_cube(
    spark: SparkSession, data_dir: str, files_per_batch: int = BACKLOG_FILES
) -> DataFrame:
    """Compute a cube of mean acceleration over activity and device model."""
    job = Job.fresh(spark, "model_activity_cube")
    with replay_landing_folder(spark, data_dir, files_per_batch) as folder:
        return landing_jobs.start_activity_cube(folder, job).wait()


def inferred_schema_cube(
    spark: SparkSession, data_dir: str, files_per_batch: int = BACKLOG_FILES
) -> DataFrame:
    """Average each numeric field in the inferred schema by activity and model, with subtotals."""
    job = Job.fresh(spark, "inferred_schema_cube")
    with replay_landing_folder(spark, data_dir, files_per_batch) as folder:
        return landing_jobs.start_inferred_cube(folder, job).wait()


def live_vs_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SWITCH_OVER,
    files_per_batch: int = BACKLOG_FILES,
) -> DataFrame:
    """Compare mean acceleration across all files with that of files modified before ``start``."""
    job = Job.fresh(spark, "live_vs_history")
    with Dataset(spark, data_dir).landing_replay() as replay:
        folder = replay.folder(files_per_batch=files_per_batch)
        replay.land(replay.modified_before(start))
        landing_jobs.snapshot_history(folder, job)
        replay.land(replay.waiting)
        return landing_jobs.start_live_vs_history(folder, job).wait()


def activity_counts_ongoing(
    spark: SparkSession,
    data_dir: str,
    stop: datetime = SWITCH_OVER,
    files_per_batch: int = BACKLOG_FILES,
) -> DataFrame:
    """Stop and resume the streaming count once, returning each run's totals and input row count."""
    job = Job.fresh(spark, "activity_counts_ongoing", trigger=MICRO_BATCH_TRIGGER)
    run_dfs = []
    with Dataset(spark, data_dir).landing_replay() as replay, InputRowCounter(
        spark
    ) as row_counter:
        folder = replay.folder(files_per_batch=files_per_batch)
        for run_number in replay.in_two_loads(stop):
            running_job = landing_jobs.start_activity_counts(folder, job)
            counts_df = materialize(running_job.finish(), "counts")
            run_rows = (
                lit(row_counter.rows_read(running_job.query))
                .cast("long")
                .alias("run_rows")
            )
            run_dfs.append(
                counts_df.select(lit(run_number).alias("run"), "*", run_rows)
            )
    return reduce(DataFrame.unionByName, run_dfs)


def activity_counts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pending readings in one batch and print the result, as a scheduled job would."""
    job = Job.fresh(spark, "activity_counts_once")
    with Dataset(spark, data_dir).landing_folder() as folder:
        return landing_jobs.start_single_count(folder, job).wait()


def activity_count_snapshots(
    spark: SparkSession, data_dir: str, snapshots: int = 5
) -> DataFrame:
    """Return snapshots of the running activity counts.

    The listed files are ingested oldest first in ``snapshots`` chunks, with a snapshot after each.
    """
    job = Job.fresh(spark, "activity_count_snapshots")
    snapshot_dfs = []
    landed_count = 0
    batch_count = 0
    with Dataset(spark, data_dir).landing_replay(listed_only=True) as replay:
        folder = replay.folder(files_per_batch=None)
        files = [name for name in replay.waiting if is_visible(name)]
        for snapshot_id in range(1, snapshots + 1):
            target_count = math.ceil(snapshot_id * len(files) / snapshots)
            replay.land(files[landed_count:target_count])
            batch_count += target_count > landed_count
            landed_count = target_count
            counts_df = landing_jobs.start_count_snapshots(folder, job).wait()
            latest_df = counts_df.filter(col("batch_id") == batch_count - 1)
            snapshot_dfs.append(
                latest_df.select(lit(snapshot_id).alias("snapshot"), "gt", "count")
            )
    return reduce(DataFrame.unionByName, snapshot_dfs)


def file_intake_log(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int = 1,
    listed_only: bool = True,
) -> DataFrame:
    """Ingest files oldest first and return a log of row counts per file.

    By default, only listed files are ingested, one per micro-batch.
    """
    job = Job.fresh(spark, "file_intake_log")
    with Dataset(spark, data_dir).landing_replay(listed_only) as replay:
        for folder in replay.in_batches_of(files_per_batch):
            log_df = landing_jobs.start_intake_log(folder, job).wait()
    return log_df


def activity_monitor_app(
    spark: SparkSession, data_dir: str, files_per_batch: int = BACKLOG_FILES
) -> DataFrame:
    """Run all monitor queries concurrently and return the row count of each result."""
    topic = Dataset(spark, data_dir).topic()
    base_path = make_unique_path(spark, "monitor")
    with replay_landing_folder(spark, data_dir, files_per_batch) as folder:
        return count_result_rows(
            Monitor(folder, topic, base_path, topic_start=Edge.EARLIEST).run()
        )


def landing_batch_scan(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the entire folder into a typed table at ``path``, overwriting any previous load."""
    table = SnapshotTable(spark, path or make_unique_path(spark, "landed_readings"))
    with replay_landing_folder(spark, data_dir) as folder:
        table.replace(folder.readings())
    return table.read()


def landing_schema_infer(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Infer the landing files' schema and save it at ``path`` for ``landing.to_schema`` to load."""
    table = SnapshotTable(spark, path or make_unique_path(spark, "landing_schema"))
    with replay_landing_folder(spark, data_dir) as folder:
        table.replace(landing.infer_fields(folder.lines()))
    return table.read()


def landing_validation(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Validate the landing files and count lines per file and validation status.

    Writes the ``valid`` and ``quarantine`` tables under ``path``.
    """
    path = path or make_unique_path(spark, "landing_validation")
    valid, quarantine = (
        SnapshotTable(spark, f"{path}/{name}") for name in ("valid", "quarantine")
    )
    with replay_landing_folder(spark, data_dir) as folder:
        return landing.validate_lines(folder.lines(), valid, quarantine)


def landing_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status (committed, missing, stale, etc.) based on the commit manifests."""
    dataset = Dataset(spark, data_dir)
    table_names = ("landing_files", "commit_manifests", "landing_lines")
    return landing.audit_manifests(*map(dataset.table, table_names))


def committed_folder_sync(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Sync committed files to the table at ``path``.

    Returns the added, removed and total reading counts per commit and label.
    """
    dataset = Dataset(spark, data_dir)
    table = CommittedReadings(
        spark, path or make_unique_path(spark, "committed_readings")
    )
    table.sync(dataset.table("commit_manifests"), dataset.table("landing_lines"))
    return table.history()
