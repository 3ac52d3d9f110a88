"""Activity monitor that runs the streaming analyses of the folder and the topic concurrently."""

import logging
import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from motionlake.sources.landing import LandingFolder
from motionlake.sources.topics import Edge, StartPosition, Topic
from motionlake.streaming import landing_jobs, topic_jobs
from motionlake.streaming.job import AVAILABLE_NOW_TRIGGER, Job, Running

logger = logging.getLogger(__name__)

FOLDER_ANALYSES = {
    "activity_counts": landing_jobs.start_activity_counts,
    "stairs_readings": landing_jobs.start_stairs_readings,
    "model_activity_cube": landing_jobs.start_activity_cube,
    "activity_counts_ongoing": landing_jobs.start_activity_counts,
    "activity_counts_once": landing_jobs.start_single_count,
    "live_vs_history": landing_jobs.start_live_vs_history,
}
TOPIC_ANALYSIS = "topic_raw_messages"
POLL_SECONDS = 0.1

# Starts a job, or returns None if it has to be skipped.
JobStarter = Callable[[Job], Running | None]


@dataclass(frozen=True)
class Monitor:
    """Runs each analysis with its own name, checkpoint and result in a subdirectory of ``home``.

    All file streams share the folder's schema. The topic is skipped if it is None or doesn't exist.
    """

    folder: LandingFolder
    topic: Topic | None
    home: str
    trigger: Mapping[str, object] = field(default_factory=lambda: AVAILABLE_NOW_TRIGGER)
    topic_start: StartPosition = Edge.LATEST
    state_partitions: int | None = None

    def run(self, shutdown_event: threading.Event | None = None) -> dict[str, Running]:
        starters = {
            name: partial(start_job, self.folder)
            for name, start_job in FOLDER_ANALYSES.items()
        }
        if self.topic is not None:
            starters[TOPIC_ANALYSIS] = partial(
                topic_jobs.start_raw_messages, self.topic, start=self.topic_start
            )
        return run_concurrently(
            starters, self.home, self.trigger, shutdown_event, self.state_partitions
        )


def run_concurrently(
    starters: Mapping[str, JobStarter],
    home: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    shutdown_event: threading.Event | None = None,
    state_partitions: int | None = None,
) -> dict[str, Running]:
    """Run jobs until all finish, one fails or ``shutdown_event`` is set, then stop them all."""
    started_jobs: dict[str, Running] = {}
    try:
        for name, start_job in starters.items():
            if running_job := start_job(
                Job(name, f"{home}/{name}", trigger, state_partitions)
            ):
                started_jobs[name] = running_job
        logger.info("Running analyses: %s", ", ".join(started_jobs))
        _supervise(started_jobs.values(), shutdown_event or threading.Event())
    finally:
        for running_job in started_jobs.values():
            running_job.stop()
    return started_jobs


def _supervise(jobs: Iterable[Running], shutdown_event: threading.Event) -> None:
    active_jobs = list(jobs)
    while active_jobs and not shutdown_event.wait(POLL_SECONDS):
        active_jobs = [job for job in active_jobs if job.is_active()]


def count_result_rows(jobs: Mapping[str, Running]) -> DataFrame:
    """Return each job's ``query_name`` and result row count (``result_rows``)."""
    row_counts = [
        job.result().select(
            lit(name).alias("query_name"), count("*").alias("result_rows")
        )
        for name, job in jobs.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)
