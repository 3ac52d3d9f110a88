"""Helpers for testing streaming jobs with small batches, a simulated crash and a restart."""

import os
import random
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from motionlake.streaming.job import Job, Running
from tests.awkward import write_rows


def delete_last_commit(job: Job) -> None:
    """Simulate a crash after the sink wrote a batch but before the checkpoint commit."""
    delete_last_log_entry(Path(job.path("checkpoint/commits")))


def delete_last_log_entry(log_dir: Path) -> None:
    last_batch_id = max(
        int(file.name) for file in log_dir.iterdir() if file.name.isdigit()
    )
    for file in log_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def land_file_atomically(rows: list[dict], table: str, path: Path) -> None:
    """Atomically add a file to the source directory of a running stream."""
    temp_path = path.with_name(f"_{path.name}")
    write_rows(rows, table, temp_path)
    temp_path.rename(path)


def run_interrupted(
    rows: list[dict],
    table: str,
    source_dir: Path,
    job: Job,
    start: Callable[[], Running],
) -> DataFrame:
    """Randomly split rows into three files. Process two, simulate a crash, add the third and restart."""
    rng = random.Random(7)
    file_indices = [rng.randrange(3) for _ in rows]

    def write_file(file_index: int) -> None:
        path = source_dir / f"{file_index}.parquet"
        write_rows(
            [row for row, index in zip(rows, file_indices) if index == file_index],
            table,
            path,
        )
        os.utime(path, (file_index + 1, file_index + 1))

    write_file(0)
    write_file(1)
    start().wait()
    delete_last_commit(job)
    write_file(2)
    return start().wait()
