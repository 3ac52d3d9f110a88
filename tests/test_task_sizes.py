"""More readings make more tasks, not larger ones. The readings are made up for the tests."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from motionlake.functions.times import SECOND
from motionlake.operators.partitions import BYTES_PER_TASK
from motionlake.plans import history, history_sql
from motionlake.session import overridden
from tests import awkward
from tests.comparing import assert_matches_sql
from tests.test_query_plans import plan_of

SLICE_SHUFFLE = re.compile(r"hashpartitioning\(device#\d+, _slice#\d+L, (\d+)\)")
MINUTE_SHUFFLE = re.compile(r"hashpartitioning\(device#\d+, _minute#\d+L, (\d+)\)")
BIN_SHUFFLE = re.compile(
    r"hashpartitioning\(device#\d+, _level#\d+, _bin#\d+L, (\d+)\)"
)
SLICED_PLANS = {
    history.label_gap_fill: history_sql.LABEL_GAP_FILL,
    history.stuck_sensor_runs: history_sql.STUCK_SENSOR_RUNS,
    history.bout_fault_overlaps: history_sql.BOUT_FAULT_OVERLAPS,
    history.clean_bout_stretches: history_sql.CLEAN_BOUT_STRETCHES,
}
SAMPLE_DEDUP_PLANS = {
    **SLICED_PLANS,
    history.activity_bouts: history_sql.ACTIVITY_BOUTS,
}


def _make_readings(count: int) -> list[dict]:
    """One device that now and then pauses, spikes, sticks or loses its label."""
    rng, rows, time = random.Random(count), [], 0
    for place in range(count):
        time += rng.choices([SECOND // 4, 3 * SECOND // 2, 3 * SECOND], [200, 1, 1])[0]
        values = [1.0] * 3 if place % 300 < 20 else [rng.gauss(0, 10) for _ in "xyz"]
        label = "null" if place % 170 < 5 else ["walk", "sit"][place // 500 % 2]
        rows.append(
            {
                "device": "d",
                "creation_time": time,
                "gt": label,
                **dict(zip("xyz", values)),
            }
        )
    return rows


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    return [
        awkward.write_dataset(
            tmp_path_factory.mktemp("sized") / "a b", readings=_make_readings(count)
        )
        for count in (2_000, 8_000)
    ]


@pytest.mark.parametrize("plan", SLICED_PLANS, ids=lambda plan: plan.__name__)
def test_four_times_the_readings_are_sorted_in_more_tasks(
    spark, folders, monkeypatch, plan
):
    written, write = [], DataFrameWriter.parquet

    def noted_write(writer, path):
        written.append(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted_write)
    size = Path(folders[0], "readings.parquet").stat().st_size
    tasks = []
    with overridden(
        spark, {BYTES_PER_TASK: size // (2 * spark.sparkContext.defaultParallelism)}
    ):
        for folder in folders:
            written.clear()
            result = plan(spark, folder)
            plans = "".join(map(plan_of, [*written, result]))
            tasks.append([int(count) for count in SLICE_SHUFFLE.findall(plans)])
        assert_matches_sql(result, SLICED_PLANS[plan], folder)
    assert min(tasks[1]) >= 3 * max(tasks[0])


def _plans_by_size(spark, folders, monkeypatch, plan) -> list[list[str]]:
    """Per folder, the physical plans of all that is stored on the way, and last of the result."""
    plans, write = [], DataFrameWriter.parquet

    def noted_write(writer, path):
        plans[-1].append(plan_of(writer._df))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted_write)
    size = Path(folders[0], "readings.parquet").stat().st_size
    with overridden(
        spark, {BYTES_PER_TASK: size // (2 * spark.sparkContext.defaultParallelism)}
    ):
        for folder in folders:
            plans.append([])
            result = plan(spark, folder)
            plans[-1].append(plan_of(result))
        assert_matches_sql(result, SAMPLE_DEDUP_PLANS[plan], folder)
    return plans


@pytest.mark.parametrize(
    "plan",
    [
        history.bout_fault_overlaps,
        history.activity_bouts,
        history.label_gap_fill,
        history.stuck_sensor_runs,
    ],
    ids=lambda plan: plan.__name__,
)
def test_samples_are_picked_in_more_tasks_and_no_split_is_sorted(
    spark, folders, monkeypatch, plan
):
    tasks = []
    for first, *_ in _plans_by_size(spark, folders, monkeypatch, plan):
        steps = re.findall(r"^\(\d+\) (Exchange|Sort)$", first, re.MULTILINE)
        assert steps[:2] == ["Exchange", "Sort"]
        tasks += map(int, MINUTE_SHUFFLE.findall(first))
    small, large = tasks
    assert large >= 3 * small


def test_samples_meet_their_clean_stretches_in_more_tasks(spark, folders, monkeypatch):
    tasks = []
    for *_, last in _plans_by_size(
        spark, folders, monkeypatch, history.clean_bout_stretches
    ):
        of_samples, of_stretches = map(int, BIN_SHUFFLE.findall(last))
        assert of_samples == of_stretches and "SortMergeJoin Inner" in last
        tasks.append(of_samples)
    assert tasks[1] >= 3 * tasks[0]
