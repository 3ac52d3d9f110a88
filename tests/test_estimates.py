"""Test that sketch estimates stay within their error bounds, including across restarts."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from motionlake.analyses.baselines import (
    MAGNITUDE_QUANTILES,
    estimate_magnitude_quantiles,
)
from motionlake.functions.times import DAY
from motionlake.plans import history, live
from motionlake.schema import READING_SCHEMA
from motionlake.sources.parquet import read_parquet_stream
from motionlake.streaming import feed_jobs
from motionlake.streaming.job import Job
from tests.awkward import write_dataset
from tests.restarts import run_interrupted


@pytest.fixture(scope="module")
def crowd() -> list[dict]:
    """Generate readings with heavy hitters, missing values and too many devices to sketch exactly."""
    rng = random.Random(8)
    skewed_devices = (
        ["flood"] * 30_000 + ["just enough"] * 460 + ["too few"] * 210 + ["", None] * 5
    )
    return [
        {
            "device": device,
            "user_name": rng.choice([None, "", f"u{rng.randrange(9_000)}"]),
            "gt": rng.choice(["walk", "Walk", None]),
            "model": rng.choice(["m1", "m1", None]),
            "creation_time": rng.choice(
                [-1, 0, 3 * DAY, 6 * DAY, 7 * DAY, 20 * DAY, None]
            ),
            "x": rng.choice([math.nan, 1.0, rng.expovariate(0.1)]),
            "y": 0.0,
            "z": 0.0,
        }
        for device in skewed_devices
        + [f"d{rng.randrange(40_000)}" for _ in range(60_000)]
    ]


@pytest.fixture
def interrupted(spark, tmp_path, crowd):
    job = Job("estimates", str(tmp_path / "job"))
    source_dir = tmp_path / "feed"

    def run(start_job):
        def start_stream():
            return start_job(
                read_parquet_stream(
                    spark, str(source_dir), READING_SCHEMA, files_per_batch=1
                ),
                job,
            )

        return run_interrupted(
            crowd, "live_readings", source_dir, job, start_stream
        ).collect()

    return run


def _is_within_tolerance(estimate: int, values: set) -> bool:
    exact = len(values - {None})
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_distinct_users_and_devices(interrupted, crowd):
    groups = defaultdict(list)
    for row in crowd:
        gt, model = row["gt"], row["model"]
        for key in [(gt, model, 0), (gt, None, 1), (None, model, 2), (None, None, 3)]:
            groups[key].append(row)
    cube = interrupted(feed_jobs.start_distinct_cube)
    assert {tuple(row[:3]) for row in cube} == set(groups)
    for row in cube:
        readings = groups[tuple(row[:3])]
        assert row.reading_count == len(readings)
        assert _is_within_tolerance(
            row.user_estimate, {reading["user_name"] for reading in readings}
        )
        assert _is_within_tolerance(
            row.device_estimate, {reading["device"] for reading in readings}
        )


def test_heavy_hitter_devices(interrupted, crowd):
    counts = Counter(row["device"] for row in crowd if row["device"] is not None)
    heavy_hitters = interrupted(feed_jobs.start_heavy_devices)
    assert {row.device for row in heavy_hitters} == {"flood", "just enough"}
    for row in heavy_hitters:
        assert row.total_readings == counts.total()
        assert abs(row.reading_estimate - counts[row.device]) <= 0.0025 * counts.total()


def test_weekly_active_devices_across_history_and_stream(
    interrupted, crowd, as_readings
):
    historical_rows = [
        {"device": "flood", "creation_time": 0},
        {"device": "old", "creation_time": -7 * DAY},
    ]
    devices_by_day = defaultdict(list)
    for row in historical_rows + crowd:
        if row["device"] is not None and row["creation_time"] is not None:
            devices_by_day[row["creation_time"] // DAY].append(row["device"])
    history_df = as_readings(historical_rows)
    result = interrupted(
        lambda stream_df, job: feed_jobs.start_active_devices(
            stream_df, history_df, job
        )
    )
    result_by_day = {row.day.toordinal() - 719_163: row for row in result}
    assert result_by_day.keys() == devices_by_day.keys()
    for day, row in result_by_day.items():
        weekly_devices = {
            device
            for offset in range(7)
            for device in devices_by_day.get(day - offset, [])
        }
        assert row.reading_count == len(devices_by_day[day])
        assert _is_within_tolerance(
            row.devices_1d, set(devices_by_day[day])
        ) and _is_within_tolerance(row.devices_7d, weekly_devices)


def test_magnitude_quantiles(crowd, as_readings):
    groups = defaultdict(list)
    for row in crowd:
        if not math.isnan(row["x"]):
            groups[row["gt"], row["model"]].append(math.sqrt(row["x"] * row["x"]))
    result = estimate_magnitude_quantiles(as_readings(crowd).repartition(7)).collect()
    assert len(result) == len(groups)
    for row in result:
        values = sorted(groups[row.gt, row.model])
        assert row.reading_count == len(values)
        for name, quantile in MAGNITUDE_QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "plan",
    [
        live.approx_distinct_cube,
        live.approx_heavy_devices,
        live.approx_weekly_active_devices,
        history.approx_magnitude_quantiles,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, plan):
    assert plan(spark, write_dataset(tmp_path)).collect() == []
