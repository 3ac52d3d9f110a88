"""Tests that physical plans are suitable for large, skewed datasets."""

import contextlib
import io
import re

import pytest

from motionlake.operators.selection import filter_stairs
from motionlake.plans import basics, history, topics
from motionlake.sources.dataset import Dataset

PER_DEVICE_PLANS = [
    history.activity_bouts,
    history.activity_transitions,
    history.label_gap_fill,
    history.step_counts,
    history.stuck_sensor_runs,
    history.resampled_signal,
    history.paired_device_alignment,
    history.arrival_disorder,
    history.daily_activity_time,
    history.daily_intensity,
    history.label_corrections,
    history.motion_window_stats,
    topics.topic_partition_audit,
    topics.consumer_group_lag,
]


def plan_of(frame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain("formatted")
    return stdout.getvalue()


def get_scanned_columns(frame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(frame))
    return {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    }


@pytest.mark.parametrize("plan", PER_DEVICE_PLANS, ids=lambda plan: plan.__name__)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, awkward_dir, plan
):
    physical_plan = plan_of(plan(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", physical_plan)


@pytest.mark.parametrize(
    "plan",
    [history.activity_transitions, history.label_gap_fill, history.resampled_signal],
)
def test_plan_does_not_partition_by_device_alone(spark, awkward_dir, plan):
    assert not re.search(
        r"hashpartitioning\(device#\d+, \d+\)", plan_of(plan(spark, awkward_dir))
    )


def test_stairs_filter_is_pushed_down(spark, awkward_dir):
    stairs_df = filter_stairs(Dataset(spark, awkward_dir).live())
    assert "StringContains(gt,stairs)" in plan_of(stairs_df)
    assert get_scanned_columns(stairs_df) == {
        "gt",
        "model",
        "arrival_time",
        "creation_time",
    }


def test_columns_for_dropped_aggregates_are_pruned(spark, awkward_dir):
    cube_df = basics.drop_aggregates(spark, awkward_dir)
    assert get_scanned_columns(cube_df) == {"gt", "model", "x", "y", "z"}


def test_topic_filter_is_pushed_down(spark, awkward_dir):
    assert "EqualTo(topic,activity-data)" in plan_of(
        topics.delivery_report(spark, awkward_dir)
    )


def test_top_users_limit_is_applied_before_the_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in plan_of(
        history.top_stairs_users(spark, awkward_dir)
    )


def test_filter_does_not_reparse_json(spark, awkward_dir):
    with Dataset(spark, awkward_dir).landing_folder() as folder:
        readings_df = folder.readings(["gt"])
        filtered_df = filter_stairs(readings_df, ["gt"])
        assert plan_of(filtered_df).count("from_json") == plan_of(readings_df).count(
            "from_json"
        )
