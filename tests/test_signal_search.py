"""Test interval joins, periodograms and DTW pattern search against brute-force references."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from motionlake.analyses import faults, rhythms
from motionlake.functions.times import DAY, MILLISECOND, SECOND
from motionlake.operators.intervals import Span, overlap_join, subtract_intervals
from motionlake.operators.spectrum import periodograms
from motionlake.operators.warping import Pattern, find_best_matches
from motionlake.plans import history
from motionlake.session import overridden, create_inline_df
from tests.comparing import assert_same_rows, to_tuples, run_sql
from tests.test_query_plans import plan_of

LEFT = Span("a_start", "a_end")
RIGHT = Span("b_start", "b_end")
PART_SPAN = Span("part_start", "part_end")
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def random_intervals(rng: random.Random, count: int) -> list[tuple]:
    lengths = [0, 0, 1, 3, 4, 15, 16, 63, 64, 65, 700, 5_000, -1]
    starts = [rng.randrange(-2_000, 2_000) for _ in range(count)]
    rows = [
        (rng.choice("aaab"), start, start + rng.choice(lengths)) for start in starts
    ]
    return rows + rows[:5] + [(None, 0, 9), ("a", None, 9), ("a", 0, None)]


@pytest.mark.parametrize("level_bits", [(2, 4, 6), (5,), (0, 62)])
def test_overlap_join_matches_nested_loop_join(spark, level_bits):
    left_rows = random_intervals(random.Random(1), 150)
    right_rows = random_intervals(random.Random(2), 150)
    left_df = create_inline_df(spark, left_rows, "key string, a_start long, a_end long")
    right_df = create_inline_df(
        spark, right_rows, "key string, b_start long, b_end long"
    )
    expected = [
        (*a, *b[1:])
        for a in left_rows
        for b in right_rows
        if None not in a + b and a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])
    ]
    assert_same_rows(
        to_tuples(overlap_join(left_df, right_df, ["key"], LEFT, RIGHT, level_bits)),
        expected,
    )
    assert overlap_join(left_df, right_df.limit(0), ["key"], LEFT, RIGHT).isEmpty()


def test_overlap_join_distributes_long_interval_of_skewed_key_across_tasks(spark):
    long_df = create_inline_df(
        spark, [("busy", 0, 30 * DAY)], "key string, a_start long, a_end long"
    )
    start = col("id") * (30 * DAY // 20_000)
    short_df = (
        spark.range(20_000)
        .select(lit("busy"), start, start + SECOND)
        .toDF("key", *RIGHT)
    )
    with overridden(spark, SHUFFLE_JOIN_CONF):
        joined_df = overlap_join(long_df, short_df, ["key"], LEFT, RIGHT)
        rows_per_task = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert not re.search("NestedLoop|Cartesian", plan_of(joined_df))
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 4_000


@pytest.mark.parametrize("level_bits", [(2, 4, 6), (0, 62)])
def test_subtract_intervals_matches_set_difference(spark, level_bits):
    intervals = random_intervals(random.Random(3), 80)
    gaps = [
        row
        for row in random_intervals(random.Random(4), 150)
        if None in row or row[2] < row[1] + 99
    ]
    expected = []
    for key, start, end in {row for row in intervals if None not in row[1:]}:
        excluded = [
            range(gap[1], gap[2] + 1)
            for gap in gaps
            if None not in gap and gap[0] == key
        ]
        remaining = set(range(start, end + 1)).difference(*excluded)
        starts, ends = (
            sorted(t for t in remaining if t + step not in remaining)
            for step in (-1, 1)
        )
        expected += [(key, start, end, *part) for part in zip(starts, ends)]
    left_df = create_inline_df(spark, intervals, "key string, a_start long, a_end long")
    right_df = create_inline_df(spark, gaps, "key string, b_start long, b_end long")
    result_df = subtract_intervals(
        left_df, right_df, ["key"], LEFT, RIGHT, PART_SPAN, level_bits
    )
    assert len(expected) > 2 * len(intervals)
    assert_same_rows(to_tuples(result_df), expected)


def test_subtract_intervals_handles_int64_bounds_and_empty_inputs(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    intervals = [("a", min_long, min_long + 9), ("a", max_long - 9, max_long)]
    left_df = create_inline_df(spark, intervals, "key string, a_start long, a_end long")
    gaps = [("a", min_long, min_long + 2), ("a", max_long - 2, max_long)]
    right_df = create_inline_df(spark, gaps, "key string, b_start long, b_end long")

    def subtract(intervals_df, gaps_df) -> list[tuple]:
        result_df = subtract_intervals(
            intervals_df, gaps_df, ["key"], LEFT, RIGHT, PART_SPAN
        )
        return sorted(to_tuples(result_df.select("key", *PART_SPAN)))

    assert subtract(left_df, right_df) == [
        ("a", min_long + 3, min_long + 9),
        ("a", max_long - 9, max_long - 3),
    ]
    assert (
        subtract(left_df, right_df.limit(0)) == intervals
        and subtract(left_df.limit(0), right_df) == []
    )


def test_clean_intervals_exclude_only_one_second_around_spike(as_readings):
    step = 100 * MILLISECOND
    walk_rows = [
        dict(
            device="a",
            creation_time=tick * step,
            gt="walk",
            x=tick % 7 + 0.5,
            y=0.0,
            z=9.0,
        )
        for tick in range(101)
    ]
    walk_rows[40]["x"] = 99.0
    result_df = faults.find_clean_intervals(as_readings(walk_rows)).select(
        *faults.CLEAN_SPAN, "sample_count"
    )
    assert sorted(to_tuples(result_df)) == [
        (0, 35 * step - 1, 35),
        (45 * step + 1, 100 * step, 55),
    ]


def test_periodograms_match_numpy_when_skewed_group_is_split_across_tasks(spark):
    rng = np.random.default_rng(3)
    frequencies_hz = [0.5, 0.6, 0.7, 2.25]
    keys = ["large"] * 30_000 + ["small"] * 20 + [None] * 50 + ["flat"] * 300
    seconds = rng.uniform(0, 4, len(keys))
    values = rng.normal(9.8, 1, len(keys))
    values[-300:] = 0.1
    rows = list(zip(keys, seconds.tolist(), values.tolist()))
    samples_df = create_inline_df(
        spark, rows, "key string, t double, v double"
    ).repartition(6)
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 128,
    }
    with overridden(spark, skew_conf):
        result_df = periodograms(
            samples_df, ["key"], col("t"), col("v"), frequencies_hz
        )
        spectra = {key: (count, powers) for key, count, powers in result_df.collect()}
    assert "skewed" in plan_of(result_df) and spectra.pop("flat") == (300, [0, 0, 0, 0])
    for key in ("large", "small", None):
        mask = np.array([row_key == key for row_key in keys])
        fourier_basis = np.exp(-2j * np.pi * np.outer(frequencies_hz, seconds[mask]))
        expected = (
            abs(fourier_basis @ (values[mask] - values[mask].mean()) / mask.sum()) ** 2
        )
        assert spectra[key] == (mask.sum(), pytest.approx(expected, rel=1e-8))


def test_dominant_frequency_is_consistent_across_sample_rates(as_readings):
    def make_readings(
        label: str, model: str, rate_hz: int, amplitude: float
    ) -> list[dict]:
        times = [i * SECOND // rate_hz for i in range(8 * rate_hz)]
        signal = [
            10 + amplitude * math.sin(2 * math.pi * 1.8 * time / SECOND)
            for time in times
        ]
        common_fields = dict(device=model, model=model, gt=label, y=0.0, z=0.0)
        return [
            dict(common_fields, creation_time=time, x=x)
            for time, x in zip(times, signal)
        ]

    rows = [*make_readings("walk", "slow", 7, 3), *make_readings("walk", "fast", 50, 3)]
    rows += [
        *make_readings("sit", "fast", 4, 0),
        *make_readings("too sparse", "slow", 3, 3),
    ]
    dominant_df = rhythms.compute_activity_spectra(as_readings(rows)).filter("dominant")
    assert sorted(row[:4] for row in to_tuples(dominant_df)) == [
        ("sit", "fast", 30, 2),
        ("walk", "fast", 108, 2),
        ("walk", "slow", 108, 2),
    ]


def dtw_distance(candidate: list[float], pattern: Pattern) -> float:
    costs = defaultdict(lambda: math.inf, {(-1, -1): 0.0})
    for i, value in enumerate(candidate):
        for j in range(
            max(i - pattern.band, 0), min(i + pattern.band + 1, len(candidate))
        ):
            min_prev_cost = min(costs[i - 1, j - 1], costs[i - 1, j], costs[i, j - 1])
            costs[i, j] = min_prev_cost + (value - pattern.template[j]) ** 2
    return math.sqrt(costs[len(candidate) - 1, len(candidate) - 1])


def expected_matches(points: dict[tuple, float], pattern: Pattern) -> list[tuple]:
    length, distances = len(pattern.template), {}
    for key, tick in points:
        candidate = [points.get((key, tick + offset)) for offset in range(length)]
        if None not in candidate:
            distances[key, tick] = dtw_distance(candidate, pattern)
    return [
        (key, tick, distance)
        for (key, tick), distance in distances.items()
        if distance <= pattern.limit
        and all(
            (distances.get((key, other_tick), math.inf), other_tick) >= (distance, tick)
            for other_tick in range(tick - length + 1, tick + length)
        )
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(0, 20), st.floats(0, 20)), min_size=1),
    st.integers(0, 4),
)
def test_dtw_distances_match_reference_and_respect_lower_bound(pairs, band):
    values, template = map(list, zip(*pairs))
    pattern = Pattern(template, 1, band)
    (distance,) = pattern.distances(np.array(values), np.array([0]))
    assert pattern.lower_bounds(np.array(values))[0] <= distance
    assert distance == pytest.approx(dtw_distance(values, pattern))


@pytest.mark.parametrize("template", [[1], [0, 2, 1], [0, 1, 2, 2, 1, 0]])
def test_pattern_search_matches_brute_force_across_slice_boundaries_gaps_and_ties(
    spark, template
):
    rng = random.Random(4)
    pattern = Pattern(template, limit=1.5, band=1)
    key_ticks = [
        (key, tick) for key in "ab" for tick in range(-900, 900) if rng.random() < 0.97
    ]
    points = {key_tick: float(rng.randrange(3)) for key_tick in key_ticks}
    df = create_inline_df(
        spark,
        [(*key_tick, v) for key_tick, v in points.items()],
        "k string, t long, v double",
    )
    result_df = find_best_matches(df, ["k"], "t", "v", pattern)
    assert_same_rows(to_tuples(result_df), expected_matches(points, pattern))
    assert find_best_matches(df.limit(0), ["k"], "t", "v", pattern).isEmpty()


def test_pattern_search_matches_brute_force_on_recorded_data(spark, recorded_dir):
    samples_sql = """
        SELECT device, creation_time, max(sqrt(x * x + y * y + z * z)) FROM readings
        WHERE device IS NOT NULL AND creation_time IS NOT NULL AND isfinite(x + y + z)
        GROUP BY ALL ORDER BY ALL"""
    step = 100 * MILLISECOND
    points = {}
    prev = (None, 0, 0)
    for device, time, value in to_tuples(run_sql(samples_sql, recorded_dir)):
        if device == prev[0] and time - prev[1] <= SECOND:
            for tick in range(prev[1] // step + 1, time // step + 1):
                fraction = (tick * step - prev[1]) / (time - prev[1])
                points[device, tick] = prev[2] + (value - prev[2]) * fraction
        if time % step == 0:
            points[device, time // step] = value
        prev = device, time, value
    expected = [
        (device, tick * step, (tick + 19) * step, distance)
        for device, tick, distance in expected_matches(
            points, Pattern(history.FOUR_STEPS, 5)
        )
    ]
    assert expected
    assert_same_rows(
        to_tuples(history.motion_template_matches(spark, recorded_dir)), expected
    )
