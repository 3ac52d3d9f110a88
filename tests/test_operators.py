"""Tests for the generic operators against brute-force implementations and worked examples."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_first, unix_date

from motionlake.analyses.baselines import (
    join_historical_means,
    compute_historical_means,
)
from motionlake.analyses.devices import summarise_out_of_order_readings
from motionlake.functions.slopes import median_slope
from motionlake.functions.times import MINUTE, SECOND, floor_div, utc_day
from motionlake.operators import joins, neighbours
from motionlake.operators.aggregates import (
    count_by,
    cube_means,
    means_by,
    numeric_columns,
)
from motionlake.operators.graph import connected_components
from motionlake.operators.neighbours import nearest_neighbours
from motionlake.operators.ordering import exact_percentiles, with_rank
from motionlake.operators.selection import drop_metadata_columns, preview, filter_stairs
from motionlake.operators.timeline import runs, with_nearest, with_previous
from motionlake.session import overridden, create_inline_df
from tests.comparing import assert_same_rows, to_tuples

GROUP_COLUMNS = ["gt", "model"]
EXAMPLE_ROWS = [
    ("walk", "m1", 1.0),
    ("walk", "m2", 2.0),
    ("stairsup", "m1", 4.0),
    (None, "m1", 8.0),
    ("walk", "m1", 3.0),
    ("stairsdown", None, 6.0),
    ("null", "m2", None),
    ("STAIRSUP", "m2", 4.0),
]
# Disable AQE coalescing so range partitioning uses many partitions even for small inputs.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def example(spark):
    return create_inline_df(spark, EXAMPLE_ROWS, "gt string, model string, x double")


def test_count_by_distinguishes_null_from_the_string_null(example):
    counts = dict(count_by(example, ["gt"]).collect())
    assert (counts["walk"], counts[None], counts["null"], len(counts)) == (3, 1, 1, 6)


def test_filter_stairs_is_case_sensitive(example):
    assert {row.gt for row in filter_stairs(example, ["gt"]).collect()} == {
        "stairsup",
        "stairsdown",
    }


def test_cube_distinguishes_null_keys_from_subtotals(example):
    cube = {
        tuple(row[:3]): row.avg_x
        for row in cube_means(example, GROUP_COLUMNS).collect()
    }
    assert len(cube) == 17
    assert (cube[None, "m1", 0], cube[None, "m1", 2], cube[None, None, 3]) == (
        8.0,
        4.0,
        4.0,
    )


def test_join_returns_live_and_historical_means_in_separate_columns(spark, example):
    live_df = cube_means(
        create_inline_df(spark, EXAMPLE_ROWS[:4], "gt string, model string, x double"),
        GROUP_COLUMNS,
    )
    joined_df = join_historical_means(
        live_df, compute_historical_means(example)
    ).select(*GROUP_COLUMNS, "avg_x", "hist_avg_x")
    expected = [
        ("walk", "m1", 1.0, 2.0),
        ("walk", "m2", 2.0, 2.0),
        ("stairsup", "m1", 4.0, 4.0),
    ]
    assert_same_rows(to_tuples(joined_df), expected)


def test_measures_are_selected_by_type_and_exclude_grouping_keys(spark):
    df = create_inline_df(
        spark, [(1, "a", 2**62, 1.5)] * 5, "k int, text string, n long, v float"
    )
    assert numeric_columns(df, ["K"]) == ["n", "v"]
    assert means_by(df, ["k"]).first().asDict() == {
        "k": 1,
        "avg_n": 2.0**62,
        "avg_v": 1.5,
    }


def test_timestamp_means_preserve_precision(spark):
    times = [("now", 1_707_091_200_000_000_000 + 511 * (n % 2)) for n in range(2_000)]
    extremes = [("wide", 2**63 - 1), ("wide", -(2**63)), ("wide", 4)]
    means_df = means_by(
        create_inline_df(spark, times + extremes, "k string, t long"), ["k"]
    )
    assert dict(means_df.collect()) == {
        "now": statistics.mean(t for _, t in times),
        "wide": 1.0,
    }


def test_drop_metadata_columns_ignores_case_and_missing_columns(spark):
    df = create_inline_df(spark, [], "Arrival_Time long, Index long, x double")
    assert drop_metadata_columns(df).columns == ["x"]


@pytest.mark.parametrize(("width", "shown"), [(20, "é" * 17 + "..."), (None, "é" * 21)])
def test_preview_truncates_text_unless_width_is_none(spark, width, shown):
    df = create_inline_df(
        spark, [("é" * 21,), ("é" * 20,), (None,), ("a",)], "text string"
    )
    preview_df = preview(df, [desc_nulls_first("text")], count=3, width=width)
    assert to_tuples(preview_df) == [(1, None), (2, shown), (3, "é" * 20)]


def test_timestamps_are_floored_before_and_after_the_epoch(spark):
    times = [-(2**63), -SECOND - 1, -SECOND, -1, 0, 2**63 - 1]
    df = create_inline_df(spark, [(time,) for time in times], "t long")
    rows = to_tuples(df.select(floor_div("t", SECOND), unix_date(utc_day("t"))))
    assert rows == [(time // SECOND, time // (86_400 * SECOND)) for time in times]


def _generate_timeline(seed: int) -> list[tuple]:
    """Generate samples for two keys over many time slices, with most gaps near the 2 s limit."""
    rng, rows = random.Random(seed), []
    for key in ("a", None):
        time, value = -3 * MINUTE, "p"
        for _ in range(700):
            gaps = [SECOND, 2 * SECOND, 2 * SECOND + 1, 3 * MINUTE]
            time += rng.choices(gaps, [150, 150, 2, 1])[0]
            value = rng.choices([value, "p", "q", None], [150, 1, 1, 1])[0]
            rows.append((key, time, value))
    return rows


def test_runs_are_merged_across_multiple_time_slices(spark):
    rows, expected = _generate_timeline(1), []
    for key, time, value in rows:
        last_run = expected[-1] if expected else None
        if (
            last_run
            and last_run[:2] == [key, value]
            and time - last_run[3] <= 2 * SECOND
        ):
            last_run[3:] = time, last_run[4] + 1
        else:
            expected.append([key, value, time, time, 1])
    assert max(end - start for _, _, start, end, _ in expected) > 3 * MINUTE
    samples_df = create_inline_df(spark, rows, "k string, t long, v string")
    runs_df = runs(samples_df, ["k"], "t", 2 * SECOND, ["v"], min_samples=30)
    actual = to_tuples(
        runs_df.select("k", "v", "start_time", "end_time", "sample_count")
    )
    assert_same_rows(actual, [run for run in expected if run[4] >= 30])


def test_neighbours_are_found_across_time_slice_boundaries(spark):
    rows = [
        (key, time, time if time % 7 == 0 else None)
        for key, time, _ in _generate_timeline(2)
    ]
    samples_df = create_inline_df(spark, rows, "k string, t long, v long")
    max_gap = 6 * SECOND

    def find_times(key, low, high, require_value):
        return [
            t
            for k, t, v in rows
            if k == key and low <= t <= high and (v is not None or not require_value)
        ]

    previous_df = with_previous(samples_df, ["k"], "t", max_gap).select(
        "k", "t", "previous.t"
    )
    expected = [
        (k, t, max(find_times(k, t - max_gap, t - 1, False), default=None))
        for k, t, _ in rows
    ]
    assert_same_rows(to_tuples(previous_df.toDF("k", "t", "previous")), expected)

    nearest_df = with_nearest(samples_df, ["k"], "t", max_gap, "v").select(
        "k", "t", "before.v", "after.v"
    )
    expected = [
        (
            k,
            t,
            max(find_times(k, t - max_gap, t, True), default=None),
            min(find_times(k, t, t + max_gap, True), default=None),
        )
        for k, t, v in rows
        if v is None
    ]
    assert_same_rows(to_tuples(nearest_df.toDF("k", "t", "before", "after")), expected)


def test_upload_can_be_partially_out_of_order(as_readings):
    uploads = {1: [50], 2: [10, 10, 50, 70], 3: [20, 30], 4: [70, 80], 70_000: [75, 90]}
    rows = [
        {"device": "d", "arrival_time": arrival, "creation_time": time}
        for arrival, times in uploads.items()
        for time in times
    ]
    assert to_tuples(summarise_out_of_order_readings(as_readings(rows))) == [
        ("d", 11, 5, 50)
    ]


def test_ranks_are_consecutive_across_partitions(spark):
    names = [f"user {number}" for number in range(500)] + [
        "",
        "Zoe",
        "～",
        "\U0001f600",
    ]
    with overridden(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(
            create_inline_df(spark, [(name,) for name in names], "n string"), ["n"], "r"
        )
    assert dict(ranked_df.collect()) == {
        name: rank for rank, name in enumerate(sorted(names), 1)
    }


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    values = [
        rng.choice([7, rng.randint(-(2**40), 2**40), rng.randint(0, 99)])
        for _ in range(999)
    ]
    df = create_inline_df(
        spark, [(None, value) for value in [*values, None]], "k string, v long"
    )
    percents = {f"p{percent}": percent for percent in (1, 25, 50, 99, 100)}
    actual = exact_percentiles(df, ["k"], "v", percents).first()[1:]
    assert list(actual) == [
        sorted(values)[math.ceil(p * 999 / 100) - 1] for p in percents.values()
    ]


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df = spark.range(0, 900, 1, 5).selectExpr("id", "nullif(least(id, 3), 0) AS k")
    lookup_df = create_inline_df(
        spark, [(None, "null"), (1, "one"), (3, "many")], "k long, name string"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.lookup_join(df, lookup_df, ["k"], "left")
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("Broadcast" in plan) == bool(limit)
        counts = dict(count_by(joined_df, ["name"]).collect())
    assert counts == {"null": 1, "one": 1, None: 1, "many": 897}


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(f"c{number}", f"c{number + 1}") for number in range(300)]
    star = [("hub", f"s{number}") for number in range(200)]
    cycles = [("p", "q"), ("q", "p"), ("x", "x")]
    edges_df = create_inline_df(spark, [*chain, *star, *cycles], "a string, b string")
    members = {}
    for node, component in connected_components(edges_df).collect():
        members.setdefault(component, set()).add(node)
    expected = [set(itertools.chain(*chain)), set(itertools.chain(*star)), {"p", "q"}]
    assert sorted(members.values(), key=len) == sorted(expected, key=len)


@pytest.mark.parametrize(
    "corpus_size, max_depth", [(0, 18), (3, 18), (900, 18), (900, 2)]
)
def test_nearest_neighbour_join_is_exact(spark, monkeypatch, corpus_size, max_depth):
    monkeypatch.setattr(neighbours, "SHARD_QUERIES", 40)
    rng = np.random.default_rng(4)
    corpus = rng.normal(size=(corpus_size, 3))
    queries = rng.normal(size=(240, 3))
    corpus[: corpus_size // 3] = queries[:80] = 0.25
    queries[-10:] += 50

    def to_df(points):
        rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
        return create_inline_df(spark, rows, "id long, a double, b double, c double")

    neighbours_df = nearest_neighbours(
        to_df(queries), to_df(corpus), ["id"], list("abc"), 5, 8, max_depth
    )
    rows = to_tuples(neighbours_df)
    distances = np.linalg.norm(queries[:, None] - corpus[None], axis=2)
    expected = [
        (query, rank, distance)
        for query, nearest_distances in enumerate(np.sort(distances)[:, :5].tolist())
        for rank, distance in enumerate(nearest_distances, 1)
    ]
    assert_same_rows(
        [(query, rank, distance) for query, rank, _, distance in rows], expected
    )
    for query, _, match, distance in rows:
        assert math.isclose(distances[query, match], distance)
    assert len({(query, match) for query, _, match, _ in rows}) == len(rows)


@pytest.mark.parametrize("at_once", [20, 10**6])
def test_median_slope_matches_brute_force(spark, at_once):
    rng, series = random.Random(5), []
    for length in [1, 2, 3, 4, 5, 8, 13, 60] * 3:
        times = sorted(rng.sample(range(-50, 700), length))
        values = [rng.choice([0, 3 * t, rng.randint(-99, 99), 10**12]) for t in times]
        series.append((times, values))
    df = create_inline_df(spark, series, "t array<long>, v array<long>")

    def brute_force_slope(times, values):
        pairs = itertools.combinations(zip(times, values), 2)
        slopes = [(v2 - v1) / (t2 - t1) for (t1, v1), (t2, v2) in pairs]
        return statistics.median(slopes) if slopes else None

    actual = to_tuples(df.select("t", "v", median_slope(col("t"), col("v"), at_once)))
    assert_same_rows(
        actual, [(*points, brute_force_slope(*points)) for points in series]
    )
