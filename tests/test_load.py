"""Tests for interval totals over time and concurrent recording load, using synthetic data."""

import random
from itertools import groupby

from motionlake.analyses.load import compute_concurrent_load
from motionlake.functions.times import SECOND
from motionlake.operators.intervals import Span, totals_over_time
from motionlake.session import create_inline_df
from tests.comparing import assert_same_rows, to_tuples

SPAN = Span("first", "last")
INTERVAL = "key string, first long, last long, weight long"
LEAST, GREATEST = -(2**63), 2**63 - 1


def brute_force_load(rows: list[tuple], timestamps: range) -> list[tuple]:
    expected = []
    for key in {row[0] for row in rows}:

        def compute_totals(timestamp: int) -> tuple[int, int]:
            weights = [
                w or 0
                for k, start, end, w in rows
                if k == key and start <= timestamp <= end
            ]
            return len(weights), sum(weights)

        segments = [
            (list(run), *totals) for totals, run in groupby(timestamps, compute_totals)
        ]
        expected += [
            (key, run[0], run[-1], n, weight) for run, n, weight in segments if n
        ]
    return expected


def test_totals_match_brute_force_and_handle_int64_bounds(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["a", "b", None]),
            start,
            start + length,
            rng.choice([None, -1, 1, 1, 5]),
        )
        for start in rng.choices(range(-300, 300), k=250)
        for length in rng.choices([-1, 0, 1, 3, 90], [1, 8, 8, 8, 1])
    ]
    rows += rows[:20]
    edge_cases = [
        ("a", None, 5, 1),
        ("z", LEAST, GREATEST, 2),
        ("z", GREATEST, GREATEST, 3),
    ]
    expected = [("z", LEAST, GREATEST - 1, 1, 2), ("z", GREATEST, GREATEST, 2, 5)]
    intervals_df = create_inline_df(spark, rows + edge_cases, INTERVAL)
    totals_df = totals_over_time(
        intervals_df, ["key"], SPAN, "n", ["weight"], slice_bits=4
    )
    assert_same_rows(
        to_tuples(totals_df), expected + brute_force_load(rows, range(-300, 400))
    )


def test_output_size_is_linear_for_nested_intervals(spark):
    nested_df = spark.range(100_000).selectExpr("-id AS first", "id AS last")
    totals_df = totals_over_time(nested_df, [], SPAN, "n", slice_bits=12)
    correct_count_expr = "count_if(first = last AND n = 100000 - abs(first))"
    assert tuple(totals_df.selectExpr("count(*)", correct_count_expr).first()) == (
        199_999,
        199_999,
    )


def test_load_is_summed_across_concurrent_devices(as_readings):
    times = {
        "a": range(0, 4 * SECOND + 1, SECOND // 10),
        "b": [3 * SECOND, 4 * SECOND, 5 * SECOND],
    }
    rows = [
        dict(model="m", device=device, creation_time=ts)
        for device in times
        for ts in times[device]
    ]
    assert sorted(to_tuples(compute_concurrent_load(as_readings(rows * 2)))) == [
        ("m", 0, 3 * SECOND - 1, 1, 10),
        ("m", 3 * SECOND, 4 * SECOND, 2, 11),
        ("m", 4 * SECOND + 1, 5 * SECOND, 1, 1),
    ]
