"""Tests for multiset intersection and difference of mostly disjoint tables, using synthetic data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from motionlake.operators import joins
from motionlake.operators.multisets import compare_incremental
from motionlake.session import create_inline_df
from tests.comparing import to_tuples

ROW_SCHEMA = "day long, minute long, label string"


def random_rows(
    rng: random.Random, days: list, minutes: int, count: int
) -> list[tuple]:
    labels = ["walk", "null", "", None]
    return [
        (rng.choice(days), rng.randrange(minutes), rng.choice(labels))
        for _ in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes, depth", [(10**6, 2), (400, 1), (0, 0)])
def test_compare_incremental_matches_counter_and_shuffles_only_shared_buckets(
    spark, monkeypatch, broadcast_bytes, depth
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(9)
    old_days = [None, *range(6)]
    old_rows = random_rows(rng, old_days, 40, 1_500)
    new_rows = random_rows(rng, [None, 5, 6, 7], 20, 500)
    dfs = (create_inline_df(spark, rows, ROW_SCHEMA) for rows in (old_rows, new_rows))
    comparison = compare_incremental(*dfs, [col("day"), col("minute")])
    assert Counter(to_tuples(comparison.in_both())) == Counter(new_rows) & Counter(
        old_rows
    )
    assert Counter(to_tuples(comparison.only_new())) == Counter(new_rows) - Counter(
        old_rows
    )

    candidates = [row for row in new_rows if depth == 0 or row[0] in old_days]
    buckets = {row[:depth] for row in candidates}
    compared_counts = comparison.counted.agg(
        F.sum("old_count"), F.sum("new_count")
    ).first()
    assert tuple(compared_counts) == (
        sum(row[:depth] in buckets for row in old_rows),
        len(candidates),
    )


def test_all_rows_are_new_when_old_table_is_empty(spark):
    df = spark.range(3)
    comparison = compare_incremental(df.limit(0), df, [col("id")])
    assert (
        sorted(to_tuples(comparison.only_new())) == [(0,), (1,), (2,)]
        and comparison.in_both().isEmpty()
    )
