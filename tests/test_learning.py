"""Tests for activity recognition, similarity search and segmentation on real and synthetic data."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from motionlake.analyses import recognition, segments, signals
from motionlake.analyses.recognition import Classifier
from motionlake.functions.times import MINUTE, SECOND
from motionlake.plans import learning
from motionlake.plans.sql_parts import select_feature_windows as windows_sql
from motionlake.schema import ACTIVITIES, READING_SCHEMA
from motionlake.sources.dataset import Dataset
from motionlake.sources.parquet import read_parquet_stream
from motionlake.storage.tables import SnapshotTable
from motionlake.streaming import feed_jobs
from motionlake.streaming.job import Job
from tests.awkward import write_dataset
from tests.comparing import assert_same_rows, to_tuples, run_sql
from tests.restarts import run_interrupted

# Gravity vector and oscillation amplitude for each activity, in m/s².
MOTION_PROFILES = {
    "sit": ((1, 2, 9.5), 0.05),
    "stand": ((1, 9.5, 2), 0.1),
    "walk": ((1, 9.5, 2), 3.0),
}
EDGE_CASE_READINGS = [
    {},
    {"device": "d0", "creation_time": 0, "x": math.nan, "y": 1.0, "z": 1.0},
]


def make_recording(
    device: str, start: int, *segment_specs: tuple, rate: int = 20, **fields
) -> list[dict]:
    """Generate readings for consecutive (activity, seconds[, label]) segments."""
    rng, rows = random.Random(f"{device} {start}"), []
    for activity, seconds, *label in segment_specs:
        gravity, amplitude = MOTION_PROFILES[activity]
        for _ in range(seconds * rate):
            time = start + len(rows) * SECOND // rate
            wave = amplitude * math.sin(4 * math.pi * len(rows) / rate)
            values = {
                axis: offset + wave + rng.gauss(0, 0.05)
                for axis, offset in zip("xyz", gravity)
            }
            gt = label[0] if label else activity
            rows.append(
                {"device": device, "creation_time": time, "gt": gt, **values, **fields}
            )
    return rows


@pytest.fixture(scope="module")
def people() -> list[dict]:
    """Return edge cases plus readings for ten users, each with one device of three possible models."""
    routine = [("sit", 20), ("stand", 20), ("walk", 20)]
    return EDGE_CASE_READINGS + [
        row
        for n in range(10)
        for row in make_recording(
            f"d{n}", n * MINUTE, *routine, user_name=f"u{n}", model=f"m{n % 3}"
        )
    ]


def accuracy(predictions) -> float:
    return predictions.select(
        avg((col("gt") == col("predicted_gt")).cast("int"))
    ).first()[0]


def test_classifier_generalises_to_unseen_users_and_is_saved(
    spark, recorded_dir, tmp_path
):
    predictions = learning.activity_classifier(spark, recorded_dir, str(tmp_path))
    held_out_sql = f"""
        SELECT device, window_start, user_name, label FROM ({windows_sql("readings")})
        WHERE label IS NOT NULL AND user_name IS NOT NULL
        QUALIFY dense_rank() OVER (ORDER BY user_name) % 5 = 0"""
    expected = to_tuples(run_sql(held_out_sql, recorded_dir))
    assert_same_rows(to_tuples(predictions.drop("predicted_gt")), expected)
    assert accuracy(predictions) > 0.9

    confusion = SnapshotTable(spark, f"{tmp_path}/confusion").read().collect()
    assert sum(cell.window_count for cell in confusion) == len(expected)
    assert confusion[0].accuracy == pytest.approx(accuracy(predictions))
    assert (
        Classifier.load(SnapshotTable(spark, f"{tmp_path}/classifier")).window_count
        > 400
    )


def test_held_out_users_never_influence_training(spark, tmp_path, people):
    def train_and_load_sums(rows: list[dict], name: str) -> np.ndarray:
        data_dir = write_dataset(tmp_path / name, readings=rows)
        learning.activity_classifier(spark, data_dir, f"{data_dir}/out")
        return Classifier.load(SnapshotTable(spark, f"{data_dir}/out/classifier")).sums

    held_out_users = ("u4", "u9")
    altered = [
        (
            row | {"gt": "bike", "x": 0.0}
            if row.get("user_name") in held_out_users
            else row
        )
        for row in people
    ]
    np.testing.assert_allclose(
        train_and_load_sums(people, "plain"), train_and_load_sums(altered, "altered")
    )


def test_classifier_generalises_to_unseen_device_models(spark, recorded_dir):
    result = learning.unseen_model_evaluation(spark, recorded_dir)
    split_sizes_sql = f"""
        SELECT model, count(*), CAST(sum(count(*)) OVER () - count(*) AS BIGINT)
        FROM ({windows_sql("readings")}) WHERE label IS NOT NULL AND model IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        to_tuples(result.drop("correct_count")),
        to_tuples(run_sql(split_sizes_sql, recorded_dir)),
    )
    correct_count, test_count = result.select(
        F.sum("correct_count"), F.sum("test_count")
    ).first()
    assert correct_count / test_count > 0.85


def test_cross_predict_matches_training_without_the_fold(
    as_readings, people, monkeypatch
):
    monkeypatch.setattr(recognition, "SHARD_WINDOWS", 25)
    unseen_label_rows = make_recording(
        "d0", 99 * MINUTE, ("walk", 20, "bike"), model="m0"
    )
    windows = signals.build_windows_with_metadata(
        as_readings(people + unseen_label_rows)
    )
    out_of_fold_df = recognition.cross_predict(windows, col("model")).filter(
        "fold = 'm0'"
    )
    classifier = Classifier.of(
        recognition.compute_training_sums(windows.filter("model <> 'm0'")).collect()
    )
    expected_df = classifier.predict(windows.filter("model = 'm0'"))
    columns = [*signals.WINDOW_KEYS, "predicted_gt", "confidence"]
    assert_same_rows(
        to_tuples(out_of_fold_df.select(*columns)),
        to_tuples(expected_df.select(*columns)),
    )
    assert out_of_fold_df.filter("predicted_gt = 'bike'").isEmpty()


def test_single_device_model_has_no_training_data_or_correct_predictions(as_readings):
    single_model_df = as_readings(make_recording("d", 0, ("walk", 10), model="m"))
    assert to_tuples(recognition.evaluate_on_unseen_models(single_model_df)) == [
        ("m", 5, 0, 0)
    ]


def test_live_windows_are_classified_accurately(spark, recorded_dir):
    scored_df = learning.live_activity_scoring(spark, recorded_dir)
    labels_sql = (
        f"SELECT device, window_start, label FROM ({windows_sql('live_readings')})"
    )
    expected = run_sql(labels_sql, recorded_dir)
    assert_same_rows(
        to_tuples(scored_df.select(*signals.WINDOW_KEYS, "gt")), to_tuples(expected)
    )
    assert accuracy(scored_df) > 0.85
    for row in scored_df.collect():
        assert row.predicted_gt in ACTIVITIES and 0 <= row.confidence <= 1


def test_scoring_is_independent_of_labels_batching_and_restarts(
    spark, tmp_path: Path, as_readings, people
):
    windows = signals.build_windows(as_readings(people))
    classifier = Classifier.of(recognition.compute_training_sums(windows).collect())
    job = Job("scoring", str(tmp_path / "job"), state_partitions=2)
    folder = tmp_path / "feed"

    def start_query():
        stream_df = read_parquet_stream(
            spark, str(folder), READING_SCHEMA, files_per_batch=1
        )
        return feed_jobs.start_scoring(stream_df, classifier, job)

    mislabelled = [row | {"gt": "bike"} for row in people]
    stream_predictions = run_interrupted(
        mislabelled, "live_readings", folder, job, start_query
    )
    columns = [*signals.WINDOW_KEYS, "predicted_gt", "confidence"]
    batch_predictions = classifier.predict(windows)
    assert_same_rows(
        to_tuples(stream_predictions.select(*columns)),
        to_tuples(batch_predictions.select(*columns)),
    )


def test_longest_mislabelled_segment_ranks_first(as_readings, people):
    mislabelled = make_recording(
        "d1", 50 * MINUTE, ("walk", 4), ("walk", 12, "sit"), ("walk", 4)
    )
    mislabelled += make_recording("d2", 60 * MINUTE, ("sit", 4, "walk"))
    stuck_values = {"x": 1.0, "y": 9.0, "z": 2.0}
    stuck_rows = [
        row | stuck_values for row in make_recording("d3", 70 * MINUTE, ("walk", 30))
    ]
    suspect_df = recognition.find_suspect_labels(
        as_readings(people + mislabelled + stuck_rows)
    ).orderBy("position")
    assert [tuple(row[:7]) for row in suspect_df.collect()] == [
        (
            1,
            "d1",
            50 * MINUTE + 4 * SECOND,
            50 * MINUTE + 16 * SECOND,
            "sit",
            "walk",
            6,
        ),
        (2, "d2", 60 * MINUTE, 60 * MINUTE + 4 * SECOND, "walk", "sit", 2),
    ]


@pytest.mark.parametrize("rate", [6, 50])
def test_change_points_are_detected_without_labels(as_readings, rate):
    segment_specs = [
        ("sit", 11, None),
        ("stand", 9, None),
        ("walk", 150, None),
        ("sit", 8, None),
    ]
    first = make_recording("d", 40 * SECOND, *segment_specs, rate=rate)
    second = make_recording("d", 10 * MINUTE, ("sit", 5, None), rate=rate)
    segments_df = segments.segment_signals(
        as_readings(first + first[:50] + second + EDGE_CASE_READINGS)
    )
    rows = segments_df.orderBy("start_time").collect()
    starts = [row.start_time / SECOND for row in rows]
    assert starts == pytest.approx([40, 51, 60, 210, 600], abs=0.5)
    assert [row.contrast is None for row in rows] == [True, False, False, False, True]
    assert sum(row.sample_count for row in rows) == len(first + second)


def test_recorded_segments_have_high_label_purity(spark, recorded_dir):
    segments_df = learning.activity_change_points(spark, recorded_dir)
    labelled_df = (
        Dataset(spark, recorded_dir).history().filter(col("gt").isin(*ACTIVITIES))
    )
    joined_df = labelled_df.join(segments_df, "device").filter(
        "creation_time BETWEEN start_time AND end_time"
    )
    label_counts = (
        joined_df.groupBy("device", "start_time", "gt")
        .count()
        .groupBy("device", "start_time")
    )
    segment_counts = label_counts.agg(
        F.max("count").alias("top"), F.sum("count").alias("all")
    )
    purity, mean_size = segment_counts.select(
        F.sum("top") / F.sum("all"), avg("all")
    ).first()
    assert purity > 0.93 and mean_size > 50


@pytest.mark.parametrize("data", ["recorded_dir", "awkward_dir"])
def test_similarity_search_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    squared_distance = " + ".join(
        f"(a.{name} - b.{name}) ^ 2" for name in signals.MOTION_FEATURES
    )
    brute_force_sql = f"""
        SELECT a.device, a.window_start,
               row_number() OVER (PARTITION BY a.device, a.window_start ORDER BY {squared_distance})
                   AS place,
               sqrt({squared_distance})
        FROM ({windows_sql("live_readings")}) AS a, ({windows_sql("readings")}) AS b
        QUALIFY place <= 5"""
    actual_df = learning.similar_motion_search(spark, data_dir).select(
        *signals.WINDOW_KEYS, "position", "distance"
    )
    assert_same_rows(
        to_tuples(actual_df), to_tuples(run_sql(brute_force_sql, data_dir))
    )
