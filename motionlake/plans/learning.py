"""Machine learning plans: motion clustering, similarity search, segmentation and classification."""

import logging

from pyspark.sql import DataFrame, SparkSession

from motionlake.analyses import recognition, segments, signals
from motionlake.analyses.recognition import Classifier
from motionlake.sources.dataset import Dataset
from motionlake.storage.scratch import make_unique_path
from motionlake.storage.tables import SnapshotTable
from motionlake.streaming import feed_jobs
from motionlake.streaming.job import Job

logger = logging.getLogger(__name__)


def motion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster motion windows with k-means, initializing centroids from the labelled activities."""
    return signals.cluster_windows(Dataset(spark, data_dir).history())


def similar_motion_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest historical windows for each window in the live feed."""
    dataset = Dataset(spark, data_dir)
    return signals.find_nearest_windows(dataset.live(), dataset.history())


def activity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each device's signal into segments of homogeneous motion without using labels."""
    return segments.segment_signals(Dataset(spark, data_dir).history())


def activity_classifier(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Hold out every fifth user, train a classifier on the rest and return held-out predictions.

    Writes the ``classifier``, ``predictions`` and ``confusion`` tables under ``path``.
    """
    path = path or make_unique_path(spark, "activity_classifier")
    classifier_table, predictions_table, confusion_table = (
        SnapshotTable(spark, f"{path}/{name}")
        for name in ("classifier", "predictions", "confusion")
    )
    windows_df = recognition.hold_out_users(Dataset(spark, data_dir).history())
    classifier_table.replace(
        recognition.compute_training_sums(windows_df.filter("NOT held_out"))
    )
    predictions_df = Classifier.load(classifier_table).predict(
        windows_df.filter("held_out")
    )
    predictions_table.replace(
        predictions_df.select(*signals.WINDOW_KEYS, "user_name", "gt", "predicted_gt")
    )
    confusion_table.replace(recognition.confusion(predictions_table.read()))
    if row := confusion_table.read().first():
        logger.info(
            "Accuracy on held-out users: %.3f; see %s",
            row.accuracy,
            confusion_table.path,
        )
    return predictions_table.read()


def unseen_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier on each device model after training only on the other models."""
    return recognition.evaluate_on_unseen_models(Dataset(spark, data_dir).history())


def live_activity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score windows in the live feed with a classifier trained on historical readings."""
    dataset = Dataset(spark, data_dir)
    job = Job.fresh(spark, "live_activity_scoring")
    classifier_table = SnapshotTable(spark, job.path("classifier"))
    classifier_table.replace(
        recognition.compute_training_sums(signals.build_windows(dataset.history()))
    )
    return feed_jobs.start_scoring(
        dataset.live_stream(), Classifier.load(classifier_table), job
    ).wait()


def suspect_label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments whose motion does not match their label, ranked for manual review."""
    return recognition.find_suspect_labels(Dataset(spark, data_dir).history())
