"""Activity recognition from windowed motion features.

The classifier uses regularised Gaussian discriminant analysis (Friedman, 1989). Training needs
only per-class sums (sufficient statistics), which Spark aggregates in one pass. A held-out fold's
sums can be subtracted from the totals, so one pass yields a classifier for every fold.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    pandas_udf,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from motionlake.analyses.signals import (
    WINDOW_KEYS,
    WINDOW_LENGTH,
    build_windows,
    build_windows_with_metadata,
)
from motionlake.functions.signal import squared_length
from motionlake.operators.aggregates import ROW_COUNT, count_by
from motionlake.operators.joins import cogroup_in_shards, lookup_join
from motionlake.operators.ordering import with_rank
from motionlake.operators.selection import drop_nulls
from motionlake.operators.timeline import runs
from motionlake.schema import ACTIVITIES, AXES
from motionlake.storage.scratch import materialize
from motionlake.storage.tables import SnapshotTable

FEATURE_COUNT = 12
# Weight of the per-class covariance when shrinking it towards the pooled covariance.
CLASS_COVARIANCE_WEIGHT = 0.8
RIDGE = 1e-4
# Standard deviations in m/s^2: roughly the sensor noise floor, and a cap above any human motion.
LEAST_DEVIATION, GREATEST_DEVIATION = 0.05, 6.0
SHARD_WINDOWS = 200_000
REVIEW_FOLDS = 5


def features() -> Column:
    """Build a window's bounded feature vector: orientation (gravity direction) and intensity."""
    means = [col(f"avg_{axis}") for axis in AXES]
    norm = sqrt(squared_length(means)) + RIDGE
    stddevs = [
        least(f"sd_{name}", lit(GREATEST_DEVIATION)) for name in (*AXES, "magnitude")
    ]
    return array(
        *[nanvl(mean / norm, lit(0.0)) for mean in means],
        *stddevs,
        *[log(stddev + LEAST_DEVIATION) for stddev in stddevs],
        least(greatest("avg_magnitude", lit(5.0)), lit(15.0)),
    )


def compute_class_sums(labelled: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the sufficient statistics per key and activity.

    ``sums`` is the upper triangle of the sum of (1, f)(1, f)^T over the windows' ``features`` f.
    It holds the window count, the feature sums and the sums of pairwise feature products.
    """
    terms = ["1D", *(f"features[{i}]" for i in range(FEATURE_COUNT))]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    return labelled.groupBy(*keys, "gt").agg(expr(f"array({sums})").alias("sums"))


@dataclass(frozen=True)
class Classifier:
    """Activity classifier. ``sums`` has one ``compute_class_sums`` row per ``ACTIVITIES`` entry."""

    sums: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[tuple[str, Sequence[float]]]) -> "Classifier":
        sums = np.zeros(
            (len(ACTIVITIES), (FEATURE_COUNT + 1) * (FEATURE_COUNT + 2) // 2)
        )
        for activity, values in rows:
            sums[ACTIVITIES.index(activity)] += values
        return cls(sums)

    @classmethod
    def load(cls, table: SnapshotTable) -> "Classifier":
        return cls.of(table.read().select("gt", "sums").collect())

    @property
    def window_count(self) -> int:
        return round(self.sums[:, 0].sum())

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return class probabilities, one column per activity; uniform without training data."""
        seen_classes = np.flatnonzero(self.sums[:, 0] > 0.5)
        scores = np.full(
            (len(feature_matrix), len(ACTIVITIES)),
            -np.inf if len(seen_classes) else 0.0,
        )
        upper = np.triu_indices(FEATURE_COUNT + 1)
        moments = np.zeros((len(seen_classes), FEATURE_COUNT + 1, FEATURE_COUNT + 1))
        moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = self.sums[
            seen_classes
        ]
        counts = moments[:, :1, :1]
        means = moments[:, :1, 1:] / counts
        class_covs = moments[:, 1:, 1:] / counts - means.transpose(0, 2, 1) * means
        pooled_cov = (class_covs * counts).sum(axis=0) / max(counts.sum(), 1)
        for class_index, count, mean, class_cov in zip(
            seen_classes, counts.ravel(), means, class_covs
        ):
            cov = (
                CLASS_COVARIANCE_WEIGHT * class_cov
                + (1 - CLASS_COVARIANCE_WEIGHT) * pooled_cov
                + RIDGE * np.eye(FEATURE_COUNT)
            )
            mahalanobis_sq = (
                (feature_matrix - mean) @ np.linalg.inv(cov) * (feature_matrix - mean)
            ).sum(axis=1)
            scores[:, class_index] = (
                np.log(count) - (mahalanobis_sq + np.linalg.slogdet(cov)[1]) / 2
            )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def predict(self, summaries: DataFrame) -> DataFrame:
        """Add ``predicted_gt`` and its probability, ``confidence``, to window summaries."""

        @pandas_udf("predicted_gt string, confidence double")
        def predict_udf(feature_vectors: pd.Series) -> pd.DataFrame:
            return _to_predictions(
                self.probabilities(_to_feature_matrix(feature_vectors))
            )

        predictions = summaries.withColumn("_verdict", predict_udf(features()))
        return predictions.select(*summaries.columns, "_verdict.*")


def _to_feature_matrix(feature_vectors: pd.Series) -> np.ndarray:
    return np.array(feature_vectors.tolist()).reshape(-1, FEATURE_COUNT)


def _to_predictions(probabilities: np.ndarray) -> pd.DataFrame:
    predicted_labels = np.array(ACTIVITIES, dtype=object)[probabilities.argmax(axis=1)]
    return pd.DataFrame(
        {"predicted_gt": predicted_labels, "confidence": probabilities.max(axis=1)}
    )


def compute_training_sums(summaries: DataFrame) -> DataFrame:
    """Aggregate labelled windows into the rows (six at most) to store for ``Classifier.load``."""
    return compute_class_sums(
        drop_nulls(summaries, "gt").withColumn("features", features())
    )


def hold_out_users(readings: DataFrame, every_nth: int = 5) -> DataFrame:
    """Return labelled windows that have a user, flagging every n-th user by name ``held_out``."""
    labelled = drop_nulls(
        build_windows_with_metadata(readings), "gt", "user_name"
    ).drop("model")
    labelled = materialize(labelled, "windows")
    users = with_rank(labelled.select("user_name").distinct(), ["user_name"], "rank")
    user_splits = users.select(
        "user_name", (col("rank") % every_nth == 0).alias("held_out")
    )
    return lookup_join(labelled, materialize(user_splits, "users"), ["user_name"])


def confusion(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix of window counts, with per-class recall and overall accuracy."""
    cells = count_by(predictions, ["gt", "predicted_gt"], "window_count")
    correct_count = when(
        col("gt") == col("predicted_gt"), col("window_count")
    ).otherwise(0)

    def compute_accuracy_by(*keys: str) -> Column:
        window_spec = Window.partitionBy(*keys)
        return F.sum(correct_count).over(window_spec) / F.sum("window_count").over(
            window_spec
        )

    return cells.withColumns(
        {"recall": compute_accuracy_by("gt"), "accuracy": compute_accuracy_by()}
    )


def cross_predict(labelled: DataFrame, fold: Column) -> DataFrame:
    """Predict each labelled window with a classifier trained on all other folds.

    Returns the window keys, ``fold``, ``gt``, ``train_count``, ``predicted_gt``, ``confidence``
    and ``support``, the predicted probability of the window's ground-truth label.
    """
    columns = [*WINDOW_KEYS, "gt", ROW_COUNT]
    feature_rows = labelled.select(
        *columns, fold.cast("string").alias("fold"), features().alias("features")
    )
    feature_rows = materialize(feature_rows, "windows")
    full_classifier = Classifier.of(compute_class_sums(feature_rows).collect())

    def predict_out_of_fold(
        test_pdf: pd.DataFrame, sums_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        classifier = Classifier(
            full_classifier.sums
            - Classifier.of(zip(sums_pdf["gt"], sums_pdf["sums"])).sums
        )
        probabilities = classifier.probabilities(
            _to_feature_matrix(test_pdf["features"])
        )
        label_indices = pd.Index(ACTIVITIES).get_indexer(test_pdf["gt"])
        return pd.concat(
            [test_pdf[[*columns, "fold"]], _to_predictions(probabilities)], axis=1
        ).assign(
            support=probabilities[np.arange(len(test_pdf)), label_indices],
            train_count=classifier.window_count,
        )

    schema = (
        f"device string, window_start long, gt string, {ROW_COUNT} long, fold string,"
        " predicted_gt string, confidence double, support double, train_count long"
    )
    fold_sums = compute_class_sums(feature_rows, "fold")
    return cogroup_in_shards(
        feature_rows,
        fold_sums,
        "fold",
        WINDOW_KEYS,
        SHARD_WINDOWS,
        predict_out_of_fold,
        schema,
    )


def evaluate_on_unseen_models(readings: DataFrame) -> DataFrame:
    """Count correct predictions per device model using leave-one-model-out cross-validation."""
    predictions = cross_predict(
        drop_nulls(build_windows_with_metadata(readings), "gt", "model"), col("model")
    )
    is_correct = (col("predicted_gt") == col("gt")) & (col("train_count") > 0)
    return predictions.groupBy(col("fold").alias("model")).agg(
        F.count("*").alias("test_count"),
        F.max("train_count").alias("train_count"),
        count_if(is_correct).alias("correct_count"),
    )


def find_suspect_labels(readings: DataFrame) -> DataFrame:
    """Find likely mislabelled segments, ranked by descending ``evidence``.

    Folds are grouped by device, so no window is scored by a classifier trained on its device.
    ``evidence`` sums the probability margin of the prediction over the label across a segment's
    windows, so long, high-confidence segments rank first. Windows from a stuck sensor are excluded
    as uninformative, and those with mixed or unknown labels because there is no label to check.
    """
    valid_windows = drop_nulls(build_windows(readings), "gt").where(
        col("sd_magnitude") > 1e-9
    )
    predictions = cross_predict(
        valid_windows, pmod(xxhash64("device"), lit(REVIEW_FOLDS))
    )
    mismatches = predictions.where(col("confidence") > col("support")).withColumn(
        "evidence", col("confidence") - col("support")
    )
    segments = runs(
        mismatches,
        ["device"],
        "window_start",
        2 * WINDOW_LENGTH,
        ["gt", "predicted_gt"],
        sums=[ROW_COUNT, "confidence", "evidence"],
    )
    report = segments.select(
        "device",
        "start_time",
        (col("end_time") + WINDOW_LENGTH).alias("end_time"),
        "gt",
        col("predicted_gt").alias("suggested_gt"),
        col("sample_count").alias("window_count"),
        ROW_COUNT,
        (col("confidence") / col("sample_count")).alias("confidence"),
        "evidence",
    )
    sort_order = [desc("evidence"), asc("device"), asc("start_time")]
    return with_rank(report, sort_order, "position").select("position", *report.columns)
