"""Quality filtering by two fixed rules, followed by a decision list learned from labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from motionlake.llm.decision_list import (
    Rule,
    first_match,
    learn_rules,
    quantize_feature,
)
from motionlake.llm.text_statistics import ratio_features

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but have ``quality`` 0.

    ``statistics`` comes from ``with_statistics``. A document with several labels uses the highest.
    Null labels are ignored, as are labels and documents with a null id.

    All labelled rows are used. To keep the list interpretable, it has at most ``max_rules`` rules of
    up to ``max_conditions`` conditions. Each added condition costs one pass over the labelled rows.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    features = _feature_columns()
    passed = statistics.filter(~_fails_base_rules()).select(
        "doc_id", *[value.alias(name) for name, value in features.items()]
    )
    examples = passed.join(doc_labels, "doc_id")
    is_low_quality = col("quality") == 0
    limits = {"max_rules": max_rules, "max_conditions": max_conditions}
    return learn_rules(examples, list(features), is_low_quality, **limits)


def with_quality_flags(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace the feature columns, ``base_failed``, ``rejected_by`` and ``kept``.

    ``rejected_by`` is the text of the first matching learned rule, or null. Rows are evaluated
    independently; null or empty text fails the fixed rules. If ``rules`` is empty, only the fixed
    rules apply.
    """
    return (
        statistics.withColumns(
            {**_feature_columns(), "base_failed": _fails_base_rules()}
        )
        .withColumn("rejected_by", when(~col("base_failed"), first_match(rules)))
        .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
    )


def _feature_columns() -> dict[str, Column]:
    return {name: quantize_feature(value) for name, value in ratio_features().items()}


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
