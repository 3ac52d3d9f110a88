import math
import random
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import col, lit, pmod, xxhash64

from motionlake.llm import quality, queries
from motionlake.llm.decision_list import first_match, learn_rules, quantize_feature
from motionlake.llm.text import in_fold
from motionlake.llm.text_statistics import with_statistics
from tests.llm.corpora import EDGE_CASE_ROWS, prose, words

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_features(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_statistics_match_brute_force(as_docs):
    rng = random.Random(2)
    texts = [
        prose(rng, rng.randrange(60), rng.choice([1, 2, 3, 50])) for _ in range(150)
    ]
    texts += ["a " * 8, "a " * 9, "x\n\n \nx\nx \nx\n<b> & 100%\r\n\r\n"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = with_statistics(as_docs(rows).withColumn("n_words", lit("x"))).select(
        *BASE_COLUMNS
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        brute_force_features(*row) for row in rows
    )


def test_rules_recover_a_noisy_concept_with_a_conjunction(as_docs):
    rng = random.Random(4)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(3000)]
    true_labels = [a > 0.8 or (b <= 0.3 and c > 0.6) for a, b, c in points]
    rows = [
        (*point, is_bad, is_bad ^ (rng.random() < 0.03))
        for point, is_bad in zip(points, true_labels)
    ]
    examples = as_docs(rows, "a double, b double, c double, bad boolean, label boolean")
    examples = examples.withColumns(
        {name: quantize_feature(col(name)) for name in "abc"}
    )
    rules = learn_rules(examples, ["a", "b", "c"], col("label"))
    assert sorted(sorted({c.feature for c in rule}) for rule in rules[:2]) == [
        ["a"],
        ["b", "c"],
    ]
    assert examples.filter(first_match(rules).isNotNull() != col("bad")).count() < 90


def test_rules_predict_held_out_labels(spark, recorded_dir):
    statistics = with_statistics(
        spark.read.parquet(f"{recorded_dir}/documents.parquet")
    )
    labels = spark.read.parquet(f"{recorded_dir}/labels.parquet")
    rules = quality.learn_quality_rules(
        statistics, labels.filter(~in_fold("doc_id", 3, 0))
    )
    predictions = quality.with_quality_flags(statistics, rules).join(labels, "doc_id")
    predictions = predictions.filter(
        in_fold("doc_id", 3, 0) & ~col("base_failed")
    ).collect()
    assert rules and sum(
        row.kept == (row.quality == 1) for row in predictions
    ) >= 0.95 * len(predictions)


def test_base_features_match_brute_force_on_recorded_data(
    spark, recorded_dir, recorded_docs
):
    actual = queries.quality_verdicts(spark, recorded_dir).collect()
    assert sorted(row[:6] for row in actual) == sorted(
        brute_force_features(*row) for row in recorded_docs
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_falls_back_to_base_rules_without_usable_labels(as_docs):
    labels = as_docs(
        [(None, 0), (904, None), (901, 0), (901, 1)], "doc_id long, quality int"
    )
    for rows, expected_ids in [(EDGE_CASE_ROWS, [904]), ([], [])]:
        statistics = with_statistics(as_docs(rows))
        assert quality.learn_quality_rules(statistics, labels) == []
        accepted_df = quality.with_quality_flags(statistics, []).filter("kept")
        assert [
            row.doc_id for row in accepted_df.select("doc_id").collect()
        ] == expected_ids


def filter_by_rule(rows, rule):
    return [
        row
        for row in rows
        if all(
            (row[feature] > threshold) == above for feature, above, threshold in rule
        )
    ]


def brute_force_rule(rows):
    """Greedily grow a rule of up to four conditions, trying every threshold of every feature."""
    rule = []
    while len(rule) < 4 and not all(row.junk for row in rows):
        candidates = []
        for feature in "abc":
            for low, high in pairwise(sorted({row[feature] for row in rows})):
                for above in (False, True):
                    condition = feature, above, (low + high) / 2
                    matched_labels = [
                        row.junk for row in filter_by_rule(rows, [condition])
                    ]
                    lift = (
                        sum(matched_labels)
                        / len(matched_labels)
                        * len(rows)
                        / max(sum(r.junk for r in rows), 1)
                    )
                    gain = sum(matched_labels) * math.log2(lift or 1)
                    candidates.append(
                        (
                            gain,
                            (high - low) / (high + low),
                            len(matched_labels),
                            condition,
                        )
                    )
        if not candidates or max(candidates)[0] <= 0:
            break
        rule.append(max(candidates)[-1])
        rows = filter_by_rule(rows, rule)
    return rule


def test_learned_rules_match_reference_sequential_covering(as_docs):
    rng = random.Random(8)
    points = [[float(rng.randint(1, 20)) for _ in "abc"] for _ in range(900)]
    rows = [
        (a, b, c, (a > 15 and b <= 8 or c > 17) ^ (rng.random() < 0.02))
        for a, b, c in points
    ]
    df = as_docs(rows, "a double, b double, c double, junk boolean")
    uncovered = df.withColumn("pruning", pmod(xxhash64(*"abc"), lit(3)) == 0).collect()
    expected = []
    while unpruned_rule := brute_force_rule(
        [row for row in uncovered if not row.pruning]
    ):
        prefixes = [
            tuple(unpruned_rule[:length]) for length in range(1, len(unpruned_rule) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda p: sum(
                2 * r.junk - 1 for r in filter_by_rule(uncovered, p) if r.pruning
            ),
        )
        matched_labels = [row.junk for row in filter_by_rule(uncovered, rule)]
        if sum(matched_labels) < max(3, 0.8 * len(matched_labels)):
            break
        expected.append(rule)
        uncovered = [row for row in uncovered if not filter_by_rule([row], rule)]
    assert len(expected) >= 2 and learn_rules(df, [*"abc"], col("junk")) == expected


def test_gain_ties_prefer_wider_margin_and_flags_overwrite_existing_columns(as_docs):
    rows = [
        (1.0 + 9 * is_junk, 5.0 + is_junk, n / 1, is_junk)
        for n in range(20)
        for is_junk in (False, True)
    ]
    df = as_docs(rows, "a double, b double, c double, junk boolean")
    assert learn_rules(df, [*"abc"], col("junk")) == [(("a", True, 5.5),)]
    docs = as_docs(EDGE_CASE_ROWS[:2]).withColumns(
        {"kept": lit("mine"), "base_failed": lit(0)}
    )
    flags_df = quality.with_quality_flags(with_statistics(docs), []).select(
        "kept", "base_failed"
    )
    assert flags_df.collect() == [(False, True)] * 2
