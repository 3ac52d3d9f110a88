import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from motionlake.llm import queries
from motionlake.llm.language_id import (
    viterbi_decode,
    fit_languages,
    filter_by_language_score,
    with_languages,
)
from motionlake.llm.tokens import lengths_to_bounds
from tests.llm.corpora import EDGE_CASE_ROWS

# Syllables for three synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ka lo mi ku na",
    "bb": "sch ber ung eit orf",
    "cc": "да не ро ви жу",
}


def generate_text(rng, lang, n_words):
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def trained(as_docs, **fit_kwargs):
    rng = random.Random(1)
    rows = [
        (0, generate_text(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(40)
    ]
    return fit_languages(
        as_docs([*rows, (1, None, "zz"), (2, "words", None)]), **fit_kwargs
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = lengths_to_bounds(np.array([3, 0, 6, 1, 6, 5, 0, 4]))
    priors = rng.normal(size=3)
    scores = 2 * rng.normal(size=(bounds[-1], 3))
    labels = viterbi_decode(scores, bounds, priors, 1.5)
    for start, end in zip(bounds, bounds[1:]):

        def score_path(path):
            switches = np.count_nonzero(np.diff(path))
            return (
                priors[path[0]]
                + scores[np.arange(start, end), path].sum()
                - 1.5 * switches
            )

        if end > start:
            best_score = max(map(score_path, product(range(3), repeat=end - start)))
            assert score_path(labels[start:end]) == pytest.approx(best_score)


def test_spans_split_on_sustained_switches_and_script_changes_but_not_isolated_words(
    as_docs,
):
    rng = random.Random(2)
    segments = [("aa", 10), ("bb", 1), ("aa", 29), ("bb", 12)]
    text = " ".join(generate_text(rng, *segment) for segment in segments) + " щёщ 123"
    row = with_languages(
        as_docs([(1, text)]), trained(as_docs, docs_per_language=20)
    ).first()
    assert list(map(tuple, row.spans)) == [
        ("aa", 0, 40),
        ("bb", 40, 52),
        ("cc", 52, 54),
    ]
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.8


def test_texts_without_letters_are_undetermined_and_filtered_out(as_docs):
    docs = as_docs([*EDGE_CASE_ROWS, (1, "123 !? 😀"), (2, "kalo 漢字")]).withColumn(
        "score", lit("mine")
    )
    model = trained(as_docs)
    actual = with_languages(docs, model).collect()
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        1,
        900,
        901,
        902,
    }
    assert all(
        0 <= row.score <= 1 and bool(row.spans) == (row.lang_pred != "und")
        for row in actual
    )
    filtered_rows = filter_by_language_score(docs, model, min_score=0.01).collect()
    assert len(filtered_rows) == len(actual) - 4 and {
        row.score for row in filtered_rows
    } == {"mine"}


def test_duplicate_training_documents_are_counted_once(as_docs):
    rng = random.Random(3)
    rows = [
        (0, generate_text(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(20)
    ]
    # Without deduplication, these would push Latin script below 1% of their language's words.
    duplicates = [(1, generate_text(rng, "cc", 100), "aa")] * 1000
    base_model, duplicates_model = (
        fit_languages(as_docs(rows + extra)) for extra in (duplicates[:1], duplicates)
    )
    assert np.array_equal(base_model.tables.value[0], duplicates_model.tables.value[0])
    assert (
        with_languages(as_docs([(1, generate_text(rng, "aa", 30))]), duplicates_model)
        .first()
        .lang_pred
        == "aa"
    )


def test_empty_model_predicts_undetermined(as_docs):
    model = fit_languages(as_docs([]))
    assert {
        row.lang_pred
        for row in with_languages(as_docs(EDGE_CASE_ROWS), model).collect()
    } == {"und"}
    assert (
        filter_by_language_score(as_docs(EDGE_CASE_ROWS), model).count()
        == len(EDGE_CASE_ROWS) - 3
    )
    assert with_languages(as_docs([]), model).collect() == []


def test_accuracy_on_held_out_documents(spark, recorded_dir, recorded_docs):
    expected = {doc.doc_id: doc.lang for doc in recorded_docs}
    rows = queries.document_languages(spark, recorded_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == expected[row.doc_id] for row in rows)
        >= 0.97 * len(rows)
        > 0
    )


def test_labels_match_brute_force_with_exact_ngram_counts(as_docs):
    rng, langs = random.Random(7), ["aa", "bb"]
    train_rows = [
        (doc_id, generate_text(rng, lang, 40), lang)
        for doc_id, lang in enumerate(langs * 9)
    ]

    def extract_ngrams(word):
        padded = f" {word} "
        return [
            padded[i : i + n] for n in range(1, 6) for i in range(len(padded) - n + 1)
        ]

    counts = {lang: Counter() for lang in langs}
    for _, text, lang in train_rows:
        counts[lang].update(
            ngram for word in text.split() for ngram in extract_ngrams(word)
        )

    def score_word(word):
        known_ngrams = [
            ngram
            for ngram in extract_ngrams(word)
            if any(ngram in freqs for freqs in counts.values())
        ]
        log_probs = {
            lang: sum(
                math.log((freqs[g] + 0.1) / (freqs.total() + 0.1 * 2**18))
                for g in known_ngrams
            )
            / 5
            for lang, freqs in counts.items()
        }
        return {
            lang: max(log_prob - max(log_probs.values()), -6)
            for lang, log_prob in log_probs.items()
        }

    def score_path(scores, labels):
        switches = sum(prev != curr for prev, curr in zip(labels, labels[1:]))
        return sum(score[label] for score, label in zip(scores, labels)) - 10 * switches

    lang_mixes = [
        [rng.choice(langs) for _ in range(rng.randint(1, 4))] for _ in range(30)
    ]
    texts = [
        " ".join(generate_text(rng, lang, rng.randint(1, 3)) for lang in mix)
        for mix in lang_mixes
    ]
    model = fit_languages(as_docs(train_rows))
    for row in with_languages(as_docs([*enumerate(texts)]), model).collect():
        labels = [
            span.lang
            for span in row.spans
            for _ in range(span.first_word, span.end_word)
        ]
        scores = list(map(score_word, row.text.split()))
        best_score = max(
            score_path(scores, path) for path in product(langs, repeat=len(labels))
        )
        assert score_path(scores, labels) == pytest.approx(best_score, abs=0.01)
        letter_counts = Counter(
            label for label, word in zip(labels, row.text.split()) for _ in word
        )
        assert row.lang_pred == max(langs, key=letter_counts.__getitem__)


def test_letter_count_ties_are_broken_by_language_name(as_docs):
    halves = ["kalomi " * 4, "berung " * 4]
    docs = as_docs([(1, "".join(halves)), (2, "".join(reversed(halves)))])
    actual = with_languages(docs, trained(as_docs, buckets=2**12)).collect()
    assert [(row.lang_pred, len(row.spans)) for row in actual] == [("aa", 2)] * 2
