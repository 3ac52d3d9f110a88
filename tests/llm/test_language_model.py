import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from motionlake.llm import queries
from motionlake.llm.bloom import build_filter, build_sharded_filter
from motionlake.llm.language_model import (
    count_ngrams,
    with_model_scores,
    with_unigram_scores,
)
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, prose, words

END_TOKEN = " "


def tokens(text):
    return [*words(ascii_lower(text or "")), END_TOKEN]


def generate_markov_text(rng, n_words):
    """Generate text where each word has only three successors, so a bigram model can learn it."""
    state, result = rng.randrange(60), []
    for _ in range(n_words):
        state = (7 * state + rng.randrange(3)) % 60
        result.append(f"s{state}")
    return " ".join(result)


def test_bloom_filter_never_underestimates_and_rarely_overestimates(as_docs):
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63, 60_000)
    levels = rng.integers(1, 6, 60_000)
    levels[30_000:] = 0
    entries_df = as_docs(
        list(zip(keys.tolist(), levels.tolist()))[:30_000], "key long, level int"
    )
    estimates = build_filter(entries_df, int(levels.sum()), 5, 2**20).levels(
        keys.view(np.uint64)
    )
    assert (estimates >= levels).all() and (estimates > levels).mean() < 0.003


@pytest.mark.parametrize("max_broadcast_words", [1, 300, 10**6])
def test_unigram_scores_match_brute_force_for_any_broadcast_limit(
    as_docs, max_broadcast_words
):
    rng = random.Random(1)
    train_rows = [(i, prose(rng, 30, 400)) for i in range(60)] + EDGE_CASE_ROWS[:4]
    rows = (
        train_rows
        + [(100 + i, prose(rng, 30, 900)) for i in range(9)]
        + EDGE_CASE_ROWS[4:]
    )
    unigram_counts = Counter(token for row in train_rows for token in tokens(row[1]))
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    docs = as_docs(rows).selectExpr("*", "text AS original", "1 AS word", "1 AS count")
    ngrams = count_ngrams(as_docs(train_rows), bucket_bytes=1000)
    actual = with_unigram_scores(docs, ngrams, max_broadcast_words).collect()
    assert len(actual) == len(rows)
    for row in actual:
        counts = [unigram_counts[token] for token in tokens(row.original)]
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in counts)
        )


def test_scores_approximate_exact_reference_for_any_filter_size_limit(as_docs):
    rng = random.Random(2)
    train_rows = [(doc_id, generate_markov_text(rng, 80)) for doc_id in range(100)]
    test_rows = [
        (0, generate_markov_text(rng, 300)),
        (1, " ".join(sorted(generate_markov_text(rng, 300).split()))),
    ]
    bigram_counts = Counter(
        p
        for _, text in train_rows
        for p in zip([END_TOKEN, *tokens(text)], tokens(text))
    )
    unigram_counts = Counter(token for _, text in train_rows for token in tokens(text))
    discounted_totals = Counter()
    for (context, _), count in bigram_counts.items():
        discounted_totals[context] += count - 1

    def compute_exact_score(text):
        return sum(
            math.log10(
                0.5
                * max(bigram_counts[prev_word, word] - 1, 0)
                / unigram_counts[prev_word]
                + (1 - 0.5 * discounted_totals[prev_word] / unigram_counts[prev_word])
                * (unigram_counts[word] + 0.5)
                / (unigram_counts.total() + 0.5 * (len(unigram_counts) + 1))
            )
            for prev_word, word in zip([END_TOKEN, *tokens(text)], tokens(text))
        )

    counts = count_ngrams(as_docs(train_rows))
    for max_filter_bytes in [2**20, 2000, 0]:
        actual = with_model_scores(
            as_docs(test_rows), counts, 0.5, max_filter_bytes
        ).collect()
        for row in actual:
            assert row.score == pytest.approx(compute_exact_score(row.text), rel=0.06)


def test_sharded_and_broadcast_filters_give_similar_scores_for_large_vocabulary(
    as_docs,
):
    rng = random.Random(3)
    # Repeat each text three times so that all of its bigrams get a filter entry.
    texts = [f"{prose(rng, 2, 10**6)} {prose(rng, 4, 1500)}" for _ in range(8000)]
    counts = count_ngrams(as_docs([*enumerate(texts * 3)]))
    docs = as_docs([*enumerate(texts)])

    def compute_scores(**size_kwargs):
        scored_rows = (
            with_model_scores(docs, counts, **size_kwargs).orderBy("doc_id").collect()
        )
        return np.array([row.score for row in scored_rows])

    unsharded = compute_scores()
    for max_filter_bytes in (64_000, 0):
        sharded = compute_scores(max_filter_bytes=max_filter_bytes, shard_bytes=2**16)
        # An underestimated count would cost at least a factor of ten; a false positive, far less.
        assert (sharded == unsharded).mean() > 0.9 and abs(
            sharded - unsharded
        ).max() < 0.7


def test_sharded_filter_lookups_match_unsharded_filter(as_docs):
    rng = np.random.default_rng(2)
    keys = rng.integers(-(2**63), 2**63, 60_000)
    levels = rng.integers(1, 6, 30_000)
    entries_df = as_docs(
        list(zip(keys.tolist(), levels.tolist())), "key long, level int"
    )
    expected = build_filter(entries_df, int(levels.sum()), 5, 2**20).levels(
        keys.view(np.uint64)
    )
    sharded_filter = build_sharded_filter(
        entries_df, int(levels.sum()), 5, shard_bytes=2**16
    )
    shard_ids = sharded_filter.sharding.shard_of(keys.view(np.uint64))
    lookup_batches = [
        (n, np.flatnonzero(shard_ids == n).tolist(), keys[shard_ids == n].tolist())
        for n in range(4)
    ]
    levels_df = sharded_filter.levels(
        as_docs(lookup_batches, "shard long, askers array<long>, keys array<long>")
    )
    actual = {row.asker: row.level for row in levels_df.collect()}
    assert [
        actual.get(lookup_id, 0) for lookup_id in range(len(keys))
    ] == expected.tolist()


def test_higher_ngram_order_improves_scores_on_context_dependent_text(as_docs):
    docs = as_docs([(doc_id, "a x b c x d " * 5) for doc_id in range(20)])
    scores = [
        with_model_scores(docs, count_ngrams(docs, n)).first().score for n in (1, 2, 3)
    ]
    assert scores == sorted(scores) and scores[-1] < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, recorded_dir):
    rows = queries.text_probabilities(spark, recorded_dir).filter("held_out").collect()
    assert sum(row.base_score for row in rows) < sum(row.score for row in rows) < 0


def test_scores_are_finite_for_edge_cases_and_empty_input(as_docs):
    edge_case_df = as_docs(EDGE_CASE_ROWS).withColumn("score", lit("x"))
    empty_df = as_docs([])
    scores = [
        row.score
        for row in with_model_scores(edge_case_df, count_ngrams(edge_case_df)).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        -math.inf < score < 0 for score in scores
    )
    empty_counts = count_ngrams(empty_df)
    assert {
        row.score for row in with_model_scores(edge_case_df, empty_counts).collect()
    } == {0}
    assert (
        with_unigram_scores(
            with_model_scores(empty_df, empty_counts), empty_counts
        ).collect()
        == []
    )
