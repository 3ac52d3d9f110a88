import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from motionlake.llm import queries
from motionlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from motionlake.llm.tokens import ngram_sets, chunk_by_bytes, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    apply_random_edits,
    prose,
    words,
)


def shingles(text, n):
    tokens = words(ascii_lower(text or ""))
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def brute_force_clusters(rows, similarity):
    shingle_sets = [(row[0], shingles(row[1], similarity.words)) for row in rows]
    parents = {doc_id: doc_id for doc_id, _ in shingle_sets}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for (a, left), (b, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap):
            min_root, max_root = sorted([find_root(a), find_root(b)])
            parents[max_root] = min_root
    return Counter(
        (doc_id, len(ngrams), find_root(doc_id)) for doc_id, ngrams in shingle_sets
    )


def generate_near_duplicates(seed):
    """Generate near-duplicates of varying lengths, an edit chain and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for length in [
        1,
        2,
        3,
        4,
        6,
        9,
        12,
        17,
        18,
        33,
        34,
        62,
        66,
        70,
        125,
        131,
        250,
        262,
        520,
    ]:
        base_text = prose(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(2 + length // 25))
            for _ in range(9)
        ]
    texts.append(prose(rng, 150))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    shared_passage = prose(rng, 90)
    large_cluster_text = prose(rng, 140)
    texts += [f"{shared_passage} {prose(rng, rng.randrange(40))}" for _ in range(30)]
    texts += [
        apply_random_edits(rng, large_cluster_text, rng.randrange(6)) for _ in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity, tile_side",
    [
        (SimilarityConfig(3, 90), 512),
        (SimilarityConfig(3, 90), 4),
        (SimilarityConfig(), 7),
    ],
)
def test_clusters_match_brute_force(as_docs, similarity, tile_side):
    rows = generate_near_duplicates(tile_side) + EDGE_CASE_ROWS
    clusters_df = cluster_near_duplicates(as_docs(rows), similarity, tile_side)
    assert Counter(
        map(tuple, clusters_df.select("doc_id", "n_shingles", "component_id").collect())
    ) == (brute_force_clusters(rows, similarity))


@pytest.mark.parametrize(
    "similarity, tile_side", [(SimilarityConfig(3, 90), 512), (SimilarityConfig(), 9)]
)
def test_pairs_and_link_counts_match_brute_force(as_docs, similarity, tile_side):
    rows = generate_near_duplicates(tile_side) + EDGE_CASE_ROWS
    shingle_sets = [
        (row[0], frozenset(shingles(row[1], similarity.words))) for row in rows
    ]
    eligible_docs = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if doc_id is not None and ngrams
    ]
    min_ids = {
        ngrams: doc_id
        for doc_id, ngrams in sorted(eligible_docs, key=lambda row: -row[0])
    }

    def is_similar(left, right):
        return 100 * len(left & right) >= similarity.percent * len(left | right)

    expected_members = Counter(
        (
            (
                doc_id,
                min_ids[ngrams],
                sum(is_similar(ngrams, other) for _, other in eligible_docs) - 1,
            )
            if (doc_id, ngrams) in eligible_docs
            else (doc_id, doc_id, 0)
        )
        for doc_id, ngrams in shingle_sets
    )
    expected_pairs = Counter(
        (*sorted([min_ids[a], min_ids[b]]), len(a & b), len(a & b) / len(a | b))
        for a, b in combinations(min_ids, 2)
        if is_similar(a, b)
    )
    result = find_similar_pairs(as_docs(rows), similarity, tile_side)
    assert Counter(map(tuple, result.pairs.collect())) == expected_pairs
    assert Counter(map(tuple, result.members.collect())) == expected_members


def test_exact_duplicates_are_counted_but_not_paired(as_docs):
    text = prose(random.Random(2), 200)
    result = find_similar_pairs(
        as_docs([*((n, text) for n in range(500)), (500, f"{text} more")])
    )
    assert list(map(tuple, result.pairs.collect())) == [(0, 500, 196, 196 / 197)]
    member_counts = Counter(
        map(tuple, result.members.select("class_id", "n_links").collect())
    )
    assert member_counts == {(0, 500): 500, (500, 500): 1}


def test_recorded_clusters_match_brute_force(spark, recorded_dir, recorded_docs):
    actual = Counter(
        map(tuple, queries.similar_documents(spark, recorded_dir).collect())
    )
    assert actual == brute_force_clusters(recorded_docs, SimilarityConfig(3, 90))


def test_similarity_threshold_is_inclusive(as_docs):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A B C D E F G H I J"),
        (3, "a b c d e f g h z"),
    ]
    clusters_df = cluster_near_duplicates(
        as_docs(rows), SimilarityConfig(1, 90)
    ).select("doc_id", "component_id")
    assert dict(clusters_df.collect()) == {1: 1, 2: 1, 3: 3}


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(as_docs):
    text = prose(random.Random(1), 200)
    docs = as_docs(
        [(7, text), (3, f"{text} more"), (5, text), *EDGE_CASE_ROWS]
    ).withColumns(
        {"component_id": lit("mine"), "key": create_map(lit(1), lit(2)), "a.b": lit(1)}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 900, 901, 902, 903, 904, 905, 906, 906, None]
    )


def test_empty_input_returns_no_clusters_or_pairs(as_docs):
    assert cluster_near_duplicates(as_docs([])).collect() == []
    assert [df.collect() for df in find_similar_pairs(as_docs([]))] == [[], []]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉ \t\n\x0b\x1c\xa0", max_size=14), min_size=1),
    st.integers(1, 4),
)
def test_shingle_counts_match_reference(texts, n):
    array = pa.array(texts, pa.string())
    sizes = [
        np.diff(ngram_sets(split_words(array[chunk]), n)[1])
        for chunk in chunk_by_bytes(array, 20)
    ]
    assert np.concatenate(sizes).tolist() == [len(shingles(text, n)) for text in texts]
