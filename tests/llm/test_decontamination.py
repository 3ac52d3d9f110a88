import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from motionlake.llm import queries
from motionlake.llm.decontamination import (
    MATCH,
    LeakRule,
    find_candidate_passages,
    drop_leaks,
    compute_local_alignment,
    with_leaks,
)
from tests.llm.corpora import EDGE_CASE_ROWS, apply_random_edits, prose

ITEM_SCHEMA = "item_id long, text string"


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_alignment_score_matches_smith_waterman_reference(item, text):
    scores = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(text):
            diagonal = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    assert compute_local_alignment(np.array(item), np.array(text))[0] == scores.max()


def test_flags_edited_copies_but_not_coincidental_overlaps(as_docs):
    rng = random.Random(6)
    items = [prose(rng, 40) for _ in range(6)] + [prose(rng, 400)]
    edited_words = [
        word if i % 4 else "other" for i, word in enumerate(items[2].split())
    ]
    leaks = {
        0: items[0],
        1: items[1].upper().replace(" ", ",\n"),
        2: " ".join(edited_words),
        3: apply_random_edits(rng, items[3], 7),
        6: " ".join(items[6].split()[100:130]),
    }
    clean_texts = [
        " ".join(items[4].split()[:9]),
        " ".join(rng.sample(items[5].split(), 40)),
        "yes",
    ]
    texts = {**leaks, **dict(enumerate(clean_texts, start=10))}
    rows = [
        (key, f"{prose(rng, 50)} {text} {prose(rng, 50)}")
        for key, text in texts.items()
    ]
    benchmark = as_docs(
        [*enumerate(items), (7, items[0]), (8, None), (9, ""), (10, "Yes.")],
        ITEM_SCHEMA,
    )
    docs = as_docs(rows + EDGE_CASE_ROWS).withColumn("item_id", lit("mine"))

    actual = with_leaks(docs, benchmark).collect()
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    flagged = {row.doc_id: row for row in actual if row.contaminated}
    assert {key: row.item_id for key, row in flagged.items()} == {
        key: key for key in leaks
    }
    assert (flagged[1].similarity, flagged[1].first_word, flagged[1].end_word) == (
        1,
        50,
        90,
    )
    clean_df = drop_leaks(docs, benchmark)
    assert clean_df.columns == docs.columns and clean_df.count() == len(actual) - len(
        leaks
    )


def test_detects_item_leaked_into_every_document(as_docs):
    rng = random.Random(7)
    item = prose(rng, 30)
    rows = [(doc_id, f"{prose(rng, 20)} {item}") for doc_id in range(300)]
    assert drop_leaks(as_docs(rows), as_docs([(None, item)], ITEM_SCHEMA)).isEmpty()


def test_detects_partial_leaks_regardless_of_document_frequency(as_docs):
    # Synthetic data: an excerpt, an edited copy and a benign phrase, each in 300 documents.
    rng = random.Random(8)
    items = [prose(rng, 400).split(), prose(rng, 60).split()]
    edited_words = [
        "other" if i % 4 == 3 else word for i, word in enumerate(items[1][:48])
    ]
    passages = [items[0][100:130], edited_words, items[0][200:212]]
    rows = [
        (doc_id, " ".join([prose(rng, 20), *passages[doc_id % 3], prose(rng, 20)]))
        for doc_id in range(900)
    ]
    docs = as_docs(rows)
    benchmark = as_docs(list(enumerate(map(" ".join, items))), ITEM_SCHEMA)

    actual = with_leaks(docs, benchmark).filter("contaminated").collect()
    expected = {doc_id: doc_id % 3 for doc_id in range(900) if doc_id % 3 < 2}
    assert {row.doc_id: row.item_id for row in actual} == expected
    assert {row.doc_id for row in drop_leaks(docs, benchmark).collect()} == set(
        range(2, 900, 3)
    )


def test_shared_boilerplate_does_not_cause_candidate_explosion(as_docs):
    # Synthetic data: a boilerplate question and a 20-word boilerplate instruction.
    rng = random.Random(9)
    question = "which of the following is the best answer"
    instruction = " ".join(f"rule{i}" for i in range(20))
    items = [
        (n, f"{instruction} {question} {prose(rng, 30 + (n != 7))}") for n in range(300)
    ]
    rows = [(n, f"{prose(rng, 40)} {question} {prose(rng, 40)}") for n in range(300)]
    benchmark = as_docs(items, ITEM_SCHEMA)
    assert find_candidate_passages(as_docs(rows), benchmark).count() < len(rows) / 2

    rows += [(n, f"{prose(rng, 40)} {instruction}") for n in range(300, 400)] + [
        (400, items[5][1])
    ]
    assert find_candidate_passages(as_docs(rows), benchmark).count() < len(rows)
    actual = with_leaks(as_docs(rows), benchmark).filter("contaminated").collect()
    expected = dict.fromkeys(range(300, 400), 7) | {400: 5}
    assert {row.doc_id: row.item_id for row in actual} == expected


def test_short_items_require_full_match(as_docs):
    # Synthetic data.
    items = ["Who painted the Blue Kettle?", "Name the river.", "Yes, twice."]
    texts = [
        "And who painted the blue kettle, then?",
        "Please name the river",
        "YES twice",
        "Who painted the red Kettle?",
        "She said yes twice.",
        "Name the",
    ]
    actual = with_leaks(
        as_docs([*enumerate(texts)]), as_docs([*enumerate(items)], ITEM_SCHEMA)
    ).collect()
    assert {row.doc_id: row.item_id for row in actual if row.contaminated} == {
        0: 0,
        1: 1,
        2: 2,
    }


def test_recall_against_all_pairs_alignment_for_random_and_periodic_edits(as_docs):
    rng = random.Random(10)
    vocabulary = [f"w{rank}" for rank in range(1, 20_000)]
    weights = np.cumsum(1 / np.arange(1, 20_000)).tolist()

    def sample_zipf_words(count: int) -> list[str]:
        return rng.choices(vocabulary, cum_weights=weights, k=count)

    def make_periodic_edit(period: int, edit_word):
        return lambda item: [
            new
            for i, old in enumerate(item, 1)
            for new in ([old] if i % period else edit_word(old))
        ]

    def edit_randomly(item: list[str]) -> list[str]:
        return apply_random_edits(
            rng, " ".join(item), rng.randint(1, len(item) * 2 // 5)
        ).split()

    edits = {
        "random": edit_randomly,
        "second changed": make_periodic_edit(2, lambda word: ["other"]),
        "third changed": make_periodic_edit(3, lambda word: ["other"]),
        "third dropped": make_periodic_edit(3, lambda word: []),
        "padded": make_periodic_edit(2, lambda word: [word, "other"]),
    }
    items = [sample_zipf_words(length) for length in (8, 12, 12, 30, 60, 100) * 5]
    copies = [(name, edit(item)) for name, edit in edits.items() for item in items]
    copies += [("random", edits["random"](item)) for item in items * 3]
    texts = [
        sample_zipf_words(rng.randrange(70)) + copy + sample_zipf_words(9)
        for _, copy in copies
    ]
    hashes = [
        [np.array(list(map(hash, words))) for words in corpus]
        for corpus in (items, texts)
    ]
    expected_ids = {
        doc_id
        for doc_id, text in enumerate(hashes[1])
        if any(
            compute_local_alignment(item, text)[0]
            >= MATCH * LeakRule().enough(len(item))
            for item in hashes[0]
        )
    }

    docs, benchmark = ([*enumerate(map(" ".join, corpus))] for corpus in (texts, items))
    result_df = with_leaks(as_docs(docs), as_docs(benchmark, ITEM_SCHEMA))
    actual_ids = {row.doc_id for row in result_df.filter("contaminated").collect()}
    expected_counts, actual_counts = (
        Counter(copies[doc_id][0] for doc_id in ids)
        for ids in (expected_ids, actual_ids)
    )
    assert actual_ids <= expected_ids and expected_counts.keys() == edits.keys()
    assert all(actual_counts[name] >= 0.9 * expected_counts[name] for name in edits), (
        actual_counts,
        expected_counts,
    )
    assert len(actual_ids) >= 0.97 * len(expected_ids)


def test_flags_recorded_documents_containing_benchmark_items(
    spark, recorded_dir, recorded_docs
):
    items = [
        row.text
        for row in spark.read.parquet(f"{recorded_dir}/benchmark.parquet").collect()
    ]
    verbatim_ids = {
        doc.doc_id for doc in recorded_docs if any(item in doc.text for item in items)
    }
    leaks_df = queries.benchmark_leaks(spark, recorded_dir).filter("contaminated")
    actual_ids = {row.doc_id for row in leaks_df.collect()}
    assert (
        verbatim_ids
        and verbatim_ids <= actual_ids
        and len(actual_ids) <= 1.2 * len(verbatim_ids)
    )


def test_empty_input_returns_no_leaks(as_docs):
    assert drop_leaks(as_docs(EDGE_CASE_ROWS), as_docs([], ITEM_SCHEMA)).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        with_leaks(as_docs([]), as_docs([(1, "a b c d e f g")], ITEM_SCHEMA)).collect()
        == []
    )
