import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from motionlake.llm import prefix_trie
from motionlake.llm.prefix_trie import build_trie
from motionlake.llm.queries import shared_beginnings
from motionlake.session import overridden
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.dialogues import (
    EDGE_CASE_TURNS,
    TURN_SCHEMA,
    group_sorted_turns,
    random_turns,
    sha256,
    expected_trie_rows,
)

SMALL_RANGES_AND_BATCHES_CONF = {
    "spark.sql.shuffle.partitions": 13,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def test_nodes_match_brute_force_prefixes_across_partitions_and_batches(spark, as_docs):
    rows = (
        random_turns(random.Random(1), 400, ["a b c.", "d e."], most=6)
        + EDGE_CASE_TURNS
    )
    conflicting_df = as_docs(rows, TURN_SCHEMA).withColumns(
        {"path": lit(1), "fingerprint": lit("mine")}
    )
    ids = as_docs([(2000,), (2000,), (-9,), (None,), (900,)], "conv_id long")
    with overridden(spark, SMALL_RANGES_AND_BATCHES_CONF):
        actual = to_tuples(shared_beginnings(conflicting_df, ids))
    assert_same_rows(actual, expected_trie_rows(group_sorted_turns(rows, [2000, -9])))


def test_duplicate_conversations_are_distributed_and_merged_hierarchically(
    spark, as_docs
):
    # Synthetic skew: a third of all conversations consist of the same two turns.
    rows = random_turns(random.Random(2), 200, ["a b c.", "d e.", "f."], most=4)
    rows += [
        (conv_id, turn, "user", "a b c.")
        for conv_id in range(1000, 1100)
        for turn in range(2)
    ]
    with overridden(spark, SMALL_RANGES_AND_BATCHES_CONF):
        trie = build_trie(as_docs(rows, TURN_SCHEMA), fan_in=3)
        nodes = to_tuples(trie.nodes.drop("n_words"))
        terminal_rows = trie.ends.collect()
    assert_same_rows(
        nodes, [row[:7] for row in expected_trie_rows(group_sorted_turns(rows))]
    )
    assert sorted(
        conv_id for row in terminal_rows for conv_id in row.conv_ids
    ) == sorted(group_sorted_turns(rows))
    assert max(len(row.conv_ids) for row in terminal_rows) <= 7


def test_large_batch_is_processed_in_chunks(as_docs, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_TURNS_AT_ONCE", 10)
    rows = random_turns(random.Random(3), 300, ["a b c."], most=5)
    trie = build_trie(as_docs(rows, TURN_SCHEMA))
    expected = [row[:7] for row in expected_trie_rows(group_sorted_turns(rows))]
    assert_same_rows(to_tuples(trie.nodes.drop("n_words")), expected)
    assert max(len(row.conv_ids) for row in trie.ends.collect()) <= 10


def test_segmented_trie_matches_trie_of_full_conversations(spark, as_docs):
    # Synthetic data: conversations diverge and end before, at and after segment boundaries.
    rng, conversations = random.Random(4), [[]]
    for _ in range(200):
        prefix = rng.choice(conversations)[: rng.randrange(16)]
        conversations.append(
            prefix + rng.choices(["a b c.", "d e."], k=rng.randrange(6))
        )
    rng.shuffle(conversations)
    rows = [
        (conv_id, n, "user", text)
        for conv_id, texts in enumerate(conversations)
        for n, text in enumerate(texts)
    ]
    rows = rows + EDGE_CASE_TURNS
    conv_ids = range(len(conversations))
    ids = as_docs([(conv_id,) for conv_id in conv_ids], "conv_id long")
    with overridden(spark, SMALL_RANGES_AND_BATCHES_CONF):
        trie = build_trie(as_docs(rows, TURN_SCHEMA), ids, stretch_turns=3)
        nodes = to_tuples(trie.nodes)
        ids_by_end_node = defaultdict(list)
        for row in trie.ends.collect():
            ids_by_end_node[row.conv_id, row.depth] += row.conv_ids
    actual = [
        (
            *node[:3],
            *node[4:],
            sha256(",".join(map(str, sorted(ids_by_end_node.pop(node[:2], []))))),
            node[3],
        )
        for node in nodes
    ]
    assert max(node[1] for node in nodes if node[4] > 1) > 9 and not ids_by_end_node
    assert_same_rows(actual, expected_trie_rows(group_sorted_turns(rows, conv_ids)))


def test_very_long_conversations_produce_expected_nodes(spark):
    turns = spark.range(40_000).selectExpr(
        "id % 2 + 5 AS conv_id",
        "id div 2 AS turn",
        "'user' AS role",
        "if(id = 30001, 'parts here', 'three words each') AS text",
    )
    nodes = build_trie(turns).nodes
    assert nodes.count() == 1 + 15_000 + 2 * 5_000
    assert sorted(to_tuples(nodes.filter("depth IN (0, 15000, 15001)"))) == [
        (5, 0, None, 0, 2, 1, 2, 45_000),
        (5, 15_000, 5, 3, 2, 2, 2, 3),
        (5, 15_001, 5, 3, 1, 1, 1, 0),
        (6, 15_001, 5, 2, 1, 1, 1, 0),
    ]


def test_empty_input_has_no_root_and_invalid_arguments_raise(as_docs):
    assert shared_beginnings(as_docs([], TURN_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="two ranges"):
        build_trie(as_docs([], TURN_SCHEMA), fan_in=1)
    with pytest.raises(ValueError, match="one turn"):
        build_trie(as_docs([], TURN_SCHEMA), stretch_turns=0)
