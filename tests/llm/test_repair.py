import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from motionlake.llm.derivations import Trail, Weight, find_min_derivation_weight
from motionlake.llm.edits import (
    EditCosts,
    select_segment_repairs,
    find_min_cost_repair,
    ways_through,
)
from motionlake.llm.queries import repair_reports
from motionlake.llm.repair import repair_conversations
from motionlake.session import overridden
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.dialogues import (
    EDGE_CASE_TURNS,
    TURN_SCHEMA,
    find_best_edits,
    group_sorted_turns,
    random_turns,
    expected_repair_row,
    sha256,
)

ROLE_AND_FAULT_STRATEGY = st.tuples(st.sampled_from("uaus?"), st.sampled_from("---tbd"))


@given(st.text("DK", max_size=60), st.lists(st.text("DIKR", max_size=40), max_size=6))
def test_trails_sort_lexicographically(prefix, suffixes):
    texts = [prefix + suffix for suffix in suffixes]
    empty_trail = Trail()
    trails = [reduce(Trail.then, text, empty_trail) for text in texts]
    assert list(map(str, sorted(trails))) == sorted(texts)


def test_hyperedge_requires_all_premises_and_costlier_items_are_not_expanded():
    empty_trail, final_costs = Trail(), {}

    def deduce(item, weight):
        final_costs[item] = weight.cost
        if final_costs.keys() >= {"a", "b"}:
            yield "goal", Weight(final_costs["a"] + final_costs["b"], empty_trail)

    costs = {"a": 1, "b": 4, "heavy": 6, "goal": 9}
    axioms = [(item, Weight(cost, empty_trail)) for item, cost in costs.items()]
    assert (
        find_min_derivation_weight(axioms, deduce, "goal").cost == 5
        and "heavy" not in final_costs
    )
    assert find_min_derivation_weight([], deduce, "goal") is None


@settings(max_examples=400, deadline=None)
@given(st.lists(ROLE_AND_FAULT_STRATEGY, max_size=9))
def test_min_cost_repair_matches_exhaustive_search(rows):
    roles, faults = ("".join(row[i] for row in rows) for i in (0, 1))
    assert (
        find_min_cost_repair(roles, faults) == find_best_edits(tuple(roles), faults)[:2]
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(ROLE_AND_FAULT_STRATEGY, min_size=1, max_size=30),
    st.integers(1, 7),
    st.builds(
        EditCosts,
        st.integers(0, 4),
        st.integers(0, 4),
        st.integers(1, 4),
        st.integers(0, 4),
    ),
)
def test_segmented_repair_matches_global_optimum(rows, segment_size, costs):
    roles, faults = ("".join(row[i] for row in rows) for i in (0, 1))
    segments = [
        slice(start, start + segment_size)
        for start in range(0, len(rows), segment_size)
    ]
    candidates = [
        ways_through(
            roles[segment],
            faults[segment],
            segment is segments[0],
            segment is segments[-1],
            costs,
        )
        for segment in segments
    ]
    selected = [
        repairs[choice]
        for repairs, (choice, _) in zip(candidates, select_segment_repairs(candidates))
    ]
    actual = sum(repair.cost for repair in selected), "".join(
        repair.audit for repair in selected
    )
    assert actual == find_min_cost_repair(roles, faults, costs)


@pytest.mark.parametrize(
    "roles, faults, costs, expected",
    [
        ("sua", "---", EditCosts(), (0, "KKK")),
        ("s", "-", EditCosts(), (4, "D")),
        ("a", "-", EditCosts(), (3, "IK")),
        ("uu", "--", EditCosts(), (3, "KR")),
        ("uu", "--", EditCosts(rerole=7), (6, "KIKI")),
        ("au", "--", EditCosts(), (6, "IKKI")),
        ("ua", "-t", EditCosts(truncated=9), (7, "KDI")),
    ],
)
def test_repair_returns_expected_cost_and_edits(roles, faults, costs, expected):
    assert find_min_cost_repair(roles, faults, costs) == expected


def test_very_long_conversation_is_fully_repaired():
    roles = "uua" * 2_000 + "ua" * 7_000
    assert find_min_cost_repair(roles, "-" * len(roles)) == (
        6_000,
        "KIKK" * 2_000 + "K" * 14_000,
    )


def test_reports_match_brute_force_on_random_and_edge_case_rows(as_docs):
    # Synthetic data: few distinct texts, so that duplicates are common.
    texts = [f"Text {number}." for number in range(12)] + [
        "cut",
        "cut short ",
        " ",
        "Why?\n",
    ]
    rng = random.Random(3)
    rows = [
        row for row in random_turns(rng, 300, texts, 9) if rng.random() < 0.9
    ] + EDGE_CASE_TURNS
    conflicting_df = as_docs(rows, TURN_SCHEMA).withColumns(
        {"cost": lit(1), "outline": lit("mine")}
    )
    actual = repair_reports(conflicting_df, as_docs([(2000,), (900,)], "conv_id long"))
    expected = [
        expected_repair_row(*item) for item in group_sorted_turns(rows, [2000]).items()
    ]
    assert_same_rows(to_tuples(actual), expected)


def test_short_segments_across_partitions_match_brute_force(spark, as_docs):
    # Synthetic data: duplicate and missing turn numbers, including at segment boundaries.
    rng = random.Random(8)
    texts = [f"Text {number}." for number in range(12)] + ["cut", " "]
    rows = [
        (conv_id, rng.choice([turn, turn, turn // 3, None]), role, text)
        for conv_id, turn, role, text in random_turns(rng, 150, texts, 12)
    ] + EDGE_CASE_TURNS
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report, turns = repair_conversations(as_docs(rows, TURN_SCHEMA), stretch_rows=3)
    repaired = group_sorted_turns(to_tuples(turns.drop("edit")))
    assert all(
        [row[0] for row in conv_turns] == [*range(len(conv_turns))]
        for conv_turns in repaired.values()
    )
    actual = [
        (
            *row,
            sha256("\n".join(f"{role}:{text}" for _, role, text in repaired[row[0]])),
        )
        for row in to_tuples(report)
    ]
    assert_same_rows(
        actual,
        [expected_repair_row(*item) for item in group_sorted_turns(rows).items()],
    )


def test_large_conversation_with_many_duplicate_rows_is_fully_repaired(spark):
    turns = spark.range(60_000).selectExpr(
        "7 AS conv_id",
        "least(id, 29999) AS turn",
        "if(turn % 3 = 2, 'assistant', 'user') AS role",
        "turn || '.' AS text",
    )
    report, repaired = repair_conversations(turns)
    expected_edits = "KIKK" * 10_000 + "D" * 30_000
    assert to_tuples(report) == [(7, 0, 0, 30_000, 0, 40_000, 150_000, expected_edits)]
    assert (
        repaired.filter("role = if(turn % 2 = 0, 'user', 'assistant')").count()
        == 40_000
    )


def test_repaired_turns_are_renumbered_and_tagged_with_edit_type(as_docs):
    # Synthetic data.
    rows = [(1, 3, "assistant", "Hi."), (1, 4, "user", "Yes?"), (1, 4, "user", "Yes?")]
    repairs = repair_conversations(
        as_docs([*rows, (1, 2**63 - 1, "bot", "No.")], TURN_SCHEMA)
    )
    assert sorted(to_tuples(repairs.turns)) == [
        (1, 0, "user", "", "I"),
        (1, 1, "assistant", "Hi.", "K"),
        (1, 2, "user", "Yes?", "K"),
        (1, 3, "assistant", "No.", "R"),
    ]
    assert to_tuples(repairs.report) == [(1, 2**63 - 6, 0, 1, 0, 2, 10, "IKKDR")]


def test_empty_input_returns_no_reports_and_zero_insert_cost_raises(as_docs):
    assert repair_reports(as_docs([], TURN_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
