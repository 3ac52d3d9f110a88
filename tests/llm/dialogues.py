"""Synthetic test conversations and pure-Python reference implementations."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from tests.llm.corpora import words

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# Nulls in each column, ties, duplicate rows, a very long text, and ambiguous role/text boundaries.
EDGE_CASE_TURNS = [
    (900, None, None, None),
    (900, None, "user", "Asked without a turn."),
    (900, 4, "assistant", ""),
    (901, 0, "user", "Second of a tie."),
    (901, 0, "user", "First of a tie."),
    (901, 0, "assistant", "Zuerst \U0001f600!"),
    (902, 1, "user", "Twice."),
    (902, 1, "user", "Twice."),
    (902, 7, "agent", "long " * 40_000 + "end? \n"),
    (903, 0, "a:", "b"),
    (904, 0, "a", ":b"),
    (905, 0, "", ""),
    (905, 1, "User", "Ends in a no-break space.\xa0"),
    (-7, -3, "system", " \t\r\n"),
    (None, 0, "user", "In no conversation."),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_turns(
    rng: random.Random, n_conversations: int, texts: list[str], most: int
) -> list:
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    return [
        (
            conv_id,
            turn,
            roles[turn % 2 if rng.random() < 0.8 else rng.randrange(6)],
            text,
        )
        for conv_id in rng.sample(range(800), n_conversations)
        for turn, text in enumerate(rng.choices(texts, k=rng.randint(1, most)))
    ]


def group_sorted_turns(rows: list[tuple], conv_ids=()) -> dict[int, list[tuple]]:
    """Return the sorted (turn, role, text) tuples for each conversation."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def expected_trie_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return the expected row for each trie node by enumerating all conversation prefixes."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, rows in sorted(conversations.items()):
        turns = tuple(row[1:] for row in rows)
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def get_subtree(node):
        return [
            node,
            *(subnode for child in children[node] for subnode in get_subtree(child)),
        ]

    def count_words(node):
        return len(words(node[-1][1])) if node else 0

    return [
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[subnode] for subnode in get_subtree(node)),
            sum(
                (len(ids_by_prefix[subnode]) - 1) * count_words(subnode)
                for subnode in get_subtree(node)
            ),
            sha256(
                ",".join(
                    str(key) for key in ids if len(conversations[key]) == len(node)
                )
            ),
            count_words(node),
        )
        for node, ids in ids_by_prefix.items()
    ]


def get_fault_code(turns: list[tuple], index: int) -> str:
    """Classify a (role, text) turn as blank (b), duplicate (d), truncated (t) or valid (-)."""
    turn_words = words(turns[index][1])
    if not turn_words:
        return "b"
    return (
        "d"
        if turns[index] in turns[:index]
        else "-" if turn_words[-1][-1] in ".!?" else "t"
    )


def find_best_edits(roles: tuple[str, ...], faults: str) -> tuple[int, str, str]:
    """Return the cost, audit string and resulting role initials of the cheapest valid repair."""

    @cache
    def search(index: int, prefix: str) -> tuple:
        if not re.fullmatch("s?(ua)*u?", prefix) or len(prefix) > 2 * len(roles) + 2:
            return 10**6, "", ""
        edits = [(3, "I", 0, role) for role in "ua"]
        if index < len(roles):
            edits.append((4, "D", 1, ""))
            if faults[index] in "-t":
                penalty = 3 * (faults[index] == "t")
                edits.append((penalty, "K", 1, roles[index][:1] or "?"))
                edits += [(3 + penalty, "R", 1, role) for role in "ua"]
        candidates = [(0, "", prefix)] * (
            index == len(roles) and bool(re.fullmatch("(s?(ua)+)?", prefix))
        )
        for cost, edit_code, n_consumed, role in edits:
            suffix_cost, suffix_audit, initials = search(
                index + n_consumed, prefix + role
            )
            candidates.append((cost + suffix_cost, edit_code + suffix_audit, initials))
        return min(candidates)

    return search(0, "")


def expected_repair_row(conv_id: int, rows: list[tuple]) -> tuple:
    turn_numbers = {row[0] for row in rows} - {None}
    turns = [row[1:] for row in rows]
    faults = "".join(get_fault_code(turns, index) for index in range(len(turns)))
    roles = tuple(role for role, _ in turns)
    cost, audit, initials = find_best_edits(roles, faults)
    lines, remaining_turns = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(remaining_turns)
        if edit in "RI":
            role = {"u": "user", "a": "assistant"}[initials[len(lines)]]
        if edit != "D":
            lines.append(f"{role}:{text}")
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, "bdt"),
        sum(
            prev[:1] + curr[:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(roles)
        ),
        cost,
        audit,
        sha256("\n".join(lines)),
    )
