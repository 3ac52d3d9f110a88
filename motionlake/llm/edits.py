"""Minimum-cost edits that make conversation roles alternate, found as minimum-weight derivations.

A conversation is encoded as one role code and one fault code per row, and is split into segments.
Within a segment, an item means "the first i rows end in this role after editing", and a hyperedge
leads from an item and an edit to the next item. The finalized items at the end of the segment are
its *candidate repairs*. These are the premises of a second, much smaller derivation, whose items
mean "the first k segments end in this role".
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from motionlake.llm.derivations import (
    Deduction,
    Trail,
    Weight,
    iter_finalized_items,
    find_min_derivation_weight,
)

KEEP, REROLE, DELETE, INSERT = "KRDI"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
OTHER_ROLE = "?"
_START, _END = "^$"
# Allowed role transitions, the roles an edit can assign, and the roles a conversation can end in.
ROLE_TRANSITIONS = {_START: "su", "s": "u", "u": "a", "a": "u"}
_ROLE_NAMES = {"u": "user", "a": "assistant"}
_VALID_FINAL_ROLES = (_START, "a")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; retaining a truncated row adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class SegmentRepair(NamedTuple):
    """The optimal repair of a segment, given the last turn's role ``before`` and ``after`` it.

    ``rank`` is a single character that orders repairs with the same ``before`` role by audit string.
    """

    before: str
    after: str
    cost: int
    rank: str
    n_turns: int
    audit: str = ""


class _Edit(NamedTuple):
    """An axiom that consumes ``rows`` rows and emits a turn with ``role``, or no turn if it is None."""

    letter: str
    cost: int
    rows: int
    role: str | None


def _get_candidate_edits(role: str, fault: str, costs: EditCosts) -> list[_Edit]:
    edits = [_Edit(DELETE, costs.delete, 1, None)]
    if fault in (SOUND, TRUNCATED):
        penalty = costs.truncated if fault == TRUNCATED else 0
        edits.append(_Edit(KEEP, penalty, 1, role))
        edits += [
            _Edit(REROLE, costs.rerole + penalty, 1, new_role)
            for new_role in _ROLE_NAMES
            if new_role != role
        ]
    return edits


def find_min_cost_repair(
    roles: str, faults: str, costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    """Return the cost and audit string of the optimal repair of a single-segment conversation."""
    (repair,) = ways_through(roles, faults, True, True, costs)
    return repair.cost, repair.audit


def ways_through(
    roles: str, faults: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[SegmentRepair]:
    """Return a segment's candidate repairs for each possible preceding role.

    Appending an edit is a superior function. It lengthens the audit string, so the weight increases.
    It also preserves the order of two audits with the same item and cost: one could be a prefix of
    the other only through insertions, which have a positive cost.

    An insertion between two segments belongs to the second. No repair's audit is therefore a prefix
    of another's, and full audits sort in the same order as their sequences of repair ranks.
    """
    insertions = [_Edit(INSERT, costs.insert, 0, role) for role in _ROLE_NAMES]
    edits_by_kind = {
        kind: insertions + _get_candidate_edits(*kind, costs)
        for kind in set(zip(roles, faults))
    }
    trailing_edits = insertions if is_last else []

    def deduce(item: tuple[int, str], weight: Weight) -> Iterator[Deduction]:
        row_idx, last_role = item
        at_end = row_idx == len(roles)
        if at_end and is_last and last_role in _VALID_FINAL_ROLES:
            yield (row_idx, _END), weight
        for edit in (
            trailing_edits if at_end else edits_by_kind[roles[row_idx], faults[row_idx]]
        ):
            if edit.role is None or edit.role in ROLE_TRANSITIONS[last_role]:
                next_weight = Weight(
                    weight.cost + edit.cost, weight.trail.then(edit.letter)
                )
                yield (row_idx + edit.rows, edit.role or last_role), next_weight

    def iter_repairs_from(before: str) -> Iterator[SegmentRepair]:
        axioms = [((0, before), Weight(0, Trail()))]
        if is_last:
            final_weights = {
                _END: find_min_derivation_weight(axioms, deduce, (len(roles), _END))
            }
        else:
            derived = iter_finalized_items(axioms, deduce)
            final_weights = {
                role: weight
                for (row_idx, role), weight in derived
                if row_idx == len(roles)
            }
        candidates = sorted(
            (str(trail), after, cost) for after, (cost, trail) in final_weights.items()
        )
        for rank, (audit, after, cost) in enumerate(candidates):
            yield SegmentRepair(
                before, after, cost, str(rank), len(audit) - audit.count(DELETE), audit
            )

    return [
        repair
        for before in ([_START] if is_first else ROLE_TRANSITIONS)
        for repair in iter_repairs_from(before)
    ]


def select_segment_repairs(
    segments: Sequence[Sequence[SegmentRepair]],
) -> list[tuple[int, int]]:
    """Return each segment's (candidate index, turn offset) in the globally optimal repair.

    The candidates' audit strings are not required.
    """

    def deduce(item: tuple[int, str], weight: Weight) -> Iterator[Deduction]:
        segment_idx, role = item
        for repair in segments[segment_idx]:
            if repair.before == role:
                next_weight = Weight(
                    weight.cost + repair.cost, weight.trail.then(repair.rank)
                )
                yield (segment_idx + 1, repair.after), next_weight

    best = find_min_derivation_weight(
        [((0, _START), Weight(0, Trail()))], deduce, (len(segments), _END)
    )
    selections, role, turn_offset = [], _START, 0
    for repairs, rank in zip(segments, str(best.trail)):
        repair_idx = [(repair.before, repair.rank) for repair in repairs].index(
            (role, rank)
        )
        selections.append((repair_idx, turn_offset))
        role, turn_offset = (
            repairs[repair_idx].after,
            turn_offset + repairs[repair_idx].n_turns,
        )
    return selections


def repaired_turns(
    roles: str, before: str, audit: str
) -> list[tuple[int | None, str, str | None]]:
    """Replay an audit string and return (source row index, edit, assigned role) for each output turn."""
    turns, row_idx, role = [], 0, before
    for edit in audit:
        if edit == KEEP:
            role = roles[row_idx]
            turns.append((row_idx, edit, None))
        elif edit != DELETE:
            role = "a" if role == "u" else "u"
            turns.append((row_idx if edit == REROLE else None, edit, _ROLE_NAMES[role]))
        row_idx += edit != INSERT
    return turns
