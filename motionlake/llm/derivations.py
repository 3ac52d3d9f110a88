"""Minimum-weight derivations in a weighted hypergraph (Knuth, "A generalization of Dijkstra's
algorithm", 1977). Each weight consists of a cost and an audit trail of letters.
"""

import heapq
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import count
from typing import NamedTuple


class Trail:
    """An append-only string with lexicographic ordering. ``Trail()`` is the empty string.

    Trails share prefixes in a trie, so an agenda of long trails uses linear space. Each node has a
    skew-binary jump pointer (Myers, 1983) to find the first difference in logarithmic time.
    """

    __slots__ = ("before", "letter", "length", "_jump", "_longer")

    def __init__(self, before: "Trail | None" = None, letter: str = ""):
        self.before = before
        self.letter = letter
        self._longer = {}
        if before is None:
            self.length, self._jump = 0, self
        else:
            jump = before._jump
            has_equal_jumps = (
                before.length - jump.length == jump.length - jump._jump.length
            )
            self.length = before.length + 1
            self._jump = jump._jump if has_equal_jumps else before

    def then(self, letter: str) -> "Trail":
        """Return this trail with ``letter`` appended. Trails from the same root are interned."""
        if letter not in self._longer:
            self._longer[letter] = Trail(self, letter)
        return self._longer[letter]

    def __lt__(self, other: "Trail") -> bool:
        left = self._cut(other.length)
        right = other._cut(self.length)
        if left is right:
            return self.length < other.length
        while left.before is not right.before:
            if left._jump is right._jump:
                left, right = left.before, right.before
            else:
                left, right = left._jump, right._jump
        return left.letter < right.letter

    def __str__(self) -> str:
        letters, trail = [], self
        while trail.length:
            letters.append(trail.letter)
            trail = trail.before
        return "".join(reversed(letters))

    def _cut(self, length: int) -> "Trail":
        trail = self
        while trail.length > length:
            trail = trail._jump if trail._jump.length >= length else trail.before
        return trail


class Weight(NamedTuple):
    """A derivation weight, ordered by cost and then by trail."""

    cost: int
    trail: Trail


Deduction = tuple[Hashable, Weight]


def find_min_derivation_weight(
    axioms: Iterable[Deduction],
    deduce: Callable[[Hashable, Weight], Iterable[Deduction]],
    goal: Hashable,
) -> Weight | None:
    """Return the minimum derivation weight of ``goal``, or None if it cannot be derived.

    Items with a higher weight than the goal are never expanded.
    """
    return next(
        (
            weight
            for item, weight in iter_finalized_items(axioms, deduce)
            if item == goal
        ),
        None,
    )


def iter_finalized_items(
    axioms: Iterable[Deduction],
    deduce: Callable[[Hashable, Weight], Iterable[Deduction]],
) -> Iterator[Deduction]:
    """Yield each derivable item with its minimum weight, in ascending weight order.

    Each step finalizes the minimum-weight item on the agenda. ``deduce`` is called once per
    finalized item and returns the conclusions of hyperedges whose premises are now all finalized.
    Their weights must be superior functions: monotone in, and no less than, each premise weight.
    """
    tie_breaker = count()
    agenda = [(*weight, next(tie_breaker), item) for item, weight in axioms]
    heapq.heapify(agenda)
    finalized: set[Hashable] = set()
    min_costs: dict[Hashable, int] = {}
    while agenda:
        cost, trail, _, item = heapq.heappop(agenda)
        if item in finalized:
            continue
        finalized.add(item)
        yield item, Weight(cost, trail)
        for conclusion, weight in deduce(item, Weight(cost, trail)):
            if conclusion not in finalized and weight.cost <= min_costs.get(
                conclusion, weight.cost
            ):
                min_costs[conclusion] = weight.cost
                heapq.heappush(agenda, (*weight, next(tie_breaker), conclusion))
