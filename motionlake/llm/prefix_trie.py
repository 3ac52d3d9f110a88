"""Prefix trie over conversation turns, for measuring shared prefixes and prefix-caching savings.

Conversations are range-partitioned and sorted by turn sequence, so each node's members are adjacent.
An edge links each conversation to the next, at the depth of their longest common prefix. Union-find
processes the edges deepest first, and every union creates or extends a branching node.

Each task finalizes all nodes except those on the paths to its first and last conversation, which
stay *open* because they may have members in other partitions. It contracts its forest to these open
nodes, each carrying the totals of its finalized subtrees. The same union-find then merges the
contracted forests of adjacent ranges, level by level. No task therefore has to load all members or
all children of a node, even for the root.

Long conversations are split into segments, so no task has to load all their turns either. Each
segment after the first starts with an *anchor*: a digest of the preceding turns that identifies the
node the segment attaches to. The trie of these continuation segments gives the subtree totals per
anchor, which are accumulated along each conversation. Every segment is then initialized with the
totals of the subtree below its last turn.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from motionlake.llm.frames import with_lookup_value, materialize_table, union_all
from motionlake.llm.text import WORD_PATTERN, count_matches
from motionlake.llm.turns import (
    FINGERPRINT_BYTES,
    find_long_conversations,
    normalize_turns,
    extract_turn_metadata,
    add_placeholder_rows,
    with_row_positions,
)

_SUBTREE_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
_TOTAL_COLUMNS = ["n_convs", *_SUBTREE_COLUMNS]
# A task flushes its finalized nodes each time it has read this many turns.
_TURNS_AT_ONCE = 50_000
# Tasks emit three row kinds: a finalized node, conversations that end at a node, and an open node.
_NODE, _ENDS, _OPEN = "node", "ends", "open"
_ROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **dict.fromkeys(
            ["conv_id", "depth", "parent_conv_id", "n_words", *_TOTAL_COLUMNS],
            pa.int64(),
        ),
        "conv_ids": pa.list_(pa.int64()),
        # Number of turns before the segment. Depth is relative to this and includes the anchor.
        "offset": pa.int64(),
        # A row emitted while its parent is still open references it by key, resolved later.
        "key": pa.binary(),
        "parent_key": pa.binary(),
        "range": pa.int32(),
        "place": pa.int64(),
        "path": pa.binary(),
        "words": pa.list_(pa.int64()),
    }
)


class Trie(NamedTuple):
    """A prefix trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest member id.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_words`` of the node's last turn,
    ``n_convs``, ``n_children`` and the subtree totals ``n_leaves`` and ``saved_tokens``. The latter
    counts the words saved by processing each node's text once for all its members.

    ``ends`` lists the ``conv_ids`` of the conversations that end at a node, in ascending order.
    Long lists are split across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    fan_in: int = 256,
    stretch_turns: int = 2048,
) -> Trie:
    """Build a trie from a table of turns, with one node per distinct conversation prefix.

    Turns are compared by role and full text, treating null as empty. They are ordered by ``turn``,
    nulls first, with ties broken by role and text. Duplicate rows count as separate turns. Rows
    with a null ``conv_id`` and any extra columns are ignored. ``ids`` may list the ``conv_id`` of
    conversations without turns, which end at the root. Without conversations there is no root.

    A turn takes 24 bytes regardless of text length, and a row holds at most ``stretch_turns`` turns.
    ``fan_in`` is the number of ranges whose contracted forests one task merges. Neither parameter
    affects the result.
    """
    if fan_in < 2:
        raise ValueError("a task must merge at least two ranges")
    if stretch_turns < 1:
        raise ValueError("a stretch must hold at least one turn")
    metadata = extract_turn_metadata(
        normalize_turns(turns), words=count_matches("text", WORD_PATTERN)
    )
    # Every full segment is followed by another one, which may be empty.
    long_ids = find_long_conversations(metadata, stretch_turns - 1)
    short_convs = add_placeholder_rows(metadata, ids).join(
        long_ids, "conv_id", "left_anti"
    )
    heads = _build_segments(short_convs, ["turn", "tie"], lit(0))
    if long_ids.isEmpty():
        return _rows_to_trie(_build_trie_rows(heads, fan_in), stretch_turns)

    numbered = with_row_positions(metadata.join(long_ids, "conv_id", "left_semi"))
    pos = col("rows_before")
    long_segments = materialize_table(
        _build_segments(numbered, [pos], pos - pos % stretch_turns), "stretches"
    )
    continuations = materialize_table(
        _anchor_segments(long_segments, stretch_turns), "later-stretches"
    )
    totals = materialize_table(
        _compute_subtree_totals(
            continuations, _build_trie_rows(continuations, fan_in), stretch_turns
        ),
        "totals-below",
    )
    heads, continuations = (
        _build_trie_rows(segments.join(totals, ["conv_id", "offset"], "left"), fan_in)
        for segments in (
            heads.unionByName(long_segments.where(col("offset") == 0)),
            continuations,
        )
    )
    return _rows_to_trie(heads.unionByName(continuations), stretch_turns)


def _build_segments(
    metadata: DataFrame, order: list[Column | str], offset: Column
) -> DataFrame:
    """Group turns by ``conv_id`` and ``offset`` into a fingerprint ``path`` and ``words`` counts."""
    entry = when(isnotnull("fingerprint"), struct(*order, "fingerprint", "words"))
    path = unhex(array_join(transform("outline.fingerprint", lambda x: F.hex(x)), ""))
    return (
        metadata.groupBy("conv_id", offset.cast("long").alias("offset"))
        .agg(sort_array(collect_list(entry)).alias("outline"))
        .select("conv_id", "offset", path.alias("path"), "outline.words")
    )


def _anchor_segments(segments: DataFrame, stretch_turns: int) -> DataFrame:
    """Return the segment after each full segment, with its anchor prepended as a zero-word turn.

    Only one digest per segment of a conversation is collected in a single task.
    """

    def chain_hash(anchor: bytes, digest: bytes) -> bytes:
        return sha256(anchor + digest).digest()[:FINGERPRINT_BYTES]

    def compute_anchors(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("offset")
        _, *anchors = accumulate(ordered["anchor"].to_pylist(), chain_hash, initial=b"")
        return ordered.drop_columns("anchor").append_column("anchor", pa.array(anchors))

    digests = segments.where(size("words") == stretch_turns).select(
        "conv_id",
        (col("offset") + stretch_turns).alias("offset"),
        unhex(sha2("path", 256)).alias("anchor"),
    )
    anchors = digests.groupBy("conv_id").applyInArrow(
        compute_anchors, digests.schema.toNullable()
    )
    anchor_words = array(lit(0).cast("long"))
    return anchors.join(segments, ["conv_id", "offset"], "left").select(
        "conv_id",
        "offset",
        coalesce(concat("anchor", "path"), "anchor").alias("path"),
        coalesce(concat(anchor_words, "words"), anchor_words).alias("words"),
    )


def _compute_subtree_totals(
    continuations: DataFrame, trie_rows: DataFrame, stretch_turns: int
) -> DataFrame:
    """Compute each conversation's share of the subtree totals ``below`` each of its full segments.

    An anchor's subtree is attributed only to its smallest member, whose path passes through exactly
    the anchor's ancestors. The subtree's leaves replace one leaf: the node the anchor represents.
    """
    segment_key = ["conv_id", "offset"]
    anchors = trie_rows.where((col("kind") == _NODE) & (col("depth") == 1))
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("offset"))
    extra_leaves = F.sum(col("n_leaves") - 1).over(suffix_window)
    totals = [
        col("n_children"),
        extra_leaves + isnotnull("n_leaves").cast("long"),
        F.sum("saved_tokens").over(suffix_window),
    ]
    subtree_totals = array(*[coalesce(total, lit(0)) for total in totals])
    return (
        continuations.select(*segment_key)
        .join(anchors.select(*segment_key, *_SUBTREE_COLUMNS), segment_key, "left")
        .withColumn("below", subtree_totals)
        .select("conv_id", (col("offset") - stretch_turns).alias("offset"), "below")
    )


def _build_trie_rows(segments: DataFrame, fan_in: int) -> DataFrame:
    """Build the trie of the segment paths as ``_ROW_SCHEMA`` rows with parent ids resolved."""
    ordered = (
        segments.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("range", spark_partition_id())
    )
    levels = [
        materialize_table(
            ordered.mapInArrow(_build_range_trie, from_arrow_schema(_ROW_SCHEMA)),
            "trie",
        )
    ]
    last_range = levels[0].agg(F.max("range")).first()[0] or 0
    while len(levels) == 1 or last_range:
        last_range //= fan_in
        levels.append(
            materialize_table(
                _merge_ranges(levels[-1], fan_in, whole=not last_range), "trie"
            )
        )

    rows = union_all(levels)
    parent_ids = rows.where("key IS NOT NULL").select(
        "key", col("conv_id").alias("value")
    )
    rows = with_lookup_value(
        rows, col("parent_key"), materialize_table(parent_ids, "late-parents"), "late"
    )
    return rows.withColumn("parent_conv_id", coalesce("parent_conv_id", "late"))


def _rows_to_trie(rows: DataFrame, stretch_turns: int) -> Trie:
    """Split rows into nodes and ends, dropping anchors and the ends of full segments.

    Anchors are not real nodes, and a full segment is never a conversation's last.
    """
    is_first = col("offset") == 0
    local_depth = when(is_first, col("depth")).otherwise(col("depth") - 1)
    filters = {_NODE: is_first | (local_depth > 0), _ENDS: local_depth < stretch_turns}
    nodes, ends = (
        rows.where((col("kind") == kind) & condition).withColumn(
            "depth", col("offset") + local_depth
        )
        for kind, condition in filters.items()
    )
    return Trie(
        nodes.select("conv_id", "depth", "parent_conv_id", "n_words", *_TOTAL_COLUMNS),
        ends.select(col("parent_conv_id").alias("conv_id"), "depth", "conv_ids"),
    )


@dataclass(slots=True)
class _Top:
    """The top node of a component, representing the first ``depth`` turns of ``path``.

    The totals cover its finalized children and the conversations that end at it. ``waiting``
    buffers the rows this forest created for them, which get their parent id once it is finalized.
    """

    path: bytes
    words: list[int]
    offset: int
    depth: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    waiting: list[dict] = field(default_factory=list)
    was_open: bool = False

    def key(self) -> bytes:
        return xxh3_128_digest(self.path[: self.depth * FINGERPRINT_BYTES])

    def absorb(self, other: "_Top") -> None:
        """Merge in another component's partial state for the same node."""
        self.conv_id = min(
            (node.conv_id for node in (self, other) if node.n_convs), default=None
        )
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.waiting += other.waiting
        self.was_open |= other.was_open


class _Forest:
    """Union-find over adjacent top nodes, producing finalized ``rows`` and ``open`` nodes.

    Components containing the first or last node stay open unless the input covers the ``whole`` trie.
    """

    def __init__(self, nodes: list[_Top], whole: bool = False):
        self.rows: list[dict] = []
        self._tops, self._whole = nodes, whole
        # Components are contiguous runs. The first member is the leader and tracks the last.
        self._leader = list(range(len(nodes)))
        self._last = list(range(len(nodes)))
        self._left_edge: list[_Top] = []
        self._right_edge: list[_Top] = []

        depths = [_common_prefix_length(*pair) for pair in pairwise(nodes)]
        for edge in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
            self._union(self._find(edge), self._find(edge + 1), depths[edge])
        # After lifting the final component above the root, at most the root's row is pending.
        root_rows = self._lift(0, -1).waiting
        self.rows += root_rows
        # Left boundary bottom-up, then right boundary top-down, keeps each node's members adjacent.
        self.open = self._left_edge + self._right_edge[::-1]

    def _find(self, member: int) -> int:
        leader = self._leader
        while leader[member] != member:
            leader[member] = leader[leader[member]]
            member = leader[member]
        return member

    def _union(self, left: int, right: int, depth: int) -> None:
        self._lift(left, depth).absorb(self._lift(right, depth))
        self._leader[right], self._last[left] = left, self._last[right]

    def _lift(self, component: int, depth: int) -> _Top:
        """Move the component's top to its ancestor at ``depth``. Deeper edges are already merged."""
        node = self._tops[component]
        if node.depth > depth:
            is_first = component == 0
            is_last = self._last[component] == len(self._tops) - 1
            if self._whole or not (is_first or is_last):
                self._tops[component] = self._finish(node, depth)
            else:
                (self._left_edge if is_first else self._right_edge).append(
                    self._leave_open(node)
                )
                self._tops[component] = _Top(node.path, node.words, node.offset, depth)
        return self._tops[component]

    def _leave_open(self, node: _Top) -> _Top:
        parent_ref = {"parent_key": node.key()}
        self.rows += [row | parent_ref for row in node.waiting]
        node.waiting, node.was_open = [], True
        return node

    def _finish(self, node: _Top, parent_depth: int) -> _Top:
        """Finalize the node and its chain of single-child ancestors deeper than ``parent_depth``."""
        pending = node.waiting
        n_children = node.n_children
        saved = node.saved_tokens
        key = node.key() if node.was_open else None
        shared = {
            "conv_id": node.conv_id,
            "n_convs": node.n_convs,
            "n_leaves": node.n_leaves or 1,
        }
        for depth in range(node.depth, parent_depth, -1):
            for row in pending:
                row["parent_conv_id"] = node.conv_id
            self.rows += pending
            n_words = node.words[depth - 1] if depth else 0
            saved += (node.n_convs - 1) * n_words
            stats = {
                "depth": depth,
                "n_words": n_words,
                "n_children": n_children,
                "saved_tokens": saved,
            }
            node_row = {
                "kind": _NODE,
                "offset": node.offset,
                "key": key,
                **shared,
                **stats,
            }
            pending, n_children, key = [node_row], 1, None
        totals = {**shared, "n_children": 1, "saved_tokens": saved}
        return _Top(
            node.path, node.words, node.offset, parent_depth, **totals, waiting=pending
        )


def _common_prefix_length(one: _Top, other: _Top) -> int:
    if one.path[:FINGERPRINT_BYTES] != other.path[:FINGERPRINT_BYTES]:
        return 0
    depth = min(one.depth, other.depth)
    left, right = (
        np.frombuffer(node.path, np.uint8, depth * FINGERPRINT_BYTES)
        for node in (one, other)
    )
    mismatches = np.flatnonzero(left != right)
    return int(mismatches[0]) // FINGERPRINT_BYTES if len(mismatches) else depth


def _build_range_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the trie of one sorted partition in chunks, carrying only open nodes between them."""
    open_nodes, range_id = [], None
    for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
        range_id = chunk["range"][0].as_py()
        forest = _Forest([*open_nodes, *_distinct_paths(chunk)])
        open_nodes = forest.open
        yield pa.RecordBatch.from_pylist(forest.rows, _ROW_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        _serialize_open_nodes(open_nodes, range_id), _ROW_SCHEMA
    )


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    cumulative_turns = np.cumsum(
        batch["words"].value_lengths().to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(
        np.diff(cumulative_turns // _TURNS_AT_ONCE, prepend=-1)
    ).tolist()
    return [batch[start:end] for start, end in pairwise([*starts, len(batch)])]


def _distinct_paths(segments: pa.RecordBatch) -> Iterator[_Top]:
    """Yield one node per run of identical segments, summing any subtree totals in ``below``."""
    group_key = itemgetter("path", "words", "offset")
    for (path, words, offset), group in groupby(segments.to_pylist(), group_key):
        rows = list(group)
        ids = [row["conv_id"] for row in rows]
        totals = map(sum, zip(*(row["below"] for row in rows if row.get("below"))))
        ends_row = {
            "kind": _ENDS,
            "offset": offset,
            "depth": len(words),
            "conv_ids": ids,
        }
        yield _Top(
            path,
            words,
            offset,
            len(words),
            ids[0],
            len(ids),
            *totals,
            waiting=[ends_row],
        )


def _serialize_open_nodes(nodes: list[_Top], range_id: int | None) -> list[dict]:
    return [
        {
            "kind": _OPEN,
            "range": range_id,
            "place": pos,
            "path": node.path[: node.depth * FINGERPRINT_BYTES],
            "words": node.words[: node.depth],
            **{
                name: getattr(node, name)
                for name in ("offset", "depth", "conv_id", *_TOTAL_COLUMNS)
            },
        }
        for pos, node in enumerate(nodes)
    ]


def _merge_ranges(level: DataFrame, fan_in: int, whole: bool) -> DataFrame:
    fields = ["path", "words", "offset", "depth", "conv_id", *_TOTAL_COLUMNS]

    def merge_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by([("range", "ascending"), ("place", "ascending")])
        nodes = [
            _Top(**row, was_open=True) for row in ordered.select(fields).to_pylist()
        ]
        forest = _Forest(nodes, whole)
        open_rows = _serialize_open_nodes(forest.open, group["wider"][0].as_py())
        return pa.Table.from_pylist(forest.rows + open_rows, _ROW_SCHEMA)

    merged_range = floor(col("range") / fan_in).alias("wider")
    open_nodes = level.where(col("kind") == _OPEN).select(
        merged_range, "range", "place", *fields
    )
    return open_nodes.groupBy("wider").applyInArrow(
        merge_group, from_arrow_schema(_ROW_SCHEMA)
    )
