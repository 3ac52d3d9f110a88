"""Repair conversation structure with minimum-cost edits and record an audit trail.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. Roles are identified by their first letter.

Spark numbers the rows, detects faults and splits each conversation into bounded-length segments.
Tasks compute candidate repairs for each segment independently, then select each conversation's best
combination using only the candidates' costs and ranks (see ``edits``). This handles skew: even a
conversation with a third of all rows is searched by many tasks, while a single-segment conversation
needs just one shuffle for its whole search. Texts are reread only to assemble the repaired turns.
"""

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    floor,
    get,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from motionlake.llm import edits
from motionlake.llm.edits import (
    BLANK,
    DUPLICATE,
    INSERT,
    SOUND,
    TRUNCATED,
    EditCosts,
    SegmentRepair,
)
from motionlake.llm.frames import with_lookup_value, with_join_hint, materialize_table
from motionlake.llm.text import count_matches, strip_whitespace
from motionlake.llm.turns import (
    find_long_conversations,
    normalize_turns,
    extract_turn_metadata,
    add_placeholder_rows,
    with_row_positions,
)

SENTENCE_ENDS = ".!?"
_FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_CANDIDATE_SCHEMA = (
    "before string, after string, cost long, rank string, n_turns long, audit string"
)


class RepairResult(NamedTuple):
    """The repair report and the repaired turns.

    ``report`` has one row per ``conv_id``, with counts of missing turn numbers (``gaps``), ``blank``,
    ``duplicate`` and ``truncated`` rows, and ``illegal`` pairs of adjacent roles. It also has the
    repair's ``cost`` and its ``audit`` string, which lists the one-letter edit codes in order.

    ``turns`` has the repaired turns, with a zero-based ``turn`` and the ``edit`` that produced each.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    ids: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    stretch_rows: int = 2048,
) -> RepairResult:
    """Repair every conversation in a table of turns at minimum edit cost.

    A row's fault is the first that applies: blank (whitespace only), duplicate (same role and text
    as an earlier row of the conversation) or truncated (does not end in one of ``SENTENCE_ENDS``).
    Blank and duplicate rows must be deleted. Other rows may be kept, deleted or relabelled as user
    or assistant, and empty user or assistant turns may be inserted. Cost ties go to the repair
    whose audit string sorts first in ASCII order.

    Null roles and texts are treated as empty. Rows are ordered by ``turn``, nulls first, with ties
    broken by role and text, so a repeated row is a duplicate. Rows with a null ``conv_id`` and any
    extra columns are ignored. ``ids`` may list the ``conv_id`` of conversations without rows, which
    need no edits. Empty input gives empty results. Texts are never aggregated, so may be any length.

    At most ``stretch_rows`` rows are searched together; this does not affect the result. For longer
    conversations, only the audit string and a few costs per segment are collected into one row.
    """
    if stretch_rows < 1:
        raise ValueError("a stretch must hold at least one row")
    normalized = normalize_turns(turns)
    search_udf = _make_struct_array_udf(
        partial(edits.ways_through, costs=costs), _CANDIDATE_SCHEMA
    )
    candidates = search_udf("initials", "faults", col("stretch") == 0, "is_last")
    segments = materialize_table(
        _build_segments(normalized, stretch_rows).withColumn("ways", candidates),
        "stretches",
    )
    repairs = _with_best_candidate(segments)
    return RepairResult(
        _build_report(repairs, ids), _apply_repairs(repairs, normalized)
    )


def _make_struct_array_udf(
    func: Callable[..., list[tuple]], schema: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns an array of structs with the given DDL schema.

    Most conversations share their role and fault patterns, so calls are memoized per batch.
    """
    return_type = ArrayType(StructType.fromDDL(schema))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        arguments = (column.to_pylist() for column in columns)
        return pa.array(map(cache(func), *arguments), arrow_type)

    return apply_to_batch


def _role_initial() -> Column:
    initial = substring("role", 1, 1)
    return when(initial.isin(*"sua"), initial).otherwise(edits.OTHER_ROLE)


def _detect_text_fault() -> Column:
    last_char = substring(strip_whitespace(col("text")), -1, 1)
    return (
        when(last_char == "", BLANK)
        .when(last_char.isin(*SENTENCE_ENDS), SOUND)
        .otherwise(TRUNCATED)
    )


def _build_segments(turns: DataFrame, stretch_rows: int) -> DataFrame:
    """Split conversations into segments, keyed by ``conv_id`` and a zero-based ``stretch`` index.

    Each has ordered ``initials``, ``faults``, ``turns`` and ``fingerprints``, and an ``is_last`` flag.
    """
    metadata = extract_turn_metadata(
        turns, initial=_role_initial(), fault=_detect_text_fault()
    )
    long_ids = find_long_conversations(metadata, stretch_rows)
    short_convs = _number_rows_in_one_task(
        metadata.join(long_ids, "conv_id", "left_anti")
    )
    segments = _cut(short_convs, stretch_rows)
    if long_ids.isEmpty():
        return segments
    long_convs = _number_rows_by_range(metadata.join(long_ids, "conv_id", "left_semi"))
    return segments.unionByName(_cut(long_convs, stretch_rows))


def _number_rows_in_one_task(metadata: DataFrame) -> DataFrame:
    """Add ``rows_before`` and ``rows_total`` per conversation, and ``first``: the position of the
    first occurrence of the row's role and text.
    """
    conv_window = Window.partitionBy("conv_id")
    pos = row_number().over(conv_window.orderBy("turn", "tie")) - 1
    numbered = metadata.withColumns(
        {"rows_before": pos, "rows_total": count("*").over(conv_window)}
    )
    content_window = Window.partitionBy("conv_id", "fingerprint")
    return numbered.withColumn("first", F.min("rows_before").over(content_window))


def _number_rows_by_range(metadata: DataFrame) -> DataFrame:
    """Number rows like ``_number_rows_in_one_task``, for conversations of any length.

    Here ``first`` is null if the row's role and text occur only once in the conversation.
    """
    metadata = materialize_table(with_row_positions(metadata), "numbered-marks")
    content_key = struct("conv_id", "fingerprint")
    first_pos = when(count("*") > 1, F.min("rows_before")).alias("value")
    first_occurrences = (
        metadata.groupBy(content_key.alias("key")).agg(first_pos).dropna(subset="value")
    )
    return with_lookup_value(
        metadata,
        content_key,
        materialize_table(first_occurrences, "first-sayings"),
        "first",
    )


def _cut(numbered: DataFrame, stretch_rows: int) -> DataFrame:
    pos = col("rows_before")
    is_duplicate = (pos > col("first")) & (col("fault") != BLANK)
    fault = when(is_duplicate, DUPLICATE).otherwise(col("fault")).alias("fault")
    sorted_rows = sort_array(
        collect_list(struct(pos, "initial", fault, "turn", "fingerprint"))
    )
    return (
        numbered.groupBy(
            "conv_id", floor(pos / stretch_rows).cast("int").alias("stretch")
        )
        .agg(
            sorted_rows.alias("outline"),
            bool_or(pos + 1 == col("rows_total")).alias("is_last"),
        )
        .select(
            "conv_id",
            "stretch",
            "is_last",
            array_join("outline.initial", "").alias("initials"),
            array_join("outline.fault", "").alias("faults"),
            col("outline.turn").alias("turns"),
            col("outline.fingerprint").alias("fingerprints"),
        )
    )


def _collect_ordered(value: Column) -> Column:
    """Aggregate a conversation's non-null values into an array in segment order."""
    indexed = when(value.isNotNull(), struct("stretch", value.alias("piece")))
    return sort_array(collect_list(indexed))["piece"]


def _with_best_candidate(segments: DataFrame) -> DataFrame:
    """Add each segment's selected candidate (``way``) and first output turn number (``first_turn``).

    A segment that covers a whole conversation has only one candidate.
    """
    is_single_segment = (col("stretch") == 0) & col("is_last")
    single_segment = segments.where(is_single_segment).withColumns(
        {"choice": lit(0), "first_turn": lit(0)}
    )
    multi_segment = segments.where(~is_single_segment)
    resolved = multi_segment.join(
        with_join_hint(materialize_table(_select_candidates(multi_segment), "routes")),
        ["conv_id", "stretch"],
    )
    return (
        single_segment.unionByName(resolved)
        .withColumn("way", get("ways", "choice"))
        .drop("ways")
    )


def _select_candidates(segments: DataFrame) -> DataFrame:
    """Return each segment's selected candidate index (``choice``) and its ``first_turn`` number."""

    def serialize(candidate: Column) -> Column:
        return concat_ws(
            " ", *[candidate[name] for name in SegmentRepair._fields if name != "audit"]
        )

    def deserialize(text: str) -> SegmentRepair:
        before, after, cost, rank, n_turns = text.split()
        return SegmentRepair(before, after, int(cost), rank, int(n_turns))

    def select_repairs(lines: str) -> list[tuple]:
        return edits.select_segment_repairs(
            [[*map(deserialize, line.split(","))] for line in lines.splitlines()]
        )

    lines = segments.withColumn("line", array_join(transform("ways", serialize), ","))
    serialized = lines.groupBy("conv_id").agg(
        array_join(_collect_ordered(col("line")), "\n").alias("all")
    )
    choices = posexplode(
        _make_struct_array_udf(select_repairs, "choice int, first_turn long")("all")
    )
    selected = serialized.select("conv_id", choices.alias("stretch", "leg"))
    return selected.select("conv_id", "stretch", "leg.*")


def _count_illegal_pairs(initials: Column | str) -> Column:
    """Count illegal role transitions. Initials separated by a space do not form a pair."""
    legal_pairs = "|".join(
        role + next_role for role in "sua" for next_role in edits.ROLE_TRANSITIONS[role]
    )
    return count_matches(initials, rf"(?!{legal_pairs})\S(?=\S)")


def _build_report(repairs: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Aggregate per-segment counts into one report row per conversation.

    Of each segment's roles and turn numbers, only the first and last reach the final aggregation.
    """
    turn_numbers = array_distinct(array_compact("turns"))
    boundary_turns = array_distinct(
        array_compact(array(array_min("turns"), array_max("turns")))
    )
    first_role, last_role = (substring("initials", pos, 1) for pos in (1, -1))
    segment_stats = repairs.select(
        "conv_id",
        "stretch",
        "way.cost",
        "way.audit",
        *[
            count_matches("faults", code).alias(name)
            for name, code in _FAULT_CODES.items()
        ],
        _count_illegal_pairs("initials").alias("illegal"),
        concat_ws(" ", first_role, last_role).alias("outer_roles"),
        boundary_turns.alias("outer_turns"),
        (size(turn_numbers) - size(boundary_turns)).alias("inner_turns"),
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    def concat_ordered(name: str) -> Column:
        return array_join(_collect_ordered(col(name)), "")

    conversations = add_placeholder_rows(segment_stats, ids).groupBy("conv_id")
    return conversations.agg(
        _count_missing_turns(
            flatten(collect_list("outer_turns")), sum_or_zero("inner_turns")
        ).alias("gaps"),
        *[sum_or_zero(name).alias(name) for name in _FAULT_CODES],
        (
            sum_or_zero("illegal") + _count_illegal_pairs(concat_ordered("outer_roles"))
        ).alias("illegal"),
        sum_or_zero("cost").alias("cost"),
        concat_ordered("audit").alias("audit"),
    )


def _count_missing_turns(boundary_turns: Column, n_inner: Column) -> Column:
    """Count missing turn numbers. Returns null only if the count overflows a long."""
    span = array_max(boundary_turns).cast("decimal(20)") - array_min(boundary_turns) + 1
    return coalesce(
        span - size(array_distinct(boundary_turns)) - n_inner, lit(0)
    ).try_cast("long")


def _row_key(conv_id: Column, turn: Column, fingerprint: Column) -> Column:
    """Build a null-safe join key. Null struct fields compare equal, so null turns still match."""
    return struct(
        conv_id.alias("conv_id"), turn.alias("turn"), fingerprint.alias("fingerprint")
    )


def _apply_repairs(repairs: DataFrame, turns: DataFrame) -> DataFrame:
    """Build the repaired turns. Texts are joined on a per-row key, so no conversation is a hot key."""
    steps_udf = _make_struct_array_udf(
        edits.repaired_turns, "row int, edit string, role string"
    )
    exploded = posexplode(steps_udf("initials", "way.before", "way.audit")).alias(
        "place", "step"
    )
    row_index = col("step.row")
    conv_id = col("conv_id")
    step_key = _row_key(
        conv_id, get("turns", row_index), get("fingerprints", row_index)
    )
    steps = repairs.select("*", exploded).select(
        "conv_id",
        (col("first_turn") + col("place")).alias("turn"),
        "step.role",
        "step.edit",
        when(row_index.isNotNull(), step_key).alias("source"),
    )
    steps = materialize_table(steps, "repair-steps")
    source_key = _row_key(conv_id, col("turn"), col("fingerprint"))
    texts = turns.select(
        source_key.alias("source"), col("role").alias("own_role"), "text"
    )
    retained = steps.join(texts.dropDuplicates(["source"]), "source").select(
        "conv_id", "turn", coalesce("role", "own_role").alias("role"), "text", "edit"
    )
    inserted = (
        steps.where(col("edit") == INSERT).withColumn("text", lit("")).drop("source")
    )
    return retained.unionByName(inserted)
