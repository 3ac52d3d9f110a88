"""Convert reply trees into training conversations.

Pointer-doubling self-joins enumerate the messages on every root-to-leaf path. Each tree's branches
are ranked by score, and each selected branch is serialized as a single string::

    <|im_start|>role
    text<|im_end|>

Roles and texts are escaped by adding a backslash after each ``<`` followed by ``|`` or a backslash.
This prevents messages from injecting turn markers, and parsing restores them exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    lag,
    length,
    lit,
    nanvl,
    nullif,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from motionlake.llm.frames import with_join_hint, materialize_table, union_all
from motionlake.llm.text import let, null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Escape sequence for a newline in a role, since a literal newline would terminate the role.
_ESCAPED_ROLE_NEWLINE = "<\\n"
# Decoding strips one leading BOM. Prepend this so that a text's own leading BOM is preserved.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def as_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations to trees in which each turn replies to the previous one.

    Rows within a ``conv_id`` are ordered by ``turn`` (nulls last), with ties broken by a hash of
    ``role`` and ``text``. Every row becomes a turn, including duplicates.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), "content"
    )
    content_hash = xxhash64(null_to_empty("role"), null_to_empty("text")).alias(
        "content"
    )
    numbered = turns.select("conv_id", "turn", "role", "text", content_hash).select(
        "conv_id",
        row_number().over(turn_window).cast("long").alias("message_id"),
        "role",
        "text",
    )
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top-ranked branches of each tree, up to ``branches`` per tree.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. The result has ``conv_id``, ``branch`` (1-based rank), ``leaf_id``,
    ``score``, ``formatted`` and ``loss_mask``. The mask lists the 0-based ``start`` and the
    ``length``, in code points, of each text whose role is in ``trained_roles``.

    A branch's score is the mean of its message scores. Ties are broken by longest branch, then by
    smallest leaf id, and unscored branches rank last. A null role or text is treated as empty, and
    a null ``conv_id`` is a valid tree key. A message whose parent is null or missing is a root.
    Messages with no id, or whose ancestry contains a cycle, are dropped. Rows are deduplicated by
    id. Texts are never truncated, and empty input produces no branches.
    """
    content_hash = xxhash64(null_to_empty("role"), null_to_empty("text"))
    # Wrap conv_id in a struct to make the join key null-safe.
    messages = messages.filter("message_id IS NOT NULL").select(
        struct("conv_id").alias("tree"),
        col("message_id").alias("node"),
        col("parent_id").alias("parent"),
        col("score").cast("double"),
        content_hash.alias("content"),
        "role",
        "text",
    )
    canonical_row = F.max(struct("score", "parent", "content")).alias("one")
    nodes = (
        messages.groupBy("tree", "node")
        .agg(canonical_row)
        .select("tree", "node", "one.*")
    )
    path_nodes = materialize_table(
        _select_best_branches(materialize_table(nodes, "nodes"), branches), "branches"
    )
    turns = messages.select("tree", "node", "content", "role", "text").join(
        with_join_hint(path_nodes), ["tree", "node", "content"]
    )
    return _format_turns(turns, trained_roles)


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into one ``role`` and ``text`` struct per turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        header_length = length(role) + 1
        text = substr(
            turn, header_length + 1, length(turn) - header_length - len(TURN_END)
        )
        role = replace(role, lit(_ESCAPED_ROLE_NEWLINE), lit("\n"))
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    raw_turns = split(formatted, TURN_START.replace("|", r"\|"))
    return transform(
        let(raw_turns, lambda parts: F.slice(parts, 2, size(parts) - 1)), parse_turn
    )


def extract_trained_text(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Unescape and concatenate the text spans covered by the loss mask.

    Spans are sliced from UTF-32, which has a fixed four bytes per code point. In UTF-8, each slice
    would scan from the start, taking time quadratic in the conversation length.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substr(utf32, 4 * span["start"] + 1, 4 * span["length"])
        return _unescape(decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32"))

    def extract_spans(utf32: Column) -> Column:
        return transform(loss_mask, lambda span: extract_span(utf32, span))

    return array_join(let(encode(formatted, "UTF-32"), extract_spans), "")


def _escape(text: Column | str) -> Column:
    return regexp_replace(null_to_empty(text), r"<(?=[|\\])", r"<\\")


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _build_ancestor_paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return leaf-to-root paths as ``leaf``, ``node`` and ``height`` rows, plus the parent edges.

    ``jumps`` maps each ``origin`` to its ancestor ``stride`` levels up. One join per iteration
    doubles both the known path length and the stride, so a depth of d takes log d iterations.
    """
    parents = nodes.select(
        "tree", col("node").alias("origin"), col("parent").alias("node")
    )
    edges = jumps = materialize_table(
        parents.join(nodes, ["tree", "node"], "semi"), "replies"
    )
    leaves = nodes.select("tree", "node").join(edges, ["tree", "node"], "anti")
    path_dfs = [
        materialize_table(
            leaves.withColumns({"origin": col("node"), "height": lit(0)}), "leaves"
        )
    ]

    # Bound the loop by the largest tree size, since only a cycle can produce longer jumps.
    max_tree_size = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    stride = 1
    while stride < max_tree_size and not jumps.isEmpty():
        next_hops = jumps.select(
            "tree", col("origin").alias("node"), col("node").alias("next")
        )
        paths_and_jumps = union_all(
            [*path_dfs, jumps.withColumn("height", lit(None).cast("int"))]
        )
        extended = paths_and_jumps.join(next_hops, ["tree", "node"]).withColumns(
            {"node": col("next"), "height": col("height") + stride}
        )
        extended = materialize_table(extended.drop("next"), "paths")
        path_dfs.append(extended.filter("height IS NOT NULL"))
        jumps = extended.filter("height IS NULL").drop("height")
        stride *= 2
    return union_all(path_dfs).withColumnRenamed("origin", "leaf"), edges


def _select_best_branches(nodes: DataFrame, branches: int) -> DataFrame:
    paths, edges = _build_ancestor_paths(nodes)
    replies = edges.select(
        "tree", col("origin").alias("node"), lit(True).alias("reply")
    )
    path_nodes = paths.join(
        nodes.join(replies, ["tree", "node"], "left"), ["tree", "node"]
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    mean_score = F.round(avg(nanvl("score", lit(None))), 9)
    rank_window = Window.partitionBy("tree").orderBy(
        col("score").desc_nulls_last(), col("depth").desc(), "leaf"
    )
    top_branches = (
        path_nodes.groupBy("tree", "leaf")
        .agg(
            mean_score.alias("score"),
            count("*").alias("depth"),
            count("reply").alias("replies"),
        )
        .filter("replies < depth")
        .withColumn("branch", row_number().over(rank_window))
        .filter(col("branch") <= branches)
        .select("tree", "leaf", "branch", "score")
    )
    return path_nodes.select("tree", "leaf", "node", "height", "content").join(
        top_branches, ["tree", "leaf"]
    )


def _format_turns(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    role = replace(_escape("role"), lit("\n"), lit(_ESCAPED_ROLE_NEWLINE))
    branch_cols = ["tree", "leaf", "branch", "score"]
    turn_window = Window.partitionBy("tree", "leaf").orderBy(col("height").desc())
    turn = concat("head", "body", lit(TURN_END))
    start = F.sum(length(turn)).over(turn_window) - length("body") - len(TURN_END)
    span = struct(col("start"), length("body").cast("long").alias("length"))
    return (
        turns.select(
            *branch_cols,
            "height",
            concat(lit(TURN_START), role, lit("\n")).alias("head"),
            _escape("text").alias("body"),
            col("role").isin(*trained_roles).alias("trained"),
        )
        .withColumn("repeat", lag("height").over(turn_window) == col("height"))
        .filter("repeat IS NOT TRUE")
        .withColumn("start", start)
        .groupBy(*branch_cols)
        .agg(
            sort_array(collect_list(struct("start", turn.alias("turn")))).alias(
                "turns"
            ),
            sort_array(collect_list(when(col("trained"), span))).alias("loss_mask"),
        )
        .select(
            col("tree")["conv_id"].alias("conv_id"),
            "branch",
            col("leaf").alias("leaf_id"),
            "score",
            array_join(col("turns")["turn"], "").alias("formatted"),
            "loss_mask",
        )
    )
