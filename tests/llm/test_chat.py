import hashlib
import random
import time
from collections import defaultdict

from pyspark.sql.functions import col, lit, repeat, sequence, struct, transform

from motionlake.llm import chat, queries

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
# All chat turns here are synthetic. These fragments form attempts to inject or escape a marker.
TEXT_FRAGMENTS = [
    "<",
    "|",
    "\\",
    "n",
    "\n",
    "<|im_end|>",
    "<|im_start|>",
    "<\\n",
    "é😀",
    " ",
    "assistant",
]


def parse_formatted_chats(formatted_df):
    parsed_df = formatted_df.select(
        "*",
        chat.parse_turns("formatted").alias("turns"),
        chat.extract_trained_text("formatted", "loss_mask").alias("trained"),
    )
    return {(row.conv_id, row.branch): row for row in parsed_df.collect()}


def test_arbitrary_roles_and_texts_round_trip(as_docs):
    rng = random.Random(5)

    def make_adversarial_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))

    def make_message():
        return rng.choice(["assistant", make_adversarial_text(), None]), rng.choice(
            [make_adversarial_text()] * 5 + [None]
        )

    rows = [
        (conv_id, turn, *make_message())
        for conv_id in [*range(40), None]
        for turn in range(1 + (conv_id or 0) % 9)
    ] + [(50, turn, "assistant", "long " * 20_000 * (turn == 3)) for turn in range(70)]
    actual = parse_formatted_chats(
        chat.format_reply_trees(chat.as_reply_trees(as_docs(rows, TURN_SCHEMA)))
    )
    assert len(actual) == 42
    for (conv_id, _), row in actual.items():
        turns = [
            (role or "", text or "") for key, _, role, text in rows if key == conv_id
        ]
        assert list(map(tuple, row.turns)) == turns
        assert row.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row.formatted.count("<|") == 2 * len(turns)


def test_preserves_leading_byte_order_mark(as_docs):
    texts = ["\ufeffa", "", "\ufeff\ufeff", "\ufffe😀\0"]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    actual = parse_formatted_chats(
        chat.format_reply_trees(chat.as_reply_trees(as_docs(rows, TURN_SCHEMA)))
    )
    assert actual[1, 1].trained == "".join(texts)


def test_applies_loss_mask_to_long_conversation_in_one_pass(spark):
    header = f"{chat.TURN_START}assistant\n"
    text = "é" + "x" * 199
    n_turns = 20_000
    turn = header + text + chat.TURN_END

    def make_span(index):
        start = index * len(turn) + len(header)
        return struct(start.alias("start"), lit(len(text)).alias("length"))

    conversation_df = spark.range(n_turns, n_turns + 1).select(
        repeat(lit(turn), col("id").cast("int")).alias("formatted"),
        transform(sequence(lit(0), col("id") - 1), make_span).alias("loss_mask"),
    )
    start_time = time.monotonic()
    trained_text = conversation_df.select(
        chat.extract_trained_text("formatted", "loss_mask")
    ).first()[0]
    # Scanning from the start of the string for every span would take minutes.
    assert trained_text == text * n_turns and time.monotonic() - start_time < 30


def test_branches_are_ranked_by_mean_score_then_length_then_leaf_id(as_docs):
    tree = [
        (1, None, 1),
        (2, 1, 0),
        (3, 2, 5),
        (4, 1, 3),
        (5, 1, 3),
        (6, 1, 9),
        (7, 1, 0),
    ]
    rows = [
        (1, node, parent, "user", f"m{node}", float(score))
        for node, parent, score in tree
    ]
    actual = parse_formatted_chats(
        chat.format_reply_trees(as_docs(rows, MESSAGE_SCHEMA), branches=4)
    )
    paths = [[turn.text for turn in actual[1, branch].turns] for branch in (1, 2, 3, 4)]
    assert paths == [["m1", "m6"], ["m1", "m2", "m3"], ["m1", "m4"], ["m1", "m5"]]
    assert len(actual) == 4


def test_treats_orphans_as_roots_and_ignores_cycles_and_duplicates(as_docs):
    orphan_edges = [(1, 99), (2, 1), (2, 1), (None, 2)]
    cycle_edges = [(1, 2), (2, 1), (3, 2)]
    rows = [
        (conv_id, node, parent, "assistant", f"m{node}", None)
        for conv_id, edges in enumerate([orphan_edges, cycle_edges, [(1, 1)]], start=1)
        for node, parent in edges
    ]
    messages_df = as_docs(rows, MESSAGE_SCHEMA).withColumns(
        {"tree": lit(0), "formatted": lit(0)}
    )
    actual = parse_formatted_chats(chat.format_reply_trees(messages_df, branches=9))
    assert {key: row.trained for key, row in actual.items()} == {(1, 1): "m1m2"}


def test_preserves_tied_and_duplicate_turns(as_docs):
    rows = [(1, None, "user", "last"), *[(1, 0, "user", text) for text in "aab"]]
    actual = parse_formatted_chats(
        chat.format_reply_trees(chat.as_reply_trees(as_docs(rows, TURN_SCHEMA)))
    )
    texts = [turn.text for turn in actual[1, 1].turns]
    assert sorted(texts[:3]) == ["a", "a", "b"] and texts[3] == "last"


def test_recorded_digests_match_source_turns(spark, recorded_dir):
    turns_df = spark.read.parquet(f"{recorded_dir}/conversations.parquet")
    transcripts = defaultdict(str)
    trained_texts = defaultdict(str)
    for row in turns_df.orderBy("turn").collect():
        transcripts[row.conv_id] += f"{row.role}\n{row.text}\n"
        trained_texts[row.conv_id] += row.text * (row.role == "assistant")
    actual = queries.conversation_digests(turns_df).collect()
    assert len(actual) == len(transcripts)
    for row in actual:
        assert (
            row.turns_sha256
            == hashlib.sha256(transcripts[row.conv_id].encode()).hexdigest()
        )
        assert (
            row.loss_sha256
            == hashlib.sha256(trained_texts[row.conv_id].encode()).hexdigest()
        )


def test_empty_input_returns_no_conversations(as_docs):
    assert queries.conversation_digests(as_docs([], TURN_SCHEMA)).collect() == []


def test_top_branches_of_random_trees_match_brute_force(as_docs):
    rng, rows, expected = random.Random(6), [], {}
    for conv_id in range(25):
        paths, parents = {None: []}, set()
        for node in rng.sample(range(100), rng.randint(1, 30)):
            parent = rng.choice(list(paths)[-4:])
            role = rng.choice(["user", "assistant"])
            rows.append(
                (conv_id, node, parent, role, f"text {node}", float(rng.randrange(3)))
            )
            paths[node] = [*paths[parent], rows[-1]]
            parents.add(parent)
        branches = [path for node, path in paths.items() if node not in parents]
        branches.sort(
            key=lambda p: (-sum(row[5] for row in p) / len(p), -len(p), p[-1][1])
        )
        for rank, path in enumerate(branches[:3], start=1):
            expected[conv_id, rank] = [row[3:5] for row in path]
    actual = parse_formatted_chats(
        chat.format_reply_trees(as_docs(rows, MESSAGE_SCHEMA), branches=3)
    )
    assert {key: list(map(tuple, row.turns)) for key, row in actual.items()} == expected
