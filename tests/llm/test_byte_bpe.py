import os
import random
import sys
from itertools import batched, product

import pytest
import tiktoken
from pyspark.sql.functions import lit

from motionlake.llm import queries
from motionlake.llm.byte_bpe import Vocabulary, with_decoded, with_token_ids
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.llm.dialogues import sha256

SINGLE_BYTE_VOCABULARY = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    )


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    settings = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("under test", **settings).encode_ordinary


def assert_matches_tiktoken(docs, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    actual = with_decoded(with_token_ids(docs, vocabulary), vocabulary).collect()
    assert len(actual) == docs.count()
    for row in actual:
        assert row.token_ids == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_encoding_matches_tiktoken_for_edge_cases_and_long_pretokens(
    as_docs, vocabulary
):
    rng = random.Random(1)
    symbols = [
        *"aab e\n\t'sldé1²中文ж_-=\x00\x1c\x85\xa0\u2028\u0301\U0001f600",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        "".join(rng.choices("etaonsh", k=n))
        for n in [*range(70), 1023, 1024, 1025, 20_000]
    ]
    texts += ["a" * 100_001, " " * 5_000 + "x", "=-" * 9_000, "中文" * 3_000]
    docs = as_docs([*enumerate(texts), *EDGE_CASE_ROWS])
    conflicting_df = docs.withColumns({"token_ids": lit("mine"), "decoded": lit(1)})
    assert_matches_tiktoken(conflicting_df, vocabulary)


def test_pretokenization_matches_tiktoken_for_every_code_point(as_docs):
    # Synthetic vocabulary: a letter or digit merges with the next byte if they share a pre-token.
    pairs = (bytes([first, second]) for first in b"a1" for second in range(256))
    probe_vocabulary = Vocabulary(
        SINGLE_BYTE_VOCABULARY
        | {pair: rank for rank, pair in enumerate(pairs, start=256)}
    )
    characters = map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    texts = [
        "".join(f"a{char}1{char}" for char in batch)
        for batch in batched(characters, 2_000)
    ]
    assert_matches_tiktoken(as_docs([*enumerate(texts)]), probe_vocabulary)


@pytest.mark.parametrize("seed", range(3))
def test_merges_leftmost_lowest_rank_pair_first_with_random_ranks(as_docs, seed):
    # Synthetic vocabulary: a merge can create a lower-rank pair, and some tokens have no merge.
    rng = random.Random(seed)
    candidates = [
        bytes(letters) for n in range(2, 6) for letters in product(b"ab", repeat=n)
    ]
    ranks = {
        token: rank for rank, token in enumerate(rng.sample(candidates, 40), start=256)
    }
    lengths = [rng.randrange(40) for _ in range(300)] + [1500] * 10
    texts = ["".join(rng.choices("aab", k=length)) for length in lengths] + ["a" * 1999]
    assert_matches_tiktoken(
        as_docs([*enumerate(texts)]), Vocabulary(SINGLE_BYTE_VOCABULARY | ranks)
    )


def test_recorded_documents_round_trip_and_are_encoded_once(
    spark, recorded_dir, recorded_docs, vocabulary
):
    encode = make_tiktoken_encoder(vocabulary)
    result_df = queries.token_round_trips(spark, recorded_dir)
    actual = {row.doc_id: tuple(row[1:]) for row in result_df.collect()}
    for doc in recorded_docs:
        ids = encode(doc.text)
        assert actual[doc.doc_id] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(doc.text),
        )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode(") == 1 and "Exchange" not in plan


def test_unknown_ids_decode_to_null_and_empty_input_to_empty_bytes(as_docs):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [300], [0xC3]]
    docs = as_docs([*enumerate(id_lists)], "doc_id long, token_ids array<int>")
    actual = (
        with_decoded(docs, Vocabulary(SINGLE_BYTE_VOCABULARY | {b"hi": 257}))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in actual] == [
        b"hi",
        b"",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_handles_invalid_utf8_and_empty_input(spark, as_docs):
    byte_vocabulary = Vocabulary(SINGLE_BYTE_VOCABULARY)
    invalid_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert (
        bytes(with_token_ids(invalid_df, byte_vocabulary).first().token_ids)
        == "a\ufffd".encode()
    )
    assert with_token_ids(as_docs([(1, None)]), byte_vocabulary).first().token_ids == []
    assert (
        with_decoded(
            with_token_ids(as_docs([]), byte_vocabulary), byte_vocabulary
        ).collect()
        == []
    )


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="capturing"):
        Vocabulary(SINGLE_BYTE_VOCABULARY, "(a)|b")
