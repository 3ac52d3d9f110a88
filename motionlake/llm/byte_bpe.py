"""Byte-level BPE: encode text to token ids using a merge ranks file, and decode ids to bytes.

Text is pre-tokenized into pieces by a regex, and each distinct piece is encoded once per chunk of a
few megabytes. Pieces are bucketed by length into padded matrices, one piece per row. Each iteration
merges the leftmost lowest-rank pair in every row and shifts the rest left; only the two pairs
adjacent to the new token need a new hash table lookup. Rows with no merges left are removed.
"""

import base64
import sys
from collections.abc import Iterator, Mapping
from functools import cache, reduce
from operator import iadd
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from motionlake.llm.text import null_to_empty
from motionlake.llm.tokens import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    bounds_to_group_ids,
    ranges,
    chunk_by_size,
    chunk_by_bytes,
)

# Matches contractions, then letters, digits or symbols with any leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = np.int32(2**31 - 1)
# Matrix width of each length bucket. Longer pieces are merged individually.
_PADDED_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_IDS_PER_SLICE = 2**18
# A code point that no version of Unicode will assign.
_UNASSIGNED_CHAR = "\U0010ffff"


class _PairRankTable:
    """Linear-probing hash table that maps a pair of token ids to the merged token's rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._ranks = np.full(2**self._bits, _NO_TOKEN)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hashed(left.ravel(), right.ravel())
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] = self._next(slots[probing])
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


@cache
def _find_unsupported_characters() -> str:
    """Return letters and digits known to ``regex`` but newer than Arrow's Unicode version."""
    regex_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode))))
    )
    in_arrow = pc.or_(pc.utf8_is_alpha(regex_chars), pc.utf8_is_numeric(regex_chars))
    return "".join(regex_chars.filter(pc.invert(in_arrow)).to_pylist())


class Vocabulary:
    """BPE tokens, their ranks (which are also their ids) and the pre-tokenization pattern.

    Every single byte must be a token. The pattern must have no capturing groups, and a text only
    round-trips if the matches cover all of it. Letter and digit classes follow Arrow's Unicode
    version. Newer characters are treated as unassigned, as they are in tiktoken.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([value]) for value in range(256)]
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) < len(ranks) or not all(
            byte in ranks for byte in single_bytes
        ):
            raise ValueError(
                "a vocabulary needs all 256 bytes, and a rank of its own per token"
            )
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must have no capturing group")
        self.pattern = pattern
        self.unassigned = _find_unsupported_characters()
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs = _PairRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. Only the driver reads it."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` with the encoding of each row's full ``text``.

    Special tokens are encoded as ordinary text. Null and empty texts produce no ids, and invalid
    UTF-8 is replaced with U+FFFD. On a rank tie, the leftmost pair is merged. Texts and pieces have
    no length limit. All rows are preserved, including duplicates, and empty input gives empty
    output. There is no shuffle, and only the vocabulary is broadcast.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _encode(texts[chunk], broadcast_vocab.value)
                for chunk in chunk_by_bytes(texts)
            )

    # Mark as nondeterministic so Spark does not re-encode for each Python UDF that reads the ids.
    encode_once = encode.asNondeterministic()
    return docs.withColumn(
        "token_ids", encode_once(make_valid_utf8(null_to_empty("text")))
    )


def with_decoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from each row's ``token_ids``.

    The output is binary because the ids may end mid-character. A null array is treated as empty;
    an array containing a null or unknown id decodes to null. All rows are preserved.
    """
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            chunks = chunk_by_size(_list_lengths(id_lists), _IDS_PER_SLICE)
            yield from (
                _decode(id_lists[chunk], broadcast_tokens.value) for chunk in chunks
            )

    return docs.withColumn("decoded", decode("token_ids"))


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    tokens_per_row = pa.LargeListArray.from_arrays(
        lengths_to_bounds(_list_lengths(id_lists)), token_bytes
    )
    return pc.binary_join(tokens_per_row, pa.scalar(b"", tokens.type)).cast(pa.binary())


def _pretokenize(texts: pa.Array, vocabulary: Vocabulary) -> list[list[str]]:
    """Split each text into pieces, matching unsupported characters as a placeholder."""
    pattern = regex.compile(vocabulary.pattern)
    strings = texts.to_pylist()
    pieces_per_text = [pattern.findall(text, concurrent=False) for text in strings]
    placeholders = dict.fromkeys(map(ord, vocabulary.unassigned), _UNASSIGNED_CHAR)
    for row in _find_texts_containing(texts, list(placeholders)):
        matches = pattern.finditer(strings[row].translate(placeholders))
        pieces_per_text[row] = [strings[row][slice(*match.span())] for match in matches]
    return pieces_per_text


def _find_texts_containing(texts: pa.Array, code_points: list[int]) -> list[int]:
    """Return indices of texts containing any of ``code_points``, which must be sorted ascending."""
    if not code_points:
        return []
    runs = np.split(np.array(code_points), np.flatnonzero(np.diff(code_points) > 1) + 1)
    char_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, f"[{char_ranges}]")
    ).to_pylist()


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pieces_per_text = _pretokenize(texts, vocabulary)
    pieces = pc.dictionary_encode(
        pa.array(reduce(iadd, pieces_per_text, []), pa.large_string())
    )
    ids = _encode_pieces(pieces.dictionary.cast(pa.large_binary()), vocabulary).take(
        pieces.indices
    )
    text_bounds = lengths_to_bounds(
        np.fromiter(map(len, pieces_per_text), np.int64, len(pieces_per_text))
    )
    return pa.ListArray.from_arrays(ids.offsets.take(text_bounds), ids.values)


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece by overwriting its byte ids in place, then strip the trailing padding."""
    lengths = pc.binary_length(pieces).to_numpy()
    bounds = lengths_to_bounds(lengths)
    ids = vocabulary.byte_ids[
        np.frombuffer(pieces.buffers()[2] or b"", np.uint8, bounds[-1])
    ]

    # A piece in the vocabulary maps directly to its id, even if no merge sequence produces it.
    piece_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(_NO_TOKEN).to_numpy()
    is_token = piece_ids != _NO_TOKEN
    ids[is_token[bounds_to_group_ids(bounds)]] = _NO_TOKEN
    ids[bounds[:-1][is_token]] = piece_ids[is_token]

    buckets = np.where(is_token, -1, np.searchsorted(_PADDED_WIDTHS, lengths))
    for bucket, width in enumerate(_PADDED_WIDTHS):
        piece_indices = np.flatnonzero(buckets == bucket)
        positions = ranges(bounds[piece_indices], lengths[piece_indices])
        mask = np.arange(width) < lengths[piece_indices, None]
        matrix = np.full(mask.shape, _NO_TOKEN)
        matrix[mask] = ids[positions]
        ids[positions] = _merge_rows(matrix, vocabulary.pairs)[mask]
    for piece_idx in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
        row = ids[bounds[piece_idx] : bounds[piece_idx + 1]]
        merged = _merge_long_row(row.copy(), vocabulary.pairs)
        row[: len(merged)], row[len(merged) :] = merged, _NO_TOKEN

    is_valid = ids != _NO_TOKEN
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_bounds(is_valid)[bounds], pa.int32()), ids[is_valid]
    )


def _merge_rows(matrix: np.ndarray, pairs: _PairRankTable) -> np.ndarray:
    """Apply all BPE merges to the padded rows. Each iteration shrinks the matrix by one column."""
    result = np.full_like(matrix, _NO_TOKEN)
    rows = np.arange(len(matrix))
    # Pad both ends so that every token has two neighbours.
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_TOKEN)
    ranks = pairs.ranks(ids[:, :-1], ids[:, 1:])
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        token = ranks[np.arange(len(rows)), merge_pos]
        finished = token == _NO_TOKEN
        if finished.any():
            result[rows[finished], : ids.shape[1] - 2] = ids[finished, 1:-1]
            active = np.flatnonzero(~finished)
            rows = rows[active]
            merge_pos = merge_pos[active]
            token = token[active]
            ids = ids.take(active, axis=0)
            ranks = ranks.take(active, axis=0)

        before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
        ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_idx = np.arange(len(rows))
        ids[row_idx, merge_pos] = token
        ranks[row_idx, merge_pos - 1] = pairs.ranks(ids[row_idx, merge_pos - 1], token)
        ranks[row_idx, merge_pos] = pairs.ranks(token, ids[row_idx, merge_pos + 1])
    return result


def _merge_long_row(row: np.ndarray, pairs: _PairRankTable) -> np.ndarray:
    """Apply all BPE merges to one very long row, for which ``_merge_rows`` would be quadratic.

    Sequential BPE merges the lowest-rank pairs from left to right until a merge creates a pair of
    even lower rank. Those merges are batched into a single step here.
    """
    ids = np.pad(row, 1, constant_values=_NO_TOKEN)
    ranks = pairs.ranks(ids[:-1], ids[1:])
    while (min_rank := ranks.min()) != _NO_TOKEN:
        positions = np.flatnonzero(ranks == min_rank)
        # Where pairs overlap, as in "aaaa", merge every other one.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-1) > 1, positions, 0)
        )
        positions = positions[(positions - run_starts) % 2 == 0]
        token = np.full(len(positions), min_rank)
        left = np.where(np.diff(positions, prepend=-2) == 2, token, ids[positions - 1])
        creates_lower_rank = (
            np.minimum(pairs.ranks(left, token), pairs.ranks(token, ids[positions + 2]))
            < min_rank
        )
        if creates_lower_rank.any():
            positions = positions[: creates_lower_rank.argmax() + 1]

        ids[positions] = min_rank
        ids = np.delete(ids, positions + 1)
        ranks = np.delete(ranks, positions + 1)
        positions -= np.arange(len(positions))
        adjacent = np.concatenate([positions - 1, positions])
        ranks[adjacent] = pairs.ranks(ids[adjacent], ids[adjacent + 1])
    return ids[1:-1]
