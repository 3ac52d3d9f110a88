"""Seed n-grams used as join keys between corpus passages and the test items they may duplicate.

Two kinds of seed keep the join linear, no matter how much the items overlap:

- **Rare trigrams.** Three words in order, either adjacent or with single-word gaps (skip-grams), so
  a copy still matches if every second word is changed. Each maps to the few items that contain it.
- **Long runs.** Every contiguous run in an item that is long enough to count as a leak on its own,
  regardless of word frequency. One matching item is enough to flag a text, so each maps to one.

Trigram rarity is computed from the test items only, so a passage that leaked into many texts is
still detected.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from motionlake.llm.bloom import LevelFilter, build_filter
from motionlake.llm.frames import join_totals, materialize_table, union_all
from motionlake.llm.tokens import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_bounds,
    bounds_to_group_ids,
    ranges,
    chunk_by_size,
    split_batches,
    split_words,
)

# Offsets of a trigram's second and third words relative to its first.
_TRIPLE_OFFSETS = ((1, 2), (1, 3), (2, 3), (2, 4))
_TRIPLE_SIZE = 3
# Tags added to an n-gram hash to distinguish trigram seeds, run seeds and untagged prefix trigrams.
_AS_TRIPLE, _AS_RUN = np.uint64(1), np.uint64(2)
_FILTER_BYTES = 64 * 2**20
_WORDS_PER_BATCH = 2**18


class RarityThresholds(NamedTuple):
    """A trigram is rare if it occurs in at most ``items`` items and the product of its words'
    relative frequencies in the other items is at most ``chance``.
    """

    items: int = 4
    chance: float = 1e-7


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, keeping only letters and digits and dropping empty words."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    return words.respelled(normalized)


def build_item_seeds(
    items: DataFrame, rarity: RarityThresholds, min_leak_words: Callable[[int], float]
) -> DataFrame:
    """Build the seed index: each ``seed`` with its ``first`` trigram, ``run`` length (0 for a
    trigram seed), source ``item``, item ``length`` and position in the item (``item_place``).

    ``items`` has ``item``, ``item_id`` and the word hashes ``words``. ``min_leak_words`` maps an
    item's length to the number of matching words that counts as a leak.
    """
    schema = "seed long, first long, run long, item long, item_place long"
    ngrams = _with_word_frequencies(items).mapInArrow(
        lambda b: _generate_seed_batches(b, rarity, min_leak_words), schema
    )
    first_position = F.min("item_place").alias("item_place")
    ngrams = ngrams.groupBy("seed", "first", "run", "item").agg(first_position)
    ngrams = materialize_table(
        ngrams.join(items.select("item", "item_id", "length"), "item"), "item-grams"
    )
    trigrams = ngrams.filter("run = 0")
    runs = ngrams.filter("run > 0")
    common = trigrams.groupBy("seed").count().filter(col("count") > rarity.items)
    shortest = F.min(struct("length", "item_id", "item", "item_place")).alias(
        "shortest"
    )
    runs = runs.groupBy("seed", "first", "run").agg(shortest).select("*", "shortest.*")
    seeds = trigrams.join(common, "seed", "anti").unionByName(runs.drop("shortest"))
    return materialize_table(seeds.drop("item_id"), "seeds")


def find_seed_matches(
    texts: DataFrame, items: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return the ``key``, ``seed`` and ``place`` of every seed occurrence in each ``text``.

    A size-capped Bloom filter drops other n-grams before the shuffle, except rare false positives.
    """
    key_dfs = [
        items.select(explode("words")),
        seeds.select("first"),
        seeds.select("seed"),
    ]
    filter_keys = materialize_table(
        union_all(df.toDF("key") for df in key_dfs).distinct(), "seed-keys"
    )
    bloom = build_filter(
        filter_keys.withColumn("level", lit(1)), filter_keys.count(), 1, _FILTER_BYTES
    )
    # Safe to collect: the number of distinct lengths is bounded by the longest run a rule requires.
    run_lengths = {run for (run,) in seeds.select("run").distinct().collect()}

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = extract_normalized_words(batch["text"])
            hashes = words.vocabulary_hashes()
            tokens = _WordHashArray(hashes[words.codes], words.bounds)
            word_mask = tokens.spread(bloom.holds(hashes)[words.codes], True)
            starts, matches = map(
                np.concatenate,
                zip(*_match_known_seeds(tokens, word_mask, bloom, run_lengths)),
            )
            columns = [
                batch["key"].take(tokens.text[starts]),
                matches.view(np.int64),
                tokens.place[starts],
            ]
            yield pa.record_batch(columns, names=["key", "seed", "place"])

    return texts.select("key", "text").mapInArrow(
        match_batches, "key long, seed long, place long"
    )


class _WordHashArray:
    """Flattened word hashes for a batch of texts. One- and two-word texts are padded to three."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        padded_bounds = lengths_to_bounds(
            np.maximum(lengths, _TRIPLE_SIZE * (lengths > 0))
        )
        self._real = ranges(padded_bounds[:-1], lengths)
        self.text = bounds_to_group_ids(padded_bounds)
        self.place = np.arange(padded_bounds[-1]) - padded_bounds[self.text]
        self.room = np.diff(padded_bounds)[self.text] - self.place
        self.hashes = self.spread(hashes, 0)

    def spread(self, word_values: np.ndarray, fill_value: float) -> np.ndarray:
        values = np.full(
            len(self.text) + _TRIPLE_OFFSETS[-1][-1], fill_value, word_values.dtype
        )
        values[self._real] = word_values
        return values

    def triples(
        self, offsets: tuple[int, int], word_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and hashes of trigrams whose words all pass the mask. Hashes ignore gaps."""
        is_valid = self.room > offsets[-1]
        for offset in (0, *offsets):
            is_valid &= word_mask[offset : offset + len(is_valid)]
        starts = np.flatnonzero(is_valid)
        first, second, third = (
            self.hashes[starts + offset] for offset in (0, *offsets)
        )
        return starts, (first * GOLDEN_GAMMA + second) * GOLDEN_GAMMA + third

    def runs(
        self, starts: np.ndarray, prefix_hashes: np.ndarray, max_length: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, the indices of trigrams that start such a run, and the run hashes."""
        indices = np.arange(len(starts))
        run_hashes = prefix_hashes
        for length in range(_TRIPLE_SIZE, max_length + 1):
            yield length, indices, run_hashes
            can_extend = self.room[starts[indices]] > length
            indices = indices[can_extend]
            run_hashes = (
                run_hashes[can_extend] * GOLDEN_GAMMA
                + self.hashes[starts[indices] + length]
            )


def _with_word_frequencies(items: DataFrame) -> DataFrame:
    """Return each item's ``words`` and ``shares`` (other items with the word / total words)."""
    total_words = items.agg(F.sum("length")).first()[0] or 1
    exploded = items.select("item", posexplode("words").alias("place", "word"))
    freqs = exploded.groupBy("word").agg(
        ((count_distinct("item") - 1) / total_words).alias("share")
    )
    sorted_words = sort_array(collect_list(struct("place", "word", "share"))).alias(
        "all"
    )
    grouped = join_totals(exploded, freqs, ["word"]).groupBy("item").agg(sorted_words)
    return grouped.select("item", "all.word", "all.share").toDF(
        "item", "words", "shares"
    )


def _generate_seed_batches(
    batches: Iterator[pa.RecordBatch],
    rarity: RarityThresholds,
    min_leak_words: Callable[[int], float],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            batch["words"].value_lengths().to_numpy(), _WORDS_PER_BATCH
        ):
            items, lengths = (
                batch[chunk],
                batch["words"][chunk].value_lengths().to_numpy(),
            )
            tokens = _WordHashArray(
                items["words"].flatten().to_numpy().view(np.uint64),
                lengths_to_bounds(lengths),
            )
            freqs = tokens.spread(items["shares"].flatten().to_numpy(), 0)
            run_lengths = np.array(
                [
                    max(math.ceil(min_leak_words(n)), _TRIPLE_SIZE)
                    for n in lengths.tolist()
                ]
            )
            for starts, seeds, prefix_hashes, run_length in _select_item_seeds(
                tokens, freqs, rarity.chance, run_lengths
            ):
                hashes = [seeds.view(np.int64), prefix_hashes.view(np.int64)]
                locations = [
                    items["item"].take(tokens.text[starts]),
                    tokens.place[starts],
                ]
                names = ["seed", "first", "run", "item", "item_place"]
                yield pa.record_batch(
                    [*hashes, np.full(len(starts), run_length), *locations], names=names
                )


def _select_item_seeds(
    tokens: _WordHashArray,
    freqs: np.ndarray,
    max_probability: float,
    run_lengths: np.ndarray,
) -> Iterator[tuple]:
    word_mask = np.ones(len(freqs), bool)
    for offsets in _TRIPLE_OFFSETS:
        starts, hashes = tokens.triples(offsets, word_mask)
        is_rare = (
            freqs[starts] * freqs[starts + offsets[0]] * freqs[starts + offsets[1]]
            <= max_probability
        )
        yield starts[is_rare], hashes[is_rare] + _AS_TRIPLE, hashes[is_rare], 0
    starts, hashes = tokens.triples(_TRIPLE_OFFSETS[0], word_mask)
    for length, indices, run_hashes in tokens.runs(starts, hashes, run_lengths.max()):
        is_seed = run_lengths[tokens.text[starts[indices]]] == length
        yield starts[indices[is_seed]], run_hashes[is_seed] + _AS_RUN, hashes[
            indices[is_seed]
        ], length


def _match_known_seeds(
    tokens: _WordHashArray,
    word_mask: np.ndarray,
    bloom: LevelFilter,
    run_lengths: set[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def apply_filter(
        starts: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = bloom.holds(keys)
        return starts[is_match], keys[is_match]

    trigrams = [
        apply_filter(*tokens.triples(offsets, word_mask)) for offsets in _TRIPLE_OFFSETS
    ]
    yield from (
        apply_filter(starts, hashes + _AS_TRIPLE) for starts, hashes in trigrams
    )
    starts, hashes = trigrams[0]
    for length, indices, run_hashes in tokens.runs(
        starts, hashes, max(run_lengths, default=0)
    ):
        if length in run_lengths:
            yield apply_filter(starts[indices], run_hashes + _AS_RUN)
