"""Detect test items in training texts, including edited or partially paraphrased copies.

Rare item n-grams serve as seeds. When a text matches two of an item's seeds in one diagonal band,
or one long enough exact run, the surrounding passage is verified by word-level local alignment with
the item (Smith and Waterman, 1981). Word comparison ignores case and punctuation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from motionlake.llm.frames import (
    with_lookup_value,
    with_join_hint,
    temp_column_name,
    materialize_table,
    with_struct_fields,
)
from motionlake.llm.seeds import (
    RarityThresholds,
    build_item_seeds,
    extract_normalized_words,
    find_seed_matches,
)
from motionlake.llm.tokens import as_lists, chunk_by_bytes

MATCH, MISMATCH, GAP = 2, -1, -1
# Diagonal band width in words. Seed hits are grouped by the band in which the item would start.
_BAND = 32
_LEAK_TYPE = pa.struct(
    {"similarity": pa.float64(), "first_word": pa.int64(), "end_word": pa.int64()}
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a leak. Alignment length is the score in units of matching words.

    An alignment must reach ``min_similarity`` of the item length or ``long_passage`` words, and
    always at least ``min_words``. Shorter items must match verbatim. One- or two-word items such as
    "Yes." are common in any prose, so they only match texts that contain no other words.

    A verbatim passage of the required length is always detected. An edited one is detected if two
    of its word trigrams meet the ``rarity`` thresholds.
    """

    min_similarity: float = 0.5
    long_passage: int = 20
    min_words: int = 6
    rarity: RarityThresholds = RarityThresholds()

    def enough(self, item_length: int) -> float:
        required_length = max(
            self.min_words, min(self.long_passage, self.min_similarity * item_length)
        )
        return min(required_length, item_length)


def with_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add or replace ``contaminated`` and, for flagged rows, the item that best matches ``text``.

    ``item_id`` identifies the item, ``similarity`` is 1 for an exact copy, and ``first_word`` and
    ``end_word`` (exclusive) give its span, counting only words with a letter or digit. Ties are
    broken by smallest id, then earliest position. Each row is checked independently on its full
    text, with no length limit. Null and empty texts are clean, and empty input gives empty output.
    ``items`` has ``item_id`` and ``text`` and may contain nulls or duplicates. If it is empty, no
    rows are flagged.
    """

    @arrow_udf(from_arrow_type(_LEAK_TYPE))
    def align(item_words: pa.Array, passages: pa.Array, starts: pa.Array) -> pa.Array:
        alignments = [
            _score_passage(
                item.values.to_numpy(), passage.values.to_numpy(), start, rule
            )
            for item, passage, start in zip(item_words, passages, starts.to_pylist())
        ]
        return pa.array(alignments, _LEAK_TYPE)

    # Mark as nondeterministic so Spark does not run the UDF for both the filter and the projection.
    leak = align.asNondeterministic()("words", "passage", "start").alias("leak")
    aligned = find_candidate_passages(docs, items, rule).select("key", "item_id", leak)
    leaks = aligned.select("key", "item_id", "leak.*").where("similarity IS NOT NULL")
    best_match = F.min(struct(-col("similarity"), "item_id", *_LEAK_TYPE.names)).alias(
        "value"
    )
    leak_col = temp_column_name("leak")
    annotated = with_lookup_value(
        docs,
        xxhash64("text"),
        materialize_table(leaks.groupBy("key").agg(best_match), "leaks"),
        leak_col,
    )
    annotated = annotated.withColumn("contaminated", isnotnull(leak_col))
    return with_struct_fields(
        annotated, col(leak_col), ["item_id", *_LEAK_TYPE.names]
    ).drop(leak_col)


def drop_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose text contains a test item and return the rest unchanged."""
    row_col = temp_column_name("row")
    annotated = with_leaks(docs.select(struct("*").alias(row_col), "text"), items, rule)
    return annotated.where("NOT contaminated").select(f"{row_col}.*")


def compute_local_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment's score and its exclusive end position in the text.

    Only one row of the scoring matrix is stored. Gaps within a row use a running maximum.
    """
    gap_costs = -GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    best_score = end = 0
    for word in item:
        diagonal = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        if row[position := row.argmax()] > best_score:
            best_score = int(row[position])
            end = int(position)
    return best_score, end


def find_candidate_passages(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return candidate pairs for alignment. Each row has the text hash ``key``, a ``passage`` of
    word hashes with its ``start`` offset, and an ``item_id`` with that item's ``words``.
    """
    items = items.groupBy("text").agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    items = items.select(xxhash64("text").alias("item"), "item_id", _word_hashes())
    items = materialize_table(items.withColumn("length", F.size("words")), "items")
    seeds = build_item_seeds(items, rule.rarity, rule.enough)
    texts = docs.select(xxhash64("text").alias("key"), "text")
    hits = materialize_table(
        find_seed_matches(texts, items, seeds).distinct(), "seed-hits"
    )

    band = floor((col("place") - col("item_place")) / _BAND) * _BAND
    # Gaps shift an alignment off its diagonal, so pad the window by the item length on both sides.
    start = greatest(col("band") - col("length"), lit(0))
    size = col("band") + _BAND + 2 * col("length") - start
    windows = (
        hits.join(with_join_hint(seeds), "seed")
        .groupBy("key", "item", "length", band.alias("band"))
        .agg(((F.min("seed") < F.max("seed")) | (F.max("run") > 0)).alias("promising"))
        .where("promising")
        .groupBy("key")
        .agg(collect_list(struct("item", start.alias("start"), size.alias("size"))))
        .toDF("key", "windows")
    )

    def with_passage(window: Column) -> Column:
        return window.withField(
            "passage", F.slice("words", window["start"] + 1, window["size"])
        )

    candidate_docs = texts.join(
        with_join_hint(materialize_table(windows, "windows")), "key"
    ).dropDuplicates(["key"])
    passages = candidate_docs.select("key", "windows", _word_hashes())
    passages = passages.select("key", inline(transform("windows", with_passage)))
    # Alignment is CPU-heavy relative to the data size, so repartition to spread the work evenly.
    passages = passages.repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return passages.join(with_join_hint(items), "item").select(
        "key", "start", "passage", "item_id", "words"
    )


def _word_hashes() -> Column:
    @arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        chunks = (
            extract_normalized_words(texts[chunk]) for chunk in chunk_by_bytes(texts)
        )
        return pa.concat_arrays(
            [as_lists(words.hashes(), words.bounds) for words in chunks]
        )

    return hash_words("text").alias("words")


def _score_passage(
    item: np.ndarray, passage: np.ndarray, start: int, rule: LeakRule
) -> tuple:
    score, end = compute_local_alignment(item, passage)
    if score < MATCH * rule.enough(len(item)):
        return None, None, None
    _, length = compute_local_alignment(item[::-1], passage[:end][::-1])
    return score / (MATCH * len(item)), start + end - length, start + end
