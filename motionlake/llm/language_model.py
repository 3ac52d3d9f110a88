"""Text scoring with an n-gram model stored in a log-frequency Bloom filter.

Spark computes exact n-gram counts over the training texts. The quantised counts are stored in a
broadcast filter that each task queries with repeated membership probes, so scoring needs no join.
If the model is too large to broadcast, its rarest entries are looked up in additional shards.

The model is interpolated absolute discounting with a discount of one, on add-half unigrams::

    P(w | h) = weight * (c(hw) - 1) / c(h) + (1 - weight * kept(h) / c(h)) * P(w | shorter h)

where ``kept(h)``, the context's discounted total, is the sum of ``c(hw) - 1`` over the words seen
after ``h``. Singleton n-grams therefore need no storage. A text is tokenised into ASCII-lowercased
words followed by one end token, which also serves as the context of the first word. Null text is
treated as empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from motionlake.llm.bloom import (
    LevelFilter,
    ShardedFilter,
    build_filter,
    build_sharded_filter,
    compute_capacity,
)
from motionlake.llm.frames import (
    with_lookup_value,
    temp_column_name,
    materialize_table,
    with_struct_fields,
)
from motionlake.llm.tokens import (
    GOLDEN_GAMMA,
    as_lists,
    lengths_to_bounds,
    mix64,
    bounds_to_group_ids,
    split_batches,
    chunk_by_bytes,
    split_words,
)

# A count c is quantised to the level floor(log(c + 1) / log(QUANTIZATION_BASE)).
QUANTIZATION_BASE = 1.5
_END_TOKEN_HASH = GOLDEN_GAMMA
# Higher-order n-grams use 40-bit word and context IDs to keep the shuffle small.
_ID_BITS = 40
_ID_MASK = np.uint64(2**_ID_BITS - 1)
_SLICE_BYTES = 4 * 1024 * 1024
_COUNT_COLUMNS = ["context", "word", "count"]


@dataclass(frozen=True)
class NgramCounts:
    """A ``table`` of ``context`` (0 for unigrams), ``word`` and ``count``, plus token totals."""

    table: DataFrame
    order: int
    tokens: int
    distinct: int

    @property
    def unigram_mass(self) -> float:
        """The add-half smoothing denominator, including one out-of-vocabulary token."""
        return self.tokens + 0.5 * (self.distinct + 1)


def count_ngrams(
    docs: DataFrame, order: int = 2, bucket_bytes: int = 8 * 2**20
) -> NgramCounts:
    """Count the n-grams in ``text``. Duplicate rows are each counted.

    Most n-grams are rare, so shuffling one row per n-gram would be slow. They are packed into
    arrays by hash bucket instead, with one bucket per ``bucket_bytes`` of text.
    """
    texts_df = docs.select("text")
    n_buckets = (
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // bucket_bytes + 1
    partial_counts_df = texts_df.mapInArrow(
        lambda batches: _count_batch_ngrams(batches, order, n_buckets),
        "bucket long, context array<long>, word array<long>, count array<long>",
    )
    totals_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _merge_bucket_counts, "context long, word long, count long"
    )
    counts_df = materialize_table(totals_df, "ngrams")
    n_tokens, vocab_size = (
        counts_df.where("context = 0").agg(F.sum("count"), F.count("*")).first()
    )
    return NgramCounts(counts_df, order, n_tokens or 0, vocab_size)


def with_model_scores(
    docs: DataFrame,
    counts: NgramCounts,
    weight: float = 0.5,
    max_filter_bytes: int = 128 * 2**20,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Add or replace ``score``, the log10 probability of each row's full ``text``.

    ``weight`` is the interpolation weight of the longer context and must be below 1. The broadcast
    filter holds the most frequent entries that fit in ``max_filter_bytes``; the rest are stored in
    shards of ``shard_bytes``. At any model size, counts come from filter probes and are never
    underestimated. With no training texts, all scores are 0. Empty input gives empty output.
    """
    entries_df = _build_model_entries(counts)
    level_counts = sorted(entries_df.groupBy("level").count().collect(), reverse=True)
    top_level = level_counts[0]["level"] if level_counts else 0
    capacity = compute_capacity(max_filter_bytes)
    cumulative_sizes = [
        n
        for n in accumulate(level * count for level, count in level_counts)
        if n <= capacity
    ]
    max_shard_level = (
        level_counts[len(cumulative_sizes)]["level"]
        if len(cumulative_sizes) < len(level_counts)
        else 0
    )
    frequent_df = entries_df.where(col("level") > max_shard_level)
    bloom = build_filter(
        frequent_df, max(cumulative_sizes, default=0), top_level, max_filter_bytes
    )

    order = counts.order
    unigram_mass = counts.unigram_mass
    entries_col = temp_column_name("entries")
    if max_shard_level:
        rare_df = entries_df.where(col("level") <= max_shard_level)
        insertions = sum(
            level * count for level, count in level_counts[len(cumulative_sizes) :]
        )
        sharded_filter = build_sharded_filter(
            rare_df, insertions, max_shard_level, shard_bytes
        )
        docs = with_lookup_value(
            docs,
            xxhash64("text"),
            _lookup_shard_levels(docs, sharded_filter, bloom, order),
            entries_col,
        )
    else:
        docs = docs.withColumn(
            entries_col, lit(None).cast("array<struct<key: long, level: int>>")
        )

    @arrow_udf("double")
    def score_texts(texts: pa.Array, shard_entries: pa.Array) -> pa.Array:
        scores = [
            _compute_log_probabilities(
                texts[chunk],
                shard_entries[chunk].flatten(),
                bloom,
                order,
                unigram_mass,
                weight,
            )
            for chunk in chunk_by_bytes(texts, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    return docs.withColumn("score", score_texts("text", entries_col)).drop(entries_col)


def with_unigram_scores(
    docs: DataFrame, counts: NgramCounts, max_broadcast_words: int = 4_000_000
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, using exact counts.

    ``base_score`` is the log10 probability under add-half unigrams, the baseline for the model.
    Frequent words are broadcast, with a count threshold that admits at most
    ``max_broadcast_words``. This removes hot keys from the join that looks up the remaining words.
    """
    unigrams_df = counts.table.where("context = 0").select("word", "count")
    is_frequent = col("count") > counts.tokens // max_broadcast_words
    frequent_words = unigrams_df.where(is_frequent).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (
            frequent_words["word"].to_numpy().view(np.uint64),
            frequent_words["count"].to_numpy(),
        )
    )

    @arrow_udf("n_tokens long, logs double, tail array<long>")
    def lookup_frequent_words(texts: pa.Array) -> pa.Array:
        words, word_counts = broadcast_counts.value
        word_index = pd.Index(words)
        log_counts = np.append(np.log10(word_counts + 0.5), 0)
        results = []
        for chunk in chunk_by_bytes(texts, _SLICE_BYTES):
            (tokens,), bounds = _extract_ngrams(texts[chunk], order=1)
            indices = word_index.get_indexer(tokens.word)[tokens.codes]
            tail_words = as_lists(
                tokens.word[tokens.codes[indices < 0]],
                lengths_to_bounds(indices < 0)[bounds],
            )
            fields = [
                np.diff(bounds),
                np.add.reduceat(log_counts[indices], bounds[:-1]),
                tail_words,
            ]
            results.append(
                pa.StructArray.from_arrays(fields, ["n_tokens", "logs", "tail"])
            )
        return pa.concat_arrays(results)

    row_id_col = temp_column_name("row")
    lookup_col = temp_column_name("seen")
    tail_stats_col = temp_column_name("rest")
    indexed_df = docs.withColumns(
        {
            row_id_col: monotonically_increasing_id(),
            lookup_col: lookup_frequent_words("text"),
        }
    )
    token_counts_df = materialize_table(indexed_df.drop("text"), "token-counts")
    log_count = log10(col("count") + 0.5)
    tail_stats_df = (
        token_counts_df.select(
            row_id_col, explode(col(lookup_col)["tail"]).alias("word")
        )
        .join(unigrams_df.where(~is_frequent), "word")
        .groupBy(row_id_col)
        .agg(
            struct(F.count("*").alias("n"), F.sum(log_count).alias("logs")).alias(
                tail_stats_col
            )
        )
    )
    n_tokens = col(lookup_col)["n_tokens"]
    n_unknown = size(col(lookup_col)["tail"]) - coalesce(
        col(tail_stats_col)["n"], lit(0)
    )
    log_count_sum = col(lookup_col)["logs"] + coalesce(
        col(tail_stats_col)["logs"], lit(0.0)
    )
    base_score = (
        log_count_sum
        + n_unknown * float(np.log10(0.5))
        - n_tokens * float(np.log10(counts.unigram_mass))
    )
    fields = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_unknown,
        "base_score": base_score,
    }
    score_struct = struct(*[value.alias(name) for name, value in fields.items()])
    return with_struct_fields(
        token_counts_df.join(tail_stats_df, row_id_col, "left"), score_struct, fields
    ).drop(row_id_col, lookup_col, tail_stats_col)


class _NgramTable(NamedTuple):
    """Distinct n-grams of one order. ``codes`` maps each token to the n-gram that ends there.

    ``prefix`` and ``suffix`` are the codes of each n-gram's leading and trailing (n-1)-grams. A
    context never extends past the end token that precedes a text. If that leaves too few tokens,
    the prefix is -1 and the context is 0.
    """

    context: np.ndarray
    word: np.ndarray
    codes: np.ndarray
    prefix: np.ndarray | None = None
    suffix: np.ndarray | None = None

    def keys(self) -> np.ndarray:
        return _ngram_key(self.context, self.word)

    def as_contexts(self) -> np.ndarray:
        """Return the n-grams' context IDs for the next order, with a trailing 0 for prefix -1."""
        return np.append(mix64(self.keys()) & _ID_MASK, np.uint64(0))


def _ngram_key(context: np.ndarray, word: np.ndarray | int) -> np.ndarray:
    """Return an n-gram's filter key. Word 0 is reserved for the context's discounted total."""
    return (context << (64 - _ID_BITS)) ^ word


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[list[_NgramTable], np.ndarray]:
    """Return the n-gram tables for orders 1 to ``order`` and the token bounds of each text."""
    words = split_words(texts)
    tokens = np.append(words.vocabulary_hashes(), _END_TOKEN_HASH)
    codes = np.insert(words.codes.astype(np.int64), words.bounds[1:], len(tokens) - 1)
    ngram_tables = [_NgramTable(np.zeros_like(tokens), tokens, codes)]
    has_full_context = np.ones(len(codes), bool)
    is_text_start = np.roll(codes == len(tokens) - 1, 1)
    for _ in range(1, order):
        lower_order = ngram_tables[-1]
        prev_codes = np.where(has_full_context, np.roll(lower_order.codes, 1), -1)
        codes, pairs = pd.factorize(prev_codes << 32 | lower_order.codes)
        prefix, suffix = pairs >> 32, pairs & 0xFFFFFFFF
        context = lower_order.as_contexts()[prefix]
        word = lower_order.word[suffix] & _ID_MASK
        ngram_tables.append(_NgramTable(context, word, codes, prefix, suffix))
        has_full_context = np.roll(has_full_context, 1) & ~is_text_start
    return ngram_tables, words.bounds + np.arange(len(words.bounds))


def _count_batch_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        for ngrams in _extract_ngrams(batch["text"], order)[0]:
            counts = np.bincount(ngrams.codes, minlength=len(ngrams.word))
            valid_indices = np.flatnonzero(
                counts > 0 if ngrams.prefix is None else ngrams.prefix >= 0
            )
            bucket_ids = (mix64(ngrams.keys()[valid_indices]) >> 1).view(
                np.int64
            ) % n_buckets
            columns = _group_by_bucket(
                bucket_ids,
                ngrams.context[valid_indices],
                ngrams.word[valid_indices],
                counts[valid_indices],
            )
            yield pa.record_batch(columns, names=["bucket", *_COUNT_COLUMNS])


def _group_by_bucket(bucket_ids: np.ndarray, *columns: np.ndarray) -> list:
    """Return the distinct bucket IDs, followed by each column grouped into one list per bucket."""
    sort_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(np.diff(bucket_ids[sort_order], prepend=-1))
    bounds = np.append(group_starts, len(sort_order))
    return [
        bucket_ids[sort_order[group_starts]],
        *(as_lists(column[sort_order], bounds) for column in columns),
    ]


def _merge_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one bucket's partial counts incrementally, so frequent n-grams use no extra memory."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["context", "word"], use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        return totals.rename_columns({"count_sum": "count"}).select(_COUNT_COLUMNS)

    pending: list[pa.Table] = []
    for batch in batches:
        if sum(map(len, pending[1:])) > sum(map(len, pending[:1])):
            pending = [sum_counts(pending)]
        pending.append(
            pa.table({name: batch[name].flatten() for name in _COUNT_COLUMNS})
        )
    is_unigram_or_repeated = (pc.field("context") == 0) | (pc.field("count") > 1)
    yield from sum_counts(pending).filter(is_unigram_or_repeated).to_batches()


def _build_model_entries(counts: NgramCounts) -> DataFrame:
    """Return the ``key`` and ``level`` of each n-gram count and each context's discounted total."""
    discount = (col("context") != 0).cast("long")
    discounted_df = counts.table.withColumn("count", col("count") - discount)
    context_totals_df = (
        discounted_df.where("context != 0")
        .groupBy("context")
        .agg(F.sum("count").alias("count"))
    )
    context_totals_df = materialize_table(
        context_totals_df.withColumn("word", lit(0).cast("long")), "contexts"
    )
    return discounted_df.unionByName(context_totals_df).select(
        shiftleft("context", 64 - _ID_BITS).bitwiseXOR(col("word")).alias("key"),
        floor(log(QUANTIZATION_BASE, col("count") + 1)).cast("int").alias("level"),
    )


def _lookup_shard_levels(
    docs: DataFrame, sharded_filter: ShardedFilter, bloom: LevelFilter, order: int
) -> DataFrame:
    """Return the levels that each text needs from the sharded filter, keyed by text hash.

    Every entry in the broadcast filter has a level above the shards' top level. Any key that reads
    at or below that level is therefore looked up, even if a false positive made its level nonzero.
    """
    sharding = sharded_filter.sharding
    top_level = sharded_filter.top_level

    def build_shard_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngram_tables, bounds = _extract_ngrams(batch["text"], order)
            text_keys = batch["text_key"].to_numpy()
            text_ids = bounds_to_group_ids(bounds)
            lookups = [(ngrams.keys(), ngrams.codes) for ngrams in ngram_tables]
            lookups += [
                (_ngram_key(ngrams.as_contexts(), 0), ngrams.codes)
                for ngrams in ngram_tables[:-1]
            ]
            for keys, codes in lookups:
                needs_lookup = (bloom.levels(keys, top_level + 1) <= top_level)[codes]
                pairs = pd.unique(text_ids[needs_lookup] << 32 | codes[needs_lookup])
                lookup_keys = keys[pairs & 0xFFFFFFFF]
                columns = _group_by_bucket(
                    sharding.shard_of(lookup_keys), text_keys[pairs >> 32], lookup_keys
                )
                yield pa.record_batch(columns, names=["shard", "askers", "keys"])

    texts_df = docs.select(xxhash64("text").alias("text_key"), "text")
    requests_df = texts_df.mapInArrow(
        build_shard_requests, "shard long, askers array<long>, keys array<long>"
    )
    shard_entries = collect_set(struct("key", col("level").cast("int").alias("level")))
    return materialize_table(
        sharded_filter.levels(requests_df)
        .groupBy("asker")
        .agg(shard_entries)
        .toDF("key", "value"),
        "levels",
    )


def _compute_log_probabilities(
    texts: pa.Array,
    shard_entries: pa.Array,
    bloom: LevelFilter,
    order: int,
    unigram_mass: float,
    weight: float,
) -> np.ndarray:
    shard_keys, first_indices = np.unique(
        shard_entries.field("key").to_numpy().view(np.uint64), return_index=True
    )
    shard_levels = np.append(shard_entries.field("level").to_numpy()[first_indices], 0)
    # Dequantise each level to the geometric mean of its minimum and maximum counts.
    min_counts = np.ceil(QUANTIZATION_BASE ** np.arange(bloom.top_level + 2)) - 1
    count_by_level = np.sqrt(min_counts[:-1] * (min_counts[1:] - 1))

    def estimate_counts(keys: np.ndarray, probe_mask: np.ndarray) -> np.ndarray:
        keys, estimates = keys[probe_mask], np.zeros(len(keys))
        matched_levels = (
            shard_levels[pd.Index(shard_keys).get_indexer(keys)]
            if len(shard_keys)
            else 0
        )
        estimates[probe_mask] = count_by_level[
            np.maximum(matched_levels, bloom.levels(keys))
        ]
        return estimates

    ngram_tables, bounds = _extract_ngrams(texts, order)
    counts = estimate_counts(
        ngram_tables[0].keys(), np.ones(len(ngram_tables[0].word), bool)
    )
    probability = (counts + 0.5) / unigram_mass
    for lower_order, ngrams in pairwise(ngram_tables):
        # Only probe n-grams whose prefix and suffix occur at least twice; no others are stored.
        context_counts = np.append(counts, 0)
        discounted_totals = estimate_counts(
            _ngram_key(lower_order.as_contexts(), 0), context_counts > 1
        )
        scale = (weight / np.maximum(context_counts, discounted_totals + 1))[
            ngrams.prefix
        ]
        discounted_totals = discounted_totals[ngrams.prefix]
        discounted = np.minimum(
            estimate_counts(
                ngrams.keys(), (discounted_totals > 0) & (counts[ngrams.suffix] > 1)
            ),
            discounted_totals,
        )
        probability = (
            scale * discounted
            + (1 - scale * discounted_totals) * probability[ngrams.suffix]
        )
        counts = discounted + (discounted > 0)
    log_probs = np.log10(np.minimum(probability, 1))
    return np.add.reduceat(log_probs[ngram_tables[-1].codes], bounds[:-1])
