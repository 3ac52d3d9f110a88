"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007), built in Spark and broadcast.

A key of level ``n`` is inserted once for each level from 1 to ``n``. A lookup probes successive
levels until the first miss, so it never underestimates and only overestimates on a false positive.
A filter too large to broadcast is kept as a sharded table, and keys are shuffled to their shard.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor, shiftrightunsigned

from motionlake.llm.frames import materialize_table
from motionlake.llm.tokens import GOLDEN_GAMMA, mix64, ranges

# Gives a false positive rate of 0.1-0.2% per probe.
_BITS_PER_INSERTION = 16
# Segment size in 64-bit words. Each key maps to one segment, so tasks can build them independently.
_SEGMENT_WORDS = 2**12
_SEGMENT_BYTES = 8 * _SEGMENT_WORDS
_SEGMENT_INSERTIONS = 8 * _SEGMENT_BYTES // _BITS_PER_INSERTION
# Precomputed masks of five random bits each, so a probe does not have to generate every bit.
_BIT_MASKS = np.bitwise_or.reduce(
    np.uint64(1) << (mix64(np.arange(5 * 2**12, dtype=np.uint64)) >> 58).reshape(5, -1)
)
# One odd multiplier per level, giving each level its own hash function.
_MULTIPLIERS = mix64(np.arange(256, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


class LevelFilter(NamedTuple):
    segments: Broadcast
    top_level: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Test each unsigned 64-bit key for membership."""
        return self.levels(keys, up_to=1) > 0

    def levels(self, keys: np.ndarray, up_to: int | None = None) -> np.ndarray:
        """Return each key's level, or 0 if the key is not in the filter."""
        table = self.segments.value
        return _probe(
            table, _segment_index(keys, len(table)), keys, up_to or self.top_level
        )


class ShardLayout(NamedTuple):
    """Partitioning of a filter's segments into shards."""

    segments: int
    per_shard: int

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return _segment_index(keys, self.segments) // self.per_shard


class ShardedFilter(NamedTuple):
    segments: DataFrame
    sharding: ShardLayout
    top_level: int

    def levels(self, queries: DataFrame) -> DataFrame:
        """Return ``asker``, ``key`` and ``level`` for each queried key found in the filter.

        Each query has a ``shard`` and the equal-length arrays ``askers`` and ``keys``. A task loads
        one shard at a time and streams that shard's queries against it.
        """
        (num_segments, per_shard), top_level = self.sharding, self.top_level

        def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*batch.columns))
            for _, shard_rows in groupby(rows, key=lambda row: row[0].as_py()):
                table = np.zeros(
                    (min(per_shard, num_segments), _SEGMENT_WORDS), np.uint64
                )
                for _, segment, words, requester_ids, query_keys in shard_rows:
                    if segment.is_valid:
                        table[segment.as_py() % per_shard] = np.frombuffer(
                            words.as_py(), np.uint64
                        )
                        continue
                    keys = query_keys.values.to_numpy().view(np.uint64)
                    levels = _probe(
                        table,
                        _segment_index(keys, num_segments) % per_shard,
                        keys,
                        top_level,
                    )
                    columns = {
                        "asker": requester_ids.values,
                        "key": query_keys.values,
                        "level": levels,
                    }
                    yield pa.record_batch(columns).filter(levels > 0)

        shard = floor(col("segment") / per_shard).alias("shard")
        return (
            self.segments.select(shard, "segment", "words")
            .unionByName(
                queries.select("shard", "askers", "keys"), allowMissingColumns=True
            )
            .repartition("shard")
            .sortWithinPartitions("shard", asc_nulls_last("segment"))
            .mapInArrow(probe_shards, "asker long, key long, level long")
        )


def compute_capacity(max_bytes: int) -> int:
    """Return the insertion capacity of the largest filter that fits in ``max_bytes``."""
    max_segments = max_bytes // _SEGMENT_BYTES
    return ((max_segments - 1) | 1) * _SEGMENT_INSERTIONS if max_segments else 0


def build_filter(
    entries: DataFrame, num_insertions: int, top_level: int, max_bytes: int
) -> LevelFilter:
    """Build a filter from ``key`` (long) and ``level`` rows whose levels sum to ``num_insertions``.

    The size is capped at ``max_bytes``. Exceeding the capacity raises the false positive rate.
    """
    num_segments = _segment_count(min(num_insertions, compute_capacity(max_bytes)))
    table = np.zeros((num_segments, _SEGMENT_WORDS), np.uint64)
    for row in _build_segments(entries, num_segments).collect():
        table[row.segment] = np.frombuffer(row.words, np.uint64)
    return LevelFilter(entries.sparkSession.sparkContext.broadcast(table), top_level)


def build_sharded_filter(
    entries: DataFrame, num_insertions: int, top_level: int, shard_bytes: int
) -> ShardedFilter:
    """Build a filter with no size cap, split into shards of about ``shard_bytes``."""
    num_segments = _segment_count(num_insertions)
    layout = ShardLayout(num_segments, max(shard_bytes // _SEGMENT_BYTES, 1))
    return ShardedFilter(
        materialize_table(_build_segments(entries, num_segments), "filter"),
        layout,
        top_level,
    )


def _segment_count(num_insertions: int) -> int:
    """Return the segment count, made odd to avoid skew from keys with trailing zero bits."""
    return -(-num_insertions // _SEGMENT_INSERTIONS) | 1


def _build_segments(entries: DataFrame, num_segments: int) -> DataFrame:
    segment = (shiftrightunsigned("key", 1) % num_segments).alias("segment")
    by_segment = entries.select("key", "level", segment).groupBy("segment")
    return by_segment.applyInArrow(_build_segment, "segment long, words binary")


def _segment_index(keys: np.ndarray, num_segments: int) -> np.ndarray:
    return (keys >> 1).view(np.int64) % num_segments


def _probe(
    table: np.ndarray, rows: np.ndarray, keys: np.ndarray, top_level: int
) -> np.ndarray:
    """Look up each key's level. ``rows`` gives the index of each key's segment in ``table``."""
    words = table.reshape(-1)
    hashes = mix64(keys)
    offsets = rows * _SEGMENT_WORDS
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    for level in range(1, top_level + 1):
        first_idx, first_mask, second_idx, second_mask = _bits(
            hashes, _MULTIPLIERS[level]
        )
        missing = first_mask & ~words.take(offsets + first_idx)
        missing |= second_mask & ~words.take(offsets + second_idx)
        hits = np.flatnonzero(missing == 0)
        active = active.take(hits)
        hashes = hashes.take(hits)
        offsets = offsets.take(hits)
        levels[active] = level
    return levels


def _build_segment(entries: pa.Table) -> pa.Table:
    levels = entries["level"].to_numpy().astype(np.int64)
    hashes = np.repeat(mix64(entries["key"].to_numpy().view(np.uint64)), levels)
    first_idx, first_mask, second_idx, second_mask = _bits(
        hashes, _MULTIPLIERS[ranges(np.ones_like(levels), levels)]
    )
    words = np.zeros(_SEGMENT_WORDS, np.uint64)
    np.bitwise_or.at(words, first_idx, first_mask)
    np.bitwise_or.at(words, second_idx, second_mask)
    return pa.table({"segment": entries["segment"][:1], "words": [words.tobytes()]})


def _bits(hashes: np.ndarray, multiplier: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the index and bit mask of both words an insertion sets. They share a cache line."""
    hash_bits = ((hashes * multiplier) >> 25).view(np.int64)
    first_idx = hash_bits >> 27
    second_idx = first_idx ^ ((hash_bits >> 24) & 7 | 1)
    return (
        first_idx,
        _BIT_MASKS.take((hash_bits >> 12) & 4095),
        second_idx,
        _BIT_MASKS.take(hash_bits & 4095),
    )
