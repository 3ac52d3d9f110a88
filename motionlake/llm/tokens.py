"""Vectorized NumPy tokenization and n-gram hashing for batches of text inside Spark tasks.

Words and n-grams are identified by 64-bit hashes. Text is processed a few megabytes at a time, so
a task's memory use scales with its longest text rather than its total input.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 * 1024 * 1024
# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the given vocabulary, dropping words that map to an empty string."""
        non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary, self.codes[non_empty], lengths_to_bounds(non_empty)[self.bounds]
        )


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = pc.dictionary_encode(tokens.flatten())
    bounds = lengths_to_bounds(pc.list_value_length(tokens).to_numpy())
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)
    return words.respelled(words.vocabulary)


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``sizes``, each summing to about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_bounds(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(sizes)])
    # Workers are reused across tasks and would otherwise retain the memory used for these chunks.
    pa.default_memory_pool().release_unused()


def chunk_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Chunk ``texts`` into consecutive slices of about ``target_bytes``, never splitting a text."""
    return chunk_by_size(byte_sizes(texts), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in chunk_by_bytes(batch["text"], target_bytes)
        )


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes in a flat array, plus per-text bounds.

    A text with fewer than ``n`` words forms a single n-gram. A text with no words has none.
    """
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that n-grams do not cross text boundaries.
    starts = words.bounds[:-1] + (n - 1) * np.arange(len(lengths))
    padded = np.zeros(len(words.codes) + (n - 1) * (len(lengths) + 1), np.uint64)
    padded[ranges(starts, lengths)] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(lengths - n + 1, lengths > 0)
    ngrams = mix64(rolling_hashes[ranges(starts, counts)])
    bounds = lengths_to_bounds(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        ngrams[start:end].sort()
    distinct_mask = np.ones(len(ngrams), bool)
    distinct_mask[1:] = ngrams[1:] != ngrams[:-1]
    distinct_mask[bounds[:-1][counts > 0]] = True
    return ngrams[distinct_mask], lengths_to_bounds(distinct_mask)[bounds]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the last group's end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert grouped hashes to Arrow lists of signed int64, matching Spark's long type."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values.view(np.int64))
