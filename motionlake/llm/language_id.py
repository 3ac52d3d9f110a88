"""Language identification with span-level labels for mixed-language texts.

Each word is scored against each language using character n-grams, and languages that do not use
the word's script are excluded. Viterbi decoding then finds the highest-scoring label sequence,
with a penalty for every language switch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod, struct, xxhash64

from motionlake.llm.frames import (
    with_lookup_value,
    temp_column_name,
    materialize_table,
    with_struct_fields,
)
from motionlake.llm.tokens import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    byte_sizes,
    bounds_to_group_ids,
    ranges,
    split_batches,
    chunk_by_size,
    split_words,
)

UNDETERMINED = "und"

# (first code point, script) for each range of Unicode blocks.
_SCRIPT_RANGES = [
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "other Indic"),
    (0x0B80, "Tamil"),
    (0x0C00, "other Indic"),
    (0x0E00, "Thai"),
    (0x0E80, "other"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3100, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xD800, "other"),
    (0x20000, "Han"),
]
_SCRIPTS = list(dict.fromkeys(script for _, script in _SCRIPT_RANGES))
_RANGE_STARTS = np.array([start for start, _ in _SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([_SCRIPTS.index(script) for _, script in _SCRIPT_RANGES])
# A script is allowed for a language if at least this fraction of its training words use it.
_MIN_SCRIPT_SHARE = 0.01

_MAX_NGRAM_LENGTH = 5
_SMOOTHING = 0.1
# Maximum per-word penalty, in nats, for a language that allows the word's script.
_MAX_WORD_PENALTY = 6.0
_EXCLUSION_PENALTY = 1000.0
# Texts are chunked so that text bytes times the number of languages stays below this limit.
_WORK_BUFFER_BYTES = 8 * 2**20
# Number of distinct words per feature extraction batch.
_WORD_BATCH_SIZE = 8192


class LanguageModel(NamedTuple):
    """Fitted model. ``tables`` holds n-gram weights, allowed scripts and log priors by language."""

    languages: list[str]
    tables: Broadcast


def fit_languages(
    docs: DataFrame,
    docs_per_language: int = 5000,
    buckets: int = 2**18,
    max_weights: int = 2**24,
) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` of the rows where both are non-null.

    Languages with more than ``docs_per_language`` rows are downsampled by text hash to about that
    many. Duplicate texts are sampled together and counted once, so a large group of duplicates
    cannot inflate the sample or dominate its language.

    N-grams are hashed into ``buckets``, each with one weight per language. The model is broadcast,
    so it is capped at ``max_weights``: by default, the bucket count shrinks above 64 languages.
    """
    labelled_df = docs.select("text", "lang").dropna()
    doc_counts_df = materialize_table(
        labelled_df.groupBy("lang").count().toDF("key", "value"), "languages"
    )
    docs_by_language = dict(sorted(doc_counts_df.collect()))
    languages = list(docs_by_language)
    buckets = min(buckets, max_weights // max(len(languages), 1))
    sample_df = with_lookup_value(
        labelled_df, col("lang"), doc_counts_df, "rows"
    ).filter(pmod(xxhash64("text"), "rows") < docs_per_language)
    totals = (
        sample_df.select("text", "lang")
        .distinct()
        .mapInArrow(
            lambda batches: _count_features(batches, languages, buckets),
            "language int, feature long, count double",
        )
        .groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    feature_counts = np.zeros((buckets + len(_SCRIPTS), len(languages)))
    feature_counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = (
        totals["count"].to_numpy()
    )
    ngram_counts = feature_counts[:buckets]
    script_counts = feature_counts[buckets:]

    weights = np.log(
        (ngram_counts + _SMOOTHING) / (ngram_counts.sum(axis=0) + _SMOOTHING * buckets)
    )
    # N-grams unseen in every language, and the trailing padding bucket, get zero weight.
    weights[~ngram_counts.any(axis=1)] = 0
    weights = np.vstack([weights / _MAX_NGRAM_LENGTH, np.zeros(len(languages))]).astype(
        np.float32
    )
    allowed_scripts = (script_counts > 0) & (
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    )
    allowed_scripts[~allowed_scripts.any(axis=1)] = True
    doc_counts = np.array(list(docs_by_language.values()), float)
    tables = (weights, allowed_scripts, np.log(doc_counts / doc_counts.sum()))
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(tables))


def with_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``spans``, using only each row's full ``text``.

    ``spans`` covers every word with entries of ``lang``, ``first_word`` and ``end_word``
    (exclusive). ``lang_pred`` is the language whose spans contain the most letters, with ties
    broken alphabetically. ``score``, from 0 to 1, is its fraction of the letters times the
    confidence for those words. Null texts and texts without letters get ``und``, score 0 and no
    spans, as does every text if the model has no languages. ``switch_penalty`` is in nats.
    """
    max_chunk_bytes = _WORK_BUFFER_BYTES // max(len(model.languages), 4)

    @arrow_udf(
        "lang_pred string, score double,"
        " spans array<struct<lang: string, first_word: long, end_word: long>>"
    )
    def predict_languages(texts: pa.Array) -> pa.Array:
        # Chunk texts by similar length, since Viterbi runs one step per word of the longest text.
        sizes = byte_sizes(texts)
        sort_order = np.argsort(sizes)
        chunks = (
            texts.take(sort_order[chunk])
            for chunk in chunk_by_size(sizes[sort_order], max_chunk_bytes)
        )
        predictions = pa.concat_arrays(
            [_identify_languages(chunk, model, switch_penalty) for chunk in chunks]
        )
        return predictions.take(np.argsort(sort_order))

    return with_struct_fields(
        docs, predict_languages("text"), ["lang_pred", "score", "spans"]
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose language score is at least ``min_score``.

    If the model has no languages, keep every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    row_col = temp_column_name("row")
    scored_df = with_languages(docs.select(struct("*").alias(row_col), "text"), model)
    return scored_df.filter(col("score") >= min_score).select(f"{row_col}.*")


def viterbi_decode(
    scores: np.ndarray,
    bounds: np.ndarray,
    log_priors: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return the best label sequence for each text, given per-word, per-label ``scores``.

    All texts are decoded in lockstep, longest first, so each step is a few vectorised operations.
    """
    lengths = np.diff(bounds)
    length_order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[length_order], -np.arange(lengths.max(initial=0))
    )
    step_bounds = lengths_to_bounds(n_active)
    word_indices = bounds[length_order][
        ranges(np.zeros_like(n_active), n_active)
    ] + bounds_to_group_ids(step_bounds)
    trellis = scores.take(word_indices, axis=0)
    step_ranges = list(zip(step_bounds[:-1].tolist(), step_bounds[1:].tolist()))

    # Path scores are relative to the best, so a score clipped to -switch_penalty marks a switch.
    path_scores = np.tile(
        (log_priors - log_priors.max()).astype(scores.dtype), (len(lengths), 1)
    )
    for start, end in step_ranges:
        step_scores = (
            np.maximum(path_scores[: end - start], -switch_penalty) + trellis[start:end]
        )
        path_scores = trellis[start:end] = step_scores - step_scores.max(
            axis=1, keepdims=True
        )

    best_labels = trellis.argmax(axis=1)
    row_indices = np.arange(len(word_indices))
    path = best_labels.copy()
    next_labels = best_labels[:0]
    for start, end in reversed(step_ranges):
        continuing_rows = slice(start, start + len(next_labels))
        keeps_label = (
            trellis[row_indices[continuing_rows], next_labels] >= -switch_penalty
        )
        np.copyto(path[continuing_rows], next_labels, where=keeps_label)
        next_labels = path[start:end]
    labels = np.empty_like(path)
    labels[word_indices] = path
    return labels


class _WordFeatures(NamedTuple):
    """Letter counts, scripts and n-gram buckets (from offset ``start``) for each distinct word."""

    letters: np.ndarray
    script: np.ndarray
    start: np.ndarray
    grams: list[np.ndarray]


def _extract_word_features(vocabulary: pa.Array, buckets: int) -> _WordFeatures:
    normalized = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"\PL+", "")
    letter_counts = pc.utf8_length(normalized).to_numpy().astype(np.int64)
    bounds = lengths_to_bounds(letter_counts + 2)
    padded = "".join(f" {word} " for word in normalized.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(
        f"{padded}{' ' * _MAX_NGRAM_LENGTH}".encode("utf-32-le"), np.uint32
    )
    remaining_chars = np.repeat(
        bounds[1:] * (letter_counts > 0), letter_counts + 2
    ) - np.arange(bounds[-1])

    ngram_buckets = []
    rolling_hash = np.zeros(bounds[-1], np.uint64)
    for shift in range(_MAX_NGRAM_LENGTH):
        rolling_hash = (
            rolling_hash + code_points[shift : shift + len(rolling_hash)]
        ) * GOLDEN_GAMMA
        bucket_ids = (((rolling_hash >> 32) * np.uint64(buckets)) >> 32).astype(
            np.int64
        )
        ngram_buckets.append(np.where(remaining_chars > shift, bucket_ids, buckets))
    max_code_points = (
        np.maximum.reduceat(code_points, bounds[:-1])
        if len(letter_counts)
        else letter_counts
    )
    script_ids = _RANGE_SCRIPTS[
        np.searchsorted(_RANGE_STARTS, max_code_points, "right") - 1
    ]
    return _WordFeatures(letter_counts, script_ids, bounds[:-1], ngram_buckets)


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield feature counts per batch and language, indexed by n-gram buckets and then scripts."""
    for batch in split_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            features = _extract_word_features(words.vocabulary, buckets)
            word_counts = np.bincount(words.codes, minlength=len(features.letters)) * (
                features.letters > 0
            )
            position_weights = np.repeat(word_counts, features.letters + 2)
            ngram_counts = sum(
                np.bincount(bucket_ids, position_weights, buckets + 1)
                for bucket_ids in features.grams
            )
            counts = np.append(
                ngram_counts[:buckets],
                np.bincount(features.script, word_counts, len(_SCRIPTS)),
            )
            feature_ids = np.flatnonzero(counts)
            language_ids = np.full(
                len(feature_ids), languages.index(language), np.int32
            )
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "feature": feature_ids,
                    "count": counts[feature_ids].astype(float),
                }
            )


def _score_words(
    vocabulary: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's letter count and per-language scores relative to the best."""
    weights, allowed_scripts, _ = model.tables.value
    letter_counts = np.zeros(len(vocabulary), np.int32)
    scores = np.zeros((len(vocabulary), len(model.languages)), np.float32)
    for start in range(0, len(vocabulary) if model.languages else 0, _WORD_BATCH_SIZE):
        chunk = slice(start, start + _WORD_BATCH_SIZE)
        features = _extract_word_features(vocabulary[chunk], len(weights) - 1)
        position_scores = sum(
            weights.take(bucket_ids, axis=0) for bucket_ids in features.grams
        )
        word_scores = np.add.reduceat(position_scores, features.start)
        word_scores = np.maximum(
            word_scores - word_scores.max(axis=1, keepdims=True), -_MAX_WORD_PENALTY
        )
        word_scores[
            ~allowed_scripts[features.script] & (features.letters > 0)[:, None]
        ] = -_EXCLUSION_PENALTY
        letter_counts[chunk], scores[chunk] = features.letters, word_scores
    return letter_counts, scores


def _identify_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    words = split_words(texts)
    log_priors = model.tables.value[2]
    letter_counts, word_scores = (
        a.take(words.codes, axis=0) for a in _score_words(words.vocabulary, model)
    )
    text_ids = bounds_to_group_ids(words.bounds)
    total_letters = np.bincount(text_ids, letter_counts, len(texts))
    has_letters = total_letters > 0
    predicted_labels = np.full(len(texts), len(model.languages))
    text_scores = np.zeros(len(texts))
    word_labels = np.zeros(len(text_ids), np.int64)

    if has_letters.any():
        word_labels = viterbi_decode(
            word_scores, words.bounds, log_priors, switch_penalty
        )
        n = len(model.languages)
        letters_by_label = np.bincount(
            text_ids * n + word_labels, letter_counts, len(texts) * n
        ).reshape(-1, n)
        predicted_labels = np.where(has_letters, letters_by_label.argmax(axis=1), n)
        matches_prediction = word_labels == predicted_labels[text_ids]
        logits = log_priors + np.column_stack(
            [
                np.bincount(
                    text_ids, word_scores[:, label] * matches_prediction, len(texts)
                )
                for label in range(n)
            ]
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(texts)), predicted_labels % n] / odds.sum(
            axis=1
        )
        text_scores = (
            confidence * letters_by_label.max(axis=1) / np.maximum(total_letters, 1)
        )

    label_names = pa.array([*model.languages, UNDETERMINED])
    starts = np.flatnonzero(
        np.diff(text_ids, prepend=-1) | np.diff(word_labels, prepend=-1)
    )
    ends = np.append(starts[1:], len(text_ids))[: len(starts)]
    is_valid_span = has_letters[text_ids[starts]]
    starts = starts[is_valid_span]
    ends = ends[is_valid_span]
    text_offsets = words.bounds[text_ids[starts]]
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(word_labels[starts]),
            starts - text_offsets,
            ends - text_offsets,
        ],
        ["lang", "first_word", "end_word"],
    )
    span_bounds = pa.array(
        lengths_to_bounds(np.bincount(text_ids[starts], minlength=len(texts))),
        pa.int32(),
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(predicted_labels),
            text_scores,
            pa.ListArray.from_arrays(span_bounds, spans),
        ],
        ["lang_pred", "score", "spans"],
    )
