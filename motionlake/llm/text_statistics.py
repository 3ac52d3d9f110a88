"""Per-row text statistics for quality filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from motionlake.llm.frames import temp_column_name, with_struct_fields
from motionlake.llm.text import (
    count_matches,
    let,
    split_lines,
    strip_whitespace,
    extract_words,
)

REPEAT_WINDOW = 8
SHORT_WORD_LENGTH = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace count columns for the full ``text``. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than once.
    """
    words_col = temp_column_name("words")
    lines_col = temp_column_name("lines")
    tokenized = docs.withColumns(
        {
            words_col: extract_words("text"),
            lines_col: F.filter(
                split_lines("text"), lambda line: strip_whitespace(line) != ""
            ),
        }
    )
    counts = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_distinct_words": size(array_distinct(words_col)),
        "n_short_words": size(
            F.filter(words_col, lambda word: length(word) <= SHORT_WORD_LENGTH)
        ),
        "n_repeat_words": _count_repeated_words(col(words_col)),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_symbols": count_matches("text", r"[#*$%&|<>]"),
        "n_capitals": count_matches("text", r"\p{Lu}"),
        "n_non_letters": count_matches("text", r"[^\p{L}\s]"),
    }
    stats = struct(*[count.cast("long").alias(name) for name, count in counts.items()])
    return with_struct_fields(tokenized, stats, counts).drop(words_col, lines_col)


def ratio_features() -> dict[str, Column]:
    """Return length-normalized ratios of the ``with_statistics`` counts; 0 if there are no words."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "short_word_share": ("n_short_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "words_per_line": ("n_words", "n_lines"),
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "non_letter_share": ("n_non_letters", "word_chars"),
    }
    return {
        name: coalesce(try_divide(*operands), lit(0.0))
        for name, operands in ratios.items()
    }


def _count_repeated_words(words: Column) -> Column:
    def hash_ngrams(hashes: Column) -> Column:
        starts = sequence(lit(1), size(hashes) - (REPEAT_WINDOW - 1))
        return transform(
            starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash = get(sorted_ngrams, i - 1)["hash"]
            next_hash = get(sorted_ngrams, i + 1)["hash"]
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_repeats(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        # Skip the sort in the common case where no n-gram repeats.
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    word_hashes = transform(words, lambda word: xxhash64(word))
    return when(
        size(words) > REPEAT_WINDOW, let(let(word_hashes, hash_ngrams), count_repeats)
    ).otherwise(0)
