"""Column expressions for text processing. Null text is treated as an empty string throughout."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    transform,
    translate,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Empty text gives one empty line."""
    return split(null_to_empty(text), "\n")


def strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check if the key's CRC32 modulo ``num_folds`` equals ``fold``. Null keys are in no fold."""
    checksum = crc32(col(key).cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
