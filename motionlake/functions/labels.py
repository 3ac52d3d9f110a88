"""Column expressions for activity labels and other strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    like,
    lit,
    substring,
    translate,
    trim,
    when,
)

from motionlake.schema import UNLABELLED

STAIRS_PATTERN = "%stairs%"


def label_like(pattern: str, label: Column | str = "gt") -> Column:
    """Match the label with a case-sensitive SQL ``LIKE``. A null label yields null."""
    return like(label, lit(pattern))


def on_stairs(label: Column | str = "gt") -> Column:
    return label_like(STAIRS_PATTERN, label)


def is_labelled() -> Column:
    """Return true if the reading has an activity label, otherwise false or null."""
    return col("gt") != UNLABELLED


def normalise_label(label: str = "gt") -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, independently of the locale."""
    return translate(trim(label), string.ascii_uppercase, string.ascii_lowercase)


def truncate_text(text: Column | str, width: int) -> Column:
    """Limit text to ``width`` code points for display, ending in '...' if truncated."""
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return when(length(text) > width, truncated).otherwise(substring(text, 1, width))
