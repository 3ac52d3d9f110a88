"""Helpers for tables of conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from motionlake.llm.frames import with_lookup_value, with_join_hint, materialize_table
from motionlake.llm.text import null_to_empty
from motionlake.operators.joins import join_on
from motionlake.operators.ordering import with_running_sums

FINGERPRINT_BYTES = 16


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, fill null roles and texts with empty strings, and add a
    ``fingerprint`` of both. Rows with a null ``conv_id`` belong to no conversation and are dropped.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    return turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        role.alias("role"),
        text.alias("text"),
        _fingerprint(role, text).alias("fingerprint"),
    )


def _fingerprint(role: Column, text: Column) -> Column:
    """Hash role and text with SHA-256 truncated to 128 bits, to resist even crafted collisions."""
    content = concat_ws(":", octet_length(role), role, text)
    return unhex(substring(sha2(content, 256), 1, 2 * FINGERPRINT_BYTES))


def extract_turn_metadata(turns: DataFrame, **columns: Column) -> DataFrame:
    """Replace role and text in the output of ``normalize_turns`` with the given columns. Sorting
    by ``turn`` and ``tie``, nulls first, is equivalent to sorting by turn, role and text.

    Text is shuffled only to break ties between distinct rows with the same turn number. This uses
    a range-partitioned sort, so it scales to any number of tied rows.
    """
    turn_key = ["conv_id", "turn"]
    metadata = turns.select(
        *turn_key,
        "fingerprint",
        *[column.alias(name) for name, column in columns.items()]
    )
    metadata = materialize_table(metadata, "turn-marks")
    distinct_counts = metadata.groupBy(*turn_key).agg(
        count_distinct("fingerprint").alias("rivals")
    )
    tied_keys = materialize_table(
        distinct_counts.filter("rivals > 1").select(*turn_key), "shared-turns"
    )
    tied_turns = join_on(
        turns, with_join_hint(tied_keys), turn_key, "left_semi"
    ).distinct()
    row_key = struct(*turn_key, "fingerprint")
    tiebreakers = tied_turns.orderBy(*turn_key, "role", "text").select(
        row_key, monotonically_increasing_id()
    )
    return with_lookup_value(
        metadata,
        row_key,
        materialize_table(tiebreakers.toDF("key", "value"), "ties"),
        "tie",
    )


def add_placeholder_rows(df: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Append a row for each ``conv_id`` in ``conv_ids``, with all other columns null."""
    if conv_ids is None:
        return df
    placeholders = conv_ids.select(col("conv_id").cast("long")).dropna()
    return df.unionByName(placeholders, allowMissingColumns=True)


def find_long_conversations(metadata: DataFrame, max_rows: int) -> DataFrame:
    """Return each ``conv_id`` that has more than ``max_rows`` rows, with a join hint applied."""
    row_counts = metadata.groupBy("conv_id").count()
    return with_join_hint(
        materialize_table(
            row_counts.filter(col("count") > max_rows).drop("count"), "long-ids"
        )
    )


def with_row_positions(metadata: DataFrame) -> DataFrame:
    """Replace ``tie`` in turn metadata with per-conversation ``rows_before`` and ``rows_total``.

    Uses a range-partitioned sort, so it scales to conversations of any length.
    """
    # A unique row ID lets even duplicate rows be spread across tasks for numbering.
    metadata = metadata.withColumns(
        {"serial": monotonically_increasing_id(), "rows": lit(1)}
    )
    metadata = materialize_table(metadata, "long-marks")
    metadata = with_running_sums(
        metadata, ["conv_id"], ["turn", "tie", "serial"], ["rows"]
    )
    return metadata.drop("tie", "serial", "rows")
