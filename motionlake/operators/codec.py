"""Serialize and deserialize readings as JSON, for both file lines and message payloads."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct, to_json
from pyspark.sql.types import StructField, StructType

from motionlake.functions.json_text import (
    IS_OBJECT,
    is_non_string,
    extract_variant,
    with_json_fields,
)
from motionlake.functions.signal import all_not_null
from motionlake.schema import (
    JSON_KEY_TO_COLUMN,
    COLUMN_TO_JSON_KEY,
    LANDING_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    READING_JSON_SCHEMA,
    SAMPLE_KEY,
)


def column_names(schema: StructType) -> list[str]:
    """Map the keys of a JSON schema to table column names.

    Keys outside the reading schema have non-word characters replaced with underscores, and get
    trailing underscores if they would collide under Spark's case-insensitive name resolution.
    """
    names = []
    used_names = {
        *READING_SCHEMA.names,
        *LANDING_LINE_SCHEMA.names,
        *MESSAGE_SCHEMA.names,
        IS_OBJECT,
    }
    for key in schema.names:
        name = JSON_KEY_TO_COLUMN.get(key) or re.sub(r"\W", "_", key) or "_"
        while key not in JSON_KEY_TO_COLUMN and name.lower() in used_names:
            name += "_"
        names.append(name)
        used_names.add(name.lower())
    return names


def json_fields(
    columns: Sequence[str] | None = None, schema: StructType = READING_JSON_SCHEMA
) -> dict[str, StructField]:
    """Map each column to its source JSON field. Defaults to all columns in the schema."""
    fields = dict(zip(column_names(schema), schema.fields))
    return fields if columns is None else {name: fields[name] for name in columns}


def decode(
    df: DataFrame,
    json_col: str,
    columns: Sequence[str] | None = None,
    *,
    schema: StructType = READING_JSON_SCHEMA,
    special_numbers: bool = False,
) -> DataFrame:
    """Parse a JSON string or binary column, adding the reading columns and ``IS_OBJECT``.

    Only the requested ``columns`` are converted (all by default). No rows are dropped.
    """
    return with_json_fields(
        df, _as_text(json_col), json_fields(columns, schema), special_numbers
    )


def decode_objects(
    df: DataFrame, json_col: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Like ``decode``, but keep only the rows where ``json_col`` is a JSON object."""
    return decode(df, json_col, columns).filter(IS_OBJECT).drop(IS_OBJECT)


def decode_identified(
    df: DataFrame,
    json_col: str,
    extra_fields: Sequence[str] = (),
    kept: Sequence[str] = (),
) -> DataFrame:
    """Decode the readings that have a valid sample key: a string device and a creation time.

    Returns the key columns, ``extra_fields`` and the passthrough columns listed in ``kept``.
    """
    decoded = decode(df, json_col, [*SAMPLE_KEY, *extra_fields])
    valid = decoded.filter(
        all_not_null(*SAMPLE_KEY) & ~was_not_text("device", json_col)
    )
    return valid.select(*SAMPLE_KEY, *extra_fields, *kept)


def was_not_text(column: str, json_col: str) -> Column:
    """Check if a string column was decoded from a non-string JSON value, such as a number."""
    return is_non_string(col(column), _as_text(json_col), COLUMN_TO_JSON_KEY[column])


def was_missing(column: str, json_col: str) -> Column:
    """Check if a column is null because its JSON key is missing rather than explicitly null."""
    return (
        col(column).isNull()
        & extract_variant(_as_text(json_col), COLUMN_TO_JSON_KEY[column]).isNull()
    )


def _as_text(column: str) -> Column:
    return col(column).cast("string")


def encode(columns: Sequence[str] = tuple(READING_SCHEMA.names)) -> Column:
    """Serialize a row as UTF-8 JSON, including null fields. NaN and infinities become strings."""
    record = struct(
        *[col(name).alias(COLUMN_TO_JSON_KEY.get(name, name)) for name in columns]
    )
    return to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def payload_text(payload_col: str = "msg_value") -> Column:
    """Return the raw payload as a string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(_as_text(payload_col))
