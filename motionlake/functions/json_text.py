"""Strict JSON parsing with Spark's built-in functions.

Spark's JSON reader is lenient in ways that affect row counts: it ignores trailing content,
explodes top-level arrays into multiple rows and accepts single quotes and NaN. Here the common
case, a flat well-formed object, is parsed once. Only other inputs get a second, strict parse.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    is_valid_utf8,
    json_object_keys,
    lit,
    map_entries,
    octet_length,
    regexp_like,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

IS_OBJECT = "is_object"
WHITE_SPACE = " \t\n\x0b\f\r"

_CORRUPT_RECORD_COLUMN = "__fault__"
_END_SENTINEL = "__end_of_text__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Variant type name prefixes allowed for each field type. VOID is JSON null.
_ALLOWED_TYPE_PREFIXES = {
    LongType(): ("VOID", "BIGI"),
    DoubleType(): ("VOID", "BIGI", "DOUB", "DECI"),
    StringType(): ("VOID", "STRI"),
}
# Possible first characters of a non-string value serialised as JSON, excluding true and false.
_NON_STRING_START_CHARS = '-0123456789[{"'

# Match the next object member, skipping null ones, if its value is a string or a short number.
_KEY = r'[{,] ?"[^"\\]*+" ?: ?'
_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING = rf'("){_UNESCAPED_CHARS}(?:{_ESCAPE}{_UNESCAPED_CHARS})*+"'
_NUMBER = r"-?(?:0|[1-8]\d{0,18}+|9\d{0,17}+)(?:(\.)\d++(?:[eE][-+]?\d\d?)?)?(?=[,}])"
_PLAIN_MEMBER = rf"\G({_KEY}(?:null{_KEY})*+)(?:{_STRING}|{_NUMBER})"
# The groups capture the key, a string's quote and a decimal point. \1 is a literal digit 1.
_PLACEHOLDER = r"$1$2\1$3\1$2"


def is_blank(text: Column | str) -> Column:
    return ~regexp_like(text, lit(r"\S"))


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_json_value(text: Column) -> Column:
    """Return true if the text is valid UTF-8 and exactly one JSON value of any type."""
    is_well_formed = from_json(
        text,
        _to_struct_type({_CORRUPT_RECORD_COLUMN: StringType()}),
        _STRICT_JSON_OPTIONS,
    )[_CORRUPT_RECORD_COLUMN].isNull()
    fast_path_valid = _is_flat_object(text) & is_well_formed
    return is_valid_utf8(text) & (fast_path_valid | _is_single_value(text))


def _is_flat_object(text: Column) -> Column:
    """Check that the text starts with "{" and ends at its first "}", with no trailing content."""
    bytes_before_brace = octet_length(substring_index(text, "}", 1))
    return text.startswith("{") & (bytes_before_brace == octet_length(text) - 1)


def _is_single_value(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON value.

    Parses ``[text, sentinel]`` and checks that the sentinel is the second and final element.
    """
    sentinel = concat(lit(_END_SENTINEL), octet_length(text).cast("string"))
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    tail = F.slice(
        from_json(wrapped, ArrayType(StringType()), _STRICT_JSON_OPTIONS), 2, 2
    )
    return tail.eqNullSafe(array(sentinel))


def _to_struct_type(types: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _parse(
    text: Column, fields: Mapping[str, StructField], options: Mapping[str, str]
) -> Column:
    """Parse JSON into a struct, renaming each field to its key in ``fields``.

    JSON keys are case-sensitive, while Spark field names are not.
    """
    parsed = from_json(text, StructType(list(fields.values())), options)
    return parsed.cast(
        _to_struct_type({name: field.dataType for name, field in fields.items()})
    )


def extract_variants(text: Column, fields: Mapping[str, StructField]) -> Column:
    """Extract the fields as a struct of variants, ignoring their declared types."""
    variant_fields = {
        name: StructField(field.name, VariantType()) for name, field in fields.items()
    }
    return _parse(text, variant_fields, _STRICT_JSON_OPTIONS)


def extract_variant(text: Column, key: str) -> Column:
    """Extract a key's value as a variant. A missing key yields SQL NULL, unlike a JSON null."""
    return extract_variants(text, {"value": StructField(key, VariantType())})["value"]


def with_json_fields(
    df: DataFrame,
    text: Column,
    fields: Mapping[str, StructField],
    allow_non_finite: bool = False,
) -> DataFrame:
    """Add ``IS_OBJECT`` and a column for each of the given top-level fields of a JSON object.

    Keys are case-sensitive, and duplicate keys resolve to the last value. A type mismatch in a
    numeric field nulls only that field. String fields return non-string values as JSON text, and
    variant fields preserve the original value. All fields are null unless the text is a JSON
    object in valid UTF-8. ``allow_non_finite`` accepts "NaN" and "Infinity" as doubles.
    """
    options = {
        **_STRICT_JSON_OPTIONS,
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
    }
    parsed = _parse(
        text,
        {
            **fields,
            _CORRUPT_RECORD_COLUMN: StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        },
        options,
    )
    is_corrupt = col("_parsed")[_CORRUPT_RECORD_COLUMN].isNotNull()
    fast_path_valid = ~is_corrupt & _is_flat_object(text)
    slow_path_valid = trim_whitespace(text).startswith("{") & _is_single_value(text)
    is_object = coalesce(
        (fast_path_valid | slow_path_valid) & is_valid_utf8(text), lit(False)
    )

    # For duplicate keys, Spark keeps the earlier number if the last value has the wrong type.
    checked_types = (LongType(),) if allow_non_finite else (LongType(), DoubleType())
    numeric_fields = {
        name: field for name, field in fields.items() if field.dataType in checked_types
    }
    last_values = (
        when(is_corrupt, extract_variants(text, numeric_fields))
        if numeric_fields
        else lit(None)
    )

    def extract_field(name: str) -> Column:
        is_valid = col("_valid")
        if name in numeric_fields:
            is_valid &= ~is_mistyped(col("_last")[name], numeric_fields[name].dataType)
        return when(is_valid, col("_parsed")[name]).alias(name)

    # inline() blocks predicate pushdown, which would re-parse the text for every filter.
    output_cols = inline(
        array(struct(col("_valid").alias(IS_OBJECT), *map(extract_field, fields)))
    )
    return (
        df.withColumn("_parsed", parsed)
        .withColumns({"_valid": is_object, "_last": last_values})
        .select("*", output_cols)
        .drop("_parsed", "_valid", "_last")
    )


def is_mistyped(value: Column | str, expected_type: DataType) -> Column:
    """Return true if a variant holds a value that is neither null nor of the expected type."""
    type_prefix = substring(schema_of_variant(value), 1, 4)
    return coalesce(
        ~type_prefix.isin(*_ALLOWED_TYPE_PREFIXES[expected_type]), lit(False)
    )


def is_non_string(value: Column, text: Column, key: str) -> Column:
    """Return true if a string field was parsed from a number or other non-string JSON value.

    The object is re-parsed only when the value looks like a non-string.
    """
    is_ambiguous = substring(value, 1, 1).isin(*_NON_STRING_START_CHARS) | value.isin(
        "true", "false"
    )
    return when(
        is_ambiguous, is_mistyped(extract_variant(text, key), StringType())
    ).otherwise(False)


def key_count(text: Column) -> Column:
    """Return the number of distinct top-level keys, or null if the text is not an object."""
    return array_size(array_distinct(json_object_keys(text)))


def mask_values(text: Column) -> Column:
    """Mask an object's strings and short numbers as "11", 11 or 1.1. Invalid UTF-8 yields null.

    Masking preserves JSON validity, keys and value types. Masked text has low cardinality, so
    grouping by it avoids nearly all parsing.
    """
    return when(is_valid_utf8(text), regexp_replace(text, _PLAIN_MEMBER, _PLACEHOLDER))


def explode_fields(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each JSON object into one row per top-level key, with ``field_name`` and ``kind``.

    ``kind`` is one of null, boolean, string, integer, big_integer (over 64 bits), float, object
    or array. Duplicate keys resolve to the last value.
    """
    objects = with_json_fields(df, col(text_col), {}).filter(IS_OBJECT)
    reversed_entries = col("_backwards")
    deduplicated_entries = F.filter(
        reversed_entries,
        lambda entry, index: array_position(reversed_entries.key, entry.key)
        == index + 1,
    )
    return (
        objects.withColumn(
            "_backwards", reverse(map_entries(_parse_marked_values(col(text_col))))
        )
        .select(*df.columns, inline(deduplicated_entries).alias("_key", "_value"))
        .withColumns(
            {"field_name": substr("_key", lit(2)), "kind": _infer_kind(col("_value"))}
        )
        .drop("_key", "_value")
    )


def _parse_marked_values(text: Column) -> Column:
    """Parse an object into a string map, marking keys and string values with a leading space.

    A space is inserted after every unescaped quote. The parser ignores it after a closing quote.
    """
    for old, new in [("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')]:
        text = replace(text, lit(old), lit(new))
    return from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)


def _infer_kind(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    # Numbers with a fraction or exponent are always rendered with a decimal point or as "Infinity".
    return (
        when(marked_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(marked_value.contains(".") | (first_char == '"'), "float")
        .when(marked_value.try_cast("long").isNotNull(), "integer")
        .otherwise("big_integer")
    )
